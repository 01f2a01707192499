"""Exact and approximate quantiles, quantile binning, outlier detection and box plot statistics."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitcast.functions.formulas import (
    derive_columns,
    aliased_columns,
    partition_clause,
    quoted,
)
from visitcast.operators.lookup import join_summary
from visitcast.operators.sizing import broadcast_if_tiny, materialize_summary
from visitcast.operators.slices import Slices
from visitcast.sources.storage import materialize

IQR_MULTIPLIER = 1.5
_FENCE_TOLERANCE = 1e-12


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float | Fraction],
    row_id: str,
    by: Sequence[str] = (),
    coarse: str | None = None,
) -> DataFrame:
    """Return one row per group with a quantile column per ``{name: p}``, interpolated at rank ``p * (n - 1)``.

    Spark's ``percentile`` collects all of a group's distinct values in one task. This looks up the two
    neighbouring values by rank instead; ``row_id`` breaks ties so equal values can be split across slices.
    Nulls are ignored and all-null groups are omitted. The result is materialized.

    ``coarse`` is a SQL expression that rounds values down to a limited number of buckets, such as whole days.
    If given, rows are counted per bucket first, and only the buckets containing a quantile are searched.
    """
    rank_exprs, quantile_exprs = {}, {}
    for name, probability in probabilities.items():
        fraction = Fraction(probability).limit_denominator(1_000_000)
        numerator = f"(group_size - 1) * {fraction.numerator}"
        denominator = fraction.denominator
        rank_exprs[f"{name}_below"] = f"{numerator} div {denominator}"
        rank_exprs[f"{name}_above"] = (
            f"({numerator} + {denominator - 1}) div {denominator}"
        )
        low, high = (
            f"double({name}_{side}.{quoted(column)})" for side in ("below", "above")
        )
        weight = f"({numerator} % {denominator} / {denominator}D)"
        quantile_exprs[name] = (
            f"if({low} = {high}, {low}, {low} * (1 - {weight}) + {high} * {weight})"
        )
    non_null_df = df.select(*by, column, row_id).filter(F.col(column).isNotNull())
    if coarse:
        neighbours_df = _order_statistics_by_class(
            derive_columns(non_null_df, {"_class": coarse}),
            by,
            [column, row_id],
            rank_exprs,
        )
    else:
        neighbours_df = Slices.cut(non_null_df, by, [column, row_id]).at_places(
            rank_exprs
        )
    return materialize_summary(
        neighbours_df.select(*by, *aliased_columns(quantile_exprs))
    )


def approximate_quantiles(
    df: DataFrame,
    percentiles: Mapping[str, Sequence[int]],
    by: Sequence[str] = (),
    rank_error: float = 0.001,
) -> DataFrame:
    """Return one row per group, feature and percentile in ``{feature: percentiles}``, computed in a single pass.

    ``cutpoint`` is an observed value whose rank is within ``rank_error * value_count`` of the target.
    The sketches use five times that accuracy to allow for the small error introduced by merging them.
    """
    sketch_exprs = []
    for feature, feature_percentiles in percentiles.items():
        probabilities = ", ".join(
            f"{percentile / 100}D" for percentile in feature_percentiles
        )
        value_expr = f"double({quoted(feature)})"
        sketch_exprs.append(
            f"struct('{feature}' AS feature, count({value_expr}) AS value_count,"
            f" array({', '.join(map(str, feature_percentiles))}) AS percentile,"
            f" approx_percentile({value_expr}, array({probabilities}), {int(5 / rank_error)}) AS cutpoint)"
        )
    return (
        df.groupBy(*by)
        .agg(F.expr(f"array({', '.join(sketch_exprs)}) AS sketches"))
        .select(*by, F.inline("sketches"))
        .select(
            *by,
            "feature",
            "value_count",
            F.inline(F.arrays_zip("percentile", "cutpoint")),
        )
        .select(*by, "feature", "percentile", "value_count", "cutpoint")
    )


def quantile_edges(
    df: DataFrame, column: str, num_bins: int, row_id: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's equal-frequency bin ``edges``, with ``coincide`` flagging duplicate edges."""
    probabilities = {f"edge_{i}": Fraction(i, num_bins) for i in range(num_bins + 1)}
    edges_df = exact_quantiles(df, column, probabilities, row_id, by).select(
        *by, F.array(*probabilities).alias("edges")
    )
    return derive_columns(
        edges_df, {"coincide": "size(array_distinct(edges)) < size(edges)"}
    )


def with_quantile_bin(
    df: DataFrame,
    column: str,
    edges_df: DataFrame,
    labels: Sequence[str],
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each value's bin label, ``lower_edge`` and ``upper_edge`` from :func:`quantile_edges`.

    A value on an edge falls in the lower bin. All three columns are null for null values and for
    groups with duplicate edges.
    """
    above_edge_exprs = [
        f"int({quoted(column)} > edges[{i}])" for i in range(1, len(labels))
    ]
    binned_df = derive_columns(
        join_summary(df, edges_df, by),
        {
            "_bin": f"if(coincide OR {quoted(column)} IS NULL, NULL, {' + '.join(['0', *above_edge_exprs])})"
        },
        {"lower_edge": "edges[_bin]", "upper_edge": "edges[_bin + 1]"},
    )
    label = F.get(F.lit(list(labels)), F.col("_bin"))
    return binned_df.withColumn(output_col, label).drop("_bin", "edges", "coincide")


def with_outlier_flag(
    df: DataFrame, column: str, row_id: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the group's ``q1``, ``median`` and ``q3``, and ``is_outlier`` for values outside the IQR fences."""
    quartiles_df = exact_quantiles(
        df, column, {"q1": 0.25, "median": 0.5, "q3": 0.75}, row_id, by
    )
    fence_margin = f"({IQR_MULTIPLIER}D * (q3 - q1) + {_FENCE_TOLERANCE}D)"
    outlier_expr = (
        f"{quoted(column)} NOT BETWEEN q1 - {fence_margin} AND q3 + {fence_margin}"
    )
    return derive_columns(
        join_summary(df, quartiles_df, by), {"is_outlier": outlier_expr}
    )


def compute_box_plot_stats(
    flagged_df: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute box plot statistics per group from the output of :func:`with_outlier_flag`."""
    inlier_expr = f"if(is_outlier, NULL, {quoted(column)})"
    agg_exprs = {
        "value_count": f"count({quoted(column)})",
        "q1": "min(q1)",
        "median": "min(median)",
        "q3": "min(q3)",
        "whisker_low": f"min({inlier_expr})",
        "whisker_high": f"max({inlier_expr})",
        "outlier_count": "count_if(is_outlier)",
    }
    return flagged_df.groupBy(*by).agg(*aliased_columns(agg_exprs))


def _order_statistics_by_class(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    rank_exprs: Mapping[str, str],
) -> DataFrame:
    """Compute :meth:`Slices.at_places` per group, searching only the ``_class`` bucket that contains each rank."""
    partition_by = partition_clause(by)
    join_key = F.struct(*by, "_class").alias("_key")
    offset_cols = {name: f"_offset_{i}" for i, name in enumerate(rank_exprs)}
    buckets_df = derive_columns(
        df.groupBy(*by, "_class").count(),
        {
            "group_size": f"sum(count) OVER ({partition_by})",
            "_before": f"sum(count) OVER ({partition_by} ORDER BY _class) - count",
        },
        {
            offset_cols[name]: f"({rank_expr}) - _before"
            for name, rank_expr in rank_exprs.items()
        },
    )
    contains_rank = " OR ".join(
        f"{offset_col} BETWEEN 0 AND count - 1" for offset_col in offset_cols.values()
    )
    target_buckets_df = materialize_summary(
        buckets_df.filter(contains_rank).select(
            join_key, F.col("group_size").alias("_size"), *offset_cols.values()
        )
    )
    candidates_df = materialize(
        df.select("*", join_key)
        .join(broadcast_if_tiny(target_buckets_df), "_key")
        .drop("_key")
    )
    order_stats_df = Slices.cut(
        candidates_df, [*by, "_class", "_size", *offset_cols.values()], order
    ).at_places(offset_cols)
    return order_stats_df.groupBy(*by, F.col("_size").alias("group_size")).agg(
        *(F.max(name).alias(name) for name in rank_exprs)
    )
