"""Feature encoding for categorical, date, numeric and text columns.

Derived columns are named ``source__feature``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitcast.functions.formulas import derive_columns, aliased_columns, quoted
from visitcast.functions.text import word_count
from visitcast.operators.lookup import join_summary, skew_safe_join
from visitcast.operators.slices import Slices
from visitcast.sources.storage import materialize


def build_category_codes(
    df: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct non-null value per group with its ``row_count`` and zero-based ``code`` in sort order."""
    counts_df = materialize(
        df.filter(F.col(column).isNotNull())
        .groupBy(*by, column)
        .agg(F.count("*").alias("row_count"))
    )
    return derive_columns(
        Slices.cut(counts_df, by, [column]).numbered("code"), {"code": "int(code)"}
    )


def with_frequency(df: DataFrame, columns: Sequence[str], row_id: str) -> DataFrame:
    """Add ``__frequency``, the fraction of all rows with the same value. Null is treated as its own category."""
    result_df = join_summary(df, df.agg(F.count("*").alias("_all_rows")))
    for column in columns:
        join_key = F.struct(column).alias("_value")
        counts_df = df.groupBy(join_key).agg(F.count("*").alias("_same_rows"))
        joined_df = skew_safe_join(
            result_df.select("*", join_key), counts_df, ["_value"], spread_by=row_id
        )
        frequency_exprs = {f"{column}__frequency": "_same_rows / _all_rows"}
        result_df = derive_columns(joined_df, frequency_exprs).drop(
            "_value", "_same_rows"
        )
    return result_df.drop("_all_rows")


def with_date_parts(
    df: DataFrame, column: str, parts: Sequence[str], timestamp_expr: str | None = None
) -> DataFrame:
    """Add date or timestamp ``parts`` such as 'year', 'month', 'weekday' or 'hour'.

    ``timestamp_expr`` is a SQL expression that parses ``column`` if it is not already a date or timestamp.
    """
    return derive_columns(
        df,
        {
            f"{column}__{part}": f"{part}({timestamp_expr or quoted(column)})"
            for part in parts
        },
    )


def with_text_size(df: DataFrame, column: str) -> DataFrame:
    """Add ``__length`` in code points and ``__word_count`` for a text column, treating null as an empty string."""
    text_expr = f"coalesce({quoted(column)}, '')"
    size_exprs = {
        f"{column}__length": f"length({text_expr})",
        f"{column}__word_count": word_count(text_expr),
    }
    return derive_columns(df, size_exprs)


def with_zscore(df: DataFrame, column: str, output_col: str | None = None) -> DataFrame:
    """Add the z-score of ``column``, dividing by the population standard deviation (or 1 for a constant column)."""
    value_expr = quoted(column)
    stats_df = df.agg(
        *aliased_columns(
            {"_mean": f"avg({value_expr})", "_deviation": f"stddev_pop({value_expr})"}
        )
    )
    zscore_exprs = {
        output_col
        or f"{column}__zscore": f"({value_expr} - _mean) / if(_deviation = 0, 1, _deviation)"
    }
    return derive_columns(join_summary(df, stats_df), zscore_exprs).drop(
        "_mean", "_deviation"
    )
