"""Skew-resistant running aggregates, row numbers and order statistics for groups of any size.

A window function processes a whole group in one task. To avoid that, each large group is first
range-partitioned by its sort key into slices of roughly equal size. Windows run within a slice, and
an extra offset row at the start of each slice holds the aggregates of the preceding slices. Slice
boundaries come from a sample; they affect only load balancing, never the results.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from visitcast.functions.formulas import (
    split_codegen_methods,
    derive_columns,
    aliased_columns,
    partition_clause,
    quoted,
)
from visitcast.operators.sizing import broadcast_if_tiny, materialize_summary
from visitcast.session import SEED, get_parallelism

MAX_SLICES = 32_768
# Up to this many rows, sorting in a single task is faster than slicing.
MIN_SLICE_ROWS = 100_000
_SLICES_PER_TASK = 16
_SAMPLES_PER_SLICE = 32

# Running aggregates as ``{name: (function, sql_expr)}``, where the function is sum, min or max.
type Totals = Mapping[str, tuple[str, str]]


def running_sums(**exprs: str) -> dict[str, tuple[str, str]]:
    """Build running sum specs for :meth:`Slices.running`."""
    return {name: ("sum", expr) for name, expr in exprs.items()}


def running_minima(**exprs: str) -> dict[str, tuple[str, str]]:
    """Build running minimum specs for :meth:`Slices.running`."""
    return {name: ("min", expr) for name, expr in exprs.items()}


def running_maxima(**exprs: str) -> dict[str, tuple[str, str]]:
    """Build running maximum specs for :meth:`Slices.running`."""
    return {name: ("max", expr) for name, expr in exprs.items()}


@dataclass(frozen=True)
class Slices:
    """Rows grouped on ``by`` and sorted ascending on ``order``, which must be unique within a group."""

    sliced: DataFrame
    by: Sequence[str]
    order: Sequence[str]
    cuts: int
    edges: Column | None = None

    @classmethod
    def cut(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
    ) -> "Slices":
        """Assign rows to slices. ``df`` is scanned several times, so pass materialized data or a cheap view of it.

        Passing ``row_count`` saves one scan.
        """
        group_hash = f"xxhash64({_column_list_sql(by) or 0})"
        key = [*by, *order]
        boundaries = _sample_slice_boundaries(
            df.select(*key, *aliased_columns({"_group": group_hash})),
            key,
            row_count or df.count(),
        )
        if boundaries is None:
            return cls(
                derive_columns(df, {"_is_large": "false", "_slice": "0"}), by, order, 0
            )

        large_groups = ", ".join(
            f"{hash_value}L" for hash_value in boundaries["_group"].unique().to_pylist()
        )
        edges = _array_literal(boundaries, df.select(*key).schema)
        slice_id = F.when(
            F.col("_is_large"), bucket_index(edges, F.struct(*key))
        ).otherwise(0)
        flagged_df = derive_columns(
            df, {"_is_large": f"{group_hash} IN ({large_groups})"}
        )
        return cls(
            flagged_df.withColumn("_slice", slice_id), by, order, len(boundaries), edges
        )

    def running(self, *layers: Totals) -> DataFrame:
        """Add cumulative aggregates over each group, up to and including the current row.

        A layer may reference columns from earlier layers. All layers share one shuffle and one sort.
        """
        layers = [layer for layer in layers if layer]
        return self._scan(self.sliced, self._heads(layers), layers).drop(
            "_is_large", "_slice"
        )

    def trailing(self, lag: int, *layers: Totals) -> DataFrame:
        """Add the :meth:`running` aggregates over rows more than ``lag`` before each row, or null if there are none.

        The lag is measured on the first ``order`` column, which must be a non-null bigint. A row whose frame ends in
        an earlier slice is replicated to that slice, where it reads the aggregates without contributing to them.
        """
        layers = [layer for layer in layers if layer]
        (time_col, *tiebreakers), offsets_df = self.order, self._heads(layers)
        # Spark prunes constants from window keys but not from repartition keys, which would cause a second shuffle.
        partition_cols = [*self.by, "_slice"] if self.cuts or not self.by else self.by
        df, input_template = self.sliced, "{formula}"
        if offsets_df is not None:
            null_tiebreakers = (
                F.lit(None).cast(df.schema[name].dataType).alias(name)
                for name in tiebreakers
            )
            lookback_slice = bucket_index(
                self.edges,
                F.struct(
                    *self.by, (F.col(time_col) - lag).alias(time_col), *null_tiebreakers
                ),
            )
            df = df.withColumns(
                {
                    "_home": F.col("_slice"),
                    "_back": F.when(F.col("_is_large"), lookback_slice).otherwise(0),
                }
            )
            df = derive_columns(
                df,
                {
                    "_slice": "explode(if(_home = _back, array(_home), array(_home, _back)))"
                },
            )
            df = derive_columns(
                df, {"_adds": "_slice = _home", "_reads": "_slice = _back"}
            ).drop("_home", "_back")
            df = df.unionByName(offsets_df, allowMissingColumns=True)
            input_template = "if(_adds, {formula}, _head.{name})"
        df = df.repartition(*partition_cols).sortWithinPartitions(
            *partition_cols, *self.order
        )
        frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {lag + 1} PRECEDING"
        lagged_window = f"OVER ({partition_clause(partition_cols)} ORDER BY {quoted(time_col)} {frame})"
        agg_specs = {name: spec for layer in layers for name, spec in layer.items()}
        windows = [
            _build_window_exprs(layer, input_template, self._so_far(self.order))
            for layer in layers[:-1]
        ]
        windows.append(_build_window_exprs(agg_specs, input_template, lagged_window))
        df = (
            derive_columns(df, *windows)
            if offsets_df is None
            else _apply_slice_windows(df, windows).drop("_adds")
        )
        return df.drop("_is_large", "_slice")

    def numbered(self, name: str, start: int = 0) -> DataFrame:
        """Add a row number within each group, counting from ``start``."""
        return derive_columns(
            self.running(running_sums(**{name: "1"})),
            {name: f"{quoted(name)} + {start - 1}"},
        )

    def at_places(self, positions: Mapping[str, str]) -> DataFrame:
        """Return each group's ``group_size`` and its ``order`` values at the requested positions.

        Each zero-based position is a SQL expression over ``group_size``. It yields a struct column, which
        is null if the position is out of range. Only slices containing a requested position are sorted.
        """
        partition_by = partition_clause(self.by)
        join_key = F.struct(*self.by, "_slice").alias("_place")
        df = self.sliced.select(*self.by, *self.order, "_slice")
        if self.cuts:
            slice_ranges_df = derive_columns(
                df.groupBy(*self.by, "_slice").count(),
                {
                    "group_size": f"sum(count) OVER ({partition_by})",
                    "_before": f"sum(count) OVER ({partition_by} ORDER BY _slice) - count",
                },
            )
            contains_position = " OR ".join(
                f"({position}) - _before BETWEEN 0 AND count - 1"
                for position in positions.values()
            )
            target_slices_df = materialize_summary(
                slice_ranges_df.where(contains_position).select(
                    join_key, "group_size", "_before"
                )
            )
            df = (
                df.select("*", join_key)
                .join(broadcast_if_tiny(target_slices_df), "_place")
                .drop("_place")
            )
        else:
            df = derive_columns(
                df, {"group_size": f"count(*) OVER ({partition_by})", "_before": "0"}
            )
        numbered_df = derive_columns(
            df, {"_at": f"_before - 1 + row_number() {self._so_far(self.order)}"}
        )
        agg_exprs = {
            name: f"max(if(_at = {position}, struct({_column_list_sql(self.order)}), NULL))"
            for name, position in positions.items()
        }
        matched_df = numbered_df.where(f"_at IN ({', '.join(positions.values())})")
        return matched_df.groupBy(*self.by, "group_size").agg(
            *aliased_columns(agg_exprs)
        )

    def _heads(self, layers: Sequence[Totals]) -> DataFrame | None:
        """Compute the offset rows for all layers, or return ``None`` if no group is split."""
        offsets_df = None
        for depth in range(len(layers) if self.cuts else 0):
            large_groups_df = self._scan(
                self.sliced.where("_is_large"), offsets_df, layers[:depth]
            )
            offsets_df = materialize_summary(
                self._carried_in(large_groups_df, layers[: depth + 1]), self.cuts
            )
        return offsets_df

    def _scan(
        self, df: DataFrame, offsets_df: DataFrame | None, layers: Sequence[Totals]
    ) -> DataFrame:
        """Add running aggregates within each slice, initialized from the slice's offset row."""
        if not layers:
            return df
        order, input_template = self.order, "{formula}"
        if offsets_df is not None:
            df = derive_columns(
                df.unionByName(offsets_df, allowMissingColumns=True),
                {"_is_body": "_head IS NULL"},
            )
            order, input_template = [
                "_is_body",
                *order,
            ], "if(_is_body, {formula}, _head.{name})"
        # Sort before applying the windows to keep their many input columns out of the shuffle and the sort.
        df = df.repartition(*self.by, "_slice").sortWithinPartitions(
            *self.by, "_slice", *order
        )
        windows = [
            _build_window_exprs(layer, input_template, self._so_far(order))
            for layer in layers
        ]
        if offsets_df is None:
            return derive_columns(df, *windows)
        return _apply_slice_windows(
            derive_columns(df, {"_reads": "_is_body"}), windows
        ).drop("_is_body")

    def _carried_in(
        self, large_groups_df: DataFrame, layers: Sequence[Totals]
    ) -> DataFrame:
        """Build an offset row for each slice of a large group by aggregating the group's preceding slices."""
        agg_specs = {name: spec for layer in layers for name, spec in layer.items()}
        preceding_window = f"OVER ({partition_clause(self.by)} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        agg_exprs = {
            name: f"{agg_func}({expr})" for name, (agg_func, expr) in agg_specs.items()
        }
        offset_exprs = {
            name: f"{agg_func}({quoted(name)}) {preceding_window}"
            for name, (agg_func, _) in agg_specs.items()
        }
        offsets_df = derive_columns(
            large_groups_df.groupBy(*self.by, "_slice").agg(
                *aliased_columns(agg_exprs)
            ),
            offset_exprs,
        )
        return offsets_df.select(
            *self.by, "_slice", F.struct(*agg_specs).alias("_head")
        )

    def _so_far(self, order: Sequence[str]) -> str:
        partition_sql = _column_list_sql([*self.by, "_slice"])
        return f"OVER (PARTITION BY {partition_sql} ORDER BY {_column_list_sql(order)} ROWS UNBOUNDED PRECEDING)"


def bucket_index(edges: Column, value: Column) -> Column:
    """Return the number of ``edges`` at or below ``value``. The edges must be sorted and distinct.

    Uses the same internal binary search as PySpark's histograms. An equivalent built from public functions
    is either interpreted or, if unrolled, generates so much code that compiling it stalls the JVM.
    """
    # The search returns i for a value equal to edge i, and -i - 1 for a value with insertion point i.
    return F.abs(InternalFunction.array_binary_search(edges, value) + 1)


def _build_window_exprs(
    agg_specs: Totals, input_template: str, window: str
) -> dict[str, str]:
    return {
        name: f"{agg_func}({input_template.format(formula=expr, name=quoted(name))}) {window}"
        for name, (agg_func, expr) in agg_specs.items()
    }


def _apply_slice_windows(
    df: DataFrame, windows: Sequence[Mapping[str, str]]
) -> DataFrame:
    """Apply windows to sorted slices that include offset rows, and keep the rows flagged ``_reads``.

    Each aggregate input is a conditional on the row's value or the offset. About twenty of them in one generated method
    exceed the JIT's method size limit, and interpreting that method costs as much as all other per-row work.
    """
    for window in windows:
        df = derive_columns(split_codegen_methods(df, "_reads"), window)
    return df.where("_reads").drop("_reads", "_head")


def _sample_slice_boundaries(
    keys: DataFrame, key: list[str], total: int
) -> pa.Table | None:
    """Return the sorted boundary keys of every large ``_group``, or ``None`` if no group needs splitting.

    Samples about ``_SAMPLES_PER_SLICE`` rows per slice, for at most ``MAX_SLICES`` slices.
    """
    slice_count = min(
        MAX_SLICES,
        _SLICES_PER_TASK * get_parallelism(keys.sparkSession),
        total // MIN_SLICE_ROWS,
    )
    if slice_count < 2:
        return None
    stride = min(_SAMPLES_PER_SLICE, total // slice_count)
    sample = keys.sample(slice_count * stride / total, SEED).toArrow()
    sample = sample.sort_by(
        [(name, "ascending") for name in key], null_placement="at_start"
    )
    groups = sample["_group"].to_numpy()
    boundary_indices = [
        np.linspace(start, end, (end - start) // stride, endpoint=False, dtype=int)[1:]
        for start, end in pairwise(
            [0, *(1 + np.flatnonzero(groups[1:] != groups[:-1])), len(groups)]
        )
        if end - start >= 2 * stride
    ]
    return sample.take(np.concatenate(boundary_indices)) if boundary_indices else None


def _array_literal(table: pa.Table, schema: StructType) -> Column:
    """Convert a table to a constant array of structs, serialized as one JSON string that Spark parses once."""
    string_schema = pa.schema([(name, pa.string()) for name in schema.names])
    json_literal = F.lit(
        json.dumps(table.select(schema.names).cast(string_schema).to_pylist())
    )
    return F.from_json(json_literal, ArrayType(from_arrow_schema(string_schema))).cast(
        ArrayType(schema.toNullable())
    )


def _column_list_sql(columns: Sequence[str]) -> str:
    return ", ".join(map(quoted, columns))
