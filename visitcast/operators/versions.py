"""Deduplication to one row per key, selected by a given sort order.

Both operators use map-side partial aggregation, so even a hot key with many versions or
duplicates shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the full last row per key by ``order``, with ``totals`` aggregated over all of the key's rows."""
    return _deduplicate_by_key(F.max_by, rows, keys, order, totals)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the full first row per key by ``order``, with ``totals`` aggregated over all of the key's rows."""
    return _deduplicate_by_key(F.min_by, rows, keys, order, totals)


def _deduplicate_by_key(
    agg_func: Callable[..., Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: dict[str, Column],
) -> DataFrame:
    value_cols = [
        column for column in rows.columns if column not in keys and column not in totals
    ]
    sort_key = order[0] if len(order) == 1 else F.struct(*order)
    deduplicated_df = rows.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), sort_key).alias("_row"),
        *(agg_expr.alias(name) for name, agg_expr in totals.items()),
    )
    return deduplicated_df.select(*keys, "_row.*", *totals)
