"""Distributed prefix sums in pseudorandom order, within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitcast.session import get_parallelism


def with_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    id_cols: Sequence[str],
    amount: Column,
    seed: int,
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``amount`` within each group, ordered by a hash of ``id_cols``.

    The leading hash bits split each group into evenly sized buckets. Bucket totals are aggregated before the
    shuffle, so a task sorts only one bucket or one group's bucket totals. The bucket count does not affect the result.
    """
    bucket_bits = get_parallelism(df.sparkSession).bit_length() + 1
    bucketed = df.withColumns(
        {"_draw": F.xxhash64(F.lit(seed), *id_cols), "_amount": amount}
    )
    bucketed = bucketed.withColumn("_slice", F.shiftright("_draw", 64 - bucket_bits))

    def exclusive_prefix_sum(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("_amount").over(window) - F.col("_amount")

    bucket_keys = [*group_cols, "_slice"]
    bucket_totals = bucketed.groupBy(*bucket_keys).agg(
        F.sum("_amount").alias("_amount")
    )
    bucket_offsets = bucket_totals.select(
        *bucket_keys, exclusive_prefix_sum(group_cols, ["_slice"]).alias("_carried")
    )
    offset = F.col("_carried") + exclusive_prefix_sum(bucket_keys, ["_draw", *id_cols])
    return bucketed.join(bucket_offsets, bucket_keys).select(
        *df.columns, offset.alias("before")
    )
