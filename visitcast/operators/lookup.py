"""Many-to-one joins for skewed data, where a single join key may account for a third of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitcast.operators.sizing import broadcast_if_tiny, fits_broadcast
from visitcast.session import get_parallelism

HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 100_000


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Run ``df.join(lookup_df, on, how)`` without task skew. Supports left, inner, semi and anti joins.

    The lookup table is broadcast if it fits the broadcast threshold. Otherwise both sides are shuffled:
    rows with a hot key, including the null key, are salted by the ``spread_by`` column, and only the
    lookup rows for those keys are replicated.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(on), how)

    key_hash = F.xxhash64(
        *(F.col(key).cast(df.schema[key].dataType.simpleString()) for key in on)
    )
    max_salts = 2 * get_parallelism(df.sparkSession)
    # A key cut off by the limit has less than 1 / MAX_HOT_KEYS of the rows and is joined without salting.
    hot_keys_df = F.broadcast(
        df.groupBy(key_hash.alias("_hot_key"))
        .count()
        .filter(f"count > {HOT_KEY_ROWS}")
        .orderBy(F.desc("count"), "_hot_key")
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            "_hot_key", f"least(ceil(count / {HOT_KEY_ROWS}), {max_salts}) AS _salts"
        )
    )

    def add_salt(side_df: DataFrame, salt_expr: str) -> DataFrame:
        flagged_df = side_df.withColumn("_hot_key", key_hash).join(
            hot_keys_df, "_hot_key", "left"
        )
        return flagged_df.withColumn("_salt", F.expr(salt_expr)).drop(
            "_hot_key", "_salts"
        )

    left_df = add_salt(df, f"pmod(xxhash64({spread_by}), coalesce(_salts, 1))")
    right_df = add_salt(lookup_df, "explode(sequence(0, coalesce(_salts, 1) - 1))")
    return left_df.join(right_df, [*on, "_salt"], how).drop("_salt")


def join_summary(
    df: DataFrame, summary_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join a materialized summary to ``df`` by group. Without ``by``, add its single row's values to every row."""
    summary_struct = F.struct(
        *(column for column in summary_df.columns if column not in by)
    ).alias("_summary")
    if by:
        group_key = F.struct(*by).alias("_group")
        lookup_df = broadcast_if_tiny(summary_df.select(group_key, summary_struct))
        joined_df = df.select("*", group_key).join(lookup_df, "_group", "left")
    else:
        joined_df = df.withColumn(
            "_summary", summary_df.select(summary_struct).scalar()
        )
    return joined_df.select("*", "_summary.*").drop("_group", "_summary")
