"""Bloom filtering to avoid shuffling wide rows when only a few have a join match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BITMAP_WORDS = 1 << 20


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose join key ``on`` may be in ``keys_df`` and rows whose key definitely is not.

    Each key sets one bit in a broadcast bitmap of at most ``MAX_BITMAP_WORDS`` words. If the keys would
    saturate it, nothing is broadcast and all rows are candidates. An exact join must follow in either case.
    """
    key_count = keys_df.count()
    if key_count > 64 * MAX_BITMAP_WORDS:
        return df, df.limit(0)

    word_index = F.pmod(
        F.shiftright(F.xxhash64(on), 6),
        F.lit(min(key_count // 4 + 1, MAX_BITMAP_WORDS)),
    ).alias("_word")
    bit_mask = F.expr(f"shiftleft(1L, int(xxhash64({on}) & 63))")
    bitmap_df = keys_df.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    joined_df = df.select("*", word_index).join(F.broadcast(bitmap_df), "_word", "left")
    might_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return joined_df.filter(might_match).select(*df.columns), joined_df.filter(
        ~might_match
    ).select(*df.columns)
