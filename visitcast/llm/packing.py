"""Pack document pieces into training sequences using a cutting-stock plan.

Only a histogram of lengths is collected to the driver. The resulting plan specifies which lengths share a
sequence and how often; pieces are ranked within their length class and assigned to sequences in rank order.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitcast.llm.cutting_stock import CuttingPlan, plan_cuts
from visitcast.llm.offsets import with_offsets
from visitcast.operators.lookup import skew_safe_join
from visitcast.operators.sizing import create_local_df
from visitcast.session import SEED
from visitcast.sources.storage import materialize

MAX_LENGTH_CLASSES = 512
_PLACEMENT_SCHEMA = dict.fromkeys(
    ["size", "first_rank", "end_rank", "per_sequence", "first_sequence"], "bigint"
)


def pack_pieces(pieces: DataFrame, sequence_length: int, seed: int = SEED) -> DataFrame:
    """Assign each piece ``(doc_id, start, length, ...)`` a zero-based ``sequence_id`` and a contiguous ``offset``.

    Pieces are never split further, so a document that fits in a sequence stays intact. Lengths are rounded up to
    one of ``MAX_LENGTH_CLASSES`` classes for planning, which bounds the plan size regardless of corpus size. Pieces
    within a class are ranked by a seeded hash. Pieces with a null or duplicate id are packed like any other, and
    empty input returns no rows. Other columns are preserved; any existing ``sequence_id`` or ``offset`` is replaced.
    """
    capacity = min(sequence_length, MAX_LENGTH_CLASSES)
    size = F.expr(
        f"(bigint(length) * {capacity} + {sequence_length - 1}) div {sequence_length} AS size"
    )
    payload = F.struct("*").alias("piece")
    row_id = F.monotonically_increasing_id().alias("row")
    piece_hash = F.xxhash64("doc_id", "start", "length").alias("name")
    sized_pieces = materialize(
        pieces.drop("sequence_id", "offset").select(
            payload, row_id, piece_hash, "length", size
        )
    )
    size_counts = dict(
        sized_pieces.groupBy("size").count().limit(capacity + 1).collect()
    )
    if not size_counts.keys() <= set(range(1, capacity + 1)):
        raise ValueError(f"Every piece must hold 1 to {sequence_length} tokens.")

    ranked = with_offsets(
        _add_tiebreaker(sized_pieces), ["size"], ["name", "row"], F.lit(1), seed
    )
    placements = F.broadcast(
        _build_placements(pieces.sparkSession, plan_cuts(size_counts, capacity))
    )
    packed = ranked.join(placements, "size").filter(
        "before >= first_rank AND before < end_rank"
    )
    packed = packed.withColumn(
        "sequence_id", F.expr("first_sequence + (before - first_rank) div per_sequence")
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        F.desc("size"), "before"
    )
    offset = F.sum("length").over(sequence_window) - F.col("length")
    return packed.select("piece.*", "sequence_id", offset.alias("offset"))


def assemble_sequences(
    packed: DataFrame, sequence_length: int, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with padded ``token_ids`` and attention-mask boundaries in ``pieces``."""
    piece = F.struct("offset", "length", "doc_id", "start", "token_ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces")
    )
    token_ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece.token_ids)
    )
    return sequences.select(
        "sequence_id",
        F.rpad(
            token_ids, 4 * sequence_length, F.lit(pad_id.to_bytes(4, "little"))
        ).alias("token_ids"),
        F.transform("pieces", lambda piece: piece.dropFields("token_ids")).alias(
            "pieces"
        ),
    )


def _add_tiebreaker(materialized_pieces: DataFrame) -> DataFrame:
    """Keep the materialized ``row`` id as a tiebreaker only for pieces with a duplicate hash (``name``).

    The id spreads any number of duplicates across tasks and keeps their ranks stable on task retries. All
    other pieces are ranked by hash alone, independent of input partitioning.
    """
    duplicate_hashes = materialize(
        materialized_pieces.groupBy("name").count().filter("count > 1")
    )
    with_counts = skew_safe_join(materialized_pieces, duplicate_hashes, ["name"], "row")
    return with_counts.withColumn(
        "row", F.when(F.col("count").isNotNull(), F.col("row"))
    ).drop("count")


def _build_placements(spark: SparkSession, plan: CuttingPlan) -> DataFrame:
    """Build a lookup table of the rank range and first sequence id for each size in each pattern."""
    piece_counts = plan.patterns * plan.copies[:, None]
    end_ranks = piece_counts.cumsum(axis=0)
    first_sequences = plan.copies.cumsum() - plan.copies
    records = [
        {
            "size": plan.sizes[size_idx],
            "first_rank": end_ranks[pattern_idx, size_idx]
            - piece_counts[pattern_idx, size_idx],
            "end_rank": end_ranks[pattern_idx, size_idx],
            "per_sequence": plan.patterns[pattern_idx, size_idx],
            "first_sequence": first_sequences[pattern_idx],
        }
        for pattern_idx, size_idx in np.argwhere(piece_counts)
    ]
    return create_local_df(spark, records, _PLACEMENT_SCHEMA)
