"""Interleave sources at target weights with Pfair scheduling (Baruah et al., 1996), using only DataFrame functions.

Each source is a stream of shuffled documents, split into equal-sized blocks, and the mixture is a sequence of
slots that hold one block each. Block ``j`` of a source with weight ``w`` is released at slot ``floor(j / w)``
and due before slot ``ceil((j + 1) / w)``. Each slot is assigned to the released block with the earliest deadline,
so after any ``t`` slots the source's allocation differs from ``w * t`` by less than one.

Weights are integer shares of a period, after which the schedule repeats. The period may be as long as the
mixture, so it is computed in parallel chunks. The result is exact, because the order in which blocks were
scheduled no longer affects the state once they are all due: a chunk only needs to look back by the longest
release-to-deadline window.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitcast.llm.columns import document_key, document_text
from visitcast.llm.offsets import with_offsets
from visitcast.operators.lookup import skew_safe_join
from visitcast.session import SEED, get_parallelism
from visitcast.sources.storage import materialize

BLOCK_SIZE = 16_384
MAX_SOURCES = 1_000
MIN_WEIGHT = Fraction(1, 10_000)
STRETCH_SLOTS = 4_096

_MAX_PERIOD = 10**15
_SHUFFLE_KEYS = ["epoch", "key", "source"]

# A stream's lead is the number of blocks by which it exceeds its ideal allocation, scaled by the period.
_EARLIEST_DEADLINE_FIRST = """
    aggregate(
        sequence(run_up_slot, last_slot),
        named_struct('leads', leads, 'turns', cast(array() AS array<struct<stream: int, lead: bigint>>)),
        (state, slot) -> transform(
            array(array_min(transform(shares, (share, stream) -> if(
                state.leads[stream] < share,
                struct((state.leads[stream] + period + share - 1) div share AS slots_left, stream AS stream),
                NULL))).stream),
            winner -> named_struct(
                'leads', transform(state.leads, (lead, i) -> lead - shares[i] + if(i = winner, period, 0)),
                'turns', if(
                    slot < first_slot,
                    state.turns,
                    array_append(state.turns, named_struct('stream', winner, 'lead', state.leads[winner])))))[0],
        state -> state.turns)
"""


def compute_damped_quotas(
    documents: DataFrame, exponent: float = 0.5, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each ``source`` with its ``size`` and a character ``quota`` that keeps large sources from dominating.

    A source no larger than the mean is used in full. One that is ``x`` times the mean gets ``x ** exponent``
    times the mean, rounded up to whole blocks. The mean covers all sources, with null counted as one source.
    """
    source_sizes = materialize(
        documents.groupBy(_source_column()).agg(F.sum(_size()).alias("size"))
    )
    mean_size = source_sizes.agg(F.avg("size")).first()[0] or 1.0
    quota_blocks = F.ceil(
        mean_size * (F.col("size") / mean_size) ** exponent / block_size
    )
    return source_sizes.withColumn("quota", F.least("size", quota_blocks * block_size))


def compute_quota_weights(
    quotas: DataFrame, block_size: int = BLOCK_SIZE
) -> dict[str | None, int]:
    """Return target weights, in blocks, large enough to cover every source's quota.

    To bound the rows collected to the driver, null and all sources beyond the ``MAX_SOURCES`` largest share the key
    ``None``, weighted by the sum of their quotas. Pass the quotas to :func:`mix_sources` to enforce them per source.
    """
    top_sources = quotas.dropna().orderBy(F.desc("size"), "source").limit(MAX_SOURCES)
    quota_by_source = {row.source: row.quota for row in top_sources.collect()}
    if remaining_quota := (quotas.agg(F.sum("quota")).first()[0] or 0) - sum(
        quota_by_source.values()
    ):
        quota_by_source[None] = remaining_quota
    return {
        name: math.ceil(quota / block_size) for name, quota in quota_by_source.items()
    }


def compute_damped_weights(
    documents: DataFrame, exponent: float = 0.5, block_size: int = BLOCK_SIZE
) -> dict[str | None, int]:
    """Return target weights by applying :func:`compute_quota_weights` to :func:`compute_damped_quotas`."""
    return compute_quota_weights(
        compute_damped_quotas(documents, exponent, block_size), block_size
    )


def get_effective_weights(
    weights: Mapping[str | None, float],
) -> dict[str | None, Fraction]:
    """Return the positive weights, clamped to at least ``MIN_WEIGHT`` of their sum to bound the scheduling window."""
    exact_weights = {
        name: Fraction(str(weight)) for name, weight in weights.items() if weight > 0
    }
    weight_floor = MIN_WEIGHT * sum(exact_weights.values())
    return {name: max(weight, weight_floor) for name, weight in exact_weights.items()}


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float],
    n_blocks: int,
    block_size: int = BLOCK_SIZE,
    max_epochs: int = 1,
    seed: int = SEED,
    quotas: DataFrame | None = None,
) -> DataFrame:
    """Schedule a mixture of ``n_blocks`` blocks, returning one row per document piece, split at block boundaries.

    A document's size is its character count plus one separator, so a null or empty text has size 1. A piece
    spans ``length`` characters from ``start`` of document ``key`` in the given ``epoch`` of its ``source``. It
    begins at ``block_offset`` in the source's ``block``, which has a ``release``, a ``deadline`` and a ``slot``.
    ``selected`` indicates whether that slot is in the mixture; every document appears in the output at least once.

    The ``None`` weight is shared by null and unlisted sources. Sources without a positive weight get no slots,
    and a source that has exhausted ``max_epochs`` leaves its remaining slots empty. ``weight`` is the source's
    normalised weight from :func:`get_effective_weights`, exact to 15 decimals regardless of mixture length.
    Deadline ties are broken by source name. Rows are deduplicated on id, text and source, other columns are
    ignored, and empty input returns no rows.

    A ``source`` with a row in ``quotas`` contributes only the first ``quota`` characters of its shuffled documents,
    even if it shares its weight. Its surplus is listed once, in blocks released after the end of the mixture.
    """
    names, shares = _compute_integer_shares(weights)
    period = sum(shares)
    doc_sizes = materialize(
        documents.select(
            document_key(), _source_column(), _size().alias("size")
        ).distinct()
    )
    source_index = (
        F.nullif(
            F.array_position(F.lit(names).cast("array<string>"), F.col("source")),
            F.lit(0),
        )
        - 1
    )
    stream_id = F.coalesce(
        source_index, F.lit(names.index(None) if None in names else -1)
    ).cast("int")
    streams = _split_at_quotas(doc_sizes, quotas, seed).withColumn("stream", stream_id)
    streams = streams.withColumn(
        "share", F.get(F.lit(shares).cast("array<bigint>"), "stream")
    )

    target_size = F.expr(
        f"(share * {n_blocks}BD + {period - 1}) div {max(period, 1)} * {block_size}"
    )
    pieces = _split_into_blocks(
        _assign_stream_offsets(streams, target_size, max_epochs, seed), block_size
    )
    n_slots = min(
        period,
        max(n_blocks, _compute_last_deadline(streams, target_size, period, block_size)),
    )
    slots = materialize(_build_schedule(documents.sparkSession, shares, n_slots))
    scheduled = skew_safe_join(
        pieces.withColumn("turn", F.expr("block % share")),
        slots,
        ["stream", "turn"],
        "block",
    )
    slot_expr = f"block div share * {period} + period_slot"
    return scheduled.selectExpr(
        *("key", "source", "epoch", "start", "length", "block", "block_offset"),
        f"coalesce(try_divide(share, {period}), 0D) AS weight",
        f"block * {period}BD div share AS release",
        f"((block + 1) * {period}BD + share - 1) div share AS deadline",
        f"{slot_expr} AS slot",
        f"coalesce({slot_expr} < {n_blocks}, false) AS selected",
    ).filter("selected OR epoch = 0")


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")


def _size() -> Column:
    return F.coalesce(F.length(document_text()), F.lit(0)).cast("bigint") + 1


def _compute_integer_shares(
    weights: Mapping[str | None, float],
) -> tuple[list[str | None], list[int]]:
    """Return the sorted source names, positive weights first, and the slots per period for each positive weight."""
    names = sorted(
        weights, key=lambda name: (not weights[name] > 0, name is None, name)
    )
    if len(names) > MAX_SOURCES + 1:
        raise ValueError(
            f"At most {MAX_SOURCES} sources can have a weight of their own."
        )
    effective_weights = get_effective_weights(weights)
    ordered_weights = [
        effective_weights[name] for name in names if name in effective_weights
    ]
    total = sum(ordered_weights)
    period = min(
        math.lcm(*((weight / total).denominator for weight in ordered_weights)),
        _MAX_PERIOD,
    )
    return names, [round(weight / total * period) for weight in ordered_weights]


def _split_at_quotas(
    doc_sizes: DataFrame, quotas: DataFrame | None, seed: int
) -> DataFrame:
    """Split documents into within-quota and ``surplus`` parts, each ``size`` characters from offset ``skipped``."""
    if quotas is None:
        return doc_sizes.selectExpr("*", "false AS surplus", "0L AS skipped")
    # Wrap the source in a struct to make the join key null-safe.
    join_key = F.struct("source").alias("member")
    keyed_docs = doc_sizes.select("*", join_key, F.lit(0).alias("epoch"))
    docs_with_quota = skew_safe_join(
        keyed_docs, quotas.select(join_key, "quota"), ["member"], "key"
    )
    doc_offsets = with_offsets(
        docs_with_quota, ["member"], _SHUFFLE_KEYS, F.col("size"), seed
    )
    parts = doc_offsets.withColumn(
        "taken", F.expr("greatest(least(size, quota - before), 0)")
    ).selectExpr(
        "key",
        "source",
        "stack(2, false, 0L, taken, true, taken, size - taken) AS (surplus, skipped, size)",
    )
    return materialize(parts.filter("size > 0"))


def _compute_stream_extents(streams: DataFrame, target_size: Column) -> DataFrame:
    """Return each stream's per-epoch ``stream_size``, ``surplus_start`` and ``surplus_size``."""
    totals = streams.groupBy("stream", "share").agg(
        F.expr("sum(if(surplus, 0, size)) AS stream_size"),
        F.expr("sum(if(surplus, size, NULL)) AS surplus_size"),
    )
    return totals.withColumn("surplus_start", F.greatest(target_size, "stream_size"))


def _compute_last_deadline(
    streams: DataFrame, target_size: Column, period: int, block_size: int
) -> int:
    """Return the slot by which all weighted streams are fully scheduled. Collects one row per weighted stream."""
    extents = _compute_stream_extents(streams.dropna(subset="share"), target_size)
    stream_ends = extents.selectExpr(
        "share", "coalesce(surplus_start + surplus_size, stream_size)"
    ).collect()
    return max(
        (
            math.ceil(end / block_size) * period // share + 1
            for share, end in stream_ends
        ),
        default=0,
    )


def _build_schedule(spark: SparkSession, shares: list[int], n_slots: int) -> DataFrame:
    """Map each ``(stream, turn)`` to its ``period_slot`` for the first ``n_slots`` slots.

    Each chunk's warm-up starts from a state in which exactly the blocks released before its ``cutoff``
    (one maximum window before the chunk) have been scheduled.
    """
    period = sum(shares)
    n_chunks = math.ceil(n_slots / STRETCH_SLOTS)
    max_window = period // min(shares, default=1) + 1
    chunks = spark.range(
        0, n_slots, STRETCH_SLOTS, min(max(n_chunks, 1), get_parallelism(spark))
    ).select(
        F.col("id").alias("first_slot"),
        (F.least(F.col("id") + STRETCH_SLOTS, F.lit(n_slots)) - 1).alias("last_slot"),
        F.greatest(F.col("id") - max_window, F.lit(0))
        .cast("decimal(19)")
        .alias("cutoff"),
        F.lit(shares).cast("array<bigint>").alias("shares"),
        F.lit(period).cast("bigint").alias("period"),
    )
    for column_name, sql_expr in {
        "served": "transform(shares, share -> (share * cutoff + period - 1) div period)",
        "run_up_slot": "aggregate(served, 0L, (total, blocks) -> total + blocks)",
        "leads": "zip_with(served, shares, (blocks, share) -> "
        "bigint(cast(blocks AS decimal(19)) * period - cast(share AS decimal(19)) * run_up_slot))",
    }.items():
        chunks = chunks.withColumn(column_name, F.expr(sql_expr))
    return chunks.selectExpr(
        "*", f"posexplode({_EARLIEST_DEADLINE_FIRST}) AS (step, won)"
    ).selectExpr(
        "won.stream",
        "(cast(shares[won.stream] AS decimal(19)) * (first_slot + step) + won.lead) div period AS turn",
        "first_slot + step AS period_slot",
    )


def _assign_stream_offsets(
    streams: DataFrame, target_size: Column, max_epochs: int, seed: int
) -> DataFrame:
    """Reshuffle each stream for each epoch needed to reach ``target_size``, adding document offsets as ``place``."""
    extents = F.broadcast(_compute_stream_extents(streams, target_size).drop("share"))
    epochs_needed = F.greatest(
        F.ceil(F.try_divide(target_size, "stream_size")), F.lit(1)
    )
    n_epochs = (
        F.when(F.col("surplus"), 1)
        .otherwise(F.least(epochs_needed, F.lit(max_epochs)))
        .cast("int")
    )
    epoch_docs = streams.join(extents, "stream").withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), n_epochs - 1))
    )
    doc_offsets = with_offsets(
        epoch_docs, ["stream", "epoch", "surplus"], _SHUFFLE_KEYS, F.col("size"), seed
    )
    return doc_offsets.withColumn(
        "place", F.expr("if(surplus, surplus_start, epoch * stream_size) + before")
    )


def _split_into_blocks(doc_offsets: DataFrame, block_size: int) -> DataFrame:
    block_index = F.expr(
        f"explode(sequence(place div {block_size}, (place + size - 1) div {block_size}))"
    )
    piece_start = F.greatest("place", F.col("block") * block_size)
    piece_end = F.least(
        F.col("place") + F.col("size"), (F.col("block") + 1) * block_size
    )
    start_in_doc = F.col("skipped") + piece_start - F.col("place")
    return doc_offsets.withColumn("block", block_index).withColumns(
        {
            "start": start_in_doc,
            "length": piece_end - piece_start,
            "block_offset": piece_start % block_size,
        }
    )
