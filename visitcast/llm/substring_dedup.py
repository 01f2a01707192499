"""Exact substring deduplication across documents, using difference-cover anchors.

A difference cover is a set of remainders modulo a period such that any two positions can be shifted into the
set by a common offset smaller than the period. Anchors are short n-grams that start only at positions in the
cover. Two equal windows therefore share an anchor regardless of their offsets in their documents, and with
the cover {0, 1, 3} modulo 7 only three of every seven positions are hashed and shuffled.

Anchors shared by multiple documents are then extended to the full windows around them, and those are
compared. Neither stage generates document pairs.
"""

import math
from collections.abc import Callable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitcast.llm.batches import (
    binary_column,
    binary_values,
    list_column,
    lengths_to_offsets,
    ranges,
    run_starts,
    slice_text_batches,
)
from visitcast.llm.columns import document_key, document_text
from visitcast.llm.words import Words, split_words, hash_windows, hash_words
from visitcast.session import get_parallelism

TEXT_BYTES_PER_BUCKET = 16 << 20
MAX_PERIOD = 31

# An anchor hash collision only costs an extra window comparison, so anchors use a shorter hash than windows.
# Separate hash bits select the bucket and bucket size is bounded, so the collision rate does not grow with the corpus.
_ANCHOR = np.dtype("<u4")
_WINDOW = np.dtype("<u8")
_OWNER_DTYPE = np.dtype([("text_hash", "<i8"), ("doc_id", "<i8"), ("count", "<i4")])
_CELL_SCHEMA = (
    "bucket int, owners binary, low_halves binary, high_halves binary, hashes binary"
)
_MARKED_SCHEMA = "key struct<doc_id: bigint, text_hash: bigint>, marks binary"
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, "
    "removed_spans array<struct<start: bigint, end: bigint>>, kept_text string"
)


class DifferenceCover(NamedTuple):
    """Every remainder modulo ``period`` is the difference of two of the ``remainders``."""

    period: int
    remainders: tuple[int, ...]


class _Places(NamedTuple):
    """N-gram occurrences, stored as word ``positions`` in the documents ``keys[owner]``."""

    keys: np.ndarray
    owner: np.ndarray
    positions: np.ndarray

    @classmethod
    def unpacked(cls, cells: pa.Table) -> "_Places":
        keys = binary_values(cells["owners"], _OWNER_DTYPE)
        low, high = (
            binary_values(cells[name], np.dtype("<u2"))
            for name in ("low_halves", "high_halves")
        )
        return cls(
            keys,
            np.arange(len(keys), dtype=np.int32).repeat(keys["count"]),
            high.astype(np.int32) << 16 | low,
        )

    def only(self, rows: np.ndarray) -> "_Places":
        return _Places(self.keys, self.owner[rows], self.positions[rows])

    def packed(
        self, bucket_ids: np.ndarray, hashes: np.ndarray | None = None
    ) -> pa.RecordBatch:
        """Serialize to one row per bucket, run-length encoding keys and grouping zero bytes for better compression."""
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))),
            kind="stable",
        )
        bucket_ids, (_, doc_idx, positions) = bucket_ids[order], self.only(order)
        offsets = np.append(run_starts(bucket_ids), len(order))
        doc_starts = run_starts(bucket_ids, doc_idx)
        doc_keys = self.keys.take(doc_idx[doc_starts])
        doc_keys["count"] = np.diff(doc_starts, append=len(order))
        return pa.record_batch(
            {
                "bucket": bucket_ids[offsets[:-1]].astype(np.int32),
                "owners": binary_column(doc_keys, np.searchsorted(doc_starts, offsets)),
                "low_halves": binary_column(positions.astype("<u2"), offsets),
                "high_halves": binary_column((positions >> 16).astype("<u2"), offsets),
                "hashes": (
                    pa.nulls(len(offsets) - 1, "binary")
                    if hashes is None
                    else binary_column(hashes[order], offsets)
                ),
            }
        )

    def packed_by_document(self, n_buckets: int) -> pa.RecordBatch:
        return self.packed(
            ((self.keys["text_hash"] + self.keys["doc_id"]) % n_buckets)[self.owner]
        )


def find_difference_cover(period: int) -> DifferenceCover:
    """Find a minimum-size difference cover by exhaustive search."""
    subsets = (
        (0, *rest)
        for size in range(period)
        for rest in combinations(range(1, period), size)
    )
    return DifferenceCover(
        period,
        next(
            s
            for s in subsets
            if len({(a - b) % period for a in s for b in s}) == period
        ),
    )


def remove_repeated_passages(documents: DataFrame, window: int = 13) -> DataFrame:
    """Remove every word covered by a ``window``-word n-gram that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared on the original input, without normalization. Each input
    row yields ``doc_id``, ``n_words``, ``n_removed``, ``removed_spans`` (half-open ``[start, end)`` word ranges)
    and ``kept_text`` (the remaining words, joined by single spaces). Null or empty text has no words. Rows that
    share an id are not deduplicated against each other, and rows with a null id are excluded from matching.
    Other columns are ignored, and empty input returns no rows.
    """
    cover = find_difference_cover(min((window + 1) // 2, MAX_PERIOD))
    keyed_df = documents.select(document_key(), document_text())
    text_bytes = keyed_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(
        get_parallelism(documents.sparkSession),
        math.ceil(text_bytes / TEXT_BYTES_PER_BUCKET),
    )
    anchor_matcher = _NgramMatcher(
        _ANCHOR, n_buckets, lambda doc_id, min_id, max_id: min_id < max_id
    )
    window_matcher = _NgramMatcher(
        _WINDOW, n_buckets, lambda doc_id, min_id, max_id: min_id < doc_id
    )

    def emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length = window - cover.period + 1
        for batch in slice_text_batches(batches):
            batch = batch.filter(batch["key"].field("doc_id").is_valid())
            words = split_words(batch["text"])
            positions, words_left = _get_word_positions(words)
            in_cover = np.isin(np.arange(cover.period), cover.remainders)[
                positions % cover.period
            ]
            yield from anchor_matcher.deal(
                batch, words, np.flatnonzero(in_cover & (words_left >= length)), length
            )

    def emit_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = split_words(batch["text"])
            has_anchor = _build_coverage_mask(
                _unpack_marks(batch, words)[::-1], cover.period
            )[::-1]
            yield from window_matcher.deal(
                batch,
                words,
                np.flatnonzero(has_anchor & (_get_word_positions(words)[1] >= window)),
                window,
            )

    # Both joins reuse the same shuffle of the document text.
    shared_anchors_df = anchor_matcher.mark(
        keyed_df.mapInArrow(emit_anchors, _CELL_SCHEMA)
    )
    duplicates_df = window_matcher.mark(
        keyed_df.join(shared_anchors_df, "key").mapInArrow(emit_windows, _CELL_SCHEMA)
    )
    return keyed_df.join(duplicates_df, "key", "left").mapInArrow(
        lambda batches: (
            _remove_marked_spans(batch, window) for batch in slice_text_batches(batches)
        ),
        _RESULT_SCHEMA,
    )


class _NgramMatcher(NamedTuple):
    """Groups n-grams by hash and marks the occurrences that satisfy ``wanted(doc_id, min_id, max_id)``."""

    hash_type: np.dtype
    buckets: int
    wanted: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

    def deal(
        self, batch: pa.RecordBatch, words: Words, starts: np.ndarray, length: int
    ) -> Iterator[pa.RecordBatch]:
        """Hash the ``length``-word n-gram at each start position and assign it to a bucket.

        Matches within the batch are marked map-side, and only the batch's lowest-id document for each n-gram
        is sent to that n-gram's bucket. This prevents common passages from causing skew.
        """
        keys = np.zeros(len(batch), _OWNER_DTYPE)
        for name in ("doc_id", "text_hash"):
            keys[name] = batch["key"].field(name).to_numpy()
        doc_idx = np.arange(len(batch), dtype=np.int32).repeat(words.lengths)[starts]
        occurrences = _Places(keys, doc_idx, starts - words.offsets[doc_idx])
        doc_ids = keys["doc_id"][doc_idx]
        match_hashes, bucket_hashes = (
            hash_windows(half[words.codes], starts, length)
            for half in hash_words(words.vocabulary)
        )
        min_ids, max_ids = _min_max_ids_by_hash(bucket_hashes, doc_ids)
        is_first = doc_ids == min_ids
        yield occurrences.only(
            self.wanted(doc_ids, min_ids, max_ids)
        ).packed_by_document(self.buckets)
        yield occurrences.only(is_first).packed(
            bucket_hashes[is_first] % self.buckets,
            match_hashes[is_first].astype(self.hash_type),
        )

    def mark(self, cells: DataFrame) -> DataFrame:
        """Reduce the output of :meth:`deal` to each document's ``key`` and ``marks``, a bitmap of matched positions."""

        def match_bucket(bucket: pa.Table) -> pa.Table:
            local_matches = bucket.filter(bucket["hashes"].is_null())
            candidates = bucket.drop_null()
            occurrences = _Places.unpacked(candidates)
            doc_ids = occurrences.keys["doc_id"][occurrences.owner]
            is_match = self.wanted(
                doc_ids,
                *_min_max_ids_by_hash(
                    binary_values(candidates["hashes"], self.hash_type), doc_ids
                )
            )
            matches = pa.table(
                occurrences.only(is_match).packed_by_document(self.buckets)
            )
            return pa.concat_tables([matches, local_matches], promote_options="default")

        for step, schema in [
            (match_bucket, _CELL_SCHEMA),
            (_build_bitmaps, _MARKED_SCHEMA),
        ]:
            cells = (
                cells.repartitionById(self.buckets, "bucket")
                .groupBy("bucket")
                .applyInArrow(step, schema)
            )
        return cells


def _min_max_ids_by_hash(
    hashes: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each record, the minimum and maximum document id among records with the same hash."""
    order = np.argsort(hashes)
    sizes = np.diff(run_starts(hashes[order]), append=len(order))
    order = order[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    min_ids, max_ids = doc_ids.copy(), doc_ids.copy()
    for result, reducer in [(min_ids, np.minimum), (max_ids, np.maximum)]:
        result[order] = reducer.reduceat(
            doc_ids[order], lengths_to_offsets(sizes)[:-1]
        ).repeat(sizes)
    return min_ids, max_ids


def _build_bitmaps(cells: pa.Table) -> pa.Table:
    keys, key_idx, positions = _Places.unpacked(cells)
    order = np.lexsort([keys["text_hash"], keys["doc_id"]])
    doc_starts = run_starts(keys["doc_id"][order], keys["text_hash"][order])
    key_to_doc = np.empty(len(keys), np.int32)
    key_to_doc[order] = np.arange(len(doc_starts)).repeat(
        np.diff(doc_starts, append=len(keys))
    )
    doc_idx = key_to_doc[key_idx]
    sizes = np.zeros(len(doc_starts), np.int32)
    np.maximum.at(sizes, doc_idx, positions // 8 + 1)
    offsets = lengths_to_offsets(sizes)
    bits = np.zeros(8 * offsets[-1], bool)
    bits[8 * offsets[doc_idx] + positions] = True
    key = pa.record_batch(
        {name: keys[name][order[doc_starts]] for name in ("doc_id", "text_hash")}
    ).to_struct_array()
    return pa.table({"key": key, "marks": binary_column(np.packbits(bits), offsets)})


def _remove_marked_spans(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = split_words(batch["text"])
    is_removed = _build_coverage_mask(_unpack_marks(batch, words), window)
    kept_offsets = lengths_to_offsets(~is_removed)[words.offsets]
    kept_words = list_column(
        words.vocabulary.take(words.codes[~is_removed]), kept_offsets
    )

    removed_idx = np.flatnonzero(is_removed)
    doc_idx = np.searchsorted(words.offsets, removed_idx, "right") - 1
    span_offsets = run_starts(doc_idx, removed_idx - np.arange(len(removed_idx)))
    start = removed_idx[span_offsets] - words.offsets[doc_idx[span_offsets]]
    spans = pa.record_batch(
        {"start": start, "end": start + np.diff(span_offsets, append=len(removed_idx))}
    ).to_struct_array()
    return pa.record_batch(
        {
            "doc_id": batch["key"].field("doc_id"),
            "n_words": words.lengths,
            "n_removed": words.lengths - np.diff(kept_offsets),
            "removed_spans": list_column(
                spans, np.searchsorted(doc_idx[span_offsets], np.arange(len(batch) + 1))
            ),
            "kept_text": pc.binary_join(kept_words, pa.scalar(b" ")).view(pa.string()),
        }
    )


def _get_word_positions(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's position in its text and the number of words remaining, including itself."""
    positions = ranges(np.zeros_like(words.lengths), words.lengths)
    return positions, np.repeat(words.lengths, words.lengths) - positions


def _unpack_marks(batch: pa.RecordBatch, words: Words) -> np.ndarray:
    """Unpack the per-row ``marks`` bitmaps into a boolean mask over all words."""
    marks = batch["marks"].fill_null(b"")
    set_bits = np.flatnonzero(np.unpackbits(binary_values(marks, np.dtype("u1"))))
    bit_offsets = 8 * lengths_to_offsets(pc.binary_length(marks).to_numpy())
    is_marked = np.zeros(len(words.codes), bool)
    is_marked[
        set_bits
        + np.repeat(
            (words.offsets - bit_offsets)[:-1],
            np.diff(np.searchsorted(set_bits, bit_offsets)),
        )
    ] = True
    return is_marked


def _build_coverage_mask(is_marked: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions covered by a span of ``length`` starting at any marked position."""
    is_covered = is_marked.copy()
    for shift in range(1, length):
        is_covered[shift:] |= is_marked[:-shift]
    return is_covered
