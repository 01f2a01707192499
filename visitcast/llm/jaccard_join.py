"""Jaccard similarity self-join of documents on word n-grams, using an LSH forest (Bawa et al., 2005).

Each tree encodes a document as a path of MinHash digits, and sorting the paths lays the tree out as a
prefix trie. Starting from the leaf, a document's prefix is shortened until a pair at the threshold collides
in at least one tree with the target recall. Prefixes are shortened further in sparse regions, where extra
recall is almost free. Documents in the same node are candidates, verified on their full n-gram sets.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitcast.llm.batches import (
    binary_values,
    lengths_to_offsets,
    ranges,
    run_starts,
    splitmix64,
    slice_text_batches,
)
from visitcast.llm.columns import document_key, document_text
from visitcast.llm.linkage import (
    SimilarityMeasure,
    deduplicate_by_fingerprint,
    find_links,
    with_connected_components,
)
from visitcast.llm.words import split_words, hash_windows, hash_words
from visitcast.operators.sieve import split_by_bloom_filter
from visitcast.session import SEED, get_parallelism
from visitcast.sources.storage import materialize

SPARSE_NODE_SIZE = 4
_SHINGLE_BATCH_SIZE = 512
_COLUMN_BATCH_SIZE = 2_048
_SIGNATURE_SCHEMA = "key struct<doc_id: bigint, text_hash: bigint>, fingerprint binary, n_bytes int, signature binary"


class LSHForest(NamedTuple):
    """LSH forest parameters: the number of ``trees``, the path ``depth`` in 16-bit digits and the target ``recall``."""

    trees: int = 32
    depth: int = 8
    recall: float = 0.9999
    seed: int = SEED

    def recall_at(self, similarity: float, prefix_length: int) -> float:
        """Return the probability that two sets with this similarity share a prefix of this length in any tree."""
        return 1 - (1 - similarity**prefix_length) ** self.trees


def cluster_by_jaccard(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Cluster documents by linking those whose word n-gram sets have Jaccard similarity of at least ``threshold``.

    Returns one row per input row with ``key``, ``doc_id``, ``n_links`` (the number of other rows linked to it,
    including duplicates), ``class_id`` (the smallest id in its connected component) and ``kept`` (whether it is
    the cluster's first document). Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than
    one n-gram counts as a single n-gram; null or blank texts are never linked. Rows with null or duplicate ids
    are linked normally; null ids sort last, and rows with the same id and text get the same result. Other
    columns are ignored, and empty input returns no rows.

    Exact duplicates and tight near-duplicate clusters take linear time. Loose clusters need an all-pairs
    comparison to count links, which runs in bounded tiles distributed across executors.
    """
    if forest.recall_at(threshold, 1) < forest.recall:
        raise ValueError(
            f"{forest.trees} trees cannot reach a recall of {forest.recall} at {threshold}."
        )
    keyed_texts = documents.select(document_key(), document_text())
    signatures = materialize(
        keyed_texts.mapInArrow(
            partial(_compute_signatures, shingle_words=shingle_words, forest=forest),
            _SIGNATURE_SCHEMA,
        )
    )
    rows = signatures.withColumn(
        "id", F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")
    )
    items = deduplicate_by_fingerprint(rows)

    def with_text(tile_rows: DataFrame) -> DataFrame:
        return tile_rows.join(
            split_by_bloom_filter(keyed_texts, tile_rows, "key")[0].dropDuplicates(
                ["key"]
            ),
            "key",
        )

    measure = SimilarityMeasure(
        ["key"],
        with_text,
        partial(_jaccard, shingle_words),
        threshold,
        (1 + threshold) / 2 + 1e-12,
    )
    links = find_links(
        items, materialize(_candidate_buckets(items, threshold, forest)), measure
    )
    return with_connected_components(
        rows.select("id", "fingerprint"), items, links
    ).selectExpr(
        "id.key",
        "id.key.doc_id",
        "class_id.key.doc_id AS class_id",
        "n_links",
        "id = class_id AS kept",
    )


def deduplicate_by_cluster(documents: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep one input row, unchanged, for each cluster from :func:`cluster_by_jaccard`."""
    linked_keys = materialize(
        clusters.filter("n_links > 0").select("key", "kept").distinct()
    )
    candidates, unlinked = split_by_bloom_filter(
        documents.select(document_key(), F.struct("*").alias("document")),
        linked_keys,
        "key",
    )
    retained = candidates.join(linked_keys, "key", "left").filter("kept IS NOT FALSE")
    numbered = retained.withColumn(
        "copy", F.row_number().over(Window.partitionBy("key").orderBy("kept"))
    )
    deduplicated = numbered.filter("copy = 1 OR kept IS NULL")
    return unlinked.select("document.*").union(deduplicated.select("document.*"))


def _shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit n-gram hashes of each text."""
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that a short text still produces one full n-gram.
    starts = words.offsets[:-1] + shingle_words * np.arange(len(texts))
    padded = np.zeros(len(words.codes) + shingle_words * len(texts), np.uint64)
    padded[ranges(starts, words.lengths)] = hash_words(words.vocabulary)[0][words.codes]
    shingle_counts = np.maximum(words.lengths - shingle_words + 1, words.lengths > 0)
    hashes = hash_windows(padded, ranges(starts, shingle_counts), shingle_words)
    for start, end in pairwise(lengths_to_offsets(shingle_counts)):
        sorted_hashes = np.sort(hashes[start:end])
        yield sorted_hashes[run_starts(sorted_hashes)]


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], shingle_words: int, forest: LSHForest
) -> Iterator[pa.RecordBatch]:
    # Multiplying by an odd number permutes the 32-bit values, which are already random.
    multipliers = (
        np.random.default_rng(forest.seed).integers(
            1 << 32, size=forest.trees * forest.depth, dtype="u4"
        )
        | 1
    )

    def compute_fingerprint_and_signature(
        shingles: np.ndarray,
    ) -> tuple[bytes | None, bytes | None]:
        if not len(shingles):
            return None, None
        values = shingles.astype(np.uint32)[:, None]
        min_hashes = np.full(len(multipliers), 0xFFFFFFFF, np.uint32)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            np.minimum(
                min_hashes,
                (values[start : start + _SHINGLE_BATCH_SIZE] * multipliers).min(axis=0),
                out=min_hashes,
            )
        return xxhash.xxh3_128_digest(shingles), min_hashes.astype("<u2").tobytes()

    for batch in slice_text_batches(batches):
        fingerprints, signatures = zip(
            *map(
                compute_fingerprint_and_signature,
                _shingle_sets(batch["text"], shingle_words),
            ),
            strict=True,
        )
        columns = [
            pa.array(fingerprints, "binary"),
            pc.binary_length(batch["text"]),
            pa.array(signatures, "binary"),
        ]
        yield pa.record_batch(
            [batch["key"], *columns], ["key", "fingerprint", "n_bytes", "signature"]
        )


def _candidate_buckets(
    items: DataFrame, threshold: float, forest: LSHForest
) -> DataFrame:
    """Return ``(bucket, item)`` rows for items whose final trie node may contain other items.

    The range partitioning key includes the item, so even a leaf holding a third of the corpus causes no skew.
    """
    path_bytes = 2 * forest.depth
    trees = items.select(
        "item",
        "signature",
        F.explode(F.sequence(F.lit(0), F.lit(forest.trees - 1))).alias("tree"),
    )
    paths = trees.selectExpr(
        f"substring(signature, tree * {path_bytes} + 1, {path_bytes}) AS path",
        "tree",
        "item",
    )
    # Hashing the tree and first digit into one key keeps each subtree contiguous and is cheap to sort on.
    paths = paths.select(
        F.xxhash64("tree", F.substring("path", 1, 2)).alias("root"), "path", "item"
    )
    partitioned = paths.repartitionByRange(
        get_parallelism(items.sparkSession), *paths.columns
    )
    return partitioned.sortWithinPartitions(*paths.columns).mapInArrow(
        lambda batches: (
            _shorten_prefixes(batch, threshold, forest) for batch in batches
        ),
        "bucket bigint, item bigint",
    )


def _shorten_prefixes(
    paths: pa.RecordBatch, threshold: float, forest: LSHForest
) -> pa.RecordBatch:
    """Shorten the prefixes in a batch of sorted paths, where each trie node is a run of consecutive rows.

    The first and last nodes may continue in another batch, so they are never treated as sparse or singletons.
    """
    digits = binary_values(paths["path"], np.dtype("<u2")).reshape(-1, forest.depth)
    roots = paths["root"].to_numpy()
    common_prefix_lengths = np.logical_and.accumulate(
        digits[1:] == digits[:-1], axis=1
    ).sum(axis=1) * (roots[1:] == roots[:-1])

    def get_node_sizes(length: int) -> np.ndarray:
        node_ids = lengths_to_offsets(common_prefix_lengths < length)
        return np.where(
            (node_ids == 0) | (node_ids == node_ids[-1]),
            np.inf,
            np.bincount(node_ids)[node_ids],
        )

    prefix_lengths = np.full(len(digits), forest.depth)
    bucket_sizes = get_node_sizes(forest.depth)
    for length in range(forest.depth - 1, 0, -1):
        node_sizes = get_node_sizes(length)
        below_target_recall = forest.recall_at(threshold, length + 1) < forest.recall
        should_shorten = below_target_recall | (
            (node_sizes <= SPARSE_NODE_SIZE) & (2 * length >= forest.depth)
        )
        if not should_shorten.any():
            break
        prefix_lengths[should_shorten], bucket_sizes[should_shorten] = (
            length,
            node_sizes[should_shorten],
        )

    rows = np.flatnonzero(bucket_sizes > 1)
    bucket = roots[rows].view(np.uint64)
    for position in range(forest.depth):
        bucket = np.where(
            position < prefix_lengths[rows],
            splitmix64(bucket + digits[rows, position]),
            bucket,
        )
    return pa.record_batch(
        {"bucket": bucket.view(np.int64), "item": paths["item"].take(rows)}
    )


def _jaccard(shingle_words: int, left: pa.Table, right: pa.Table) -> np.ndarray:
    """Compute exact pairwise Jaccard similarity by multiplying incidence matrices of the shared n-grams."""
    texts = (
        left["text"].chunks
        if left is right
        else [*left["text"].chunks, *right["text"].chunks]
    )
    shingle_sets = list(_shingle_sets(pa.concat_arrays(texts), shingle_words))
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    doc_freqs = np.diff(run_starts(shingles[order]), append=len(order))
    doc_indices = np.repeat(np.arange(len(sizes)), sizes)[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]

    intersections = np.zeros((len(left), len(right)))
    offsets = lengths_to_offsets(doc_freqs)
    for start in range(0, len(doc_freqs), _COLUMN_BATCH_SIZE):
        counts = doc_freqs[start : start + _COLUMN_BATCH_SIZE]
        incidence = np.zeros((len(sizes), len(counts)), np.float32)
        incidence[
            doc_indices[offsets[start] : offsets[start + len(counts)]],
            np.repeat(np.arange(len(counts)), counts),
        ] = 1
        intersections += incidence[: len(left)] @ incidence[-len(right) :].T
    return intersections / (
        sizes[: len(left), None] + sizes[-len(right) :] - intersections
    )
