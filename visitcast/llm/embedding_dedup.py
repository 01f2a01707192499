"""Detect near-duplicate vectors with multiprobe cross-polytope LSH (Andoni et al., 2015).

Each vector is pseudo-randomly rotated using sign flips and fast Hadamard transforms, then hashed to its
nearest signed axis. Several such hashes form a bucket key. Each vector probes the next most likely buckets
as well as its primary bucket, so few hash tables are needed. Candidate pairs that share a bucket are
verified by cosine similarity in double precision.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitcast.llm.batches import (
    list_column,
    max_list_length,
    padded_matrix,
    splitmix64,
)
from visitcast.llm.columns import is_finite_vector
from visitcast.llm.linkage import (
    SimilarityMeasure,
    deduplicate_by_fingerprint,
    find_links,
    with_connected_components,
)
from visitcast.operators.lookup import skew_safe_join
from visitcast.session import SEED
from visitcast.sources.storage import materialize

PROBES = 8
_CANDIDATE_AXES = 4
_MIN_WIDTH = 32
_BUCKETS_PER_VECTOR = 256
_CALIBRATION_PAIRS = 2_000
_MAX_VALUES_PER_BATCH = 1 << 17


class CrossPolytopeIndex(NamedTuple):
    """An LSH index with ``tables`` hash tables, each combining ``polytopes`` hashes into a bucket key."""

    tables: int
    polytopes: int
    seed: int

    def buckets(self, vectors: np.ndarray, table_index: int) -> np.ndarray:
        """Return the ``PROBES`` most likely buckets for each unit vector in one table, primary bucket first."""
        columns = np.zeros(
            (_padded_dimension(vectors.shape[1]), len(vectors)), np.float32
        )
        columns[: vectors.shape[1]] = vectors.T
        buckets = splitmix64(np.full((len(vectors), 1), table_index, np.uint64))
        costs = np.zeros(buckets.shape, np.float32)
        for polytope in range(self.polytopes):
            axes, gaps = _nearest_axes(
                _random_rotation(
                    columns, np.random.default_rng([self.seed, table_index, polytope])
                )
            )
            buckets = (buckets[:, :, None] + axes[:, None, :]).reshape(len(vectors), -1)
            costs = (costs[:, :, None] + gaps[:, None, :] ** 2).reshape(
                len(vectors), -1
            )
            top_probes = np.argsort(costs, axis=1, kind="stable")[:, :PROBES]
            buckets = splitmix64(np.take_along_axis(buckets, top_probes, 1))
            costs = np.take_along_axis(costs, top_probes, 1)
        return buckets


def calibrate_index(
    dimension: int, group_size: int, threshold: float, recall: float, seed: int
) -> CrossPolytopeIndex:
    """Size an index to keep buckets sparse for the largest group, with enough tables to reach ``recall``.

    The per-table hit rate is estimated from random pairs exactly at the threshold, which is the worst case.
    The random rotations make this rate independent of the data.
    """
    polytopes = max(
        2,
        math.ceil(
            math.log(group_size * _BUCKETS_PER_VECTOR, 2 * _padded_dimension(dimension))
        ),
    )
    index = CrossPolytopeIndex(1, polytopes, seed)
    anchors, noise = map(
        _l2_normalize,
        np.random.default_rng(seed).normal(
            size=(2, _CALIBRATION_PAIRS, _padded_dimension(dimension))
        ),
    )
    orthogonal = _l2_normalize(
        noise - anchors * (anchors * noise).sum(axis=1, keepdims=True)
    )
    left_buckets = index.buckets(anchors, 0)
    right_buckets = index.buckets(
        threshold * anchors + math.sqrt(1 - threshold**2) * orthogonal, 0
    )
    hits = (
        (
            (left_buckets == right_buckets[:, :1])
            | (right_buckets == left_buckets[:, :1])
        )
        .any(axis=1)
        .sum()
    )
    hit_rate = (hits + 1) / (_CALIBRATION_PAIRS + 2)
    return index._replace(tables=math.ceil(math.log(1 - recall, 1 - hit_rate)))


def cluster_by_cosine(
    embeddings_df: DataFrame,
    threshold: float = 0.93,
    within: str | None = "label",
    recall: float = 0.999,
    seed: int = SEED,
) -> DataFrame:
    """Cluster ``(vec_id, embedding)`` rows, linking pairs with equal ``within`` and cosine similarity >= ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows linked to it),
    ``component_id`` (the smallest ID in its connected component) and ``kept`` (whether that is its own ID).
    Pairs at the threshold are found with probability ``recall``, and more similar pairs with higher probability.
    Pairs below the threshold are never linked.

    A row has no links if its vector is null, empty or all zeros, contains a null or non-finite element, or if its
    ``within`` value is null. Vectors of different dimensions are never linked. Rows with null or duplicate IDs
    are linked normally, but a null ID is never chosen as a component ID. Other columns are ignored, and empty
    input produces empty output.
    """
    fingerprinted_df = _fingerprint_embeddings(embeddings_df, within)
    items_df = deduplicate_by_fingerprint(fingerprinted_df)
    largest_group = (
        items_df.groupBy("group", "size")
        .count()
        .orderBy(F.desc("count"), "size")
        .first()
    )
    dimension, group_size = (
        (largest_group["size"], largest_group["count"]) if largest_group else (1, 1)
    )
    index = calibrate_index(dimension, group_size, threshold, recall, seed)

    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-12
    measure = SimilarityMeasure(
        ["group", "vector"], lambda x: x, _cosines, threshold, half_angle_cosine
    )
    links = find_links(
        items_df, materialize(_candidate_buckets(items_df, index)), measure
    )
    return with_connected_components(
        fingerprinted_df.select("id", "fingerprint"), items_df, links
    ).selectExpr(
        "id AS vec_id", "n_links", "class_id AS component_id", "id <=> class_id AS kept"
    )


def _fingerprint_embeddings(embeddings_df: DataFrame, within: str | None) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    group_key = F.concat(
        F.size(vector),
        F.lit(":"),
        F.col(within).cast("string") if within else F.lit(""),
    )
    is_valid = (
        is_finite_vector(vector)
        & F.exists(vector, lambda x: x != 0)
        & group_key.isNotNull()
    )
    hash_cols = (
        F.xxhash64(F.lit(seed), group_key, vector).alias(name)
        for seed, name in enumerate(["high", "low"])
    )
    return embeddings_df.select(
        F.col("vec_id").cast("bigint").alias("id"),
        F.when(is_valid, F.struct(*hash_cols)).alias("fingerprint"),
        F.size(vector).alias("size"),
        (8 * F.size(vector)).alias("n_bytes"),
        group_key.alias("group"),
        vector.alias("vector"),
    )


def _candidate_buckets(items_df: DataFrame, index: CrossPolytopeIndex) -> DataFrame:
    """Return ``(bucket, item)`` rows for buckets that are one item's primary bucket and are probed by another."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_by_dimension(batches):
            vectors = _l2_normalize(
                padded_matrix(batch["vector"], max_list_length(batch["vector"]))
            )
            buckets = np.hstack(
                [
                    index.buckets(vectors, table_index)
                    for table_index in range(index.tables)
                ]
            )
            buckets = buckets.view(np.int64) ^ batch["salt"].to_numpy()[:, None]
            offsets = np.arange(len(batch) + 1) * buckets.shape[1]
            yield pa.record_batch(
                {
                    "item": batch["item"],
                    "buckets": list_column(buckets.ravel(), offsets),
                }
            )

    salted_df = items_df.select(
        "item", "size", "vector", F.xxhash64("group").alias("salt")
    )
    hashed_df = materialize(
        salted_df.mapInArrow(hash_batches, "item bigint, buckets array<bigint>")
    )
    probes_df = hashed_df.select(
        "item", F.posexplode("buckets").alias("probe", "bucket")
    )
    collisions_df = probes_df.groupBy("bucket").agg(
        F.expr(f"count(*) > 1 AND any(probe % {PROBES} = 0) AS met")
    )
    return skew_safe_join(
        probes_df.drop("probe"),
        materialize(collisions_df.filter("met").drop("met")),
        ["bucket"],
        "item",
        "semi",
    )


def _slice_by_dimension(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dimensions = batch["size"].to_numpy()
        for dimension in np.unique(dimensions):
            sub_batch, max_rows = batch.filter(dimensions == dimension), max(
                1, _MAX_VALUES_PER_BATCH // _padded_dimension(int(dimension))
            )
            yield from (
                sub_batch.slice(start, max_rows)
                for start in range(0, len(sub_batch), max_rows)
            )


def _cosines(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Compute pairwise cosine similarities, with ``-inf`` for vectors in different groups."""
    width = max_list_length(left["vector"], right["vector"])
    left_vectors, right_vectors = (
        _rescale_vectors(padded_matrix(table["vector"], width))
        for table in (left, right)
    )
    similarities = (
        left_vectors
        @ right_vectors.T
        / np.sqrt(
            np.outer((left_vectors**2).sum(axis=1), (right_vectors**2).sum(axis=1))
        )
    )
    group_ids = (
        pa.concat_arrays([*left["group"].chunks, *right["group"].chunks])
        .dictionary_encode()
        .indices.to_numpy()
    )
    return np.where(
        group_ids[: len(left), None] == group_ids[len(left) :], similarities, -np.inf
    )


def _padded_dimension(dimension: int) -> int:
    """Return the power of two to which vectors are padded for the Hadamard transform."""
    return max(_MIN_WIDTH, 1 << (dimension - 1).bit_length())


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to prevent overflow or underflow when squaring, without rounding error."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _random_rotation(columns: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Apply three rounds of random sign flips and Hadamard transforms to each column; return the results as rows."""
    dimension, n_vectors = columns.shape
    for signs in rng.choice(np.float32([-1, 1]), size=(3, dimension, 1)):
        columns = columns * signs
        for level in range(dimension.bit_length() - 1):
            upper, lower = columns.reshape(-1, 2, n_vectors << level).swapaxes(0, 1)
            upper[:], lower[:] = upper + lower, upper - lower
    return columns.T.copy()


def _nearest_axes(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's nearest signed axes and their gaps in coordinate magnitude from the nearest one."""
    row_indices = np.arange(len(rotated))
    magnitudes = np.abs(rotated)
    axes, top_magnitudes = [], []
    for _ in range(_CANDIDATE_AXES):
        axis = magnitudes.argmax(axis=1)
        axes.append(2 * axis + (rotated[row_indices, axis] < 0))
        top_magnitudes.append(magnitudes[row_indices, axis])
        magnitudes[row_indices, axis] = -1
    return np.stack(axes, axis=1).astype(np.uint64), top_magnitudes[0][
        :, None
    ] - np.stack(top_magnitudes, axis=1)
