"""Exact top-k search by inner product, pruned by segment statistics (Hwang, Han and Ahn, 2012).

Split two vectors into segments of ``n`` components. Their squared distance is at least the sum over segments
of ``n * ((mean difference)^2 + (stddev difference)^2)``, and the bound tightens as segments get shorter.
The inner product is ``(|q|^2 + |x|^2 - distance^2) / 2``, which gives an upper bound on the score. A candidate
is pruned at the coarsest resolution where its bound falls below the query's current k-th best score; only
candidates that pass the finest resolution are scored exactly.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitcast.llm.batches import max_list_length, padded_matrix
from visitcast.llm.columns import is_finite_vector
from visitcast.session import get_parallelism
from visitcast.sources.storage import materialize

BLOCK_VALUES = 1 << 21
_MAX_TASKS = 1 << 20
_QUERY_BATCH_SIZE = 256
_MAX_CANDIDATE_BATCH_SIZE = 4_096
_VALUES_PER_BATCH = 1 << 16
_LONG = np.iinfo(np.int64)


class _Vectors(NamedTuple):
    """Vectors sorted by id, with their squared norms and coarse-to-fine segment statistics."""

    ids: np.ndarray
    values: np.ndarray
    squares: np.ndarray
    statistics: list[np.ndarray]

    def part(self, start: int, end: int) -> "_Vectors":
        statistics = [level[start:end] for level in self.statistics]
        return _Vectors(
            self.ids[start:end],
            self.values[start:end],
            self.squares[start:end],
            statistics,
        )


def find_top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 5, scale: float = 256
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id, rank, vec_id, score``, given ``(vec_id, embedding)`` rows.

    Each component ``x`` is quantized to ``floor(scale * x)``, and the score is the integer inner product; both are
    clamped to the bigint range. Ties go to the smaller id, and a query never matches its own id. Shorter vectors,
    including empty ones, are zero-padded. Rows with a null id or vector, or a null or non-finite component, are
    dropped. Duplicate ids resolve to the lexicographically smallest vector. Other columns are ignored, and no
    rows are returned if either input is empty.

    Both sides are hash-partitioned by id into blocks of bounded size, and each task searches one pair of blocks.
    """
    queries, candidates = _prepare_vectors(queries), _prepare_vectors(candidates)
    sizes = [
        df.agg(F.count("*"), F.max(F.size("embedding"))).first()
        for df in (queries, candidates)
    ]
    width = max(max_length or 1 for _, max_length in sizes)
    query_blocks, candidate_blocks = (
        max(1, math.ceil(count * width / BLOCK_VALUES)) for count, _ in sizes
    )
    candidate_blocks = max(
        candidate_blocks, get_parallelism(queries.sparkSession) // query_blocks
    )

    def replicate_to_tiles(
        df: DataFrame, n_blocks: int, n_other_blocks: int, tile_expr: str
    ) -> DataFrame:
        blocked_df = df.withColumn("own", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)))
        replicated_df = blocked_df.withColumn(
            "other",
            F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1).cast("bigint"))),
        )
        tiled_df = replicated_df.selectExpr(
            f"int({tile_expr}) AS tile", "vec_id", "embedding"
        )
        return tiled_df.repartitionById(
            min(query_blocks * candidate_blocks, _MAX_TASKS), "tile"
        )

    query_tiles_df = replicate_to_tiles(
        queries, query_blocks, candidate_blocks, f"own * {candidate_blocks} + other"
    )
    candidate_tiles_df = replicate_to_tiles(
        candidates, candidate_blocks, query_blocks, f"other * {candidate_blocks} + own"
    )
    scores_df = (
        query_tiles_df.groupBy("tile")
        .cogroup(candidate_tiles_df.groupBy("tile"))
        .applyInArrow(
            lambda left, right: _search_tile(left, right, k, scale),
            "query_id bigint, vec_id bigint, score bigint",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return scores_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    """Drop invalid rows and deduplicate by id."""
    typed_df = df.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    valid_df = typed_df.filter(
        F.col("vec_id").isNotNull() & is_finite_vector(F.col("embedding"))
    )
    return materialize(
        valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    )


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, scale: float
) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if len(queries) and len(candidates):
        width = 1 << max(
            1,
            (
                max_list_length(queries["embedding"], candidates["embedding"]) - 1
            ).bit_length(),
        )
        query_vectors = _summarize_vectors(queries, width, scale)
        candidate_vectors = _summarize_vectors(candidates, width, scale)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            results.append(
                _select_top_k(
                    query_vectors.part(start, start + _QUERY_BATCH_SIZE),
                    candidate_vectors,
                    k,
                )
            )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _summarize_vectors(table: pa.Table, width: int, scale: float) -> _Vectors:
    """Quantize vectors and compute segment statistics, scaled by sqrt(segment length) so their distance is the bound."""
    table = table.sort_by("vec_id")
    values = np.floor(
        scale
        * np.clip(
            padded_matrix(table["embedding"], width),
            _LONG.min / scale,
            _LONG.max / scale,
        )
    )
    statistics = []
    for length in sorted(
        {max(2, width >> shift) for shift in range(0, width.bit_length(), 2)},
        reverse=True,
    ):
        segments = values.reshape(len(values), -1, length)
        statistics.append(
            math.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])
        )
    return _Vectors(
        table["vec_id"].to_numpy(), values, (values**2).sum(axis=1), statistics
    )


def _select_top_k(queries: _Vectors, candidates: _Vectors, k: int) -> np.ndarray:
    """Return each query's top ``k`` candidates as three array rows: query ids, candidate ids and scores."""
    rows, ids, scores = np.zeros((3, 0), np.int64)
    is_full = np.zeros(len(queries.ids), bool)
    thresholds = np.zeros(len(queries.ids), np.int64)
    for batch in _iter_growing_batches(candidates):
        query_idx, candidate_idx = _prune_candidates(
            queries, batch, np.where(is_full, thresholds, -np.inf)
        )
        exact_scores = _compute_exact_scores(queries, batch, query_idx, candidate_idx)
        # Later batches have larger ids, so they lose ties.
        is_better = ~is_full[query_idx] | (exact_scores > thresholds[query_idx])
        merged = np.hstack(
            [
                [rows, ids, scores],
                [
                    query_idx[is_better],
                    batch.ids[candidate_idx[is_better]],
                    exact_scores[is_better],
                ],
            ]
        )
        merged = merged[:, np.lexsort([merged[1], ~merged[2], merged[0]])]
        rank = np.arange(merged.shape[1]) - np.searchsorted(merged[0], merged[0])
        rows, ids, scores = merged[:, rank < k]
        full_rows, _, kth_scores = merged[:, rank == k - 1]
        is_full[full_rows], thresholds[full_rows] = True, kth_scores
    return np.stack([queries.ids[rows], ids, scores])


def _iter_growing_batches(candidates: _Vectors) -> Iterator[_Vectors]:
    """Yield small batches first to establish pruning thresholds before most candidates are scanned."""
    start = 0
    while start < len(candidates.ids):
        end = start + min(max(start, 32), _MAX_CANDIDATE_BATCH_SIZE)
        yield candidates.part(start, end)
        start = end


def _prune_candidates(
    queries: _Vectors, candidates: _Vectors, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of query-candidate pairs whose upper bound meets the threshold at every resolution.

    The statistics have the same squared norm as their vector, so the norms cancel and the score's upper bound is
    the inner product of the statistics. The comparison includes a tolerance for rounding error.
    """
    rows = np.arange(len(queries.ids))
    columns = np.arange(len(candidates.ids))
    min_scores = thresholds - 1e-9 * np.sqrt(queries.squares * candidates.squares.max())
    mask = queries.ids[:, None] != candidates.ids
    for query_stats, candidate_stats in zip(
        queries.statistics, candidates.statistics, strict=True
    ):
        mask &= query_stats[rows] @ candidate_stats[columns].T >= min_scores[rows, None]
        active_rows = mask.any(axis=1)
        active_columns = mask.any(axis=0)
        rows = rows[active_rows]
        columns = columns[active_columns]
        mask = (
            mask[active_rows]
            if active_columns.all()
            else mask[active_rows].compress(active_columns, axis=1)
        )
    query_idx, candidate_idx = np.nonzero(mask)
    return rows[query_idx], columns[candidate_idx]


def _compute_exact_scores(
    queries: _Vectors,
    candidates: _Vectors,
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
) -> np.ndarray:
    """Score pairs in float64, falling back to Python integers for the rare pairs that could lose precision above 2 ** 53."""
    scores = np.zeros(len(query_idx))
    batch_size = max(1, _VALUES_PER_BATCH // queries.values.shape[1])
    for start in range(0, len(query_idx), batch_size):
        pairs = slice(start, start + batch_size)
        scores[pairs] = np.einsum(
            "ij,ij->i",
            queries.values[query_idx[pairs]],
            candidates.values[candidate_idx[pairs]],
        )
    may_lose_precision = (
        queries.squares[query_idx] * candidates.squares[candidate_idx] >= 2.0**104
    )
    scores = np.where(may_lose_precision, 0, scores).astype(np.int64)
    for pair in np.flatnonzero(may_lose_precision):
        total = math.sumprod(
            map(int, queries.values[query_idx[pair]]),
            map(int, candidates.values[candidate_idx[pair]]),
        )
        scores[pair] = min(max(total, _LONG.min), _LONG.max)
    return scores
