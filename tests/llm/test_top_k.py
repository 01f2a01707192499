import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import EMBEDDING_COLUMNS, create_test_df, sort_rows
from visitcast.llm import top_k
from visitcast.llm.top_k import find_top_inner_products


def brute_force(rows, k):
    vectors = {}
    for vec_id, vector in rows:
        if (
            vec_id is not None
            and vector is not None
            and all(x is not None and math.isfinite(x) for x in vector)
        ):
            vectors[vec_id] = min(vector, vectors.get(vec_id, vector))
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    result = []
    for query_id in (vec_id for vec_id in quantized if vec_id % 10 == 0):
        scores = {
            vec_id: sum(map(int.__mul__, quantized[query_id], quantized[vec_id]))
            for vec_id in quantized
            if vec_id != query_id
        }
        top_matches = sorted(
            (-max(-(2**63), min(2**63 - 1, score)), vec_id)
            for vec_id, score in scores.items()
        )[:k]
        result += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_matches, 1)
        ]
    return sort_rows(result)


def search(spark, rows, k=5):
    embeddings_df = create_test_df(spark, EMBEDDING_COLUMNS, rows)
    return sort_rows(
        find_top_inner_products(
            embeddings_df.filter("vec_id % 10 = 0"), embeddings_df, k
        ).collect()
    )


@pytest.mark.parametrize("block_values", [top_k.BLOCK_VALUES, 500])
def test_search_matches_brute_force_on_ties_and_edge_cases(
    spark, monkeypatch, block_values
):
    monkeypatch.setattr(top_k, "BLOCK_VALUES", block_values)
    vectors = np.random.default_rng(1).normal(size=(300, 20)).tolist()
    rows = [*enumerate(vectors), *((400 + i, vectors[0]) for i in range(25))]
    rows += [
        (500, None),
        (510, [1.0, None]),
        (520, [math.nan]),
        (530, [-math.inf]),
        (None, vectors[1]),
    ]
    rows += [
        (540, []),
        (550, [0.0] * 20),
        (-560, [-3.0, 0.001]),
        (10, vectors[10]),
        (20, vectors[21]),
    ]
    rows += [
        (570, [2.0**20 + 1 / 256] * 3),
        (571, [2.0**21 + 1 / 256] * 3),
        (580, [-1e15]),
        (581, [-1e15]),
    ]
    assert search(spark, rows) == brute_force(rows, 5)


def test_returns_all_candidates_when_fewer_than_k(spark):
    assert search(spark, [(0, [1.0]), (1, [-0.001])]) == [(0, 1, 1, -256)]
    assert search(spark, [(0, [1.0])]) == search(spark, []) == []


def test_upper_bounds_tighten_per_level_and_prune_smooth_vectors():
    random_walks = np.random.default_rng(2).normal(size=(2000, 64)).cumsum(axis=1)
    vectors = top_k._summarize_vectors(
        pa.table({"vec_id": range(2000), "embedding": random_walks.tolist()}), 64, 256
    )
    queries = vectors.part(0, 20)
    exact_scores = queries.values @ vectors.values.T
    upper_bounds = [
        left @ right.T
        for left, right in zip(queries.statistics, vectors.statistics, strict=True)
    ]
    assert [level.shape[1] for level in vectors.statistics] == [2, 8, 32, 64]
    assert (np.diff([*upper_bounds, exact_scores], axis=0) <= 1e-3).all()
    query_indices, _ = top_k._prune_candidates(
        queries, vectors, np.sort(exact_scores, axis=1)[:, -6]
    )
    assert len(query_indices) < 0.01 * exact_scores.size
