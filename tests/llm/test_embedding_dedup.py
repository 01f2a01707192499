import math

import numpy as np

from tests.llm.made_up import (
    EMBEDDING_COLUMNS,
    brute_force_components,
    create_test_df,
    sort_rows,
)
from visitcast.llm import embedding_dedup, linkage
from visitcast.llm.embedding_dedup import calibrate_index, cluster_by_cosine


def vector_at_cosine(vector, cosine, rng):
    """Return a random unit vector with exactly the given cosine similarity to ``vector``."""
    unit = np.divide(vector, np.linalg.norm(vector))
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= unit * (unit @ orthogonal)
    return (
        cosine * unit
        + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(orthogonal)
    ).tolist()


def is_near_duplicate(row_a, row_b):
    (_, vec_a, label_a), (_, vec_b, label_b) = row_a, row_b
    if (
        label_a is None
        or label_a != label_b
        or not vec_a
        or not vec_b
        or len(vec_a) != len(vec_b)
    ):
        return False
    if (
        not all(x is not None and math.isfinite(x) for x in vec_a + vec_b)
        or not any(vec_a)
        or not any(vec_b)
    ):
        return False
    return (
        np.divide(vec_a, math.hypot(*vec_a)) @ np.divide(vec_b, math.hypot(*vec_b))
        >= 0.93
    )


def test_links_and_components_match_brute_force(spark, any_part_size):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(60, 24)).tolist()
    vectors += [vector_at_cosine(vectors[0], 0.965, rng) for _ in range(40)] + [
        vectors[1]
    ] * 30
    vectors += [
        vector_at_cosine(vectors[9], rng.choice([0.9999, 0.999, 0.99, 0.94]), rng)
        for _ in range(25)
    ] * 2
    for _ in range(8):
        vectors.append(vector_at_cosine(vectors[-1], 0.95, rng))
    vectors += [
        vector_at_cosine(vectors[2], 0.9299999, rng),
        vector_at_cosine(vectors[3], 0.9300001, rng),
    ]
    vectors += [[x * factor for x in vectors[4]] for factor in (1e200, 1e-200, -1)] + [
        vectors[5] + [0.0]
    ]
    vectors += [
        None,
        [],
        [0.0] * 24,
        [1.0, None],
        [math.nan] * 24,
        [math.inf] * 24,
        [2.0],
    ] * 2
    rows = [(500 - i, vector, 1) for i, vector in enumerate(vectors)]
    rows += [
        (1, vectors[6], 2),
        (2, vectors[6], None),
        (3, vectors[6], None),
        (None, vectors[7], 1),
        rows[8],
    ]

    actual = cluster_by_cosine(
        create_test_df(spark, EMBEDDING_COLUMNS, rows), recall=0.999999
    ).collect()
    expected = brute_force_components(
        [row[0] for row in rows], lambda i, j: is_near_duplicate(rows[i], rows[j])
    )
    assert sort_rows(row[:3] for row in actual) == expected
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)


def test_recall_at_threshold_meets_target(spark):
    rng = np.random.default_rng(2)
    vectors = [*rng.normal(size=(1400, 64)).tolist(), *np.eye(64).tolist()]
    vectors += [vector_at_cosine(vector, 0.9301, rng) for vector in vectors]
    actual = cluster_by_cosine(
        create_test_df(spark, EMBEDDING_COLUMNS, list(enumerate(vectors))), within=None
    ).toArrow()
    assert (
        set(actual["n_links"].to_pylist()) <= {0, 1}
        and np.mean(actual["n_links"]) >= 0.995
    )


def test_counts_dense_cluster_links_without_all_pairs_comparison(spark, monkeypatch):
    counter = spark.sparkContext.accumulator(0)
    original_cosines = embedding_dedup._cosines
    monkeypatch.setattr(linkage, "BLOCK_ITEMS", 100)
    monkeypatch.setattr(
        embedding_dedup,
        "_cosines",
        lambda a, b: counter.add(len(a) * len(b)) or original_cosines(a, b),
    )
    vectors = 1 + np.random.default_rng(4).normal(0, 0.02, (3000, 16))
    clusters_df = cluster_by_cosine(
        create_test_df(spark, EMBEDDING_COLUMNS, list(enumerate(vectors.tolist()))),
        within=None,
    )
    assert clusters_df.groupBy("n_links", "component_id").count().collect() == [
        (2999, 0, 3000)
    ]
    assert counter.value < 2 * 3000


def test_empty_input_returns_no_rows(spark):
    assert (
        cluster_by_cosine(create_test_df(spark, EMBEDDING_COLUMNS, [])).collect() == []
    )


def test_random_rotation_is_orthogonal():
    rotation = (
        embedding_dedup._random_rotation(
            np.eye(64, dtype=np.float32), np.random.default_rng(3)
        )
        / 64**1.5
    )
    np.testing.assert_allclose(rotation @ rotation.T, np.eye(64), atol=1e-6)


def test_larger_groups_use_more_polytopes_and_hash_tables():
    small, large = (
        calibrate_index(64, size, 0.93, 0.999, seed=1)
        for size in (1_000, 1_000_000_000)
    )
    assert small.polytopes < large.polytopes and small.tables < large.tables < 200
