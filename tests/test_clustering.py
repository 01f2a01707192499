from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from visitcast.operators import components, kmeans, tiles
from visitcast.operators.tiles import SearchConfig
from visitcast.sources.storage import materialize

SMALL_BLOCKS = SearchConfig(block_points=90)


def brute_force_dbscan(ids, points, radius=2.0, min_points=5):
    """Return ``{id: (kind, cluster)}`` and the adjacency matrix, computed from all pairwise distances."""
    adjacency = np.array(
        [((points - point) ** 2).sum(axis=1) <= radius**2 for point in points]
    )
    is_core = adjacency.sum(axis=1) >= min_points
    labels = np.full(len(ids), np.iinfo(np.int64).max)
    for start in np.argsort(ids):
        frontier = [start] if is_core[start] and labels[start] > ids[start] else []
        while len(frontier):
            labels[frontier] = ids[start]
            frontier = np.flatnonzero(
                adjacency[frontier].any(axis=0) & is_core & (labels > ids[start])
            )
    result = {}
    for i, point_id in enumerate(ids):
        reachable = labels[adjacency[i] & is_core]
        result[point_id] = (
            ("noise", -1)
            if not len(reachable)
            else ("core" if is_core[i] else "border", reachable.min())
        )
    return result, adjacency


def best_of_ten_inertia(points, k):
    """Return the lowest inertia of ten converged k-means runs with k-means++ initialization."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(10):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            sq_dists = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    points[rng.choice(len(points), p=sq_dists / sq_dists.sum())],
                ]
            )
        for _ in range(40):
            sq_dists = ((points[:, None] - centroids) ** 2).sum(axis=2)
            centroids = np.array(
                [
                    points[sq_dists.argmin(axis=1) == label].mean(axis=0)
                    for label in set(sq_dists.argmin(axis=1))
                ]
            )
        inertias.append(sq_dists.min(axis=1).sum())
    return min(inertias)


def materialize_points(spark, ids, points, **columns):
    return materialize(
        spark.createDataFrame(pa.table({"id": ids, "point": list(points), **columns}))
    )


@pytest.fixture(scope="module")
def landscape():
    """Return IDs and points: blobs, uniform noise, a chain spaced at exactly the radius, and one-third duplicates."""
    rng = np.random.default_rng(3)
    blobs = [rng.normal(centre, 1.3, (250, 6)) for centre in (0, 4, 12)]
    chain = np.repeat(
        [[40.0 + 2 * step, 0, 0, 0, 0, 0] for step in range(150)], 2, axis=0
    )
    points = np.vstack(
        [*blobs, rng.uniform(-4, 8, (350, 6)), chain, np.full((700, 6), 2.0)]
    )
    return rng.permutation(len(points)) * 3 + 10, points


def test_connected_components_above_single_task_edge_limit(spark, monkeypatch):
    monkeypatch.setattr(components, "MAX_EDGES_IN_ONE_TASK", 150)
    edges = (
        [(n, n + 1) for n in range(400)]
        + [(1000, n) for n in range(1001, 1300)]
        + [(2000, 2001), (3000, 3000)]
    )
    actual = components.connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).toPandas()
    groups = sorted(sorted(nodes) for _, nodes in actual.groupby("component").node)
    assert groups == [list(range(401)), list(range(1000, 1300)), [2000, 2001]]


def test_multi_partition_graph_is_not_sent_to_single_task(spark, monkeypatch):
    rng = np.random.default_rng(1)
    chains = (rng.permutation(3000) - 1000).reshape(3, -1)
    edges = rng.permutation(
        np.stack([chains[:, :-1].ravel(), chains[:, 1:].ravel()], axis=1)
    ).tolist()
    original_solve = components._solve
    max_edges = len(edges) // 2

    def solve_with_edge_limit(batches):
        batches = list(batches)
        if sum(map(len, batches)) > max_edges:
            raise ValueError("One task received most of the graph.")
        return original_solve(batches)

    monkeypatch.setattr(components, "_solve", solve_with_edge_limit)
    result_df = components.connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint").repartition(4)
    )
    expected = [(node, min(chain)) for chain in chains.tolist() for node in chain]
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def test_kmeans_initialized_from_small_sample_converges_on_full_dataset(
    spark, landscape, monkeypatch
):
    monkeypatch.setattr(kmeans, "SAMPLE_POINTS", 120)
    ids, points = landscape
    models = kmeans.fit_kmeans(materialize_points(spark, ids, points), [1, 6])
    assert models[0, 1].inertia == pytest.approx(
        points.var(axis=0).sum() * len(points), rel=1e-9
    )
    sq_dists = ((points[:, None] - np.array(models[0, 6].centres)) ** 2).sum(axis=2)
    assert models[0, 6].inertia == pytest.approx(sq_dists.min(axis=1).sum())
    assert models[0, 6].inertia <= 1.2 * best_of_ten_inertia(points, 6)


def test_kmeans_handles_weights_groups_and_fewer_distinct_points_than_k(spark):
    points_df = materialize_points(
        spark, range(4), [[0.0], [10.0], [10.0], [5.0]], w=[3, 1, 1, 2], g=[1, 1, 1, 2]
    )
    models = kmeans.fit_kmeans(points_df, [1, 3], weight="w", group="g", groups=[1, 2])
    assert models[1, 1] == kmeans.Clustering([[4.0]], 5, 120)
    assert models[1, 3] == kmeans.Clustering([[0.0], [10.0]], 5, 0)
    assert models[2, 3] == kmeans.Clustering([[5.0]], 2, 0)


def test_finds_nearest_landmarks_without_full_scan(monkeypatch):
    points = np.random.default_rng(3).uniform(0, 100, (40_000, 3))
    scan_sizes = []
    original_nearest = tiles._nearest
    landmarks = tiles.build_landmark_index(np.arange(len(points)), points, 2.0)
    monkeypatch.setattr(
        tiles,
        "_nearest",
        lambda candidates, *args: scan_sizes.append(len(candidates))
        or original_nearest(candidates, *args),
    )
    for centre in points[:20]:
        expected = np.argsort(((points - centre) ** 2).sum(axis=1))[:64]
        assert set(tiles.find_nearest_landmarks(landmarks, centre, 64)) == set(expected)
    assert max(scan_sizes) < len(points) / 5


def test_assigns_each_point_to_containing_kd_tree_leaf():
    points = np.random.default_rng(3).normal(size=(500, 3))
    nodes = tiles.build_kd_tree(points[:200], 2.0, 6, 6, 3)
    batch = pa.record_batch(
        {"id": np.arange(500), "point": list(points), "draw": np.arange(-250, 250)}
    )
    for row in tiles.assign_tiles(tiles.flatten_tree(nodes), batch).to_pylist():
        node = nodes[0]
        while node.children:
            node = nodes[node.children[row["point"][node.axis] > node.cut]]
        assert node is nodes[row["leaf"]] and row["tile"] in node.tiles


def test_packed_points_round_trip_losslessly():
    points = np.random.default_rng(3).normal(size=(50, 7)).round(1) * [
        0,
        1,
        1,
        1,
        1,
        1,
        0,
    ]
    packed = tiles.pack_points(
        pa.record_batch({"id": np.arange(50), "point": list(points)}).slice(5)
    )
    assert packed["point"].type == pa.binary()
    assert (
        tiles.to_point_matrix(packed.slice(10, 20)).tobytes() == points[15:35].tobytes()
    )
