"""Weighted k-means on an array column ``point``.

Initial centres come from the best of several runs on a bounded sample (Bradley and Fayyad, 1998). Lloyd's
algorithm then converges in a few passes over the full data, shared across fits. Spark ML's ``KMeans`` is
not used because it does not accept initial centres, ignores weights when seeding and initializes only
once, which on features with rare values often gives a cost 25% above the best.
"""

import logging
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitcast.functions.formulas import (
    derive_columns,
    derive_without_pushdown,
    aliased_columns,
)
from visitcast.functions.numbers import double_literal
from visitcast.operators.tiles import to_point_matrix
from visitcast.session import SEED, run_concurrently

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

SAMPLE_POINTS = 2_000
_NUM_INITS = 8
_CANDIDATES_PER_SEED = 4
_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Clustering:
    """A k-means result: sorted centres, total point weight and inertia (weighted sum of squared distances)."""

    centres: list[list[float]]
    weight: float
    inertia: float


def fit_kmeans(
    points: DataFrame,
    ks: Sequence[int],
    weight: str = "1",
    group: str = "0",
    groups: Sequence[int] = (0,),
    seed: int = SEED,
) -> dict[tuple[int, int], Clustering]:
    """Fit one clustering per ``(group, k)`` on materialized points. ``weight`` and ``group`` are SQL expressions.

    A group with fewer than ``k`` distinct points uses those points as its centres. Empty groups are omitted.
    """
    points = points.select(
        "point",
        *aliased_columns({"weight": f"double({weight})", "group": f"bigint({group})"}),
    )
    initial_centres = run_concurrently(
        points.sparkSession,
        [partial(_init_centres, points, group_id, ks, seed) for group_id in groups],
    )
    unconverged = {
        fit_key: centres
        for group_centres in initial_centres
        for fit_key, centres in group_centres.items()
    }
    clusterings = {}
    for iteration in range(_MAX_ITERATIONS):
        if not unconverged:
            break
        for fit_key, (weights, sums, inertia, farthest) in _lloyd_step(
            points, unconverged
        ).items():
            centres, non_empty = unconverged.pop(fit_key), weights > 0
            clusterings[fit_key] = Clustering(
                sorted(centres[non_empty].tolist()), weights.sum(), inertia
            )
            means = sums[non_empty] / weights[non_empty, None]
            improvement = weights[non_empty] @ ((means - centres[non_empty]) ** 2).sum(
                axis=1
            )
            if inertia > 0 and len(means) < fit_key[1]:
                unconverged[fit_key] = np.vstack([means, farthest])
            elif inertia > 0 and (
                iteration == 0 or improvement > _CONVERGENCE_TOLERANCE * inertia
            ):
                unconverged[fit_key] = means
    if unconverged:
        log.warning(
            "The k-means fits %s had not settled after %d steps.",
            sorted(unconverged),
            _MAX_ITERATIONS,
        )
    return clusterings


def centres_literal(centres: Sequence[Sequence[float]]) -> str:
    """Return the centres as a SQL array literal."""
    arrays = (f"array({', '.join(map(double_literal, centre))})" for centre in centres)
    return f"CAST(array({', '.join(arrays)}) AS array<array<double>>)"


def squared_distance(left: str, right: str) -> str:
    """Return a SQL expression for the squared Euclidean distance between two arrays."""
    return f"reduce(zip_with({left}, {right}, (a, b) -> a - b), 0D, (sum, gap) -> sum + gap * gap)"


def with_nearest_centre(points: DataFrame, centres: str) -> DataFrame:
    """Add ``cluster_id``, the index of the nearest centre in the SQL array expression ``centres``."""
    candidates = f"transform({centres}, (centre, id) -> ({squared_distance('point', 'centre')}, id AS id))"
    return derive_without_pushdown(
        points, {"cluster_id": f"array_min({candidates}).id"}
    )


def _init_centres(
    points: DataFrame, group: int, ks: Sequence[int], seed: int
) -> dict[tuple[int, int], np.ndarray]:
    """Initialize centres from at most ``SAMPLE_POINTS`` distinct points, reweighted to represent the whole group.

    Uses priority sampling (Duffield, Lund and Thorup, 2007), which always includes high-weight points.
    """
    uniform_expr = f"(shiftrightunsigned(xxhash64({seed}, point), 11) + 1) / pow(2, 53)"
    distinct_df = (
        points.filter(f"group = {group}")
        .groupBy("point")
        .agg(F.sum("weight").alias("weight"))
    )
    ranked_df = derive_columns(
        distinct_df, {"priority": f"weight / ({uniform_expr})"}
    ).orderBy(F.desc("priority"))
    top_points = ranked_df.limit(SAMPLE_POINTS + 1).toArrow()
    if not len(top_points):
        return {}
    sample = top_points.slice(0, SAMPLE_POINTS)
    threshold = top_points["priority"].to_numpy()[SAMPLE_POINTS:].sum()
    weights = np.maximum(sample["weight"].to_numpy(), threshold)
    return {
        (group, k): _select_best_init(
            to_point_matrix(sample), weights, k, np.random.default_rng(seed)
        )
        for k in ks
    }


def _select_best_init(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run k-means to convergence several times on a sample and return the lowest-cost centres."""
    runs = []
    for _ in range(_NUM_INITS):
        (centres, sq_distances), cost = (
            _kmeans_plus_plus(points, weights, k, rng),
            np.inf,
        )
        for _ in range(_MAX_ITERATIONS if sq_distances.any() else 0):
            cluster_weights, sums, sq_distances = _assign_to_centres(
                points, weights, centres
            )
            centres[cluster_weights > 0] = (
                sums[cluster_weights > 0] / cluster_weights[cluster_weights > 0, None]
            )
            if weights @ sq_distances > cost * (1 - _CONVERGENCE_TOLERANCE / 10):
                break
            cost = weights @ sq_distances
        runs.append((weights @ sq_distances, centres))
    return min(runs, key=lambda run: run[0])[1]


def _kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` greedy k-means++ seeds and each point's squared distance to its nearest seed."""
    seeds = []
    sq_distances = np.full(len(points), np.inf)
    sampling_weights = weights
    while len(seeds) < k and sampling_weights.any():
        candidates = points[
            rng.choice(
                len(points),
                _CANDIDATES_PER_SEED if seeds else 1,
                p=sampling_weights / sampling_weights.sum(),
            )
        ]
        candidate_sq_distances = np.minimum(
            sq_distances, ((points - candidates[:, None]) ** 2).sum(axis=2)
        )
        best = (candidate_sq_distances @ weights).argmin()
        seeds.append(candidates[best])
        sq_distances = candidate_sq_distances[best]
        sampling_weights = weights * candidate_sq_distances[best]
    return np.array(seeds), sq_distances


def _assign_to_centres(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each cluster's total weight and weighted sum, and each point's squared distance to its nearest centre."""
    nearest = (
        (centres**2).sum(axis=1) - 2 * np.einsum("pd,cd->pc", points, centres)
    ).argmin(axis=1)
    sums = [np.bincount(nearest, weights * values, len(centres)) for values in points.T]
    residuals = points - centres[nearest]
    return (
        np.bincount(nearest, weights, len(centres)),
        np.stack(sums, axis=1),
        (residuals**2).sum(axis=1),
    )


def _lloyd_step(
    points: DataFrame, centres: dict[tuple[int, int], np.ndarray]
) -> dict[tuple[int, int], tuple]:
    """Compute cluster weights, weighted sums, inertia and the farthest point for every fit in a single pass."""
    fits = list(centres.items())

    def compute_partial_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_point_matrix(batch)
            weights = batch["weight"].to_numpy()
            groups = batch["group"].to_numpy()
            for fit_index, ((group_id, _), fit_centres) in enumerate(fits):
                in_group = groups == group_id
                if in_group.any():
                    cluster_weights, sums, sq_distances = _assign_to_centres(
                        matrix[in_group], weights[in_group], fit_centres
                    )
                    stats = np.concatenate(
                        [
                            [weights[in_group] @ sq_distances],
                            cluster_weights,
                            sums.ravel(),
                        ]
                    )
                    farthest = {
                        "gap": [sq_distances.max()],
                        "point": [matrix[in_group][sq_distances.argmax()]],
                    }
                    yield pa.record_batch(
                        {"fit": [fit_index], "figures": [stats], **farthest}
                    )

    stats_df = (
        points.mapInArrow(
            compute_partial_stats,
            "fit bigint, figures array<double>, gap double, point array<double>",
        )
        .selectExpr("fit", "gap", "point", "posexplode(figures) AS (place, figure)")
        .groupBy("fit", "place")
        .agg(
            *aliased_columns(
                {
                    "figure": "sum(figure)",
                    "farthest": "max(if(place = 0, (gap, point), NULL)).point",
                }
            )
        )
    )
    rows, results = sorted(stats_df.collect()), {}
    for fit_index, (fit_key, fit_centres) in enumerate(fits):
        inertia_row, *cluster_rows = (row for row in rows if row.fit == fit_index)
        cluster_weights, sums = np.split(
            np.array([row.figure for row in cluster_rows]), [len(fit_centres)]
        )
        results[fit_key] = (
            cluster_weights,
            sums.reshape(fit_centres.shape),
            inertia_row.figure,
            inertia_row.farthest,
        )
    return results
