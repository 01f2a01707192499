"""Tests that evaluate models on held-out data and clusterings against a brute-force reference."""

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tests.comparing import pairwise_roc_auc
from tests.test_clustering import best_of_ten_inertia
from visitcast.features.table import FEATURES, horizon_features
from visitcast.features.visits import ATTRIBUTES, labelled_visits
from visitcast.plans import clusters
from visitcast.sources.tables import read_table


@pytest.fixture(scope="module")
def features(spark, small_dir):
    return horizon_features(read_table(spark, small_dir, "appointments"), 7)


@pytest.fixture(scope="module")
def matrix(features):
    return standardise(to_pandas_by_id(features)[list(FEATURES)])


def to_pandas_by_id(df):
    return df.toArrow().to_pandas().set_index("appointment_id").sort_index()


def standardise(values, train_mask=slice(None)):
    train = values[train_mask]
    return (
        (values - train.mean()) / train.std(ddof=0).where(train.nunique() > 1, 1)
    ).fillna(0)


def squared_centroid_distances(values, cluster_ids, train_mask=slice(None)):
    centroids = values[train_mask].groupby(cluster_ids[train_mask]).mean().to_numpy()
    return ((values.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)


def best_single_feature_auc(pdf):
    return max(
        pairwise_roc_auc(pdf.label, pdf[name])
        for name in ("lead_time", "patient_noshow_rate")
    )


def test_patient_clusters_and_elbow_curve_are_close_to_best_of_ten_inertia(
    spark, tiny_dir
):
    visits = to_pandas_by_id(
        labelled_visits(read_table(spark, tiny_dir, "appointments"))
    )[list(ATTRIBUTES)]
    scaled = standardise(visits.assign(gender=visits.gender.rank(method="dense")))
    result = to_pandas_by_id(clusters.patient_clusters(spark, tiny_dir))
    distances = squared_centroid_distances(scaled, result.cluster_id)
    assert set(result.cluster_id) == set(range(10))
    assert list(result.squared_distance) == pytest.approx(
        list(distances[np.arange(len(distances)), result.cluster_id])
    )
    assert (distances.argmin(axis=1) == result.cluster_id).mean() >= 0.98
    assert result.squared_distance.sum() <= 1.1 * best_of_ten_inertia(
        scaled.to_numpy(), 10
    )

    elbow = (
        clusters.cluster_elbow_curve(spark, tiny_dir)
        .toPandas()
        .set_index("k")
        .sort_index()
    )
    assert (
        set(elbow.row_count) == {len(scaled)} and elbow.inertia.is_monotonic_decreasing
    )
    assert elbow.inertia[1] == pytest.approx((scaled**2).sum().sum())
    assert all(
        elbow.inertia[k] <= 1.1 * best_of_ten_inertia(scaled.to_numpy(), k)
        for k in (2, 5, 10)
    )
