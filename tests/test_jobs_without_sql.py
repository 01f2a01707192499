"""Tests for the schemas, keys and output files of jobs that have no exact expected result."""

import json

import numpy as np
import pandas as pd
import pytest

from tests.comparing import run_duckdb_query
from visitcast.plans import clusters, features, shared_sql, splits

VISIT_SCHEMA = "appointment_id bigint, label int"


@pytest.fixture(scope="module")
def week_ahead(tiny_dir):
    table = run_duckdb_query(
        tiny_dir, f"WITH {shared_sql.HORIZON_ROWS} FROM horizon_rows WHERE horizon = 7"
    )
    return table.to_pandas().set_index("appointment_id").sort_index()


def to_indexed_pandas(df, expected_schema, key="appointment_id"):
    assert ", ".join(map(" ".join, df.dtypes)) == expected_schema
    return df.toArrow().to_pandas().set_index(key, verify_integrity=True).sort_index()


def test_pca_projects_every_visit(spark, tiny_dir, week_ahead):
    schema = f"{VISIT_SCHEMA}, pca1 double, pca2 double, variance_ratio_1 double, variance_ratio_2 double, cluster_id int"
    actual = to_indexed_pandas(clusters.feature_pca_clusters(spark, tiny_dir), schema)
    assert (
        actual.index.equals(week_ahead.index)
        and actual.pca1.var() > actual.pca2.var() > 0
    )


@pytest.mark.parametrize(
    "job", [clusters.density_clusters, clusters.approx_density_clusters]
)
def test_density_cluster_id_is_lowest_core_point_id(spark, tiny_dir, week_ahead, job):
    actual = to_indexed_pandas(
        job(spark, tiny_dir), f"{VISIT_SCHEMA}, point_kind string, cluster_id bigint"
    )
    assert (
        actual.index.equals(week_ahead.index)
        and ((actual.point_kind == "noise") == (actual.cluster_id == -1)).all()
    )
    first_core_points = actual[actual.point_kind == "core"].drop_duplicates(
        "cluster_id"
    )
    assert list(first_core_points.index) == list(first_core_points.cluster_id) != []


def test_approx_cutpoints_are_within_rank_error_bound(spark, tiny_dir, week_ahead):
    schema = "horizon int, feature string, percentile int, value_count bigint, cutpoint double"
    actual = to_indexed_pandas(
        features.approx_feature_cutpoints(spark, tiny_dir),
        schema,
        ["horizon", "feature", "percentile"],
    )
    assert len(actual) == 4 * 6
    for (feature, percentile), (count, cutpoint) in actual.loc[7].iterrows():
        values = week_ahead[feature].dropna()
        tolerance = 0.001 * count + 1
        assert count == len(values)
        assert (
            (values < cutpoint).sum() - tolerance
            <= percentile / 100 * count
            <= (values <= cutpoint).sum() + tolerance
        )


def test_random_split_holds_out_unbiased_20_percent(spark, tiny_dir):
    schema = "appointment_id bigint, appointment_ts timestamp_ntz, label int, split_role string"
    actual = to_indexed_pandas(splits.random_holdout_split(spark, tiny_dir), schema)
    test_set = actual[actual.split_role == "test"]
    assert len(test_set) == -(-len(actual) // 5)
    assert (test_set.index < np.median(actual.index)).mean() == pytest.approx(
        0.5, abs=2 / len(test_set) ** 0.5
    )


def test_exploration_sample_contains_1000_unmodified_latest_records(spark, tiny_dir):
    sample = splits.exploration_sample(spark, tiny_dir).toArrow()
    latest = run_duckdb_query(
        tiny_dir,
        f"WITH {shared_sql.HORIZON_ROWS} SELECT * EXCLUDE (clinic_id, received_ts) FROM latest",
    )
    sampled_rows, latest_rows = (
        {tuple(row.items()) for row in table.to_pylist()} for table in (sample, latest)
    )
    assert len(sampled_rows) == len(sample) == 1000 and sampled_rows < latest_rows
