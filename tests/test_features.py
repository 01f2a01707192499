"""Tests for history, cohorts and the feature table against hand-computed results."""

import logging
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.made_up import make_appointment, write_inputs
from visitcast.features.history import with_history
from visitcast.features.table import FEATURES, FeatureOptions, build_features
from visitcast.features.visits import explode_horizons, materialize_visits
from visitcast.plans import features, history
from visitcast.sources.tables import read_table

START = datetime(2023, 11, 6, 9)


def make_weekly_appointments(outcomes, **overrides):
    return [
        make_appointment(
            week,
            START + timedelta(weeks=week),
            "Yes" if no_show == "1" else "No",
            **overrides
        )
        for week, no_show in enumerate(outcomes)
    ]


@pytest.fixture
def history_of(spark, tmp_path):
    def compute_history(visits, horizon):
        raw_df = read_table(
            spark, write_inputs(tmp_path, appointments=visits), "appointments"
        )
        return (
            with_history(explode_horizons(materialize_visits(raw_df), [horizon]))
            .orderBy("appointment_id")
            .collect()
        )

    return compute_history


def test_history_ends_strictly_before_prediction_time(history_of):
    past_boundary_visit = make_appointment(2, START + timedelta(days=7, microseconds=1))
    rows = history_of([*make_weekly_appointments("10"), past_boundary_visit], 7)
    assert [
        (row.total_appointments, row.days_since_last_appointment) for row in rows
    ] == [(0, 365), (0, 365), (1, 0)]


def test_streaks_and_recent_rates_span_slice_boundaries(history_of, as_if_huge):
    rows = history_of(
        make_weekly_appointments("01" + "0" * 40 + "1011" + "0", lead_days=7.1), 1
    )
    assert [row.show_streak for row in rows[:44]] == [0, 1, 0, *range(1, 41), 0]
    last = rows[-1]
    assert (last.no_show_streak, last.prev_appointment_was_noshow) == (2, 1)
    assert (last.patient_noshow_rate_last_3, last.patient_noshow_rate_last_5) == (
        2 / 3,
        3 / 5,
    )
    assert {
        (row.lead_time_std, row.appointment_time_consistency) for row in rows[2:]
    } == {(0, 1)}


def test_cohort_rate_imputes_missing_history_and_has_half_weight_after_one_visit(
    spark, tmp_path
):
    imputed_df = history.history_cohort_fill(
        spark, write_inputs(tmp_path, appointments=make_weekly_appointments("1000"))
    )
    rates_df = (
        imputed_df.where("horizon = 1")
        .orderBy("appointment_id")
        .select("patient_noshow_rate", "peak_hour_noshow_rate")
    )
    assert rates_df.collect() == [
        (0.25, 0.25),
        (0.625, 1.0),
        (0.5, 0.5),
        (1 / 3, 1 / 3),
    ]


def test_fit_until_prevents_future_label_leakage(spark, awkward_dir):
    visits_df = materialize_visits(read_table(spark, awkward_dir, "appointments"))
    flipped_df = visits_df.withColumn(
        "label", F.expr("if(appointment_ts < '2024-02-01', label, 1 - label)")
    )
    options = FeatureOptions(learned_clusters=False, fit_until=date(2024, 2, 1))

    def build_features_until_cutoff(source_df):
        features_df, _ = build_features(explode_horizons(source_df, [3]), options)
        return (
            features_df.where("prediction_ts <= '2024-02-01'")
            .select("appointment_id", *FEATURES)
            .toArrow()
        )

    before = build_features_until_cutoff(visits_df)
    after = build_features_until_cutoff(flipped_df)
    assert len(before) > 50
    assert_same_rows(before, after)


def test_learned_clusters_affect_only_cold_start_rows(spark, awkward_dir, tmp_path):
    keys = ["horizon", "appointment_id"]
    learned_df = features.feature_table_build(spark, awkward_dir, tmp_path)
    rule_based_df = features.feature_table_rule_cohorts(spark, awkward_dir)
    sufficient_history_dfs = (
        df.where("total_appointments > 1") for df in (learned_df, rule_based_df)
    )
    assert_same_rows(
        *(df.select(*keys, *FEATURES).toArrow() for df in sufficient_history_dfs)
    )

    pdf = learned_df.toPandas()
    assert pdf.groupby("horizon").cluster_id.agg(set).tolist() == [set(range(10))] * 4
    cluster_rate = pdf.groupby(["horizon", "cluster_id"]).label.transform("mean")
    is_new_patient = pdf.total_appointments == 0
    assert pdf.patient_noshow_rate[is_new_patient].tolist() == pytest.approx(
        cluster_rate[is_new_patient].tolist()
    )
    assert spark.read.parquet(str(tmp_path / "cluster_statistics")).agg(
        F.sum("cohort_size")
    ).first()[0] == len(pdf)


def test_reports_duplicate_age_bin_edges(spark, tmp_path, caplog):
    data_dir = write_inputs(
        tmp_path, appointments=make_weekly_appointments("0101", lead_days=2)
    )
    with caplog.at_level(logging.ERROR):
        groups_df = features.age_quintile_groups(spark, data_dir, tmp_path / "out")
    assert (
        groups_df.select("age", "age_group", "lower_edge").collect()
        == [(30, None, None)] * 4
    )
    assert "Horizon 1 gets no age groups" in caplog.text
    assert spark.read.parquet(str(tmp_path / "out" / "age_group_errors")).select(
        "horizon"
    ).collect() == [(1,)]


def test_raises_on_missing_required_columns(spark, awkward_dir):
    with pytest.raises(ValueError, match="scheduled_ts, age"):
        materialize_visits(
            read_table(spark, awkward_dir, "appointments").drop("age", "scheduled_ts")
        )
