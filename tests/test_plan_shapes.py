"""Tests for physical plan properties that affect scalability rather than results."""

import re

import pytest

from visitcast.features.table import (
    LEARNED_CLUSTERS,
    RULE_COHORTS,
    build_features,
    transform_features,
    model_table,
)
from visitcast.features.visits import horizon_rows
from visitcast.operators.slices import Slices
from visitcast.plans import frontdesk, history, weather
from visitcast.sources.tables import read_table

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_LIMIT = 8000


@pytest.fixture
def explain(spark, capsys):
    """Yield a function that returns a plan as text. AQE is disabled so plans are final before execution."""

    def get_plan_text(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield get_plan_text
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def max_method_size(generated_code):
    return max(
        int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", generated_code)
    )


def test_feature_table_uses_one_sliced_shuffle_and_one_sort(
    spark, awkward_dir, as_if_huge, explain
):
    df, _ = build_features(
        horizon_rows(read_table(spark, awkward_dir, "appointments")), RULE_COHORTS
    )
    plan = explain(model_table(df, RULE_COHORTS))
    (shuffle,) = re.findall(r" Exchange (.*)", plan)
    assert re.match(r"hashpartitioning\(patient_id\S+ horizon\S+ _slice", shuffle)
    assert plan.count(" Sort ") == 1 and "Python" not in plan
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) < JIT_LIMIT


def test_history_without_skew_scans_and_shuffles_visits_once(
    spark, awkward_dir, explain
):
    plan = explain(history.history_outcomes(spark, awkward_dir))
    assert plan.count(" Exchange ") == 1 and plan.count("FileScan ") == 1


def test_feature_table_codegen_stays_under_jit_limit(spark, awkward_dir, explain):
    visits = horizon_rows(read_table(spark, awkward_dir, "appointments"), horizons=[7])
    for options in (RULE_COHORTS, LEARNED_CLUSTERS):
        df, _ = build_features(visits, options)
        assert max_method_size(explain(model_table(df, options), "codegen")) < JIT_LIMIT


def test_codegen_stays_under_jit_limit_with_sliced_patient_history(
    spark, awkward_dir, as_if_huge, explain
):
    visits = horizon_rows(read_table(spark, awkward_dir, "appointments"), horizons=[7])
    df, fit = build_features(visits, RULE_COHORTS)
    for features in (df, transform_features(visits.select("*"), visits, fit)):
        code = explain(model_table(features, RULE_COHORTS), "codegen")
        assert "_head" in code and max_method_size(code) < JIT_LIMIT


def test_jobs_do_not_modify_session_config(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(
        spark.conf, "set", lambda *setting: pytest.fail(f"{setting} was set")
    )
    for job in (history.history_outcomes, weather.weather_response_records):
        assert job(spark, awkward_dir).count()


def test_slice_boundaries_are_not_parsed_per_row(spark, as_if_huge, explain):
    plan = explain(Slices.cut(spark.range(1000), [], ["id"]).sliced)
    assert "binarySearch" in plan and "json" not in plan.lower()


def test_top_ten_limit_is_applied_before_shuffle(spark, tiny_dir, explain):
    plan = explain(frontdesk.patients_by_acuity(spark, tiny_dir))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* 10, Partial", plan)
