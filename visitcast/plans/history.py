"""Jobs that compute patient history features as of prediction time."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from visitcast.features import cohorts, history, scores
from visitcast.features.booking import with_timing_features
from visitcast.features.patients import patient_records
from visitcast.features.table import RULE_COHORTS, build_features
from visitcast.features.visits import TODAY, horizon_rows, materialize_visits
from visitcast.operators.sizing import materialize_summary
from visitcast.session import run_concurrently
from visitcast.sources.storage import materialize
from visitcast.sources.tables import read_table

_KEYS = ("horizon", "appointment_id")


def history_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient's historical no-show rates, last outcome and streaks for each visit and horizon."""
    return _load_patient_history(spark, data_dir, history.OUTCOME_FEATURES)


def history_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recency and frequency of the patient's past appointments."""
    return _load_patient_history(spark, data_dir, history.RECENCY_FEATURES)


def history_booking_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lead-time statistics and hour and weekday consistency for the patient's past appointments."""
    return _load_patient_history(spark, data_dir, history.BOOKING_HABIT_FEATURES)


def history_time_slot_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient's historical no-show rates for weekend, morning, afternoon, peak and off-peak slots."""
    return _load_patient_history(spark, data_dir, history.TIME_SLOT_FEATURES)


def history_season_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient's historical no-show rate and share of visits in the season of the prediction."""
    return _load_patient_history(spark, data_dir, history.SEASON_FEATURES)


def history_sms_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient's attendance rate after an SMS reminder, overall and in the last 30 days."""
    return _load_patient_history(spark, data_dir, history.SMS_RESPONSE_FEATURES)


def history_cohort_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute history rates from the cohort for new patients; blend patient and cohort rates after one visit."""
    df = _load_imputed_history(
        spark, data_dir, ["total_appointments", *cohorts.IMPUTATION_SOURCES]
    )
    return df.select(
        *_KEYS, "cohort", "total_appointments", *cohorts.IMPUTATION_SOURCES
    )


def history_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag patients with high no-show rates, irregular lead times or high SMS response rates."""
    df = scores.with_risk_flags(
        _load_imputed_history(spark, data_dir, [*scores.RISK_INPUTS, "lead_time_std"])
    )
    materialized_df = materialize(
        df.select(*_KEYS, *scores.RISK_FLAGS, "lead_time_std")
    )
    return scores.with_irregular_schedule(materialized_df).select(
        *_KEYS,
        "noshow_rate_trend",
        "high_risk_patient",
        "recent_high_risk",
        "irregular_schedule",
        "sms_responsive",
    )


def interaction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's risk and engagement scores from history, health and timing features."""
    df, _ = build_features(
        horizon_rows(read_table(spark, data_dir, "appointments")), RULE_COHORTS
    )
    return df.select(*_KEYS, *scores.INTERACTION_SCORES)


def habit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regularity and risk scores from the patient's habits only."""
    input_cols = [
        name
        for name in history.HISTORY_FEATURES
        if name in scores.RISK_INPUTS + scores.HABIT_INPUTS
    ]
    df = with_timing_features(
        scores.with_risk_flags(_load_imputed_history(spark, data_dir, input_cols))
    )
    materialized_df = materialize(df.select(*_KEYS, *scores.HABIT_INPUTS))
    return scores.with_habit_scores(materialized_df).select(
        *_KEYS, *scores.HABIT_SCORES
    )


def patient_cold_start_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return no-history features, imputing every visit from the cohort of the patient's first visit."""
    df = cohorts.with_rule_cohort(
        horizon_rows(read_table(spark, data_dir, "appointments"))
    )
    cold_start_df = history.with_default_history(
        cohorts.with_first_cohort(df, "cohort")
    )
    return cohorts.with_cohort_imputation(
        cold_start_df, _compute_cohort_defaults(df), "cohort"
    ).select(
        *_KEYS,
        "patient_id",
        "cohort",
        "total_appointments",
        "days_since_last_appointment",
        "patient_noshow_rate",
        "avg_lead_time",
        "weekend_noshow_rate",
        "morning_noshow_rate",
        "afternoon_noshow_rate",
        "seasonal_noshow_rate",
        "sms_response_rate",
    )


def patient_history_snapshot(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Summarise each patient's full history as of ``today``, including late bookings that horizons exclude."""
    visits = materialize_visits(read_table(spark, data_dir, "appointments"), [])
    return patient_records(visits, today)


def _load_patient_history(
    spark: SparkSession, data_dir: str, features: Collection[str]
) -> DataFrame:
    df = horizon_rows(read_table(spark, data_dir, "appointments"), ["sms_received"])
    return history.with_history(df, features).select(*_KEYS, *features)


def _load_imputed_history(
    spark: SparkSession, data_dir: str, features: Collection[str]
) -> DataFrame:
    df = cohorts.with_rule_cohort(
        horizon_rows(read_table(spark, data_dir, "appointments"))
    )
    tasks = [
        partial(history.with_history, df, features),
        partial(_compute_cohort_defaults, df),
    ]
    history_df, cohort_stats = run_concurrently(spark, tasks)
    return cohorts.with_cohort_imputation(history_df, cohort_stats, "cohort")


def _compute_cohort_defaults(rows: DataFrame) -> DataFrame:
    return materialize_summary(
        cohorts.group_statistics(rows, ["horizon", "cohort"]).drop("common_gender")
    )
