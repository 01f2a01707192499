"""Flags and scores that combine a patient's cohort-imputed history with the current booking."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitcast.functions.formulas import derive_columns
from visitcast.functions.numbers import flag
from visitcast.operators.lookup import join_summary
from visitcast.operators.sizing import materialize_summary

# Relative tolerance for threshold comparisons, to absorb floating-point error in sums of doubles.
_EPSILON = 1e-12

RISK_INPUTS = (
    "total_appointments",
    "patient_noshow_rate",
    "patient_noshow_rate_last_3",
    "sms_response_rate",
)
RISK_FLAGS = {
    "noshow_rate_trend": "patient_noshow_rate_last_3 - patient_noshow_rate",
    "high_risk_patient": flag("total_appointments > 2 AND patient_noshow_rate > 0.5D"),
    "recent_high_risk": flag(
        "total_appointments > 2 AND patient_noshow_rate_last_3 > 0.5D"
    ),
    "sms_responsive": flag("sms_response_rate > 0.7D"),
}
INTERACTION_SCORES = {
    "risk_score": (
        "patient_noshow_rate * health_score * (1 + multiple_conditions) * (1 + rush_appointment)"
    ),
    "engagement_score": (
        "(1 - patient_noshow_rate) * (1 + sms_response_rate) * (1 + appointment_frequency)"
    ),
    "seasonal_risk": "seasonal_noshow_rate * patient_noshow_rate",
    "time_risk": (
        "is_weekend_appointment * weekend_noshow_rate"
        " + is_morning_appointment * morning_noshow_rate"
    ),
}
HABIT_SCORES = {
    "engagement_score_v1": (
        "appointment_frequency"
        " * (1 + appointment_time_consistency) * (1 + appointment_day_consistency)"
    ),
    "risk_score_v1": "patient_noshow_rate * (1 + noshow_rate_trend) * (1 + irregular_schedule)",
    "time_risk_v1": (
        "peak_hour_noshow_rate * is_rush_hour_appointment"
        " + weekend_noshow_rate * is_weekend_appointment"
    ),
    "seasonal_risk_v1": "seasonal_noshow_rate * season_appointment_freq",
}
HABIT_INPUTS = (
    "appointment_frequency",
    "appointment_time_consistency",
    "appointment_day_consistency",
    "patient_noshow_rate",
    "noshow_rate_trend",
    "lead_time_std",
    "peak_hour_noshow_rate",
    "is_rush_hour_appointment",
    "weekend_noshow_rate",
    "is_weekend_appointment",
    "seasonal_noshow_rate",
    "season_appointment_freq",
)


def with_risk_flags(df: DataFrame) -> DataFrame:
    """Add the no-show rate trend and the high-risk and SMS responsiveness flags."""
    return derive_columns(df, RISK_FLAGS)


def with_irregular_schedule(df: DataFrame) -> DataFrame:
    """Flag rows whose ``lead_time_std`` exceeds the horizon mean. ``df`` is scanned twice, so materialize it first."""
    horizon_means = materialize_summary(
        df.groupBy("horizon").agg(F.avg("lead_time_std").alias("_mean_std"))
    )
    flag_exprs = {
        "irregular_schedule": flag(f"lead_time_std > _mean_std * (1 + {_EPSILON}D)")
    }
    return derive_columns(
        join_summary(df, horizon_means, ["horizon"]), flag_exprs
    ).drop("_mean_std")


def with_interaction_scores(df: DataFrame) -> DataFrame:
    """Add the risk and engagement scores that the model uses."""
    return derive_columns(df, INTERACTION_SCORES)


def with_habit_scores(df: DataFrame) -> DataFrame:
    """Add the four habit-based scores. ``df`` should be materialized and contain the ``HABIT_INPUTS`` columns."""
    return derive_columns(with_irregular_schedule(df), HABIT_SCORES)
