"""Booking-level features: appointment timing, patient age and health."""

import logging

from pyspark.sql import DataFrame

from visitcast.functions.formulas import derive_columns
from visitcast.functions.numbers import flag
from visitcast.operators.lookup import join_summary
from visitcast.operators.quantiles import (
    exact_quantiles,
    quantile_edges,
    with_quantile_bin,
)

log = logging.getLogger(__name__)

AGE_GROUPS = ("very_young", "young", "middle", "senior", "elderly")

IS_WEEKEND = "appointment_day_of_week >= 5"
IS_MORNING = "appointment_hour < 12"
IS_RUSH_HOUR = "appointment_hour IN (8, 9, 10, 16, 17, 18)"

_TIMING_FEATURES = {
    "days_until_appointment": "int(floor(lead_time))",
    "lead_time_squared": "lead_time * lead_time",
    "scheduled_hour": "hour(scheduled_ts)",
    "scheduled_day_of_week": "weekday(scheduled_ts)",
    "is_weekend_appointment": flag(IS_WEEKEND),
    "is_morning_appointment": flag(IS_MORNING),
    "is_rush_hour_appointment": flag(IS_RUSH_HOUR),
    "late_sms": flag("lead_time < 2 AND sms_received = 1"),
    "sms_lead_time": "sms_received * lead_time",
}
_HEALTH_FEATURES = {
    "is_child": flag("age < 12"),
    "is_teen": flag("age >= 12 AND age <= 17"),
    "is_elderly": flag("age >= 65"),
    "multiple_conditions": flag(
        "bigint(hypertension) + diabetes + alcoholism + handicap >= 2"
    ),
    "health_score": "2D * hypertension + 2D * diabetes + 1.5D * alcoholism + 1.5D * handicap",
    "accessibility_score": "try_add(scholarship, 1) * "
    + flag("is_weekend_appointment = 0 AND is_rush_hour_appointment = 0"),
}

HEALTH_COLUMNS = tuple(_HEALTH_FEATURES)


def with_timing_features(visits: DataFrame) -> DataFrame:
    """Add the lead-time, calendar and reminder features. Weekdays are numbered from Monday = 0."""
    return derive_columns(visits, _TIMING_FEATURES)


def with_health_features(rows: DataFrame) -> DataFrame:
    """Add age, health and accessibility features. The input must already have the timing features."""
    return derive_columns(rows, _HEALTH_FEATURES)


def lead_time_tails(rows: DataFrame) -> DataFrame:
    """Compute the exact 5th and 95th percentiles of lead time per horizon, as ``p05`` and ``p95``."""
    quantiles = {"p05": 0.05, "p95": 0.95}
    return exact_quantiles(
        rows,
        "lead_time",
        quantiles,
        "appointment_id",
        ["horizon"],
        coarse="floor(lead_time)",
    )


def with_tail_flags(rows: DataFrame, quantiles_df: DataFrame) -> DataFrame:
    """Flag bookings whose lead time is below ``p05`` or above ``p95`` from :func:`lead_time_tails`."""
    flags = {
        "rush_appointment": flag("lead_time < p05"),
        "planned_appointment": flag("lead_time > p95"),
    }
    return derive_columns(join_summary(rows, quantiles_df, ["horizon"]), flags)


def age_edges(rows: DataFrame) -> DataFrame:
    """Compute the age quintile bin edges per horizon, logging an error for duplicate edges."""
    edges_df = quantile_edges(
        rows, "age", len(AGE_GROUPS), "appointment_id", ["horizon"]
    )
    for horizon, edges in (
        edges_df.filter("coincide").select("horizon", "edges").collect()
    ):
        log.error(
            "Horizon %d gets no age groups, as their edges coincide: %s", horizon, edges
        )
    return edges_df


def with_age_group(rows: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``age_group`` and its lower and upper bin edges using each horizon's :func:`age_edges`."""
    return with_quantile_bin(
        rows, "age", edges_df, AGE_GROUPS, "age_group", ["horizon"]
    )
