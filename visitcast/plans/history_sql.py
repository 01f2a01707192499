"""DuckDB reference queries for the jobs in :mod:`visitcast.plans.history`."""

from visitcast.plans.features_sql import (
    COHORT_STATISTICS,
    HORIZON_TIMING_FEATURES,
    LEAD_TIME_TAIL_FLAGS,
    VISIT_HEALTH_FEATURES,
)
from visitcast.plans.shared_sql import HORIZON_ROWS, VISITS

_HISTORY_PAIRS = f"""{HORIZON_ROWS},
pairs AS (
    SELECT own.horizon, own.appointment_id, own.cutoff,
        past.* EXCLUDE (horizon, appointment_id, cutoff), past.appointment_id AS past_id
    FROM horizon_rows own LEFT JOIN horizon_rows past
        ON past.horizon = own.horizon AND past.patient_id = own.patient_id
        AND past.appointment_ts < own.cutoff
)"""

HISTORY_OUTCOMES = f"""
WITH {_HISTORY_PAIRS},
aged AS (
    SELECT horizon, appointment_id, label, row_number() OVER (
        PARTITION BY horizon, appointment_id ORDER BY appointment_ts DESC, past_id DESC
    ) AS back
    FROM pairs
)
SELECT horizon, appointment_id, count(label) AS total_appointments, avg(label) AS patient_noshow_rate,
    avg(label) FILTER (back <= 3) AS patient_noshow_rate_last_3,
    avg(label) FILTER (back <= 5) AS patient_noshow_rate_last_5,
    coalesce(max(label) FILTER (back = 1), 0) AS prev_appointment_was_noshow,
    coalesce(min(back) FILTER (label = 0) - 1, count(label)) AS no_show_streak,
    coalesce(min(back) FILTER (label = 1) - 1, count(label)) AS show_streak
FROM aged GROUP BY horizon, appointment_id
"""

HISTORY_RECENCY = f"""
WITH {_HISTORY_PAIRS}
SELECT horizon, appointment_id,
    coalesce((epoch_us(cutoff) - epoch_us(max(appointment_ts))) // 86400000000, 365)::INTEGER
        AS days_since_last_appointment,
    count(label) / greatest(
        1, ((epoch_us(max(appointment_ts)) - epoch_us(min(appointment_ts))) // 86400000000) / 30
    ) AS appointment_frequency,
    count(*) FILTER (appointment_ts >= cutoff - INTERVAL 30 DAY) AS last_month_appointments,
    count(*) FILTER (appointment_ts >= cutoff - INTERVAL 7 DAY) AS last_week_appointments
FROM pairs GROUP BY horizon, appointment_id, cutoff
"""

HISTORY_BOOKING_HABITS = f"""
WITH {_HISTORY_PAIRS}
SELECT horizon, appointment_id, avg(lead_time) AS avg_lead_time,
    coalesce(stddev_samp(lead_time), 0) AS lead_time_std,
    coalesce(1 - stddev_samp(hour(appointment_ts)) / 12, 0) AS appointment_time_consistency,
    coalesce(1 - stddev_samp(isodow(appointment_ts)) / 3.5, 0) AS appointment_day_consistency
FROM pairs GROUP BY horizon, appointment_id
"""

HISTORY_TIME_SLOT_RATES = f"""
WITH {_HISTORY_PAIRS}
SELECT horizon, appointment_id,
    coalesce(avg(label) FILTER (weekend), avg(label)) AS weekend_noshow_rate,
    coalesce(avg(label) FILTER (morning), avg(label)) AS morning_noshow_rate,
    coalesce(avg(label) FILTER (NOT morning), avg(label)) AS afternoon_noshow_rate,
    coalesce(avg(label) FILTER (peak), avg(label)) AS peak_hour_noshow_rate,
    coalesce(avg(label) FILTER (NOT peak), avg(label)) AS off_peak_noshow_rate
FROM pairs GROUP BY horizon, appointment_id
"""

HISTORY_SEASON_RATES = f"""
WITH {_HISTORY_PAIRS},
seasoned AS (
    SELECT horizon, appointment_id, label, quarter(cutoff + INTERVAL 1 MONTH)::INTEGER AS season,
        quarter(appointment_ts + INTERVAL 1 MONTH) = season AS in_season
    FROM pairs
)
SELECT horizon, appointment_id, season,
    coalesce(avg(label) FILTER (in_season), avg(label)) AS seasonal_noshow_rate,
    count(*) FILTER (in_season) / count(*) AS season_appointment_freq
FROM seasoned GROUP BY horizon, appointment_id, season
"""

HISTORY_SMS_RESPONSE = f"""
WITH {_HISTORY_PAIRS}
SELECT horizon, appointment_id, count(*) FILTER (sms_received = 1) AS sms_appointments,
    CASE WHEN count(label) > 0 THEN coalesce(avg(1 - label) FILTER (sms_received = 1), 0.5) END
        AS sms_response_rate,
    coalesce(
        avg(1 - label) FILTER (sms_received = 1 AND appointment_ts >= cutoff - INTERVAL 30 DAY),
        sms_response_rate, 0
    ) AS recent_sms_response
FROM pairs GROUP BY horizon, appointment_id
"""


def _cohort_fill_sql(
    column: str, cohort_column: str | None = None, own_share_of_one: float = 0.5
) -> str:
    patient_expr = f"own.{column}"
    cohort_expr = f"shared.{cohort_column or column}"
    blend = (
        f"{patient_expr} * {own_share_of_one} + {cohort_expr} * {1 - own_share_of_one}"
    )
    return f"CASE total_appointments WHEN 0 THEN {cohort_expr} WHEN 1 THEN {blend} ELSE {patient_expr} END AS {column}"


HISTORY_COHORT_FILL = f"""
WITH {HORIZON_ROWS},
own AS (
    SELECT * FROM (SELECT horizon, appointment_id, cohort FROM horizon_rows)
    JOIN ({HISTORY_OUTCOMES}) USING (horizon, appointment_id)
    JOIN ({HISTORY_BOOKING_HABITS}) USING (horizon, appointment_id)
    JOIN ({HISTORY_TIME_SLOT_RATES}) USING (horizon, appointment_id)
    JOIN ({HISTORY_SEASON_RATES}) USING (horizon, appointment_id)
    JOIN ({HISTORY_SMS_RESPONSE}) USING (horizon, appointment_id)
)
SELECT horizon, appointment_id, cohort, total_appointments,
    {_cohort_fill_sql("patient_noshow_rate", "avg_noshow_rate")},
    {_cohort_fill_sql("patient_noshow_rate_last_3", "avg_noshow_rate")},
    {_cohort_fill_sql("patient_noshow_rate_last_5", "avg_noshow_rate")},
    {_cohort_fill_sql("avg_lead_time", own_share_of_one=1)},
    {_cohort_fill_sql("weekend_noshow_rate")},
    {_cohort_fill_sql("morning_noshow_rate")},
    {_cohort_fill_sql("afternoon_noshow_rate")},
    {_cohort_fill_sql("peak_hour_noshow_rate", "morning_noshow_rate", own_share_of_one=1)},
    {_cohort_fill_sql("off_peak_noshow_rate", "afternoon_noshow_rate", own_share_of_one=1)},
    {_cohort_fill_sql("seasonal_noshow_rate")},
    {_cohort_fill_sql("sms_response_rate")}
FROM own JOIN ({COHORT_STATISTICS}) shared USING (horizon, cohort)
"""

HISTORY_RISK_FLAGS = f"""
SELECT horizon, appointment_id,
    CASE WHEN total_appointments < 4 THEN 0 ELSE patient_noshow_rate_last_3 - patient_noshow_rate END
        AS noshow_rate_trend,
    (total_appointments > 2 AND patient_noshow_rate > 0.5)::INTEGER AS high_risk_patient,
    (total_appointments > 2 AND patient_noshow_rate_last_3 > 0.5)::INTEGER AS recent_high_risk,
    (lead_time_std > avg(lead_time_std) OVER (PARTITION BY horizon) + 1e-12)::INTEGER
        AS irregular_schedule,
    (sms_response_rate > 0.7 + 1e-12)::INTEGER AS sms_responsive
FROM ({HISTORY_COHORT_FILL}) JOIN ({HISTORY_BOOKING_HABITS}) USING (horizon, appointment_id)
"""

INTERACTION_FORMULAS = """
    patient_noshow_rate * health_score * (1 + multiple_conditions) * (1 + rush_appointment)
        AS risk_score,
    (1 - patient_noshow_rate) * (1 + sms_response_rate) * (1 + appointment_frequency)
        AS engagement_score,
    seasonal_noshow_rate * patient_noshow_rate AS seasonal_risk,
    is_weekend_appointment * weekend_noshow_rate + is_morning_appointment * morning_noshow_rate
        AS time_risk"""

BOOKING_FEATURES = f"""
SELECT * FROM ({HORIZON_TIMING_FEATURES})
JOIN (SELECT * EXCLUDE (lead_time) FROM ({LEAD_TIME_TAIL_FLAGS})) USING (horizon, appointment_id)
JOIN ({VISIT_HEALTH_FEATURES}) USING (appointment_id)
"""

INTERACTION_SCORES = f"""
SELECT horizon, appointment_id, {INTERACTION_FORMULAS}
FROM ({BOOKING_FEATURES})
JOIN ({HISTORY_COHORT_FILL}) USING (horizon, appointment_id)
JOIN ({HISTORY_RECENCY}) USING (horizon, appointment_id)
"""

HABIT_SCORES = f"""
SELECT horizon, appointment_id,
    appointment_frequency * (1 + appointment_time_consistency) * (1 + appointment_day_consistency)
        AS engagement_score_v1,
    patient_noshow_rate * (1 + noshow_rate_trend) * (1 + irregular_schedule) AS risk_score_v1,
    peak_hour_noshow_rate * is_rush_hour_appointment + weekend_noshow_rate * is_weekend_appointment
        AS time_risk_v1,
    filled.seasonal_noshow_rate * season_appointment_freq AS seasonal_risk_v1
FROM ({HISTORY_COHORT_FILL}) filled
JOIN ({HISTORY_RECENCY}) USING (horizon, appointment_id)
JOIN ({HISTORY_BOOKING_HABITS}) USING (horizon, appointment_id)
JOIN ({HISTORY_SEASON_RATES}) USING (horizon, appointment_id)
JOIN ({HISTORY_RISK_FLAGS}) USING (horizon, appointment_id)
JOIN ({HORIZON_TIMING_FEATURES}) USING (horizon, appointment_id)
"""

PATIENT_COLD_START_PROFILE = f"""
WITH {HORIZON_ROWS},
firsts AS (
    SELECT horizon, appointment_id, patient_id, first(cohort) OVER (
        PARTITION BY horizon, patient_id ORDER BY appointment_ts, appointment_id
    ) AS cohort
    FROM horizon_rows
)
SELECT horizon, appointment_id, patient_id, cohort,
    0::BIGINT AS total_appointments, 365 AS days_since_last_appointment,
    avg_noshow_rate AS patient_noshow_rate, avg_lead_time, weekend_noshow_rate, morning_noshow_rate,
    afternoon_noshow_rate, seasonal_noshow_rate, sms_response_rate
FROM firsts JOIN ({COHORT_STATISTICS}) USING (horizon, cohort)
"""

PATIENT_HISTORY_SNAPSHOT = f"""
WITH {VISITS},
past AS (SELECT * FROM visits WHERE appointment_ts < TIMESTAMP '2024-03-18')
SELECT patient_id, count(*) AS total_appointments, avg(label) AS patient_noshow_rate,
    ((epoch_us(TIMESTAMP '2024-03-18') - epoch_us(max(appointment_ts))) // 86400000000)::INTEGER
        AS days_since_last_appointment,
    avg(lead_time) AS avg_lead_time,
    count(*) FILTER (lead_time = 0) / count(*) AS rescheduling_rate,
    count(*) FILTER (lead_time < 0) / count(*) AS cancellation_rate,
    (count(*) FILTER (lead_time = 0) * (SELECT count(*) FROM past)
        > (SELECT count(*) FROM past WHERE lead_time = 0) * count(*))::INTEGER AS frequent_rescheduler
FROM past GROUP BY patient_id
"""
