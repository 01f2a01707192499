"""DuckDB reference queries that compute the final tables of :mod:`visitcast.plans.streams` from the full input."""

from visitcast.plans.frontdesk_sql import CALENDAR_APPLY_ACTIONS, typed_entries_sql
from visitcast.plans.shared_sql import LATEST_SCORES, VISITS
from visitcast.plans.weather_sql import join_weather_sql

STREAM_DAILY_NOSHOW_COUNTS = f"""
WITH {VISITS}
SELECT clinic_id, appointment_ts::DATE AS appointment_date, count(*) AS visit_count,
    count(*) FILTER (label = 1) AS no_shows, avg(label) AS no_show_rate,
    count(*) FILTER (sms_received = 1) AS sms_visits,
    count(*) FILTER (sms_received = 1 AND label = 1) AS sms_no_shows
FROM visits WHERE clinic_id IS NOT NULL GROUP BY ALL
"""

STREAM_PATIENT_STATE = f"""
WITH {VISITS},
aged AS (
    SELECT *, row_number() OVER (
        PARTITION BY patient_id ORDER BY appointment_ts DESC, appointment_id DESC
    ) AS back
    FROM visits
)
SELECT patient_id, count(*) AS total_appointments, max(appointment_ts) AS last_appointment_ts,
    avg(label) AS patient_noshow_rate,
    avg(label) FILTER (back <= 3) AS patient_noshow_rate_last_3,
    avg(label) FILTER (back <= 5) AS patient_noshow_rate_last_5,
    coalesce(min(back) FILTER (label = 0) - 1, count(*)) AS no_show_streak,
    coalesce(min(back) FILTER (label = 1) - 1, count(*)) AS show_streak
FROM aged GROUP BY patient_id
"""

STREAM_WEATHER_ENRICHMENT = f"""
SELECT DISTINCT appointment_id, received_ts, appointment_ts, weather_found, average_temp_day,
    rain_intensity, weather_condition, rainy_day_before, storm_day_before
FROM ({join_weather_sql("appointments", "appointment_id, received_ts, appointment_ts")})
"""

STREAM_CALL_ALERTS = """
SELECT appointment_id, scored_ts AS alert_ts, horizon, probability,
    count(*) OVER (PARTITION BY appointment_id) AS hit_count,
    clinic_id, patient_name, date_text, time_text
FROM (SELECT DISTINCT * FROM logged_scores WHERE probability BETWEEN 0.3 AND 1)
LEFT JOIN calendar_entries USING (appointment_id)
QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY scored_ts, horizon DESC) = 1
"""

STREAM_SCORE_MONITOR = f"""
WITH {VISITS}, {LATEST_SCORES}
SELECT horizon, date_trunc('week', appointment_ts)::DATE AS week_start,
    count(*) FILTER (label = 1 AND probability >= 0.3) AS tp,
    count(*) FILTER (label = 0 AND probability >= 0.3) AS fp,
    count(*) FILTER (label = 1 AND probability < 0.3) AS fn,
    count(*) FILTER (label = 0 AND probability < 0.3) AS tn,
    coalesce((4 * tp - fp) / 10 / nullif(tp + fn, 0), 0) AS call_savings
FROM latest_scores JOIN visits USING (appointment_id) GROUP BY horizon, week_start
"""

STREAM_CALENDAR_SLOTS = f"""
WITH {typed_entries_sql(f"({CALENDAR_APPLY_ACTIONS})")}
SELECT clinic_id, entry_date AS slot_date, slot_hour, count(*) AS entry_count,
    count(*) FILTER (is_confirmed) AS confirmed_count,
    count(*) FILTER (
        appointment_id IN (SELECT appointment_id FROM calendar_actions WHERE action_kind = 'split')
    ) AS split_count
FROM placed GROUP BY ALL
"""
