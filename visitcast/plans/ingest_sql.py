"""DuckDB reference queries for the table-cleaning jobs in :mod:`visitcast.plans.ingest`."""

from visitcast.plans.shared_sql import LATEST_APPOINTMENTS

APPOINTMENTS_CLEAN_ZONES = f"""
WITH {LATEST_APPOINTMENTS},
counts AS (
    SELECT appointment_id, count(*) AS row_count, count(DISTINCT received_ts) AS version_count
    FROM appointments GROUP BY appointment_id
)
SELECT appointment_id, patient_id, scheduled_ts, appointment_ts,
    CASE WHEN patient_id IS NULL THEN 'no_patient'
        WHEN scheduled_ts IS NULL OR appointment_ts IS NULL THEN 'no_time'
        WHEN no_show IS NULL THEN 'open'
        WHEN no_show IN ('Yes', 'No') THEN 'visit'
        ELSE 'bad_label' END AS disposition,
    CASE WHEN disposition = 'visit' THEN (no_show = 'Yes')::INTEGER END AS label,
    row_count, version_count
FROM latest JOIN counts USING (appointment_id)
"""

APPOINTMENTS_UPSERT = f"""
WITH {LATEST_APPOINTMENTS},
changes AS (
    SELECT appointment_id, CASE
        WHEN bool_and(received_ts < TIMESTAMP '2024-01-01') THEN 'kept'
        WHEN bool_or(received_ts < TIMESTAMP '2024-01-01') THEN 'updated'
        ELSE 'inserted' END AS change_kind
    FROM appointments GROUP BY appointment_id
)
SELECT * FROM latest JOIN changes USING (appointment_id)
"""

MISSING_VALUE_IMPUTATION = """
SELECT patient_id,
    CASE WHEN acuity_score IS NULL THEN 'null' WHEN isnan(acuity_score) THEN 'nan'
        WHEN isinf(acuity_score) THEN 'infinite' ELSE 'finite' END AS value_kind,
    coalesce(score, 0) AS filled_zero,
    coalesce(score, avg(score) OVER (), 0) AS filled_mean,
    coalesce(score, median(score) OVER (), 0) AS filled_median,
    coalesce(
        score,
        CASE WHEN clinic_id IS NOT NULL THEN avg(score) OVER (PARTITION BY clinic_id) END,
        avg(score) OVER (), 0
    ) AS filled_clinic_mean
FROM (SELECT *, CASE WHEN isfinite(acuity_score) THEN acuity_score END AS score FROM patients)
"""

CATEGORY_CODES = f"""
WITH {LATEST_APPOINTMENTS},
found(column_name, category) AS (
    SELECT 'gender', gender FROM latest
    UNION ALL SELECT 'visit_type', visit_type FROM calendar_entries
    UNION ALL SELECT 'specialty', specialty FROM calendar_entries
    UNION ALL SELECT 'doctor_name', doctor_name FROM calendar_entries
)
SELECT column_name, category,
    (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::INTEGER AS code,
    count(*) AS row_count
FROM found WHERE category IS NOT NULL GROUP BY column_name, category
"""
