"""DuckDB CTEs shared by the reference queries of several jobs.

The queries define each job's expected output and favour clarity over scalability: they join every
row to its full history and cross join every score with every threshold.
"""

LATEST_APPOINTMENTS = """
latest AS (
    SELECT * FROM appointments
    QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY received_ts DESC) = 1
)"""

VISITS = f"""{LATEST_APPOINTMENTS},
visits AS (
    SELECT *,
        CAST(no_show = 'Yes' AS INTEGER) AS label,
        (epoch_us(appointment_ts) - epoch_us(scheduled_ts)) / 86400e6 AS lead_time,
        isodow(appointment_ts) >= 6 AS weekend,
        hour(appointment_ts) < 12 AS morning,
        hour(appointment_ts) BETWEEN 8 AND 10 OR hour(appointment_ts) BETWEEN 16 AND 18 AS peak,
        CAST(2 * least(greatest(floor(coalesce(age, 0) / 20), 0), 4)
            + CASE WHEN gender = 'M' THEN 1 ELSE 0 END AS INTEGER) AS cohort
    FROM latest
    WHERE patient_id IS NOT NULL AND scheduled_ts IS NOT NULL AND appointment_ts IS NOT NULL
        AND no_show IN ('Yes', 'No')
)"""

HORIZON_ROWS = f"""{VISITS},
horizon_rows AS (
    SELECT *, appointment_ts - to_days(horizon) AS cutoff
    FROM (SELECT *, unnest([7, 5, 3, 1]) AS horizon FROM visits)
    WHERE scheduled_ts <= appointment_ts - to_days(horizon)
)"""

ORDERED_ROWS = f"""{HORIZON_ROWS},
ordered_rows AS (
    SELECT *,
        row_number() OVER (PARTITION BY horizon ORDER BY appointment_ts, appointment_id) - 1 AS place,
        count(*) OVER (PARTITION BY horizon) * 4 // 5 AS training
    FROM horizon_rows
)"""

LATEST_SCORES = """
latest_scores AS (
    SELECT * FROM logged_scores
    QUALIFY row_number() OVER (PARTITION BY appointment_id, horizon ORDER BY scored_ts DESC) = 1
        AND probability BETWEEN 0 AND 1
)"""
