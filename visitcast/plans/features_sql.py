"""DuckDB reference queries for the booking and cohort jobs in :mod:`visitcast.plans.features`."""

from visitcast.plans.shared_sql import HORIZON_ROWS, ORDERED_ROWS, VISITS

HORIZON_TIMING_FEATURES = f"""
WITH {HORIZON_ROWS}
SELECT horizon, appointment_id, cutoff AS prediction_ts, lead_time,
    floor(lead_time)::INTEGER AS days_until_appointment,
    lead_time * lead_time AS lead_time_squared,
    hour(scheduled_ts)::INTEGER AS scheduled_hour,
    (isodow(scheduled_ts) - 1)::INTEGER AS scheduled_day_of_week,
    hour(appointment_ts)::INTEGER AS appointment_hour,
    (isodow(appointment_ts) - 1)::INTEGER AS appointment_day_of_week,
    quarter(appointment_ts + INTERVAL 1 MONTH)::INTEGER AS appointment_season,
    weekend::INTEGER AS is_weekend_appointment,
    morning::INTEGER AS is_morning_appointment,
    peak::INTEGER AS is_rush_hour_appointment,
    coalesce(lead_time < 2 AND sms_received = 1, false)::INTEGER AS late_sms,
    sms_received * lead_time AS sms_lead_time
FROM horizon_rows
"""

VISIT_HEALTH_FEATURES = f"""
WITH {VISITS}
SELECT appointment_id, label, age, scholarship, alcoholism,
    coalesce(age < 12, false)::INTEGER AS is_child,
    coalesce(age BETWEEN 12 AND 17, false)::INTEGER AS is_teen,
    coalesce(age >= 65, false)::INTEGER AS is_elderly,
    coalesce(hypertension::BIGINT + diabetes + alcoholism + handicap >= 2, false)::INTEGER
        AS multiple_conditions,
    2 * (hypertension::DOUBLE + diabetes) + 1.5 * (alcoholism::DOUBLE + handicap) AS health_score,
    (1 + scholarship) * (NOT weekend AND NOT peak)::INTEGER AS accessibility_score
FROM visits
"""

AGE_QUINTILE_GROUPS = f"""
WITH {HORIZON_ROWS},
ages AS (
    SELECT horizon, list(age::DOUBLE ORDER BY age) AS sorted, count(*) - 1 AS last
    FROM horizon_rows WHERE age IS NOT NULL GROUP BY horizon
),
quintiles AS (
    SELECT horizon, [
        sorted[last * fifth // 5 + 1] + (last * fifth % 5) / 5
            * (sorted[(last * fifth + 4) // 5 + 1] - sorted[last * fifth // 5 + 1])
        FOR fifth IN range(6)
    ] AS edges
    FROM ages
),
binned AS (
    SELECT horizon, appointment_id, age, edges, CASE
        WHEN list_unique(edges) < 6 THEN NULL
        WHEN age <= edges[2] THEN 1 WHEN age <= edges[3] THEN 2 WHEN age <= edges[4] THEN 3
        WHEN age <= edges[5] THEN 4 WHEN age <= edges[6] THEN 5 END AS bin
    FROM horizon_rows LEFT JOIN quintiles USING (horizon)
)
SELECT horizon, appointment_id, age,
    ['very_young', 'young', 'middle', 'senior', 'elderly'][bin] AS age_group,
    edges[bin] AS lower_edge, edges[bin + 1] AS upper_edge
FROM binned
"""

LEAD_TIME_TAIL_FLAGS = f"""
WITH {HORIZON_ROWS},
tails AS (
    SELECT horizon, quantile_cont(lead_time, 0.05) AS p05, quantile_cont(lead_time, 0.95) AS p95
    FROM horizon_rows GROUP BY horizon
)
SELECT horizon, appointment_id, lead_time, p05, p95,
    (lead_time < p05 - 1e-12)::INTEGER AS rush_appointment,
    (lead_time > p95 + 1e-12)::INTEGER AS planned_appointment
FROM horizon_rows JOIN tails USING (horizon)
"""

COHORT_STATISTICS = f"""
WITH {HORIZON_ROWS},
seasons AS (
    SELECT horizon, cohort, avg(rate) AS seasonal
    FROM (
        SELECT horizon, cohort, avg(label) AS rate
        FROM horizon_rows GROUP BY horizon, cohort, month(appointment_ts)
    )
    GROUP BY horizon, cohort
),
genders AS (
    SELECT horizon, cohort, first(gender ORDER BY uses DESC, gender) AS commonest
    FROM (
        SELECT horizon, cohort, gender, count(*) AS uses
        FROM horizon_rows WHERE gender IS NOT NULL GROUP BY ALL
    )
    GROUP BY horizon, cohort
)
SELECT horizon, cohort, count(*) AS cohort_size, avg(label) AS avg_noshow_rate, avg(age) AS avg_age,
    min(commonest) AS common_gender,
    avg(scholarship) AS scholarship_rate, avg(hypertension) AS hypertension_rate,
    avg(diabetes) AS diabetes_rate, avg(alcoholism) AS alcoholism_rate,
    avg(lead_time) AS avg_lead_time, stddev_samp(lead_time) AS lead_time_std,
    coalesce(avg(label) FILTER (weekend), 0) AS weekend_noshow_rate,
    coalesce(avg(label) FILTER (morning), 0) AS morning_noshow_rate,
    coalesce(avg(label) FILTER (NOT morning), 0) AS afternoon_noshow_rate,
    min(seasonal) AS seasonal_noshow_rate,
    coalesce(avg(1 - label) FILTER (sms_received = 1), 0.5) AS sms_response_rate
FROM horizon_rows JOIN seasons USING (horizon, cohort) LEFT JOIN genders USING (horizon, cohort)
GROUP BY horizon, cohort
"""

COHORT_RATES_TRAIN_ONLY = f"""
WITH {ORDERED_ROWS},
overall AS (
    SELECT horizon, avg(label) FILTER (place < training) AS rate FROM ordered_rows GROUP BY horizon
)
SELECT horizon, cohort,
    count(*) FILTER (place < training) AS train_rows,
    count(*) FILTER (place >= training) AS test_rows,
    avg(label) FILTER (place < training) AS train_rate,
    avg(label) FILTER (place >= training) AS test_rate,
    avg(label) AS all_rate,
    coalesce(train_rate, min(rate)) AS fill_rate
FROM ordered_rows JOIN overall USING (horizon)
GROUP BY horizon, cohort
"""
