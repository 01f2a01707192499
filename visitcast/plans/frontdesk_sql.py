"""DuckDB reference queries for the jobs in :mod:`visitcast.plans.frontdesk`."""


def typed_entries_sql(source: str = "calendar_entries") -> str:
    """Return the CTEs ``typed`` (entries parsed from ``source``) and ``placed`` (those with a valid slot)."""
    return f"""
typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(date_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            AND date_text >= '0001' THEN TRY_CAST(date_text AS DATE) END AS entry_date,
        CASE WHEN regexp_full_match(time_text, '([01]?[0-9]|2[0-3]):[0-5][0-9]')
            THEN TRY_CAST(time_text || ':00' AS TIME) END AS clock,
        hour(clock)::INTEGER AS slot_hour,
        coalesce(visit_type IN ('general', 'cardiology', 'dentistry', 'orthopedics', 'yellow'), false)
            AS known_type,
        if(known_type, visit_type, 'general') AS category,
        coalesce(booking_status = 'confirmed', false) AS is_confirmed
    FROM {source}
),
placed AS (SELECT * FROM typed WHERE entry_date IS NOT NULL AND clock IS NOT NULL)"""


_RISKS = """
risks AS (
    SELECT appointment_id, first(probability ORDER BY scored_ts DESC, horizon) AS probability
    FROM logged_scores WHERE probability BETWEEN 0 AND 1 GROUP BY appointment_id
)"""

_CANDIDATES = """
SELECT clinic_id,
    (row_number() OVER (PARTITION BY clinic_id ORDER BY acuity_score DESC, patient_id))::INTEGER
        AS acuity_rank,
    patient_id, patient_name, acuity_score
FROM patients WHERE clinic_id IS NOT NULL AND isfinite(acuity_score)"""

CALENDAR_ENTRIES_LOAD = f"""
WITH {typed_entries_sql()}
SELECT appointment_id, clinic_id, entry_date, slot_hour, minute(clock)::INTEGER AS slot_minute,
    category, is_confirmed,
    list_concat(
        if(entry_date IS NULL, ['date'], []), if(clock IS NULL, ['time'], []),
        if(known_type, [], ['type']), if(booking_status IN ('confirmed', 'pending'), [], ['status']),
        if(doctor_name <> '', [], ['doctor'])
    ) AS faults
FROM typed
"""


def _latest_value_sql(column: str, action_kind: str) -> str:
    predicate = f"action.action_kind = '{action_kind}' AND action.{column} IS NOT NULL"
    latest_expr = (
        f"last(action.{column} ORDER BY acted_ts, action_id) FILTER ({predicate})"
    )
    return f"coalesce({latest_expr}, any_value(entry.{column})) AS {column}"


CALENDAR_APPLY_ACTIONS = f"""
SELECT appointment_id, clinic_id, {_latest_value_sql("doctor_name", "edit")}, {_latest_value_sql("patient_name", "edit")},
    visit_type, specialty, {_latest_value_sql("date_text", "reschedule")}, {_latest_value_sql("time_text", "reschedule")},
    {_latest_value_sql("booking_status", "edit")}, {_latest_value_sql("notes", "edit")},
    count(*) FILTER (action_kind = 'edit') AS edit_count,
    count(*) FILTER (action_kind = 'reschedule') AS reschedule_count
FROM calendar_entries entry
LEFT JOIN (SELECT DISTINCT * FROM calendar_actions) action USING (appointment_id)
GROUP BY appointment_id, clinic_id, visit_type, specialty
HAVING count(*) FILTER (action_kind = 'cancel') = 0
"""

CALENDAR_GENERIC_FEATURES = rf"""
WITH {typed_entries_sql()},
sized AS (SELECT *, length(coalesce(notes, ''))::INTEGER AS letters FROM typed)
SELECT appointment_id, month(entry_date)::INTEGER AS date_text__month,
    (isodow(entry_date) - 1)::INTEGER AS date_text__weekday, slot_hour AS time_text__hour,
    count(*) OVER (PARTITION BY visit_type) / count(*) OVER () AS visit_type__frequency,
    count(*) OVER (PARTITION BY doctor_name) / count(*) OVER () AS doctor_name__frequency,
    letters AS notes__length,
    len(regexp_extract_all(coalesce(notes, ''), '[^ \t\r\n]+'))::INTEGER AS notes__word_count,
    (letters - avg(letters) OVER ()) / coalesce(nullif(stddev_pop(letters) OVER (), 0), 1)
        AS notes__length_zscore
FROM sized
"""

CALENDAR_WEEK_GRID = f"""
WITH {typed_entries_sql()},
weeks AS (SELECT DISTINCT clinic_id, date_trunc('week', entry_date)::DATE AS week_start FROM placed),
days AS (SELECT *, week_start + unnest(range(7))::INTEGER AS entry_date FROM weeks),
cells AS (SELECT *, unnest(range(8, 18))::INTEGER AS slot_hour FROM days)
SELECT clinic_id, week_start, entry_date AS slot_date, strftime(entry_date, '%a') AS day_name,
    slot_hour, printf('%02d:00', slot_hour) AS slot_label,
    count(appointment_id) AS entry_count, count(*) FILTER (is_confirmed) AS confirmed_count,
    coalesce(list(appointment_id ORDER BY clock, appointment_id) FILTER (clock IS NOT NULL), [])
        AS appointment_ids
FROM cells LEFT JOIN placed USING (clinic_id, entry_date, slot_hour)
GROUP BY clinic_id, week_start, entry_date, slot_hour
"""

CALENDAR_DAY_SUMMARY = f"""
WITH {typed_entries_sql()},
weeks AS (SELECT DISTINCT clinic_id, entry_date - dayofweek(entry_date)::INTEGER AS week_start FROM placed),
days AS (SELECT *, week_start + unnest(range(7))::INTEGER AS entry_date FROM weeks)
SELECT clinic_id, week_start, entry_date, strftime(entry_date, '%a') AS day_name,
    day(entry_date)::INTEGER AS day_number, entry_date = DATE '2024-03-18' AS is_today,
    count(appointment_id) AS entry_count, count(*) FILTER (is_confirmed) AS confirmed_count,
    strftime(entry_date + min(clock), '%-I:%M %p') AS first_time,
    strftime(entry_date + max(clock), '%-I:%M %p') AS last_time
FROM days LEFT JOIN placed USING (clinic_id, entry_date)
GROUP BY clinic_id, week_start, entry_date
"""

CALENDAR_WEEKDAY_GRID = f"""
WITH {typed_entries_sql()},
days AS (SELECT clinic_id, unnest(range(5))::INTEGER AS day_index FROM clinics),
cells AS (SELECT *, unnest(range(9, 18))::INTEGER AS slot_hour FROM days)
SELECT clinic_id, day_index, dayname(DATE '2024-03-18' + day_index) AS day_name, slot_hour,
    slot_hour || ':00' AS slot_label, count(appointment_id) AS entry_count,
    count(*) FILTER (category NOT IN ('yellow', 'cardiology')) AS general_count,
    count(*) FILTER (visit_type = 'yellow') AS yellow_count,
    count(*) FILTER (visit_type = 'cardiology') AS cardiology_count
FROM cells LEFT JOIN (SELECT *, (isodow(entry_date) - 1)::INTEGER AS day_index FROM placed)
    USING (clinic_id, day_index, slot_hour)
GROUP BY clinic_id, day_index, slot_hour
"""

SLOT_EXPECTED_NOSHOWS = f"""
WITH {typed_entries_sql()}, {_RISKS}
SELECT clinic_id, entry_date AS slot_date, slot_hour, category, count(*) AS entry_count,
    count(probability) AS scored_count, coalesce(sum(probability), 0) AS expected_noshows,
    max(probability) AS max_risk
FROM placed LEFT JOIN risks USING (appointment_id) GROUP BY ALL
"""

PATIENTS_BY_ACUITY = f"SELECT * FROM ({_CANDIDATES}) WHERE acuity_rank <= 10"

SPLIT_SLOT_ASSIGNMENT = f"""
WITH {typed_entries_sql()}, {_RISKS},
slots AS (
    SELECT appointment_id, clinic_id, entry_date AS slot_date, probability,
        (row_number() OVER (PARTITION BY clinic_id ORDER BY probability DESC, appointment_id))::INTEGER
            AS slot_rank
    FROM typed JOIN risks USING (appointment_id)
    WHERE entry_date >= DATE '2024-03-18' AND probability >= 0.3
)
SELECT slots.*, patient_id, acuity_score
FROM slots LEFT JOIN ({_CANDIDATES}) candidates
    ON candidates.clinic_id = slots.clinic_id AND acuity_rank = slot_rank
"""
