"""DuckDB reference queries for the feature table jobs in :mod:`visitcast.plans.features`."""

from visitcast.features.table import FEATURE_COLUMNS
from visitcast.plans.history_sql import (
    BOOKING_FEATURES,
    HISTORY_COHORT_FILL,
    HISTORY_OUTCOMES,
    HISTORY_RECENCY,
    HISTORY_RISK_FLAGS,
    INTERACTION_FORMULAS,
    PATIENT_COLD_START_PROFILE,
)
from visitcast.plans.shared_sql import VISITS


def _feature_table_sql(history_query: str) -> str:
    feature_exprs = ", ".join(
        f"coalesce({name}, 0)::{data_type} AS {name}"
        for name, data_type in FEATURE_COLUMNS.items()
    )
    return f"""
WITH {VISITS}
SELECT horizon, appointment_id, patient_id, appointment_ts, label, cohort, {feature_exprs}
FROM (
    SELECT *, {INTERACTION_FORMULAS}
    FROM ({BOOKING_FEATURES}) JOIN ({history_query}) USING (horizon, appointment_id)
)
JOIN (SELECT appointment_id, patient_id, appointment_ts FROM visits) USING (appointment_id)
"""


FEATURE_TABLE_RULE_COHORTS = _feature_table_sql(f"""
SELECT * FROM ({HISTORY_COHORT_FILL})
JOIN (
    SELECT horizon, appointment_id, no_show_streak, show_streak, prev_appointment_was_noshow
    FROM ({HISTORY_OUTCOMES})
) USING (horizon, appointment_id)
JOIN ({HISTORY_RECENCY}) USING (horizon, appointment_id)
JOIN ({HISTORY_RISK_FLAGS}) USING (horizon, appointment_id)
""")

FEATURE_TABLE_NO_HISTORY = _feature_table_sql(f"""
SELECT * EXCLUDE (patient_id),
    patient_noshow_rate AS patient_noshow_rate_last_3,
    patient_noshow_rate AS patient_noshow_rate_last_5,
    0 AS appointment_frequency, 0 AS no_show_streak, 0 AS show_streak,
    0 AS prev_appointment_was_noshow, 0 AS noshow_rate_trend,
    0 AS high_risk_patient, 0 AS recent_high_risk
FROM ({PATIENT_COLD_START_PROFILE})
""")
