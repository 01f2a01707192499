"""DuckDB reference queries for the deterministic jobs in :mod:`visitcast.plans.splits`."""

from visitcast.features.table import FEATURES
from visitcast.plans.feature_tables_sql import FEATURE_TABLE_RULE_COHORTS
from visitcast.plans.shared_sql import LATEST_APPOINTMENTS, ORDERED_ROWS

APPOINTMENT_SEQUENCE_NUMBERS = f"""
WITH {LATEST_APPOINTMENTS}
SELECT appointment_id, appointment_ts,
    row_number() OVER (PARTITION BY appointment_ts ORDER BY appointment_id) - 1
        AS appointment_daily_id,
    row_number() OVER (ORDER BY appointment_ts, appointment_id) - 1 AS time_position
FROM latest WHERE appointment_ts IS NOT NULL
"""

TIME_ORDERED_SPLIT = f"""
WITH {ORDERED_ROWS}
SELECT horizon, appointment_id, appointment_ts, label, place AS time_position, CASE
    WHEN place >= training THEN 'test'
    WHEN place >= training - training // 5 THEN 'validation'
    ELSE 'fit' END AS split_role
FROM ordered_rows
"""

EXPANDING_FOLDS = f"""
WITH {ORDERED_ROWS},
folded AS (
    SELECT *, place >= training - (6 - fold) * (training // 6) AS tested
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS fold FROM ordered_rows)
    WHERE training >= 6 AND place < training - (5 - fold) * (training // 6)
)
SELECT horizon, fold,
    count(*) FILTER (NOT tested) AS train_rows,
    count(*) FILTER (tested) AS test_rows,
    count(*) FILTER (NOT tested AND label = 1) AS train_positives,
    count(*) FILTER (tested AND label = 1) AS test_positives,
    arg_min(appointment_id, place) FILTER (tested) AS first_test_id,
    arg_max(appointment_id, place) FILTER (tested) AS last_test_id,
    min(appointment_ts) FILTER (tested) AS first_test_ts,
    max(appointment_ts) FILTER (tested) AS last_test_ts
FROM folded GROUP BY horizon, fold
"""

CLASS_WEIGHTS = f"""
WITH {ORDERED_ROWS}
SELECT horizon, label, count(*) AS class_count, training AS train_rows,
    training / (count(*) OVER (PARTITION BY horizon) * count(*)) AS class_weight
FROM ordered_rows WHERE place < training GROUP BY horizon, label, training
"""


def _standardize_sql(feature: str) -> str:
    train_window = (
        f"({feature}) FILTER (split_role <> 'test') OVER (PARTITION BY horizon)"
    )
    stddev = f"CASE WHEN min{train_window} = max{train_window} THEN 1 ELSE stddev_pop{train_window} END"
    return f"({feature} - avg{train_window}) / {stddev} AS {feature}"


TRAIN_FITTED_SCALING = f"""
SELECT horizon, appointment_id, split_role <> 'test' AS is_train, {", ".join(map(_standardize_sql, FEATURES))}
FROM ({FEATURE_TABLE_RULE_COHORTS}) JOIN ({TIME_ORDERED_SPLIT}) USING (horizon, appointment_id)
QUALIFY bool_or(split_role <> 'test') OVER (PARTITION BY horizon)
"""
