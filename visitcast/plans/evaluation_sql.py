"""DuckDB reference queries for the exact jobs in :mod:`visitcast.plans.evaluation`."""

from visitcast.plans.shared_sql import LATEST_APPOINTMENTS, LATEST_SCORES, VISITS

_SCORES = f"""{LATEST_SCORES},
scores AS (
    SELECT *, date_trunc('week', scored_ts)::DATE AS week_start
    FROM latest_scores WHERE outcome IN (0, 1)
)"""


def _threshold_sweep_sql(source: str, group_cols: str) -> str:
    return f"""
SELECT {group_cols}, step::INTEGER AS step, step::DOUBLE / 99 AS threshold,
    count(*) FILTER (outcome = 1 AND probability >= step::DOUBLE / 99) AS tp,
    count(*) FILTER (outcome = 0 AND probability >= step::DOUBLE / 99) AS fp,
    count(*) FILTER (outcome = 1 AND probability < step::DOUBLE / 99) AS fn,
    count(*) FILTER (outcome = 0 AND probability < step::DOUBLE / 99) AS tn
FROM (SELECT *, unnest(range(100)) AS step FROM {source})
GROUP BY {group_cols}, step"""


def _strategy_gains_sql(source: str, group_cols: str) -> str:
    """Build a threshold sweep query per strategy, with the ``gain`` over no intervention in tenths of a cost unit."""
    return f"""
SELECT *, CASE strategy WHEN 'call' THEN 4 * tp - fp ELSE 10 * tp - 20 * fp END AS gain,
    coalesce(gain / 10 / nullif(tp + fn, 0), 0) AS savings
FROM (SELECT *, unnest(['double_booking', 'call']) AS strategy FROM ({_threshold_sweep_sql(source, group_cols)}))"""


def _best_threshold_sql(source: str, group_cols: str) -> str:
    return f"""
SELECT * FROM ({_strategy_gains_sql(source, group_cols)})
QUALIFY row_number() OVER (PARTITION BY {group_cols}, strategy ORDER BY gain DESC, step) = 1"""


THRESHOLD_SWEEP = f"""
WITH {_SCORES}
SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall
FROM ({_threshold_sweep_sql("scores", "horizon")})
"""

COST_SAVINGS_CURVES = f"""
WITH {_SCORES}
SELECT horizon, strategy, step, threshold, tp + fn - gain / 10 AS model_cost,
    (tp + fn)::DOUBLE AS baseline_cost, 100 * savings AS savings_percent
FROM ({_strategy_gains_sql("scores", "horizon")})
"""

THRESHOLD_SELECTION = f"""
WITH {_SCORES}
SELECT horizon, strategy, step, threshold, savings, tp, fp, fn, tn,
    tp / nullif(tp + fn, 0) AS recall, tn / nullif(tn + fp, 0) AS specificity,
    tp / nullif(tp + fp, 0) AS "precision"
FROM ({_best_threshold_sql("scores", "horizon")})
"""

CLINIC_THRESHOLDS = f"""
WITH {_SCORES}, {LATEST_APPOINTMENTS},
placed AS (
    SELECT scores.*, clinic_id FROM scores JOIN latest USING (appointment_id)
    WHERE clinic_id IS NOT NULL
),
at_network_step AS (
    SELECT clinic_id, horizon, strategy, step AS network_step, own.savings AS network_savings
    FROM ({_strategy_gains_sql("placed", "clinic_id, horizon")}) own
    JOIN ({_best_threshold_sql("placed", "horizon")}) USING (horizon, strategy, step)
)
SELECT clinic_id, horizon, strategy, tp + fp + fn + tn AS score_count, tp + fn AS positives,
    step, threshold, savings, network_step, network_savings
FROM ({_best_threshold_sql("placed", "clinic_id, horizon")})
JOIN at_network_step USING (clinic_id, horizon, strategy)
"""

THRESHOLD_BACKTEST = f"""
WITH {_SCORES},
weekly AS ({_strategy_gains_sql("scores", "horizon, week_start")}),
tuned AS (
    SELECT horizon, this.week_start, strategy, step, sum(earlier.gain) AS earlier_gain
    FROM weekly this JOIN weekly earlier USING (horizon, strategy, step)
    WHERE earlier.week_start < this.week_start
    GROUP BY ALL HAVING sum(earlier.tp + earlier.fn) > 0
)
SELECT horizon, week_start, strategy, step, threshold, tp + fp + fn + tn AS score_count,
    tp + fn AS positives, tp, fp, savings
FROM weekly JOIN tuned USING (horizon, week_start, strategy, step)
QUALIFY row_number() OVER (
    PARTITION BY horizon, week_start, strategy ORDER BY earlier_gain DESC, step
) = 1
"""

INTERVENTION_DECISIONS = f"""
WITH {_SCORES},
tuned AS (
    SELECT horizon,
        min(threshold) FILTER (strategy = 'double_booking') AS double_booking_threshold,
        min(threshold) FILTER (strategy = 'call') AS call_threshold
    FROM ({_best_threshold_sql("scores", "horizon")}) WHERE tp + fn > 0 GROUP BY horizon
)
SELECT appointment_id, horizon, probability, (probability >= 0.3)::INTEGER AS predicted_no_show,
    double_booking_threshold, call_threshold,
    coalesce(probability >= double_booking_threshold, false) AS double_book,
    coalesce(probability >= call_threshold, false) AS give_call
FROM latest_scores LEFT JOIN tuned USING (horizon) WHERE outcome IS NULL
"""

ROC_CURVE = f"""
WITH {_SCORES},
counts AS (
    SELECT horizon, probability AS threshold, sum(outcome) AS positives, sum(1 - outcome) AS negatives
    FROM scores GROUP BY ALL
)
SELECT horizon, threshold,
    (sum(positives) OVER above)::BIGINT AS tp, (sum(negatives) OVER above)::BIGINT AS fp,
    tp / nullif(sum(positives) OVER (PARTITION BY horizon), 0) AS tpr,
    fp / nullif(sum(negatives) OVER (PARTITION BY horizon), 0) AS fpr
FROM counts WINDOW above AS (PARTITION BY horizon ORDER BY threshold DESC)
"""


def roc_auc_sql(group_cols: str) -> str:
    """Build a query for the exact ROC AUC per group, using the rank-sum formula."""
    return f"""
WITH {_SCORES},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY {group_cols} ORDER BY probability)
        + (count(*) OVER (PARTITION BY {group_cols}, probability) - 1) / 2 AS mid_rank
    FROM scores
)
SELECT {group_cols}, count(*) FILTER (outcome = 1) AS positives, count(*) FILTER (outcome = 0) AS negatives,
    (sum(mid_rank * outcome) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM ranked GROUP BY {group_cols}
"""


ROC_AUC = roc_auc_sql("horizon")

CLASSIFICATION_REPORT = f"""
WITH {_SCORES},
per_class AS (
    SELECT horizon, CASE class WHEN 1 THEN 'no_show' ELSE 'show' END AS report_row,
        coalesce(avg((outcome = class)::INTEGER) FILTER (predicted = class), 0) AS p,
        coalesce(avg((predicted = class)::INTEGER) FILTER (outcome = class), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1,
        count(*) FILTER (outcome = class) AS support,
        avg((predicted = outcome)::INTEGER) AS accuracy
    FROM (SELECT *, (probability >= 0.5)::INTEGER AS predicted, unnest([0, 1]) AS class FROM scores)
    GROUP BY horizon, class
)
SELECT horizon, report_row, p AS "precision", r AS recall, f1, support, accuracy FROM per_class
UNION ALL
SELECT horizon, 'macro_avg', avg(p), avg(r), avg(f1), sum(support)::BIGINT, min(accuracy)
FROM per_class GROUP BY horizon
UNION ALL
SELECT horizon, 'weighted_avg', weighted_avg(p, support), weighted_avg(r, support),
    weighted_avg(f1, support), sum(support)::BIGINT, min(accuracy)
FROM per_class GROUP BY horizon
"""

SCORE_HISTOGRAM = f"""
WITH {_SCORES},
bins AS (
    SELECT horizon, lo - margin AS lo, hi + margin AS hi, unnest(range(50))::INTEGER AS bin_no
    FROM (
        SELECT horizon, min(probability) AS lo, max(probability) AS hi,
            CASE WHEN lo = hi THEN 0.5 ELSE 0 END AS margin
        FROM scores GROUP BY horizon
    )
),
tried AS (
    SELECT *, least(floor((probability - lo) / (hi - lo) * 50), 49) = bin_no AS inside
    FROM bins JOIN scores USING (horizon)
)
SELECT horizon, bin_no, lo + bin_no * (hi - lo) / 50 AS bin_low,
    lo + (bin_no + 1) * (hi - lo) / 50 AS bin_high,
    count(*) FILTER (inside AND outcome = 0) AS show_count,
    count(*) FILTER (inside AND outcome = 1) AS no_show_count
FROM tried GROUP BY horizon, bin_no, lo, hi
"""

SMS_DAILY_NOSHOW_RATES = f"""
WITH {VISITS}
SELECT sms_received, appointment_ts::DATE AS appointment_date,
    nullif(count(*) FILTER (label = 1), 0) AS yes_count,
    nullif(count(*) FILTER (label = 0), 0) AS no_count,
    yes_count / (yes_count + no_count) AS no_show_rate, avg(label) AS filled_rate
FROM visits WHERE sms_received IS NOT NULL GROUP BY sms_received, appointment_date
"""

SMS_EFFECT_BOXPLOT = f"""
WITH quartered AS (
    SELECT sms_received, no_show_rate AS rate,
        quantile_cont(no_show_rate, [0.25, 0.5, 0.75]) OVER (PARTITION BY sms_received) AS q
    FROM ({SMS_DAILY_NOSHOW_RATES}) WHERE no_show_rate IS NOT NULL
),
fenced AS (
    SELECT *, greatest(q[1] - rate, rate - q[3]) <= 1.5 * (q[3] - q[1]) + 1e-12 AS inside
    FROM quartered
)
SELECT sms_received, count(*) AS day_count, q[1] AS q1, q[2] AS median, q[3] AS q3,
    min(rate) FILTER (inside) AS whisker_low, max(rate) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS outlier_count
FROM fenced GROUP BY sms_received, q
"""

CALL_EFFECT_REPORT = f"""
WITH {VISITS},
marked AS (
    SELECT entry.clinic_id, label, EXISTS (
        SELECT 1 FROM calendar_actions action
        WHERE action.appointment_id = visits.appointment_id AND action_kind = 'call'
            AND call_type IN ('reminder', 'confirmation') AND acted_ts < appointment_ts
    ) AS was_called
    FROM visits JOIN calendar_entries entry USING (appointment_id)
)
SELECT clinic_id, count(*) FILTER (was_called) AS called_visits,
    count(*) FILTER (NOT was_called) AS uncalled_visits,
    avg(label) FILTER (was_called) AS called_rate, avg(label) FILTER (NOT was_called) AS uncalled_rate,
    1 - called_rate / nullif(uncalled_rate, 0) AS relative_reduction
FROM marked GROUP BY clinic_id
"""
