"""Patient-level aggregates over all visits."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitcast.features.history import LOOKBACK_VISITS
from visitcast.functions.formulas import derive_columns, aliased_columns
from visitcast.functions.numbers import flag
from visitcast.functions.times import timestamp_literal, whole_days_between
from visitcast.operators.lookup import join_summary, skew_safe_join
from visitcast.operators.sizing import materialize_summary


def patient_records(visits: DataFrame, today: date) -> DataFrame:
    """Aggregate all visits before ``today`` into one row per patient, regardless of lead time.

    A zero lead time counts as a rescheduling and a negative one as a cancellation. A frequent
    rescheduler is a patient whose rescheduling rate exceeds the overall rate.
    """
    past_visits = visits.filter(f"appointment_ts < {timestamp_literal(today)}")
    agg_exprs = {
        "total_appointments": "count(*)",
        "patient_noshow_rate": "avg(label)",
        "days_since_last_appointment": whole_days_between(
            "max(appointment_ts)", timestamp_literal(today)
        ),
        "avg_lead_time": "avg(lead_time)",
        "rescheduling_rate": "avg(int(lead_time = 0))",
        "cancellation_rate": "avg(int(lead_time < 0))",
    }
    reschedule_count = "CAST(count_if(lead_time = 0) AS decimal(18))"
    patient_stats = past_visits.groupBy("patient_id").agg(
        *aliased_columns({**agg_exprs, "own": reschedule_count})
    )
    global_stats = past_visits.agg(
        *aliased_columns({"visit_count": "count(*)", "overall": reschedule_count})
    )
    flag_exprs = {
        "frequent_rescheduler": flag("own * visit_count > overall * total_appointments")
    }
    return join_summary(patient_stats, global_stats).select(
        "patient_id", *agg_exprs, *aliased_columns(flag_exprs)
    )


def period_outcomes(visits: DataFrame) -> DataFrame:
    """Pre-aggregate visits by patient and ``period`` for :func:`patient_outcomes`.

    Nearly all periods are small enough that their latest N visits cover them completely. These take one shuffle,
    with a top-N limit that Spark applies before and after it; only larger periods are rescanned.
    ``visits`` should be materialized.
    """
    group_cols = ["patient_id", "period"]
    max_lookback = max(LOOKBACK_VISITS)
    recency_window = "OVER (PARTITION BY patient_id, period ORDER BY appointment_ts DESC, appointment_id DESC)"
    recent_aggs = {
        "last_appointment_ts": "max(appointment_ts)",
        "labels": "sort_array(collect_list((age, label))).label",
    }
    ranked = derive_columns(visits, {"age": f"row_number() {recency_window}"})
    recent = (
        ranked.filter(f"age <= {max_lookback + 1}")
        .groupBy(*group_cols)
        .agg(*aliased_columns(recent_aggs))
    )
    outcome_exprs = {
        "visit_count": "bigint(size(labels))",
        "no_shows": "bigint(size(array_remove(labels, 0)))",
        "last_appointment_ts": "last_appointment_ts",
        "no_show_streak": "array_position(array_append(labels, 0), 0) - 1",
        "show_streak": "array_position(array_append(labels, 1), 1) - 1",
        "latest_labels": "labels",
    }
    small_periods = recent.filter(f"size(labels) <= {max_lookback}").select(
        *group_cols, *aliased_columns(outcome_exprs)
    )
    large_periods = recent.filter(f"size(labels) > {max_lookback}").selectExpr(
        *group_cols, f"slice(labels, 1, {max_lookback}) AS latest_labels"
    )
    large_periods = materialize_summary(large_periods)
    large_period_visits = skew_safe_join(
        visits,
        large_periods.select(*group_cols),
        group_cols,
        "appointment_id",
        "left_semi",
    )
    return small_periods.unionByName(
        _period_totals(large_period_visits, group_cols).join(large_periods, group_cols)
    )


def _period_totals(visits: DataFrame, group_cols: list[str]) -> DataFrame:
    """Compute counts and trailing streaks for periods of any size, using two aggregations that combine map-side."""
    events = visits.selectExpr(
        *group_cols,
        "appointment_id",
        "label",
        "struct(appointment_ts, appointment_id) AS moment",
    )
    latest_by_outcome = events.groupBy(*group_cols).agg(
        F.expr("max(if(label = 0, moment, NULL)) AS last_kept"),
        F.expr("max(if(label = 1, moment, NULL)) AS last_missed"),
    )
    agg_exprs = {
        "visit_count": "count(*)",
        "no_shows": "count_if(label = 1)",
        "last_appointment_ts": "max(moment.appointment_ts)",
        "no_show_streak": "count_if(last_kept IS NULL OR moment > last_kept)",
        "show_streak": "count_if(last_missed IS NULL OR moment > last_missed)",
    }
    return (
        skew_safe_join(
            events, latest_by_outcome, group_cols, spread_by="appointment_id"
        )
        .groupBy(*group_cols)
        .agg(*aliased_columns(agg_exprs))
    )


def patient_outcomes(periods: DataFrame) -> DataFrame:
    """Roll up :func:`period_outcomes` into each patient's no-show rates and streaks as of their latest visit.

    The number of periods per patient is bounded by the date range, regardless of visit count.
    """
    later_periods_window = "OVER (PARTITION BY patient_id ORDER BY period DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    later_count_exprs = {
        "missed_since": f"sum(no_shows) {later_periods_window}",
        "kept_since": f"sum(visit_count - no_shows) {later_periods_window}",
    }
    summary_aggs = {
        "total_appointments": "sum(visit_count)",
        "last_appointment_ts": "max(last_appointment_ts)",
        "patient_noshow_rate": "sum(no_shows) / sum(visit_count)",
    }
    streak_aggs = {
        "no_show_streak": "sum(if(kept_since > 0, 0, no_show_streak))",
        "show_streak": "sum(if(missed_since > 0, 0, show_streak))",
    }
    label_aggs = {
        "labels": "flatten(sort_array(collect_list((period, latest_labels)), false).latest_labels)"
    }
    rate_exprs = {
        f"patient_noshow_rate_last_{lookback}": (
            f"size(array_remove(slice(labels, 1, {lookback}), 0)) / least(size(labels), {lookback})"
        )
        for lookback in LOOKBACK_VISITS
    }
    totals = (
        derive_columns(periods, later_count_exprs)
        .groupBy("patient_id")
        .agg(*aliased_columns(summary_aggs | streak_aggs | label_aggs))
    )
    return totals.select(
        "patient_id", *summary_aggs, *aliased_columns(rate_exprs), *streak_aggs
    )
