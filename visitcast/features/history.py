"""Point-in-time patient history features.

A row's history is the patient's visits with the same horizon that took place strictly before the
row's ``prediction_ts``. To avoid a self-join, visits are ordered on one timeline per patient, and each
reads the running totals as of one horizon earlier. When the history comes from a separate DataFrame,
the input rows are unioned into the timeline at their prediction time. For a rolling 30-day count, each
visit emits an expiry event 30 days later that subtracts its contribution. The timeline is split into
slices so that a heavily skewed patient id is distributed across many tasks.
"""

import re
from collections.abc import Callable, Collection, Iterable

from pyspark.sql import DataFrame

from visitcast.features.booking import IS_MORNING, IS_RUSH_HOUR, IS_WEEKEND
from visitcast.functions.formulas import derive_columns, aliased_columns
from visitcast.functions.numbers import flag, ratio
from visitcast.functions.times import MICROS_PER_DAY, date_of_micros, season
from visitcast.operators.slices import (
    Slices,
    Totals,
    running_maxima,
    running_minima,
    running_sums,
)

DEFAULT_RECENCY_DAYS = 365
DEFAULT_SMS_RESPONSE_RATE = 0.5
LOOKBACK_VISITS = (3, 5)

_PATIENT_KEY = ("patient_id", "horizon")
_HORIZON_MICROS = f"(horizon * {MICROS_PER_DAY})"
_MAX_LOOKBACK_VISITS = max(LOOKBACK_VISITS)
_VISIT_COLUMNS = (
    "label",
    "lead_time",
    "sms_received",
    "appointment_hour",
    "appointment_day_of_week",
    "appointment_season",
)
_SEASONS = (1, 2, 3, 4)
_TIME_SLOTS = {
    "weekend": IS_WEEKEND,
    "morning": IS_MORNING,
    "afternoon": f"NOT {IS_MORNING}",
    "peak_hour": IS_RUSH_HOUR,
    "off_peak": f"NOT {IS_RUSH_HOUR}",
}
_SEGMENT_CONDITIONS = {
    "sms": "sms_received = 1",
    **_TIME_SLOTS,
    **{
        f"season{season_id}": f"appointment_season = {season_id}"
        for season_id in _SEASONS
    },
}
# Window runtime grows with the number of aggregates, so each segment's counts are bit-packed into
# one value: visits in the low bits, no-shows in the high bits.
_VISIT_COUNT_BITS = 32

# Rolling count column -> (window length in days, visit filter).
_RECENT_COUNTS = {
    "_month_visits": (30, "true"),
    "_week_visits": (7, "true"),
    "_month_sms_visits": (30, "sms_received = 1"),
    "_month_sms_kept": (30, "sms_received = 1 AND label = 0"),
}


def _when_visit(expr: str, condition: str = "true", otherwise: str = "NULL") -> str:
    """Build SQL that returns ``expr`` for visit events matching ``condition``, else ``otherwise``.

    ``_age`` is 0 for a visit, the days elapsed for an expiry event, and null for a prediction row.
    """
    return f"if(_age = 0 AND {condition}, {expr}, {otherwise})"


def _visit_indicator(condition: str) -> str:
    return _when_visit("1", condition, "0")


def _unpack_visit_count(kind: str) -> str:
    return f"(_{kind}_tally & {2**_VISIT_COUNT_BITS - 1})"


def _unpack_noshow_count(kind: str) -> str:
    return f"shiftright(_{kind}_tally, {_VISIT_COUNT_BITS})"


def _moments(name: str, expr: str) -> dict[str, str]:
    return {
        f"_{name}_sum": _when_visit(expr, otherwise="0"),
        f"_{name}_squares": _when_visit(f"({expr}) * ({expr})", otherwise="0"),
    }


_RUNNING_TOTALS = {
    **running_sums(
        _all_visits=_visit_indicator("true"),
        _all_missed=_visit_indicator("label = 1"),
        **{
            f"_{segment}_tally": _when_visit(
                f"if(label = 1, {2**_VISIT_COUNT_BITS + 1}, 1)", condition, "0"
            )
            for segment, condition in _SEGMENT_CONDITIONS.items()
        },
        **{
            name: f"if({condition}, CASE _age WHEN 0 THEN 1 WHEN {days} THEN -1 ELSE 0 END, 0)"
            for name, (days, condition) in _RECENT_COUNTS.items()
        },
        **_moments("hour", "appointment_hour"),
        **_moments("weekday", "appointment_day_of_week"),
        _same_instant=_visit_indicator("lead_time = 0"),
        _after_the_fact=_visit_indicator("lead_time < 0"),
    ),
    **running_minima(
        _first_moment=_when_visit("_moment"),
        _first=_when_visit("(_moment, appointment_id, lead_time)"),
    ),
    **running_maxima(_last_moment=_when_visit("_moment")),
}

_DERIVED_TOTALS = {
    # Sum lead times as offsets from the patient's first lead time, so that identical values give a
    # standard deviation of exactly 0 instead of floating-point noise.
    **running_sums(**_moments("lead", "lead_time - _first.lead_time")),
    # A streak starts after the last visit with the opposite outcome.
    **running_maxima(
        _last_missed=_when_visit("_all_visits", "label = 1"),
        _last_kept=_when_visit("_all_visits", "label = 0"),
    ),
    # Ring buffer over the last k visits, indexed by visit number modulo k. Each slot stores the cumulative
    # no-show count just before its latest visit, so the oldest slot holds the count before all k visits.
    **running_maxima(
        **{
            f"_turn{slot}": _when_visit(
                "_all_missed - label", f"_all_visits % {_MAX_LOOKBACK_VISITS} = {slot}"
            )
            for slot in range(_MAX_LOOKBACK_VISITS)
        }
    ),
}


def _sample_stddev(name: str) -> str:
    """Build the sample standard deviation expression from :func:`_moments`. Requires at least two visits."""
    sum_squared_deviations = (
        f"_{name}_squares - _{name}_sum * (_{name}_sum / _all_visits)"
    )
    return f"sqrt(greatest({sum_squared_deviations}, 0D) / (_all_visits - 1))"


def _select_by_season(unpack_count: Callable[[str], str]) -> str:
    when_clauses = " ".join(
        f"WHEN {season_id} THEN {unpack_count(f'season{season_id}')}"
        for season_id in _SEASONS
    )
    return f"CASE season {when_clauses} END"


def _recent_noshow_rate(lookback: int) -> str:
    when_clauses = " ".join(
        f"WHEN {slot} THEN _turn{slot}" for slot in range(_MAX_LOOKBACK_VISITS)
    )
    prior_noshows = f"CASE greatest(_all_visits - {lookback - 1}, 1) % {_MAX_LOOKBACK_VISITS} {when_clauses} END"
    return ratio(f"_all_missed - {prior_noshows}", f"least(_all_visits, {lookback})")


def _whole_days(start: str, end: str) -> str:
    return f"int(({end} - {start}) div {MICROS_PER_DAY})"


_OVERALL_RATE = ratio("_all_missed", "_all_visits")
_SMS_RESPONSE = ratio(
    f"{_unpack_visit_count('sms')} - {_unpack_noshow_count('sms')}",
    _unpack_visit_count("sms"),
    f"if(_all_visits > 0, {DEFAULT_SMS_RESPONSE_RATE}, NULL)",
)

OUTCOME_FEATURES = {
    "total_appointments": "_all_visits",
    "patient_noshow_rate": _OVERALL_RATE,
    **{
        f"patient_noshow_rate_last_{lookback}": _recent_noshow_rate(lookback)
        for lookback in LOOKBACK_VISITS
    },
    "prev_appointment_was_noshow": flag("_last_missed = _all_visits"),
    "no_show_streak": "_all_visits - coalesce(_last_kept, 0)",
    "show_streak": "_all_visits - coalesce(_last_missed, 0)",
}
RECENCY_FEATURES = {
    "days_since_last_appointment": f"coalesce({_whole_days('_last_moment', '_moment')}, {DEFAULT_RECENCY_DAYS})",
    "appointment_frequency": f"_all_visits / greatest({_whole_days('_first_moment', '_last_moment')} / 30D, 1D)",
    "last_month_appointments": "_month_visits",
    "last_week_appointments": "_week_visits",
}
BOOKING_HABIT_FEATURES = {
    "avg_lead_time": f"_first.lead_time + {ratio('_lead_sum', '_all_visits')}",
    "lead_time_std": f"if(_all_visits > 1, {_sample_stddev('lead')}, 0D)",
    "appointment_time_consistency": f"if(_all_visits > 1, 1 - {_sample_stddev('hour')} / 12, 0D)",
    "appointment_day_consistency": f"if(_all_visits > 1, 1 - {_sample_stddev('weekday')} / 3.5D, 0D)",
}
LATE_BOOKING_FEATURES = {
    "rescheduling_rate": ratio("_same_instant", "_all_visits", 0),
    "cancellation_rate": ratio("_after_the_fact", "_all_visits", 0),
}
TIME_SLOT_FEATURES = {
    f"{slot}_noshow_rate": ratio(
        _unpack_noshow_count(slot), _unpack_visit_count(slot), _OVERALL_RATE
    )
    for slot in _TIME_SLOTS
}
SEASON_FEATURES = {
    "season": "season",
    "seasonal_noshow_rate": ratio(
        _select_by_season(_unpack_noshow_count),
        _select_by_season(_unpack_visit_count),
        _OVERALL_RATE,
    ),
    "season_appointment_freq": ratio(
        _select_by_season(_unpack_visit_count), "_all_visits", 0
    ),
}
SMS_RESPONSE_FEATURES = {
    "sms_appointments": _unpack_visit_count("sms"),
    "sms_response_rate": _SMS_RESPONSE,
    "recent_sms_response": ratio(
        "_month_sms_kept", "_month_sms_visits", f"coalesce({_SMS_RESPONSE}, 0)"
    ),
}
HISTORY_FEATURES = (
    OUTCOME_FEATURES
    | RECENCY_FEATURES
    | BOOKING_HABIT_FEATURES
    | LATE_BOOKING_FEATURES
    | TIME_SLOT_FEATURES
    | SEASON_FEATURES
    | SMS_RESPONSE_FEATURES
)


def with_history(
    rows: DataFrame,
    features: Collection[str] = HISTORY_FEATURES,
    visits: DataFrame | None = None,
) -> DataFrame:
    """Add the requested history features to horizon rows; rates are null where there is no history.

    History is read from ``visits``, which defaults to ``rows``. Only the running totals required
    by ``features`` are computed.
    """
    feature_exprs = [HISTORY_FEATURES[name] for name in features]
    derived_totals = _referenced_totals(feature_exprs, _DERIVED_TOTALS)
    totals = _referenced_totals(
        [*feature_exprs, *(expr for _, expr in derived_totals.values())],
        _RUNNING_TOTALS,
    )
    day_offsets = sorted(
        {0, *(days for name, (days, _) in _RECENT_COUNTS.items() if name in totals)}
    )

    prediction_time = {"_moment": f"appointment_micros - {_HORIZON_MICROS}"}
    visits = rows if visits is None else visits
    row_count, lag = _row_count_and_max_lag(rows) if visits is rows else (None, None)
    if lag:
        timeline = derive_columns(
            _build_visit_events(rows, day_offsets),
            {"_stretched": _rescale_time("_moment", lag)},
        )
        slices = Slices.cut(
            timeline,
            _PATIENT_KEY,
            ["_stretched", "_age", "appointment_id"],
            row_count * len(day_offsets),
        )
        zero_fill_exprs = {
            name: f"coalesce({name}, 0)"
            for name, (agg_func, _) in {**totals, **derived_totals}.items()
            if agg_func == "sum"
        }
        totals_df = derive_columns(
            slices.trailing(lag, totals, derived_totals).filter("_age = 0"),
            zero_fill_exprs | prediction_time,
        )
    else:
        events = _build_visit_events(visits, day_offsets).select(
            *_PATIENT_KEY, "appointment_id", *_VISIT_COLUMNS, "_age", "_moment"
        )
        timeline = derive_columns(rows, prediction_time).unionByName(
            events, allowMissingColumns=True
        )
        slices = Slices.cut(
            timeline, _PATIENT_KEY, ["_moment", "_age", "appointment_id"]
        )
        totals_df = slices.running(totals, derived_totals).filter("_age IS NULL")
    return _features_from_totals(
        totals_df, rows.columns, features, date_of_micros("_moment")
    )


def with_default_history(
    rows: DataFrame, features: Collection[str] = HISTORY_FEATURES
) -> DataFrame:
    """Add history features with the default values for a patient with no prior visits."""
    # On a timeline containing only the prediction row, each total equals that row's own contribution.
    projections = [
        {
            name: f"bigint({expr})" if agg_func == "sum" else expr
            for name, (agg_func, expr) in totals.items()
        }
        for totals in (_RUNNING_TOTALS, _DERIVED_TOTALS)
    ]
    totals_df = derive_columns(
        rows, {"_age": "int(NULL)", "_moment": "0L"}, *projections
    )
    return _features_from_totals(totals_df, rows.columns, features, "prediction_ts")


def _build_visit_events(visits: DataFrame, day_offsets: Collection[int]) -> DataFrame:
    offset_expr = f"explode(array({', '.join(map(str, day_offsets))}))"
    return derive_columns(
        visits,
        {"_age": offset_expr},
        {"_moment": f"appointment_micros + _age * {MICROS_PER_DAY}"},
    )


def _row_count_and_max_lag(rows: DataFrame) -> tuple[int, int | None]:
    """Return the row count and the maximum horizon in microseconds.

    The latter is None if there are no rows, a horizon is below 1, or :func:`_rescale_time` could overflow.
    """
    bound_exprs = ("min(horizon)", "max(horizon)", "max(abs(appointment_micros))")
    count, min_horizon, max_horizon, max_abs_micros = rows.selectExpr(
        "count(*)", *bound_exprs
    ).first()
    if (
        not count
        or min_horizon < 1
        or (max_abs_micros + max_horizon * MICROS_PER_DAY) * max_horizon // min_horizon
        >= 2**62
    ):
        return count, None
    return count, max_horizon * MICROS_PER_DAY


def _rescale_time(time_expr: str, lag: int) -> str:
    """Rescale a timestamp so that every horizon spans ``lag``, preserving order.

    This is needed because window frame bounds must be constant.
    """
    remainder = f"pmod({time_expr}, {_HORIZON_MICROS})"
    return f"(({time_expr} - {remainder}) div {_HORIZON_MICROS}) * {lag} + {remainder}"


def _referenced_totals(exprs: Iterable[str], totals: Totals) -> Totals:
    tokens = set(re.findall(r"\w+", " ".join(exprs)))
    return {name: total for name, total in totals.items() if name in tokens}


def _features_from_totals(
    totals_df: DataFrame,
    columns: list[str],
    features: Collection[str],
    prediction_date: str,
) -> DataFrame:
    with_season = derive_columns(
        totals_df, {"season": season(f"month({prediction_date})")}
    )
    return with_season.select(
        *columns, *aliased_columns({name: HISTORY_FEATURES[name] for name in features})
    )
