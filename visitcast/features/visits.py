"""Extract visits from the versioned appointment feed and expand them by prediction horizon."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitcast.functions.formulas import derive_columns
from visitcast.functions.times import (
    days_before,
    days_between,
    epoch_micros,
    timestamp_literal,
    season,
)
from visitcast.operators.versions import last_per_key
from visitcast.sources.storage import materialize
from visitcast.sources.tables import require_columns

# Prediction horizons, in days before the appointment.
HORIZONS = (7, 5, 3, 1)
WEEK_AHEAD = 7

# Default as-of date for jobs; no job reads the system clock.
TODAY = date(2024, 3, 18)

TIME_ORDER = ("appointment_ts", "appointment_id")
ATTRIBUTES = (
    "age",
    "gender",
    "scholarship",
    "hypertension",
    "diabetes",
    "alcoholism",
    "handicap",
    "sms_received",
)
VISIT_KEYS = ("appointment_id", "patient_id", "scheduled_ts", "appointment_ts")

# Date arithmetic is expensive, so it is done once per visit rather than per horizon and pass.
_TIME_FEATURES = {
    "appointment_micros": epoch_micros("appointment_ts"),
    "appointment_hour": "hour(appointment_ts)",
    "appointment_day_of_week": "weekday(appointment_ts)",
    "appointment_month": "month(appointment_ts)",
    "appointment_season": season("month(appointment_ts)"),
    "lead_time": days_between("scheduled_ts", "appointment_ts"),
}

_DISPOSITION = """CASE
    WHEN patient_id IS NULL THEN 'no_patient'
    WHEN scheduled_ts IS NULL OR appointment_ts IS NULL THEN 'no_time'
    WHEN no_show IS NULL THEN 'open'
    WHEN no_show NOT IN ('Yes', 'No') THEN 'bad_label'
    ELSE 'visit' END"""


def get_latest_versions(
    feed: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest version of each appointment. Pass the required ``columns`` to reduce shuffle size."""
    if columns is not None:
        required_cols = list(dict.fromkeys(["appointment_id", *columns, "received_ts"]))
        require_columns(feed, required_cols)
        feed = feed.select(*required_cols)
    return last_per_key(feed, ["appointment_id"], ["received_ts"])


def with_disposition(appointments: DataFrame) -> DataFrame:
    """Add ``disposition`` ('visit' or the exclusion reason) and, for visits, ``label`` (1 = no-show)."""
    return derive_columns(
        appointments,
        {"disposition": _DISPOSITION},
        {"label": "if(disposition = 'visit', int(no_show = 'Yes'), NULL)"},
    )


def filter_visits(appointments: DataFrame) -> DataFrame:
    """Keep rows with a patient id, both timestamps and a valid outcome.

    Adds ``label``, ``lead_time`` in days and the appointment's hour, weekday, month, season and
    epoch microseconds.
    """
    return _filter_by_disposition(appointments, "disposition = 'visit'")


def labelled_visits(feed: DataFrame, columns: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Return ids, time columns, ``label`` and ``columns`` for appointments whose latest version is a visit."""
    latest_versions = get_latest_versions(feed, [*VISIT_KEYS, *columns, "no_show"])
    return filter_visits(latest_versions).drop("no_show", "received_ts")


def materialize_visits(
    feed: DataFrame, columns: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Materialize :func:`labelled_visits` for jobs that scan the result more than once."""
    return materialize(labelled_visits(feed, columns))


def filter_upcoming(appointments: DataFrame, today: date = TODAY) -> DataFrame:
    """Keep open appointments on or after ``today``, adding the same columns as :func:`filter_visits`."""
    return _filter_by_disposition(
        appointments,
        f"disposition = 'open' AND appointment_ts >= {timestamp_literal(today)}",
    )


def explode_horizons(
    visits: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Explode each visit into one row per ``horizon``, keeping rows already booked by their ``prediction_ts``."""
    horizon_array = F.lit(list(dict.fromkeys(horizons))).cast("array<int>")
    eligible_rows = visits.withColumn("horizon", F.explode(horizon_array)).filter(
        "lead_time >= horizon"
    )
    return derive_columns(
        eligible_rows, {"prediction_ts": days_before("appointment_ts", "horizon")}
    )


def horizon_rows(
    feed: DataFrame,
    columns: Sequence[str] = ATTRIBUTES,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Apply :func:`explode_horizons` to the feed's visits, materializing them first so repeated scans are cheap."""
    eligible_visits = labelled_visits(feed, columns).filter(
        f"lead_time >= {min(horizons)}"
    )
    return explode_horizons(materialize(eligible_visits), horizons)


def _filter_by_disposition(appointments: DataFrame, condition: str) -> DataFrame:
    return derive_columns(
        with_disposition(appointments).filter(condition).drop("disposition"),
        _TIME_FEATURES,
    )
