"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone.

``timestampdiff``, ``date_format`` and casts to ``timestamp`` use the session time zone and give wrong
results during DST gaps and overlaps. This module uses interval arithmetic instead.
Functions take and return SQL expressions.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, TimestampNTZType, TimestampType

from visitcast.functions.formulas import derive_columns, quoted

MICROS_PER_DAY = 86_400_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"
_ZONE_SUFFIX = r":[0-9.]+ *([A-Za-z]|[+-][0-9])"


def timestamp_literal(value: date) -> str:
    """Format a naive datetime, or a date at midnight, as a ``TIMESTAMP_NTZ`` literal."""
    return f"TIMESTAMP_NTZ '{value.isoformat()}'"


def micros_between(start: str, end: str) -> str:
    """Return the number of microseconds from ``start`` to ``end``."""
    return f"(({end} - {start}) div {_MICROSECOND})"


def days_between(start: str, end: str) -> str:
    """Return the fractional number of 24-hour days from ``start`` to ``end``."""
    return f"({micros_between(start, end)} / {MICROS_PER_DAY}D)"


def whole_days_between(start: str, end: str) -> str:
    """Return the number of complete 24-hour days from ``start`` to a later ``end``."""
    return f"int(({end} - {start}) div INTERVAL '1' DAY)"


def days_before(timestamp: str, days: str | int) -> str:
    """Subtract ``days`` from a timestamp, preserving the time of day."""
    return f"({timestamp} - make_dt_interval({days}))"


def epoch_micros(timestamp: str) -> str:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(_EPOCH, timestamp)


def from_epoch_micros(micros: str) -> str:
    """Convert microseconds since the Unix epoch to a UTC ``timestamp_ntz``."""
    return f"({_EPOCH} + ({micros}) * {_MICROSECOND})"


def date_of_micros(micros: str) -> str:
    """Convert epoch microseconds to a UTC date, avoiding the interval arithmetic cost of :func:`from_epoch_micros`."""
    return f"date_from_unix_date(int((({micros}) - pmod({micros}, {MICROS_PER_DAY})) div {MICROS_PER_DAY}))"


def season(month: str) -> str:
    """Map a month to its season: 1 for December-February, 2 for March-May, 3 for June-August, otherwise 4."""
    return f"int({month} % 12 div 3 + 1)"


def week_start(timestamp: str, sunday_first: bool = False) -> str:
    """Return the date of the Monday (or Sunday, if ``sunday_first``) on or before ``timestamp``."""
    day_offset = (
        f"dayofweek({timestamp}) - 1" if sunday_first else f"weekday({timestamp})"
    )
    return f"date_sub(date({timestamp}), {day_offset})"


def clock_label(minute_of_day: str) -> str:
    """Format a minute of the day as a 12-hour time, such as ``9:30 AM`` or ``12:15 AM``."""
    hour = f"({minute_of_day} div 60 + 11) % 12 + 1"
    minute = f"lpad(string({minute_of_day} % 60), 2, '0')"
    return f"concat(string({hour}), ':', {minute}, if({minute_of_day} < 720, ' AM', ' PM'))"


def normalize_timestamps(df: DataFrame, *columns: str) -> DataFrame:
    """Convert string, date or zoned timestamp columns to UTC ``timestamp_ntz``; unparseable strings become null."""
    exprs = {}
    for name in columns:
        data_type = df.schema[name].dataType
        column = quoted(name)
        ntz_expr = f"try_cast({column} AS timestamp_ntz)"
        to_utc_expr = from_epoch_micros(
            f"unix_micros(try_cast({column} AS timestamp_ltz))"
        )
        if isinstance(data_type, StringType):
            exprs[name] = (
                f"if({column} RLIKE '{_ZONE_SUFFIX}', {to_utc_expr}, {ntz_expr})"
            )
        elif isinstance(data_type, TimestampType):
            exprs[name] = to_utc_expr
        elif not isinstance(data_type, TimestampNTZType):
            exprs[name] = ntz_expr
    return derive_columns(df, exprs) if exprs else df
