"""Parse and validate calendar entries, which the front desk enters as free text."""

from pyspark.sql import DataFrame

from visitcast.functions.formulas import (
    derive_columns,
    derive_without_pushdown,
    all_matching_labels,
)
from visitcast.functions.text import iso_date, minute_of_day

# Known visit types; unrecognized values default to the first.
VISIT_TYPES = ("general", "cardiology", "dentistry", "orthopedics", "yellow")
BOOKING_STATUSES = ("confirmed", "pending")

HAS_VALID_SLOT = "entry_date IS NOT NULL AND slot_hour IS NOT NULL"

_VALIDATION_CHECKS = {
    "date": "entry_date IS NULL",
    "time": "slot_hour IS NULL",
    "type": f"(visit_type IN {VISIT_TYPES}) IS NOT TRUE",
    "status": f"(booking_status IN {BOOKING_STATUSES}) IS NOT TRUE",
    "doctor": "coalesce(doctor_name, '') = ''",
}


def with_slot(entries: DataFrame) -> DataFrame:
    """Add ``is_confirmed`` and the parsed ``entry_date``, ``slot_hour`` and ``slot_minute`` (null if unparseable)."""
    parsed = derive_without_pushdown(
        entries,
        {
            "entry_date": iso_date("date_text"),
            "minute_of_day": minute_of_day("time_text"),
        },
    )
    slot_exprs = {
        "slot_hour": "int(minute_of_day div 60)",
        "slot_minute": "minute_of_day % 60",
        "is_confirmed": "booking_status <=> 'confirmed'",
    }
    return derive_columns(parsed, slot_exprs)


def parse_entries(entries: DataFrame) -> DataFrame:
    """Apply :func:`with_slot`, then add the visit ``category`` and the failed validation checks as ``faults``."""
    validation_exprs = {
        "category": f"if(visit_type IN {VISIT_TYPES}, visit_type, '{VISIT_TYPES[0]}')",
        "faults": all_matching_labels(_VALIDATION_CHECKS),
    }
    return derive_columns(with_slot(entries), validation_exprs)


def entries_with_valid_slot(entries: DataFrame) -> DataFrame:
    """Parse entries and keep those with both a valid date and a valid time."""
    return parse_entries(entries).filter(HAS_VALID_SLOT)
