"""Jobs that process the front-desk calendar."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from visitcast.evaluation.scores import current_risks
from visitcast.features.visits import TODAY
from visitcast.frontdesk import grids, slots
from visitcast.frontdesk.actions import CalendarStore, unmatched_actions
from visitcast.frontdesk.entries import (
    HAS_VALID_SLOT,
    entries_with_valid_slot,
    parse_entries,
    with_slot,
)
from visitcast.operators import encoding
from visitcast.sources.storage import (
    join_path,
    resolve_output_folder,
    write_table,
    write_tables,
)
from visitcast.sources.tables import read_table


def calendar_entries_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and validate all entries. Writes those with a valid slot to ``entries``, the rest to ``quarantine``."""
    raw_df = read_table(spark, data_dir, "calendar_entries")
    parsed_df = parse_entries(raw_df)
    columns = [
        "entry_date",
        "slot_hour",
        "slot_minute",
        "category",
        "is_confirmed",
        "faults",
    ]
    tables = {
        "entries": parsed_df.filter(HAS_VALID_SLOT)
        .select(*raw_df.columns, *columns)
        .drop("date_text", "time_text"),
        "quarantine": parsed_df.filter(f"NOT ({HAS_VALID_SLOT})").select(
            *raw_df.columns, "faults"
        ),
    }
    write_tables(resolve_output_folder(spark, output_dir), tables)
    return parsed_df.select("appointment_id", "clinic_id", *columns)


def calendar_apply_actions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge edits, reschedules and cancellations into the stored ``calendar``, and return it.

    Actions that match no entry are written to ``unmatched_actions``.
    """
    folder = resolve_output_folder(spark, output_dir)
    entries = read_table(spark, data_dir, "calendar_entries")
    actions = read_table(spark, data_dir, "calendar_actions")
    calendar = CalendarStore(spark, folder)
    calendar.add_entries(entries)
    calendar.apply(actions)
    write_table(
        unmatched_actions(actions, entries), join_path(folder, "unmatched_actions")
    )
    return calendar.read()


def calendar_generic_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive date, categorical, numeric and text features per entry and write them to the ``features`` zone."""
    entries = encoding.with_text_size(
        read_table(spark, data_dir, "calendar_entries"), "notes"
    )
    df = encoding.with_zscore(entries, "notes__length", "notes__length_zscore")
    df = encoding.with_frequency(df, ["visit_type", "doctor_name"], "appointment_id")
    df = encoding.with_date_parts(
        with_slot(df), "date_text", ["month", "weekday"], "entry_date"
    )
    features = df.selectExpr(
        "appointment_id",
        "date_text__month",
        "date_text__weekday",
        "slot_hour AS time_text__hour",
        "visit_type__frequency",
        "doctor_name__frequency",
        "notes__length",
        "notes__word_count",
        "notes__length_zscore",
    )
    return write_table(
        features,
        join_path(
            resolve_output_folder(spark, output_dir), "calendar_entries", "features"
        ),
    )


def calendar_week_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a day-by-hour grid for each clinic and week, including empty slots."""
    return grids.week_grid(_load_scheduled_entries(spark, data_dir))


def calendar_day_summary(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Summarise entries per clinic and day in weeks starting on Sunday, with display labels and a today flag."""
    return grids.day_summary(_load_scheduled_entries(spark, data_dir), today)


def calendar_weekday_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each clinic's Monday-to-Friday appointments by weekday, hour and colour group."""
    return grids.weekday_grid(
        _load_scheduled_entries(spark, data_dir), read_table(spark, data_dir, "clinics")
    )


def slot_expected_noshows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return appointment counts and expected no-shows per clinic, hourly slot and visit type."""
    risks = current_risks(read_table(spark, data_dir, "logged_scores"))
    return slots.slot_load(_load_scheduled_entries(spark, data_dir), risks)


def patients_by_acuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clinic's ten highest-acuity patients as candidates for a split appointment."""
    top_patients = slots.top_patients_by_acuity(read_table(spark, data_dir, "patients"))
    return top_patients.select(
        "clinic_id", "acuity_rank", "patient_id", "patient_name", "acuity_score"
    )


def split_slot_assignment(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Match the upcoming slots with the highest no-show risk to each clinic's highest-acuity patients."""
    return slots.assign_split_slots(
        parse_entries(read_table(spark, data_dir, "calendar_entries")),
        current_risks(read_table(spark, data_dir, "logged_scores")),
        read_table(spark, data_dir, "patients"),
        today,
    )


def _load_scheduled_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return entries_with_valid_slot(read_table(spark, data_dir, "calendar_entries"))
