"""Schemas and readers for the input tables, each stored at ``<folder>/<name>.parquet``."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from visitcast.functions.times import normalize_timestamps
from visitcast.sources.storage import join_path

TABLES = {
    "appointments": {
        "appointment_id": "bigint",
        "patient_id": "bigint",
        "clinic_id": "bigint",
        "gender": "string",
        "scheduled_ts": "timestamp_ntz",
        "appointment_ts": "timestamp_ntz",
        "age": "int",
        "scholarship": "int",
        "hypertension": "int",
        "diabetes": "int",
        "alcoholism": "int",
        "handicap": "int",
        "sms_received": "int",
        "no_show": "string",
        "received_ts": "timestamp_ntz",
    },
    "export_files": {
        "file_id": "bigint",
        "source_name": "string",
        "file_name": "string",
        "delivered_ts": "timestamp_ntz",
        "file_text": "string",
    },
    "source_configs": {
        "source_name": "string",
        "field_separator": "string",
        "time_style": "string",
        "yes_text": "string",
        "no_text": "string",
        "column_map": "array<struct<source_column:string,target_column:string>>",
    },
    "clinics": {
        "clinic_id": "bigint",
        "clinic_name": "string",
        "lat": "double",
        "lon": "double",
    },
    "patients": {
        "patient_id": "bigint",
        "clinic_id": "bigint",
        "patient_name": "string",
        "acuity_score": "double",
    },
    "weather_responses": {
        "response_id": "bigint",
        "lat": "double",
        "lon": "double",
        "target_ts": "timestamp_ntz",
        "fetched_ts": "timestamp_ntz",
        "http_status": "int",
        "body_text": "string",
    },
    "logged_scores": {
        "appointment_id": "bigint",
        "horizon": "int",
        "scored_ts": "timestamp_ntz",
        "probability": "double",
        "outcome": "int",
    },
    "calendar_entries": {
        "appointment_id": "bigint",
        "clinic_id": "bigint",
        "doctor_name": "string",
        "patient_name": "string",
        "visit_type": "string",
        "specialty": "string",
        "date_text": "string",
        "time_text": "string",
        "booking_status": "string",
        "notes": "string",
    },
    "calendar_actions": {
        "action_id": "bigint",
        "appointment_id": "bigint",
        "action_kind": "string",
        "acted_ts": "timestamp_ntz",
        "doctor_name": "string",
        "patient_name": "string",
        "booking_status": "string",
        "notes": "string",
        "date_text": "string",
        "time_text": "string",
        "call_type": "string",
        "patient_id": "bigint",
    },
}


def get_table_path(folder: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of Parquet files."""
    return join_path(folder, f"{name}.parquet")


def build_schema(columns: Mapping[str, str]) -> StructType:
    """Build a schema from a ``{name: type}`` mapping."""
    return StructType.fromDDL(
        ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table, normalizing its timestamp columns to UTC wall-clock time regardless of stored type."""
    df = spark.read.parquet(get_table_path(folder, name))
    timestamp_columns = [
        column for column in df.columns if TABLES[name].get(column) == "timestamp_ntz"
    ]
    return normalize_timestamps(df, *timestamp_columns)


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Fail fast with a ``ValueError`` if any required column is missing."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise ValueError(f"The input lacks required columns: {', '.join(missing)}")
