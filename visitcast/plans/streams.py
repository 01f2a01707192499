"""Streaming jobs. Each processes the available input in micro-batches and returns its output table.

Rerun a job with the same ``output_dir`` to resume after an interruption or to ingest new files.
"""

from pyspark.sql import DataFrame, SparkSession

from visitcast.sources.storage import resolve_output_folder
from visitcast.sources.tables import read_table
from visitcast.streaming import appointments, calendar, scores
from visitcast.streaming.feeds import stream_table
from visitcast.weather.cache import daily_records
from visitcast.weather.enrichment import weather_days
from visitcast.weather.responses import read_responses


def stream_export_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest CSV files as they arrive, keeping the latest record for each appointment."""
    folder = resolve_output_folder(spark, output_dir)
    return appointments.update_newest_lines(
        stream_table(spark, data_dir, "export_files", folder), folder
    )


def stream_daily_noshow_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each clinic's daily no-show counts as outcomes and corrections arrive."""
    folder = resolve_output_folder(spark, output_dir)
    return appointments.update_daily_counts(
        stream_table(spark, data_dir, "appointments", folder), folder
    )


def stream_patient_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each patient's no-show rates and streaks from new, late-arriving and corrected visits."""
    folder = resolve_output_folder(spark, output_dir)
    return appointments.update_patient_states(
        stream_table(spark, data_dir, "appointments", folder), folder
    )


def stream_weather_enrichment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich each incoming appointment version with weather data exactly once."""
    folder = resolve_output_folder(spark, output_dir)
    weather_df = weather_days(
        daily_records(read_responses(read_table(spark, data_dir, "weather_responses")))
    )
    stream = stream_table(spark, data_dir, "appointments", folder)
    return appointments.append_with_weather(
        stream, read_table(spark, data_dir, "clinics"), weather_df, folder
    ).select(
        "appointment_id",
        "received_ts",
        "appointment_ts",
        "weather_found",
        "average_temp_day",
        "rain_intensity",
        "weather_condition",
        "rainy_day_before",
        "storm_day_before",
    )


def stream_call_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise one call alert per appointment when its score first reaches the default threshold."""
    folder = resolve_output_folder(spark, output_dir)
    score_stream = stream_table(spark, data_dir, "logged_scores", folder)
    return scores.update_call_alerts(
        score_stream, read_table(spark, data_dir, "calendar_entries"), folder
    )


def stream_score_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the score and outcome streams to maintain weekly confusion matrices and call savings."""
    folder = resolve_output_folder(spark, output_dir)
    score_stream = stream_table(spark, data_dir, "logged_scores", folder)
    appointment_stream = stream_table(spark, data_dir, "appointments", folder)
    return scores.update_weekly_confusion(score_stream, appointment_stream, folder)


def stream_calendar_slots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update slot occupancy as reschedules, confirmations, splits and cancellations arrive."""
    folder = resolve_output_folder(spark, output_dir)
    action_stream = stream_table(spark, data_dir, "calendar_actions", folder)
    return calendar.update_slot_counts(
        action_stream, read_table(spark, data_dir, "calendar_entries"), folder
    )
