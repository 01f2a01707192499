"""Jobs that parse and cache weather data and join it to appointments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from visitcast.features.visits import TODAY, get_latest_versions, labelled_visits
from visitcast.functions.times import timestamp_literal
from visitcast.plans.ingest import FIRST_LOAD_UNTIL
from visitcast.sources.storage import (
    join_path,
    materialize,
    resolve_output_folder,
    write_table,
)
from visitcast.sources.tables import read_table
from visitcast.weather import cache, enrichment, responses


def weather_response_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one flat weather record per successful response, quarantining the rest in ``unserved_responses``."""
    calls_df = _load_and_quarantine_calls(
        spark, data_dir, resolve_output_folder(spark, output_dir)
    )
    return (
        responses.served(calls_df)
        .select("response_id", *responses.DEFAULT_RECORD, "is_default")
        .distinct()
    )


def weather_cache_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load_until: date = FIRST_LOAD_UNTIL,
) -> DataFrame:
    """Populate ``weather_cache`` in two loads and return it. The second inserts only new (location, day) keys."""
    folder = resolve_output_folder(spark, output_dir)
    calls_df = _load_and_quarantine_calls(spark, data_dir, folder)
    path = join_path(folder, "weather_cache")
    in_first_load = f"fetched_ts < {timestamp_literal(first_load_until)}"
    cache.add_to_cache(calls_df.filter(in_first_load), path, load_no=1)
    cache.add_to_cache(calls_df.filter(f"NOT {in_first_load}"), path, load_no=2)
    return cache.read_cache(spark, path)


def weather_enrichment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich each appointment with same-day weather and the previous day's rain and storm flags.

    Reads and updates ``weather_cache``, and writes ``enriched_appointments``.
    """
    appointments_df = _load_appointments_with_location(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    path = join_path(folder, "weather_cache")
    uncached_df = cache.uncached(read_table(spark, data_dir, "weather_responses"), path)
    records_df = cache.add_to_cache(responses.read_responses(uncached_df), path)
    enriched_df = enrichment.with_weather(
        appointments_df, enrichment.weather_days(records_df)
    )
    return write_table(
        enriched_df.select(
            "appointment_id", "appointment_ts", *enrichment.WEATHER_COLUMNS
        ),
        join_path(folder, "enriched_appointments"),
    )


def weather_request_plan(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the (location, day) pairs that still need weather data and the endpoint to call for each."""
    return enrichment.missing_lookups(
        _load_appointments_with_location(spark, data_dir),
        _load_api_calls(spark, data_dir),
        today,
    )


def appointment_nearest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entry nearest each appointment time, from the latest forecast fetched at least a day earlier."""
    forecasts_df = responses.read_forecasts(
        read_table(spark, data_dir, "weather_responses")
    )
    return enrichment.nearest_forecasts(
        _load_appointments_with_location(spark, data_dir), forecasts_df
    )


def noshow_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute no-show rates by rain intensity, heat intensity and previous-day storm flag."""
    visits_df = labelled_visits(
        read_table(spark, data_dir, "appointments"), ["clinic_id"]
    )
    projected_df = materialize(
        visits_df.select("appointment_id", "appointment_ts", "clinic_id", "label")
    )
    with_location_df = enrichment.with_place(
        projected_df, read_table(spark, data_dir, "clinics")
    )
    weather_df = enrichment.weather_days(
        cache.daily_records(_load_api_calls(spark, data_dir))
    )
    return enrichment.rates_by_weather(
        enrichment.with_weather(with_location_df, weather_df)
    )


def _load_api_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.read_responses(read_table(spark, data_dir, "weather_responses"))


def _load_and_quarantine_calls(
    spark: SparkSession, data_dir: str, folder: str
) -> DataFrame:
    calls_df = materialize(_load_api_calls(spark, data_dir))
    write_table(responses.unserved(calls_df), join_path(folder, "unserved_responses"))
    return calls_df


def _load_appointments_with_location(spark: SparkSession, data_dir: str) -> DataFrame:
    latest_df = get_latest_versions(
        read_table(spark, data_dir, "appointments"), ["clinic_id", "appointment_ts"]
    )
    timestamped_df = materialize(latest_df.filter("appointment_ts IS NOT NULL"))
    return enrichment.with_place(timestamped_df, read_table(spark, data_dir, "clinics"))
