"""Streaming jobs for delivered files and appointment versions.

Each job processes all available data, stores its tables and checkpoint under ``output_dir`` and returns the
persisted result. No watermark is set, because late-arriving rows must not be dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitcast.features.patients import patient_outcomes, period_outcomes
from visitcast.features.visits import TIME_ORDER, VISIT_KEYS, filter_visits
from visitcast.functions.formulas import derive_columns, aliased_columns
from visitcast.operators.sizing import repartition_if_small
from visitcast.operators.versions import last_per_key
from visitcast.sources import exports
from visitcast.sources.configs import CENTRAL, LINE_COLUMNS, SourceConfig
from visitcast.sources.keyed_table import KeyedTable
from visitcast.sources.storage import (
    create_empty_df,
    exists,
    join_path,
    read_parquet,
    scratch_table,
    write_table,
)
from visitcast.sources.tables import build_schema
from visitcast.streaming.feeds import process_available_batches
from visitcast.streaming.tables import (
    apply_count_deltas,
    get_counts_table,
    upsert_latest_versions,
    build_signed_count_exprs,
)
from visitcast.weather.enrichment import WEATHER_COLUMNS, with_place, with_weather

_VERSION_KEYS = ["appointment_id", "received_ts"]
_LINE_ORDER_COLUMNS = {
    "delivered_ts": "timestamp_ntz",
    "file_id": "bigint",
    "line_no": "int",
}
_CLINIC_DAY_KEYS = {"clinic_id": "bigint", "appointment_date": "date"}
_DAILY_COUNT_CONDITIONS = {
    "visit_count": "true",
    "no_shows": "label = 1",
    "sms_visits": "sms_received = 1",
    "sms_no_shows": "sms_received = 1 AND label = 1",
}


def update_newest_lines(
    files_df: DataFrame, output_dir: str, config: SourceConfig = CENTRAL
) -> DataFrame:
    """Upsert each appointment's latest delivered line into ``newest_lines``; write invalid lines to ``quarantine``."""
    schema = build_schema(
        {**LINE_COLUMNS, **_LINE_ORDER_COLUMNS, "line_count": "bigint"}
    )
    table = KeyedTable(
        files_df.sparkSession,
        join_path(output_dir, "newest_lines"),
        ["appointment_id"],
        schema,
    )

    def deduplicate_lines(lines_df: DataFrame) -> DataFrame:
        return last_per_key(
            lines_df,
            table.keys,
            list(_LINE_ORDER_COLUMNS),
            line_count=F.sum("line_count"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_table(
            exports.parse_lines(repartition_if_small(config.own_files(batch_df)))
        ) as lines_df:
            write_table(
                exports.quarantined(lines_df),
                join_path(output_dir, "quarantine", f"batch={batch_id}"),
            )
            valid_df = derive_columns(
                exports.accepted(lines_df, list(_LINE_ORDER_COLUMNS)),
                {"line_count": "1L"},
            )
            table.merge(str(batch_id), valid_df, deduplicate_lines)

    process_available_batches(files_df, output_dir, process_batch)
    return table.read()


def update_daily_counts(feed_df: DataFrame, output_dir: str) -> DataFrame:
    """Update ``daily_counts`` with visits and no-shows per clinic and day, applying all corrections."""
    feed_df = feed_df.select(
        *VISIT_KEYS, "clinic_id", "sms_received", "no_show", "received_ts"
    )
    versions_table = _get_current_versions_table(feed_df, output_dir)
    counts_table = get_counts_table(
        feed_df.sparkSession,
        join_path(output_dir, "daily_counts"),
        _CLINIC_DAY_KEYS,
        _DAILY_COUNT_CONDITIONS,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes_df = filter_visits(
            upsert_latest_versions(versions_table, batch_id, batch_df, ["received_ts"])
        )
        dated_df = derive_columns(
            changes_df.filter("clinic_id IS NOT NULL"),
            {"appointment_date": "date(appointment_ts)"},
        )
        apply_count_deltas(
            counts_table,
            batch_id,
            dated_df.groupBy(*_CLINIC_DAY_KEYS).agg(
                *aliased_columns(build_signed_count_exprs(_DAILY_COUNT_CONDITIONS))
            ),
        )

    process_available_batches(feed_df, output_dir, process_batch)
    return counts_table.read().selectExpr(
        *_CLINIC_DAY_KEYS,
        "visit_count",
        "no_shows",
        "no_shows / visit_count AS no_show_rate",
        "sms_visits",
        "sms_no_shows",
    )


def update_patient_states(feed_df: DataFrame, output_dir: str) -> DataFrame:
    """Update ``patient_states`` with each patient's no-show rates and streaks.

    A correction can change any earlier visit, so visits are also stored by week, with a summary per patient and
    week. Each batch recomputes only the affected patient-weeks, then rebuilds those patients' states from their
    summaries.
    """
    feed_df = feed_df.select(*VISIT_KEYS, "no_show", "received_ts")
    versions_table = _get_current_versions_table(feed_df, output_dir)

    def select_weekly_visits(versions_df: DataFrame, *extra_columns: str) -> DataFrame:
        period_expr = "floor(unix_date(date(appointment_ts)) / 7) AS period"
        return filter_visits(versions_df).selectExpr(
            period_expr, "patient_id", *TIME_ORDER, "label", *extra_columns
        )

    def get_table(name: str, keys: list[str], template_df: DataFrame) -> KeyedTable:
        return KeyedTable(
            feed_df.sparkSession, join_path(output_dir, name), keys, template_df.schema
        )

    empty_df = select_weekly_visits(
        create_empty_df(feed_df.sparkSession, feed_df.schema)
    )
    visits_table = get_table(
        "weekly_visits", ["period", "patient_id", "appointment_id"], empty_df
    )
    summaries_table = get_table(
        "weekly_summaries", ["patient_id", "period"], period_outcomes(empty_df)
    )
    states_table = get_table(
        "patient_states", ["patient_id"], patient_outcomes(period_outcomes(empty_df))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = str(batch_id)
        changes_df = select_weekly_visits(
            upsert_latest_versions(versions_table, batch_id, batch_df, ["received_ts"]),
            "sign",
        )
        visit_keys_df, week_keys_df, patient_keys_df = (
            changes_df.select(*table.keys).distinct()
            for table in (visits_table, summaries_table, states_table)
        )
        visits_table.update(
            batch_name, visit_keys_df, lambda _: changes_df.filter("sign = 1")
        )
        with scratch_table(visits_table.read(week_keys_df)) as weekly_visits_df:
            summaries_table.update(
                batch_name, week_keys_df, lambda _: period_outcomes(weekly_visits_df)
            )
        states_table.update(
            batch_name,
            patient_keys_df,
            lambda _: patient_outcomes(
                summaries_table.read(patient_keys_df, few_each=True)
            ),
        )

    process_available_batches(feed_df, output_dir, process_batch)
    return states_table.read()


def append_with_weather(
    feed_df: DataFrame, clinics: DataFrame, days: DataFrame, output_dir: str
) -> DataFrame:
    """Join each distinct appointment version to the daily weather in ``days`` and append it to ``enriched``."""
    spark = feed_df.sparkSession
    enriched_path = join_path(output_dir, "enriched")
    versions_df = feed_df.filter("appointment_ts IS NOT NULL").select(
        *_VERSION_KEYS, "appointment_ts", "clinic_id"
    )

    def enrich(df: DataFrame) -> DataFrame:
        return with_weather(with_place(df, clinics), days).select(
            *_VERSION_KEYS, "appointment_ts", *WEATHER_COLUMNS
        )

    seen_versions_table = KeyedTable(
        spark, join_path(output_dir, "seen_versions"), _VERSION_KEYS, versions_df.schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A previously seen version is retracted and reinserted, so the anti join excludes it.
        changes_df = upsert_latest_versions(
            seen_versions_table, batch_id, batch_df, ["received_ts"]
        )
        new_versions_df = changes_df.filter("sign = 1").join(
            changes_df.filter("sign = -1"), _VERSION_KEYS, "left_anti"
        )
        write_table(
            enrich(new_versions_df), join_path(enriched_path, f"batch={batch_id}")
        )

    process_available_batches(versions_df, output_dir, process_batch)
    empty_df = enrich(create_empty_df(spark, versions_df.schema))
    return (
        read_parquet(spark, enriched_path, empty_df.schema)
        if exists(spark, enriched_path)
        else empty_df
    )


def _get_current_versions_table(feed_df: DataFrame, output_dir: str) -> KeyedTable:
    return KeyedTable(
        feed_df.sparkSession,
        join_path(output_dir, "current_versions"),
        ["appointment_id"],
        feed_df.schema,
    )
