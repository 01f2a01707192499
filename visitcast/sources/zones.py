"""Persist the appointment feed to cleaned data zones and a table of current versions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitcast.features.visits import with_disposition
from visitcast.functions.formulas import derive_columns
from visitcast.functions.times import timestamp_literal
from visitcast.operators.versions import last_per_key
from visitcast.sources.keyed_table import KeyedTable, fingerprint
from visitcast.sources.storage import join_path, write_table, write_tables


def write_zones(raw_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the downstream zones without modifying the raw feed, and return the interim zone.

    ``interim`` holds the latest version of each appointment with its disposition, row count and version count.
    From these records, visits are written to ``processed`` and invalid records to ``quarantine``.
    """
    versions_df = last_per_key(
        raw_df,
        ["appointment_id", "received_ts"],
        ["received_ts"],
        row_count=F.count("*"),
    )
    latest_df = last_per_key(
        versions_df,
        ["appointment_id"],
        ["received_ts"],
        row_count=F.sum("row_count"),
        version_count=F.count("*"),
    )
    interim_df = write_table(
        with_disposition(latest_df), join_path(output_dir, "interim")
    )
    downstream_zones = {
        "processed": interim_df.filter("disposition = 'visit'").select(
            *raw_df.columns, "label"
        ),
        "quarantine": interim_df.filter("disposition NOT IN ('visit', 'open')").drop(
            "label"
        ),
    }
    write_tables(output_dir, downstream_zones)
    return interim_df


def get_current_versions_table(feed_df: DataFrame, table_dir: str) -> KeyedTable:
    """Return the current versions table, where ``first_received_ts`` records when each ID was first received."""
    return KeyedTable(
        feed_df.sparkSession,
        table_dir,
        ["appointment_id"],
        _add_first_received_ts(feed_df).schema,
    )


def upsert_versions(table: KeyedTable, batch_id: str, versions_df: DataFrame) -> None:
    """Insert new appointments and fully replace existing ones that have a newer version."""

    def deduplicate_versions(df: DataFrame) -> DataFrame:
        first_received_ts = F.min("first_received_ts")
        return last_per_key(
            df, table.keys, ["received_ts"], first_received_ts=first_received_ts
        )

    table.merge(batch_id, _add_first_received_ts(versions_df), deduplicate_versions)


def upsert_by_month(
    table: KeyedTable, feed_df: DataFrame, initial_load_cutoff: date
) -> None:
    """Upsert rows received before the cutoff as one initial load, then the rest in monthly batches.

    Each batch ID combines the month and a content fingerprint, so a restart skips completed batches but
    reprocesses any month that has received new rows.
    """
    is_initial_load = f"received_ts < {timestamp_literal(initial_load_cutoff)}"
    month = F.expr(
        f"if({is_initial_load}, NULL, string(trunc(date(received_ts), 'month'))) AS month"
    )
    batches = (
        feed_df.groupBy(month)
        .agg(fingerprint("appointment_id", "received_ts"))
        .collect()
    )
    for month_start, content_hash in sorted(
        batches, key=lambda batch: batch.month or ""
    ):
        batch_filter = is_initial_load
        if month_start:
            start_ts, end_ts = (
                f"CAST(add_months('{month_start}', {offset}) AS timestamp_ntz)"
                for offset in (0, 1)
            )
            batch_filter = f"NOT {is_initial_load} AND received_ts >= {start_ts} AND received_ts < {end_ts}"
        upsert_versions(
            table,
            f"{month_start or 'first-load'}-{content_hash}",
            feed_df.filter(batch_filter),
        )


def _add_first_received_ts(versions_df: DataFrame) -> DataFrame:
    return derive_columns(versions_df, {"first_received_ts": "received_ts"})
