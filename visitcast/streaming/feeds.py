"""Read tables as streams and run streaming queries until all available data is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from visitcast.operators.sizing import estimate_size_bytes
from visitcast.sources.storage import (
    exists,
    get_file_stats,
    is_file,
    join_path,
    read_document,
    read_parquet,
    write_document,
)
from visitcast.sources.tables import TABLES, read_table, build_schema, get_table_path

type BatchHandler = Callable[[DataFrame, int], None]

_BYTES_PER_FILE = 16 << 20


def stream_files(
    spark: SparkSession, source_dir: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a directory using the table's declared schema."""
    reader = spark.readStream.schema(build_schema(TABLES[table_name])).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark ignores files more than a week older than the newest one.
    return reader.option("maxFileAge", "36500d").parquet(source_dir)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    staging_dir: str,
    num_batches: int = 3,
) -> DataFrame:
    """Stream an input table, splitting its backlog into roughly ``num_batches`` micro-batches.

    A directory is streamed in place, regardless of its current file count. Spark cannot stream a single-file
    table, so its rows are repartitioned into an inbox under ``staging_dir``. In both cases, later runs pick up
    newly added data.
    """
    source_path = get_table_path(data_dir, table_name)
    inbox_dir = join_path(staging_dir, "inbox", table_name)
    if is_file(spark, source_path) or exists(spark, inbox_dir):
        _sync_inbox(
            read_table(spark, data_dir, table_name).select(*TABLES[table_name]),
            get_file_stats(spark, source_path),
            inbox_dir,
            num_batches,
        )
        source_path = inbox_dir
    files = read_parquet(
        spark, source_path, build_schema(TABLES[table_name])
    ).inputFiles()
    return stream_files(
        spark, source_path, table_name, max(1, len(files) // num_batches)
    )


def process_available_batches(
    stream_df: DataFrame, output_dir: str, batch_handler: BatchHandler
) -> None:
    """Run ``batch_handler`` on all available micro-batches, resuming from the checkpoint under ``output_dir``.

    After a restart, the last batch may be replayed with the same batch ID and rows. Every handler in
    this package is idempotent, so replays are safe.
    """
    query = (
        stream_df.writeStream.option(
            "checkpointLocation", join_path(output_dir, "checkpoint")
        )
        .trigger(availableNow=True)
        .foreachBatch(batch_handler)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _sync_inbox(
    source_df: DataFrame, file_stats: dict, inbox_dir: str, num_batches: int
) -> None:
    """Append rows missing from the inbox if the source has changed. This also completes an interrupted sync."""
    spark = source_df.sparkSession
    marker_path = join_path(inbox_dir, "_SOURCE")
    if read_document(spark, marker_path) == file_stats:
        return
    new_rows_df = (
        source_df.exceptAll(read_parquet(spark, inbox_dir, source_df.schema))
        if exists(spark, inbox_dir)
        else source_df
    )
    new_rows_df.repartition(
        num_batches * (1 + estimate_size_bytes(source_df) // _BYTES_PER_FILE)
    ).write.mode("append").parquet(inbox_dir)
    write_document(spark, marker_path, file_stats)
