"""Size-based helpers for broadcasting, materializing and repartitioning DataFrames."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from visitcast.sources.storage import materialize
from visitcast.sources.tables import build_schema

MAX_PINNED_ROWS = 10_000
_FORCE_BROADCAST_BYTES = 8 << 20
_BYTES_PER_SCAN_TASK = 128 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses for automatic broadcast joins. Does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def materialize_summary(summary_df: DataFrame, expected_rows: int = 0) -> DataFrame:
    """Materialize a narrow summary so that later uses see the same values without recomputing it.

    Summaries of up to ``MAX_PINNED_ROWS`` rows are collected and embedded in the query plan. Larger ones
    are written to a scratch table, skipping the collect if ``expected_rows`` already exceeds the limit.
    """
    if expected_rows > MAX_PINNED_ROWS:
        return materialize(summary_df)
    head = summary_df.limit(MAX_PINNED_ROWS + 1).toArrow()
    if head.num_rows > MAX_PINNED_ROWS:
        return materialize(summary_df)
    return summary_df.sparkSession.createDataFrame(head, summary_df.schema)


def broadcast_if_tiny(summary_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the summary is very small, even when automatic broadcast joins are disabled."""
    return (
        summary_df.hint("broadcast")
        if estimate_size_bytes(summary_df) <= _FORCE_BROADCAST_BYTES
        else summary_df
    )


def create_local_df(
    spark: SparkSession, records: list[dict], columns: dict[str, str]
) -> DataFrame:
    """Create a DataFrame from a few Python records, such as model parameters, without needing a Python worker."""
    schema = build_schema(columns)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive parsing. Large scans are returned unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if estimate_size_bytes(df) < num_cores * _BYTES_PER_SCAN_TASK
        else df
    )
