"""Read and write tables and small JSON documents on any file system that Spark supports."""

import json
import logging
import posixpath
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from visitcast.session import run_per_key

log = logging.getLogger(__name__)

_OWNERSHIP_MARKER = "_VISITCAST"
_FULL_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def join_path(folder: str, *names: str) -> str:
    """Append path components to ``folder``, which may be a path or a URI."""
    return posixpath.join(str(folder), *names)


def get_shared_folder(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``, the durable folder shared by all executors.

    Only a local session may leave it unset, in which case a temporary folder is created.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="visitcast-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return join_path(
        get_shared_folder(spark), "visitcast", f"{prefix}-{uuid.uuid4().hex}"
    )


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Validate and return the output folder, defaulting to a new one in the shared folder.

    Rerunning a job overwrites its tables. To avoid overwriting unrelated data, the folder must be
    new or empty, or contain the ownership marker from an earlier job.
    """
    folder = str(output_dir or new_scratch_path(spark, "output"))
    names = list_names(spark, folder)
    if not names:
        write_document(spark, join_path(folder, _OWNERSHIP_MARKER), {})
    elif _OWNERSHIP_MARKER not in names:
        raise FileExistsError(
            f"{folder} holds files that no visitcast job wrote; name a new or empty folder."
        )
    log.info("Writing to %s", folder)
    return folder


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing a scratch table to the shared folder.

    Unlike a cache, the table survives executor loss, and later reads benefit from column pruning.
    It is deleted when the application exits.
    """
    path = new_scratch_path(rows.sparkSession, "scratch")
    materialized_df = write_table(rows, path, partition_by)
    file_system, hadoop_path = _get_filesystem_and_path(rows.sparkSession, path)
    file_system.deleteOnExit(hadoop_path)
    return materialized_df


@contextmanager
def scratch_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up on context exit so long-running streams do not accumulate tables."""
    tracker = ScratchFolderTracker(rows.sparkSession)
    path = join_path(
        tracker.claim(new_scratch_path(rows.sparkSession, "scratch")), "rows"
    )
    try:
        yield write_table(rows, path)
    finally:
        tracker.remove([path])


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite an entire Parquet table and return a DataFrame that reads it back."""
    rows.write.mode("overwrite").options(**_FULL_OVERWRITE_OPTIONS).partitionBy(
        *partition_by
    ).parquet(path)
    return read_parquet(rows.sparkSession, path, rows.schema)


def write_tables(
    folder: str, tables: Mapping[str, DataFrame], partition_by: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Write the ``{name: df}`` tables concurrently under ``folder`` and return DataFrames that read them back."""
    spark = next(iter(tables.values())).sparkSession
    return run_per_key(
        spark,
        tables,
        lambda name: write_table(tables[name], join_path(folder, name), partition_by),
    )


def write_partitions(
    folder: str, tables: Mapping[str, DataFrame], column: str, values: Sequence[int]
) -> None:
    """Overwrite the ``column=value`` partitions of the ``{name: df}`` tables, preserving all other partitions.

    A value with no rows gets an empty partition, so no stale rows remain.
    """
    spark = next(iter(tables.values())).sparkSession

    def overwrite_partitions(name: str) -> None:
        partitions = [join_path(folder, name, f"{column}={value}") for value in values]
        files_before = {
            partition: list_names(spark, partition) for partition in partitions
        }
        writer = (
            tables[name]
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.partitionBy(column).parquet(join_path(folder, name))
        for partition, files in files_before.items():
            if list_names(spark, partition) == files:
                write_table(tables[name].drop(column).limit(0), partition)

    run_per_key(spark, tables, overwrite_partitions)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write rows as CSV with a header."""
    rows.write.mode("overwrite").option("header", True).csv(path)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, which may have no data files, with its columns in ``schema`` order."""
    df = spark.read.schema(schema).parquet(path)
    return df if df.columns == schema.names else df.select(*schema.names)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file rather than a folder."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isFile()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def get_file_stats(spark: SparkSession, path: str) -> dict[str, list[int]]:
    """Return ``{name: [size, modification time]}`` for a file, or for each entry in a folder."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    statuses = file_system.listStatus(hadoop_path)
    return {
        status.getPath().getName(): [status.getLen(), status.getModificationTime()]
        for status in statuses
    }


class ScratchFolderTracker:
    """Tracks the folders a job creates so that cleanup deletes only those."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark, self._made = spark, set()

    def claim(self, folder: str) -> str:
        """Register and return a folder path, raising ``FileExistsError`` if it already exists."""
        if exists(self._spark, folder):
            raise FileExistsError(folder)
        self._made.add(folder)
        return folder

    def remove(self, subfolders: Iterable[str]) -> None:
        """Delete each subfolder whose parent is tracked, and the parent too once it contains no other data."""
        for subfolder in subfolders:
            if (parent := posixpath.dirname(subfolder)) in self._made:
                remaining = set(list_names(self._spark, parent)) - {
                    posixpath.basename(subfolder),
                    "_SUCCESS",
                }
                file_system, hadoop_path = _get_filesystem_and_path(
                    self._spark, subfolder if remaining else parent
                )
                file_system.delete(hadoop_path, True)


def write_document(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON document, such as a model's parameters."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()


def read_document(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON document, returning ``None`` if it is missing or malformed (e.g. partially written)."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
