"""Write pages to ZIP-packaged WARC archives (WACZ), and read records without extracting the archives.

A package contains WARC files under ``archive/``, stored without ZIP compression and with each record gzipped
individually, and CDXJ indexes under ``indexes/``. The ZIP directory and an index line together give a record's
byte range, so tasks can read one package in parallel and filtering the index avoids unnecessary reads.

Tasks open packages through PyArrow, so the file system must be accessible to PyArrow on every executor.
"""

import gzip
import hashlib
import json
import posixpath
import uuid
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import batched, chain, pairwise

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitcast.llm.batches import lengths_to_offsets, run_starts
from visitcast.llm.warc_records import (
    PARSED_COLUMNS,
    format_record,
    format_index_line,
    parse_record,
    encode_target_uri,
)
from visitcast.llm.zip_directory import (
    STORED,
    read_data_offset,
    decompress_chunks,
    read_member_chunks,
    read_directory,
)
from visitcast.operators.lookup import skew_safe_join
from visitcast.operators.sieve import split_by_bloom_filter
from visitcast.session import get_parallelism
from visitcast.sources.storage import materialize

MAX_PACKAGE_BYTES = 1 << 30
MAX_PACKAGE_RECORDS = 100_000
RANGE_BYTES = 1 << 20

_WARC_NAME = "data.warc.gz"
_GZIP_BITS = 16 + zlib.MAX_WBITS
_MAX_READ_GAP_BYTES = 64 << 10
_ROWS_PER_BATCH = 256
_PACKAGE_SCHEMA = "path string, n_records bigint"
_INDEX_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "url": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_STRUCT = pa.struct(
    {name: pa.string() for name in PARSED_COLUMNS}
    | {"page_id": pa.int64(), "payload": pa.binary()}
)


def write_packages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime = datetime(1970, 1, 1),
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row, and return each package's ``path`` and ``n_records``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the largest page id is the response and
    smaller ids become revisits. Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and a row
    with a null id is always a response. Duplicate rows each get a record. Other columns are ignored, and empty
    input writes no packages.

    Each task attempt writes to unique temporary files ending in ``.open``. Files from the accepted attempts are
    renamed only after all tasks finish, so retries after an executor loss cannot put a page in two packages.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(start, _ROWS_PER_BATCH)
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
        )
        rows = chain.from_iterable(chunk.to_pylist() for chunk in slices)
        for first_row in rows:
            path = posixpath.join(output_dir, f"{uuid.uuid4().hex}.wacz")
            n_records = _write_package(path, chain([first_row], rows), captured_at)
            yield pa.record_batch({"path": [path], "n_records": [n_records]})

    staged_df = materialize(
        _plan_records(pages, min_revisit_bytes).mapInArrow(
            write_partition, _PACKAGE_SCHEMA
        )
    )
    return materialize(staged_df.mapInArrow(_commit_packages, _PACKAGE_SCHEMA))


def list_packages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the ``path`` of each package under ``input_dir``."""
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.wacz", recursiveFileLookup=True)
        .load(input_dir)
    )
    return files_df.select("path")


def read_index(packages: DataFrame) -> DataFrame:
    """Return one row per indexed record with its package ``path``, ``url``, and ``offset`` and ``length`` in the package."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                for entries in batched(_read_index_entries(path), 10_000):
                    yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)

    paths_df = packages.select("path").repartition(
        get_parallelism(packages.sparkSession)
    )
    return paths_df.mapInArrow(
        read_partition, "path string, url string, offset bigint, length bigint"
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the records referenced by :func:`read_index` rows, coalescing nearby records into one range read.

    Each record has a ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to_record`` and ``payload``,
    which is empty for a revisit. A corrupt record fails the job instead of being skipped.
    """
    spans_df = index.select(
        "path", "offset", "length", F.expr(f"offset div {RANGE_BYTES} AS span")
    )
    partitioned_df = spans_df.repartition(
        get_parallelism(index.sparkSession), "path", "span"
    ).sortWithinPartitions("path", "offset")
    return partitioned_df.mapInArrow(
        lambda batches: chain.from_iterable(map(_read_ranges, batches)),
        "record_id string, record_type string, page_id bigint, url string, refers_to_record string, payload binary",
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Join each revisit to its response's ``columns`` and page id (``refers_to``); all are null if it is missing."""
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses_df = records.filter(~is_revisit)
    originals_df = responses_df.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", *columns
    )
    revisits_df = records.filter(is_revisit).drop(*columns)
    resolved_df = skew_safe_join(
        revisits_df,
        originals_df.dropDuplicates(["refers_to_record"]),
        ["refers_to_record"],
        "record_id",
    )
    return responses_df.unionByName(resolved_df, allowMissingColumns=True)


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Classify pages as responses or revisits by digest, shuffling payloads only for the few Bloom filter matches."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    url = F.make_valid_utf8(F.col("url").cast("string"))
    df = pages.select(
        F.col("page_id").cast("bigint"), url.alias("url"), payload.alias("payload")
    )
    df = df.withColumns(
        {
            "size": F.length("payload"),
            "sha1": F.sha1("payload"),
            "check": F.xxhash64("payload"),
        }
    )
    record_hash = F.md5(F.to_json(F.struct("page_id", "url", "check")))
    df = df.withColumn(
        "record_id",
        F.regexp_replace(
            record_hash,
            "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
            "<urn:uuid:$1-$2-3$3-8$4-$5>",
        ),
    )

    dedup_keys = ["sha1", "check", "size"]
    digests_df = materialize(
        df.filter(f"size >= {min_revisit_bytes} AND page_id IS NOT NULL").drop(
            "payload"
        )
    )
    original = F.max(F.struct("page_id", "record_id")).alias("original")
    originals_df = materialize(
        digests_df.groupBy(*dedup_keys)
        .agg(original, F.count("*").alias("n"))
        .filter("n > 1")
    )
    duplicates_df = skew_safe_join(
        digests_df, originals_df, dedup_keys, "page_id", "inner"
    ).filter("page_id < original.page_id")
    revisits_df = materialize(
        duplicates_df.selectExpr(
            *digests_df.columns, "original.record_id AS refers_to_record"
        )
    )
    candidates_df, responses_df = split_by_bloom_filter(df, revisits_df, "record_id")
    responses_df = responses_df.unionByName(
        candidates_df.join(revisits_df, "record_id", "anti")
    )
    return responses_df.unionByName(revisits_df, allowMissingColumns=True).drop("check")


def _write_package(path: str, pages: Iterator[dict], captured_at: datetime) -> int:
    """Write pages until the package reaches its size or record limit, and return the record count."""
    file_system, location = _resolve_path(path)
    file_system.create_dir(posixpath.dirname(location))
    index_lines = []
    page_lines = [
        json.dumps({"format": "json-pages-1.0", "id": "pages", "title": "All Pages"})
    ]
    size, checksum = 0, hashlib.sha256()
    with file_system.open_output_stream(
        f"{location}.open", buffer_size=RANGE_BYTES
    ) as stream:
        with zipfile.ZipFile(stream, "w") as package:
            with package.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as warc:
                for page in pages:
                    page["url"] = encode_target_uri(page["url"])
                    record = zlib.compress(
                        format_record(page, captured_at), 1, _GZIP_BITS
                    )
                    index_lines.append(
                        format_index_line(
                            page, captured_at, _WARC_NAME, size, len(record)
                        )
                    )
                    page_lines.append(
                        json.dumps(
                            {
                                "url": page["url"],
                                "ts": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
                            }
                        )
                    )
                    size += warc.write(record)
                    checksum.update(record)
                    if (
                        size >= MAX_PACKAGE_BYTES
                        or len(index_lines) >= MAX_PACKAGE_RECORDS
                    ):
                        break
            resources = [
                _build_resource_entry(
                    f"archive/{_WARC_NAME}", checksum.hexdigest(), size
                )
            ]
            metadata_files = {
                "indexes/index.cdxj": "".join(sorted(index_lines)),
                "pages/pages.jsonl": "\n".join(page_lines),
            }
            for name, text in metadata_files.items():
                package.writestr(name, text, zipfile.ZIP_DEFLATED, 1)
                resources.append(
                    _build_resource_entry(
                        name, hashlib.sha256(text.encode()).hexdigest(), len(text)
                    )
                )
            manifest = {
                "profile": "data-package",
                "wacz_version": "1.1.1",
                "resources": resources,
            }
            package.writestr("datapackage.json", json.dumps(manifest))
    return len(index_lines)


def _commit_packages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rename staged packages to their final paths, skipping any that another task attempt already committed."""
    for batch in batches:
        for file_system, location in map(_resolve_path, batch["path"].to_pylist()):
            try:
                file_system.move(f"{location}.open", location)
            except OSError:
                if not file_system.get_file_info(location).is_file:
                    raise
        yield batch


def _build_resource_entry(path: str, sha256: str, size: int) -> dict:
    return {
        "name": posixpath.basename(path),
        "path": path,
        "hash": f"sha256:{sha256}",
        "bytes": size,
    }


def _read_index_entries(path: str) -> Iterator[dict]:
    file_system, location = _resolve_path(path)
    with file_system.open_input_file(location) as file:
        members = read_directory(file)
        stored_ranges = {
            member.name: (read_data_offset(file, member), member.stored_size)
            for member in members
            if member.method == STORED
        }
        indexes = [
            member
            for member in members
            if member.name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
        ]
        if not indexes:
            raise ValueError(f"{path} holds no index.")
        for index in indexes:
            chunks = read_member_chunks(file, index)
            for line in _iter_lines(
                decompress_chunks(chunks, _GZIP_BITS)
                if index.name.endswith(".gz")
                else chunks
            ):
                if line.strip() and not line.startswith(b"!"):
                    entry = json.loads(line.split(b" ", 2)[2])
                    start, size = stored_ranges.get(
                        f"archive/{entry['filename']}", (0, -1)
                    )
                    offset, length = int(entry["offset"]), int(entry["length"])
                    if not 0 <= offset <= offset + length <= size:
                        raise ValueError(
                            f"The index of {path} points outside its stored members: {entry}"
                        )
                    yield {
                        "path": path,
                        "url": entry.get("url"),
                        "offset": start + offset,
                        "length": length,
                    }


def _iter_lines(chunks: Iterator[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _read_ranges(places: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    starts = places["offset"].to_numpy()
    ends = starts + places["length"].to_numpy()
    package_ids = places["path"].dictionary_encode().indices.to_numpy()
    range_ids = lengths_to_offsets(starts[1:] - ends[:-1] > _MAX_READ_GAP_BYTES)
    for start_row, end_row in pairwise(
        [*run_starts(package_ids, places["span"].to_numpy(), range_ids), len(places)]
    ):
        file_system, location = _resolve_path(places["path"][start_row].as_py())
        base_offset = starts[start_row]
        with file_system.open_input_file(location) as file:
            data = file.read_at(
                ends[start_row:end_row].max() - base_offset, base_offset
            )
        raw_records = (
            data[starts[row] - base_offset : ends[row] - base_offset]
            for row in range(start_row, end_row)
        )
        records = (
            parse_record(gzip.decompress(raw) if raw.startswith(b"\x1f\x8b") else raw)
            for raw in raw_records
        )
        for batch in batched(records, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(batch, _RECORD_STRUCT))


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path (not percent-encoded, ``s3a`` for S3) to a PyArrow file system and path."""
    scheme, _, rest = path.partition(":")
    if not rest or "/" in scheme:
        return fs.LocalFileSystem(), path
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else path)
