"""A Parquet table with one row per key and exactly-once batch upserts."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from visitcast.operators.lookup import skew_safe_join
from visitcast.operators.sieve import split_by_bloom_filter
from visitcast.operators.sizing import fits_broadcast
from visitcast.operators.slices import bucket_index
from visitcast.operators.versions import last_per_key
from visitcast.sources.storage import (
    ScratchFolderTracker,
    create_empty_df,
    exists,
    join_path,
    list_names,
    read_document,
    get_size_bytes,
    write_document,
    write_table,
)

MAX_RANGE_BYTES = 256 << 20
# Below this size, shuffling the table is faster than prefiltering it with a Bloom filter.
MIN_PREFILTER_BYTES = 8 << 20
_MIN_KEY = -(2**63)


def fingerprint(*columns: str) -> Column:
    """Return an aggregate expression that identifies a batch by an order-independent hash of its rows."""
    hash_sum = F.sum(F.xxhash64(*columns).cast("decimal(28)"))
    return F.hex(F.xxhash64(F.count("*"), hash_sum)).alias("fingerprint")


@dataclass
class _KeyRange:
    """A partition covering keys from ``start`` up to the next range, with its data folders and their sizes."""

    start: int
    folders: dict[str, int] = field(default_factory=dict)
    compacted_bytes: int = 0


@dataclass
class _Snapshot:
    """Table state as of commit ``number``, including the latest batch ID and that batch's change folders."""

    number: int = 0
    batch: str | None = None
    changes: list[str] = field(default_factory=list)
    ranges: list[_KeyRange] = field(default_factory=lambda: [_KeyRange(_MIN_KEY)])


class KeyedTable:
    """A table range-partitioned on its first key, an integer, so that a merge reads only the affected ranges.

    Each batch adds a delta folder to those ranges, containing the retracted rows (``sign`` -1) and their
    replacements (``sign`` 1). A batch is committed once its log entry is written: an interrupted merge leaves the last
    committed state intact, and a replayed batch is skipped. A range with more than ``snapshot_every`` folders is
    compacted into one, and split if it is oversized. Superseded folders are then deleted if this instance wrote
    them; :meth:`superseded_folders` lists those from earlier runs. Only one writer is allowed at a time, and
    DataFrames read before a merge must not be used after it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        schema: StructType,
        snapshot_every: int = 16,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.keys = keys
        self.schema = schema
        self.snapshot_every = snapshot_every
        self._written = ScratchFolderTracker(spark)
        log_files = list_names(spark, join_path(folder, "_log"))
        self._last_seen = int(log_files[-1].removesuffix(".json")) if log_files else 0
        untracked = [] if log_files else list_names(spark, folder)
        if any(
            file.endswith(".parquet")
            for name in untracked
            for file in list_names(spark, join_path(folder, name))
        ):
            raise FileExistsError(
                f"{folder} holds a table without key ranges; load it anew into another folder."
            )

    def read(
        self, keys_df: DataFrame | None = None, few_each: bool = False
    ) -> DataFrame:
        """Return the current rows, optionally filtered to the distinct key column values in ``keys_df``.

        Set ``few_each`` to skip skew detection when none of those values matches a large number of rows.
        """
        ranges = self._state().ranges
        if keys_df is not None and len(ranges) > 1:
            matched_starts = {
                start
                for (start,) in keys_df.select(self._range_start(ranges))
                .distinct()
                .collect()
            }
            ranges = [
                key_range for key_range in ranges if key_range.start in matched_starts
            ]
        return self._current(ranges, keys_df, few_each)

    def merge(
        self,
        batch_id: str,
        incoming_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert a batch. ``combine`` must reduce the existing and incoming rows to at most one per key."""
        keys_df = incoming_df.select(*self.keys).distinct()
        self.update(
            batch_id,
            keys_df,
            lambda existing_df: combine(existing_df.unionByName(incoming_df)),
        )

    def update(
        self,
        batch_id: str,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the rows matching ``keys_df`` using ``transform``, unless the batch is already committed."""
        if self.has(batch_id):
            return
        self.compact()
        existing_df = self.read(keys_df)
        state = self._state()
        if state.batch is not None:
            write_document(
                self.spark, join_path(self.folder, "_batches", state.batch), {}
            )
        changes_df = self._signed(existing_df, -1).union(
            self._signed(transform(existing_df), 1)
        )
        state.batch, state.changes = batch_id, self._write(state, batch_id, changes_df)
        self._commit(state)

    def compact(self) -> None:
        """Compact ranges that have too many folders, or are oversized and have doubled since their last compaction."""
        state = self._state()
        sizes = {
            key_range.start: sum(key_range.folders.values())
            for key_range in state.ranges
        }
        to_compact = [
            key_range
            for key_range in state.ranges
            if len(key_range.folders) > self.snapshot_every
            or sizes[key_range.start]
            > max(MAX_RANGE_BYTES, 2 * key_range.compacted_bytes)
        ]
        if not to_compact:
            return
        current_df = self._current(to_compact)
        superseded = [folder for r in to_compact for folder in r.folders]
        split_points = (
            self._cuts([r for r in to_compact if sizes[r.start] > MAX_RANGE_BYTES])
            - sizes.keys()
        )
        new_ranges = {
            start: _KeyRange(start)
            for start in split_points | {r.start for r in to_compact}
        }
        state.ranges = [
            r
            for _, r in sorted(
                ({r.start: r for r in state.ranges} | new_ranges).items()
            )
        ]
        self._write(state, "snapshot", self._signed(current_df, 1))
        for key_range in new_ranges.values():
            key_range.compacted_bytes = sum(key_range.folders.values())
        self._commit(state)
        self._written.remove(join_path(self.folder, folder) for folder in superseded)

    def has(self, batch_id: str) -> bool:
        """Return whether the batch has been committed."""
        return batch_id == self._state().batch or exists(
            self.spark, join_path(self.folder, "_batches", batch_id)
        )

    def changes(self, batch_id: str) -> DataFrame:
        """Return the latest batch's retracted and inserted rows with ``sign``; valid until the next batch starts."""
        state = self._state()
        if batch_id != state.batch:
            raise KeyError(
                f"The last batch of {self.folder} is {state.batch}, not {batch_id}"
            )
        return self._scan(state.changes).drop("commit")

    def superseded_folders(self) -> list[str]:
        """List folders with no current rows, which the table's owner may delete while no merge is running."""
        live_folders = {
            folder for key_range in self._state().ranges for folder in key_range.folders
        }
        commits = [
            name for name in list_names(self.spark, self.folder) if name[0].isdigit()
        ]
        partitions = (
            f"{name}/{partition}" for name in commits for partition in self._parts(name)
        )
        return [
            join_path(self.folder, partition)
            for partition in partitions
            if partition not in live_folders
        ]

    def _state(self) -> _Snapshot:
        """Load the latest snapshot from the commit log, skipping the last entry if it was only partially written."""
        while exists(self.spark, self._note_path(self._last_seen + 1)):
            self._last_seen += 1
        for commit_number in (self._last_seen, self._last_seen - 1):
            if log_entry := read_document(self.spark, self._note_path(commit_number)):
                return _Snapshot(
                    **log_entry
                    | {
                        "ranges": [
                            _KeyRange(**fields) for fields in log_entry["ranges"]
                        ]
                    }
                )
        if self._last_seen > 1:
            raise OSError(f"The log of {self.folder} is damaged.")
        return _Snapshot()

    def _commit(self, state: _Snapshot) -> None:
        state.number += 1
        write_document(self.spark, self._note_path(state.number), asdict(state))

    def _write(self, state: _Snapshot, label: str, changes_df: DataFrame) -> list[str]:
        """Write the next commit's data and register each partition folder with its key range."""
        name = f"{state.number + 1:08d}-{uuid.uuid4().hex[:12]}-{label}"
        df = changes_df.withColumns(
            {
                "commit": F.lit(state.number + 1),
                "range": self._range_start(state.ranges),
            }
        )
        if len(state.ranges) > 1:
            df = df.hint("rebalance", "range")
        write_table(df, self._written.claim(join_path(self.folder, name)), ["range"])
        ranges = {f"range={key_range.start}": key_range for key_range in state.ranges}
        partitions = self._parts(name)
        for part in partitions:
            ranges[part].folders[f"{name}/{part}"] = get_size_bytes(
                self.spark, join_path(self.folder, name, part)
            )
        return [f"{name}/{part}" for part in partitions]

    def _cuts(self, oversized: list[_KeyRange]) -> set[int]:
        """Return split points that divide the ranges into partitions of about half ``MAX_RANGE_BYTES``."""
        if not oversized:
            return set()
        num_partitions = (
            2 * sum(sum(r.folders.values()) for r in oversized) // MAX_RANGE_BYTES
        )
        fractions = ", ".join(
            f"{i / num_partitions}D" for i in range(1, num_partitions)
        )
        quantiles = F.expr(
            f"approx_percentile({self.keys[0]}, array({fractions}), {10 * num_partitions})"
        )
        return set(
            self._scan([folder for r in oversized for folder in r.folders])
            .agg(quantiles)
            .first()[0]
            or []
        )

    def _current(
        self,
        ranges: list[_KeyRange],
        keys_df: DataFrame | None = None,
        few_each: bool = False,
    ) -> DataFrame:
        """Return the current rows, shuffling only those that may match ``keys_df`` or have a newer version."""
        folders = [folder for key_range in ranges for folder in key_range.folders]
        changes_df = self._scan(folders)
        unchanged_df = self._scan([])
        has_deltas = any(len(key_range.folders) > 1 for key_range in ranges)
        base_folders = dict(
            next(iter(key_range.folders.items()))
            for key_range in ranges
            if key_range.folders
        )
        total_bytes = sum(sum(key_range.folders.values()) for key_range in ranges)
        if keys_df is not None and folders:
            if total_bytes >= MIN_PREFILTER_BYTES and not fits_broadcast(keys_df):
                changes_df, _ = _prefilter_by_keys(changes_df, keys_df)
            if few_each:
                changes_df = changes_df.join(keys_df, keys_df.columns, "left_semi")
            else:
                changes_df = skew_safe_join(
                    changes_df, keys_df, keys_df.columns, self.keys[-1], "left_semi"
                )
        elif has_deltas and sum(base_folders.values()) >= max(
            MIN_PREFILTER_BYTES, total_bytes / 2
        ):
            deltas_df = self._scan(
                [folder for folder in folders if folder not in base_folders]
            )
            candidates_df, unchanged_df = _prefilter_by_keys(
                self._scan(list(base_folders)), deltas_df.select(*self.keys)
            )
            changes_df = candidates_df.union(deltas_df)
        if has_deltas:
            changes_df = last_per_key(changes_df, self.keys, ["commit", "sign"])
        return (
            changes_df.unionByName(unchanged_df)
            .filter("sign = 1")
            .select(*self.schema.names)
        )

    def _range_start(self, ranges: list[_KeyRange]) -> Column:
        starts = F.from_json(
            F.lit(str([key_range.start for key_range in ranges])), "array<bigint>"
        )
        key = F.coalesce(F.col(self.keys[0]).cast("bigint"), F.lit(_MIN_KEY))
        return F.element_at(starts, bucket_index(starts, key))

    def _scan(self, folders: list[str]) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add("sign", "integer")
            .add("commit", "integer")
        )
        if not folders:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(join_path(self.folder, folder) for folder in folders)
        )

    def _signed(self, df: DataFrame, sign: int) -> DataFrame:
        return df.selectExpr(*self.schema.names, f"{sign} AS sign")

    def _parts(self, commit: str) -> list[str]:
        return [
            name
            for name in list_names(self.spark, join_path(self.folder, commit))
            if name.startswith("range=")
        ]

    def _note_path(self, commit_number: int) -> str:
        return join_path(self.folder, "_log", f"{commit_number:010d}.json")


def _prefilter_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches with a Bloom filter on all columns of ``keys``."""
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in keys.columns)
    ).alias("_key")
    candidates_df, unmatched_df = split_by_bloom_filter(
        df.select("*", key_hash), keys.select(key_hash), "_key"
    )
    return candidates_df.drop("_key"), unmatched_df.drop("_key")
