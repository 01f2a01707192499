"""Tests for the on-disk layout, failure recovery and idempotency of stored tables."""

from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql
from visitcast.frontdesk.actions import CalendarStore, unmatched_actions
from visitcast.operators.versions import last_per_key
from visitcast.plans import frontdesk_sql
from visitcast.sources import keyed_table
from visitcast.sources.keyed_table import KeyedTable
from visitcast.sources.storage import materialize, get_shared_folder
from visitcast.sources.tables import read_table


def list_parquet_files(directory):
    return set(directory.rglob("*.parquet"))


def test_materialize_writes_to_configured_shared_folder(spark):
    shared_dir = get_shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in file for file in materialize(spark.range(3)).inputFiles())


def test_keyed_table_recovers_from_failed_merge_and_auto_compacts(spark, tmp_path):
    def make_batch(*pairs):
        return spark.sql(
            f"SELECT * FROM VALUES {', '.join(map(str, pairs))} AS (key, version)"
        )

    table = KeyedTable(
        spark, str(tmp_path), ["key"], make_batch((1, 1)).schema, snapshot_every=1
    )
    deduplicate = partial(last_per_key, keys=["key"], order=["version"])
    table.merge("a", make_batch((1, 1), (2, 5)), deduplicate)

    failing_df = (
        make_batch((1, 2))
        .repartition(2)
        .selectExpr("key", "int(raise_error('power cut')) AS version")
    )
    with pytest.raises(Exception, match="power cut"):
        table.merge("b", failing_df, deduplicate)
    assert not table.has("b")
    assert sorted(table.read().collect()) == [(1, 1), (2, 5)]

    table.merge("b", make_batch((1, 2), (2, 4), (3, 1)), deduplicate)
    table.merge("b", make_batch((9, 9)), deduplicate)
    table.update(
        "c", make_batch((3, 0)).select("key"), lambda existing_df: existing_df.limit(0)
    )
    assert sorted(table.read().collect()) == [(1, 2), (2, 5)]
    assert table.changes("c").collect() == [(3, 1, -1)]
    assert not any("-a/" in file or "-b/" in file for file in table.read().inputFiles())


def test_merge_rewrites_only_affected_key_range_and_cleans_up_superseded_files(
    spark, tmp_path, monkeypatch
):
    def make_batch(keys_df, version):
        return keys_df.selectExpr(
            "id AS key", f"{version} AS version", f"xxhash64(id, {version}) AS value"
        )

    monkeypatch.setattr(keyed_table, "MAX_RANGE_BYTES", 80_000)
    deduplicate = partial(last_per_key, keys=["key"], order=["version"])
    single_key_df = spark.range(7, 8)
    table = KeyedTable(
        spark,
        str(tmp_path),
        ["key"],
        make_batch(single_key_df, 0).schema,
        snapshot_every=2,
    )
    table.merge("load", make_batch(spark.range(-15_000, 15_000), 0), deduplicate)
    table.compact()
    before = list_parquet_files(tmp_path)
    scanned = {
        Path(file.removeprefix("file://"))
        for file in table.read(single_key_df.toDF("key")).inputFiles()
    }
    assert (
        len({file.parent for file in scanned}) == 1
        and len({file.parent for file in before}) > 5
    )

    for version in (1, 2, 3):
        table.merge(str(version), make_batch(single_key_df, version), deduplicate)
    assert (
        before - list_parquet_files(tmp_path) == scanned
        and table.superseded_folders() == []
    )
    assert {file.parent.name for file in list_parquet_files(tmp_path) - before} == {
        file.parent.name for file in scanned
    }

    before = list_parquet_files(tmp_path)
    reopened = KeyedTable(spark, str(tmp_path), ["key"], table.schema, snapshot_every=1)
    reopened.merge(
        "4",
        make_batch(spark.sql("SELECT explode(array(7L, NULL)) AS id"), 4),
        deduplicate,
    )
    assert (
        before < list_parquet_files(tmp_path)
        and len(reopened.superseded_folders()) == 2
        and reopened.has("load")
    )
    assert dict(table.read().groupBy("version").count().collect()) == {0: 29_999, 4: 2}


def test_truncated_commit_log_entry_is_ignored(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], spark.range(1).schema)
    for batch_id in (1, 2):
        table.merge(str(batch_id), spark.range(batch_id), lambda df: df.distinct())
    for file in (tmp_path / "_log").glob("*2.json*"):
        file.write_bytes(b"")
    assert not table.has("2") and table.read().count() == 1
    table.merge("2", spark.range(2), lambda df: df.distinct())
    assert table.read().count() == 2


def test_keyed_table_rejects_incompatible_layout(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "00000001-a"))
    with pytest.raises(FileExistsError, match="without key ranges"):
        KeyedTable(spark, str(tmp_path), ["id"], spark.range(1).schema)


def test_calendar_handles_late_and_duplicate_entries_and_actions(
    spark, awkward_dir, tmp_path
):
    actions = read_table(spark, awkward_dir, "calendar_actions")
    entries = read_table(spark, awkward_dir, "calendar_entries")
    calendar = CalendarStore(spark, str(tmp_path))
    calendar.add_entries(entries.filter("appointment_id < 200"))
    calendar.apply(actions.filter("acted_ts > '2024-01-01'"))
    calendar.apply(actions.filter("acted_ts < '2024-02-01'"))
    calendar.add_entries(entries.filter("appointment_id > 150"))
    assert_matches_sql(
        calendar.read(), awkward_dir, frontdesk_sql.CALENDAR_APPLY_ACTIONS
    )
    assert (
        unmatched_actions(actions, entries).count()
        == actions.filter("appointment_id >= 300").distinct().count()
        > 0
    )


def test_corrected_calendar_entries_are_upserted(spark, awkward_dir, tmp_path):
    entries = read_table(spark, awkward_dir, "calendar_entries")
    calendar = CalendarStore(spark, str(tmp_path))
    for specialty in ("first", "corrected", "first"):
        calendar.add_entries(entries.withColumn("specialty", F.lit(specialty)))
        assert calendar.read().groupBy("specialty").count().collect() == [
            (specialty, entries.count())
        ]
