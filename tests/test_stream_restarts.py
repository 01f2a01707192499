"""Tests that a stream restarted after a mid-batch failure neither loses nor duplicates records."""

import shutil

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_matches_sql, assert_same_rows
from visitcast.plans import streams, streams_sql
from visitcast.sources import keyed_table, storage
from visitcast.sources.tables import get_table_path
from visitcast.streaming import appointments


@pytest.fixture
def run_until_stopped(spark, monkeypatch, tmp_path):
    """Return a runner that fails a job in its second batch: after the first write, then after the first commit."""

    def write_then_fail(df, path, partition_by=()):
        result = storage.write_table(df, path, partition_by)
        if path.endswith(("-1", "enriched/batch=1")):
            raise OSError("power cut")
        return result

    def commit_then_fail(spark, path, metadata):
        storage.write_document(spark, path, metadata)
        if metadata.get("batch") == "1":
            raise OSError("power cut")

    def run(job, data_dir):
        for func_name, failing_func in {
            "write_table": write_then_fail,
            "write_document": commit_then_fail,
        }.items():
            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="power cut"
            ):
                patch.setattr(keyed_table, func_name, failing_func)
                job(spark, data_dir, tmp_path)
        if job is streams.stream_weather_enrichment:
            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="power cut"
            ):
                patch.setattr(appointments, "write_table", write_then_fail)
                job(spark, data_dir, tmp_path)

    return run


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (streams.stream_daily_noshow_counts, streams_sql.STREAM_DAILY_NOSHOW_COUNTS),
        (streams.stream_patient_state, streams_sql.STREAM_PATIENT_STATE),
        (streams.stream_weather_enrichment, streams_sql.STREAM_WEATHER_ENRICHMENT),
        (streams.stream_call_alerts, streams_sql.STREAM_CALL_ALERTS),
        (streams.stream_score_monitor, streams_sql.STREAM_SCORE_MONITOR),
        (streams.stream_calendar_slots, streams_sql.STREAM_CALENDAR_SLOTS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_restart_produces_complete_result(
    spark, awkward_dir, tmp_path, run_until_stopped, job, statement
):
    run_until_stopped(job, awkward_dir)
    assert_matches_sql(job(spark, awkward_dir, tmp_path), awkward_dir, statement)


def test_restart_does_not_double_count_lines(
    spark, tiny_dir, tmp_path, run_until_stopped
):
    run_until_stopped(streams.stream_export_ingest, tiny_dir)
    output_dirs = (tmp_path, tmp_path / "other")
    resumed_df, expected_df = (
        streams.stream_export_ingest(spark, tiny_dir, path) for path in output_dirs
    )
    assert_same_rows(resumed_df.toArrow(), expected_df.toArrow())
    quarantine_counts = [
        spark.read.parquet(str(path / "quarantine")).count() for path in output_dirs
    ]
    assert quarantine_counts[0] == quarantine_counts[1] > 0


def test_incremental_run_ingests_new_files_with_older_record_versions(
    spark, awkward_dir, tmp_path
):
    feed = pq.read_table(get_table_path(awkward_dir, "appointments")).sort_by(
        [("received_ts", "descending")]
    )
    landing_dir = tmp_path / "appointments.parquet"
    landing_dir.mkdir()
    for offsets in ([0, 100, 200], [300]):
        for offset in offsets:
            pq.write_table(
                feed.slice(offset, 100 if offset < 300 else None),
                landing_dir / f"{offset}.parquet",
            )
        counts_df = streams.stream_daily_noshow_counts(
            spark, str(tmp_path), tmp_path / "out"
        )
        assert_matches_sql(
            counts_df, str(tmp_path), streams_sql.STREAM_DAILY_NOSHOW_COUNTS
        )


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (streams.stream_export_ingest, "export_files"),
        (streams.stream_daily_noshow_counts, "appointments"),
        (streams.stream_patient_state, "appointments"),
        (streams.stream_weather_enrichment, "appointments"),
        (streams.stream_call_alerts, "logged_scores"),
        (streams.stream_score_monitor, "logged_scores"),
        (streams.stream_calendar_slots, "calendar_actions"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_ingests_files_added_to_single_file_landing_dir(
    spark, awkward_dir, tiny_dir, tmp_path, job, name
):
    full_data_dir = tiny_dir if name == "export_files" else awkward_dir
    data_dir = shutil.copytree(
        full_data_dir, tmp_path / "data", ignore=shutil.ignore_patterns(f"{name}.*")
    )
    data_dir.chmod(0o755)
    (landing_dir := data_dir / f"{name}.parquet").mkdir()
    source_table = pq.read_table(get_table_path(full_data_dir, name))
    for file_index in range(3):
        pq.write_table(
            source_table[file_index::3], landing_dir / f"{file_index}.parquet"
        )
        resumed_df = job(spark, str(data_dir), tmp_path / "out")
    assert_same_rows(resumed_df.toArrow(), job(spark, full_data_dir).toArrow())


def test_ingests_new_rows_when_single_file_table_is_overwritten(
    spark, tiny_dir, tmp_path
):
    export_files = pq.read_table(get_table_path(tiny_dir, "export_files"))
    for snapshot in (export_files[::2], export_files):
        pq.write_table(snapshot, get_table_path(str(tmp_path), "export_files"))
        resumed_df = streams.stream_export_ingest(
            spark, str(tmp_path), tmp_path / "out"
        )
    assert_same_rows(
        resumed_df.toArrow(), streams.stream_export_ingest(spark, tiny_dir).toArrow()
    )
