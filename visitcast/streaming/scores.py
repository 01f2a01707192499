"""Streaming jobs for logged scores. Each processes all available data and returns its table under ``output_dir``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitcast.evaluation.scores import IS_PROBABILITY, SCORE_KEYS
from visitcast.evaluation.thresholds import (
    CALL,
    CONFUSION_COLUMNS,
    DEFAULT_THRESHOLD,
    confusion_counts,
)
from visitcast.features.visits import with_disposition
from visitcast.functions.formulas import derive_columns, aliased_columns
from visitcast.functions.times import week_start
from visitcast.operators.versions import first_per_key, last_per_key
from visitcast.sources.keyed_table import KeyedTable
from visitcast.sources.storage import join_path
from visitcast.streaming.feeds import process_available_batches
from visitcast.streaming.tables import (
    apply_count_deltas,
    get_counts_table,
    upsert_latest_versions,
)

_HORIZON_WEEK_KEYS = {"horizon": "int", "week_start": "date"}


def update_call_alerts(
    scores_df: DataFrame,
    entries_df: DataFrame,
    output_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Update ``call_alerts`` with each appointment's earliest score at or above the threshold."""
    spark = scores_df.sparkSession
    keys = ["appointment_id"]
    hits_df = scores_df.filter(F.col("probability").between(threshold, 1)).selectExpr(
        *keys, "scored_ts AS alert_ts", "horizon", "probability"
    )
    details_df = entries_df.select(
        *keys, "clinic_id", "patient_name", "date_text", "time_text"
    )
    alert_schema = (
        derive_columns(hits_df, {"hit_count": "0L"})
        .join(details_df, keys, "left")
        .schema
    )
    hits_table = KeyedTable(
        spark,
        join_path(output_dir, "hits"),
        [*keys, "alert_ts", "horizon"],
        hits_df.schema,
    )
    alerts_table = KeyedTable(
        spark, join_path(output_dir, "call_alerts"), keys, alert_schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A duplicate hit is retracted and reinserted, so its net contribution to hit_count is zero.
        changes_df = upsert_latest_versions(
            hits_table, batch_id, batch_df, ["alert_ts"]
        ).withColumnRenamed("sign", "hit_count")
        affected_keys_df = changes_df.select(*keys).distinct()

        def merge_new_hits(existing_df: DataFrame) -> DataFrame:
            combined_df = derive_columns(
                existing_df.select(*changes_df.columns).union(changes_df),
                {"nearness": "-bigint(horizon)"},
            )
            earliest_df = first_per_key(
                combined_df,
                keys,
                ["alert_ts", "nearness"],
                hit_count=F.sum("hit_count"),
            )
            return earliest_df.join(
                details_df.join(affected_keys_df, keys, "left_semi"), keys, "left"
            )

        alerts_table.update(str(batch_id), affected_keys_df, merge_new_hits)

    process_available_batches(hits_df, output_dir, process_batch)
    return alerts_table.read()


def update_weekly_confusion(
    scores_df: DataFrame,
    feed_df: DataFrame,
    output_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Update the ``weekly_confusion`` counts by joining scores to outcomes, regardless of arrival order.

    An appointment's latest scores and latest version are stored in one table, and a batch replaces
    all of its rows together. The retracted rows therefore join into exactly the pairs that were
    previously counted, and the inserted rows join into the new pairs.
    """
    spark = scores_df.sparkSession
    predictions_df = scores_df.selectExpr(
        *SCORE_KEYS, "scored_ts AS version_ts", "probability"
    )
    outcomes_df = with_disposition(feed_df).selectExpr(
        "appointment_id",
        "received_ts AS version_ts",
        "label",
        f"{week_start('appointment_ts')} AS week_start",
    )
    events_df = predictions_df.unionByName(outcomes_df, allowMissingColumns=True)
    latest_events_table = KeyedTable(
        spark, join_path(output_dir, "latest_events"), SCORE_KEYS, events_df.schema
    )
    counts_table = get_counts_table(
        spark,
        join_path(output_dir, "weekly_confusion"),
        _HORIZON_WEEK_KEYS,
        CONFUSION_COLUMNS,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_events_table.update(
            str(batch_id),
            batch_df.select("appointment_id").distinct(),
            lambda existing_df: last_per_key(
                existing_df.unionByName(batch_df), SCORE_KEYS, ["version_ts"]
            ),
        )
        changes_df = latest_events_table.changes(str(batch_id))
        score_changes_df = changes_df.filter(IS_PROBABILITY).select(
            *SCORE_KEYS, "sign", "probability"
        )
        visit_changes_df = changes_df.filter("label IS NOT NULL").select(
            "appointment_id", "sign", "label", "week_start"
        )
        grouped_pairs = score_changes_df.join(
            visit_changes_df, ["appointment_id", "sign"]
        ).groupBy(*_HORIZON_WEEK_KEYS)
        apply_count_deltas(
            counts_table,
            batch_id,
            grouped_pairs.agg(
                *aliased_columns(confusion_counts(threshold, weight="sign"))
            ),
        )

    process_available_batches(events_df, output_dir, process_batch)
    return derive_columns(counts_table.read(), {"call_savings": CALL.savings()})
