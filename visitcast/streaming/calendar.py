"""Incrementally update calendar slot occupancy from the stream of staff actions."""

from pyspark.sql import DataFrame

from visitcast.frontdesk.actions import apply_changes, aggregate_actions, fold_effects
from visitcast.frontdesk.entries import HAS_VALID_SLOT, with_slot
from visitcast.functions.formulas import derive_columns, aliased_columns
from visitcast.sources.keyed_table import KeyedTable
from visitcast.sources.storage import join_path
from visitcast.streaming.feeds import process_available_batches
from visitcast.streaming.tables import (
    apply_count_deltas,
    get_counts_table,
    build_signed_count_exprs,
)

_ENTRY_FIELDS = ("date_text", "time_text", "booking_status")
_SLOT_KEYS = {"clinic_id": "bigint", "slot_date": "date", "slot_hour": "int"}
_SLOT_COUNT_CONDITIONS = {
    "entry_count": "true",
    "confirmed_count": "is_confirmed",
    "split_count": "is_split",
}


def update_slot_counts(
    actions_df: DataFrame, entries_df: DataFrame, output_dir: str
) -> DataFrame:
    """Process all available actions and return the ``slot_counts`` table stored under ``output_dir``.

    Counts are initialized from the original entries. For each entry affected by a batch, the counts for its
    previous state (after all earlier actions) are decremented and those for its new state are incremented.
    """
    spark = actions_df.sparkSession
    entries_df = entries_df.select("appointment_id", "clinic_id", *_ENTRY_FIELDS)
    schema = aggregate_actions(actions_df, _ENTRY_FIELDS).schema
    effects_table = KeyedTable(
        spark, join_path(output_dir, "effects"), ["appointment_id"], schema
    )
    counts_table = get_counts_table(
        spark, join_path(output_dir, "slot_counts"), _SLOT_KEYS, _SLOT_COUNT_CONDITIONS
    )
    apply_count_deltas(
        counts_table,
        "entries",
        _aggregate_slot_deltas(
            derive_columns(entries_df, {"sign": "1", "is_split": "false"})
        ),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        effects_table.merge(
            str(batch_id), aggregate_actions(batch_df, _ENTRY_FIELDS), fold_effects
        )
        changes_df = effects_table.changes(str(batch_id))
        affected_entries_df = entries_df.join(
            changes_df.select("appointment_id"), "appointment_id", "left_semi"
        )
        signed_entries_df = derive_columns(
            affected_entries_df, {"sign": "explode(array(-1, 1))"}
        )
        entry_effects_df = signed_entries_df.join(
            changes_df, ["appointment_id", "sign"], "left"
        )
        apply_count_deltas(
            counts_table,
            batch_id,
            _aggregate_slot_deltas(apply_changes(entry_effects_df, _ENTRY_FIELDS)),
        )

    process_available_batches(actions_df, output_dir, process_batch)
    return counts_table.read()


def _aggregate_slot_deltas(signed_entries_df: DataFrame) -> DataFrame:
    valid_entries_df = (
        with_slot(signed_entries_df)
        .filter(HAS_VALID_SLOT)
        .withColumnRenamed("entry_date", "slot_date")
    )
    return valid_entries_df.groupBy(*_SLOT_KEYS).agg(
        *aliased_columns(build_signed_count_exprs(_SLOT_COUNT_CONDITIONS))
    )
