"""Apply staff actions to calendar entries.

Fields are last-write-wins, so an entry's actions don't need to be replayed sequentially. They are
aggregated into a single *effect* (the net change), in any order and any number of stages.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from visitcast.functions.formulas import derive_columns, aliased_columns
from visitcast.operators.lookup import skew_safe_join
from visitcast.sources.keyed_table import KeyedTable, fingerprint
from visitcast.sources.storage import join_path
from visitcast.sources.tables import TABLES, build_schema

# Entry field -> the kind of action that may set it.
ACTION_BY_FIELD = {
    "doctor_name": "edit",
    "patient_name": "edit",
    "booking_status": "edit",
    "notes": "edit",
    "date_text": "reschedule",
    "time_text": "reschedule",
}
_ACTION_FLAGS = {"is_cancelled": "cancel", "is_split": "split"}
_ACTION_COUNTERS = {"edit_count": "edit", "reschedule_count": "reschedule"}


def aggregate_actions(
    actions: DataFrame, fields: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Aggregate actions per appointment into each field's latest update (``last_<field>``) and cancel/split flags."""
    latest_value_aggs = {
        f"last_{field}": f"max(if(action_kind = '{ACTION_BY_FIELD[field]}' AND {field} IS NOT NULL,"
        f" (acted_ts, action_id, {field} AS value), NULL))"
        for field in fields
    }
    flag_aggs = {
        name: f"any(action_kind = '{kind}')" for name, kind in _ACTION_FLAGS.items()
    }
    return actions.groupBy("appointment_id").agg(
        *aliased_columns({**latest_value_aggs, **flag_aggs, **extra_aggs})
    )


def fold_effects(effects: DataFrame) -> DataFrame:
    """Merge effects into one row per appointment. Idempotent: duplicate effects don't change the result."""
    agg_exprs = {
        name: f"max({name})" for name in effects.columns if name != "appointment_id"
    }
    return effects.groupBy("appointment_id").agg(*aliased_columns(agg_exprs))


def apply_changes(entries_with_effects: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Drop cancelled entries and apply the latest field values. Expects entries joined with their effects."""
    update_exprs = {field: f"coalesce(last_{field}.value, {field})" for field in fields}
    return derive_columns(
        entries_with_effects.filter("is_cancelled IS NOT TRUE"), update_exprs
    )


def unmatched_actions(actions: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the distinct actions that have no matching calendar entry."""
    entry_ids = entries.select("appointment_id")
    return skew_safe_join(
        actions.distinct(),
        entry_ids,
        ["appointment_id"],
        spread_by="action_id",
        how="left_anti",
    )


class CalendarStore:
    """Stores the current ``calendar`` table and its ``action_log`` under a base path.

    An entry is always recomputed from all of its logged actions, so entries and actions may
    arrive out of order or more than once.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        entry_schema = build_schema(
            TABLES["calendar_entries"] | dict.fromkeys(_ACTION_COUNTERS, "bigint")
        )
        action_schema = build_schema(TABLES["calendar_actions"])
        self._entries = KeyedTable(
            spark, join_path(base_path, "calendar"), ["appointment_id"], entry_schema
        )
        self._log = KeyedTable(
            spark,
            join_path(base_path, "action_log"),
            ["appointment_id", "action_id"],
            action_schema,
        )

    def read(self) -> DataFrame:
        """Return non-cancelled entries with their latest values and their edit and reschedule counts."""
        return self._entries.read()

    def add_entries(self, entries: DataFrame) -> None:
        """Upsert raw entries. A batch is never skipped, as it may correct an earlier one or revert a correction."""
        ids = entries.select("appointment_id")
        self._entries.update(
            f"entries-{uuid.uuid4().hex}", ids, lambda _: self._up_to_date(entries, ids)
        )

    def apply(self, actions: DataFrame) -> None:
        """Log actions, then update or delete the affected entries."""
        batch_id = "actions-" + actions.agg(fingerprint("action_id")).first()[0]
        self._log.merge(
            batch_id, actions.select(*self._log.schema.names), lambda df: df.distinct()
        )
        ids = actions.select("appointment_id").distinct()
        self._entries.update(
            batch_id,
            ids,
            lambda existing: self._up_to_date(existing.drop(*_ACTION_COUNTERS), ids),
        )

    def _up_to_date(self, entries: DataFrame, ids: DataFrame) -> DataFrame:
        count_aggs = {
            name: f"count_if(action_kind = '{kind}')"
            for name, kind in _ACTION_COUNTERS.items()
        }
        effects = aggregate_actions(
            self._log.read(ids), list(ACTION_BY_FIELD), **count_aggs
        )
        updated_entries = apply_changes(
            entries.join(effects, "appointment_id", "left"), list(ACTION_BY_FIELD)
        )
        return updated_entries.fillna(0, list(_ACTION_COUNTERS))
