"""State tables for streaming jobs: current record versions and the counts aggregated from them.

Spark's streaming aggregations do not support retractions, which appointment corrections require.
Without a watermark, their state would also retain every ID ever seen. Instead, each batch is upserted
into a persisted table of current versions. Rows retracted by the upsert are subtracted from the counts,
and inserted rows are added.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from visitcast.functions.formulas import aliased_columns
from visitcast.operators.versions import last_per_key
from visitcast.sources.keyed_table import KeyedTable
from visitcast.sources.tables import build_schema


def upsert_latest_versions(
    table: KeyedTable, batch_id: int, versions_df: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Upsert the latest version per key and return the retracted (``sign = -1``) and inserted (``sign = 1``) rows."""
    table.merge(
        str(batch_id), versions_df, partial(last_per_key, keys=table.keys, order=order)
    )
    return table.changes(str(batch_id))


def get_counts_table(
    spark: SparkSession,
    table_dir: str,
    keys: Mapping[str, str],
    count_columns: Sequence[str],
) -> KeyedTable:
    """Return a table of bigint ``count_columns`` keyed by ``keys``, a ``{name: type}`` mapping."""
    schema = build_schema({**keys, **dict.fromkeys(count_columns, "bigint")})
    return KeyedTable(spark, table_dir, list(keys), schema)


def apply_count_deltas(
    table: KeyedTable, batch_id: int | str, deltas_df: DataFrame
) -> None:
    """Add one row of signed deltas per key to the stored counts, deleting keys whose counts all reach zero."""
    count_columns = [name for name in table.schema.names if name not in table.keys]

    def sum_counts(df: DataFrame) -> DataFrame:
        totals_df = df.groupBy(*table.keys).agg(
            *aliased_columns({name: f"sum({name})" for name in count_columns})
        )
        return totals_df.filter(" OR ".join(f"{name} <> 0" for name in count_columns))

    table.merge(str(batch_id), deltas_df, sum_counts)


def build_signed_count_exprs(conditions: Mapping[str, str]) -> dict[str, str]:
    """Build SQL aggregates from ``{name: condition}`` that count matching inserts as +1 and retractions as -1."""
    return {
        name: f"sum(if({condition}, sign, 0))" for name, condition in conditions.items()
    }
