"""Tests for the number of rows shuffled by merges and aggregations."""

from functools import partial

from visitcast.features.patients import period_outcomes
from visitcast.operators.versions import last_per_key
from visitcast.sources.keyed_table import KeyedTable


def count_shuffled_rows(df):
    """Execute the query and return the total number of shuffle records written."""
    execution, total = df._jdf.queryExecution(), 0
    execution.toRdd().count()
    pending = [execution.executedPlan()]
    for node in pending:
        if node.nodeName() == "AdaptiveSparkPlan":
            pending.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            pending.append(node.plan())
        else:
            pending += [node.children().apply(i) for i in range(node.children().size())]
            if node.nodeName() == "Exchange":
                total += node.metrics().apply("shuffleRecordsWritten").value()
    return total


def test_merge_on_read_does_not_shuffle_unchanged_rows(spark, tmp_path, as_if_huge):
    def make_batch(count, version):
        value_exprs = (f"xxhash64(id, {i}) AS value{i}" for i in range(12))
        return spark.range(count).selectExpr(
            "nullif(id, 0) AS key", f"{version} AS version", *value_exprs
        )

    table = KeyedTable(spark, str(tmp_path), ["key"], make_batch(1, 0).schema)
    for version, count in enumerate((100_000, 100)):
        table.merge(
            str(version),
            make_batch(count, version),
            partial(last_per_key, keys=["key"], order=["version"]),
        )
    keys_df = spark.range(50, 150).selectExpr("int(id) AS key")
    assert dict(table.read().groupBy("version").count().collect()) == {
        0: 99_900,
        1: 100,
    }
    assert dict(table.read(keys_df).groupBy("version").count().collect()) == {
        0: 50,
        1: 50,
    }
    assert (
        0 < count_shuffled_rows(table.read()) < 10_000
        and 0 < count_shuffled_rows(table.read(keys_df)) < 10_000
    )


def test_period_outcomes_shuffles_sparse_periods_once_and_counts_all_visits(spark):
    visits = spark.range(5_000).selectExpr(
        "CASE WHEN id < 20 THEN 0 WHEN id < 26 THEN 1 WHEN id < 31 THEN 2 ELSE id END AS patient_id",
        "0L AS period",
        "id AS appointment_id",
        "TIMESTAMP_NTZ '2024-01-01' AS appointment_ts",
        "int(id BETWEEN 12 AND 28) AS label",
    )
    summary_df = period_outcomes(visits)
    metrics_df = summary_df.drop("period", "last_appointment_ts")
    assert sorted(metrics_df.filter("patient_id <= 31").collect()) == [
        (0, 20, 8, 8, 0, [1, 1, 1, 1, 1]),
        (1, 6, 6, 6, 0, [1, 1, 1, 1, 1]),
        (2, 5, 3, 0, 2, [0, 0, 1, 1, 1]),
        (31, 1, 0, 0, 1, [0]),
    ]
    assert count_shuffled_rows(summary_df) < 6_000
