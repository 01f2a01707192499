import math
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from visitcast.operators import sizing
from visitcast.operators.asof import join_as_of
from visitcast.operators.cleaning import (
    impute,
    standardize_columns,
    fill_missing_with_zero,
)
from visitcast.operators.lookup import join_summary, skew_safe_join
from visitcast.operators.quantiles import approximate_quantiles, exact_quantiles
from visitcast.operators.slices import Slices, running_maxima, running_sums


@pytest.fixture
def frame(spark):
    return lambda **columns: spark.createDataFrame(pa.table(columns))


@pytest.fixture
def skewed(frame):
    """Return 3,000 skewed rows: about half have a null group key and a third share one value."""
    rng = np.random.default_rng(1)
    groups = pa.array(rng.integers(0, 200, 3000), mask=rng.random(3000) < 0.5)
    values = np.where(rng.random(3000) < 1 / 3, 0.5, rng.normal(size=3000))
    return frame(id=rng.permutation(3000), group=groups, value=values)


def test_running_totals_carry_across_slices_of_skewed_group(skewed, as_if_huge):
    slices = Slices.cut(skewed, ["group"], ["value", "id"])
    max_slice_size = (
        slices.sliced.groupBy("group", "_slice").count().agg(F.max("count")).first()[0]
    )
    assert max_slice_size < 150

    totals = slices.running(
        running_sums(place="1", total="id"),
        running_maxima(last_even="if(id % 2 = 0, place, NULL)"),
    )
    result = totals.toPandas().sort_values(["value", "id"])
    groups = result.group.fillna(-1)
    assert len(result) == 3000
    assert result.place.equals(result.groupby(groups).cumcount() + 1)
    assert result.total.equals(result.id.groupby(groups).cumsum())
    assert result.last_even.equals(
        result.place.where(result.id % 2 == 0).groupby(groups).ffill()
    )


@pytest.mark.parametrize(
    ("sql_type", "values"),
    [
        ("double", [None, -math.inf, -0.0, 0.0, 5e-324, 0.1, math.inf, math.nan]),
        ("string", [None, "", " a", '"\\', "é", "ｚ", "😀"]),
        (
            "timestamp_ntz",
            [
                None,
                datetime(1, 1, 1),
                datetime(2024, 3, 10, 2, 30, 0, 1),
                datetime(9999, 12, 31),
            ],
        ),
    ],
)
def test_slices_preserve_sort_order_of_edge_case_values(
    spark, as_if_huge, sql_type, values
):
    records = [{"id": i, "value": value} for i, value in enumerate(values * 60)]
    df = sizing.create_local_df(spark, records, {"id": "bigint", "value": sql_type})
    numbered_df = Slices.cut(df, [], ["value", "id"]).numbered("place")
    assert (
        numbered_df.orderBy("place").select("id").collect()
        == df.orderBy("value", "id").select("id").collect()
    )


@pytest.mark.parametrize("by", [[], ["group"]])
def test_exact_quantiles_match_numpy(skewed, as_if_huge, by):
    quantiles = {"least": 0, "p05": 0.05, "third": 1 / 3, "p60": 0.6, "most": 1}
    pdf = skewed.toPandas().fillna(-1)
    result = exact_quantiles(skewed, "value", quantiles, "id", by).toPandas().fillna(-1)
    assert len(result) == (pdf.group.nunique() if by else 1)
    for row in result.itertuples():
        values = pdf.value[pdf.group == row.group] if by else pdf.value
        assert [getattr(row, name) for name in quantiles] == pytest.approx(
            np.quantile(values, list(quantiles.values()))
        )


def test_approximate_quantiles_are_within_rank_error_bound(frame):
    values = np.random.default_rng(2).exponential(size=60_000).round(3)
    df = frame(value=values, absent=pa.nulls(len(values), pa.float64())).repartition(7)
    result = approximate_quantiles(df, {"value": [5, 40, 95], "absent": [50]}).collect()
    assert [row[:3] for row in result] == [
        ("value", percentile, 60_000) for percentile in (5, 40, 95)
    ]
    for row in result:
        assert row.cutpoint in values
        assert (
            (values < row.cutpoint).mean() - 0.001
            <= row.percentile / 100
            <= (values <= row.cutpoint).mean() + 0.001
        )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, frame, as_if_huge, how):
    df = skewed.withColumn("group", F.expr("if(value = 0.5, 7, group)"))
    lookup_df = frame(group=[None, *range(0, 300, 7)], name=[str(i) for i in range(44)])
    salted_df = skew_safe_join(df, lookup_df, ["group"], spread_by="id", how=how)
    assert (
        salted_df.orderBy("id").collect()
        == df.join(lookup_df, "group", how).orderBy("id").collect()
    )


def test_skew_safe_join_distributes_hot_key_across_partitions(
    spark, skewed, frame, as_if_huge
):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_df = skew_safe_join(
            skewed, frame(group=[1], name=["one"]), ["group"], spread_by="id"
        )
        sizes = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*").alias("rows"), F.max("name"))
            .collect()
        )
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert max(size.rows for size in sizes) < 1000


def test_oversized_summary_is_written_to_disk_and_joins_correctly(skewed, monkeypatch):
    monkeypatch.setattr(sizing, "MAX_PINNED_ROWS", 10)
    counts_df = sizing.materialize_summary(skewed.groupBy("group").count())
    assert counts_df.inputFiles()
    result = join_summary(skewed, counts_df, ["group"]).toPandas().fillna(-1)
    assert result["count"].equals(result.groupby("group").id.transform("count"))


def test_as_of_join_matches_latest_entry_at_or_before_row_time(frame, as_if_huge):
    df = frame(id=range(300), key=[None, 1, 2] * 100, at=[i // 10 for i in range(300)])
    entries = frame(
        entry=[1, 2, 3, 4, 5], key=[1, 1, 1, None, 1], known=[5, 20, 20, 0, None]
    )
    result = join_as_of(df, entries, ["key"], "at", "known", "id", "entry").collect()
    assert len(result) == 300
    for row in result:
        assert row.entry == (
            None if row.key != 1 or row.at < 5 else 1 if row.at < 20 else 3
        )


def test_fills_null_and_non_finite_values_with_zero(frame):
    df = frame(x=[1.5, None, math.nan, math.inf, -math.inf], n=[2, None, 2, 2, 2])
    cleaned_df = fill_missing_with_zero(df, ["x", "n"])
    assert cleaned_df.dtypes == df.dtypes
    assert cleaned_df.toPandas().equals(
        pd.DataFrame({"x": [1.5, 0, 0, 0, 0], "n": [2, 0, 2, 2, 2]})
    )


@pytest.mark.parametrize(
    ("present", "fill"), [([1.5e308, 1.7e308], 1.6e308), ([math.inf, None], 0.0)]
)
def test_imputed_values_are_always_finite(frame, present, fill):
    strategies = {name: name for name in ("mean", "median", "group_mean")}
    imputed_df = impute(
        frame(id=[0, 1, 2], g=[1, 1, 1], x=[math.nan, *present]),
        "x",
        strategies,
        "id",
        ["g"],
    )
    assert list(
        imputed_df.where("id = 0").select(*strategies).first()
    ) == pytest.approx([fill] * 3)


def test_standardize_columns_converts_to_snake_case_and_rejects_collisions(frame):
    df = frame(**{"PatientId": [1], "No-show": [1], "Age (years)": [1], "?": [1]})
    assert standardize_columns(df).columns == [
        "patient_id",
        "no_show",
        "age_years",
        "unnamed",
    ]
    with pytest.raises(ValueError, match="no_show"):
        standardize_columns(df.withColumn("noShow", F.lit(1)))
