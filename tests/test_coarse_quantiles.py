"""Tests for exact quantiles that use coarse buckets to narrow the search."""

import numpy as np
import pyarrow as pa
import pytest

from visitcast.operators.quantiles import exact_quantiles
from visitcast.operators.slices import Slices


def test_searches_only_buckets_containing_a_quantile(spark, as_if_huge, monkeypatch):
    values_by_group = {
        None: np.random.default_rng(0).uniform(-50, 50, 1000),
        1: np.array([0.5, 7.5, 9.0]),
        2: np.full(40, 3.0),
    }
    groups = [group for group, values in values_by_group.items() for _ in values]
    table = pa.table(
        {
            "g": groups,
            "x": np.concatenate(list(values_by_group.values())),
            "id": range(len(groups)),
        }
    )
    row_counts, original_cut = [], Slices.cut
    monkeypatch.setattr(
        Slices,
        "cut",
        lambda df, *args: row_counts.append(df.count()) or original_cut(df, *args),
    )
    result_df = exact_quantiles(
        spark.createDataFrame(table),
        "x",
        {"low": 0.05, "high": 0.95},
        "id",
        ["g"],
        "floor(x)",
    )
    expected = {
        group: pytest.approx(np.quantile(values, [0.05, 0.95]).tolist())
        for group, values in values_by_group.items()
    }
    assert {row.g: [row.low, row.high] for row in result_df.collect()} == expected
    assert sum(row_counts) < 100
