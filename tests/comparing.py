"""Helpers for comparing job output against reference implementations."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(query))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and small floating-point differences."""
    assert actual.column_names == expected.column_names
    assert [_normalize_type_name(column.type) for column in actual] == [
        _normalize_type_name(column.type) for column in expected
    ]
    assert actual.num_rows == expected.num_rows
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sortable_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in sortable_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist(), strict=True)
            mismatches = [i for i, (left, right) in enumerate(pairs) if left != right]
            assert not mismatches, (
                name,
                *(
                    table.take(mismatches[:2]).to_pylist()
                    for table in (actual, expected)
                ),
            )


def assert_matches_sql(actual_df: DataFrame, data_dir: str, query: str) -> None:
    assert_same_rows(actual_df.toArrow(), run_duckdb_query(data_dir, query))


def pairwise_roc_auc(labels, scores) -> float:
    """Compute ROC AUC as the fraction of correctly ranked (no-show, show) pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    neg_scores = np.sort(scores[labels == 0])
    pos_scores = scores[labels == 1]
    doubled_ranks = np.searchsorted(neg_scores, pos_scores, "left") + np.searchsorted(
        neg_scores, pos_scores, "right"
    )
    return doubled_ranks.sum() / (2 * len(neg_scores) * len(pos_scores))


def _normalize_type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type) or pa.types.is_large_list(data_type):
        return f"list of {_normalize_type_name(data_type.value_type)}"
    return str(data_type).removeprefix("large_")
