"""Helpers for building small test corpora. All words, pages and vectors are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}
EMBEDDING_COLUMNS = {
    "vec_id": pa.int64(),
    "embedding": pa.list_(pa.float64()),
    "label": pa.int32(),
}
PAGE_COLUMNS = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at en es wh".split(),
    "bb": "eau ou é è que ment tre oi ai eux ç elle".split(),
    "cc": "sch ung ei ü ich ver ge keit ß au zw pf".split(),
}
# Column names that operators use themselves and that could collide with input columns.
CONFLICTING_COLUMN_NAMES = """
    key document lines line position score lang_pred held_out n_lines n_dropped kept_text keep_bitmap kept size
    item id fingerprint class_id n_links bucket block slot start length offset sequence_id rank query_id tile
    stream epoch payload sha1 record_id positions row verdict copy identity vector group count _salt _word _slice
""".split()


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def table(columns: dict, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from tuples, filling omitted trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=False)) for row in rows], pa.schema(columns)
    )


def create_test_df(spark: SparkSession, columns: dict, rows: list[tuple]) -> DataFrame:
    """Create a three-partition DataFrame with an extra column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    extra_cols = (
        F.lit(f"extra {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES
    )
    return (
        spark.createDataFrame(table(columns, rows))
        .repartition(3)
        .select("*", *extra_cols)
    )


def write(data_dir: Path, name: str, columns: dict, rows: list[tuple]) -> str:
    pq.write_table(table(columns, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def brute_force_components(ids: list, is_linked) -> list[tuple]:
    """Compare all pairs and return ``(id, link count, minimum id in the connected component)`` for each row."""
    neighbors = [
        [j for j in range(len(ids)) if j != i and is_linked(i, j)]
        for i in range(len(ids))
    ]
    result = []
    for i, row_id in enumerate(ids):
        visited, stack = {i}, [i]
        while stack:
            unvisited = set(neighbors[stack.pop()]) - visited
            visited |= unvisited
            stack += unvisited
        result.append(
            (
                row_id,
                len(neighbors[i]),
                min((ids[j] for j in visited if ids[j] is not None), default=None),
            )
        )
    return sort_rows(result)
