"""Build verified links and clusters from hash buckets without materializing each bucket's candidate pairs.

Exact duplicates are first collapsed into one item. Each item is then assigned to the cell of the smallest item
it shares a bucket with (the leader), so a near-duplicate group lands in one cell however many buckets it spans.
Cells are split into blocks of bounded weight, and two blocks that share any bucket form a tile. A task compares
all pairs in a tile at once and returns a link count and one edge per item. Each item belongs to exactly one
block, so no pair is counted twice.

In a multi-block cell, the items within half the maximum distance of the leader form a clique by the
triangle inequality. Their links are counted without pairwise comparison.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitcast.llm.batches import lengths_to_offsets, run_starts
from visitcast.operators.components import connected_components
from visitcast.operators.lookup import skew_safe_join
from visitcast.session import get_parallelism
from visitcast.sources.storage import materialize

BLOCK_ITEMS = 1_500
BLOCK_SIZE_BYTES = 4 << 20
_ROW_BATCH_SIZE = 32
_MIN_BLOCK_SENTINEL = -(2**63)


class SimilarityMeasure(NamedTuple):
    """A similarity function with its inputs and thresholds.

    Attributes:
        columns: The item columns that hold its content, or that ``fetch`` needs to load it.
        similarities: Computes the exact pairwise similarity matrix between the rows of two tables.
        threshold: The minimum similarity for a link.
        clique_threshold: Two items at least this similar to a third are guaranteed to be linked.
    """

    columns: Sequence[str]
    fetch: Callable[[DataFrame], DataFrame]
    similarities: Callable[[pa.Table, pa.Table], np.ndarray]
    threshold: float
    clique_threshold: float


def deduplicate_by_fingerprint(df: DataFrame) -> DataFrame:
    """Deduplicate ``(id, fingerprint, n_bytes, ...)`` rows into one materialized row per non-null fingerprint.

    Each has a unique ``item`` id, the row count ``copies``, the smallest id ``first_id``, and the remaining
    columns from an arbitrary duplicate. ``n_bytes`` is the size of the content used to verify the item.
    """
    other_aggs = (
        F.first(name).alias(name)
        for name in df.columns
        if name not in ("id", "fingerprint")
    )
    grouped = df.dropna(subset="fingerprint").groupBy("fingerprint")
    items = grouped.agg(
        F.count("*").alias("copies"), F.min("id").alias("first_id"), *other_aggs
    )
    return materialize(items.withColumn("item", F.monotonically_increasing_id()))


def find_links(
    items: DataFrame, bucket_members: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Verify the candidate pairs that share a bucket in the materialized ``(bucket, item)`` rows.

    Each output row holds a partial count of ``links`` for ``item`` and a ``partner`` in the same component.
    """
    cells = _cells(items, bucket_members)
    blocks = _assign_blocks(cells)
    if not (oversized_cells := blocks.filter("parts > 1")).isEmpty():
        blocks = _assign_blocks(
            cells.drop("in_clique").join(
                _find_leader_links(oversized_cells, items, measure), "item", "left"
            )
        )
    tile_rows = _replicate_to_tiles(blocks, bucket_members).join(
        items.select("item", "copies", "n_bytes", *measure.columns), "item"
    )
    return materialize(
        _verify_tiles(tile_rows, measure, measure.threshold).union(
            _clique_links(blocks)
        )
    )


def with_connected_components(
    df: DataFrame, items: DataFrame, links: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``class_id`` (the smallest id in the component) to ``(id, fingerprint, ...)`` rows."""
    components = connected_components(
        links.selectExpr("item AS a", "partner AS b")
    ).withColumnRenamed("node", "item")
    link_counts = (
        links.groupBy("item")
        .agg(F.sum("links").alias("links"))
        .join(components, "item")
    )
    linked_items = materialize(
        items.join(link_counts, "item", "left")
        .selectExpr(
            "fingerprint",
            "first_id",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(component, item) AS component",
        )
        .filter("n_links > 0")
    )
    cluster_ids = linked_items.groupBy("component").agg(
        F.min("first_id").alias("class_id")
    )
    assignments = skew_safe_join(
        linked_items, cluster_ids, ["component"], "fingerprint"
    ).select("fingerprint", "n_links", "class_id")
    return skew_safe_join(
        df, materialize(assignments), ["fingerprint"], "id"
    ).withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "class_id": F.coalesce("class_id", "id"),
        }
    )


def _cells(items: DataFrame, bucket_members: DataFrame) -> DataFrame:
    leaders = bucket_members.groupBy("bucket").agg(F.min("item").alias("leader"))
    cells = (
        skew_safe_join(bucket_members, leaders, ["bucket"], "item", "inner")
        .groupBy("item")
        .agg(F.min("leader").alias("cell"))
    )
    weight_expr = (
        f"greatest({1 / BLOCK_ITEMS}D, n_bytes / {BLOCK_SIZE_BYTES}) AS weight"
    )
    return materialize(
        cells.join(
            items.selectExpr("item", "copies", weight_expr, "false AS in_clique"),
            "item",
        )
    )


def _assign_blocks(cells: DataFrame) -> DataFrame:
    """Assign each item a ``block`` by splitting each cell's clique and non-clique ``group`` into ``parts`` blocks."""
    grouped = cells.fillna({"in_clique": False}).withColumn(
        "group", F.expr("2 * cell + int(in_clique)")
    )
    oversized_groups = (
        grouped.groupBy("group")
        .agg(F.ceil(F.sum("weight")).alias("parts"))
        .filter("parts > 1")
    )
    block_id = F.expr("xxhash64(group, pmod(xxhash64(item), coalesce(parts, 1)))")
    return materialize(
        skew_safe_join(grouped, oversized_groups, ["group"], "item").withColumn(
            "block", block_id
        )
    )


def _find_leader_links(
    blocks: DataFrame, items: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Find clique members by pairing each block with its cell's leader, counting only links to the leader."""
    member_rows = blocks.selectExpr("item", "block", "block AS high", "0L AS copies")
    leader_rows = blocks.selectExpr(
        "cell", f"{_MIN_BLOCK_SENTINEL}L", "block", "1L"
    ).distinct()
    tile_rows = member_rows.union(leader_rows).withColumn(
        "low", F.lit(_MIN_BLOCK_SENTINEL)
    )
    tile_rows = tile_rows.join(
        items.select("item", "n_bytes", *measure.columns), "item"
    )
    return materialize(
        _verify_tiles(tile_rows, measure, measure.clique_threshold).selectExpr(
            "item", "true AS in_clique"
        )
    )


def _clique_links(blocks: DataFrame) -> DataFrame:
    cliques = blocks.filter("in_clique")
    totals = cliques.groupBy("group").agg(
        F.min("item").alias("partner"), F.sum("copies").alias("total")
    )
    return skew_safe_join(cliques, totals, ["group"], "item").selectExpr(
        "item", "partner", "total - copies AS links"
    )


def _replicate_to_tiles(blocks: DataFrame, bucket_members: DataFrame) -> DataFrame:
    """Return one row per item and tile, where a tile is a block pair ``(low, high)`` including the item's ``block``."""
    member_blocks = materialize(
        bucket_members.join(
            blocks.select("item", "group", "in_clique", "block"), "item"
        )
    )
    bucket_blocks = member_blocks.selectExpr(
        "bucket", "group AS other_group", "block AS other"
    ).distinct()
    candidates = skew_safe_join(
        member_blocks,
        bucket_blocks.drop("other").distinct(),
        ["bucket"],
        "item",
        "inner",
    )
    candidates = candidates.filter("group <> other_group OR NOT in_clique")
    candidates = skew_safe_join(
        candidates, bucket_blocks, ["bucket", "other_group"], "item", "inner"
    )
    return candidates.selectExpr(
        "item", "block", "least(block, other) AS low", "greatest(block, other) AS high"
    ).distinct()


def _verify_tiles(
    tile_rows: DataFrame, measure: SimilarityMeasure, threshold: float
) -> DataFrame:
    compute_similarities = measure.similarities

    def verify(rows: pa.Table) -> pa.RecordBatch:
        low, high, block, items = (
            rows[name].to_numpy() for name in ("low", "high", "block", "item")
        )
        left = rows.filter(block == low)
        right = left if (low == high).all() else rows.filter(block == high)
        links = np.zeros((len(rows), len(rows)), bool)
        links[np.ix_(block == low, block == high)] = (
            compute_similarities(left, right) >= threshold
        )
        links = np.triu(links & (low[:, None] == low) & (high[:, None] == high), 1)
        links = links | links.T
        counts = np.einsum("ij,j->i", links, rows["copies"].to_numpy())
        return pa.record_batch(
            {"item": items, "partner": items[_component_roots(links)], "links": counts}
        ).filter(counts > 0)

    tiles = measure.fetch(materialize(tile_rows)).repartition(
        get_parallelism(tile_rows.sparkSession), "low", "high"
    )
    return tiles.sortWithinPartitions("low", "high", "block").mapInArrow(
        lambda batches: map(verify, _batch_by_tile(batches)),
        "item bigint, partner bigint, links bigint",
    )


def _batch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch sorted rows at tile boundaries. Most tiles have only two rows, so small tiles are batched together."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.Table.from_batches([*pending, batch])
        tile_starts = run_starts(rows["low"].to_numpy(), rows["high"].to_numpy())
        byte_offsets = lengths_to_offsets(rows["n_bytes"].to_numpy())[tile_starts]
        boundaries = tile_starts[
            run_starts(tile_starts // _ROW_BATCH_SIZE, byte_offsets // BLOCK_SIZE_BYTES)
        ]
        yield from (
            rows.slice(start, end - start) for start, end in pairwise(boundaries)
        )
        pending = rows.slice(boundaries[-1]).to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _component_roots(links: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's component, by breadth-first search of a symmetric adjacency matrix."""
    roots = np.arange(len(links))
    unvisited = links.any(axis=1)
    while unvisited.any():
        frontier = [root := unvisited.argmax()]
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(links[frontier].any(axis=0) & unvisited)
    return roots
