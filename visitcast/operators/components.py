"""Connected components of a graph represented as an edge list."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitcast.functions.formulas import derive_columns
from visitcast.operators.lookup import skew_safe_join
from visitcast.sources.storage import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_EDGES_IN_ONE_TASK = 2_000_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given bigint edges ``(a, b)``, label each connected ``node`` with the smallest node ID in its ``component``.

    Each iteration contracts every partition's edges into stars, then merges each node into its neighbour with
    the lowest hash. This shrinks any graph, even a long chain, by a constant factor, until no edges remain.
    """
    edges_df = edges_df.filter("a <> b")
    mappings = []
    while not mappings or not edges_df.isEmpty():
        hash_exprs = {
            endpoint: f"xxhash64({len(mappings)}, {endpoint})" for endpoint in "ab"
        }
        hashed_df = edges_df.selectExpr(
            "a",
            "b",
            *(f"{expr} AS {endpoint}_draw" for endpoint, expr in hash_exprs.items()),
        )
        stars_df = materialize(
            hashed_df.mapInArrow(_contract_to_stars, "a bigint, b bigint")
        )
        endpoints_df = stars_df.selectExpr("explode(array(a, b)) AS node", "a", "b")
        candidates = (
            f"({expr} AS draw, {endpoint} AS node)"
            for endpoint, expr in hash_exprs.items()
        )
        min_hash_node = F.expr(f"min(least({', '.join(candidates)})).node AS component")
        mappings.append(materialize(endpoints_df.groupBy("node").agg(min_hash_node)))
        edges_df = _normalize_edges(
            relabel(relabel(stars_df, "b", mappings[-1], "a"), "a", mappings[-1], "b")
        )

    components_df = mappings.pop()
    for mapping_df in reversed(mappings):
        components_df = materialize(
            relabel(mapping_df, "component", components_df, "node")
        )
    # A component's root depends on the partitioning, so use its smallest node ID as a deterministic label.
    min_nodes_df = (
        components_df.groupBy("component").agg(F.min("node")).toDF("node", "component")
    )
    return materialize(relabel(components_df, "component", min_nodes_df, "node"))


def relabel(
    df: DataFrame, column: str, components_df: DataFrame, spread_by: str
) -> DataFrame:
    """Replace each node ID in ``column`` with its component ID. Isolated nodes keep their own ID."""
    labels_df = components_df.select(
        F.col("node").alias(column), F.col("component").alias("_component")
    )
    joined_df = skew_safe_join(df, labels_df, [column], spread_by)
    return derive_columns(
        joined_df, {column: f"coalesce(_component, {column})"}
    ).select(*df.columns)


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    return materialize(
        edges_df.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition of any size into stars, buffering at most ``MAX_EDGES_IN_ONE_TASK`` edges at a time."""
    buffer, edge_count = [], 0
    for batch in batches:
        for start in range(0, len(batch), MAX_EDGES_IN_ONE_TASK):
            chunk = batch.slice(start, MAX_EDGES_IN_ONE_TASK)
            if edge_count + len(chunk) > MAX_EDGES_IN_ONE_TASK:
                yield from _solve(buffer)
                buffer, edge_count = [], 0
            buffer.append(chunk)
            edge_count += len(chunk)
    if buffer:
        yield from _solve(buffer)


def _solve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield star edges from each node ``a`` to its lowest-hash reachable node ``b``, preserving connectivity."""
    edges = pa.Table.from_batches(batches)
    ids, hashes = (
        np.concatenate([edges[endpoint + suffix].to_numpy() for endpoint in "ab"])
        for suffix in ("", "_draw")
    )
    nodes, first_indices, endpoints = np.unique(
        ids, return_index=True, return_inverse=True
    )
    order = np.argsort(hashes[first_indices], kind="stable")
    nodes, endpoints, root = (
        nodes[order],
        np.argsort(order)[endpoints].reshape(2, -1),
        np.arange(len(nodes)),
    )
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = nodes != nodes[root]
    yield pa.record_batch({"a": nodes[is_leaf], "b": nodes[root[is_leaf]]})
