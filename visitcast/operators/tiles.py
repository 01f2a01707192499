"""Spatial partitioning into tiles of nearby points, and the distance computations run on each tile.

This is the executor-side part of :mod:`visitcast.operators.density`.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POINTS_PER_LANDMARK = 32
_LANDMARKS_PER_BOX = 512
_MAX_BLOCK = 4096
_CACHE_BLOCK_ROWS = 128
_SPLIT_SAMPLE_SIZE = 512
_ROUNDING_TOLERANCE = 1e-10


@dataclass(frozen=True)
class SearchConfig:
    """Neighbour search settings.

    Attributes:
        block_points: Approximate number of points per block. Points within a block are compared pairwise.
        guests: Number of nearby landmarks added to each block.
        reach: Blocks further from a point than this fraction of the radius are not probed.
        max_visits: If set, the maximum number of nearest tiles, and of blocks per tile, that a point probes.
    """

    block_points: int = 2048
    guests: int = 256
    reach: float = 1.0
    max_visits: int | None = None


@dataclass
class KDNode:
    """A k-d tree node. A leaf distributes its points over ``tiles``, using several if it has many points.

    ``low`` and ``high`` (the bounding box) and ``top`` (the size and ID of the largest group) are
    populated once all points are assigned. They remain ``None`` for an empty node.
    """

    axis: int = -1
    cut: float = 0.0
    children: tuple[int, ...] = ()
    tiles: range = range(0)
    low: np.ndarray | None = None
    high: np.ndarray | None = None
    top: tuple[int, int] | None = None


def to_point_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert a non-empty ``point`` column, holding arrays or :func:`pack_points` output, to a matrix."""
    points = pa.chunked_array(batch["point"]).combine_chunks()
    if points.type in (pa.binary(), pa.large_binary()):
        return np.frombuffer(b"".join(points.to_numpy(zero_copy_only=False))).reshape(
            len(points), -1
        )
    return points.flatten().to_numpy().reshape(len(points), -1)


def pack_points(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Encode each ``point`` as binary doubles, so Spark copies it as one value rather than element by element."""
    points = np.ascontiguousarray(to_point_matrix(batch), float)
    packed = pa.Array.from_buffers(
        pa.binary(points[0].nbytes), len(points), [None, pa.py_buffer(points)]
    )
    return batch.set_column(
        batch.schema.get_field_index("point"), "point", packed.cast(pa.binary())
    )


def build_kd_tree(
    sample: np.ndarray,
    radius: float,
    leaf_samples: float,
    block_samples: float,
    tile_samples: float,
) -> list[KDNode]:
    """Build a k-d tree from a sample, with up to ``leaf_samples`` points per leaf and a tile per ``tile_samples``.

    A larger leaf of identical points, which no task could split further, gets a tile per ``block_samples``.
    The root is returned first, and every parent precedes its children.
    """
    nodes, tile_count = [KDNode()], 0
    stack = [(nodes[0], sample)]
    while stack:
        node, points = stack.pop()
        if len(points) <= leaf_samples or (points == points[0]).all():
            samples_per_tile = (
                tile_samples if len(points) <= leaf_samples else block_samples
            )
            node.tiles = range(
                tile_count, tile_count + max(1, round(len(points) / samples_per_tile))
            )
            tile_count = node.tiles.stop
            continue
        node.axis, node.cut = _find_best_split(points, radius)
        node.children = (len(nodes), len(nodes) + 1)
        is_left = points[:, node.axis] <= node.cut
        nodes += [KDNode(), KDNode()]
        stack += zip(nodes[-2:], (points[is_left], points[~is_left]), strict=True)
    return nodes


def assign_tiles(
    flat_tree: dict[str, np.ndarray], batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Replace each row's random salt ``draw`` with its ``leaf`` and ``tile``. Traversal is vectorized per level."""
    points = to_point_matrix(batch)
    salts = batch["draw"].to_numpy()
    leaves = np.zeros(len(points), np.int64)
    indices = np.arange(len(points))
    while len(indices := indices[flat_tree["axis"][leaves[indices]] >= 0]):
        node_ids = leaves[indices]
        is_left = (
            points[indices, flat_tree["axis"][node_ids]] <= flat_tree["cut"][node_ids]
        )
        leaves[indices] = flat_tree["children"][node_ids, 1 - is_left]
    tiles = flat_tree["first_tile"][leaves] + salts % flat_tree["tile_count"][leaves]
    return pa.record_batch(
        {"id": batch["id"], "point": batch["point"], "leaf": leaves, "tile": tiles}
    )


def flatten_tree(nodes: list[KDNode]) -> dict[str, np.ndarray]:
    """Convert the tree to one array per node property, for :func:`assign_tiles`."""
    return {
        "axis": np.array([node.axis for node in nodes]),
        "cut": np.array([node.cut for node in nodes]),
        "children": np.array([node.children or (0, 0) for node in nodes]),
        "first_tile": np.array([node.tiles.start for node in nodes]),
        "tile_count": np.array([len(node.tiles) for node in nodes]),
    }


def build_landmark_index(ids: np.ndarray, points: np.ndarray, radius: float) -> dict:
    """Index landmarks as compact ``blocks`` with bounding boxes, so that tiles can avoid a full scan."""
    blocks = _split_into_blocks(points, radius, _LANDMARKS_PER_BOX)
    low, high = (
        np.array([agg_func(points[block], axis=0) for block in blocks])
        for agg_func in (np.min, np.max)
    )
    sizes = np.array([len(block) for block in blocks])
    return {
        "ids": ids,
        "points": points,
        "blocks": blocks,
        "sizes": sizes,
        "low": low,
        "high": high,
    }


def find_nearest_landmarks(
    landmark_index: dict, centre: np.ndarray, count: int
) -> np.ndarray:
    """Return the exact nearest landmarks' indices in :func:`build_landmark_index` output, pruning by bounding box."""
    points = landmark_index["points"]
    blocks = landmark_index["blocks"]
    sq_distances = (
        (centre - np.clip(centre, landmark_index["low"], landmark_index["high"])) ** 2
    ).sum(axis=1)
    order = np.argsort(sq_distances)
    nearest_boxes = order[
        : 1 + np.searchsorted(landmark_index["sizes"][order].cumsum(), count)
    ]
    initial_candidates = points[np.concatenate([blocks[box] for box in nearest_boxes])]
    max_sq_distance = np.sort(((initial_candidates - centre) ** 2).sum(axis=1))[:count][
        -1
    ]
    indices = np.sort(
        np.concatenate(
            [
                blocks[box]
                for box in np.flatnonzero(
                    sq_distances <= max_sq_distance + _ROUNDING_TOLERANCE
                )
            ]
        )
    )
    return indices[_nearest(points[indices], centre, count)]


def cluster_tile(
    tile: pa.Table,
    landmark_index: dict,
    radius: float,
    min_points: int,
    config: SearchConfig,
) -> pa.Table:
    """Find core points using only their own block, and label each connected component with a ``group``.

    A point's ``role`` is 'proven' if it is core within its block, otherwise 'unproven'. Each block also includes
    its nearest landmarks; those that are core emit a 'tie' row, which links groups across blocks. A multi-block
    tile also uses some of its own points as landmarks. Two 'corner' rows give each block's bounding box.
    """
    tile_point_ids = tile["id"].to_numpy()
    tile_points = to_point_matrix(tile)
    blocks = _split_into_blocks(tile_points, radius, 2 * config.block_points)
    landmark_indices = find_nearest_landmarks(
        landmark_index, tile_points.mean(axis=0), config.guests * len(blocks)
    )
    landmark_ids = landmark_index["ids"][landmark_indices]
    landmark_points = landmark_index["points"][landmark_indices]
    if len(blocks) > 1:
        local_landmarks = np.flatnonzero(~np.isin(tile_point_ids, landmark_ids))[
            ::POINTS_PER_LANDMARK
        ]
        landmark_ids = np.concatenate([landmark_ids, tile_point_ids[local_landmarks]])
        landmark_points = np.vstack([landmark_points, tile_points[local_landmarks]])
    results = []
    for indices in blocks:
        block = tile.take(indices)
        block_point_ids = tile_point_ids[indices]
        block_points = tile_points[indices]
        nearest_landmarks = _nearest(
            landmark_points, block_points.mean(axis=0), config.guests
        )
        external_landmarks = nearest_landmarks[
            ~np.isin(landmark_ids[nearest_landmarks], block_point_ids)
        ]
        ids = np.concatenate([block_point_ids, landmark_ids[external_landmarks]])
        points = np.vstack([block_points, landmark_points[external_landmarks]])
        adjacency = _within(points, points, radius)
        is_core = np.count_nonzero(adjacency, axis=1) >= min_points
        labels = _label_core_components(adjacency, is_core, ids)
        block_slice = slice(len(block))
        is_core_landmark = is_core & np.isin(ids, landmark_ids)
        corners = {
            "corner": [block_points.min(axis=0), block_points.max(axis=0)],
            "leaf": block["leaf"].take([0, 0]),
        }
        labelled_block = block.append_column("group", [labels[block_slice]])
        tables_by_role = {
            "proven": labelled_block.filter(is_core[block_slice]),
            "unproven": labelled_block.filter(~is_core[block_slice]),
            "tie": pa.table(
                {"id": ids[is_core_landmark], "group": labels[is_core_landmark]}
            ),
            "corner": pa.table(corners),
        }
        results += [
            table.append_column("role", pa.repeat(role, len(table)))
            for role, table in tables_by_role.items()
        ]
    return pa.concat_tables(results, promote_options="default")


def route_probes(
    nodes: list[KDNode],
    batch: pa.RecordBatch,
    radius: float,
    config: SearchConfig,
    tiles_per_region: int,
) -> Iterator[pa.RecordBatch]:
    """Replicate each probe to its candidate regions. A region is ``tiles_per_region`` consecutive tiles."""
    probes_by_region: dict[int, list[np.ndarray]] = {}
    for leaf, indices in _find_candidate_leaves(
        nodes, batch, to_point_matrix(batch), radius, config
    ):
        for region in {
            tile // tiles_per_region for tile in leaf.tiles[: config.max_visits]
        }:
            probes_by_region.setdefault(region, []).append(indices)
    for region, index_arrays in probes_by_region.items():
        indices = np.unique(np.concatenate(index_arrays))
        yield batch.take(indices).append_column(
            "region", pa.array(np.full(len(indices), region))
        )


def count_probe_neighbours(
    batches: Iterator[pa.RecordBatch], radius: float, config: SearchConfig
) -> Iterator[pa.RecordBatch]:
    """Count each probe's neighbours per group. Input must be sorted by region and tile, with probes last.

    Only one region's points are held in memory at a time; its probes are streamed.
    """
    for _, region_runs in groupby(_iter_tile_runs(batches), key=lambda run: run[0]):
        indexed_tiles = []
        for tile, tile_runs in groupby(region_runs, key=lambda run: run[1]):
            if tile >= 0:
                indexed_tiles.append(
                    _TileIndex(
                        pa.Table.from_batches([batch for _, _, batch in tile_runs]),
                        radius,
                        config,
                    )
                )
                continue
            for _, _, probes in tile_runs:
                points = to_point_matrix(probes)
                for indexed_tile in indexed_tiles:
                    yield from indexed_tile.contacts(probes, points)


def propagate_node_stats(nodes: list[KDNode]) -> None:
    """Populate each internal node's bounding box and largest group bottom-up from the leaves."""
    for node in reversed(nodes):
        nonempty_children = [
            nodes[child] for child in node.children if nodes[child].top
        ]
        if nonempty_children:
            node.top = max(child.top for child in nonempty_children)
            node.low = np.min([child.low for child in nonempty_children], axis=0)
            node.high = np.max([child.high for child in nonempty_children], axis=0)


class _TileIndex:
    """Spatial index for one tile: compact blocks of points, with a bounding-box tree to find those near a probe."""

    def __init__(self, table: pa.Table, radius: float, config: SearchConfig) -> None:
        groups = table["group"].to_numpy()
        sizes = table["size"].to_numpy()
        self.points = to_point_matrix(table)
        self.radius = radius
        self.search = config
        self.groups, self.group_places = np.unique(groups, return_inverse=True)
        self.blocks = _split_into_blocks(self.points, radius, 2 * config.block_points)
        self.cells = [KDNode(tiles=range(len(self.blocks)))]
        for node in self.cells:
            if mid := len(node.tiles) // 2:
                node.children = (len(self.cells), len(self.cells) + 1)
                self.cells += [
                    KDNode(tiles=node.tiles[:mid]),
                    KDNode(tiles=node.tiles[mid:]),
                ]
            else:
                block = self.blocks[node.tiles.start]
                max_size_indices = block[sizes[block] == sizes[block].max()]
                node.top = sizes[max_size_indices[0]], groups[max_size_indices].max()
                node.low, node.high = self.points[block].min(axis=0), self.points[
                    block
                ].max(axis=0)
        propagate_node_stats(self.cells)

    def contacts(
        self, probes: pa.RecordBatch, points: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield neighbour counts per probe and group for each candidate block. ``points`` holds the probe coordinates."""
        for leaf, indices in _find_candidate_leaves(
            self.cells, probes, points, self.radius, self.search
        ):
            block = self.blocks[leaf.tiles.start]
            for start in range(0, len(indices), _MAX_BLOCK):
                chunk = indices[start : start + _MAX_BLOCK]
                chunk_matches, block_matches = np.nonzero(
                    _within(points[chunk], self.points[block], self.radius)
                )
                pair_keys = (
                    chunk[chunk_matches] * len(self.groups)
                    + self.group_places[block[block_matches]]
                )
                pair_keys, counts = np.unique(pair_keys, return_counts=True)
                probe_indices, group_indices = np.divmod(pair_keys, len(self.groups))
                probe_cols = {
                    name: probes[name].take(probe_indices)
                    for name in ("id", "group", "size")
                }
                yield pa.record_batch(
                    {
                        **probe_cols,
                        "met_group": self.groups[group_indices],
                        "neighbours": counts,
                    }
                )


def _find_candidate_leaves(
    nodes: list[KDNode],
    probes: pa.RecordBatch,
    points: np.ndarray,
    radius: float,
    config: SearchConfig,
) -> list[tuple[KDNode, np.ndarray]]:
    """Pair each leaf with the indices of the probes that are in search range and outranked by its largest group."""
    sizes = probes["size"].to_numpy()
    groups = probes["group"].to_numpy()
    leaves, probes_by_leaf, sq_distances_by_leaf = [], [], []
    stack = [(nodes[0], np.arange(len(points)))]
    while stack:
        node, indices = stack.pop()
        if node.top is None:
            continue
        indices = indices[_is_outranked(sizes[indices], groups[indices], node.top)]
        deltas = points[indices] - np.clip(points[indices], node.low, node.high)
        sq_distances = np.einsum("ij,ij->i", deltas, deltas)
        if (
            in_range := sq_distances
            <= (radius * config.reach) ** 2 + _ROUNDING_TOLERANCE
        ).any():
            stack += [(nodes[child], indices[in_range]) for child in node.children]
            if not node.children:
                leaves.append(node)
                probes_by_leaf.append(indices[in_range])
                sq_distances_by_leaf.append(sq_distances[in_range])
    if config.max_visits and len(leaves) > config.max_visits:
        probes_by_leaf = _keep_nearest_candidates(
            probes_by_leaf, sq_distances_by_leaf, config.max_visits
        )
    return [
        (leaf, indices)
        for leaf, indices in zip(leaves, probes_by_leaf, strict=True)
        if len(indices)
    ]


def _keep_nearest_candidates(
    probes_by_leaf: list[np.ndarray], sq_distances_by_leaf: list[np.ndarray], count: int
) -> list[np.ndarray]:
    """Filter the per-leaf probe indices so that each probe remains only in its ``count`` nearest leaves."""
    indices = np.concatenate(probes_by_leaf)
    order = np.lexsort([np.concatenate(sq_distances_by_leaf), indices])
    keep_mask = np.empty(len(indices), bool)
    keep_mask[order] = (
        np.arange(len(indices)) - np.searchsorted(indices[order], indices[order])
        < count
    )
    end_offsets = np.cumsum([len(leaf_probes) for leaf_probes in probes_by_leaf])
    return [
        leaf_probes[mask]
        for leaf_probes, mask in zip(
            probes_by_leaf, np.split(keep_mask, end_offsets[:-1]), strict=True
        )
    ]


def _split_into_blocks(
    points: np.ndarray, radius: float, most: int
) -> list[np.ndarray]:
    """Split points beyond the sampled tree's resolution into blocks of up to ``most`` row indices, in tree order."""
    blocks, stack = [], [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        sample = points[indices[:: 1 + len(indices) // _SPLIT_SAMPLE_SIZE]]
        if len(indices) <= most or (sample == sample[0]).all():
            blocks += np.array_split(indices, -(-len(indices) // most))
        else:
            axis, split_value = _find_best_split(sample, radius)
            stack += [
                indices[points[indices, axis] > split_value],
                indices[points[indices, axis] <= split_value],
            ]
    return blocks


def _iter_tile_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """Yield runs of consecutive rows with the same region and tile. Probes have a null tile, reported as -1."""
    for batch in batches:
        regions = batch["region"].to_numpy()
        tiles = batch["tile"].fill_null(-1).to_numpy()
        run_starts = 1 + np.flatnonzero((np.diff(regions) != 0) | (np.diff(tiles) != 0))
        for start, stop in pairwise([0, *run_starts, len(batch)]):
            yield regions[start], tiles[start], batch.slice(start, stop - start)


def _find_best_split(points: np.ndarray, radius: float) -> tuple[int, float]:
    """Return the most balanced split at a gap wider than ``radius``, else the one maximizing between-group variance."""
    sorted_coords = np.sort(points, axis=0)
    gaps = np.diff(sorted_coords, axis=0)
    left_counts = np.arange(1, len(points))[:, None]
    balance = left_counts * (len(points) - left_counts)
    if (gaps > radius).any():
        scores = np.where(gaps > radius, balance, -1)
    else:
        centred_cumsum = np.cumsum(sorted_coords - sorted_coords.mean(axis=0), axis=0)[
            :-1
        ]
        scores = np.where(gaps > 0, centred_cumsum**2 / balance, -1)
    position, axis = np.unravel_index(scores.argmax(), scores.shape)
    return int(axis), float(sorted_coords[position, axis])


def _within(first: np.ndarray, second: np.ndarray, radius: float) -> np.ndarray:
    """Return a boolean matrix marking pairs from ``first`` (rows) and ``second`` (columns) within ``radius``."""
    centre = np.median(second, axis=0)
    first, second = first - centre, second - centre
    thresholds = ((first**2).sum(axis=1)[:, None] - radius**2 - _ROUNDING_TOLERANCE) / 2
    first = np.column_stack([first, np.ones(len(first))])
    second = np.vstack([second.T, (second**2).sum(axis=1) / -2])
    adjacency = np.empty((len(first), second.shape[1]), bool)
    for start in range(0, len(first), _CACHE_BLOCK_ROWS):
        chunk = slice(start, start + _CACHE_BLOCK_ROWS)
        np.greater_equal(first[chunk] @ second, thresholds[chunk], out=adjacency[chunk])
    return adjacency


def _nearest(points: np.ndarray, centre: np.ndarray, count: int) -> np.ndarray:
    shifted_sq_distances = np.einsum("ij,ij->i", points, points) - 2 * (points @ centre)
    return np.argpartition(shifted_sq_distances, min(count, len(points) - 1))[:count]


def _is_outranked(
    sizes: np.ndarray, groups: np.ndarray, top_group: tuple[int, int]
) -> np.ndarray:
    """Flag points that are unproven or rank below ``top_group`` by (size, ID); only the lower group probes for a link."""
    return (
        (sizes == 0)
        | (sizes < top_group[0])
        | ((sizes == top_group[0]) & (groups < top_group[1]))
    )


def _label_core_components(
    adjacency: np.ndarray, is_core: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    """Label each connected component of core points with its lowest ID. Non-core points keep their own ID."""
    labels, unvisited = ids.copy(), is_core.copy()
    while unvisited.any():
        frontier = np.flatnonzero(unvisited)[:1]
        visited = []
        while len(frontier):
            unvisited[frontier] = False
            visited.append(frontier)
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
        component = np.concatenate(visited)
        labels[component] = ids[component].min()
    return labels
