"""Find near-duplicate embeddings with a pigeonhole similarity join over low-dimensional subspaces.

Unit vectors with cosine similarity of at least t are within a squared distance of 2 - 2t. If their
coordinates are split into blocks, at least one block must be within its proportional share of that
distance. A random rotation first spreads differences evenly across blocks, so dissimilar pairs
rarely qualify. Each block is range-joined on a grid, and candidate pairs are verified against the
original vectors. There are no false negatives.

Each pair is assigned to the first block in which it is a candidate, and to exactly one task in that
block. Tasks can therefore count links and emit local connected components without shuffling pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platterwatch.llm.components import connected_components
from platterwatch.llm.frames import materialize, materialize_with_cleanup
from platterwatch.operators.joins import look_up

# Rotated coordinates are quantized to multiples of 1 / _SCALE. Squared distances are then exact
# regardless of summation order, so all tasks assign a given pair to the same block.
_SCALE = 2**20

_LEAF_ROWS = 128
_ROW_BATCH_SIZE = 1024

_CELL_COLUMNS = ["dimension", "block", "cell"]


@dataclass(frozen=True)
class SubspaceConfig:
    """Similarity join settings. Vectors are linked if their cosine is at least ``min_cosine``.

    The other settings affect only performance. ``block_dims`` is the number of coordinates per
    block and must be a power of two. ``tile_rows`` is the target number of vectors per grid cell;
    a task holds about twice that many, regardless of cell skew.
    """

    min_cosine: float = 0.95
    block_dims: int = 8
    tile_rows: int = 16_384
    seed: int = 0

    def __post_init__(self):
        if self.block_dims.bit_count() != 1 or not -1 <= self.min_cosine <= 1:
            raise ValueError(
                "block_dims must be a power of two, and min_cosine a cosine"
            )

    def rotated(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize, apply two randomized Hadamard transforms, and index by (row, block, dim)."""
        width = max(self.block_dims, 1 << (vectors.shape[1] - 1).bit_length())
        points = vectors / np.sqrt(np.square(vectors).cumsum(axis=1)[:, -1:])
        points = np.pad(points, ((0, 0), (0, width - vectors.shape[1])))
        for signs in np.random.default_rng(self.seed).choice([-1, 1], (2, width)):
            points = points * signs / math.sqrt(width)
            for _ in range(width.bit_length() - 1):
                even, odd = points[:, ::2], points[:, 1::2]
                points = np.hstack([even + odd, even - odd])
        return np.rint(points * _SCALE).reshape(len(points), -1, self.block_dims)

    def budget(self, num_blocks: int) -> float:
        """Return the per-block squared distance threshold, with a margin for rounding error."""
        radius = _SCALE * math.sqrt((2 - 2 * self.min_cosine) / num_blocks)
        return (radius + math.sqrt(self.block_dims) + 1) ** 2

    def grid(self, num_vectors: int) -> list[int]:
        """Return the number of bins along each leading axis of a block for ``num_vectors``."""
        num_cells = math.ceil(num_vectors / self.tile_rows)
        bin_counts = []
        bins_per_axis = max(4, math.ceil(num_cells ** (1 / self.block_dims)))
        while num_cells > 1 and len(bin_counts) < self.block_dims:
            bin_counts.append(min(num_cells, bins_per_axis))
            num_cells = math.ceil(num_cells / bins_per_axis)
        return bin_counts

    def cells_in_reach(
        self, points: np.ndarray, grid: list[int]
    ) -> tuple[np.ndarray, ...]:
        """Return (row, block, cell, is_home) arrays for the cells each point is replicated to.

        For a pair in different cells, only the point in the lower-numbered cell is replicated.
        """
        num_rows, num_blocks, dims = points.shape
        flat_points = points.reshape(-1, dims)
        normal = NormalDist(0, _SCALE / math.sqrt(num_blocks * dims))
        point_idx = np.arange(num_rows * num_blocks)
        sq_dist = np.zeros(num_rows * num_blocks)
        cell = home_cell = np.zeros_like(point_idx)
        for values, num_bins in zip(flat_points.T, grid):
            bin_edges = [
                normal.inv_cdf(bin_idx / num_bins) for bin_idx in range(1, num_bins)
            ]
            nearest = np.clip(
                values[:, None], [-np.inf, *bin_edges], [*bin_edges, np.inf]
            )
            bin_sq_dist = (
                sq_dist[:, None] + np.square(values[:, None] - nearest)[point_idx]
            )
            parent, bin_idx = np.nonzero(bin_sq_dist <= self.budget(num_blocks))
            point_idx = point_idx[parent]
            sq_dist = bin_sq_dist[parent, bin_idx]
            cell = cell[parent] * num_bins + bin_idx
            home_cell = home_cell * num_bins + np.searchsorted(bin_edges, values)
        mask = cell >= home_cell[point_idx]
        point_idx, cell = point_idx[mask], cell[mask]
        return *np.divmod(point_idx, num_blocks), cell, cell == home_cell[point_idx]

    def place(
        self, grid: list[int], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replicate each row to every ``block`` and ``cell`` in range, adding ``is_home``."""
        for batch in batches:
            for dimension in batch["dimension"].unique():
                same_dimension = batch.filter(pc.equal(batch["dimension"], dimension))
                for offset in range(0, same_dimension.num_rows, _ROW_BATCH_SIZE):
                    chunk = same_dimension.slice(offset, _ROW_BATCH_SIZE)
                    row_idx, *new_columns = self.cells_in_reach(
                        self.rotated(_to_scaled_matrix(chunk["vector"])), grid
                    )
                    names = [*chunk.schema.names, "block", "cell", "is_home"]
                    for indices in np.array_split(
                        np.arange(len(row_idx)), len(row_idx) // 16_384 + 1
                    ):
                        columns = chunk.take(row_idx[indices]).columns + [
                            column[indices] for column in new_columns
                        ]
                        yield pa.record_batch(columns, names)

    def join_tile(self, tile: pa.Table) -> pa.Table:
        """Return each linked ``node`` with its local ``links`` count and component ``anchor``.

        Host rows (the build side) are joined with guest rows (the probe side). In a cell's
        diagonal tiles, the host rows are also self-joined.
        """
        vectors = _to_scaled_matrix(tile["vector"])
        copies = tile["copies"].to_numpy()
        points = self.rotated(vectors)
        norms = np.linalg.norm(vectors, axis=1)
        block = tile["block"][0].as_py()
        max_sq_dist = self.budget(points.shape[1])
        is_host = tile["is_host"].to_numpy()
        is_diagonal = tile["host_tile"][0] == tile["guest_tile"][0]
        join_sides = np.flatnonzero(is_host), np.flatnonzero(~is_host | is_diagonal)

        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        block_points = np.ascontiguousarray(points[:, block])
        for a, b in _iter_neighbourhoods(block_points, *join_sides, max_sq_dist):
            a, b, pair_mask = _drop_unpaired_points(
                a, b, _within_distance(block_points[a], block_points[b], max_sq_dist)
            )
            a, b, pair_mask = _drop_unpaired_points(
                a, b, pair_mask & (~is_host[b] | (a[:, None] < b))
            )
            cosines = vectors[a] @ vectors[b].T / np.outer(norms[a], norms[b])
            a, b, pair_mask = _drop_unpaired_points(
                a, b, pair_mask & (cosines >= self.min_cosine)
            )
            for prev_block in range(block):
                if not pair_mask.size:
                    break
                already_matched = _within_distance(
                    points[a, prev_block], points[b, prev_block], max_sq_dist
                )
                a, b, pair_mask = _drop_unpaired_points(
                    a, b, pair_mask & ~already_matched
                )
            link_counts[a] += pair_mask @ copies[b]
            link_counts[b] += copies[a] @ pair_mask
            edges = np.nonzero(pair_mask & (roots[a, None] != roots[b]))
            roots = _union_components(roots, a[edges[0]], b[edges[1]])

        linked_idx = np.flatnonzero(link_counts)
        nodes = tile["node"].to_numpy()
        result = {
            "node": nodes[linked_idx],
            "links": link_counts[linked_idx],
            "anchor": nodes[roots[linked_idx]],
        }
        return pa.table(result)


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, scaled by powers of two so squaring cannot overflow."""
    matrix = pc.list_flatten(vectors).to_numpy().astype(float).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _within_distance(a: np.ndarray, b: np.ndarray, max_sq_dist: float) -> np.ndarray:
    """Return a pairwise mask of the points in ``a`` and ``b`` within ``max_sq_dist``."""
    augmented_a = np.column_stack([-2 * a, np.ones(len(a))])
    augmented_b = np.column_stack([b, np.square(b).sum(axis=1)])
    return augmented_a @ augmented_b.T <= max_sq_dist - np.square(a).sum(
        axis=1, keepdims=True
    )


def _drop_unpaired_points(
    a: np.ndarray, b: np.ndarray, pair_mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Remove points with no match from both join sides and from the pair mask."""
    row_mask = pair_mask.any(axis=1)
    column_mask = pair_mask.any(axis=0)
    return a[row_mask], b[column_mask], pair_mask[:, column_mask][row_mask]


def _iter_neighbourhoods(
    points: np.ndarray, build_idx: np.ndarray, probe_idx: np.ndarray, max_sq_dist: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split the build side into k-d tree leaves and yield each with the probe points in range."""
    if not (len(build_idx) and len(probe_idx)):
        return
    build_points = points[build_idx]
    probe_points = points[probe_idx]
    low = build_points.min(axis=0)
    high = build_points.max(axis=0)
    deltas = probe_points - probe_points.clip(low, high)
    probe_idx = probe_idx[np.einsum("ij,ij->i", deltas, deltas) <= max_sq_dist]
    if len(build_idx) <= _LEAF_ROWS:
        yield build_idx, probe_idx
    else:
        for half in np.array_split(
            build_idx[build_points[:, build_points.var(axis=0).argmax()].argsort()], 2
        ):
            yield from _iter_neighbourhoods(points, half, probe_idx, max_sq_dist)


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union each ``a[i]`` with ``b[i]`` and return the smallest index in each point's component."""
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((compressed := roots[roots]) != roots).any():
            roots = compressed
    return roots


def find_embedding_groups(
    embeddings: DataFrame, config: SubspaceConfig = SubspaceConfig()
) -> DataFrame:
    """Group rows of ``vec_id`` and ``embedding`` into connected components of near-duplicates.

    For each row, returns ``n_links`` (the number of other rows directly linked to it),
    ``component_id`` (the smallest id in its component) and ``kept`` (whether that id is its own).
    Identical vectors are always linked and are deduplicated before comparison.

    The cosine threshold is inclusive. Vectors that are null, empty or zero, or that contain a null
    or non-finite element, are never linked, nor are vectors of different lengths. Duplicate rows
    are each counted and get the same result. ``component_id`` is null only if every id in the
    component is null. Empty input produces empty output, and other columns are ignored.
    """
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = is_finite & F.exists(vector, lambda x: x != 0)
    # Hash with two seeds to get a 128-bit digest.
    digest_columns = {
        f"digest_{seed}": F.xxhash64(F.lit(seed), "vector") for seed in (0, 1)
    }
    df = embeddings.select("vec_id", F.when(is_valid, vector).alias("vector"))
    df = df.withColumns(digest_columns)
    distinct_vectors = (
        df.filter("vector IS NOT NULL")
        .groupBy(*digest_columns)
        .agg(
            F.any_value("vector").alias("vector"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("least_id"),
        )
    )
    linked_vectors = materialize_with_cleanup(
        df.sparkSession,
        lambda: _link_vectors(distinct_vectors, config),
        "vector-groups",
    )
    component_id = F.coalesce("component_id", "vec_id")
    return look_up(df.drop("vector"), linked_vectors, list(digest_columns)).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _link_vectors(distinct_vectors: DataFrame, config: SubspaceConfig) -> DataFrame:
    """Return the digest, ``n_links`` and ``component_id`` of each distinct vector with a link."""
    nodes = materialize(
        distinct_vectors.withColumn("node", F.monotonically_increasing_id()), "vectors"
    )
    tile_links = (
        _assign_tiles(nodes, config)
        .groupBy(*_CELL_COLUMNS, "host_tile", "guest_tile")
        .applyInArrow(
            lambda tile: config.join_tile(tile), "node long, links long, anchor long"
        )
    )
    tile_links = materialize(tile_links, "links")
    members = (
        nodes.drop("vector")
        .join(
            tile_links.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .withColumn("n_links", F.zeroifnull("links") + F.col("copies") - 1)
        .filter("n_links > 0")
        .join(connected_components(tile_links.select("node", "anchor")), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    members = materialize(members, "members")
    component_ids = materialize(
        members.groupBy("component").agg(F.min("least_id").alias("component_id")), "ids"
    )
    members_with_ids = members.join(component_ids, "component")
    return members_with_ids.select("digest_0", "digest_1", "n_links", "component_id")


def _assign_tiles(nodes: DataFrame, config: SubspaceConfig) -> DataFrame:
    """Replicate each vector to every task that needs it, flagging the build side with ``is_host``.

    Within a cell, home vectors are hash-partitioned into host tiles and vectors from other cells
    into guest tiles. A home vector is on the build side for every guest tile, and on the probe
    side for the host tiles numbered below its own.
    """
    vectors = nodes.select(
        "node", "copies", "vector", F.size("vector").alias("dimension")
    )
    schema = f"{vectors.schema.toDDL()}, block long, cell long, is_home boolean"
    cell_assignments = vectors.mapInArrow(
        partial(config.place, config.grid(nodes.count())), schema
    )

    def count_tiles(condition: Column) -> Column:
        return F.ceil(F.count_if(condition) / config.tile_rows)

    is_home = F.col("is_home")
    tile_counts = cell_assignments.groupBy(_CELL_COLUMNS).agg(
        count_tiles(is_home).alias("host_tiles"),
        F.greatest(count_tiles(is_home), count_tiles(~is_home)).alias("guest_tiles"),
    )
    tile_counts = materialize(tile_counts.filter("host_tiles > 0"), "cells")

    def build_tasks_sql(
        count: str, host_tile: str, guest_tile: str, is_host: bool
    ) -> str:
        task = f"struct({host_tile} AS host_tile, {guest_tile} AS guest_tile, {is_host} AS is_host)"
        return f"transform(slice(sequence(0L, guest_tiles), 1, int({count})), other -> {task})"

    host_tasks = build_tasks_sql("IF(is_home, guest_tiles, 0)", "tile", "other", True)
    guest_tasks = build_tasks_sql(
        "IF(is_home, tile, host_tiles)", "other", "tile", False
    )
    return (
        look_up(cell_assignments, tile_counts, _CELL_COLUMNS, "inner")
        .withColumn(
            "tile", F.expr("pmod(xxhash64(node), IF(is_home, host_tiles, guest_tiles))")
        )
        .selectExpr(
            "node",
            "copies",
            "vector",
            *_CELL_COLUMNS,
            f"inline(concat({host_tasks}, {guest_tasks}))",
        )
    )
