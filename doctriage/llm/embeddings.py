"""Cluster near-duplicate embeddings with an exact similarity join over subspaces.

Unit vectors with cosine similarity of at least ``c`` have a squared distance of at most ``2 - 2c``.
After a rotation, the coordinates are split into blocks, and each block gets a share of that
threshold proportional to its width. By the pigeonhole principle, a similar pair is within the
threshold in at least one block, so per-block range joins find every match. Only the first matching
block emits a pair, after verifying it on the full vectors, so each edge is counted once.

Each range join partitions its block into a grid, using more axes for larger labels, and compares
adjacent cells. Identical vectors are deduplicated first, and skewed cells are salted into tiles of
bounded size. A grid with no axes is the same for all blocks, so one tile pair covers them all. Each
tile pair is swept along the block and yields node degrees and a spanning forest instead of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from doctriage.llm import arrays
from doctriage.llm.components import EDGES, connected_components, to_star_edges
from doctriage.operators.joins import lookup_join
from doctriage.sources.scratch import stage_to_parquet

MIN_COSINE = 0.93
BLOCK_WIDTH = 8

# A vector is replicated to every pair its tile is in, so tiles are as large as safely fits a task.
VECTORS_PER_TILE = 16_384
COORDINATES_PER_TILE = 1 << 21

# Each additional grid axis shrinks the largest cell by roughly this factor.
_SPLIT_PER_AXIS = 3.0
_ROWS_AT_ONCE = 256

# Rotated coordinates are quantised to multiples of 1 / _RESOLUTION, so that all tasks compute
# identical block distances and agree on which block a pair belongs to.
_RESOLUTION = 2.0**22


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    block_width: int = BLOCK_WIDTH,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if they have the same ``label`` and their ``embedding`` vectors have the
    same dimension and a cosine similarity of at least ``min_cosine``. Each connected component is
    identified by its smallest id, which is the row marked as kept. Rows with a null id or label
    are never linked, nor are vectors that are null, empty, zero or contain a null or non-finite
    value. Duplicate rows count as separate vectors. Other columns are ignored. ``block_width`` and
    ``seed`` affect performance but not the result.
    """
    if not -1 <= min_cosine < 1 or block_width < 1:
        raise ValueError("min_cosine must be in [-1, 1) and block_width positive")
    join = _SubspaceJoin(min_cosine, block_width, seed)
    content = F.when(_is_comparable(), F.struct("label", "embedding")).alias("content")
    rows = embeddings.select(F.col("vec_id").cast("long"), content)
    by_content = rows.filter(F.isnotnull("content")).groupBy("content")
    vectors = stage_to_parquet(
        by_content.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )

    tile_pairs = _group_tile_pairs(vectors.select("node", "copies", "content.*"), join)
    edges = stage_to_parquet(
        tile_pairs.applyInArrow(lambda tiles: join.link(tiles), f"{EDGES}, links long")
    )
    roots = connected_components(
        edges.filter(F.col("root") < F.col("node")).drop("links")
    )
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    node_stats = vectors.select("node", "copies", _content_digest())
    node_stats = node_stats.join(degrees, "node", "left").join(roots, "node", "left")
    node_stats = node_stats.select(
        "digest",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "node").alias("root"),
    )
    component_id = F.coalesce("root", "vec_id")
    row_digests = rows.select("vec_id", _content_digest())
    return lookup_join(
        row_digests, stage_to_parquet(node_stats), ["digest"], "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _content_digest() -> Column:
    """Hash ``content`` into a 128-bit join key, to avoid shuffling the full vector."""
    halves = (
        F.xxhash64(F.lit(half), "content").alias(half) for half in ("high", "low")
    )
    return F.when(F.isnotnull("content"), F.struct(*halves)).alias("digest")


def _is_comparable() -> Column:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return F.isnotnull("vec_id") & F.isnotnull("label") & is_finite & is_nonzero


def _group_tile_pairs(vectors: DataFrame, join: _SubspaceJoin) -> GroupedData:
    """Partition vectors into tiles and return one group per tile or pair of tiles to compare."""
    vectors = vectors.withColumn(
        "space", F.struct("label", F.size("embedding").alias("width"))
    )
    capacity_for_width = F.ceil(COORDINATES_PER_TILE / F.col("space.width"))
    tiles_needed = F.count("*") / F.least(F.lit(VECTORS_PER_TILE), capacity_for_width)
    num_axes = F.ceil(F.log(_SPLIT_PER_AXIS, tiles_needed))
    grids = vectors.groupBy("space").agg(
        F.greatest(num_axes, F.lit(0)).cast("int").alias("axes")
    )
    grid_cells = F.arrow_udf(join.grid_cells, "array<array<int>>")
    max_grids = F.when(F.col("axes") == 0, 1).otherwise(F.col("space.width"))
    assignments = lookup_join(vectors, stage_to_parquet(grids), ["space"]).select(
        "space",
        "axes",
        F.struct("node", "copies", "embedding").alias("member"),
        F.posexplode_outer(F.slice(grid_cells("embedding"), 1, max_grids)).alias(
            "block", "cell"
        ),
    )
    assignments = assignments.withColumn("cell", F.slice("cell", 1, F.col("axes")))
    cell_keys = ["space", "block", "cell"]
    cells = stage_to_parquet(
        assignments.groupBy(*cell_keys).agg(F.ceil(tiles_needed).alias("pieces"))
    )

    tile = F.struct(*cell_keys, "piece").alias("tile")
    members = lookup_join(assignments, cells, cell_keys)
    members = members.withColumn("piece", F.pmod(F.xxhash64("member"), "pieces"))
    tiles = members.groupBy(tile).agg(F.collect_list("member").alias("members"))

    salts = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    left_tiles = cells.withColumn("piece", salts).select(*cell_keys, tile.alias("home"))
    neighbours = left_tiles.withColumn(
        "cell", F.explode(_adjacent_cells(F.col("cell")))
    ).join(cells, cell_keys)
    pairs = neighbours.withColumn("piece", salts).select("home", tile.alias("guest"))
    pairs = pairs.filter(F.col("home") <= F.col("guest"))
    exploded_pairs = pairs.withColumn(
        "tile", F.explode(F.array_distinct(F.array("home", "guest")))
    )
    pair_members = exploded_pairs.join(tiles.hint("merge"), "tile")
    pair_key = F.to_json(F.struct("home", "guest")).alias("meeting")
    block = F.when(F.size("tile.cell") > 0, F.col("tile.block")).alias("block")
    return pair_members.select(pair_key, block, "members").groupBy("meeting")


def _adjacent_cells(cell: Column) -> Column:
    """Return the cells within one step of ``cell`` on every axis, including ``cell`` itself."""

    def extend_prefixes(prefixes: Column, coordinate: Column) -> Column:
        def append_coordinate(offset: int) -> Column:
            return F.transform(
                prefixes, lambda prefix: F.array_append(prefix, coordinate + offset)
            )

        return F.concat(
            append_coordinate(-1), append_coordinate(0), append_coordinate(1)
        )

    return F.aggregate(
        cell, F.array(F.array()).cast("array<array<int>>"), extend_prefixes
    )


# Row indices, column indices, and a boolean mask that selects (row, column) pairs.
_Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


class _Tile(NamedTuple):
    nodes: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    rotated: np.ndarray


@dataclass(frozen=True)
class _SubspaceJoin:
    """Parameters and geometric operations shared by all tasks of a similarity join."""

    min_cosine: float
    block_width: int
    seed: int
    rotations: dict[int, np.ndarray] = field(default_factory=dict, compare=False)

    def grid_cells(self, embeddings: pa.Array) -> pa.Array:
        """Return each vector's grid cell in each block, using the block radius as the cell size."""
        widths = pc.list_value_length(embeddings).to_numpy()
        offsets = arrays.lengths_to_offsets(widths)
        coordinates = np.zeros(offsets[-1], np.int32)
        for width in np.unique(widths).tolist():
            width_mask = widths == width
            rotated = self._rotate(*_scale_vectors(embeddings.filter(width_mask)))
            cells = rotated // self._radius(min(self.block_width, width), width)
            coordinates[np.repeat(width_mask, widths)] = cells.ravel()
        is_block_start = (
            arrays.concat_ranges(np.zeros(len(widths), int), widths) % self.block_width
            == 0
        )
        block_offsets = np.append(np.flatnonzero(is_block_start), offsets[-1])
        cells = arrays.to_list_array(block_offsets, coordinates)
        return arrays.to_list_array(np.searchsorted(block_offsets, offsets), cells)

    def link(self, tile_pair: pa.Table) -> pa.Table:
        """Return the linked nodes of one or two tiles, with their degree (``links``) and ``root``.

        Only the pair's ``block`` is processed, or all blocks if it is null.
        """
        tiles = [self._tile(members.values) for members in tile_pair["members"]]
        combined = _Tile(*map(np.concatenate, zip(*tiles)))
        left_size, (size, width) = len(tiles[0].nodes), combined.rotated.shape
        target_block = tile_pair["block"][0].as_py()
        degrees = np.zeros(size, np.int64)
        components = np.arange(size)
        for block in (
            range(math.ceil(width / self.block_width))
            if target_block is None
            else [target_block]
        ):
            for candidates in self._range_join(combined, left_size, block):
                rows, columns, mask = self._verified(combined, *candidates, block)
                degrees[rows] += mask @ combined.copies[columns]
                degrees[columns] += combined.copies[rows] @ mask
                components = _merged(components, rows, columns, mask)
        roots = np.full(size, np.iinfo(np.int64).max)
        np.minimum.at(roots, components, combined.nodes)
        edges = pa.table(
            {"node": combined.nodes, "root": roots[components], "links": degrees}
        )
        return edges.filter(degrees > 0)

    def _range_join(self, tile: _Tile, left_size: int, block: int) -> Iterator[_Pairs]:
        """Yield batches of left-right vector pairs that are within the block's radius.

        If there is no right tile, the left tile is self-joined. Both sides are sorted on the
        block's last axis, which the grid uses least, and each batch of rows is compared only with
        the window within its radius.
        """
        points = self._block(tile, block)
        axis = points[:, -1]
        radius = self._radius(points.shape[1], tile.rotated.shape[1])
        left = np.argsort(axis[:left_size])
        is_self_join = left_size == len(axis)
        right = left if is_self_join else left_size + np.argsort(axis[left_size:])
        right_coords = axis[right]
        for start in range(0, left_size, _ROWS_AT_ONCE):
            rows = left[start : start + _ROWS_AT_ONCE]
            window_start = (
                start
                if is_self_join
                else np.searchsorted(right_coords, axis[rows[0]] - radius)
            )
            columns = right[
                window_start : np.searchsorted(
                    right_coords, axis[rows[-1]] + radius, "right"
                )
            ]
            mask = self._in_budget(tile, rows, columns, block)
            if is_self_join:
                mask[:, : len(rows)] &= ~np.tri(len(rows), dtype=bool)
            yield rows, columns, mask

    def _verified(
        self,
        tile: _Tile,
        rows: np.ndarray,
        columns: np.ndarray,
        mask: np.ndarray,
        block: int,
    ) -> _Pairs:
        """Return the candidate pairs that meet ``min_cosine`` and match in no earlier block."""

        def drop_unmatched(mask: np.ndarray) -> _Pairs:
            row_mask = mask.any(axis=1)
            column_mask = mask.any(axis=0)
            return rows[row_mask], columns[column_mask], mask[row_mask][:, column_mask]

        rows, columns, mask = drop_unmatched(mask)
        dot_products = tile.vectors[rows] @ tile.vectors[columns].T
        cosines = dot_products / np.outer(tile.norms[rows], tile.norms[columns])
        rows, columns, mask = drop_unmatched(mask & (cosines >= self.min_cosine))
        for earlier_block in range(block):
            rows, columns, mask = drop_unmatched(
                mask & ~self._in_budget(tile, rows, columns, earlier_block)
            )
        return rows, columns, mask

    def _block(self, tile: _Tile, block: int) -> np.ndarray:
        return tile.rotated[
            :, block * self.block_width : (block + 1) * self.block_width
        ]

    def _in_budget(
        self, tile: _Tile, rows: np.ndarray, columns: np.ndarray, block: int
    ) -> np.ndarray:
        points = self._block(tile, block)
        radius = self._radius(points.shape[1], tile.rotated.shape[1])
        left, right = points[rows], points[columns]
        # Append the squared norms so that a single matrix product gives the squared distances.
        left = np.column_stack([-2 * left, (left**2).sum(axis=1), np.ones(len(left))])
        right = np.column_stack([right, np.ones(len(right)), (right**2).sum(axis=1)])
        return left @ right.T <= radius**2

    def _radius(self, block_width: int, width: int) -> int:
        """Return a block's distance threshold, with a margin for quantisation error."""
        exact_radius = (
            math.sqrt((2 - 2 * self.min_cosine) * block_width / width) * _RESOLUTION
        )
        return math.ceil(exact_radius + 4 * math.sqrt(block_width * width))

    def _tile(self, members: pa.StructArray) -> _Tile:
        vectors, norms = _scale_vectors(members.field("embedding"))
        nodes = members.field("node").to_numpy()
        copies = members.field("copies").to_numpy()
        return _Tile(nodes, copies, vectors, norms, self._rotate(vectors, norms))

    def _rotate(self, vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
        width = vectors.shape[1]
        if width not in self.rotations:
            gaussian = np.random.default_rng(self.seed).standard_normal((width, width))
            self.rotations[width] = np.rint(np.linalg.qr(gaussian).Q * _RESOLUTION)
        unit_vectors = np.rint(vectors / norms[:, None] * _RESOLUTION)
        return np.rint(unit_vectors @ self.rotations[width] / _RESOLUTION)


def _merged(
    components: np.ndarray, rows: np.ndarray, columns: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return each vector's component after merging the pairs selected by ``mask``.

    Each pass follows one edge per vector and at least halves the number of components left to
    merge, so the edge list of a dense component is never materialised.
    """
    while (unmerged := mask & (components[rows][:, None] != components[columns])).any():
        row_edges = np.stack([rows, columns[unmerged.argmax(axis=1)]])[
            :, unmerged.any(axis=1)
        ]
        column_edges = np.stack([columns, rows[unmerged.argmax(axis=0)]])[
            :, unmerged.any(axis=0)
        ]
        sources, targets = to_star_edges(
            components[np.hstack([row_edges, column_edges])]
        )
        component_map = np.arange(len(components))
        component_map[sources] = targets
        components = component_map[components]
    return components


def _scale_vectors(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return same-dimension vectors and their norms, scaled by powers of two to avoid overflow."""
    vectors = (
        arrays.flatten_lists(embeddings).astype(np.float64).reshape(len(embeddings), -1)
    )
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    vectors = np.ldexp(vectors, -exponents)
    return vectors, np.linalg.norm(vectors, axis=1)
