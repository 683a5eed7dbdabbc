"""Near-duplicate embedding detection using an exact pigeonhole join on subspaces.

Unit vectors with cosine similarity of at least t lie within a squared distance of 2 - 2t. A random rotation spreads
that distance over all coordinates, which are then split into small blocks. If each block gets a share of the distance
budget proportional to its size, a matching pair is within budget in at least one block. Each block is therefore
range-joined independently, using a grid across tasks and a sweep within each task, and the union of the candidates is
verified against the full vectors. There are no false negatives.

The range join shuffles only a block's coordinates; full vectors are sent only to tiles where they have a candidate.
Each pair is counted locally, by the first block in which it is a candidate, so pairs are never shuffled. Identical
vectors are deduplicated before comparison, and skewed cells are split into tiles.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    first,
    forall,
    isnotnull,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from tradespan.llm.dedup.components import find_connected_components, min_reachable_ids
from tradespan.llm.dedup.tiles import TILE_KEYS, split_tile_sides, replicate_to_tiles
from tradespan.llm.support.arrays import (
    get_byte_buffers,
    splitmix64,
    to_binary,
    flatten_lists,
)
from tradespan.llm.support.selection import deduplicate_by_key
from tradespan.llm.support.tasks import (
    MEGABYTE,
    Columns,
    map_groups,
    slice_batches_by_bytes,
)
from tradespan.operators.skew import Lookup, lookup_join
from tradespan.workspace import Scratch, materialize

# Rotated coordinates are quantized to 16-bit integers so that distances are exact and consistent across tasks.
_QUANTIZATION_SCALE = 32_000
_COORDINATE_DTYPE = np.dtype("<i2")

_STRIP_ROWS = 128

_CELL_KEYS = ("space", "block", "cell")
_ASSIGNMENT_COLUMNS = (*_CELL_KEYS, *TILE_KEYS, "chunk", "id", "is_home")


@dataclass(frozen=True)
class PigeonholeJoin:
    """Join configuration and per-task operations. Only ``min_cosine`` affects results; the rest tune partitioning."""

    min_cosine: float = 0.98
    block_size: int = 8
    tile_rows: int = 16_384
    seed: int = 0

    def blocks(self, n_dims: int) -> list[slice]:
        return [
            slice(start, min(start + self.block_size, n_dims))
            for start in range(0, n_dims, self.block_size)
        ]

    def radius(self, block_dims: int, n_dims: int) -> float:
        """Return the square root of a block's squared-distance budget, padded for worst-case quantization error."""
        return (
            _QUANTIZATION_SCALE
            * math.sqrt((2 - 2 * self.min_cosine) * block_dims / n_dims)
            + math.sqrt(block_dims)
            + 1
        )

    def rotate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add a ``coordinates`` column containing each ``embedding`` normalized, rotated and quantized."""
        rotations = {}
        for batch in batches:
            for n_dims in batch["n_dims"].unique().to_pylist():
                if n_dims not in rotations:
                    rotations[n_dims] = np.linalg.qr(
                        np.random.default_rng(self.seed).normal(size=(n_dims, n_dims))
                    )[0]
                rows = batch.filter(batch["n_dims"].to_numpy() == n_dims)
                vectors, norms = _scaled_vectors_and_norms(rows)
                rotated = vectors / norms[:, None] @ rotations[n_dims]
                yield rows.append_column(
                    "coordinates",
                    _pack_coordinates(np.rint(rotated * _QUANTIZATION_SCALE)),
                )

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign each vector block to its home (containing) grid cell and to all neighboring cells within its radius.

        Each doubling of a space's size adds a grid axis. Once all axes are used, cell width shrinks towards two radii.
        """
        for batch in slice_batches_by_bytes(batches, "coordinates", MEGABYTE // 4):
            levels = np.ceil(
                np.log2(np.maximum(1, batch["space_size"].to_numpy() / self.tile_rows))
            ).astype(int)
            grid_keys = np.stack([batch["n_dims"].to_numpy(), levels], axis=1)
            for n_dims, level in np.unique(grid_keys, axis=0).tolist():
                rows = batch.filter((grid_keys == (n_dims, level)).all(axis=1))
                coordinates = _unpack_coordinates(rows)
                for block_index, block in enumerate(self.blocks(n_dims)):
                    points = coordinates[:, block]
                    radius = self.radius(points.shape[1], n_dims)
                    cell_width = (
                        math.ceil(
                            radius * np.clip(2 ** (3 - level / points.shape[1]), 2, 4)
                        )
                        + 1
                    )
                    row_indices, cells = _find_overlapping_cells(
                        points[:, :level], cell_width, radius
                    )
                    assignments = {
                        name: rows[name].take(row_indices)
                        for name in ("id", "space", "n_dims")
                    } | {
                        "block": np.full(len(cells), block_index),
                        "cell": cells,
                        "is_home": (np.arange(len(cells)) < len(points)).astype(
                            np.int64
                        ),
                        "coordinates": _pack_coordinates(points[row_indices]),
                    }
                    yield pa.record_batch(assignments)

    def candidates(self, tile: pa.RecordBatch) -> Columns | None:
        """Return the rows of a tile that have a candidate match within the block's distance budget."""
        has_candidate = np.zeros(len(tile), bool)
        for left, right, _ in self._range_join(
            tile, _unpack_coordinates(tile), tile["n_dims"][0].as_py()
        ):
            has_candidate[left] = has_candidate[right] = True
        return (
            {name: tile[name].to_numpy()[has_candidate] for name in _ASSIGNMENT_COLUMNS}
            if has_candidate.any()
            else None
        )

    def links(self, tile: pa.RecordBatch) -> Columns:
        """Verify candidates not covered by an earlier block. Return per-id match counts and lowest reachable ids."""
        coordinates, (vectors, norms) = _unpack_coordinates(
            tile
        ), _scaled_vectors_and_norms(tile)
        n_dims = vectors.shape[1]
        ids = tile["id"].to_numpy()
        copies = tile["copies"].to_numpy()
        *earlier_blocks, current_block = self.blocks(n_dims)[
            : tile["block"][0].as_py() + 1
        ]
        n_links = np.zeros(len(tile), np.int64)
        row_indices = np.arange(len(tile))
        roots = np.arange(len(tile))
        for left, right, pair_mask in self._range_join(
            tile, coordinates[:, current_block], n_dims
        ):
            for block in earlier_blocks:
                if pair_mask.any():
                    pair_mask &= ~self._within_budget(
                        coordinates[left, block], coordinates[right, block], n_dims
                    )
            if pair_mask.any():
                pair_mask &= (
                    vectors[left]
                    @ vectors[right].T
                    / np.outer(norms[left], norms[right])
                    >= self.min_cosine
                )
                n_links[left] += pair_mask @ copies[right]
                n_links[right] += copies[left] @ pair_mask
                edge_left, edge_right = np.nonzero(
                    pair_mask & (roots[left, None] != roots[right])
                )
                roots = min_reachable_ids(
                    row_indices, roots[left[edge_left]], roots[right[edge_right]]
                )[roots]
        has_match = n_links > 0
        return {
            "id": ids[has_match],
            "root": min_reachable_ids(ids, row_indices, roots)[has_match],
            "n_links": n_links[has_match],
        }

    def _range_join(
        self, tile: pa.RecordBatch, points: np.ndarray, n_dims: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the tile's pairs within the distance budget as (left indices, right indices, pair mask) per strip.

        Strips sweep along the block's last axis, which the grid uses least. To avoid duplicates, a tile only emits a
        pair if its cell is the home cell of the pair's lower id.
        """
        ids = tile["id"].to_numpy()
        is_home = tile["is_home"].to_numpy().astype(bool)
        axis = points[:, -1]
        radius = self.radius(points.shape[1], n_dims)
        *sides, is_diagonal = split_tile_sides(tile)
        sorted_left, sorted_right = (
            rows[np.argsort(axis[rows], kind="stable")] for rows in sides
        )
        for start in range(0, len(sorted_left), _STRIP_ROWS):
            left = sorted_left[start : start + _STRIP_ROWS]
            lower, upper = np.searchsorted(
                axis[sorted_right],
                [axis[left[0]] - radius, axis[left[-1]] + radius + 1],
            )
            right = sorted_right[start if is_diagonal else lower : upper]
            pair_mask = self._within_budget(points[left], points[right], n_dims)
            if is_diagonal:
                pair_mask[:, : len(left)] = np.triu(pair_mask[:, : len(left)], 1)
            left, right, pair_mask = _drop_unpaired_rows(left, right, pair_mask)
            pair_mask &= np.where(
                ids[left, None] < ids[right], is_home[left, None], is_home[right]
            )
            yield _drop_unpaired_rows(left, right, pair_mask)

    def _within_budget(
        self, left: np.ndarray, right: np.ndarray, n_dims: int
    ) -> np.ndarray:
        slack = (
            self.radius(left.shape[1], n_dims) ** 2 // 1 - (left**2).sum(axis=1)
        )[:, None]
        return left @ (-2 * right.T) + (right**2).sum(axis=1) <= slack


def embedding_duplicates(
    vectors: DataFrame, join: PigeonholeJoin = PigeonholeJoin()
) -> DataFrame:
    """Cluster ``vectors`` (``vec_id``, ``embedding``, ``label``) by float64 cosine similarity >= ``min_cosine``.

    Returns one row per vector: ``vec_id``, ``n_links`` (the number of direct matches), ``component_id`` (the lowest id
    in the connected component) and ``kept`` (whether the vector has that id). Only vectors with the same label and
    dimension are compared. A vector never matches if it is null, is all zeros, contains a null or non-finite value, or
    has a null label or id. Rows are deduplicated by id, keeping the one that sorts first by label and embedding. Other
    columns are ignored.
    """
    embedding = col("embedding")
    is_finite = forall(embedding, lambda value: F.abs(value) < math.inf)
    is_valid = (
        isnotnull("id")
        & isnotnull("label")
        & is_finite
        & exists(embedding, lambda value: value != 0)
    )
    fingerprint = struct(
        *(
            xxhash64(lit(half), "label", embedding).alias(half)
            for half in ("high", "low")
        )
    )
    with Scratch(vectors.sparkSession) as scratch:
        input_rows = vectors.select(
            col("vec_id").cast("bigint").alias("id"), "label", "embedding"
        )
        rows = deduplicate_by_key(input_rows, "id", struct("label", embedding))
        rows = rows.withColumn("print", when(is_valid, fingerprint))
        distinct = _distinct_vectors(rows, join)
        edges = materialize(_find_links(distinct, join))
        component_map = (
            distinct.select("id", "print", "copies")
            .join(
                edges.groupBy("id").agg(F.sum("n_links").alias("n_links")), "id", "left"
            )
            .join(find_connected_components(edges), "id", "left")
            .select(
                "print",
                (col("copies") - 1 + coalesce("n_links", lit(0))).alias("n_links"),
                coalesce("component", "id").alias("component"),
            )
        )
        clustered = lookup_join(
            rows.select("id", "print"),
            Lookup.at_most(distinct.count(), component_map),
            ["print"],
            "left",
        )
        component = coalesce("component", "id")
        return scratch.keep(
            clustered.select(
                col("id").alias("vec_id"),
                coalesce("n_links", lit(0)).alias("n_links"),
                component.alias("component_id"),
                component.eqNullSafe(col("id")).alias("kept"),
            )
        )


def _distinct_vectors(rows: DataFrame, join: PigeonholeJoin) -> DataFrame:
    """Deduplicate valid rows by label and vector, keeping the lowest id and adding ``copies`` and ``coordinates``."""
    first_values = (first(name).alias(name) for name in ("label", "embedding"))
    distinct = rows.filter(isnotnull("print")).groupBy("print")
    distinct = distinct.agg(
        F.min("id").alias("id"), count("*").alias("copies"), *first_values
    )
    distinct = distinct.withColumn("n_dims", size("embedding"))
    return materialize(
        distinct.mapInArrow(
            join.rotate, f"{distinct.schema.toDDL()}, coordinates binary"
        )
    )


def _find_links(distinct: DataFrame, join: PigeonholeJoin) -> DataFrame:
    """Return partial match counts and spanning edges within each space (vectors sharing a label and dimension)."""
    space_keys = ["label", "n_dims"]
    spaces = distinct.groupBy(space_keys).agg(
        F.min("id").alias("space"), count("*").alias("space_size")
    )
    points = lookup_join(
        distinct.select("id", *space_keys, "coordinates"), Lookup.of(spaces), space_keys
    )
    cell_schema = "id bigint, space bigint, n_dims int, block bigint, cell bigint, is_home bigint, coordinates binary"
    tiles = replicate_to_tiles(
        points.mapInArrow(join.place, cell_schema),
        _CELL_KEYS,
        join.tile_rows,
        lit(1),
        lit(None).cast("bigint"),
    )
    candidates = map_groups(
        tiles,
        (*_CELL_KEYS, *TILE_KEYS),
        join.candidates,
        ", ".join(f"{name} bigint" for name in _ASSIGNMENT_COLUMNS),
    )
    candidate_vectors = candidates.join(
        distinct.select("id", "copies", "embedding", "coordinates"), "id"
    )
    return map_groups(
        candidate_vectors,
        (*_CELL_KEYS, *TILE_KEYS),
        join.links,
        "id bigint, root bigint, n_links bigint",
    )


def _find_overlapping_cells(
    points: np.ndarray, cell_width: int, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and cells within ``radius`` of each point, home cells first. Cells must exceed two radii."""
    row_indices = np.arange(len(points))
    cells = np.zeros(len(points), np.int64)
    sq_dist = np.zeros(len(points))
    for axis in range(points.shape[1]):
        cell_index, offset = np.divmod(
            points[row_indices, axis].astype(np.int64), cell_width
        )
        neighbor_sq_dist = sq_dist + np.minimum(offset, cell_width - offset) ** 2
        in_range = neighbor_sq_dist <= radius**2
        neighbors = cells + cell_index + np.where(2 * offset < cell_width, -1, 1)
        cells = splitmix64(
            np.concatenate([cells + cell_index, neighbors[in_range]])
        ).view(np.int64)
        row_indices = np.concatenate([row_indices, row_indices[in_range]])
        sq_dist = np.concatenate([sq_dist, neighbor_sq_dist[in_range]])
    return row_indices, cells


def _drop_unpaired_rows(
    left: np.ndarray, right: np.ndarray, pair_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop the rows on either side that are not part of any pair."""
    left_paired = pair_mask.any(axis=1)
    right_paired = pair_mask.any(axis=0)
    return (
        left[left_paired],
        right[right_paired],
        pair_mask[left_paired][:, right_paired],
    )


def _scaled_vectors_and_norms(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return scaled vectors and their norms. Power-of-two scaling is exact and keeps squares within float64 range."""
    vectors = (
        flatten_lists(rows["embedding"])[0].astype(np.float64).reshape(len(rows), -1)
    )
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1)


def _unpack_coordinates(rows: pa.RecordBatch) -> np.ndarray:
    return (
        get_byte_buffers(rows["coordinates"])[0]
        .view(_COORDINATE_DTYPE)
        .reshape(len(rows), -1)
        .astype(np.float64)
    )


def _pack_coordinates(points: np.ndarray) -> pa.Array:
    return to_binary(
        points.astype(_COORDINATE_DTYPE).ravel(),
        np.arange(len(points) + 1) * points.shape[1],
    )
