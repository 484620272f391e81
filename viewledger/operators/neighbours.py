"""Exact k-nearest-neighbour search in low dimensions, without a cross join.

A k-d tree built on a sample partitions the space into tiles with similar point counts. A point's neighbours in its own
tile give an upper bound on its search radius, and only the tiles within that radius are then searched. Query points
are deduplicated by position, so any number of identical points costs a single search.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from viewledger.operators.lookup import lookup_join
from viewledger.session import register_pickle_by_value
from viewledger.sources.scratch import ScratchSpace

TILE_POINTS = 512
SAMPLES_PER_TILE = 16
# The tree is built on the driver and broadcast, so the sample size is capped. Past the cap, tiles grow, and a task
# splits any tile with more than LARGE_TILE_THRESHOLD points using a local tree.
MAX_SAMPLE_SIZE = 1 << 20
LARGE_TILE_THRESHOLD = 4 * TILE_POINTS
# Maximum number of distance matrix entries that a task holds in memory at once.
BLOCK_CELLS = 1 << 21

# Either a leaf (tile ID) or (axis, split value, subtree below the split, subtree at or above it).
KDTree = int | tuple


def nearest_neighbours(
    points: DataFrame,
    key: str,
    features: Sequence[str],
    k: int,
    tile_points: int = TILE_POINTS,
) -> DataFrame:
    """Return each point's `k` nearest neighbours as bigint `key`, `neighbour_rank`, `neighbour_key` and `distance`.

    Distances are Euclidean, and ties are broken by the smaller key. `points` is scanned several times.
    """
    axes = list(features)
    position_window = Window.partitionBy(axes)
    # Search for one extra neighbour, since each point is excluded from its own results. Among points that share a
    # position, only the first k + 1 can ever be returned as a neighbour.
    search_k = k + 1
    candidates, metrics = ScratchSpace(points.sparkSession).keep_measured(
        points.select(F.col(key).alias("neighbour_key"), *axes)
        .withColumn(
            "twin_no", F.row_number().over(position_window.orderBy("neighbour_key"))
        )
        .where(F.col("twin_no") <= search_k),
        {"positions": "count_if(twin_no = 1)"},
    )
    fraction = min(
        SAMPLES_PER_TILE / tile_points,
        MAX_SAMPLE_SIZE / max(metrics["positions"], 1),
        1.0,
    )
    sample = (
        candidates.where("twin_no = 1")
        .sample(fraction, seed=0)
        .select(axes)
        .toArrow()
        .to_pandas()
    )
    tree = points.sparkSession.sparkContext.broadcast(_build_tree(sample.to_numpy()))

    nearest = (
        _search_tiles(candidates, axes, tree, search_k)
        .withColumn(
            "place",
            F.row_number().over(position_window.orderBy("distance", "neighbour_key")),
        )
        .where(F.col("place") <= search_k)
        .groupBy(axes)
        .agg(
            F.sort_array(F.collect_list(F.struct("distance", "neighbour_key"))).alias(
                "nearest"
            )
        )
    )
    neighbours = F.slice(
        F.filter("nearest", lambda neighbour: neighbour.neighbour_key != F.col(key)),
        1,
        k,
    )
    return (
        lookup_join(points, nearest, axes, spread_by=[key])
        .select(key, F.posexplode(neighbours).alias("place", "other"))
        .select(
            key,
            (F.col("place") + 1).alias("neighbour_rank"),
            "other.neighbour_key",
            "other.distance",
        )
    )


def _search_tiles(
    candidates: DataFrame, axes: list[str], tree: Broadcast, k: int
) -> DataFrame:
    """For each position, return the `k` nearest candidates from every tile that could contain a true neighbour."""
    register_pickle_by_value(__name__)
    position_ddl = ", ".join(f"{axis} double" for axis in axes)

    def assign_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _replicate_to_tiles(
                batch, axes, tree.value, radii=np.zeros(len(batch))
            )

    def replicate_queries(tile: pd.DataFrame) -> pd.DataFrame:
        queries = tile.loc[tile["twin_no"] == 1, axes]
        return _replicate_to_tiles(
            queries, axes, tree.value, _compute_search_radii(queries, tile, axes, k)
        )

    def search(queries: pd.DataFrame, tile: pd.DataFrame) -> pd.DataFrame:
        matches, (local_tree, cells) = [], _split_tile(tile, axes)
        radii = (
            _compute_search_radii(queries, tile, axes, k)
            if len(cells) > 1
            else np.zeros(len(queries))
        )
        for cell_id, cell_queries in _replicate_to_tiles(
            queries, axes, local_tree, radii
        ).groupby("tile"):
            cell = cells[cell_id]
            for block, distances, cutoffs in _iter_distance_blocks(
                cell_queries[axes], cell[axes], min(k, len(cell))
            ):
                row_idx, col_idx = np.nonzero(distances <= cutoffs[:, None])
                keys = cell["neighbour_key"].to_numpy()[col_idx]
                matches.append(
                    block.iloc[row_idx].assign(
                        neighbour_key=keys, distance=distances[row_idx, col_idx]
                    )
                )
        return pd.concat(matches)

    def group_by_tile() -> GroupedData:
        schema = f"neighbour_key bigint, {position_ddl}, twin_no int, tile bigint"
        return candidates.mapInPandas(assign_tiles, schema).groupBy("tile")

    queries = (
        group_by_tile()
        .applyInPandas(replicate_queries, f"{position_ddl}, tile bigint")
        .groupBy("tile")
    )
    return queries.cogroup(group_by_tile()).applyInPandas(
        search, f"{position_ddl}, neighbour_key bigint, distance double"
    )


def _split_tile(
    tile: pd.DataFrame, axes: list[str]
) -> tuple[KDTree, dict[int, pd.DataFrame]]:
    """Split an oversized tile into cells of the default tile size, returning the local tree and each cell's points.

    A tile within `LARGE_TILE_THRESHOLD` is returned as a single cell.
    """
    if len(tile) <= LARGE_TILE_THRESHOLD:
        return 0, {0: tile}
    tree = _build_tree(
        tile[axes]
        .sample(frac=SAMPLES_PER_TILE / TILE_POINTS, random_state=0)
        .to_numpy()
    )
    return tree, dict(
        iter(_replicate_to_tiles(tile, axes, tree, np.zeros(len(tile))).groupby("tile"))
    )


def _compute_search_radii(
    queries: pd.DataFrame, tile: pd.DataFrame, axes: list[str], k: int
) -> np.ndarray:
    """Return a radius per query point that covers `k` points in its own cell, or infinity if the cell has fewer."""
    radii, (tree, cells) = np.full(len(queries), np.inf), _split_tile(tile, axes)
    for cell_id, cell_queries in _replicate_to_tiles(
        queries.reset_index(drop=True), axes, tree, np.zeros(len(queries))
    ).groupby("tile"):
        if len(cells[cell_id]) >= k:
            radii[cell_queries.index] = np.concatenate(
                [
                    cutoffs
                    for _, _, cutoffs in _iter_distance_blocks(
                        cell_queries[axes], cells[cell_id][axes], k
                    )
                ]
            )
    return radii * (1 + 1e-9)


def _build_tree(sample: np.ndarray, first_tile: int = 0) -> KDTree:
    """Recursively bisect the sample into tiles along its highest-variance axis, keeping equal values together."""
    if len(sample) < 1.5 * SAMPLES_PER_TILE:
        return first_tile
    axis = int(sample.std(axis=0).argmax())
    values, starts = np.unique(np.sort(sample[:, axis]), return_index=True)
    if len(values) == 1:
        return first_tile
    split = float(values[1:][np.abs(starts[1:] - len(sample) / 2).argmin()])
    below = sample[:, axis] < split
    return (
        axis,
        split,
        _build_tree(sample[below], first_tile),
        _build_tree(sample[~below], first_tile + int(below.sum())),
    )


def _replicate_to_tiles(
    points: pd.DataFrame, axes: list[str], tree: KDTree, radii: np.ndarray
) -> pd.DataFrame:
    """Replicate each point to every tile that is within its radius along all axes."""
    coordinates = points[axes].to_numpy()
    stack = [(tree, np.arange(len(points)))]
    row_indices = [np.empty(0, int)]
    tile_ids = [np.empty(0, int)]
    while stack:
        node, indices = stack.pop()
        if isinstance(node, int):
            row_indices.append(indices)
            tile_ids.append(np.full(len(indices), node))
        elif len(indices):
            axis, split, left, right = node
            offsets = coordinates[indices, axis] - split
            stack += [
                (left, indices[offsets < radii[indices]]),
                (right, indices[offsets >= -radii[indices]]),
            ]
    return points.iloc[np.concatenate(row_indices)].assign(
        tile=np.concatenate(tile_ids)
    )


def _iter_distance_blocks(
    queries: pd.DataFrame, tile: pd.DataFrame, k: int
) -> Iterator[tuple]:
    """Yield (block of query points, distance matrix to the tile's points, `k`-th smallest distance per query)."""
    targets = tile.to_numpy()
    block_size = max(BLOCK_CELLS // len(tile), 1)
    for start in range(0, len(queries), block_size):
        block = queries.iloc[start : start + block_size]
        squared_diffs = (
            (x[:, None] - y) ** 2
            for x, y in zip(block.to_numpy().T, targets.T, strict=True)
        )
        distances = np.sqrt(sum(squared_diffs))
        yield block, distances, np.partition(distances, k - 1, axis=1)[:, k - 1].copy()
