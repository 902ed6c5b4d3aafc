"""Exact Jaccard comparison of shingle sets within candidate groups, in tiles of bounded size.

Each group is hash-partitioned into blocks, and a tile compares two blocks in one matrix product. Candidate
pairs are never materialized as rows, and a large near-duplicate cluster is parallelized across its tiles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.sources.scratch import materialize

MAX_SETS_PER_BLOCK = 1024
MAX_SHINGLES_PER_BLOCK = 1 << 20

_TILE_KEYS = ("group", "tile_row", "tile_column")


def _intersection_counts(sets: pa.ListArray, batch_size: int = 2048) -> np.ndarray:
    """Count the shingles shared by each pair of sets. Shingles that occur only once in the tile are skipped."""
    shingles = sets.flatten().to_numpy()
    order = np.argsort(shingles)
    is_repeat = np.append(False, np.diff(shingles[order]) == 0)
    is_shared = is_repeat | np.roll(is_repeat, -1)
    set_idx = pc.list_parent_indices(sets).to_numpy()[order[is_shared]]
    col_idx = np.cumsum(~is_repeat[is_shared]) - 1
    intersection = np.zeros((len(sets), len(sets)))
    n_columns = col_idx.max(initial=-1) + 1
    for start in range(0, n_columns, batch_size):
        entries = slice(*np.searchsorted(col_idx, [start, start + batch_size]))
        incidence = np.zeros(
            (len(sets), min(batch_size, n_columns - start)), np.float32
        )
        incidence[set_idx[entries], col_idx[entries] - start] = 1
        intersection += incidence @ incidence.T
    return intersection


def _compare(
    tile: pa.Table, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pairwise Jaccard threshold mask, intersection sizes and union sizes for a tile's sets."""
    sets = tile["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy()
    intersection = _intersection_counts(sets)
    union = sizes[:, None] + sizes - intersection
    return 100 * intersection >= threshold_pct * union, intersection, union


def _component_labels(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an adjacency matrix with the lowest node index in its connected component."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _block_count(block_size: int) -> Column:
    blocks_by_shingles = F.least(
        F.count("*"), F.ceil(F.sum("size") / MAX_SHINGLES_PER_BLOCK)
    )
    return F.greatest(F.ceil(F.count("*") / block_size), blocks_by_shingles)


def _hash_bucket(n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("group", "set_id"), F.col(n_blocks_col))


def _assign_blocks(members: DataFrame, block_size: int) -> DataFrame:
    counts = members.groupBy("group").agg(_block_count(block_size).alias("n_blocks"))
    large_groups = materialize(counts.filter("n_blocks > 1"), "crowded-groups")
    return (
        members.join(large_groups, "group", "left")
        .fillna({"n_blocks": 1})
        .withColumn("block", _hash_bucket("n_blocks"))
    )


def _build_tiles(
    members: DataFrame, sets: DataFrame, other_blocks: Column
) -> DataFrame:
    """Replicate each member's shingles to the tiles that pair its block with ``other_blocks``."""
    tile_cols = (
        F.greatest("block", "other").alias("tile_row"),
        F.least("block", "other").alias("tile_column"),
    )
    replicated = members.join(sets, "set_id").withColumn(
        "other", F.explode(other_blocks)
    )
    return replicated.select("group", *tile_cols, "block", "set_id", "shingles")


def _find_tile_roots(tiles: DataFrame, threshold_pct: int) -> DataFrame:
    """Find each member's connected component ``root`` within each tile, preferring a root in the lower block."""

    def assign_roots(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("block", "ascending"), ("set_id", "ascending")])
        roots = tile["set_id"].take(_component_labels(_compare(tile, threshold_pct)[0]))
        return tile.select(["group", "set_id"]).append_column("root", roots)

    return materialize(
        tiles.groupBy(*_TILE_KEYS).applyInArrow(
            assign_roots, "group long, set_id long, root long"
        ),
        "tile-roots",
    )


def build_spanning_edges(
    members: DataFrame,
    sets: DataFrame,
    threshold_pct: int,
    block_size: int = MAX_SETS_PER_BLOCK,
) -> DataFrame:
    """Build edges (``src``, ``dst``) with the same connected components as all similar pairs within the groups.

    ``members`` has ``group``, ``set_id`` and ``size``, and ``sets`` has each ``set_id``'s ``shingles``.
    The first pass compares every block with its group's first block. Members connected to the most common
    root need no comparison with each other, so the second pass compares only the outliers with the other
    members. Cost is therefore linear in the size of a near-duplicate cluster, and only sets that are
    candidates for a cluster but do not join it cost more.
    """
    members = _assign_blocks(members, block_size)
    block = F.col("block")
    n_blocks = F.col("n_blocks")
    later_blocks = F.sequence(F.least(F.lit(1), n_blocks - 1), n_blocks - 1)
    roots = _find_tile_roots(
        _build_tiles(
            members, sets, F.when(block == 0, later_blocks).otherwise(F.array(F.lit(0)))
        ),
        threshold_pct,
    )

    pending = members.filter((n_blocks > 2) & (block > 0)).join(
        roots, ["group", "set_id"]
    )
    main_roots = pending.groupBy("group", "root").count().groupBy("group")
    main_roots = main_roots.agg(
        F.max(F.struct("count", "root"))["root"].alias("main_root")
    )
    main_roots = materialize(main_roots, "main-roots")
    if not main_roots.isEmpty():
        pending = pending.join(main_roots, "group")
        is_outlier = F.col("root") != F.col("main_root")
        outlier_blocks = (
            pending.filter(is_outlier)
            .groupBy("group")
            .agg(_block_count(block_size).alias("n_loose"))
        )
        pending = pending.join(materialize(outlier_blocks, "loose-blocks"), "group")
        pending = pending.withColumn(
            "block",
            F.when(is_outlier, n_blocks + _hash_bucket("n_loose")).otherwise(block),
        )
        other_blocks = F.sequence(
            F.when(is_outlier, 1).otherwise(n_blocks), n_blocks + F.col("n_loose") - 1
        )
        roots = roots.union(
            _find_tile_roots(_build_tiles(pending, sets, other_blocks), threshold_pct)
        )
    return roots.filter("set_id != root").select(
        F.col("set_id").alias("src"), F.col("root").alias("dst")
    )


def all_links(
    members: DataFrame,
    sets: DataFrame,
    threshold_pct: int,
    block_size: int = MAX_SETS_PER_BLOCK,
) -> DataFrame:
    """Return all distinct similar pairs within the groups as ``src``, ``dst``, ``intersection`` and ``union``."""

    def list_pairs(tile: pa.Table) -> pa.Table:
        is_similar, intersection, union = _compare(tile, threshold_pct)
        ids = tile["set_id"].to_numpy()
        blocks = tile["block"].to_numpy()
        in_tile = (
            blocks[:, None] + blocks
            == tile["tile_row"][0].as_py() + tile["tile_column"][0].as_py()
        )
        pairs = np.nonzero(is_similar & in_tile & (ids[:, None] < ids))
        columns = [
            ids[pairs[0]],
            ids[pairs[1]],
            intersection[pairs].astype(np.int64),
            union[pairs].astype(np.int64),
        ]
        return pa.table(columns, names=["src", "dst", "intersection", "union"])

    tiles = _build_tiles(
        _assign_blocks(members, block_size),
        sets,
        F.sequence(F.lit(0), F.col("n_blocks") - 1),
    )
    edges = tiles.groupBy(*_TILE_KEYS).applyInArrow(
        list_pairs, "src long, dst long, intersection long, union long"
    )
    return edges.distinct()
