"""Maximum inner product search using one vantage-point tree per shard (Yianilos 1993).

Inner product is not a metric. An extra coordinate, the *lift*, maps all vectors of a shard onto a sphere,
where a larger inner product with a query means a smaller distance to it (Bachrach et al. 2014).

Each tree is stored implicitly in the shard's row order. A node is a range of positions: the vantage
point comes first, then the nearer half of the remaining rows, then the farther half. The vantage
point's ``radius`` separates the two subtrees. The index can therefore be persisted as a plain table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.sources.scratch import materialize

# Floating-point tolerances, relative to the vector norms, so that ties are never pruned.
_DISTANCE_TOLERANCE = 1e-6
_SCORE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class VantagePointIndex:
    """A sharded vantage-point tree index.

    ``rows`` has ``dimensions``, ``shard``, ``vec_id``, ``vector``, ``position``, ``lift`` and ``radius``.
    """

    rows: DataFrame
    n_shards: int


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != math.inf)
    )
    valid = vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    deduplicated = valid.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("vector")
    )
    return materialize(
        deduplicated.withColumn("dimensions", F.size("vector")), "vectors"
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )


def _split_index(start: int, end: int) -> int:
    return (start + 1 + end) // 2


def _build_vp_tree(shard: pa.Table, leaf_rows: int) -> pa.Table:
    shard = shard.sort_by("vec_id")
    vectors = _to_matrix(shard)
    squared_norms = np.square(vectors).sum(axis=1)
    points = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    order = np.arange(len(shard))
    radii = np.full(len(shard), np.nan)
    stack = [(0, len(shard))]
    while stack:
        start, end = stack.pop()
        if end - start > max(leaf_rows, 2):
            # Pick the row farthest from the parent's vantage point, since boundary points give the best splits.
            order[[start, end - 1]] = order[[end - 1, start]]
            remaining = order[start + 1 : end]
            mid = _split_index(start, end)
            distances = np.linalg.norm(points[remaining] - points[order[start]], axis=1)
            distance_order = np.argsort(distances, kind="stable")
            order[start + 1 : end] = remaining[distance_order]
            radii[start] = distances[distance_order[mid - start - 1]]
            stack += [(start + 1, mid), (mid, end)]
    tree = shard.take(order).append_column("position", pa.array(np.arange(len(shard))))
    return tree.append_column("lift", [points[order, -1]]).append_column(
        "radius", pa.array(radii, from_pandas=True)
    )


def build_index(
    vectors: DataFrame, shard_rows: int = 8192, leaf_rows: int = 256
) -> VantagePointIndex:
    """Index each ``embedding`` by ``vec_id``, hash-partitioned on the id into shards of about ``shard_rows`` rows.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null or
    non-finite component. Rows are deduplicated by id, keeping the lexicographically smallest vector. Vectors
    of different dimensions go to separate trees. Other columns are ignored, and empty input gives an empty index.
    """
    valid = _clean_vectors(vectors)
    n_shards = max(1, math.ceil(valid.count() / shard_rows))
    sharded = valid.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)))
    schema = f"{sharded.schema.toDDL()}, position long, lift double, radius double"
    trees = sharded.groupBy("dimensions", "shard").applyInArrow(
        lambda shard: _build_vp_tree(shard, leaf_rows), schema
    )
    return VantagePointIndex(materialize(trees, "vantage-trees"), n_shards)


class BatchKnnSearch:
    """Vectorized search of one tree for a block of queries, tracking the top ``k`` rows per query."""

    def __init__(self, tree: pa.Table, queries: pa.Table, k: int, relaxation: float):
        tree = tree.sort_by("position")
        self._ids = tree["vec_id"].to_numpy()
        self._vectors = _to_matrix(tree)
        self._radii = tree["radius"].to_numpy()
        self._query_ids = queries["vec_id"].to_numpy()
        self._queries = _to_matrix(queries)
        self._k, self._relaxation = k, relaxation
        self._sphere = math.hypot(
            np.linalg.norm(self._vectors[0]), tree["lift"][0].as_py()
        )
        self._largest_score = self._sphere * np.linalg.norm(self._queries, axis=1)
        self._best_scores = np.full((len(queries), k), -np.inf)
        self._best_ids = np.zeros((len(queries), k), np.int64)
        self.comparisons = 0

    def run(self) -> pa.Table:
        all_queries = np.arange(len(self._queries))
        self._descend(0, len(self._ids), all_queries)
        self._backtrack(0, len(self._ids), all_queries, np.ones(len(all_queries), bool))
        query_idx, rank = np.nonzero(self._best_scores > -np.inf)
        columns = (
            self._query_ids[query_idx],
            self._best_ids[query_idx, rank],
            self._best_scores[query_idx, rank],
        )
        return pa.table(list(columns), names=["query_id", "vec_id", "score"])

    def _distance(self, active: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Convert each score to the distance between the lifted row and the query scaled onto the sphere."""
        return self._sphere * np.sqrt(
            np.maximum(2 - 2 * scores / self._largest_score[active], 0)
        )

    def _halves(
        self, start: int, end: int, active: np.ndarray
    ) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
        """Return each child's range, a mask of the queries inside it, and a per-query lower bound on distance."""
        scores = (self._queries[active] * self._vectors[start]).sum(axis=1)
        margin = self._distance(active, scores) - self._radii[start]
        mid = _split_index(start, end)
        return [
            (start + 1, mid, margin < 0, margin),
            (mid, end, ~(margin < 0), -margin),
        ]

    def _descend(self, start: int, end: int, active: np.ndarray) -> None:
        """Route each query to the leaf that contains it to get an initial pruning bound."""
        if np.isnan(self._radii[start]):
            self._compare(start, end, active)
        elif len(active):
            for child_start, child_end, in_child, _ in self._halves(start, end, active):
                self._descend(child_start, child_end, active[in_child])

    def _backtrack(
        self, start: int, end: int, active: np.ndarray, on_descent_path: np.ndarray
    ) -> None:
        """Search the rest of the tree, pruning by the triangle inequality bound scaled by the relaxation factor."""
        if np.isnan(self._radii[start]):
            self._compare(start, end, active[~on_descent_path])
        elif len(active):
            self._compare(start, start + 1, active)
            for child_start, child_end, in_child, lower_bound in self._halves(
                start, end, active
            ):
                search_radius = self._distance(active, self._best_scores[active, -1])
                visit_mask = ~(
                    (lower_bound - _DISTANCE_TOLERANCE * self._sphere)
                    * self._relaxation
                    > search_radius
                )
                self._backtrack(
                    child_start,
                    child_end,
                    active[visit_mask],
                    (on_descent_path & in_child)[visit_mask],
                )

    def _compare(self, start: int, end: int, active: np.ndarray) -> None:
        self.comparisons += len(active) * (end - start)
        scores = self._queries[active] @ self._vectors[start:end].T
        is_self = self._query_ids[active, None] == self._ids[start:end]
        scores[is_self] = -np.inf
        cutoff = self._best_scores[active, -1]
        if end - start > self._k:
            cutoff = np.maximum(
                cutoff, np.partition(scores, -self._k, axis=1)[:, -self._k]
            )
        query_idx, row_idx = np.nonzero(
            (
                scores
                >= (cutoff - _SCORE_TOLERANCE * self._largest_score[active])[:, None]
            )
            & ~is_self
        )
        self._keep_best(active[query_idx], start + row_idx)

    def _keep_best(
        self, query_idx: np.ndarray, row_idx: np.ndarray, batch_size: int = 8192
    ) -> None:
        for start in range(0, len(query_idx), batch_size):
            batch_queries = query_idx[start : start + batch_size]
            batch_rows = row_idx[start : start + batch_size]
            # Matrix product rounding depends on position. Sum each pair in order so equal vectors get equal scores.
            exact_scores = np.cumsum(
                self._queries[batch_queries] * self._vectors[batch_rows], axis=1
            )[:, -1]
            unique_queries = np.unique(batch_queries)
            query_keys = np.append(np.repeat(unique_queries, self._k), batch_queries)
            scores = np.append(self._best_scores[unique_queries], exact_scores)
            ids = np.append(self._best_ids[unique_queries], self._ids[batch_rows])
            order = np.lexsort((ids, -scores, query_keys))
            top_k = order[
                np.searchsorted(query_keys[order], unique_queries)[:, None]
                + np.arange(self._k)
            ]
            self._best_scores[unique_queries], self._best_ids[unique_queries] = (
                scores[top_k],
                ids[top_k],
            )


def nearest_neighbours(
    index: VantagePointIndex,
    queries: DataFrame,
    k: int,
    relaxation: float = 1.0,
    block_rows: int = 2048,
) -> DataFrame:
    """Return each query's top ``k`` rows by inner product: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    A subtree is pruned if its distance lower bound, multiplied by ``relaxation``, cannot improve the result.
    A factor of 1 gives exact search; larger factors make fewer comparisons and may miss neighbours. Use them
    only for vectors of similar norm: one high-norm outlier inflates its shard's sphere, and most neighbours
    are then missed. Scores are always exact, in double precision, and ties go to the smaller ``vec_id``.

    ``queries`` has ``vec_id`` and ``embedding`` and is cleaned as in :func:`build_index`. A query matches
    only vectors of the same dimension, excluding its own id, and returns all candidates if there are
    fewer than ``k``. A task holds one shard and one block of about ``block_rows`` queries at a time.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and relaxation must be at least 1")
    queries = _clean_vectors(queries)
    n_blocks = max(1, math.ceil(queries.count() / block_rows))
    trees = index.rows.withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1)))
    )
    query_blocks = queries.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))
    ).withColumn(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(index.n_shards - 1)))
    )

    def search(tree: pa.Table, block: pa.Table) -> pa.Table:
        if len(tree) and len(block):
            return BatchKnnSearch(tree, block, k, relaxation).run()
        return pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ).empty_table()

    group_keys = ("dimensions", "shard", "block")
    cogrouped = trees.groupBy(*group_keys).cogroup(query_blocks.groupBy(*group_keys))
    candidates = cogrouped.applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
