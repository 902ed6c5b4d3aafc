"""Graph algorithms over edge tables with integer ``src`` and ``dst`` columns.

Each iteration is materialized to shared storage, which truncates the query plan and lets an
iteration that loses an executor recover from the previous one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.batches import rebatch_by_size
from wakeline.sources.scratch import materialize, materialize_with_aggregate

# Maximum number of edges a task holds in memory at once.
EDGES_PER_CHUNK = 1_000_000


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch], chunk_edges: int
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node it is connected to within a chunk of edges."""
    for edges in rebatch_by_size(batches, chunk_edges):
        nodes, ranks = (
            np.concatenate([edges[f"{end}{suffix}"] for end in ("src", "dst")])
            for suffix in ("", "_rank")
        )
        ranks, first_index, inverse = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        src, dst = np.split(inverse, 2)
        root = np.arange(len(ranks))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch(
            {
                "node": nodes[first_index],
                "root": nodes[first_index][root],
                "rank": ranks[root],
            }
        )


def connected_components(
    edges: DataFrame, chunk_edges: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return each ``node`` with its ``component`` (the component's lowest node ID) and ``component_size``.

    Isolated nodes need a self-loop to be included.

    Uses randomized contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): each iteration ranks the nodes by a new one-to-one hash and merges each into its
    lowest-ranked neighbour, so the iteration count is logarithmic in the node count even on long chains.
    A task contracts whole paths locally, and a high-degree node's edges may be spread over many tasks.
    """
    remaining = edges.select(F.col("src").cast("long"), F.col("dst").cast("long"))
    root_mappings = []
    for iteration in count():
        ranks = {
            f"{end}_rank": F.xxhash64(F.lit(iteration), end) for end in ("src", "dst")
        }
        remaining = remaining if iteration else materialize(remaining, "edges")
        roots = materialize(
            _symmetrize_edges(remaining)
            .hint("rebalance", "src")
            .withColumns(ranks)
            .mapInArrow(
                partial(_find_local_components, chunk_edges=chunk_edges),
                "node long, root long, rank long",
            )
            .groupBy("node")
            .agg(F.min_by("root", "rank").alias("root")),
            "roots",
        )
        root_mappings.append(roots)
        for end in ("src", "dst"):
            remaining = (
                remaining.join(roots.toDF(end, "root"), end)
                .drop(end)
                .withColumnRenamed("root", end)
            )
        contracted = remaining.filter("src != dst").selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        )
        remaining, edge_count = materialize_with_aggregate(
            contracted.distinct(), "edges", F.count("*")
        )
        if not edge_count:
            break

    members = root_mappings.pop()
    for mapping in reversed(root_mappings):
        resolved = mapping.join(members.toDF("root", "final"), "root", "left")
        members = materialize(
            resolved.selectExpr("node", "coalesce(final, root) AS root"), "members"
        )
    components = members.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return members.join(materialize(components, "components"), "root").drop("root")


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each ``node`` reachable over undirected edges from any node in ``sources``.

    ``hop_count`` is the shortest distance to a source, and ``source`` is the lowest source ID at that distance.
    Uses breadth-first search, where an already visited neighbour can only be in the last two frontiers.
    """
    symmetric_edges = materialize(_symmetrize_edges(edges), "links")
    frontier = sources.selectExpr("node", "0 AS hop_count", "node AS source").distinct()
    frontiers = []
    for hop_count in count(1):
        frontier, frontier_size = materialize_with_aggregate(
            frontier, "layer", F.count("*")
        )
        frontiers.append(frontier)
        if not frontier_size:
            break
        frontier = (
            symmetric_edges.join(frontier.selectExpr("node AS src", "source"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.lit(hop_count).alias("hop_count"), F.min("source").alias("source"))
            .join(
                reduce(DataFrame.union, frontiers[-2:]).select("node"),
                "node",
                "left_anti",
            )
        )
    return reduce(DataFrame.union, frontiers)


def _propagate_local_scores(
    batches: Iterator[pa.RecordBatch],
    damping: float,
    tolerance: float,
    chunk_edges: int,
) -> Iterator[pa.RecordBatch]:
    """Push residuals (``waiting``) along a chunk's edges, continuing through nodes whose out-edges are all local."""
    for edges in rebatch_by_size(batches, chunk_edges):
        nodes, inverse = np.unique(
            np.concatenate([edges["src"], edges["dst"]]), return_inverse=True
        )
        src, dst = np.split(inverse, 2)
        damped_weights = damping * edges["share"].to_numpy()
        is_local = np.zeros(len(nodes), dtype=bool)
        is_local[src] = np.bincount(src)[src] == edges["out_degree"].to_numpy()
        contributions = damped_weights * edges["waiting"].to_numpy()
        threshold = tolerance * contributions.sum()
        received = np.zeros(len(nodes))
        while contributions.sum() > threshold:
            incoming = np.bincount(dst, contributions, len(nodes))
            received += incoming
            contributions = damped_weights * (incoming * is_local)[src]
        yield pa.record_batch(
            {"node": nodes, "score": received, "waiting": received * ~is_local}
        )


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    chunk_edges: int = EDGES_PER_CHUNK,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` over directed edges with a positive ``weight``.

    Every node starts with a score of 1 and propagates what it receives, with damping, until the relative
    residual is within ``tolerance``. A dangling node would distribute its score uniformly, which scales
    all scores equally, so normalizing by their sum accounts for it. Every iteration reads ``edges``,
    so it should be materialized.
    """
    outgoing = edges.groupBy("src").agg(
        F.sum("weight").alias("out_weight"), F.count("*").alias("out_degree")
    )
    transitions = edges.join(outgoing, "src").selectExpr(
        "src", "dst", "weight / out_weight AS share", "out_degree"
    )
    num_partitions = edges.count() // chunk_edges + 1
    propagate = partial(
        _propagate_local_scores,
        damping=damping,
        tolerance=tolerance,
        chunk_edges=chunk_edges,
    )
    scores = nodes.selectExpr("node", "1D AS score", "1D AS waiting")
    relative_residual = 1.0
    while relative_residual > tolerance:
        contributions = (
            transitions.join(
                scores.filter("waiting > 0").selectExpr("node AS src", "waiting"), "src"
            )
            .repartition(num_partitions, "src")
            .mapInArrow(propagate, "node long, score double, waiting double")
        )
        scores, relative_residual = materialize_with_aggregate(
            scores.withColumn("waiting", F.lit(0.0))
            .unionByName(contributions)
            .groupBy("node")
            .agg(F.sum("score").alias("score"), F.sum("waiting").alias("waiting")),
            "scores",
            F.expr("coalesce(sum(waiting) / sum(score), 0)"),
        )
    return scores.select(
        "node", (F.col("score") / scores.agg(F.sum("score")).scalar()).alias("score")
    )
