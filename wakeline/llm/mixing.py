"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

1. Each source gets a target size proportional to its weight, capped by a repeat limit.
2. Its documents are ordered pseudo-randomly, repeated for each epoch, and cut off at the document
   boundary nearest the target. The selected range is divided into an exact quota of blocks.
3. A binary tree over the output shards splits the quotas. Each node assigns its left child a multivariate
   hypergeometric sample of its blocks, just as a global shuffle of all blocks would (Sanders et al. 2018).
   A node's sample depends only on the seed, so each shard computes its allocation without coordination.
4. A shard's allocation from a source is a range of draw indices, which a permutation maps to disjoint
   blocks. Their documents are shuffled within the shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.frames import (
    unique_column_name,
    materialize_lookup,
    deterministic_uniform,
    with_exclusive_running_total,
)
from wakeline.sources.scratch import materialize

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]

MAX_SOURCES = 100_000
MIN_SHARDS = 64
# NumPy's sampler requires fewer than a billion items, so the block size grows if a mix would exceed this count.
_MAX_BLOCKS = 900_000_000


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a mix. ``sources`` has one row per source, at most ``MAX_SOURCES``, and a broadcast hint.

    Its columns are ``source``, ``source_index``, ``source_size``, ``target``, ``quota`` (block count),
    ``epochs`` (full passes over the source) and ``last_draw`` (cutoff of the partial epoch, if any).
    """

    sources: DataFrame
    quotas: np.ndarray
    n_shards: int
    seed: int


def allocate_capped_targets(
    sizes: np.ndarray, weights: np.ndarray, total: float, max_repeats: float
) -> np.ndarray:
    """Allocate ``total`` by weight, capping each source at ``max_repeats`` epochs and redistributing the excess."""
    limits = max_repeats * sizes.astype(float)
    capped = np.zeros(len(sizes), bool)
    while True:
        uncapped_weight = weights[~capped].sum()
        shares = (
            (total - limits[capped].sum()) * weights / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        targets = np.where(capped, limits, shares)
        if not (targets > limits).any():
            return targets
        capped |= targets > limits


def compute_shard_allocation(
    quotas: np.ndarray, n_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse the splitting tree to ``shard`` and return its first draw index and block count for each source."""
    total = int(quotas.sum())
    first_draws = np.zeros_like(quotas)
    counts = quotas
    low, high = 0, n_shards
    while high - low > 1:
        middle = (low + high) // 2
        n_left = total * middle // n_shards - total * low // n_shards
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(counts, n_left)
        if shard < middle:
            high, counts = middle, left_counts
        else:
            low = middle
            first_draws = first_draws + left_counts
            counts = counts - left_counts
    return first_draws, counts


def _block_permutations(quotas: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a stride and shift per source such that ``(stride * draw + shift) % quota`` permutes its blocks."""
    strides, shifts = np.random.default_rng(seed).integers(1, 1 << 31, (2, len(quotas)))
    while (has_common_factor := np.gcd(strides, np.maximum(quotas, 1)) > 1).any():
        strides += has_common_factor
    return strides, shifts


def assign_blocks(plan: MixPlan) -> DataFrame:
    """Assign a ``shard`` to every ``block`` of every ``source_index``."""
    quotas = plan.quotas
    n_shards = plan.n_shards
    seed = plan.seed

    def generate_assignments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        strides, shifts = _block_permutations(quotas, seed)
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            first_draws, counts = compute_shard_allocation(
                quotas, n_shards, shard, seed
            )
            source_indices = np.repeat(np.arange(len(quotas)), counts)
            draws = (
                np.arange(len(source_indices))
                + (first_draws - np.cumsum(counts) + counts)[source_indices]
            )
            blocks = (
                strides[source_indices] * draws + shifts[source_indices]
            ) % quotas[source_indices]
            yield pa.record_batch(
                {
                    "source_index": source_indices,
                    "block": blocks,
                    "shard": np.full(len(source_indices), shard),
                }
            )

    shards = plan.sources.sparkSession.range(n_shards if quotas.any() else 0)
    return shards.mapInArrow(
        generate_assignments, "source_index long, block long, shard long"
    )


def _non_negative_size() -> Column:
    return F.greatest(F.col("size").cast("long"), F.lit(0))


def _sampling_key(seed: int) -> Column:
    return deterministic_uniform("doc_id", _non_negative_size(), F.lit(seed))


def _with_partial_epoch_cutoffs(sources: DataFrame, doc_sizes: DataFrame) -> DataFrame:
    """Add each source's partial-epoch cutoff: the key of the last document whose midpoint is within the target."""
    remainder = F.col("target") - F.col("epochs") * F.col("source_size")
    remainders = sources.select(
        F.col("source").alias("name"), "source_index", remainder.alias("remainder")
    )
    joined = doc_sizes.join(
        F.broadcast(remainders.filter("remainder > 0")),
        F.col("source").eqNullSafe(F.col("name")),
    )
    cutoffs = (
        with_exclusive_running_total(
            joined, "before", "source_index", F.col("draw"), F.col("size")
        )
        .filter(F.col("before") + F.col("size") / 2 <= F.col("remainder"))
        .groupBy("source_index")
        .agg(F.max("draw").alias("last_draw"))
    )
    return sources.join(F.broadcast(cutoffs), "source_index", "left")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 1,
    block_size: int = 1 << 12,
    shard_size: int = 1 << 22,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the total ``size`` of ``docs``, which must also have ``doc_id`` and ``source``.

    ``weights`` maps each source to its weight, defaulting to 0. It may also be a function that takes all
    source names, in code point order with null last, and returns their weights. No document is sampled more
    than ``max_repeats`` times, even if that leaves part of the budget unused. Documents are never split, so
    a source deviates from its target by at most half a document.

    A null source is treated as a separate source, and a null or negative size as 0. Rows with the same id and
    size are counted separately but sampled together, like one larger document. More than ``MAX_SOURCES``
    sources raise ``ValueError``, because every tree node stores a count per source.
    """
    doc_sizes = docs.groupBy("source", _sampling_key(seed).alias("draw")).agg(
        F.sum(_non_negative_size()).alias("size")
    )
    doc_sizes = materialize(doc_sizes, "document-sizes")
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("size"))
    totals = totals.orderBy(F.asc_nulls_last("source")).limit(MAX_SOURCES + 1).toArrow()
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"A mix takes at most {MAX_SOURCES} sources; group them first")
    names = totals["source"].to_pylist()
    sizes = totals["size"].to_numpy()
    weights = np.array(
        (
            weights(names)
            if callable(weights)
            else [weights.get(name, 0) for name in names]
        ),
        float,
    )
    if not (np.isfinite(weights) & (weights >= 0)).all():
        raise ValueError("Weights must be finite and not negative")

    targets = allocate_capped_targets(sizes, weights, budget * sizes.sum(), max_repeats)
    quotas = np.ceil(targets / max(block_size, targets.sum() / _MAX_BLOCKS)).astype(
        np.int64
    )
    sources = {
        "source": totals["source"],
        "source_index": np.arange(len(names)),
        "source_size": sizes,
        "target": targets,
        "quota": quotas,
        "epochs": (targets // np.maximum(sizes, 1)).astype(np.int64),
    }
    sources = _with_partial_epoch_cutoffs(
        docs.sparkSession.createDataFrame(pa.table(sources)), doc_sizes
    )
    n_shards = max(MIN_SHARDS, math.ceil(targets.sum() / shard_size))
    return MixPlan(
        F.broadcast(materialize(sources, "mix-sources")), quotas, n_shards, seed
    )


def sample_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return one row per sampled copy of a document, with its ``epoch``, ``shard`` and ``position`` in the shard.

    The output is deterministic, partitioned by shard and sorted by shard and position. Other columns are
    preserved, except that the three output columns are overwritten. A source with a target of 0 yields no rows.
    """
    plan_col = unique_column_name(docs, "planned")
    assignment_col = unique_column_name(docs, "placed")
    source_plan = F.col(plan_col)
    assignment = F.col(assignment_col)
    sampling_key = _sampling_key(plan.seed)
    n_copies = source_plan["epochs"] + F.coalesce(
        sampling_key <= source_plan["last_draw"], F.lit(False)
    ).cast("long")
    sampled = docs.join(
        plan.sources.select(F.struct("*").alias(plan_col)),
        F.col("source").eqNullSafe(source_plan["source"]),
    ).withColumn(
        "epoch", F.explode(F.when(n_copies > 0, F.sequence(F.lit(0), n_copies - 1)))
    )
    total_epochs = source_plan["epochs"] + F.coalesce(
        source_plan["last_draw"], F.lit(0)
    )
    block = F.least(
        F.floor(
            F.try_divide(F.col("epoch") + sampling_key, total_epochs)
            * source_plan["quota"]
        ),
        source_plan["quota"] - 1,
    )
    blocks = materialize_lookup(assign_blocks(plan), "mix-blocks").select(
        F.struct("*").alias(assignment_col)
    )
    sort_keys = (F.xxhash64(sampling_key, "epoch"), "doc_id", "epoch")
    return (
        sampled.join(
            blocks,
            (source_plan["source_index"] == assignment["source_index"])
            & (block == assignment["block"]),
        )
        .withColumn("shard", assignment["shard"])
        .drop(plan_col, assignment_col)
        .repartition("shard")
        .withColumn(
            "position",
            F.row_number().over(Window.partitionBy("shard").orderBy(*sort_keys)) - 1,
        )
        .sortWithinPartitions("shard", "position")
    )
