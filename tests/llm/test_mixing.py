from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.builders import make_df, values
from tests.llm.texts import with_clashing_columns
from wakeline.llm import mixing
from wakeline.llm.mixing import (
    assign_blocks,
    allocate_capped_targets,
    sample_mix,
    plan_mix,
    compute_shard_allocation,
)

SIZED_DOCS_SCHEMA = "doc_id long, source string, size long"


def test_excess_is_redistributed_until_all_targets_are_within_caps():
    sizes = np.array([10, 40, 950, 0])
    weights = np.array([5.0, 2.0, 1.0, 5.0])
    assert allocate_capped_targets(sizes, weights, 1500, 2).tolist() == [
        20,
        80,
        1400,
        0,
    ]
    assert allocate_capped_targets(sizes, weights, 110, 2).tolist() == [20, 60, 30, 0]
    assert allocate_capped_targets(sizes, weights, 9000, 2).tolist() == [
        20,
        80,
        1900,
        0,
    ]


def test_shard_allocation_preserves_quotas_and_matches_global_shuffle_variance():
    quotas = np.array([30_000, 0, 7, 59_993])
    n_shards = 301
    offsets, counts = map(
        np.array,
        zip(
            *(
                compute_shard_allocation(quotas, n_shards, shard, seed=5)
                for shard in range(n_shards)
            )
        ),
    )
    assert (offsets == np.cumsum(counts, axis=0) - counts).all()
    assert (counts.sum(axis=0) == quotas).all()
    assert set(counts.sum(axis=1)) == {299, 300}
    assert counts[:, 0].var() == pytest.approx(299 * 1 / 3 * 2 / 3, rel=0.25)


def test_mix_is_deterministic_and_meets_source_targets_with_whole_documents(
    spark, hostile_spark
):
    rng = Random(8)
    sources = rng.choices(
        ["hot", "é", "Z", None, "unwanted"], weights=[12, 4, 1, 3, 1], k=900
    )
    rows = [
        (doc_id, source, rng.randrange(60)) for doc_id, source in enumerate(sources)
    ]
    rows += [
        (None, "Z", 9),
        (901, "Z", None),
        (902, "mute", 0),
        (903, "Z", 5),
        (903, "Z", 5),
    ]
    weights = {"hot": 1, "é": 1, "Z": 5, None: 0.1, "mute": 1}

    def plan_and_sample(docs):
        plan = plan_mix(docs, weights, budget=0.8, max_repeats=3, block_size=50)
        return plan, sample_mix(docs, plan).collect()

    plan, mixed = plan_and_sample(
        with_clashing_columns(
            make_df(spark, rows, SIZED_DOCS_SCHEMA),
            "shard",
            "epoch",
            "target",
            "_planned",
        )
    )
    source_plans = {source.source: source for source in plan.sources.collect()}
    assert sum(source.target for source in source_plans.values()) == pytest.approx(
        0.8 * sum(r[2] or 0 for r in rows)
    )
    for name, source in source_plans.items():
        assert (
            abs(
                sum(row.size or 0 for row in mixed if row.source == name)
                - source.target
            )
            <= 30
        )
    sample_counts = Counter(row[:3] for row in mixed)
    assert {sample_counts[row] / rows.count(row) for row in rows if row[1] == "Z"} == {
        3
    }
    assert {sample_counts[row] for row in rows if row[1] == "é"} == {1, 2}
    assert {(row.target, row["_planned"]) for row in mixed} == {("mine", "mine")}

    blocks = values(assign_blocks(plan), "source_index", "block")
    assert blocks == [
        (index, block)
        for index, quota in enumerate(plan.quotas)
        for block in range(quota)
    ]
    shard_sizes = Counter(row.shard for row in mixed)
    assert {(row.shard, row.position) for row in mixed} == {
        (shard, position) for shard, n in shard_sizes.items() for position in range(n)
    }
    assert len(shard_sizes) == plan.n_shards

    def index_by_position(sampled_rows: list) -> dict:
        return {
            (row.shard, row.position): (row.doc_id, row.epoch) for row in sampled_rows
        }

    assert index_by_position(
        plan_and_sample(
            make_df(hostile_spark, reversed(rows), SIZED_DOCS_SCHEMA).repartition(5)
        )[1]
    ) == index_by_position(mixed)


def test_rejects_negative_weights_and_too_many_sources(spark, monkeypatch):
    docs = make_df(spark, [(1, "a", 5), (2, "b", 5)], SIZED_DOCS_SCHEMA)
    with pytest.raises(ValueError, match="not negative"):
        plan_mix(docs, {"a": -1})
    monkeypatch.setattr(mixing, "MAX_SOURCES", 1)
    with pytest.raises(ValueError, match="at most 1 sources"):
        plan_mix(docs, {"a": 1})
