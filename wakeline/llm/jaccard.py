"""Exact Jaccard self-join on word shingles, using the size-aware algorithm (Deng, Tao and Li 2018).

Similar sets share at least two prefix entries. Small sets enumerate all two-entry subsets of their prefix
and are joined on those subsets. Large sets have too many subsets, so they scan the posting list of each
entry and keep the sets that appear at least twice. The size threshold between small and large is chosen to
minimize the total number of rows generated.

Candidate pairs are generated only from short posting lists. Sets whose matches are not guaranteed to be
found there are verified in groups derived from their long posting lists. As a result, no list is truncated
and no long list is expanded into all its pairs. Identical texts are deduplicated before the join.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.frames import unique_column_name, materialize_lookup
from wakeline.llm.shingles import (
    PREFIX_OVERLAP,
    PrefixRule,
    Similarity,
    shingle_set,
    size_and_prefix,
)
from wakeline.llm.verification import (
    MAX_SETS_PER_BLOCK,
    all_links,
    build_spanning_edges,
)
from wakeline.operators.graphs import connected_components
from wakeline.sources.scratch import materialize


@dataclass(frozen=True)
class JoinTuning:
    """Performance settings for the join. They never affect its result.

    ``sketch_cells`` is the number of counters used to rank shingles by frequency. The sketch resolves count
    differences of about the square root of the shingles per counter, so very large corpora run faster with
    more counters. ``boundary`` sets the maximum size of a small set, overriding the cost-based threshold.
    """

    sketch_cells: int = 1 << 22
    short_list: int = 16
    block_sets: int = MAX_SETS_PER_BLOCK
    boundary: int | None = None


def _text_hash() -> Column:
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def _build_distinct_sets(docs: DataFrame, rule: PrefixRule) -> DataFrame:
    """Return one row per distinct text: ``text_key``, ``set_id``, min ``doc_id``, ``n_rows``, ``size``, ``prefix``."""
    sets = (
        docs.select("doc_id", _text_hash().alias("text_key"), "text")
        .select("doc_id", "text_key", size_and_prefix("text", rule).alias("set"))
        .groupBy("text_key")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("n_rows"),
            F.first("set").alias("set"),
        )
        .select(
            "text_key",
            F.monotonically_increasing_id().alias("set_id"),
            "doc_id",
            "n_rows",
            "set.*",
        )
    )
    return materialize(sets, "shingle-prefixes")


def _build_shared_posting_lists(sets: DataFrame, keys: Column) -> DataFrame:
    """Return the postings of all keys shared by multiple sets, each with the statistics of its posting list."""
    postings = sets.filter("size > 0").select(
        "set_id", "size", F.explode(keys).alias("key")
    )
    list_stats = postings.groupBy("key").agg(
        F.count("*").alias("length"),
        F.min("set_id").alias("first_set"),
        F.max("size").alias("largest"),
    )
    return materialize(
        postings.join(materialize(list_stats.filter("length > 1"), "lists"), "key"),
        "list-entries",
    )


def _prefix_subsets(rule: PrefixRule) -> Column:
    def hash_pairs(entry: Column, index: Column) -> Column:
        return F.transform(
            F.slice("prefix", 1, index), lambda previous: F.xxhash64(previous, entry)
        )

    minimal_prefix = F.slice(
        "prefix", 1, rule.lacking(F.col("size")).cast("int") + PREFIX_OVERLAP
    )
    return F.flatten(F.transform(minimal_prefix, hash_pairs))


def choose_size_threshold(
    sets: DataFrame, postings: DataFrame, rule: PrefixRule, tuning: JoinTuning
) -> int:
    """Return the set size at which switching from subset enumeration to list scans generates the fewest rows.

    Scanning a short posting list costs one row per other set in it, and a long list one row per block of sets.
    The driver collects one row per prefix length, at most the square root of the corpus length in total.
    """
    length = F.col("length")
    prefix_len = rule.lacking(F.col("size")) + PREFIX_OVERLAP
    scan_cost = F.when(length <= tuning.short_list, length - 1).otherwise(
        F.ceil(length / tuning.block_sets)
    )
    savings = postings.select("size", scan_cost.alias("saved")).union(
        sets.select("size", -prefix_len * (prefix_len - 1) / 2)
    )
    rows = sorted(
        savings.groupBy(prefix_len).agg(F.max("size"), F.sum("saved")).collect()
    )
    sizes = [0, *(row[1] for row in rows)]
    cumulative_savings = [0, *accumulate(row[2] for row in rows)]
    # Sets with a padded prefix are always treated as small, because they all share the padding's posting list.
    return max(
        sizes[cumulative_savings.index(max(cumulative_savings))],
        100 // rule.similarity.percent,
    )


def _build_candidate_groups(
    postings: DataFrame,
    min_overlap: int,
    size_threshold: int,
    max_skipped: Column,
    percent: int,
    max_short_length: int,
) -> DataFrame:
    """Group each set larger than ``size_threshold`` with all smaller sets that could be similar to it."""
    postings = postings.filter(F.col("largest") > size_threshold)
    short_lists = postings.filter(F.col("length") <= max_short_length).select(
        "key", F.struct("size", "set_id").alias("set")
    )
    larger, smaller = F.col("set"), F.col("partner")
    short_list_groups = (
        short_lists.filter(larger["size"] > size_threshold)
        .join(short_lists.toDF("key", "partner"), "key")
        .filter(
            (smaller < larger) & (100 * smaller["size"] >= percent * larger["size"])
        )
        .groupBy("set", "partner")
        .count()
        .filter(F.col("count") >= min_overlap)
        .groupBy("set")
        # The collected array is bounded: at most one short list per prefix entry or subset.
        .agg(
            F.min(smaller)["set_id"].alias("group"),
            F.collect_list(smaller).alias("partners"),
        )
        .select("group", F.inline(F.array_append("partners", larger)))
    )
    long_lists = (
        postings.filter(F.col("length") > max_short_length)
        .withColumn("n_crowded", F.count("*").over(Window.partitionBy("set_id")))
        .filter(F.col("n_crowded") > max_skipped)
    )
    return short_list_groups.unionByName(
        long_lists.select(F.col("first_set").alias("group"), "size", "set_id")
    )


def _generate_candidates(
    docs: DataFrame, similarity: Similarity, tuning: JoinTuning
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the distinct sets, candidate groups covering every similar pair, and the group members' shingles."""
    rule = PrefixRule.for_corpus(docs, similarity, tuning.sketch_cells)
    sets = _build_distinct_sets(docs, rule)
    postings = _build_shared_posting_lists(sets, F.col("prefix"))
    size_threshold = (
        choose_size_threshold(sets, postings, rule, tuning)
        if tuning.boundary is None
        else tuning.boundary
    )
    subset_postings = _build_shared_posting_lists(
        sets.filter(F.col("size") <= size_threshold), _prefix_subsets(rule)
    )
    min_match_size = F.col("size") - rule.lacking(F.col("size"))
    limits = (similarity.percent, tuning.short_list)
    small_set_groups = _build_candidate_groups(subset_postings, 1, 0, F.lit(0), *limits)
    large_set_groups = _build_candidate_groups(
        postings, PREFIX_OVERLAP, size_threshold, rule.spare(min_match_size), *limits
    )
    members = materialize(
        small_set_groups.union(large_set_groups).distinct(), "candidate-groups"
    )

    candidate_ids = sets.join(members, "set_id", "left_semi").select(
        "set_id", "text_key", F.col("doc_id").alias("first_id")
    )
    is_representative = (_text_hash() == F.col("text_key")) & F.col(
        "doc_id"
    ).eqNullSafe(F.col("first_id"))
    texts = docs.select("doc_id", "text").join(
        materialize_lookup(candidate_ids, "candidate-ids"), is_representative
    )
    texts = texts.select("set_id", "text").dropDuplicates(["set_id"])
    shingles = texts.select(
        "set_id", shingle_set("text", similarity.words).alias("shingles")
    )
    return sets, members, materialize(shingles, "candidate-sets")


def _find_text_components(
    docs: DataFrame, similarity: Similarity, tuning: JoinTuning
) -> DataFrame:
    """Return the distinct texts with their ``component_id``; ``leads`` marks each component's representative."""
    sets, members, shingles = _generate_candidates(docs, similarity, tuning)
    edges = build_spanning_edges(
        members, shingles, similarity.percent, tuning.block_sets
    )
    components = connected_components(edges).select(
        F.col("node").alias("set_id"), "component"
    )
    components = materialize(
        components.join(sets.select("set_id", "doc_id", "text_key"), "set_id"),
        "linked-texts",
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    representatives = materialize(
        components.groupBy("component").agg(F.min(sort_key).alias("leader")), "leaders"
    )
    representative = F.coalesce("leader", sort_key)
    return sets.join(
        components.join(representatives, "component").select("set_id", "leader"),
        "set_id",
        "left",
    ).select(
        "text_key",
        "doc_id",
        "n_rows",
        "size",
        representative["doc_id"].alias("component_id"),
        (representative["text_key"] == F.col("text_key")).alias("leads"),
    )


def jaccard_components(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    tuning: JoinTuning = JoinTuning(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A text that is null or has no words has no shingles, matches nothing and forms its own component.
    Texts are never truncated, and duplicate rows are preserved. A row with a null id is matched like any
    other but never supplies the component id, so a component of only such rows has a null id. Other columns
    are ignored, and empty input returns no rows.
    """
    texts = _find_text_components(docs, similarity, tuning).select(
        "text_key", "size", "component_id"
    )
    joined = docs.select("doc_id", _text_hash().alias("text_key")).join(
        texts, "text_key"
    )
    component_id = F.when(F.col("size") > 0, F.col("component_id")).otherwise(
        F.col("doc_id")
    )
    return joined.select(
        "doc_id", F.col("size").alias("n_shingles"), component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    tuning: JoinTuning = JoinTuning(),
) -> DataFrame:
    """Keep the row with the smallest id in each of the :func:`jaccard_components`, preserving all columns.

    Ties are broken by the smaller text hash, then arbitrarily. Rows without words are always kept.
    """
    texts = _find_text_components(docs, similarity, tuning)
    duplicates = texts.filter("size > 0 AND (n_rows > 1 OR NOT leads)").select(
        "text_key", "doc_id", "leads"
    )
    match_col = unique_column_name(docs, "verdict")
    key_col = unique_column_name(docs, "key")
    duplicates = materialize_lookup(duplicates, "duplicates").select(
        F.col("text_key").alias(key_col), F.struct("*").alias(match_col)
    )
    joined = docs.join(duplicates, _text_hash() == F.col(key_col), "left")
    match = F.col(match_col)
    representatives = joined.filter(
        match["leads"] & F.col("doc_id").eqNullSafe(match["doc_id"])
    )
    return (
        joined.filter(match.isNull())
        .union(representatives.dropDuplicates([key_col]))
        .drop(key_col, match_col)
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    tuning: JoinTuning = JoinTuning(),
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping from each document to its text's representative.

    A text is represented by its smallest id. The pairs have ``doc_a``, ``doc_b`` and the sizes of their
    ``intersection`` and ``union``; the mapping has ``doc_id`` and ``representative``. Edge cases are handled
    as in :func:`jaccard_components`. Prefer that function for large clusters of near-duplicates, where the
    number of pairs grows quadratically.
    """
    sets, members, shingles = _generate_candidates(docs, similarity, tuning)
    pairs = all_links(members, shingles, similarity.percent, tuning.block_sets)
    doc_ids = sets.select("set_id", "doc_id")
    pairs = pairs.join(doc_ids.toDF("src", "one"), "src").join(
        doc_ids.toDF("dst", "other"), "dst"
    )
    sorted_ids = F.array_sort(F.array("one", "other"))
    representatives = sets.select("text_key", F.col("doc_id").alias("representative"))
    membership = (
        docs.select("doc_id", _text_hash().alias("text_key"))
        .join(representatives, "text_key")
        .drop("text_key")
    )
    return (
        pairs.select(
            sorted_ids[0].alias("doc_a"),
            sorted_ids[1].alias("doc_b"),
            "intersection",
            "union",
        ),
        membership,
    )
