"""Predefined ``(spark, data_dir)`` queries that apply each corpus operator to a full table."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.decision_lists import learn_quality_rules
from wakeline.llm.jaccard import jaccard_components
from wakeline.llm.mixing import MixPlan, sample_mix, plan_mix
from wakeline.llm.packing import tokenize_and_split, pack_pieces
from wakeline.llm.perspectives import render_perspectives
from wakeline.llm.shingles import Similarity
from wakeline.llm.site_quality import Site, fit_site_quality
from wakeline.llm.token_files import read_token_files, write_token_files
from wakeline.llm.tokenizing import MAX_CACHED_WORDS, Vocabulary, vocabulary_path
from wakeline.llm.toxicity import fit_toxicity
from wakeline.llm.url_filter import apply_url_rules
from wakeline.llm.vantage_trees import build_index, nearest_neighbours
from wakeline.llm.words import word_count
from wakeline.sources.dataset import table_path
from wakeline.sources.scratch import materialize, new_scratch_path

EOS_TOKEN_ID = 2
SEQUENCE_TOKENS = 4096
SOURCE_WEIGHTS = (5, 2, 1)

# Each rule is (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def site_from_source_and_language() -> Site:
    """Build a site for documents without a URL, using the source as the host and the language as the path."""
    return Site(F.col("source"), F.col("lang"))


def plan_standard_mix(sized_docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the total word count, with weights cycling 5, 2, 1 and at most two epochs per source."""

    def assign_weights(names: Sequence[str | None]) -> list[int]:
        return list(islice(cycle(SOURCE_WEIGHTS), len(names)))

    return plan_mix(sized_docs, assign_weights, budget=1.5, max_repeats=2)


def load_word_vocabulary(
    spark: SparkSession, cache_size: int = MAX_CACHED_WORDS
) -> Vocabulary:
    return Vocabulary(
        spark, vocabulary_path("word_bpe_49k.json"), EOS_TOKEN_ID, cache_size
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability, based on its text and site statistics, and whether it is kept."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    _, scored = fit_site_quality(docs, labels, site_from_source_and_language())
    return scored.select(
        "doc_id", "score", "kept", "evidence", "host_posterior", "path_posterior"
    )


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as entropy-coded token ids, read them back, and return their offsets and checksums."""
    output_dir = new_scratch_path(spark, "tokens")
    vocabulary = Vocabulary(spark, vocabulary_path("byte_bpe_50k.json"), EOS_TOKEN_ID)
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), output_dir, vocabulary
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host and path, the longest matching rule, and whether the page is allowed or blocked."""
    rules = spark.range(1).select(
        F.inline(F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES)))
    )
    classified = apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"),
        rules.toDF("verdict", "host", "path"),
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 20 neighbours by inner product for every 20th vector by id, excluding self-matches."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id % 20 = 0"), 20
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 90% or higher Jaccard similarity of three-word shingles."""
    return jaccard_components(
        read_corpus_table(spark, data_dir, "documents"), Similarity(words=3, percent=90)
    )


def rotated_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation once with each participant as the assistant, including its loss spans."""
    return render_perspectives(read_corpus_table(spark, data_dir, "conversations"))


def packed_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and token id checksum."""
    pieces = tokenize_and_split(
        read_corpus_table(spark, data_dir, "documents"),
        load_word_vocabulary(spark),
        SEQUENCE_TOKENS,
    )
    digests = materialize(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "piece-digests"
    )
    packed = pack_pieces(digests, SEQUENCE_TOKENS)
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with a quarter of the labels held out.

    ``predicted`` uses a fixed threshold of 0.3; ``rejected`` uses the calibrated per-language threshold.
    """
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    scored = fit_toxicity(docs, labels.filter(~is_held_out)).judge(docs)
    flag_cols = {
        "held_out": is_held_out,
        "predicted": (F.col("score") >= 0.3).cast("int"),
        "rejected": F.col("toxic"),
    }
    return scored.withColumns(flag_cols).select(
        "doc_id", "held_out", "score", "predicted", "threshold", "rejected"
    )


def mixed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the standard mix, with the size and target of its source."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count("text").alias("size")
    )
    sized_docs = materialize(
        docs.withColumn("row", F.monotonically_increasing_id()), "sized-documents"
    )
    plan = plan_standard_mix(sized_docs)
    sampled = sample_mix(sized_docs, plan).groupBy("row")
    sampled = sampled.agg(
        F.sum("size").alias("taken"),
        F.sort_array(F.collect_list("shard")).alias("shards"),
    )
    return (
        sized_docs.join(sampled, "row", "left")
        .join(
            plan.sources.withColumnRenamed("source", "name"),
            F.col("source").eqNullSafe(F.col("name")),
        )
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "shards",
        )
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts and whether it passes the base thresholds and rules learned from labels."""
    _, classified = learn_quality_rules(
        *(read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return classified.select("doc_id", *count_cols, "base_failed", "kept", "rule")
