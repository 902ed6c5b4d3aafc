"""Pipeline from raw documents to packed training sequences: three filters, source mixing and packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing ``labels``. All
but the last preserve their input columns, regardless of name. Null and empty texts, null ids and duplicate
rows are handled as documented by each stage's operator, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.jaccard import drop_near_duplicates
from wakeline.llm.mixing import sample_mix
from wakeline.llm.packing import tokenize_and_split, pack_pieces
from wakeline.llm.queries import (
    SEQUENCE_TOKENS,
    plan_standard_mix,
    read_corpus_table,
    site_from_source_and_language,
    load_word_vocabulary,
)
from wakeline.llm.shingles import Similarity
from wakeline.llm.site_quality import fit_site_quality
from wakeline.llm.toxicity import fit_toxicity
from wakeline.llm.words import word_count
from wakeline.session import with_settings
from wakeline.sources.scratch import new_scratch_path, scratch_scope

SMALL_BATCH_CONFIG = {
    # Spark's default batches of thousands of rows hold tens of megabytes of text in both the JVM and Python at once.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": 128,
    # Parquet estimates page size from previous rows, so long rows after short ones produce oversized pages.
    # Their compression buffers are allocated off-heap and pooled for the lifetime of the executor.
    "parquet.page.size.row.check.min": 8,
    "parquet.page.size.row.check.max": 32,
    "parquet.block.size": 32 << 20,
}
WORD_CACHE_SIZE = 400_000


def _select_with_document_struct(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` plus the original row as a ``document`` struct, so operator output cannot overwrite it."""
    return docs.select(*input_cols, F.struct("*").alias("document"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    docs = with_settings(docs, SMALL_BATCH_CONFIG)
    model = fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    return (
        model.judge(_select_with_document_struct(docs, "text", "lang"))
        .filter("NOT toxic")
        .select("document.*")
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality based on their text, source and language."""
    docs = with_settings(docs, SMALL_BATCH_CONFIG)
    model, _ = fit_site_quality(
        docs,
        read_corpus_table(spark, sf_dir, "labels"),
        site_from_source_and_language(),
    )
    return (
        model.score(_select_with_document_struct(docs, "text", "source", "lang"))
        .filter("kept")
        .select("document.*")
    )


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping the smallest id per connected component."""
    return drop_near_duplicates(
        with_settings(docs, SMALL_BATCH_CONFIG), Similarity(words=5, percent=80)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the standard source mix in shuffled order. A document appears once for each time it is sampled."""
    docs = with_settings(docs, SMALL_BATCH_CONFIG)
    sized_docs = _select_with_document_struct(docs, "doc_id", "source").withColumn(
        "size", word_count("document.text")
    )
    return sample_mix(sized_docs, plan_standard_mix(sized_docs)).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize, split and pack documents, returning one row per piece with its token ids, sequence id and offset."""
    pieces = tokenize_and_split(
        with_settings(docs, SMALL_BATCH_CONFIG),
        load_word_vocabulary(spark, WORD_CACHE_SIZE),
        SEQUENCE_TOKENS,
    )
    packed = pack_pieces(pieces, SEQUENCE_TOKENS)
    return packed.select(
        "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to shared storage and then freeing its scratch tables."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
