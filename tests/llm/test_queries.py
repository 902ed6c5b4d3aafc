"""Tests for the corpus queries and pipeline on sample and empty tables."""

import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    VOCABULARY_FILES,
    reference_text_counts,
    make_documents_df,
    reference_token_ids,
    with_clashing_columns,
    words_of,
)
from wakeline.llm import queries, statements
from wakeline.sources.dataset import table_path
from wakeline.sources.scratch import materialize

TABLES = ("documents", "labels", "pages", "embeddings", "conversations")
QUERIES = (
    queries.near_duplicate_components,
    queries.quality_scores,
    queries.token_file_digests,
    queries.url_verdicts,
    queries.nearest_embeddings,
    queries.rotated_chats,
    queries.packed_piece_digests,
    queries.toxicity_scores,
    queries.mixed_words,
    queries.quality_rule_verdicts,
)


@pytest.fixture(scope="module")
def tables(sample_dir):
    return {name: pq.read_table(table_path(sample_dir, name)) for name in TABLES}


def stage_results(spark, sample_dir: str) -> list:
    """Return the pipeline input (with edge-case rows and extra columns) followed by each stage's output."""
    edge_case_df = make_documents_df(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS, 10**6),
            (None, "a nameless page"),
            *[(-1, "a page sent twice")] * 2,
        ],
    )
    docs_df = queries.read_corpus_table(spark, sample_dir, "documents").unionByName(
        edge_case_df, allowMissingColumns=True
    )
    results = [
        with_clashing_columns(docs_df, "score", "size", "shard", "kept", "document")
    ]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], sample_dir), name))
    return [df.toPandas() for df in results]


@pytest.fixture(scope="module")
def futures(spark, sample_dir, tables, tmp_path_factory):
    """Run the queries and pipeline concurrently, since a single query leaves most cores idle."""
    empty_dir = str(tmp_path_factory.mktemp("no-corpus"))
    for name, table in tables.items():
        pq.write_table(table.slice(0, 0), table_path(empty_dir, name))

    def run_query(query, data_dir: str):
        return query(spark, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        yield {
            "stages": pool.submit(stage_results, spark, sample_dir),
            (corpus_pipeline.run, "empty"): pool.submit(
                run_query, corpus_pipeline.run, empty_dir
            ),
            **{query: pool.submit(run_query, query, sample_dir) for query in QUERIES},
            **{
                (query, "empty"): pool.submit(run_query, query, empty_dir)
                for query in QUERIES
            },
        }


@pytest.fixture
def result(futures):
    return lambda query: futures[query].result().to_pandas()


def texts(tables) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in tables["documents"].sort_by("doc_id").to_pylist()
    }


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_empty_result_with_same_schema(futures, query):
    empty_result = futures[query, "empty"].result()
    sample_result = futures[query].result()
    assert (
        len(empty_result),
        empty_result.schema.names,
        empty_result.schema.types,
    ) == (0, sample_result.schema.names, sample_result.schema.types)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(queries.url_verdicts, statements.URL_VERDICTS, id="urls"),
        pytest.param(
            queries.near_duplicate_components,
            statements.NEAR_DUPLICATE_COMPONENTS,
            id="components",
        ),
    ],
)
def test_query_matches_reference_sql(futures, tables, query, statement):
    connection = duckdb.connect()
    for name, table in tables.items():
        connection.register(name, table)
    assert_same_rows(
        futures[query].result(), connection.sql(statement).to_arrow_table()
    )


def test_token_digests_match_reference_tokenizer(result, tables):
    token_ids = [
        reference_token_ids(text, VOCABULARY_FILES[0])
        for text in texts(tables).values()
    ]
    expected = zip(
        texts(tables),
        [0, *accumulate(map(len, token_ids))],
        map(len, token_ids),
        map(checksum, token_ids),
    )
    assert sorted(result(queries.token_file_digests).itertuples(index=False)) == list(
        expected
    )


def test_packed_pieces_match_reference_tokenizer_with_low_padding(result, tables):
    pieces = result(queries.packed_piece_digests)
    token_ids = {
        doc_id: reference_token_ids(text, VOCABULARY_FILES[1])
        for doc_id, text in texts(tables).items()
    }
    assert all(
        checksum(token_ids[p.doc_id][p.start : p.start + p.length]) == p.ids_crc32
        for p in pieces.itertuples()
    )
    assert (
        pieces.length.sum()
        == sum(map(len, token_ids.values()))
        > 0.98 * 4096 * pieces.sequence_id.nunique()
    )


def test_nearest_embeddings_meet_recall_target(result, tables):
    ids = tables["embeddings"]["vec_id"].to_numpy()
    vectors = np.array(tables["embeddings"]["embedding"].to_pylist())
    scores = vectors @ vectors.T - 1e9 * np.eye(len(ids))
    expected = {
        (ids[query_idx], ids[neighbour_idx])
        for query_idx in np.flatnonzero(ids % 20 == 0)
        for neighbour_idx in scores[query_idx].argsort()[-20:]
    }
    actual = result(queries.nearest_embeddings)
    assert len(actual) == len(expected)
    assert len(set(zip(actual.query_id, actual.vec_id)) & expected) >= 0.9 * len(
        expected
    )


def test_each_non_system_turn_contributes_to_loss_exactly_once(result, tables):
    loss_texts = [
        m["content"]
        for messages in result(queries.rotated_chats).messages
        for m in messages
        if m["loss"]
    ]
    assert sorted(loss_texts) == sorted(
        tables["conversations"].to_pandas().query("role != 'system'").text
    )


def test_toxicity_is_predicted_for_held_out_documents(result, tables):
    scored = result(queries.toxicity_scores)
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scored.doc_id
    ]
    assert (scored.predicted == (scored.score >= 0.3)).all()
    held_out = scored[scored.held_out].merge(tables["labels"].to_pandas())
    assert (held_out.predicted != held_out.toxic).sum() <= 0.6 * held_out.toxic.sum()


def test_both_quality_filters_match_labels(result, tables):
    scored = result(queries.quality_scores).merge(tables["labels"].to_pandas())
    assert (scored.kept == scored.quality).mean() >= 0.99
    rule_results = result(queries.quality_rule_verdicts)
    assert dict(zip(rule_results.doc_id, rule_results.n_repeat_words)) == {
        doc_id: reference_text_counts(text)["n_repeat_words"]
        for doc_id, text in texts(tables).items()
    }
    rule_results = rule_results[~rule_results.base_failed].merge(
        tables["labels"].to_pandas()
    )
    assert (rule_results.kept == rule_results.quality).mean() >= 0.99


def test_mixture_is_within_half_a_document_of_each_source_target(result, tables):
    mixed = result(queries.mixed_words).merge(tables["documents"].to_pandas())
    assert list(mixed["size"]) == [len(words_of(text)) for text in mixed.text]
    assert set(mixed.taken / mixed["size"]) <= {0, 1, 2}
    source_stats = mixed.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(1.5 * mixed["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()


def test_each_stage_processes_previous_stage_output(futures, tables):
    input_df, non_toxic_df, quality_df, deduplicated_df, mixed_df, pieces_df = futures[
        "stages"
    ].result()
    labels_df = tables["labels"].to_pandas()
    for stage_df in (non_toxic_df, quality_df, deduplicated_df, mixed_df):
        assert list(stage_df.columns) == list(input_df.columns)
        assert (stage_df[["score", "size", "shard", "kept", "document"]] == "mine").all(
            axis=None
        )
    assert (
        labels_df.doc_id.isin(non_toxic_df.doc_id) != labels_df.toxic
    ).mean() >= 0.97
    assert (
        labels_df.doc_id.isin(quality_df.doc_id)
        == (labels_df.quality > labels_df.toxic)
    ).mean() >= 0.97
    assert (
        not deduplicated_df[deduplicated_df.text.map(words_of).map(bool)]
        .text.duplicated()
        .any()
    )
    assert 0.7 * len(quality_df) < len(deduplicated_df) < quality_df.text.nunique()
    assert set(Counter(mixed_df.doc_id.dropna()).values()) == {1, 2}
    assert pieces_df.length.sum() == sum(
        len(reference_token_ids(text, VOCABULARY_FILES[1])) for text in mixed_df.text
    )


def test_pipeline_handles_empty_corpus(futures):
    assert len(futures[corpus_pipeline.run, "empty"].result()) == 0
