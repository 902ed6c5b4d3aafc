import numpy as np
import pyarrow as pa
import pytest

from tests.builders import make_df, values
from tests.llm.texts import with_clashing_columns
from wakeline.llm.queries import nearest_embeddings
from wakeline.llm.vantage_trees import BatchKnnSearch, build_index, nearest_neighbours
from wakeline.sources.dataset import table_path

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(vectors: dict[int, list[float]], query_ids, k: int) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        query = vectors[query_id]
        candidates = {
            vec_id: vector
            for vec_id, vector in vectors.items()
            if vec_id != query_id and len(vector) == len(query)
        }
        scores = dict(
            zip(
                candidates,
                np.cumsum(np.multiply(list(candidates.values()), query), axis=1)[:, -1],
            )
        )
        top_k_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        neighbours += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k_ids, 1)
        ]
    return neighbours


def test_unrelaxed_search_is_exact_with_ties_mixed_lengths_and_invalid_rows(any_spark):
    rng = np.random.default_rng(1)
    points = (rng.normal(size=(900, 3)) * rng.lognormal(size=(900, 1))).astype(
        np.float32
    )
    points[rng.choice(900, 300, replace=False)] = [9, 9, 9]
    vectors = dict(enumerate(points.tolist())) | {1000: [1.0, 2.0], 1001: [-3.0, 0.0]}
    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 1.0],
        [np.nan, 1.0, 1.0],
        [np.inf, 1.0, 1.0],
    ]
    rows = [
        *vectors.items(),
        *zip(range(2000, 3000, 20), invalid_vectors),
        (None, [99.0] * 3),
        (20, vectors[20]),
    ]
    vectors_df = with_clashing_columns(
        make_df(any_spark, rows, VECTORS_SCHEMA), "shard", "vector", "score"
    )

    index = build_index(vectors_df, shard_rows=400, leaf_rows=8)
    result_df = nearest_neighbours(
        index, vectors_df.filter("vec_id % 20 = 0"), 7, block_rows=20
    )
    assert index.rows.count() == len(vectors)
    assert values(result_df, *result_df.columns) == brute_force_knn(
        vectors, [*range(0, 900, 20), 1000], 7
    )


def test_higher_relaxation_trades_recall_for_fewer_comparisons(spark):
    points = np.random.default_rng(2).normal(size=(4000, 6))
    points = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)
    vectors = dict(enumerate(points.tolist()))
    tree = build_index(
        make_df(spark, vectors.items(), VECTORS_SCHEMA), leaf_rows=8
    ).rows.toArrow()
    queries = pa.table({"vec_id": range(50), "vector": points[:50].tolist()})
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_knn(vectors, range(50), 10)
    }

    def evaluate_search(relaxation: float) -> tuple[int, float]:
        search = BatchKnnSearch(tree, queries, 10, relaxation)
        actual = {(row["query_id"], row["vec_id"]) for row in search.run().to_pylist()}
        return search.comparisons, len(actual & expected) / len(expected)

    (
        (exact_comparisons, exact_recall),
        (relaxed_comparisons, relaxed_recall),
        (aggressive_comparisons, aggressive_recall),
    ) = map(evaluate_search, (1, 1.5, 20))
    assert (
        aggressive_comparisons
        < relaxed_comparisons
        < exact_comparisons
        < 0.5 * 50 * len(points)
    )
    assert aggressive_recall < 0.9 <= relaxed_recall <= exact_recall == 1


@pytest.mark.parametrize("long_vectors", [1, 3])
def test_large_norm_outliers_do_not_reduce_recall(spark, tmp_path, long_vectors):
    points = np.random.default_rng(3).normal(size=(2000, 64))
    points = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)
    points[1 : 1 + long_vectors] *= 4
    vectors = dict(enumerate(points.tolist()))
    make_df(spark, vectors.items(), VECTORS_SCHEMA).write.parquet(
        table_path(str(tmp_path), "embeddings")
    )

    actual = values(
        nearest_embeddings(spark, str(tmp_path)), "query_id", "rank", "vec_id", "score"
    )
    expected = brute_force_knn(vectors, range(0, 2000, 20), 20)
    recall = len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)
    assert recall == 1
    assert actual == expected


def test_rejects_relaxation_below_one():
    with pytest.raises(ValueError, match="at least 1"):
        nearest_neighbours(None, None, 5, relaxation=0.5)
