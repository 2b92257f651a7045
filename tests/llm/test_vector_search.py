import math

import numpy as np
import pytest
from pyspark.sql.functions import avg

from sunledger.llm import queries
from sunledger.llm.routing import partition_graph, build_knn_graph
from sunledger.llm.vector_search import IndexConfig, VectorIndex
from tests.llm.corpus import EMBEDDINGS, table
from tests.tables import read_rows


def brute_force(rows, k):
    ids = np.array([row["vec_id"] for row in rows])
    vectors = np.array([row["embedding"] for row in rows], np.float64)
    for query_id, query in zip(ids[ids % 20 == 0], vectors[ids % 20 == 0]):
        scores = np.cumsum(vectors * query, axis=1)[:, -1]
        top_k = [idx for idx in np.lexsort((ids, -scores)) if ids[idx] != query_id][:k]
        yield from (
            (query_id, rank, ids[idx], scores[idx]) for rank, idx in enumerate(top_k, 1)
        )


def recall(result_df, rows, k):
    expected = {
        (query_id, vec_id, score) for query_id, _, vec_id, score in brute_force(rows, k)
    }
    return len(
        expected
        & {(row.query_id, row.vec_id, row.score) for row in result_df.collect()}
    ) / len(expected)


def generate_clustered_vectors(n_vectors, n_clusters):
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((n_clusters, 16))
    vectors = centroids[
        rng.permutation(n_vectors) % n_clusters
    ] + 0.3 * rng.standard_normal((n_vectors, 16))
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def to_embedding_rows(vectors):
    return [
        {"vec_id": vec_id, "embedding": vector}
        for vec_id, vector in enumerate(vectors.tolist())
    ]


def test_report_meets_recall_target_on_sample_vectors(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    assert (
        recall(
            queries.nearest_embeddings(spark, data_dir),
            read_rows(data_dir, "embeddings"),
            20,
        )
        >= 0.9
    )


def test_graph_partitions_are_balanced_with_low_edge_cut():
    neighbours = build_knn_graph(generate_clustered_vectors(1200, 6))
    partition_ids = partition_graph(neighbours, 6, np.random.default_rng(0))
    assert np.bincount(partition_ids).tolist() == [200] * 6
    assert (partition_ids[neighbours] != partition_ids[:, None]).mean() < 0.1


def test_few_probes_meet_recall_target_on_clustered_vectors(spark):
    rows = to_embedding_rows(generate_clustered_vectors(4000, 40))
    vectors_df = table(spark, rows, EMBEDDINGS)
    index = VectorIndex(vectors_df, IndexConfig(sample_size=1500))
    assert index.rows.count() == 4000 and index.n_partitions == 16
    assert (
        recall(
            index.search(vectors_df.filter("vec_id % 20 = 0"), 10, probes=2), rows, 10
        )
        >= 0.9
    )


def test_exhaustive_search_is_exact_with_ties_skew_and_invalid_rows(spark):
    vectors = (
        generate_clustered_vectors(300, 5)
        * np.linspace(0.5, 3, 300, dtype=np.float32)[:, None]
    )
    vectors[::3] = vectors[-1]
    rows = to_embedding_rows(vectors)
    invalid_vectors = [
        None,
        [],
        [0.0] * 16,
        [1.0] * 15 + [None],
        [math.nan] * 16,
        [1.0] * 15 + [-math.inf],
    ]
    invalid_rows = [
        {"vec_id": 1000 + 20 * i, "embedding": vector}
        for i, vector in enumerate(invalid_vectors)
    ]
    vectors_df = table(
        spark,
        [*rows, *rows[:30], *invalid_rows, {"vec_id": None, "embedding": [9.0] * 16}],
        EMBEDDINGS,
    )
    result_df = VectorIndex(vectors_df, IndexConfig(tile_size=12)).search(
        vectors_df.filter("vec_id % 20 = 0"), 7, probes=100
    )
    assert sorted(map(tuple, result_df.collect())) == list(brute_force(rows, 7))


def test_returns_all_candidates_when_fewer_than_k(spark):
    rows = to_embedding_rows(generate_clustered_vectors(21, 3))
    vectors_df = table(spark, rows, EMBEDDINGS)
    result_df = VectorIndex(vectors_df).search(
        vectors_df.filter("vec_id % 20 = 0"), 25, probes=1
    )
    assert sorted(map(tuple, result_df.collect())) == list(brute_force(rows, 25))


@pytest.mark.parametrize("fan_out", [256, 5])
def test_search_scans_small_fraction_of_clustered_vectors_with_varying_norms(
    spark, fan_out
):
    norms = np.random.default_rng(2).lognormal(0, 0.5, (6000, 1)).astype(np.float32)
    rows = to_embedding_rows(generate_clustered_vectors(6000, 40) * norms)
    vectors_df = table(spark, rows, EMBEDDINGS)
    index = VectorIndex(vectors_df, IndexConfig(3000, fan_out))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    assert index.n_partitions == {256: 20, 5: 25}[fan_out]
    assert index.route(queries_df, 10).agg(avg("share")).first()[0] < 0.25
    assert recall(index.search(queries_df, 10), rows, 10) >= 0.9


def test_search_only_compares_vectors_of_same_dimension(spark):
    rows = [
        row | {"embedding": row["embedding"][: 3 + row["vec_id"] % 3]}
        for row in to_embedding_rows(generate_clustered_vectors(200, 4))
    ]
    vectors_df = table(spark, [*rows, {"vec_id": 1000, "embedding": [1.0]}], EMBEDDINGS)
    result_df = VectorIndex(vectors_df, IndexConfig(max_spaces=2)).search(
        vectors_df.filter("vec_id % 20 = 0"), 5, min_recall=1
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(
        row for n in range(3) for row in brute_force(rows[n::3], 5)
    )
