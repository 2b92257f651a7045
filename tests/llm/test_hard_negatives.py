import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from sunledger.llm.hard_negatives import MiningConfig, mine_hard_negatives
from sunledger.llm.sorted_lists import SortedLists
from tests.llm.corpus import EMBEDDINGS, table
from tests.tables import assert_same_rows, physical_plan, read_rows


def brute_force(rows, config=MiningConfig()):
    vectors = {
        row["vec_id"]: [math.floor(config.scale * value) for value in row["embedding"]]
        for row in rows
    }
    labels = {row["vec_id"]: row["label"] for row in rows}
    for anchor in (vec_id for vec_id in vectors if vec_id % 10 == 0):
        scores = {
            vec_id: sum(map(int.__mul__, vector, vectors[anchor]))
            for vec_id, vector in vectors.items()
        }
        ranked = sorted(
            vectors.keys() - {anchor}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        for positive in [
            vec_id for vec_id in ranked if labels[vec_id] == labels[anchor]
        ][: config.n_positives]:
            low, high = (
                config.min_percent * scores[positive],
                config.max_percent * scores[positive],
            )
            negatives = [
                vec_id
                for vec_id in ranked
                if labels[vec_id] != labels[anchor]
                and low <= 100 * scores[vec_id] <= high
            ]
            for rank, negative in enumerate(negatives[: config.n_negatives], 1):
                yield anchor, positive, rank, negative, scores[positive], scores[
                    negative
                ]


def run_mining(spark, rows, config=MiningConfig()):
    conflicting_columns = dict.fromkeys(
        ["vector", "is_anchor", "pool", "windows"], lit("extra")
    )
    return mine_hard_negatives(
        table(spark, rows, EMBEDDINGS).withColumns(conflicting_columns),
        col("vec_id") % 10 == 0,
        config,
    )


def test_sample_triplets_match_brute_force(spark, sample_dir):
    rows = read_rows(sample_dir, "embeddings")
    triplets_df = run_mining(spark, rows)
    assert_same_rows(triplets_df, brute_force(rows))
    assert "Cartesian" not in physical_plan(
        triplets_df
    ) and "NestedLoop" not in physical_plan(triplets_df)


@pytest.mark.parametrize(
    "mining", [MiningConfig(), MiningConfig(3, 7, 50, 95, scale=2, shard_values=150)]
)
def test_handles_ties_skew_and_invalid_rows(spark, mining):
    rng = np.random.default_rng(1)
    vectors = (rng.integers(-4, 5, (300, 5)) / 4).tolist()
    vectors[::3] = [vectors[1]] * 100
    vectors[10], vectors[20], vectors[40], vectors[41], vectors[43] = (
        [0.0] * 5,
        [],
        [1.0, -1.0],
        [0.5] * 900,
        [0.0],
    )
    labels = [*rng.choice([0, 0, 0, 1, 2, 3], 300).tolist(), 7, 8, 8]
    vectors += [[1.0] * 5, [1.0] * 5, [-1.0] * 5]
    ids = [*range(-20, 280), 500, 510, 511]
    rows = [
        {"vec_id": vec_id, "embedding": vector, "label": label}
        for vec_id, vector, label in zip(ids, vectors, labels)
    ]
    invalid_vectors = [None, [1.0, None], [math.nan] * 5, [1.0, -math.inf]]
    invalid_rows = [
        {"vec_id": 1000 + 10 * i, "embedding": vector, "label": 0}
        for i, vector in enumerate(invalid_vectors)
    ]
    invalid_rows += [
        {"vec_id": 2000, "embedding": [1.0] * 5},
        {"embedding": [1.0] * 5, "label": 0},
        rows[0] | {"label": 9},
    ]
    assert_same_rows(
        run_mining(spark, [*rows, *rows[:40], *invalid_rows], mining),
        brute_force(rows, mining),
    )


def test_returns_no_triplets_for_empty_input_no_anchors_or_single_label(spark):
    rows = [{"vec_id": vec_id, "embedding": [1.0], "label": 0} for vec_id in range(3)]
    assert [
        run_mining(spark, input_rows).count() for input_rows in ([], rows[1:], rows)
    ] == [0, 0, 0]


def test_large_scores_are_exact_and_overflow_raises(spark):
    vectors = [
        [2.0**23, 1 / 256],
        [2.0**23, 2 / 256],
        [2.0**23, 1 / 256],
        [2.0**23, 3 / 256],
    ]
    rows = [
        {"vec_id": vec_id, "embedding": vector, "label": vec_id // 2}
        for vec_id, vector in enumerate(vectors)
    ]
    assert_same_rows(run_mining(spark, rows), [(0, 1, 1, 2, 2**62 + 2, 2**62 + 1)])
    with pytest.raises(Exception, match="lower scale"):
        run_mining(spark, rows, MiningConfig(scale=1024)).collect()


def test_search_stops_early_when_vector_norms_are_skewed():
    rng = np.random.default_rng(2)
    vectors = (
        rng.standard_normal((20_000, 6)) * rng.lognormal(3, 1, (20_000, 1))
    ).astype(np.int64)
    index = SortedLists(vectors)
    candidate_mask = np.ones(len(vectors), bool)
    for anchor in vectors[:50]:
        scores = vectors @ anchor
        ranked = np.argsort(-scores, kind="stable")
        score_ranges = [(0, scores[ranked[0]]), (0, scores[ranked[20]])]
        for (rows, _), (_, high) in zip(
            index.best(anchor, candidate_mask, score_ranges, 5), score_ranges
        ):
            assert rows.tolist() == ranked[scores[ranked] <= high][:5].tolist()
    assert index.n_scored < 0.1 * 50 * len(vectors)


def test_search_continues_when_threshold_equals_kth_score():
    index = SortedLists(np.ones((500, 2), np.int64))
    [(rows, scores)] = index.best(np.array([3, 1]), np.ones(500, bool), [(0, 9)], 3)
    assert rows.tolist() == [0, 1, 2] and scores.tolist() == [4, 4, 4]
