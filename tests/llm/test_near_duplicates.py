import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from sunledger.llm import near_duplicates, queries
from sunledger.llm.batches import flatten_text_bytes
from sunledger.llm.minhash import SimilarityConfig, compute_sketches, prune_candidates
from sunledger.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from sunledger.llm.scratch import store
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    tokenize_lowercase,
    generate_text,
    table,
)
from tests.tables import assert_same_rows, read_rows, count_output_rows


def brute_force(rows, shingle_size, min_percent):
    shingles = {}
    for row in rows:
        words = tokenize_lowercase(row["text"])
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[row["doc_id"]] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    components = {doc_id: doc_id for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if left and 100 * min(len(left), len(right)) >= min_percent * max(
            len(left), len(right)
        ):
            if components[left_id] != components[right_id] and 100 * len(
                left & right
            ) >= min_percent * len(left | right):
                min_label, max_label = sorted(
                    (components[left_id], components[right_id])
                )
                components = {
                    doc_id: min_label if label == max_label else label
                    for doc_id, label in components.items()
                }
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in shingles
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("block_size", [256, 5])
def test_groups_match_brute_force_near_threshold(spark, block_size):
    rng = random.Random(1)
    edit_chain = [generate_text(120, "chain")]
    for _ in range(30):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    variants = [
        apply_random_edits(generate_text(150, "crowd"), rng.randint(1, 5), rng)
        for _ in range(100)
    ]
    numeric_texts = [" ".join(map(str, range(size))) for size in (22, 19, 16)]
    texts = [
        *edit_chain,
        *variants,
        *numeric_texts,
        *EDGE_CASE_TEXTS * 2,
        "One",
        "two Words",
        "two\nwords",
        "É",
        "é",
        "two words more",
    ]
    texts += [
        generate_text(30_000, "long"),
        apply_random_edits(generate_text(30_000, "long"), 300, rng),
        *[generate_text(40, "copies")] * 20,
    ]
    rng.shuffle(texts)
    rows = documents(texts)
    groups_df = group_near_duplicates(
        table(spark, rows), SimilarityConfig(3, 85), block_size
    )
    assert_same_rows(groups_df, brute_force(rows, 3, 85))


def test_report_matches_brute_force_on_sample_corpus(spark, sample_dir):
    expected = brute_force(read_rows(sample_dir, "documents"), 3, 85)
    assert_same_rows(queries.near_duplicate_groups(spark, sample_dir), expected)


def test_large_near_duplicate_group_needs_few_cross_block_probes(spark, monkeypatch):
    rng, stored_dfs = random.Random(3), {}
    texts = [
        apply_random_edits(generate_text(200, "crowd"), 1 if i > 20 else 12, rng)
        for i in range(3000)
    ]
    monkeypatch.setattr(
        near_duplicates,
        "store",
        lambda df, label: stored_dfs.setdefault(label, store(df, label)),
    )
    groups_df = group_near_duplicates(
        table(spark, documents(texts)), SimilarityConfig(3, 85), block_size=32
    )
    assert groups_df.filter("component_id = 21").count() == 2979
    assert stored_dfs["visits"].count() < 2 * len(texts)


def generate_templated_texts(n_texts, rng, suffix_length_range=(30, 30)):
    suffixes = (
        " ".join(f"w{rng.random()}" for _ in range(rng.randint(*suffix_length_range)))
        for _ in range(n_texts)
    )
    return [f"{generate_text(200, 'template')} {suffix}" for suffix in suffixes]


def test_groups_match_brute_force_on_templated_texts(spark):
    rng = random.Random(4)
    texts = generate_templated_texts(300, rng, (15, 40))
    texts += [apply_random_edits(text, rng.randint(3, 8), rng) for text in texts[:100]]
    rows = documents(texts)
    assert_same_rows(
        group_near_duplicates(table(spark, rows), SimilarityConfig(3, 85), 16),
        brute_force(rows, 3, 85),
    )


def test_templated_texts_below_threshold_need_no_cross_block_probes(spark, monkeypatch):
    rng, stored_dfs = random.Random(5), {}
    texts = generate_templated_texts(4000, rng)
    texts += [f"{text} more" for text in texts[:50]]
    monkeypatch.setattr(
        near_duplicates,
        "store",
        lambda df, label: stored_dfs.setdefault(label, store(df, label)),
    )
    groups_df = group_near_duplicates(
        table(spark, documents(texts)), SimilarityConfig(3, 85), block_size=32
    )
    assert_same_rows(
        groups_df.filter("NOT kept").select("doc_id", "component_id"),
        [(4000 + i, i) for i in range(50)],
    )
    assert stored_dfs["visits"].count() <= 50


def test_skips_resolved_buckets_without_losing_probes(spark):
    rng = random.Random(6)
    assignments = [
        (doc_id, 1, (rng.randrange(3), rng.randrange(2)), rng.randrange(-2, 3))
        for doc_id in range(80)
    ]
    mixed_rows = [
        (*assignment, bucket, rng.random() < 0.3)
        for assignment in assignments
        for bucket in rng.sample(range(50), 2)
    ]
    same_label_rows = [
        (doc_id, 1, (9, doc_id % 20), 7, 100, True) for doc_id in range(1000, 3000)
    ]
    same_block_rows = [
        (doc_id, 1, (8, 0), doc_id, 101, True) for doc_id in range(3000, 3250)
    ]
    schema = "doc_id long, places int, own struct<home: long, slice: int>, standing long, bucket long, insists boolean"
    probes_df = near_duplicates._plan_cross_block_probes(
        spark.createDataFrame([*mixed_rows, *same_label_rows, *same_block_rows], schema)
    )
    expected = {
        (doc_id, 1, *target_block)
        for doc_id, _, block, rank, bucket, needs_probe in mixed_rows
        for _, _, target_block, target_rank, target_bucket, target_needs_probe in mixed_rows
        if bucket == target_bucket
        and block != target_block
        and rank < target_rank
        and (needs_probe or target_needs_probe)
    }
    assert_same_rows(probes_df, expected)
    assert 0 < count_output_rows(probes_df, "Generate") <= 2 * len(mixed_rows)


def test_deduplication_keeps_one_row_per_group(spark):
    rows = documents(
        [
            generate_text(200, 1),
            generate_text(200, 1) + " more",
            generate_text(200, 2),
            None,
            None,
        ]
    )
    docs_df = table(
        spark, [*rows, rows[0], rows[2], {"doc_id": None, "text": generate_text(9, 3)}]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 2, 3, 4]


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(3, 85), SimilarityConfig(5, 80), SimilarityConfig(5, 50, 1e-3)],
)
def test_false_negative_rate_at_threshold_is_within_configured_bound(similarity):
    match_prob, (n_bands, rows_per_band) = (
        similarity.min_percent / 100,
        similarity.band_shape(),
    )
    prune_prob = sum(
        math.comb(n, m) * match_prob**m * (1 - match_prob) ** (n - m)
        for n, min_matches in similarity.pruning_bounds()
        for m in range(min_matches)
    )
    assert (
        1 - match_prob**rows_per_band
    ) ** n_bands + prune_prob <= similarity.miss_probability


def test_pruning_keeps_similar_pairs_and_drops_dissimilar_pairs():
    rng = random.Random(2)
    similarity = SimilarityConfig(3, 85)
    base_text = generate_text(300, 0)
    texts = [
        base_text,
        *(
            apply_random_edits(base_text, n_edits, rng)
            for n_edits in [7] * 100 + [40] * 100
        ),
    ]
    signatures = flatten_text_bytes(
        compute_sketches(pa.array(texts), similarity)["signature"]
    )[0].reshape(len(texts), -1)
    candidate_indices = prune_candidates(
        signatures[0], signatures[1:], similarity.pruning_bounds()
    )
    assert np.array_equal(np.sort(candidate_indices), np.arange(100))
