import pickle
import random
import subprocess
import sys
from itertools import permutations

import numpy as np
import pytest

from sunledger.llm import spelling
from sunledger.llm.kd_tree import KdTree
from sunledger.llm.scratch import PickleByValue, store
from sunledger.llm.spelling import count_words, group_variants, extract_words
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, add_typos, generate_text, table
from tests.tables import assert_same_rows


def is_within_one_edit(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(map(str.__ne__, left, right)) == 1
    deletions = (longer[:pos] + longer[pos + 1 :] for pos in range(len(longer)))
    return len(longer) == len(shorter) + 1 and shorter in deletions


def brute_force(counts):
    neighbours = {
        word: [candidate for candidate in counts if is_within_one_edit(word, candidate)]
        for word in counts
    }
    parents = {}
    for word in counts:
        best = min(
            neighbours[word],
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        parents[word] = best if best and counts[best] >= 2 * counts[word] else None
    for word in counts:
        root = word
        while parents[root]:
            root = parents[root]
        yield word, parents[word], root, counts[word], len(
            neighbours[word]
        ), counts.get(parents[word])


def vocabulary(spark, counts):
    counts_df = spark.createDataFrame(list(counts), "word string, n long").repartition(
        3
    )
    return counts_df.selectExpr(
        "*",
        "'extra' AS form",
        "'extra' AS root",
        "'extra' AS length",
        "'extra' AS cell",
    )


@pytest.mark.parametrize("tile_letters", [1 << 19, 300])
def test_variant_groups_match_brute_force(spark, tile_letters):
    rng = random.Random(1)
    # The typos are synthetic. The characters a, A and ! map to the same vector dimension, as do é and ĩ.
    stems = [
        *generate_text(80, 1, "de").split(),
        "a",
        "ab",
        "aaaaaa",
        "😀😀b",
        "x" * 300,
        generate_text(900, 2).replace(" ", ""),
    ]
    words = {
        add_typos(stem, rng.randint(0, 2), rng, "aA!eéĩx😀")
        for stem in stems
        for _ in range(10)
    }
    words |= {
        "".join(letters)
        for stem in ("stop", "stops", "stope")
        for letters in permutations(stem)
    }
    counts = {
        word: rng.choice([1, 1, 2, 3, 4, 8, 50, 10**12])
        for word in sorted(words - {""})
    }
    assert_same_rows(
        group_variants(vocabulary(spark, counts.items()), tile_letters=tile_letters),
        brute_force(counts),
    )


def test_long_variant_chain_resolves_to_single_root(spark):
    counts = {"a" * length: 2**length for length in range(1, 41)}
    assert {
        row.root for row in group_variants(vocabulary(spark, counts.items())).collect()
    } == {"a" * 40}


def test_handles_ties_duplicates_and_invalid_input(spark):
    counts = [
        ("color", 2),
        ("color", 1),
        ("colour", 6),
        ("colon", 6),
        (None, 9),
        ("", 9),
        ("colo", None),
        ("colr", 0),
    ]
    expected = [
        ("color", "colon", "colon", 3, 2, 6),
        ("colon", None, "colon", 6, 1, None),
        ("colour", None, "colour", 6, 1, None),
    ]
    assert_same_rows(group_variants(vocabulary(spark, counts)), expected)
    assert group_variants(vocabulary(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="circle"):
        group_variants(vocabulary(spark, counts), min_ratio=1)


def test_counts_words_without_truncating_texts(spark):
    rows = documents(
        [
            *EDGE_CASE_TEXTS,
            "ÉCLAT éclat-Éclat2Éclat Āclats",
            "filler " * 50_000 + "Final_FINAL",
        ]
    )
    counts_df = count_words(
        extract_words(
            table(spark, [*rows, rows[-1], {"doc_id": None, "text": "final"}])
        )
    )
    assert_same_rows(counts_df, [("Éclat", 3), ("filler", 100_000), ("final", 5)])


def test_skewed_word_length_is_partitioned_with_limited_replication(spark, monkeypatch):
    rng, stored = random.Random(2), {}
    counts = {
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)): 1 for _ in range(6000)
    }
    monkeypatch.setattr(
        spelling, "store", lambda df, label: stored.setdefault(label, store(df, label))
    )
    assert group_variants(
        vocabulary(spark, counts.items()), tile_letters=600
    ).count() == len(counts)
    assignments_df = stored["seats"].filter("length = 12")
    cell_sizes = [
        row["count"]
        for row in assignments_df.filter("is_resident")
        .groupBy("cell")
        .count()
        .collect()
    ]
    assert sum(cell_sizes) == len(counts) and max(cell_sizes) < 150
    assert assignments_df.count() < len(counts) * len(cell_sizes) / 5


def test_kd_tree_prunes_leaves_without_missing_points_in_range():
    rng = np.random.default_rng(3)
    points = rng.poisson(0.6, (3000, 10)).astype(np.uint8)
    tree = KdTree(points, 8)
    is_candidate = np.zeros((200, len(points)), bool)
    for leaf, query_indices, _ in tree.reach(points[:200], 1, 1):
        is_candidate[np.ix_(query_indices, tree.leaves[leaf])] = True
    diffs = points[:200, None].astype(int) - points
    assert is_candidate[
        (diffs.clip(min=0).sum(axis=2) <= 1) & (diffs.clip(max=0).sum(axis=2) >= -1)
    ].all()
    assert is_candidate.mean() < 0.1


def test_broadcast_tree_unpickles_without_library_installed(tmp_path):
    pickled_tree = pickle.dumps(PickleByValue(KdTree(np.eye(3, dtype=np.uint8), 1)))
    command = [
        sys.executable,
        "-E",
        "-c",
        "import pickle, sys; print(len(pickle.load(sys.stdin.buffer).leaves))",
    ]
    assert int(subprocess.check_output(command, input=pickled_tree, cwd=tmp_path)) == 3
