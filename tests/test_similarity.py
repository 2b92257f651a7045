"""Test the similarity join against an all-pairs comparison, using synthetic misspelt names."""

import random

import pytest

from sunledger.operators.similarity import candidates, fuzzy_join_texts, suggest_names
from tests.tables import assert_same_rows, physical_plan


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    previous_row[j] + (left_char != right_char),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def texts(spark, values, column_name="text"):
    return spark.createDataFrame(
        [(value,) for value in values], f"{column_name} string"
    )


def add_typos(text, rng):
    for _ in range(rng.randint(0, 3)):
        index = rng.randrange(len(text) + 1)
        text = (
            text[:index]
            + rng.choice(["", "", *"abé😀\n\x02"])
            + text[index + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize(
    ("max_distance", "gram_length"), [(2, 4), (3, 2), (1, 1), (0, 3)]
)
def test_fuzzy_join_finds_all_pairs_within_max_distance(
    spark, max_distance, gram_length
):
    rng = random.Random(max_distance)
    base_texts = [
        "",
        "ab",
        "roof",
        "abcde",
        "shed 1",
        "a" * 9,
        "ababababab",
        "😀屋根 süd",
        "the old mill by the river",
    ]
    left_texts, right_texts = (
        [add_typos(text, rng) for text in base_texts for _ in range(15)]
        for _ in range(2)
    )
    pairs = {
        (left, right, edit_distance(left, right))
        for left in left_texts
        for right in right_texts
    }
    matches_df = fuzzy_join_texts(
        texts(spark, [*left_texts, None]),
        texts(spark, [*right_texts, None]),
        max_distance,
        gram_length,
    )
    assert_same_rows(matches_df, [pair for pair in pairs if pair[2] <= max_distance])


def test_common_suffix_does_not_cause_candidate_explosion(spark):
    rng = random.Random(4)
    names = [
        "".join(rng.choices("abcdefghijklmnop", k=10)) + " community solar roof"
        for _ in range(4000)
    ]
    candidates_df = candidates(
        texts(spark, names[:2000]), texts(spark, names[2000:]), 2
    )
    assert candidates_df.count() < 2000 * 2000 / 500
    assert "Cartesian" not in physical_plan(
        candidates_df
    ) and "NestedLoop" not in physical_plan(candidates_df)


def test_suggestions_are_ranked_and_counted(spark):
    long_name = "".join(random.Random(5).choices("abcé😀 ", k=5000)) + "."
    stored_names = [
        "Mill",
        "mill ",
        "Hill",
        "Hill",
        "Mall",
        "Millers",
        "Barn",
        long_name,
        None,
    ]
    requested_names = ["\tMILL", "\tMILL", "Barn", "Nowhere", None, long_name[1:]]
    systems_df = spark.createDataFrame(
        list(enumerate(stored_names)), "sid long, system_name string"
    )
    expected = [
        ("\tMILL", 1, 2, "Mill", 0, 1, 0),
        ("\tMILL", 2, 2, "mill ", 0, 1, 1),
        ("\tMILL", 3, 2, "Hill", 1, 2, None),
        ("\tMILL", 4, 2, "Mall", 1, 1, 4),
        ("Nowhere", 0, 1, None, None, 0, None),
        (long_name[1:], 1, 1, long_name, 1, 1, 7),
    ]
    assert_same_rows(
        suggest_names(texts(spark, requested_names, "system_name"), systems_df),
        expected,
    )
