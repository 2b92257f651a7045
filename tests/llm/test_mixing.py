from collections import Counter, defaultdict

import pytest

from sunledger.llm import queries
from sunledger.llm.mixing import MixConfig, mix_sources, plan_repeats, water_fill
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, table, words, write_corpus
from tests.tables import read_rows


def redistribute_targets(source_sizes, weights, budget, max_epochs):
    targets, caps = {}, {
        source: max_epochs * size for source, size in source_sizes.items()
    }
    while unassigned := [source for source in source_sizes if source not in targets]:
        water_level = (budget - sum(targets.values())) / sum(
            weights[source] for source in unassigned
        )
        capped_targets = {
            source: caps[source]
            for source in unassigned
            if water_level * weights[source] > caps[source]
        }
        targets |= capped_targets or {
            source: water_level * weights[source] for source in unassigned
        }
    return targets


@pytest.mark.parametrize(
    ("total_share", "expected"),
    [
        (0.1, [10, 10, 20, 0]),
        (0.5, [20, 60, 120, 0]),
        (1, [20, 120, 260, 0]),
        (5, [20, 120, 600, 0]),
    ],
)
def test_water_filling_caps_sources_as_budget_grows(spark, total_share, expected):
    rows = [(0, 10, 1.0), (1, 60, 1.0), (2, 300, 2.0), (3, 30, 0.0)]
    sources_df = spark.createDataFrame(rows, ["n", "source_size", "weight"])
    assert [
        row.target for row in sorted(water_fill(sources_df, total_share, 2).collect())
    ] == pytest.approx(expected)


def test_each_source_is_within_half_a_document_of_target(spark, sample_dir, tmp_path):
    rows = read_rows(sample_dir, "documents")
    for row in rows[::3]:
        row["source"] = [None, "Zeta", "\U0001f31e", "～", *["hot"] * 20][
            row["doc_id"] // 3 % 24
        ]
    rows += [
        {"doc_id": -1 - i, "text": text, "source": "odd"}
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [{"doc_id": -100, "text": None, "source": ""}]
    doc_sizes = {row["doc_id"]: len(words(row["text"])) for row in rows}
    source_sizes = Counter()
    for row in rows:
        source_sizes[row["source"]] += doc_sizes[row["doc_id"]]
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = redistribute_targets(
        source_sizes, weights, 1.5 * sum(doc_sizes.values()), 2
    )

    rows_by_source = defaultdict(list)
    for row in queries.source_mix(spark, write_corpus(tmp_path, rows)).collect():
        rows_by_source[row.source].append(row)
        assert (row.size, row.source_size) == (
            doc_sizes.pop(row.doc_id),
            source_sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source]) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
    assert not doc_sizes
    for source, source_rows in rows_by_source.items():
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )


def test_mix_depends_on_seed_but_not_partitioning(spark):
    rows = [
        row | {"source": "ab"[row["doc_id"] % 2]}
        for row in documents(["two words"] * 200)
    ]
    docs_df = table(
        spark,
        [
            *rows,
            rows[0],
            rows[1] | {"doc_id": None},
            {"doc_id": 500, "text": "x", "source": "c"},
        ],
    )
    config = MixConfig({"a": 3, "b": 1})
    mixed_df = mix_sources(docs_df, config)
    assert mixed_df.dtypes == docs_df.dtypes
    actual_counts = Counter(row.doc_id for row in mixed_df.collect())
    planned_counts = Counter()
    for row in plan_repeats(docs_df.repartition(7), config).collect():
        planned_counts[row.doc_id] += row.repeats
    assert actual_counts == planned_counts and actual_counts[500] == 0
    assert sum(actual_counts[doc_id] for doc_id in range(0, 200, 2)) == pytest.approx(
        152, abs=1
    )
    assert (
        Counter(
            row.doc_id
            for row in mix_sources(docs_df, MixConfig(config.weights, seed=1)).collect()
        )
        != actual_counts
    )


def test_rejects_negative_weight():
    with pytest.raises(ValueError):
        MixConfig((1, -1))


def test_very_long_document_is_not_truncated(spark):
    plan_df = plan_repeats(
        table(spark, documents(["word " * 500_000], source="a")),
        MixConfig([1], 1.75, max_epochs=2),
    )
    assert [(row.size, row.target, row.taken) for row in plan_df.collect()] == [
        (500_000, 875_000, 1_000_000)
    ]
