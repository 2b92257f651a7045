"""All addresses, numbers and keys in this module are synthetic test data."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from sunledger.llm import queries
from sunledger.llm.pii import (
    NON_PII_PATTERN,
    MIXED_KIND,
    BootstrapConfig,
    bootstrap,
    find_personal_data,
    redact,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    table,
    write_corpus,
)
from tests.tables import read_rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(digit * (1 + pos % 2), 10))
        for pos, digit in enumerate(reversed(extract_digits(value)))
    )
    return 13 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_rule_spans(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_rules_match_reference_regexes(spark, sample_dir, tmp_path):
    fragments = [
        "a@b.c",
        "_x",
        "@",
        ".",
        "-",
        " ",
        "+",
        "1",
        "255",
        "256",
        "007",
        "10.0.0.1",
        "4111 1111 1111 1111",
    ]
    fragments += [
        "+1 (555) 010-9999",
        "\U0001f31e",
        "é",
        "\n",
        "(",
        "99999999999999999999",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(600)]
    texts += [
        *EDGE_CASE_TEXTS,
        *(row["text"] for row in read_rows(sample_dir, "documents")),
    ]
    results = collect_by_id(
        queries.personal_data_spans(spark, write_corpus(tmp_path, documents(texts)))
    )
    assert len(results) == len(texts)
    for doc_id, text in enumerate(texts):
        row, expected = results[doc_id], find_rule_spans(text)
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        ), text
        assert [row[f"n_{kind}"] for kind in REFERENCE_RULES] == [
            ",".join(expected).count(kind) for kind in REFERENCE_RULES
        ]
        assert [span for span in row.spans.split(",") if span in expected] == expected


def test_bootstrap_iteratively_discovers_new_identifiers_from_seeds(spark):
    texts = [f"{generate_text(5, i)} Phone: +1 555 010 {2000 + i}" for i in range(200)]
    texts += [f"Phone: 555-010-{3000 + i}" for i in range(20)]
    texts += [f"Ring me on 555-010-{3000 + i}" for i in range(20)]
    cases = [
        "Phone: (555) 010-7777",
        "Ring me on 555-010-8888",
        "Phone: 2021-03-04",
        "Part 555-010-9999",
        generate_text(50, 1),
    ]
    docs_df = table(spark, documents(cases + texts))

    def detect_identifiers(config):
        results = collect_by_id(find_personal_data(docs_df, method=config))
        return [
            [(text[span.start : span.end], span.kind) for span in results[n].spans]
            for n, text in enumerate(cases)
        ]

    first_hop = [("(555) 010-7777", "phone")]
    second_hop = [("555-010-8888", "phone")]
    assert detect_identifiers(BootstrapConfig(iterations=1)) == [
        first_hop,
        [],
        [],
        [],
        [],
    ]
    assert detect_identifiers(BootstrapConfig()) == [first_hop, second_hop, [], [], []]


def test_pattern_support_counts_custom_seeds_but_not_duplicate_values(spark):
    texts = (
        [f"badge EMP-{1000 + i}" for i in range(11)]
        + ["mail a@b.example"] * 30
        + ["mail ZX-90210"]
    )
    seeds_df = spark.createDataFrame(
        [(f"EMP-{1000 + i}", "staff") for i in range(10)], ["value", "kind"]
    )
    results = collect_by_id(
        find_personal_data(table(spark, documents(texts)), seeds_df)
    )
    assert [(span.kind, span.found_by) for span in results[10].spans] == [
        ("staff", "pattern")
    ]
    assert results[len(texts) - 1].spans == []


def test_labelled_credential_is_redacted_in_all_documents(spark):
    texts = [
        'API_KEY = "k3y-made-up"',
        "try k3y-made-up again",
        "the token b4rely-there",
        "password: ask me",
    ]
    redacted = collect_by_id(redact(table(spark, documents(texts))))
    assert [redacted[n].text for n in range(4)] == [
        'API_KEY = "[SECRET]"',
        "try [SECRET] again",
        *texts[2:],
    ]


def test_common_value_is_redacted_only_in_sensitive_context(spark):
    clean_text = "Born on 2021-03-04 in a town of 100000 people, with 250000 sheep"
    texts = [clean_text, "token: 2021-03-04", "password: 100000", "Phone: 250000"]
    redacted = collect_by_id(
        redact(
            table(
                spark,
                documents(texts + [f"Phone: +1 555 010 {2000 + n}" for n in range(20)]),
            )
        )
    )
    assert [redacted[n].text for n in range(4)] == [
        clean_text,
        "token: [SECRET]",
        "password: [SECRET]",
        "Phone: [PHONE]",
    ]


def reference_bootstrap(edges, seeds, config):
    known = {value: (kind, 1.0) for value, kind in seeds.items()}
    for _ in range(config.iterations):
        votes_by_value = defaultdict(list)
        for pattern in {pattern for pattern, _ in edges}:
            matched = {
                value for edge_pattern, value in edges if edge_pattern == pattern
            }
            positives, negatives = matched & known.keys(), {
                value for value in matched if re.match(NON_PII_PATTERN, value)
            }
            unknown = matched - positives - negatives
            weight = (
                len(positives)
                + config.counter_weight * len(negatives)
                + config.unknown_weight * len(unknown)
            )
            confidence = sum(known[value][1] for value in positives) / (weight + 1)
            if (
                len(positives) >= config.min_support
                and confidence >= config.min_confidence
            ):
                [(kind, count)] = Counter(
                    known[value][0] for value in positives
                ).most_common(1)
                has_dominant_kind = count > config.min_confidence * len(positives)
                for value in unknown:
                    votes_by_value[value].append(
                        (confidence, kind if has_dominant_kind else MIXED_KIND)
                    )
        known |= {
            value: (max(votes)[1], 1 - math.prod(1 - score for score, _ in votes))
            for value, votes in votes_by_value.items()
        }
    return known


def test_pattern_scoring_matches_reference_implementation(spark):
    rng = random.Random(3)
    config = BootstrapConfig(min_confidence=0.69)
    values = [f"1.{i}" if i % 17 == 0 else f"id-{i}" for i in range(200)]
    edges = {
        (f"p{start}", value)
        for start in range(170)
        for value in rng.sample(values[start : start + 30], 12)
    }
    seeds = {
        value: "phone" if i < 50 else "email"
        for i, value in enumerate(values[:60])
        if "id" in value
    }
    edges_df = spark.createDataFrame(sorted(edges), ["pattern", "value"])
    known_df, _ = bootstrap(
        edges_df, spark.createDataFrame(list(seeds.items()), ["value", "kind"]), config
    )
    expected = reference_bootstrap(edges, seeds, config)
    assert (
        len(expected)
        > len(
            reference_bootstrap(edges, seeds, BootstrapConfig(1, min_confidence=0.69))
        )
        > len(seeds)
    )
    actual = {
        row.value: (row.kind, pytest.approx(row.confidence, abs=1e-5))
        for row in known_df.collect()
    }
    assert actual == expected


def test_identifiers_injected_into_sample_corpus_are_detected_by_context(
    spark, sample_dir
):
    rng = random.Random(4)
    rows = read_rows(sample_dir, "documents")
    injected = set()
    for row in rows:
        number = (
            f"{rng.randint(200, 999)}-{rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
        )
        label = rng.choice(["Phone:", "Call us on", "Tel.", "Part number", "Order"])
        is_phone = label not in ("Part number", "Order")
        has_prefix = rng.random() < 0.8
        row[
            "text"
        ] += f"\n{label} {'+1 ' * (is_phone and has_prefix)}{number} {generate_text(3, row['doc_id'])}"
        injected |= {number} if is_phone and not has_prefix else set()
    results = collect_by_id(find_personal_data(table(spark, rows)))
    spans = (
        (row["text"], span) for row in rows for span in results[row["doc_id"]].spans
    )
    detected = {
        text[span.start : span.end]
        for text, span in spans
        if span.found_by == "pattern"
    }
    assert len(injected) > 100 and detected == injected


def test_redacts_known_key_formats_without_digits(spark):
    keys = ["AKIA" + "MADEUPKY" * 2, "ghp_" + "madeUp" * 6, "xoxb-" + "made-up-key" * 2]
    texts = [f"use {key} here" for key in keys] + [
        f"in 1999 {keys[0]}.",
        "AKIAMADEUP and ghp_short stay",
    ]
    redacted = collect_by_id(redact(table(spark, documents(texts))))
    assert [redacted[n].text for n in range(5)] == [
        *["use [SECRET] here"] * 3,
        "in 1999 [SECRET].",
        texts[4],
    ]


def test_redaction_preserves_rows_and_schema_and_handles_long_repetitive_text(spark):
    repetitive_text = f"{'a' * 200_000} {'1 ' * 50_000}x {'a.' * 30_000}"
    redactions = {
        "\U0001f31e a@b.example, é 10.0.0.1.": "\U0001f31e [EMAIL], é [IP].",
        "joe.10.0.0.1@10.0.0.2.example 4111-1111-1111-1111": "[EMAIL] [CARD]",
        f"{repetitive_text} z@y.example": f"{repetitive_text} [EMAIL]",
    }
    rows = documents([*redactions, *EDGE_CASE_TEXTS], n_chars=-1)
    rows += [rows[0], rows[0] | {"doc_id": None}, rows[1] | {"doc_id": 0}]
    docs_df = table(spark, rows)
    redacted_df = redact(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [
        (row["doc_id"], redactions.get(row["text"], row["text"])) for row in rows
    ]
    results = redacted_df.collect()
    assert sorted(((row.doc_id, row.text) for row in results), key=repr) == sorted(
        expected, key=repr
    )
    assert all(
        row.n_chars == (len(row.text) if row.text in redactions.values() else -1)
        for row in results
    )
    assert {row.spans for row in results} == {"extra"}
