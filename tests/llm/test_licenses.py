import random
import re

import pytest

from sunledger.llm import queries, queries_sql
from sunledger.llm.licenses import KNOWN_NOTICES, drop_by_license, scan_licenses
from sunledger.llm.notices import Notice, NoticeFinder, normalize_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    edit_distance,
    add_typos,
    generate_text,
    table,
    write_corpus,
)
from tests.tables import assert_matches_sql, open_duckdb

BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")


def brute_force(normalized_text, notices):
    """Match every word-aligned span against every notice, dropping fuzzy matches that overlap a better kept match."""
    space_offsets = [pos for pos, char in enumerate(normalized_text) if char == " "]
    candidates = []
    for notice_index, notice in enumerate(notices):
        wording = notice.wording
        required_parts = [*re.findall(r"\d+", wording), notice.name.lower()]
        for start, end in (
            (offset + 1, end) for offset in space_offsets for end in space_offsets
        ):
            span = normalized_text[start:end]
            if abs(len(span) - len(wording)) <= notice.max_edits and all(
                part in span for part in required_parts
            ):
                candidates.append(
                    (edit_distance(span, wording), start, end, notice_index)
                )
    matches = []
    for edits, start, end, notice_index in sorted(candidates):
        is_disjoint = all(end <= match[0] or match[1] <= start for match in matches)
        if edits == 0 or (edits <= notices[notice_index].max_edits and is_disjoint):
            matches.append((start, end, edits, notice_index))
    return sorted(matches)


@pytest.mark.parametrize(
    "notices",
    [KNOWN_NOTICES, [Notice("a", "ab ab ab ab ab", 2), Notice("b", "abab é😀 ba", 1)]],
)
def test_seed_based_search_matches_brute_force(notices):
    rng = random.Random(1)
    finder = NoticeFinder(notices)
    n_inexact = 0
    for _ in range(150):
        # The misspelled notices are synthetic test data.
        misspelled = [
            add_typos(notice.phrase, rng.randint(0, 5), rng, "ab é😀2")
            for notice in rng.choices(notices, k=2)
        ]
        normalized_text = normalize_words(
            rng.choice([" ", " a ", ""]).join(misspelled).encode()
        )
        assert finder.find(normalized_text) == brute_force(normalized_text, notices)
        n_inexact += sum(match.edits > 0 for match in finder.find(normalized_text))
    assert n_inexact > 30


def test_finds_misspelled_notices_and_their_spans(spark):
    cases = {
        "😀 é. Released UNDER  the\nMIT-Licence!": [
            ("mit", "UNDER  the\nMIT-Licence", 3, 1)
        ],
        "Apache Lisence Version 2.0; al rights reserved": [
            ("apache-2", "Apache Lisence Version 2", 0, 2),
            ("all-rights-reserved", "al rights reserved", 5, 1),
        ],
        "the GNU Genera1 PublicLicense, version 3": [
            ("gpl-3", "GNU Genera1 PublicLicense, version 3", 1, 2)
        ],
        "under the MPL license, CC BY-ND": [
            ("mpl", "under the MPL license", 0, 0),
            ("cc-by-nd", "CC BY-ND", 4, 0),
        ],
        "Apache License, Version 1.1 or acc by nc": [],
    }
    results = collect_by_id(scan_licenses(table(spark, documents(cases))))
    for doc_id, (text, expected) in enumerate(cases.items()):
        spans = [
            (match.label, text[match.start : match.end], match.first_word, match.edits)
            for match in results[doc_id].notices
        ]
        assert spans == expected
    assert results[0].notices[0].similarity == pytest.approx(1 - 1 / 21)


def test_short_license_names_require_exact_match():
    def find_labels(text):
        matches = NoticeFinder(KNOWN_NOTICES).find(normalize_words(text.encode()))
        return [KNOWN_NOTICES[match.notice_no].label for match in matches]

    assert [
        find_labels(f"Under the {word} license")
        for word in ("old", "site", "main", "BSL", "PSF", "SIL")
    ] == [[]] * 6
    # The misspelled notices are synthetic test data.
    assert find_labels(
        "undr the ISC licence, underthe BSD License, under the MPL lisense"
    ) == ["isc", "bsd", "mpl"]
    with pytest.raises(ValueError, match="no part"):
        Notice("mit", "under the MIT License", 2, name="BSD")


def test_report_handles_edge_case_long_and_duplicate_texts(spark, tmp_path):
    long_text = (
        f"cc by nc {generate_text(100_000, 1)} {'under the MIT license, ' * 5000}"
    )
    rows = documents(
        [
            *EDGE_CASE_TEXTS,
            long_text,
            "CC_BY\x00NC cc by ncé",
            "under the mit licence",
            "cc by\xa0nc",
        ]
    )
    report_df = queries.license_labels(spark, write_corpus(tmp_path, rows))
    assert_matches_sql(
        report_df.select(*BASE_COLUMNS),
        open_duckdb(tmp_path),
        queries_sql.EXACT_LICENSE_MATCHES_SQL,
    )
    results = collect_by_id(report_df)
    assert (
        results[0].labels,
        results[0].score,
        results[7].n_base,
        results[7].score,
    ) == ("", 0, 5001, 1)
    assert (
        results[9].base_labels,
        results[9].labels,
        results[9].spans,
        results[9].n_inexact,
    ) == ("", "mit", "mit:0:21", 1)
    duplicate_results = scan_licenses(
        table(spark, [rows[8], rows[8], rows[8] | {"doc_id": None}])
    ).collect()
    assert [len(row.notices) for row in duplicate_results] == [1, 1, 1]


def test_report_matches_sql_on_sample_corpus(spark, sample_dir):
    report_df = queries.license_labels(spark, sample_dir)
    assert_matches_sql(
        report_df.select(*BASE_COLUMNS),
        open_duckdb(sample_dir),
        queries_sql.EXACT_LICENSE_MATCHES_SQL,
    )
    labels = {label for row in report_df.collect() for label in row.labels.split(",")}
    assert labels == {"", "all-rights-reserved", "apache-2", "cc-by-nc", "gpl-3", "mit"}


def test_drops_documents_with_blocked_licenses(spark):
    docs_df = table(
        spark,
        documents(
            [None, "Under the MIT License", "All rigts reserved", "CC BY-NC 4.0"]
        ),
    )
    filtered_df = drop_by_license(docs_df, {"all-rights-reserved", "cc-by-nc"})
    assert filtered_df.dtypes == docs_df.dtypes and sorted(
        collect_by_id(filtered_df)
    ) == [0, 1]
    with pytest.raises(ValueError, match="no notice"):
        drop_by_license(docs_df, {"gpl"})
    with pytest.raises(ValueError, match="too short"):
        Notice("mit", "MIT", 1)
