"""Detect license notices in documents, using fuzzy matching to tolerate typos and OCR errors.

Matching runs within each input partition (see `notices`), so a scan requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    exists,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from sunledger.llm.columns import unpack_rows, pack_row
from sunledger.llm.notices import (
    WORD_PATTERN,
    NoticeMatch,
    Notice,
    NoticeFinder,
    normalize_words,
)
from sunledger.operators.rows import with_column_no_pushdown

# Common public license notices. Short ones must match exactly, since a single edit can yield a different license.
KNOWN_NOTICES = (
    Notice("agpl-3", "GNU Affero General Public License, version 3", 4),
    Notice("all-rights-reserved", "All rights reserved", 2),
    Notice("apache-2", "Apache License, Version 2", 3),
    Notice("apache-2", "SPDX-License-Identifier: Apache-2.0", 2),
    Notice("bsd", "Redistribution and use in source and binary forms", 4),
    Notice("bsd", "under the BSD License", 2, name="BSD"),
    Notice("cc-by-4", "CC BY 4.0"),
    Notice("cc-by-4", "Creative Commons Attribution 4.0", 3),
    Notice("cc-by-nc", "CC BY-NC"),
    Notice("cc-by-nc", "Creative Commons Attribution-NonCommercial", 4),
    Notice("cc-by-nd", "CC BY-ND"),
    Notice("cc-by-nd", "Creative Commons Attribution-NoDerivatives", 4),
    Notice("cc-by-sa", "CC BY-SA"),
    Notice("cc-by-sa", "Creative Commons Attribution-ShareAlike", 4),
    Notice("cc0", "CC0 1.0 Universal", 1),
    Notice("gpl-2", "GNU General Public License, version 2", 4),
    Notice("gpl-3", "GNU General Public License, version 3", 4),
    Notice("isc", "under the ISC License", 2, name="ISC"),
    Notice("lgpl", "GNU Lesser General Public License", 3),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining",
        4,
    ),
    Notice("mit", "SPDX-License-Identifier: MIT", 1, name="MIT"),
    Notice("mit", "under the MIT License", 2, name="MIT"),
    Notice("mpl", "Mozilla Public License", 2),
    Notice("mpl", "under the MPL License", 2, name="MPL"),
    Notice("public-domain", "released into the public domain", 3),
)

_SCAN_SCHEMA = (
    "n_words long, notices array<struct<label: string, wording: string, start: long, end: long, "
    "first_word: long, edits: int, similarity: double>>"
)


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] = KNOWN_NOTICES,
    keep_cols: Iterable[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return one row per input row with `keep_cols`, `n_words` and the matched `notices`, sorted by start offset.

    Matches are aligned to word boundaries. Each has a `label` and `wording`, `start` and `end` offsets (in code
    points, end exclusive), a zero-based `first_word` index, an edit distance (`edits`), and a `similarity` of
    1 - edits / len(wording). All exact matches are returned. A fuzzy match is dropped if it overlaps a match with
    fewer edits; ties go to the earlier start, then the earlier end, then the notice listed first.

    Null or empty text has no words and no matches. Long text is scanned in full, in linear time.
    Duplicate rows and rows with a null id are scanned like any other.
    """
    scanned = docs.select(
        struct(*keep_cols).alias("kept"), _scan_text(col("text"), notices).alias("scan")
    )
    return scanned.select("kept.*", "scan.*")


def distinct_notice_labels(notices: Column | str) -> Column:
    """Return the sorted, distinct labels of the matched notices."""
    return sort_array(
        array_distinct(transform(notices, lambda notice: notice["label"]))
    )


def drop_by_license(
    docs: DataFrame,
    blocked_labels: Collection[str],
    notices: Sequence[Notice] = KNOWN_NOTICES,
) -> DataFrame:
    """Drop rows whose text matches a notice with a blocked label. All columns and rows with null text are kept."""
    if unknown_labels := set(blocked_labels) - {notice.label for notice in notices}:
        raise ValueError(f"no notice has the label {min(unknown_labels)!r}")
    scanned = with_column_no_pushdown(
        docs.select(pack_row()), "scan", _scan_text(col("row.text"), notices)
    )
    return unpack_rows(
        scanned.where(
            ~exists(
                "scan.notices",
                lambda notice: notice["label"].isin(list(blocked_labels)),
            )
        )
    )


def _scan_text(text: Column, notices: Sequence[Notice]) -> Column:
    if not notices:
        raise ValueError("name at least one notice")
    notices, scan_type = list(dict.fromkeys(notices)), to_arrow_type(
        StructType.fromDDL(_SCAN_SCHEMA)
    )

    def scan_document(finder: NoticeFinder, data: bytes) -> dict:
        normalized = normalize_words(data)
        hits = finder.find(normalized)
        records = (
            list(
                _hits_to_records(
                    hits, notices, normalized, data.decode(errors="replace")
                )
            )
            if hits
            else []
        )
        return {"n_words": normalized.count(" ") - 1, "notices": records}

    @arrow_udf(_SCAN_SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        finder = NoticeFinder(notices)
        return pa.array(
            [scan_document(finder, text.as_py() or b"") for text in texts], scan_type
        )

    return scan(text.cast("binary"))


def _hits_to_records(
    hits: Sequence[NoticeMatch], notices: Sequence[Notice], normalized: str, text: str
) -> Iterator[dict]:
    """Yield a record per hit, mapping normalized offsets to the original text. Hits must be sorted by start."""
    word_ranges, first_word, prev_start = [], -1, 0
    for hit in hits:
        first_word = first_word + normalized.count(" ", prev_start, hit.start)
        prev_start = hit.start
        word_ranges.append(
            (first_word, first_word + normalized.count(" ", hit.start, hit.end))
        )
    boundary_indices = {index for word_range in word_ranges for index in word_range}
    words = enumerate(islice(WORD_PATTERN.finditer(text), max(boundary_indices) + 1))
    spans = {index: word.span() for index, word in words if index in boundary_indices}
    for hit, (first_word, last_word) in zip(hits, word_ranges):
        notice = notices[hit.notice_no]
        yield {
            "label": notice.label,
            "wording": notice.wording,
            "start": spans[first_word][0],
            "end": spans[last_word][1],
            "first_word": first_word,
            "edits": hit.edits,
            "similarity": 1 - hit.edits / len(notice.wording),
        }
