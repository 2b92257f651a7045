"""Quality filtering using per-host boilerplate removal and per-document text metrics.

Boilerplate such as menus, footers and notices is detected by its document frequency within a host. Lines
are counted by hash, so detection doesn't shuffle any text. Only built-in Spark functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    get,
    least,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from sunledger.llm.columns import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    document_key,
    let,
    text_or_empty,
    word_count,
    words,
)
from sunledger.llm.scratch import store
from sunledger.operators.rows import join_skewed_to_aggregate, join_null_safe

REPEAT_WINDOW_WORDS = 5
SYMBOL_PATTERN = r"[#*$%&|<>]"

_DOCUMENT_HOST_KEY = (*DOCUMENT_KEY, "host")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for removing boilerplate lines and rejecting documents.

    Attributes:
        max_line_documents: Remove lines that appear in more than this many of a host's documents.
        max_line_share: Also remove lines in more than this fraction of them, to catch templates on small hosts.
        min_line_documents: Minimum number of documents a line must appear in for `max_line_share` to apply.
        max_removed_share: Mark a document as `depleted` if more than this fraction of its words is removed.
        min_words: Minimum word count of a document, both before and after line removal.
        max_repeat_percent: Maximum percentage of words covered by n-grams repeated within the document.
    """

    max_line_documents: int = 20
    max_line_share: float = 0.1
    min_line_documents: int = 5
    max_removed_share: float = 0.6
    min_words: int = 10
    max_repeat_percent: int = 20


def evaluate_quality(
    docs: DataFrame,
    host: Column | str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return quality metrics, boilerplate-free text and the filter decision for each input row.

    Returns `doc_id`, `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that duplicate
    an earlier one), `n_repeat_words` (words covered by 5-grams repeated within the text), `base_failed`
    (too short or too repetitive before cleaning), `n_removed_lines`, `n_removed_words`, `depleted`, `kept`
    and `clean_text`.

    Lines are compared on letters and digits only, ignoring case and numeric values; lines with neither
    are never removed. Null text is treated as empty and fails the length check, and long text is not
    truncated. Documents with a null host are grouped as one host. Duplicate rows count as one document
    and get identical results. Null ids are treated like any other id.
    """
    texts = docs.select(
        *document_key(), xxhash64(host).alias("host"), text_or_empty().alias("text")
    )
    metrics = join_null_safe(
        _with_quality_metrics(texts),
        _find_lines_to_remove(texts, limits),
        _DOCUMENT_HOST_KEY,
        "left",
    )
    n_words = col("n_words")
    n_removed = coalesce("n_removed_words", lit(0))
    base_failed = (n_words < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    too_few_words_left = (n_removed > limits.max_removed_share * n_words) | (
        n_words - n_removed < limits.min_words
    )
    depleted = (n_removed > 0) & too_few_words_left
    return metrics.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~depleted).alias("kept"),
        coalesce(array_size("removed_lines"), lit(0))
        .cast("long")
        .alias("n_removed_lines"),
        n_removed.alias("n_removed_words"),
        depleted.alias("depleted"),
        _remove_lines(col("text"), col("removed_lines")).alias("clean_text"),
    )


def _find_lines_to_remove(texts: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return the zero-based boilerplate line numbers and their total word count for each affected document."""
    normalized = lower(
        regexp_replace(regexp_replace("line", r"[^\p{L}\p{N}]+", ""), "[0-9]+", "0")
    )
    lines = texts.select(
        *_DOCUMENT_HOST_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.filter(col("line").rlike(r"[\p{L}\p{N}]")).select(
        *_DOCUMENT_HOST_KEY,
        "line_no",
        xxhash64(normalized).alias("line_hash"),
        word_count(col("line")).alias("n_words"),
    )
    lines = store(lines, "lines")

    # Lines below this count are never removed. Filtering first keeps nearly all lines out of the host join.
    min_count = min(limits.min_line_documents, limits.max_line_documents + 1)
    line_counts = (
        lines.select(*_DOCUMENT_HOST_KEY, "line_hash")
        .distinct()
        .groupBy("host", "line_hash")
        .count()
    )
    host_sizes = (
        lines.select(*_DOCUMENT_HOST_KEY)
        .distinct()
        .groupBy("host")
        .agg(count("*").alias("host_size"))
    )
    threshold = least(
        lit(limits.max_line_documents), limits.max_line_share * col("host_size")
    )
    frequent = join_skewed_to_aggregate(
        line_counts.filter(col("count") >= min_count), host_sizes, "host"
    ).filter(col("count") > threshold)

    boilerplate = lines.join(
        store(frequent.select("host", "line_hash"), "frequent-lines"),
        ["host", "line_hash"],
    )
    removals = boilerplate.distinct().groupBy(*_DOCUMENT_HOST_KEY)
    removals = removals.agg(
        collect_list("line_no").alias("removed_lines"),
        F.sum("n_words").alias("n_removed_words"),
    )
    return store(removals, "removed-lines")


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return when(line_numbers.isNull(), text).otherwise(
        let(split(text, "\n"), join_remaining_lines)
    )


def _with_quality_metrics(texts: DataFrame) -> DataFrame:
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = texts.withColumns({"words": words(col("text")), "lines": lines})
    metrics = {
        "n_words": size("words"),
        "word_chars": F.length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _repeated_word_count(col("words")),
    }
    return tokenized.withColumns(
        {name: value.cast("long") for name, value in metrics.items()}
    ).drop("words", "lines")


def _repeated_word_count(text_words: Column) -> Column:
    """Count the words covered by repeated n-grams. Texts without repeats skip the sort."""

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_ngrams, i - 1)["window"], get(sorted_ngrams, i + 1)["window"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: get(starts, i + 1) - start)
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(REPEAT_WINDOW_WORDS))
        )

    def count_repeated_words(ngrams: Column) -> Column:
        indexed = transform(
            ngrams,
            lambda ngram, start: struct(ngram.alias("window"), start.alias("start")),
        )
        has_repeats = size(array_distinct(ngrams)) < size(ngrams)
        return when(
            has_repeats,
            let(let(sort_array(indexed), find_repeated_starts), count_covered_words),
        ).otherwise(0)

    return when(
        size(text_words) > REPEAT_WINDOW_WORDS,
        let(_window_hashes(text_words), count_repeated_words),
    ).otherwise(0)


def _window_hashes(text_words: Column) -> Column:
    """Compute a 64-bit hash of each word n-gram by recursively combining the hashes of shorter n-grams."""

    def hash_ngrams(length: int) -> Column:
        def combine_hashes(left: Column, right: Column, offset: int) -> Column:
            shifted = F.slice(right, offset + 1, size(right))
            return zip_with(left, shifted, lambda x, y: xxhash64(x, y))

        if length == 1:
            return text_words
        if length % 2:
            return combine_hashes(hash_ngrams(length - 1), text_words, length - 1)
        return let(
            hash_ngrams(length // 2),
            lambda halves: combine_hashes(halves, halves, length // 2),
        )

    return F.slice(
        hash_ngrams(REPEAT_WINDOW_WORDS), 1, size(text_words) - REPEAT_WINDOW_WORDS + 1
    )
