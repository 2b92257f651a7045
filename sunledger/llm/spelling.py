"""Group spelling variants by mapping each word to a much more frequent word at edit distance 1.

Words of each length are indexed in a k-d tree over their letter counts. The upper levels partition them into
cells, which Spark distributes to tasks; the lower levels are built within each task (`one_edit`). A word probes
only cells of its own length or one shorter whose bounding box is within one edit. Tasks aggregate matches per
word, so word pairs are never materialized as rows.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    struct,
    translate,
    when,
    xxhash64,
)

from sunledger.llm.kd_tree import KdTree
from sunledger.llm.one_edit import (
    N_AXES,
    WordIndex,
    letter_difference_bounds,
    letter_counts,
    to_code_points,
)
from sunledger.llm.scratch import PickleByValue, store
from sunledger.llm.tiles import TiledJoin
from sunledger.operators.rows import union_all, with_column_no_pushdown

LETTER_RUN = r"[A-Za-zÀ-ÿ]+"

# Maximum sample size, in letters, for fitting the upper tree levels. It only affects how work is partitioned.
_MAX_SAMPLE_LETTERS = 1 << 22
_SAMPLE_LETTERS_PER_CELL = 512

_SEATS = "word string, n long, length long, cell long, is_resident boolean"
_FINDINGS = "word string, n_near long, best string, best_n long"


def extract_words(docs: DataFrame, pattern: str = LETTER_RUN) -> DataFrame:
    """Return a (`doc_id`, `word`) row for each run of letters in each full text, lowercasing only A to Z.

    Null and empty texts produce no rows. Duplicate input rows are not deduplicated.
    """
    run = col("run")
    is_ascii = octet_length(run) == F.length(run)
    word = when(is_ascii, lower(run)).otherwise(
        translate(run, string.ascii_uppercase, string.ascii_lowercase)
    )
    runs = docs.select(
        "doc_id", explode(regexp_extract_all("text", lit(pattern), 0)).alias("run")
    )
    return runs.select("doc_id", word.alias("word"))


def count_words(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Return the count `n` of each `word` with at least `min_length` code points and `min_count` occurrences."""
    words = with_column_no_pushdown(
        occurrences.select("word"), "word", col("word")
    ).filter(F.length("word") >= min_length)
    return (
        words.groupBy("word").agg(count("*").alias("n")).filter(col("n") >= min_count)
    )


def group_variants(
    vocabulary: DataFrame, min_ratio: float = 2, tile_letters: int = 1 << 19
) -> DataFrame:
    """Compute `form`, `root`, `n_near` and `form_n` for each `word` and its count `n`.

    Words are neighbours if they differ by one inserted, deleted or substituted code point; `n_near` is a word's
    total neighbour count. `form` is its most frequent neighbour, with ties broken by code point order, provided
    that neighbour is at least `min_ratio` times as frequent. Otherwise `form` and `form_n` are null. `root` is
    the end of the chain of forms and identifies the group. `tile_letters` only affects how work is partitioned.

    Words may have any length. Counts of duplicate words are summed. Null and empty words, and words without a
    positive count, are dropped.
    """
    if min_ratio <= 1:
        raise ValueError("min_ratio must be above 1, or forms could lead in a circle")
    word_counts = (
        vocabulary.filter(col("word") != "")
        .groupBy("word")
        .agg(F.sum("n").cast("long").alias("n"))
    )
    words = store(word_counts.filter(col("n") > 0), "vocabulary")
    candidate = when(
        col("best").isNotNull(), struct((-col("best_n")).alias("rarity"), "best")
    )
    totals = (
        union_all([words, _find_near_words(words, tile_letters)])
        .groupBy("word")
        .agg(
            F.max("n").alias("n"),
            coalesce(F.sum("n_near"), lit(0)).alias("n_near"),
            F.min(candidate).alias("top"),
        )
    )
    form = when(-col("top.rarity") >= min_ratio * col("n"), col("top"))
    word_forms = totals.select(
        "word",
        form["best"].alias("form"),
        "n",
        "n_near",
        (-form["rarity"]).alias("form_n"),
    )
    word_forms = store(word_forms, "forms")
    with_roots = word_forms.join(_resolve_roots(word_forms), "word", "left")
    return with_roots.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _find_near_words(words: DataFrame, tile_letters: int) -> DataFrame:
    """Return each word's neighbour count and most frequent neighbour for every tile where it has a match."""
    trees = words.sparkSession.sparkContext.broadcast(
        PickleByValue(_build_partition_trees(words, tile_letters))
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _assign_search_cells(batch, trees.value)

    assignments = store(words.mapInArrow(assign_cells, _SEATS), "seats")
    tiles = TiledJoin(
        assignments.filter("is_resident"),
        assignments,
        ["length", "cell"],
        "word",
        F.length("word"),
        tile_letters,
    )
    return tiles.search(_search_tile, _FINDINGS)


def _build_partition_trees(words: DataFrame, tile_letters: int) -> dict[int, KdTree]:
    """Build a k-d tree for each sampled word length, with about one tile of words per leaf."""
    n_letters = words.agg(F.sum(F.length("word"))).first()[0] or 0
    sample_modulus = math.ceil(
        max(tile_letters / _SAMPLE_LETTERS_PER_CELL, n_letters / _MAX_SAMPLE_LETTERS)
    )
    is_sampled = (pmod(xxhash64("word"), lit(sample_modulus)) == 0) & (
        F.length("word") <= _SAMPLE_LETTERS_PER_CELL
    )
    sample = words.filter(is_sampled).toArrow()
    leaf_letters = min(tile_letters, _SAMPLE_LETTERS_PER_CELL)
    return {
        length: KdTree(
            letter_counts(to_code_points(group["word"])), max(leaf_letters // length, 1)
        )
        for length, group in _group_by_length(sample)
    }


def _group_by_length(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.Table | pa.RecordBatch]]:
    lengths = pc.utf8_length(rows["word"])
    for length in pc.unique(lengths).to_pylist():
        yield length, rows.filter(pc.equal(lengths, length))


def _assign_search_cells(
    batch: pa.RecordBatch, trees: Mapping[int, KdTree]
) -> Iterator[pa.RecordBatch]:
    """Pair each word with the cells it must probe. `is_resident` marks the cell that contains the word."""
    single_cell_tree = KdTree(np.empty((0, N_AXES), np.uint8), 1)
    for word_length, group in _group_by_length(batch):
        counts = letter_counts(to_code_points(group["word"]))
        for target_length in (word_length, word_length - 1):
            cells, row_indices, distances = zip(
                *trees.get(target_length, single_cell_tree).reach(
                    counts, *letter_difference_bounds(word_length, target_length)
                )
            )
            assigned = group.take(np.concatenate(row_indices))
            yield pa.record_batch(
                {
                    "word": assigned["word"],
                    "n": assigned["n"],
                    "length": np.full(len(assigned), target_length),
                    "cell": np.repeat(cells, list(map(len, row_indices))),
                    "is_resident": (np.concatenate(distances) == 0)
                    & (target_length == word_length),
                }
            )


def _search_tile(residents: pa.Table, visitors: pa.Table) -> pa.Table:
    """Match probe words (`visitors`) against indexed words (`residents`) and aggregate neighbours per word.

    Equal-length words find each other. Words never probe longer ones, so matches between different lengths
    are also recorded in reverse.
    """
    frequency_order = [("n", "descending"), ("word", "ascending")]
    residents = residents.sort_by(frequency_order)
    results = []
    index = WordIndex(to_code_points(residents["word"]))
    for length, group in _group_by_length(visitors.sort_by(frequency_order)):
        forward_counts = _NeighbourCounts(group, residents)
        reverse_counts = _NeighbourCounts(residents, group)
        for probe_indices, match_indices in index.near(to_code_points(group["word"])):
            forward_counts.add(probe_indices, match_indices)
            reverse_counts.add(match_indices, probe_indices)
        results.append(forward_counts.findings())
        if length > residents["length"][0].as_py():
            results.append(reverse_counts.findings())
    return pa.concat_tables(results)


class _NeighbourCounts:
    """Accumulates each word's neighbour count and its first neighbour in candidate order."""

    def __init__(self, words: pa.Table, candidates: pa.Table) -> None:
        self._words, self._others = words, candidates
        self._counts = np.zeros(len(words), np.int64)
        self._firsts = np.full(len(words), len(candidates))

    def add(self, words: np.ndarray, neighbours: np.ndarray) -> None:
        np.add.at(self._counts, words, 1)
        np.minimum.at(self._firsts, words, neighbours)

    def findings(self) -> pa.Table:
        matched_rows = np.flatnonzero(self._counts)
        words = self._words["word"].take(matched_rows)
        best = self._others.take(self._firsts[matched_rows])
        return pa.table(
            {
                "word": words,
                "n_near": self._counts[matched_rows],
                "best": best["word"],
                "best_n": best["n"],
            }
        )


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Resolve the `root` of each word that has a form, using pointer jumping.

    Counts grow geometrically along a chain, so a few iterations are enough.
    """
    links = word_forms.filter(col("form").isNotNull()).select(
        "word", col("form").alias("root")
    )
    while True:
        next_hops = links.select(
            col("word").alias("root"), col("root").alias("further")
        )
        joined = store(links.join(next_hops, "root", "left"), "roots")
        links = joined.select("word", coalesce("further", "root").alias("root"))
        if joined.filter(col("further").isNotNull()).isEmpty():
            return links
