"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    regexp_count,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Rows that match on these columns are duplicates of the same document. Null ids compare as equal.
DOCUMENT_KEY = ("doc_id", "text_hash")


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def document_key() -> list[Column]:
    return [col("doc_id"), xxhash64(text_or_empty()).alias("text_hash")]


def words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, regardless of how often the lambdas in `body` reference it."""
    return transform(array(value), lambda bound: body(bound))[0]


def pack_row() -> Column:
    """Pack all columns into a struct named `row` to avoid name collisions with an operator's own columns."""
    return struct("*").alias("row")


def unpack_rows(
    packed: DataFrame, updates: Mapping[str, Column] | None = None
) -> DataFrame:
    """Expand the struct created by `pack_row`, applying `updates` only to columns that already exist."""
    row = col("row")
    field_names = packed.schema["row"].dataType.names
    for name, value in (updates or {}).items():
        if name in field_names:
            row = row.withField(name, value)
    return packed.select(row.alias("row")).select("row.*")
