"""Column expressions for trimming, matching and formatting strings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    create_map,
    format_string,
    lit,
    lower,
    regexp_replace,
    rtrim,
    try_element_at,
    when,
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def trim(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def trim_end(text: Column | str) -> Column:
    """Strip trailing Unicode whitespace."""
    return rtrim(text, lit(WHITE_SPACE))


def fold(text: Column | str) -> Column:
    """Trim and lowercase text so that user-entered values can be compared."""
    return lower(trim(text))


def normalize_category(text: Column | str) -> Column:
    """Trim and lowercase a reporting category, defaulting to `unknown` if it is null or blank."""
    normalized = fold(text)
    return when(normalized != "", normalized).otherwise("unknown")


def matches_fully(text: Column | str, pattern: str) -> Column:
    """Return whether the pattern matches the entire text. Unlike `$`, the anchor allows no trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def map_values(text: Column, mapping: Mapping[str, object]) -> Column:
    """Look up the text in `mapping`, returning null if the key is missing."""
    return try_element_at(
        create_map(*[lit(item) for pair in mapping.items() for item in pair]), text
    )


def plain_decimal(number: Column) -> Column:
    """Format a finite number to at most six decimal places, with no exponent, trailing zeros or negative zero."""
    rounded = number.try_cast("decimal(38,6)").cast("string")
    formatted = coalesce(rounded, format_string("%.1f", number.cast("double")))
    return when(number.isNotNull(), regexp_replace(formatted, r"\.?0+\z", ""))
