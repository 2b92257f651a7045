"""Column expressions for handling NaN and infinity, and for exact decimal aggregation."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    count,
    lit,
    size,
    try_divide,
    when,
)

from sunledger.functions.text import as_column
from sunledger.schemas import TOTAL


def finite_or_null(number: Column | str) -> Column:
    """Return the number, or null if it is NaN or infinite."""
    return when(F.abs(number) < math.inf, as_column(number))


def positive_or_null(number: Column | str) -> Column:
    """Return the number if it is finite and positive, otherwise null."""
    return when(as_column(number) > 0, finite_or_null(number))


def exact_mean(measure: Column | str) -> Column:
    """Return the mean of a decimal column as a double, using an exact sum and no rounding to a decimal scale."""
    return try_divide(F.sum(measure).cast("double"), count(measure))


def exact_array_sum(measures: Column | str) -> Column:
    """Sum an array of decimals, ignoring nulls. Return null if there are no non-null elements."""
    values = array_compact(measures)
    total = aggregate(
        values, lit(0).cast(TOTAL), lambda acc, value: (acc + value).cast(TOTAL)
    )
    return when(size(values) > 0, total)
