"""Shared constants and column expressions for solar installations."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import dayofyear, when

from sunledger.functions.numeric import positive_or_null
from sunledger.functions.text import fold, map_values

# Upper bound on the daily yield of a fixed panel; larger values are data errors.
MAX_KWH_PER_KW = 12

# Panel azimuth in degrees from south, positive towards west.
ASPECTS = {
    "south": 0,
    "south west": 45,
    "west": 90,
    "north west": 135,
    "north": 180,
    "north east": -135,
    "east": -90,
    "south east": -45,
}

# Sky conditions that owners can report, ordered from brightest to darkest.
SKY_CONDITIONS = ("fine", "partly cloudy", "mostly cloudy", "cloudy", "showers", "snow")


def capacity_kw() -> Column:
    """Return a system's capacity in kilowatts, or null unless `size_w` is finite and positive."""
    return positive_or_null("size_w") / 1000


def aspect(orientation: Column | str = "orientation") -> Column:
    """Map a compass direction to its azimuth, ignoring case and surrounding whitespace; null if unrecognized."""
    return map_values(fold(orientation), ASPECTS)


def parse_sky_condition(conditions: Column | str = "conditions") -> Column:
    """Normalize owner-reported conditions to one of `SKY_CONDITIONS`, or null if unrecognized."""
    normalized = fold(conditions)
    return when(normalized.isin(*SKY_CONDITIONS), normalized)


def year_angle(date: Column | str) -> Column:
    """Convert a date's day of year to an angle in radians."""
    return 2 * math.pi * dayofyear(date) / 365.25
