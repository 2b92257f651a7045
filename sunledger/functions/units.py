"""Parsers for the site's number and quantity formats. Text that does not match the format returns null."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    when,
)

from sunledger.functions.text import as_column, matches_fully, trim
from sunledger.schemas import MEASURE

NUMBER_PATTERN = r"-?[0-9,]*\.?[0-9]++"
COORDINATE_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
SITE_KEY_PATTERN = "[0-9]{1,18}"
CURRENCY_SIGNS = "$€£¤"

# Maps each unit to the power of ten that converts it to the stored unit.
# Order matters: a unit must precede any unit that is its suffix, e.g. `kWh` before `Wh`.
ENERGY_UNITS = {"kWh": 0, "MWh": 3, "Wh": -3}
EFFICIENCY_UNITS = {"kwh/kw": 0, "mwh/kw": 3, "wh/kw": -3}
POWER_UNITS = {"kw": 3, "mw": 6, "w": 0}


def _to_measure(number_text: Column) -> Column:
    return replace(number_text, lit(",")).try_cast(MEASURE)


def _parse_quantity(text: Column, units: Mapping[str, int]) -> Column:
    # Replace the unit with an exponent so that the cast scales exactly and rounds only once.
    scientific_text = text
    for unit, exponent in units.items():
        scientific_text = replace(scientific_text, lit(unit), lit(f"E{exponent}"))
    return when(
        matches_fully(text, f"{NUMBER_PATTERN}(?:{'|'.join(units)})"),
        _to_measure(scientific_text),
    )


def energy_kwh(text: Column | str) -> Column:
    """Parse an energy value such as `850Wh`, `1,234.5kWh` or `1.5MWh` into kilowatt-hours (case-sensitive)."""
    return _parse_quantity(as_column(text), ENERGY_UNITS)


def efficiency_kwh_per_kw(text: Column | str) -> Column:
    """Parse an efficiency such as `2.5kWh/kW`, or its `Wh` or `MWh` form, into kWh per kW (case-insensitive)."""
    return _parse_quantity(lower(text), EFFICIENCY_UNITS)


def power_w(text: Column | str) -> Column:
    """Parse a power value such as `250W`, `5.5kW` or `1MW` into watts (case-insensitive)."""
    return _parse_quantity(lower(text), POWER_UNITS).cast("double")


def count(text: Column | str) -> Column:
    """Parse a string of 1 to 9 digits as an int."""
    return when(matches_fully(text, "[0-9]{1,9}"), as_column(text).try_cast("int"))


def parse_site_key(text: Column | str) -> Column:
    """Parse a site key (1 to 18 digits) as a bigint."""
    return when(
        matches_fully(text, SITE_KEY_PATTERN), as_column(text).try_cast("bigint")
    )


def coordinate(text: Column | str) -> Column:
    """Parse a coordinate in decimal degrees, without validating its range."""
    return when(
        matches_fully(text, COORDINATE_PATTERN), as_column(text).try_cast("double")
    )


def tilt_degrees(text: Column | str) -> Column:
    """Extract the leading number from text such as `22.5 Degrees`."""
    return regexp_extract(text, rf"\A{COORDINATE_PATTERN}", 0).try_cast("double")


def credit_amount(text: Column | str) -> Column:
    """Parse the amount of a feed-in credit such as `$1,204.50`."""
    amount = regexp_replace(trim(text), rf"\A[{CURRENCY_SIGNS}]", "")
    return when(matches_fully(amount, NUMBER_PATTERN), _to_measure(amount))


def credit_currency(text: Column | str) -> Column:
    """Extract the leading currency symbol of a feed-in credit, defaulting to `none`."""
    symbol = substring(trim(text), 1, 1)
    return when(symbol.isin(*CURRENCY_SIGNS), symbol).otherwise("none")
