"""Parse scraped text into typed columns. An unparseable value becomes null without affecting other columns.

Rows extracted from pages and records delivered by crawlers have the same text columns, so both are
normalized here. Building the expressions takes hundreds of JVM calls, so they are cached.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, size, when

from sunledger.functions import periods, units
from sunledger.functions.text import as_column, trim
from sunledger.operators.rows import alias_columns, with_column_no_pushdown
from sunledger.schemas import (
    DAILY_TEXT_COLUMNS,
    PERIOD_TEXT_COLUMNS,
    SERIES,
    SPEC_FIELDS,
)

# Parsers for the specification fields that need conversion; other fields keep the raw form text.
_SPEC_PARSERS = {
    "number_of_panels": units.count,
    "panel_max_power_w": units.power_w,
    "size_w": units.power_w,
    "number_of_inverters": units.count,
    "inverter_size_w": units.power_w,
    "tilt_deg": units.tilt_degrees,
}


def raw_column_names(grain: str) -> tuple[str, ...]:
    """Return the raw text column names for a grain; the first is the period label."""
    return DAILY_TEXT_COLUMNS if grain == "daily" else PERIOD_TEXT_COLUMNS


@cache
def label_start(grain: str) -> Column:
    """Parse a raw row's period label into the period start date."""
    return periods.period_start(grain, raw_column_names(grain)[0])


@cache
def _energy_measures() -> tuple[Column, ...]:
    return (
        units.energy_kwh("generated_text").alias("generated_kwh"),
        units.efficiency_kwh_per_kw("efficiency_text").alias("efficiency_kwh_per_kw"),
        units.energy_kwh("exported_text").alias("exported_kwh"),
    )


@cache
def _daily_measures() -> tuple[Column, ...]:
    return (
        *_energy_measures(),
        col("peak_power_text").alias("peak_power"),
        periods.clock("peak_time_text").alias("peak_time"),
        trim("conditions_text").alias("conditions"),
    )


@cache
def _period_measures() -> tuple[Column, ...]:
    return (
        *_energy_measures(),
        col("fit_credit_text").alias("fit_credit"),
        units.energy_kwh("low_text").alias("low_kwh"),
        units.energy_kwh("high_text").alias("high_kwh"),
        units.energy_kwh("average_text").alias("average_kwh"),
    )


def measure_columns(grain: str) -> tuple[Column, ...]:
    """Return the typed measure columns for a grain. The three non-daily grains share the same measures."""
    return _daily_measures() if grain == "daily" else _period_measures()


def with_period_start(
    raw_df: DataFrame, grains: Sequence[str], grain: Column | None = None
) -> DataFrame:
    """Add `period_start`, parsed from the period label. For mixed-grain input, `grain` gives each row's grain."""
    start_dates = [
        label_start(name) if grain is None else when(grain == name, label_start(name))
        for name in grains
    ]
    return with_column_no_pushdown(raw_df, "period_start", coalesce(*start_dates))


def normalize_series(
    raw_df: DataFrame, grain: str, passthrough_columns: Sequence[Column | str]
) -> DataFrame:
    """Parse raw rows of one grain into period key columns and typed measures, keeping `passthrough_columns`."""
    dated_df = with_period_start(raw_df, [grain])
    return dated_df.select(
        *passthrough_columns,
        *alias_columns(periods.period_key_columns(grain, "period_start")),
        *measure_columns(grain),
    )


def build_series_updates(typed_df: DataFrame, grain: str) -> DataFrame:
    """Build updates for a grain's table from typed rows with that `grain` and no rejection `reason`."""
    accepted_df = typed_df.filter((col("grain") == grain) & col("reason").isNull())
    period_columns = alias_columns(periods.period_key_columns(grain, "period_start"))
    return accepted_df.select(
        "sid", "origin", *period_columns, *SERIES[grain].field_groups["origin"]
    )


def is_full_form() -> Column:
    """Check whether `form_values` has an entry for every specification field. The result is never null."""
    return coalesce(size("form_values") >= len(SPEC_FIELDS), lit(False))


@cache
def _spec_fields() -> tuple[Column, ...]:
    """Parse the specification fields from `form_values` by position."""
    return tuple(
        _SPEC_PARSERS.get(name, as_column)(get("form_values", position)).alias(name)
        for position, name in enumerate(SPEC_FIELDS)
    )


def normalize_specs(
    raw_df: DataFrame, passthrough_columns: Sequence[Column | str]
) -> DataFrame:
    """Filter to complete specification forms and parse them into typed fields, keeping `passthrough_columns`."""
    return raw_df.filter((col("kind") == "info") & is_full_form()).select(
        *passthrough_columns, *_spec_fields()
    )


def normalize_locations(
    raw_df: DataFrame, passthrough_columns: Sequence[Column | str]
) -> DataFrame:
    """Filter to location records and parse `latitude` and `longitude`, keeping `passthrough_columns`."""
    coordinates = {
        "latitude": units.coordinate("latitude_text"),
        "longitude": units.coordinate("longitude_text"),
    }
    return raw_df.filter(col("kind") == "location").select(
        *passthrough_columns, *alias_columns(coordinates)
    )
