"""Estimates each country's total generation from its reporting systems.

Non-reporting systems are never expanded into daily rows. Their capacity is the cumulative installed capacity on
a given day, looked up with an as-of join, minus the capacity that reported on that day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    when,
)

from sunledger.functions import periods
from sunledger.functions.geo import has_valid_location
from sunledger.functions.numeric import positive_or_null
from sunledger.functions.solar import MAX_KWH_PER_KW
from sunledger.operators.as_of import as_of_join
from sunledger.runtime import materialize
from sunledger.schemas import GENERATED

_MIN_DATE_SQL = "DATE '0001-01-01'"
_COUNTRY_LEVEL_AREA = -1
_AREA_KEY = ["country_sid", "area"]

# Additive capacity measures. Sizes are exact decimals, so subtracting two sums has no rounding error.
# Sizes too large for the decimal type are summed separately in `huge_w` to preserve the precision of the rest.
_CAPACITY_COLUMNS = ("n_systems", "usual_w", "huge_w")
_MAX_USUAL_W = 1e15


def fleet_generation(daily_df: DataFrame, systems: DataFrame) -> DataFrame:
    """Compute measured generation, non-reporting capacity and estimated total generation per country and day.

    Only days with a plausible reading are included. A system of known size is non-reporting unless it has a reading
    or was installed later. Its yield per kilowatt is imputed from the readings in its one-degree cell, falling back
    to those of its whole country.
    """
    fleet = _get_sized_systems(systems)
    added_capacity = _group_by_area(fleet, "installed_on").agg(
        *[F.sum(name).alias(name) for name in _CAPACITY_COLUMNS]
    )
    cumulative_window = Window.partitionBy(*_AREA_KEY).orderBy("installed_on")
    running_totals = [
        F.sum(name).over(cumulative_window).alias(name) for name in _CAPACITY_COLUMNS
    ]
    installed = added_capacity.select(
        *_AREA_KEY, col("installed_on").alias("gen_date"), *running_totals
    )

    is_plausible = (col(GENERATED) * 1000).between(0, MAX_KWH_PER_KW * col("size_w"))
    is_installed = col("installed_on") <= col("gen_date")
    reported = _group_by_area(
        daily_df.join(fleet, "sid").filter(is_plausible), "gen_date"
    ).agg(
        count("*").alias("reporting_count"),
        F.sum(GENERATED).alias("measured_kwh"),
        (F.sum(GENERATED).cast("double") / F.sum("size_w")).alias("kwh_per_w"),
        *[
            F.sum(when(is_installed, col(name)).otherwise(0)).alias(name)
            for name in _CAPACITY_COLUMNS
        ],
    )
    joined = as_of_join(
        materialize(reported, "reported"),
        installed,
        by=_AREA_KEY,
        on="gen_date",
        name="installed",
    )
    non_reporting = joined.withColumns(
        {
            name: coalesce(f"installed.{name}", lit(0)) - col(name)
            for name in _CAPACITY_COLUMNS
        }
    )

    is_country = col("area") == _COUNTRY_LEVEL_AREA

    def get_country_value(value: Column) -> Column:
        return F.max(when(is_country, value))

    def subtract_cell_totals(name: str) -> Column:
        return F.sum(when(is_country, col(name)).otherwise(-col(name))).cast("double")

    non_reporting_w = col("usual_w").cast("double") + col("huge_w")
    cell_imputed_kwh = F.sum(
        when(is_country, 0.0).otherwise(non_reporting_w * col("kwh_per_w"))
    )
    country_imputed_kwh = (
        subtract_cell_totals("usual_w") + subtract_cell_totals("huge_w")
    ) * get_country_value(col("kwh_per_w"))
    return non_reporting.groupBy("country_sid", "gen_date").agg(
        get_country_value(col("reporting_count")).alias("reporting_count"),
        get_country_value(col("measured_kwh")).alias("measured_kwh"),
        get_country_value(col("n_systems")).alias("silent_count"),
        (get_country_value(non_reporting_w) / 1000).alias("silent_kw"),
        (
            get_country_value(col("measured_kwh")).cast("double")
            + cell_imputed_kwh
            + country_imputed_kwh
        ).alias("estimated_kwh"),
    )


def _get_sized_systems(systems: DataFrame) -> DataFrame:
    size = col("size_w")
    fits_decimal = col("size_w") < _MAX_USUAL_W
    return systems.filter(positive_or_null(size).isNotNull()).select(
        "sid",
        "country_sid",
        size,
        when(
            has_valid_location(),
            (floor("latitude") + 90) * 361 + floor("longitude") + 180,
        ).alias("cell"),
        coalesce(periods.day("installation_date"), expr(_MIN_DATE_SQL)).alias(
            "installed_on"
        ),
        lit(1).alias("n_systems"),
        when(fits_decimal, size).otherwise(0).cast("decimal(27,12)").alias("usual_w"),
        when(fits_decimal, 0).otherwise(size).alias("huge_w"),
    )


def _group_by_area(df: DataFrame, date_col: str) -> GroupedData:
    """Group rows by `date_col` at both the grid cell and country levels."""
    area = explode(array_compact(array(lit(_COUNTRY_LEVEL_AREA), "cell")))
    return df.withColumn("area", area).groupBy(*_AREA_KEY, date_col)
