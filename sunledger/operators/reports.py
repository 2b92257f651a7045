"""Fleet-level reports computed from live time series rows.

Each report pre-aggregates the series per system before joining the systems table. This avoids skew: a
country with a third of the fleet only ever appears as a grouping key for partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    greatest,
    lag,
    lit,
    median,
    try_divide,
    when,
    year,
)

from sunledger.functions import periods, units
from sunledger.functions.geo import has_valid_location
from sunledger.functions.numeric import positive_or_null
from sunledger.functions.solar import MAX_KWH_PER_KW, capacity_kw
from sunledger.functions.text import normalize_category
from sunledger.operators.ordered import median_per_group
from sunledger.operators.rollups import with_period
from sunledger.operators.rows import (
    join_skewed_to_aggregate,
    alias_columns,
    top_n_per_group,
    with_column_no_pushdown,
)
from sunledger.runtime import checkpoint


def _with_country_name(report: DataFrame, countries: DataFrame) -> DataFrame:
    country_names = countries.select(col("sid").alias("country_sid"), "country_name")
    other_columns = [name for name in report.columns if name != "country_sid"]
    return report.join(country_names, "country_sid", "left").select(
        "country_sid", "country_name", *other_columns
    )


def _get_sized_systems(systems: DataFrame) -> DataFrame:
    """Return systems with a valid capacity, added as `kw`."""
    return systems.withColumn("kw", capacity_kw()).filter(col("kw").isNotNull())


def country_monthly_yield(
    daily: DataFrame, systems: DataFrame, countries: DataFrame
) -> DataFrame:
    """Compute generation, reporting capacity and yield per kW per reported day, by country and month."""
    per_system = (
        with_period(daily.filter(col("generated_kwh") >= 0), "monthly")
        .groupBy("sid", "gen_year", "gen_month")
        .agg(count("*").alias("days"), F.sum("generated_kwh").alias("kwh"))
    )
    report = (
        per_system.join(_get_sized_systems(systems), "sid")
        .groupBy("country_sid", "gen_year", "gen_month")
        .agg(
            count("*").alias("system_count"),
            F.sum("days").alias("system_days"),
            F.sum("kwh").alias("generated_kwh"),
            F.sum("kw").alias("capacity_kw"),
            try_divide(
                F.sum("kwh").cast("double"), F.sum(col("kw") * col("days"))
            ).alias("kwh_per_kw_day"),
        )
    )
    return _with_country_name(report, countries)


def country_top_systems(
    yearly: DataFrame, systems: DataFrame, countries: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` most efficient systems per country and year, with the total number of systems ranked."""
    group_by = ["country_sid", "gen_year"]
    output_columns = ["sid", "system_name", "efficiency_kwh_per_kw", "generated_kwh"]
    eligible = (
        yearly.filter(col("efficiency_kwh_per_kw").isNotNull())
        .join(systems, "sid")
        .select(*group_by, *output_columns)
    )
    order_by = [desc("efficiency_kwh_per_kw"), desc_nulls_last("generated_kwh"), "sid"]
    group_counts = eligible.groupBy(*group_by).agg(count("*").alias("competitors"))
    report = top_n_per_group(eligible, group_by, order_by, top_n).join(
        group_counts, group_by
    )
    return _with_country_name(
        report.select(*group_by, "position", *output_columns, "competitors"), countries
    )


def capacity_growth(systems: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute the systems and kilowatts installed per country and year, with running totals."""
    running_window = Window.partitionBy("country_sid").orderBy("install_year")
    report = (
        _get_sized_systems(systems)
        .groupBy(
            "country_sid", year(periods.day("installation_date")).alias("install_year")
        )
        .agg(count("*").alias("systems_added"), F.sum("kw").alias("kw_added"))
        .filter(col("install_year").isNotNull())
        .withColumns(
            {
                "systems_total": F.sum("systems_added").over(running_window),
                "kw_total": F.sum("kw_added").over(running_window),
            }
        )
    )
    return _with_country_name(report, countries)


def yield_by_design(monthly: DataFrame, systems: DataFrame) -> DataFrame:
    """Compute mean yield by hemisphere, orientation, shading and panel brand; `ALL` marks a subtotal."""
    dimensions = {
        "hemisphere": when(col("latitude") < 0, "south").otherwise("north"),
        **{
            name: normalize_category(name)
            for name in ("orientation", "shading", "panel_brand")
        },
    }
    per_system = (
        monthly.filter(col("efficiency_kwh_per_kw").between(0, MAX_KWH_PER_KW))
        .groupBy("sid")
        .agg(count("*").alias("months"), F.sum("efficiency_kwh_per_kw").alias("total"))
    )
    return (
        per_system.join(
            systems.filter(has_valid_location()).select(
                "sid", *alias_columns(dimensions)
            ),
            "sid",
        )
        .cube(*dimensions)
        .agg(
            count("*").alias("system_count"),
            F.sum("months").alias("month_count"),
            (F.sum("total").cast("double") / F.sum("months")).alias("mean_efficiency"),
        )
        .fillna("ALL", list(dimensions))
    )


def export_earnings(monthly: DataFrame, systems: DataFrame) -> DataFrame:
    """Compute feed-in credit and the implied tariff per country, year and currency."""
    sums = [
        F.sum("credit").alias("credit"),
        F.sum("exported_kwh").alias("exported_kwh"),
    ]
    per_system = (
        with_column_no_pushdown(monthly, "credit", units.credit_amount("fit_credit"))
        .filter((col("exported_kwh") > 0) & col("credit").isNotNull())
        .groupBy(
            "sid", "gen_year", units.credit_currency("fit_credit").alias("currency")
        )
        .agg(count("*").alias("months"), *sums)
    )
    return (
        per_system.join(systems.select("sid", "country_sid"), "sid")
        .groupBy("country_sid", "gen_year", "currency")
        .agg(
            count("*").alias("system_count"),
            F.sum("months").alias("month_count"),
            *sums,
        )
        .withColumn(
            "credit_per_kwh",
            col("credit").cast("double") / col("exported_kwh").cast("double"),
        )
    )


def degradation_rates(
    monthly: DataFrame, systems: DataFrame, min_pairs: int = 6
) -> DataFrame:
    """Compute each system's year-over-year yield retention and the median for its panel brand.

    Each month is compared with the same month a year earlier to remove seasonality. Taking the
    median of those ratios suppresses outliers caused by unusual weather and outages.
    """
    efficiency = col("efficiency_kwh_per_kw").cast("double")
    yoy_window = Window.partitionBy("sid").orderBy("gen_month", "gen_year")
    has_prior_year = (lag("gen_month").over(yoy_window) == col("gen_month")) & (
        lag("gen_year").over(yoy_window).cast("bigint") + 1 == col("gen_year")
    )
    per_system = checkpoint(
        monthly.filter(efficiency > 0)
        .select(
            "sid",
            when(has_prior_year, efficiency / lag(efficiency).over(yoy_window)).alias(
                "ratio"
            ),
        )
        .groupBy("sid")
        .agg(
            count("ratio").alias("pair_count"),
            median("ratio").alias("yearly_retention"),
        )
        .filter(col("pair_count") >= min_pairs)
        .join(
            systems.select(
                "sid", normalize_category("panel_brand").alias("panel_brand")
            ),
            "sid",
        )
    )
    brand_medians = median_per_group(
        per_system, ["panel_brand"], "yearly_retention", "sid"
    )
    return join_skewed_to_aggregate(per_system, brand_medians, "panel_brand").select(
        "sid",
        "panel_brand",
        "pair_count",
        "yearly_retention",
        col("median").alias("brand_retention"),
    )


def inverter_clipping(daily: DataFrame, systems: DataFrame) -> DataFrame:
    """Count the days on which peak power reached the inverter limit, per system and year."""
    limit = positive_or_null("inverter_size_w") * greatest(
        "number_of_inverters", lit(1)
    )
    limits = systems.select(
        "sid",
        limit.alias("limit_w"),
        (positive_or_null("size_w") / limit).alias("size_to_limit"),
    )
    peaks = with_column_no_pushdown(
        with_period(daily, "yearly"), "peak_w", units.power_w("peak_power")
    )
    return (
        peaks.filter(col("peak_w") > 0)
        .join(limits.filter(col("limit_w").isNotNull()), "sid")
        .groupBy("sid", "gen_year")
        .agg(
            F.max("limit_w").alias("limit_w"),
            count("*").alias("peak_days"),
            count_if(col("peak_w") >= col("limit_w")).alias("clipped_days"),
            F.max("peak_w").alias("max_peak_w"),
            F.max("size_to_limit").alias("size_to_limit"),
        )
    )
