"""Summary aggregations whose shuffle size stays small regardless of input size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_format,
    lit,
    month,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    xxhash64,
)

from sunledger.functions import periods
from sunledger.operators.rows import alias_columns, with_column_no_pushdown

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def efficiency_quantiles(
    daily_df: DataFrame, systems: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Compute the approximate p10, p50 and p90 daily yield per country and calendar month."""
    efficiency_df = daily_df.select(
        "sid",
        month("gen_date").alias("gen_month"),
        col("efficiency_kwh_per_kw").cast("double"),
    )
    quantiles = percentile_approx(
        "efficiency_kwh_per_kw", list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        efficiency_df.dropna()
        .join(systems.select("sid", "country_sid"), "sid")
        .groupBy("country_sid", "gen_month")
        .agg(
            count("*").alias("value_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def scrape_coverage(records: DataFrame, log2_sketch_size: int = 14) -> DataFrame:
    """Count daily records and estimate distinct systems and system-days, per month and overall (`all`).

    A theta sketch keeps the smallest hashes, so its estimate is unaffected by row order and duplicates and is
    exact up to the sketch size. The monthly sketches are merged for the overall estimate. The default size has
    a standard error of 0.8%.
    """
    dated_df = with_column_no_pushdown(
        records, "gen_date", periods.day("date_text")
    ).select("sid", "gen_date")
    sketch_inputs = {
        "system_count": col("sid"),
        "system_days": xxhash64("sid", "gen_date"),
    }
    monthly_df = (
        dated_df.dropna()
        .groupBy(trunc("gen_date", "month").alias("month"))
        .agg(
            count("*").alias("row_count"),
            *[
                theta_sketch_agg(value, log2_sketch_size).alias(name)
                for name, value in sketch_inputs.items()
            ],
        )
        .select(
            date_format("month", "yyyy-MM").alias("month_label"),
            "row_count",
            *sketch_inputs,
        )
    )
    overall_df = monthly_df.agg(
        lit("all").alias("month_label"),
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        *[
            theta_union_agg(name, log2_sketch_size).alias(name)
            for name in sketch_inputs
        ],
    )
    estimates = {name: theta_sketch_estimate(name) for name in sketch_inputs}
    return monthly_df.unionByName(overall_df).select(
        "month_label", "row_count", *alias_columns(estimates)
    )


def find_hot_systems(records: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the systems that account for at least `min_percent` of all rows with a `sid`.

    Partial aggregation shuffles only one count per system and task, so exact counts are used.
    """
    counts_df = (
        records.filter(col("sid").isNotNull())
        .groupBy("sid")
        .agg(count("*").alias("estimated_rows"))
    )
    counts_df = counts_df.withColumn("total_rows", records.agg(count("sid")).scalar())
    return counts_df.filter(
        col("estimated_rows") * 100 >= col("total_rows") * min_percent
    )
