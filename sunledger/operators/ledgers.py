"""Reports that combine multiple time series per system.

They join on `sid` alone and look up the period in a per-system map, whose size is bounded by the number of
calendar periods. Joining on more columns than the inputs are partitioned by would make Spark shuffle both
sides; this way, tables bucketed by system (`sources.buckets`) need no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    last_day,
    lit,
    make_date,
    map_from_entries,
    map_keys,
    sequence,
    size,
    struct,
    trunc,
    try_divide,
    try_element_at,
    when,
)

from sunledger.functions.solar import capacity_kw
from sunledger.schemas import GENERATED, SERIES


def aggregate_to_period_map(
    df: DataFrame, period: Column, name: str, **aggregates: Column
) -> DataFrame:
    """Return one row per `sid`, with a map column `name` from each non-null period to a struct of aggregates."""
    summary = struct(*[expr.alias(alias) for alias, expr in aggregates.items()])
    periods_df = df.groupBy("sid", period.alias("period")).agg(summary.alias("summary"))
    return periods_df.groupBy("sid").agg(
        map_from_entries(collect_list(struct("period", "summary"))).alias(name)
    )


def build_yearly_ledger(
    systems_df: DataFrame, series_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Count and sum the generation values of each of the four live series, per system and year.

    Weeks count towards their ISO year. `source` is the coarsest series with a value, since it has the fewest
    gaps, and `kwh_per_kw` is the yield computed from that series.
    """
    ledger_df = systems_df.select("sid", "country_sid", capacity_kw().alias("kw"))
    for grain in SERIES:
        year = F.year("gen_date") if grain == "daily" else col("gen_year")
        year_map_df = aggregate_to_period_map(
            series_dfs[grain], year, grain, count=count(GENERATED), kwh=F.sum(GENERATED)
        )
        ledger_df = ledger_df.join(year_map_df, "sid", "left")
    all_years = array_distinct(flatten(array_compact(array(*map(map_keys, SERIES)))))
    entries = {grain: try_element_at(grain, col("gen_year")) for grain in SERIES}
    totals = {grain: entries[grain]["kwh"] for grain in reversed(SERIES)}
    return ledger_df.withColumn("gen_year", explode(all_years)).select(
        "sid",
        "gen_year",
        "country_sid",
        *[
            coalesce(entries[grain]["count"], lit(0)).alias(f"{grain}_count")
            for grain in SERIES
        ],
        *[totals[grain].alias(f"{grain}_kwh") for grain in SERIES],
        coalesce(
            *[when(total.isNotNull(), grain) for grain, total in totals.items()]
        ).alias("source"),
        try_divide(coalesce(*totals.values()).cast("double"), "kw").alias("kwh_per_kw"),
    )


def impute_missing_days(daily_df: DataFrame, monthly_df: DataFrame) -> DataFrame:
    """Impute daily generation by spreading each month's unreported remainder evenly across its missing days.

    A month is skipped if it has no daily values, or if its total is missing or stale (less than the daily sum).
    """
    aggregates = {"days": collect_list("gen_date"), "kwh": F.sum(GENERATED)}
    reported_df = aggregate_to_period_map(
        daily_df.filter(col(GENERATED).isNotNull()),
        trunc("gen_date", "month"),
        "reported",
        **aggregates,
    )
    is_valid_month = col("gen_year").between(1, 9999) & col("gen_month").between(1, 12)
    month_start = when(is_valid_month, make_date("gen_year", "gen_month", lit(1)))
    month_summary = try_element_at("reported", col("start"))
    gaps_df = (
        monthly_df.withColumn("start", month_start)
        .join(reported_df, "sid")
        .select(
            "sid",
            array_except(
                sequence("start", last_day("start")), month_summary["days"]
            ).alias("lacking"),
            (col(GENERATED) - month_summary["kwh"]).alias("unreported_kwh"),
        )
    )
    return gaps_df.filter(col("unreported_kwh") >= 0).select(
        "sid",
        explode("lacking").alias("gen_date"),
        size("lacking").alias("missing_days"),
        "unreported_kwh",
        try_divide(col("unreported_kwh").cast("double"), size("lacking")).alias(
            "estimated_kwh"
        ),
    )
