"""Weekly, monthly and yearly rollups computed from live daily rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from sunledger.functions.numeric import exact_mean
from sunledger.functions.periods import period_no, period_key_columns
from sunledger.operators.rows import alias_columns, union_all
from sunledger.schemas import BIGINT, DOUBLE, MEASURE, PERIOD_SERIES, TOTAL, Table

_METRIC_COLUMNS = {
    "day_count": BIGINT,
    "generated_kwh": TOTAL,
    "exported_kwh": TOTAL,
    "efficiency_kwh_per_kw": DOUBLE,
    "low_kwh": MEASURE,
    "high_kwh": MEASURE,
    "average_kwh": DOUBLE,
}
ROLLUPS = {
    grain: Table(
        f"{grain}_rollup",
        {**{name: table.columns[name] for name in table.key}, **_METRIC_COLUMNS},
        key=table.key,
    )
    for grain, table in PERIOD_SERIES.items()
}

PERIOD_KEY = ["grain", "sid", "gen_year", "period_no"]


def with_period(daily: DataFrame, grain: str) -> DataFrame:
    """Add the key columns of the period that `gen_date` falls in. Weeks are ISO weeks."""
    return daily.withColumns(period_key_columns(grain, "gen_date"))


def aggregate_by_period(daily: DataFrame, grain: str) -> DataFrame:
    """Compute totals, minimums, maximums and means per system and period, ignoring nulls."""
    grouped = with_period(daily, grain).groupBy(*ROLLUPS[grain].key)
    return grouped.agg(
        count("generated_kwh").alias("day_count"),
        F.sum("generated_kwh").alias("generated_kwh"),
        F.sum("exported_kwh").alias("exported_kwh"),
        exact_mean("efficiency_kwh_per_kw").alias("efficiency_kwh_per_kw"),
        F.min("generated_kwh").alias("low_kwh"),
        F.max("generated_kwh").alias("high_kwh"),
        exact_mean("generated_kwh").alias("average_kwh"),
    )


def union_grains(dfs_by_grain: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames of different grains into one keyed by `PERIOD_KEY`."""
    dfs = []
    for grain, df in dfs_by_grain.items():
        period_number = period_no(
            {name: col(name) for name in PERIOD_SERIES[grain].key}
        )
        dfs.append(
            df.withColumns({"grain": lit(grain), "period_no": period_number}).drop(
                "gen_week", "gen_month"
            )
        )
    return union_all(dfs)


def reconcile_period_totals(
    daily: DataFrame, reported: Mapping[str, DataFrame], tolerance_percent: int = 1
) -> DataFrame:
    """Reconcile the site's live period totals, by grain, against the sums of the daily rows.

    The `status` is `agrees` within the tolerance, `differs` beyond it, `daily_only` or
    `reported_only` if only one side has a value, and `no_data` if both are null.
    """
    period_structs = []
    for grain in reported:
        period = period_key_columns(grain, "gen_date")
        key = {
            "grain": lit(grain),
            "gen_year": period["gen_year"],
            "period_no": period_no(period),
        }
        period_structs.append(struct(*alias_columns(key)))
    daily_values = daily.select(
        "sid", inline(array(*period_structs)), col("generated_kwh").alias("daily_kwh")
    )
    reported_totals = union_grains(reported).select(
        *PERIOD_KEY, col("generated_kwh").alias("reported_kwh")
    )
    daily_kwh = col("daily_kwh")
    reported_kwh = col("reported_kwh")
    status = (
        when(daily_kwh.isNull() & reported_kwh.isNull(), "no_data")
        .when(reported_kwh.isNull(), "daily_only")
        .when(daily_kwh.isNull(), "reported_only")
        .when(
            F.abs(daily_kwh - reported_kwh) * 100
            <= F.abs(reported_kwh) * tolerance_percent,
            "agrees",
        )
        .otherwise("differs")
    )
    return (
        union_all([daily_values, reported_totals])
        .groupBy(*PERIOD_KEY)
        .agg(
            count(daily_kwh).alias("day_count"),
            F.sum(daily_kwh).alias("daily_kwh"),
            F.max(reported_kwh).alias("reported_kwh"),
        )
        .withColumn("status", status)
    )
