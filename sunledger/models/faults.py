"""Detect likely faults by scoring each system's daily yield against its own baseline.

Daily yield is divided by a factor for the reported sky condition, learned across the fleet, and by the
system's seasonal curve. The resulting health ratio is normally about 1. A fault is flagged when weekly
health drops below 1 by more than the system's normal variation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    get,
    greatest,
    lit,
    mode,
    shiftright,
    size,
    sort_array,
    trunc,
    when,
)

from sunledger.functions.solar import SKY_CONDITIONS, capacity_kw, parse_sky_condition
from sunledger.functions.text import map_values
from sunledger.models import seasons
from sunledger.operators.rows import alias_columns
from sunledger.operators.timeline import daily_window

OUTAGE = "outage"
FAILED_STRING = "failed_string"
SOILING_OR_SHADE = "soiling_or_shade"

MIN_HISTORY_DAYS = 28
MIN_READINGS_PER_WEEK = 4

# A loss is a fault if it is at least this many of the system's standard deviations and at least MIN_LOSS
# of the yield. Losses at or above STRING_LOSS_THRESHOLD are too large to attribute to soiling or shade.
ALARM_SCORE_THRESHOLD = 4.0
MIN_LOSS = 0.15
STRING_LOSS_THRESHOLD = 0.3

# Lower bound on a system's standard deviation, so negligible losses can't trigger an alarm.
_MIN_DEVIATION = 0.03

# The median absolute deviation of a normal distribution, in standard deviations.
_NORMAL_MAD = 0.6745

# Inlier bounds for fitting the baseline, as ratios to the initial curve: weekly minimum and daily maximum.
_NORMAL_FROM, _NORMAL_UP_TO = 0.88, 2.5

# Days with an expected yield below this (kWh per kW), as in polar winter, have too little signal to score.
_MIN_EXPECTED_YIELD = 0.3


def sky_factors(readings_df: DataFrame) -> dict[str, float]:
    """Compute the mean yield for each of `SKY_CONDITIONS`, relative to the daily mean for the same system and month."""
    month_window = Window.partitionBy("sid", trunc("gen_date", "month"))
    ratios_df = readings_df.select(
        "sky", (col("productive") / avg("productive").over(month_window)).alias("share")
    )
    observed_factors = dict(
        ratios_df.groupBy("sky")
        .agg(F.round(avg("share"), 4).alias("factor"))
        .dropna()
        .collect()
    )
    return {sky: observed_factors.get(sky) or 1.0 for sky in SKY_CONDITIONS}


def _with_weekly_median(
    daily_df: DataFrame, value: Column, output_col: str
) -> DataFrame:
    """Add a centered 7-day rolling median, or null if the window has too few non-null values."""
    n_values = size("week")
    median = when(
        n_values >= MIN_READINGS_PER_WEEK,
        get(sort_array("week"), shiftright(n_values, 1)),
    )
    window_values = collect_list(value).over(daily_window().rangeBetween(-3, 3))
    return (
        daily_df.withColumn("week", window_values)
        .withColumn(output_col, median)
        .drop("week")
    )


def _with_expected_yield(readings_df: DataFrame) -> DataFrame:
    """Add the `expected` yield. Faults bias the seasonal curve downward, so it is refitted without outliers."""
    sky_factor = coalesce(map_values(col("sky"), sky_factors(readings_df)), lit(1.0))
    adjusted_yield = col("productive") / col("sky_factor")
    initial_df = seasons.with_seasonal_curve(
        readings_df.withColumn("sky_factor", sky_factor), adjusted_yield, "rough_curve"
    )
    initial_df = _with_weekly_median(
        initial_df, adjusted_yield / col("rough_curve"), "rough_health"
    )
    is_normal_week = coalesce("rough_health", lit(1.0)) >= _NORMAL_FROM
    is_inlier = is_normal_week & (adjusted_yield <= _NORMAL_UP_TO * col("rough_curve"))
    refitted_df = seasons.with_seasonal_curve(
        initial_df, when(is_inlier, adjusted_yield), "curve"
    )
    return refitted_df.withColumn("expected", col("curve") * col("sky_factor"))


def score_days(daily_df: DataFrame, systems_df: DataFrame) -> DataFrame:
    """Compute fault scores, returning one row per live daily reading with a non-negative yield.

    `health` is the daily yield divided by `expected_kwh_per_kw`, and `week_health` is its centered 7-day
    median. `fault_score` is the shortfall in units of the system's robust standard deviation. `fault` is
    the likely cause, or null, and `lost_kwh` estimates the energy lost if the system's capacity is known.
    Days that can't be scored, for example due to insufficient history, have a null score.
    """
    efficiency = col("efficiency_kwh_per_kw")
    expected = col("expected")
    week_health = col("week_health")
    inputs = {
        "productive": seasons.valid_positive_yield(),
        "sky": parse_sky_condition(),
    }
    readings_df = daily_df.filter(efficiency >= 0).select(
        "sid", "gen_date", efficiency.cast("double"), *alias_columns(inputs)
    )
    system_window = Window.partitionBy("sid")
    is_scorable = (count("productive").over(system_window) >= MIN_HISTORY_DAYS) & (
        expected >= _MIN_EXPECTED_YIELD
    )
    loss = when(col("health") == 0, 1.0).when(col("health") > 0, 1 - week_health)
    robust_stddev = greatest(
        F.median(F.abs(1 - week_health)).over(system_window) / _NORMAL_MAD,
        lit(_MIN_DEVIATION),
    )
    cause = (
        when(col("health") == 0, OUTAGE)
        .when(loss >= STRING_LOSS_THRESHOLD, FAILED_STRING)
        .otherwise(SOILING_OR_SHADE)
    )
    is_fault = (col("health") == 0) | (
        (col("fault_score") >= ALARM_SCORE_THRESHOLD) & (loss >= MIN_LOSS)
    )
    lost_kwh = when(is_fault, greatest(expected - efficiency, lit(0.0)) * col("kw"))
    health_df = _with_expected_yield(readings_df).withColumn(
        "health", when(is_scorable, efficiency / expected)
    )
    return (
        _with_weekly_median(
            health_df, when(col("health") > 0, col("health")), "week_health"
        )
        .withColumn("fault_score", loss / robust_stddev)
        .join(systems_df.select("sid", capacity_kw().alias("kw")), "sid", "left")
        .select(
            "sid",
            "gen_date",
            efficiency,
            expected.alias("expected_kwh_per_kw"),
            "health",
            week_health,
            "fault_score",
            when(is_fault, cause).alias("fault"),
            lost_kwh.alias("lost_kwh"),
        )
    )


def evaluate_fault_reports(reports_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Return one row per owner fault report, summarizing the `score_days` output over its date range.

    `judged_days` counts scored days, `fault_days` counts those with a fault, and `detected` is the most
    frequent fault. `status` is `incomplete` if the report lacks a system or a valid date range, `no_data`
    if no days were scored, `confirmed` if at least half the scored days have a fault, and `unconfirmed`
    otherwise.
    """
    scored_days_df = scores_df.filter(col("fault_score").isNotNull()).withColumnRenamed(
        "sid", "day_sid"
    )
    join_condition = (col("sid") == col("day_sid")) & col("gen_date").between(
        col("first_date"), col("last_date")
    )
    is_complete = (
        col("sid").isNotNull() & (col("first_date") <= col("last_date"))
    ).eqNullSafe(True)
    status = (
        when(~is_complete, "incomplete")
        .when(col("judged_days") == 0, "no_data")
        .when(2 * col("fault_days") >= col("judged_days"), "confirmed")
        .otherwise("unconfirmed")
    )
    return (
        reports_df.join(scored_days_df.hint("rebalance"), join_condition, "left")
        .groupBy(*reports_df.columns)
        .agg(
            count("gen_date").alias("judged_days"),
            count("fault").alias("fault_days"),
            mode("fault", deterministic=True).alias("detected"),
            F.sum("lost_kwh").alias("lost_kwh"),
        )
        .withColumn("status", status)
    )
