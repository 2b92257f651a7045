"""Infer panel orientation from the typical time of peak generation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    median,
    sequence,
    struct,
    substring,
    when,
)

from sunledger.functions.solar import aspect
from sunledger.functions.text import matches_fully
from sunledger.models.examples import NUM_FOLDS, fold_no
from sunledger.operators.rows import alias_columns
from sunledger.runtime import checkpoint

# Fallback peak time (minute of day) for each orientation, used when it has no labeled systems.
DEFAULT_PEAK_MINUTES = {"noon": 12 * 60, "east": 11 * 60, "west": 13 * 60}

# A peak time outside this range indicates a misconfigured clock.
_DAYLIGHT_MINUTES = (5 * 60, 20 * 60)


def stated_side() -> Column:
    """Classify a system's reported orientation as `east`, `west`, or `noon` (due north or south)."""
    angle = aspect()
    return (
        when(angle % 180 == 0, "noon").when(angle < 0, "east").when(angle > 0, "west")
    )


def _peak_minute() -> Column:
    minute = substring("peak_time", 1, 2).try_cast("int") * 60 + substring(
        "peak_time", 4, 2
    ).try_cast("int")
    return when(
        matches_fully("peak_time", "[0-9]{2}:[0-9]{2}:[0-9]{2}")
        & minute.between(*_DAYLIGHT_MINUTES),
        minute,
    )


def infer_sides(
    daily_df: DataFrame, systems_df: DataFrame, min_days: int = 20
) -> DataFrame:
    """Return each system's `stated_side` and `inferred_side`, the orientation with the nearest median peak time.

    The per-orientation medians are computed out of fold, so the stated and inferred values can be compared
    without leakage. The medians are over minute-of-day values, so aggregation state stays small for any group.
    """
    system_peaks_df = checkpoint(
        daily_df.groupBy("sid")
        .agg(
            count("peak_time").alias("peak_days"),
            median(_peak_minute()).alias("minute"),
        )
        .filter(col("peak_days") >= min_days)
        .join(
            systems_df.select(
                "sid", fold_no().alias("fold"), stated_side().alias("stated_side")
            ),
            "sid",
        )
    )
    medians = {
        side: median(when(col("stated_side") == side, col("minute")))
        for side in DEFAULT_PEAK_MINUTES
    }
    other_folds = array_remove(sequence(lit(0), lit(NUM_FOLDS - 1)), col("fold"))
    medians_df = (
        system_peaks_df.withColumn("fold", explode(other_folds))
        .groupBy("fold")
        .agg(*alias_columns(medians))
    )
    candidates = [
        struct(
            F.abs(col("minute") - coalesce(side, lit(default_minute))).alias("gap"),
            lit(priority).alias("preference"),
            lit(side).alias("side"),
        )
        for priority, (side, default_minute) in enumerate(DEFAULT_PEAK_MINUTES.items())
    ]
    return system_peaks_df.join(broadcast(medians_df), "fold", "left").select(
        "sid",
        "peak_days",
        "fold",
        "stated_side",
        least(*candidates)["side"].alias("inferred_side"),
    )
