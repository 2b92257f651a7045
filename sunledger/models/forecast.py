"""Forecast next-day generation from a system's history alone.

Weather is autocorrelated for only a day or two, so the forecast is a learned combination of today's
yield and the trailing weekly and monthly means. Outages also persist, and are indicated by a zero-yield day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, date_add, greatest, lead, lit, when

from sunledger.models.linear import LinearModel
from sunledger.operators.timeline import daily_window, trailing_count, trailing_sum

MODEL_NAME = "forecast_weights"

# Fallback when there is no training data: predict that tomorrow's yield equals today's.
PERSISTENCE_MODEL = LinearModel({"today": 1.0})

_WINDOW_DAYS = {"week": 7, "month": 30}


def outlooks(examples_df: DataFrame) -> DataFrame:
    """Build next-day forecast inputs for each row of `examples.build_daily_examples`.

    `gen_date` becomes the forecast date, and features only use data through the previous day. The labels
    `actual_kwh` and `actual_yield` are null if the forecast date has no reading. Each system's last row
    is used for inference and the earlier rows for training.
    """
    positive_yield = when(col("daily_yield") > 0, col("daily_yield"))
    trailing_means = {
        name: coalesce(
            trailing_sum(positive_yield, days) / trailing_count(positive_yield, days),
            lit(0.0),
        )
        for name, days in _WINDOW_DAYS.items()
    }
    next_date = date_add("gen_date", 1)
    has_next_day = lead("gen_date").over(daily_window()) == next_date
    return examples_df.select(
        "sid",
        "kw",
        next_date.alias("next_date"),
        col("actual_kwh").alias("previous_kwh"),
        col("daily_yield").alias("today"),
        *[mean.alias(name) for name, mean in trailing_means.items()],
        when(has_next_day, lead("actual_kwh").over(daily_window())).alias("next_kwh"),
        when(has_next_day, lead("daily_yield").over(daily_window())).alias(
            "actual_yield"
        ),
    ).withColumnsRenamed({"next_date": "gen_date", "next_kwh": "actual_kwh"})


def _features() -> dict[str, Column]:
    is_operational = (col("today") > 0).cast("double")
    return {
        "today": col("today"),
        "working": is_operational,
        **{name: is_operational * col(name) for name in _WINDOW_DAYS},
        "month_if_down": (1 - is_operational) * col("month"),
    }


def fit(features_df: DataFrame) -> LinearModel:
    """Fit the forecast model on the labeled rows from `outlooks`."""
    return LinearModel.fit(
        features_df.filter(col("actual_yield").isNotNull()),
        _features(),
        "actual_yield",
        PERSISTENCE_MODEL,
    )


def with_forecast(features_df: DataFrame, model: LinearModel) -> DataFrame:
    """Add `forecast_kwh` to the output of `outlooks`."""
    return features_df.withColumn(
        "forecast_kwh", col("kw") * greatest(model.predict(_features()), lit(0.0))
    )
