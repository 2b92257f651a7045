"""Predict a system's daily generation given the sky condition.

    generation = capacity x seasonal design yield x sky factor x system level

The system level is the ratio of recent actual generation to the product of the first three terms. It
captures effects missing from the specification, such as soiling, degradation or a misreported capacity.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    least,
    lit,
    trunc,
    try_divide,
    when,
)

from sunledger.functions import solar
from sunledger.functions.text import map_values
from sunledger.models import design
from sunledger.models.linear import LinearModel, load_parameters, save_parameters
from sunledger.operators.rows import alias_columns
from sunledger.runtime import run_concurrently, materialize
from sunledger.schemas import BIGINT, DOUBLE, Table
from sunledger.sources.store import Store

SYSTEM_LEVELS = Table("system_levels", {"sid": BIGINT, "level": DOUBLE}, key=("sid",))
_DESIGN_WEIGHTS = "daily_design_weights"
_SKY_FACTORS = "sky_factors"

LEVEL_HALF_LIFE_DAYS = 21

# Approximate prior weight in kWh per kW. Shrinks each level towards 1 so a few days of data can't distort it.
LEVEL_PRIOR = 2.0


def _with_design_features(
    df: DataFrame, systems_df: DataFrame, date_col: str
) -> DataFrame:
    return design.with_solar_radiation(
        df.join(design.get_design_attributes(systems_df), "sid"),
        solar.year_angle(date_col),
    )


def _aggregate_weekly(examples_df: DataFrame) -> DataFrame:
    """Aggregate day counts and yields per system and week for training, both overall and by sky condition."""
    agg_exprs = {
        "days": count("*"),
        "total": F.sum("daily_yield"),
        "mean_yield": avg("daily_yield"),
    }
    for index, sky in enumerate(solar.SKY_CONDITIONS):
        agg_exprs[f"days_{index}"] = count_if(col("sky") == sky)
        agg_exprs[f"total_{index}"] = F.sum(when(col("sky") == sky, col("daily_yield")))
    midweek = date_add(trunc("gen_date", "week"), 3).alias("midweek")
    return (
        examples_df.withColumn("sky", solar.parse_sky_condition())
        .groupBy("sid", midweek)
        .agg(*alias_columns(agg_exprs))
    )


def _fit_sky_factors(
    weekly_df: DataFrame, design_model: LinearModel
) -> dict[str, float]:
    """Compute the ratio of actual yield to the design model's expected yield for each sky condition."""
    ratios = [
        F.round(
            try_divide(
                F.sum(f"total_{index}"), F.sum(col(f"days_{index}") * col("expected"))
            ),
            6,
        )
        for index in range(len(solar.SKY_CONDITIONS))
    ]
    observed_factors = (
        weekly_df.withColumn("expected", design.expected_yield(design_model))
        .agg(*ratios)
        .first()
    )
    return {
        sky: factor or 1.0
        for sky, factor in zip(solar.SKY_CONDITIONS, observed_factors)
    }


def _fit_system_levels(
    weekly_df: DataFrame, design_model: LinearModel, sky_factors: Mapping[str, float]
) -> DataFrame:
    """Compute each system's ratio of actual to sky-adjusted design yield, exponentially weighted by recency."""
    sky_adjustments = (
        col(f"days_{index}") * (sky_factors[sky] - 1)
        for index, sky in enumerate(solar.SKY_CONDITIONS)
    )
    expected = design.expected_yield(design_model) * sum(sky_adjustments, col("days"))
    age_days = datediff(F.max("midweek").over(Window.partitionBy("sid")), "midweek")
    weight = F.pow(lit(0.5), age_days / LEVEL_HALF_LIFE_DAYS)
    weighted_df = weekly_df.select(
        "sid",
        (weight * col("total")).alias("actual"),
        (weight * expected).alias("expected"),
    )
    level = (F.sum("actual") + LEVEL_PRIOR) / (F.sum("expected") + LEVEL_PRIOR)
    return weighted_df.groupBy("sid").agg(F.round(level, 6).alias("level"))


@dataclass(frozen=True)
class DailyYieldModel:
    by_design: LinearModel
    sky_factors: Mapping[str, float]
    levels: DataFrame

    @classmethod
    def fit(cls, examples_df: DataFrame, systems_df: DataFrame) -> DailyYieldModel:
        """Fit the model on the output of `examples.build_daily_examples`.

        Zero-yield days are excluded because outages don't reflect normal operation.
        """
        operational_df = examples_df.filter(col("daily_yield") > 0)
        weekly_df = materialize(
            _with_design_features(
                _aggregate_weekly(operational_df), systems_df, "midweek"
            ),
            "weeks",
        )
        design_model = LinearModel.fit(
            weekly_df,
            design.design_features(),
            "mean_yield",
            design.DEFAULT_MODEL,
            weight="days",
        )
        sky_factors = _fit_sky_factors(weekly_df, design_model)
        return cls(
            design_model,
            sky_factors,
            _fit_system_levels(weekly_df, design_model, sky_factors),
        )

    def predict(self, daily_df: DataFrame, systems_df: DataFrame) -> DataFrame:
        """Add `predicted_kwh` to rows with `sid`, `kw`, `gen_date` and `conditions`. Unseen systems default to level 1."""
        level = coalesce("level", lit(1.0))
        sky_factor = coalesce(
            map_values(solar.parse_sky_condition(), self.sky_factors), lit(1.0)
        )
        kwh_per_kw = least(
            design.expected_yield(self.by_design) * sky_factor * level,
            lit(solar.MAX_KWH_PER_KW),
        )
        features_df = _with_design_features(daily_df, systems_df, "gen_date").join(
            self.levels, "sid", "left"
        )
        return features_df.select(
            *daily_df.columns, (col("kw") * kwh_per_kw).alias("predicted_kwh")
        )

    def save(self, store: Store) -> None:
        write_tasks = [
            partial(self.by_design.save, store, _DESIGN_WEIGHTS),
            partial(save_parameters, store, _SKY_FACTORS, self.sky_factors),
            partial(store.replace, SYSTEM_LEVELS, self.levels),
        ]
        run_concurrently(store.spark, write_tasks)

    @classmethod
    def load(cls, store: Store) -> DailyYieldModel:
        design_model = LinearModel.load(store, _DESIGN_WEIGHTS)
        return cls(
            design_model,
            load_parameters(store, _SKY_FACTORS),
            store.read(SYSTEM_LEVELS),
        )


def with_baseline(daily_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add `baseline_kwh` from each system's mean training yield, falling back to the fleet mean for unseen systems."""
    system_totals_df = train_df.groupBy("sid").agg(
        F.sum("daily_yield").alias("total"), count("*").alias("days")
    )
    fleet_mean = system_totals_df.agg(F.sum("total") / F.sum("days")).scalar()
    baseline = col("kw") * coalesce(col("total") / col("days"), fleet_mean)
    return daily_df.join(system_totals_df, "sid", "left").select(
        *daily_df.columns, baseline.alias("baseline_kwh")
    )
