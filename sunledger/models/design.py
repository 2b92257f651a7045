"""Predict a system's yield from its location and design alone.

Top-of-atmosphere solar radiation is computed from latitude and season. The model learns the fraction
that a system converts to energy as a function of climate zone, orientation, tilt and shading.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    avg,
    coalesce,
    col,
    cos,
    explode,
    greatest,
    least,
    lit,
    radians,
    sequence,
    signum,
    sin,
    tan,
    when,
)

from sunledger.functions import solar
from sunledger.functions.geo import has_valid_location
from sunledger.functions.numeric import exact_mean
from sunledger.functions.text import fold
from sunledger.models.examples import NUM_FOLDS, fold_no
from sunledger.models.linear import LinearModel
from sunledger.operators.rows import join_skewed_to_aggregate, alias_columns
from sunledger.runtime import run_concurrently, materialize

MODEL_NAME = "monthly_design_weights"

SHADING_LEVELS = ("no", "low", "medium", "high")

# Fallback when there is no training data: a typical 3 kWh per kW for a full day of sun.
DEFAULT_MODEL = LinearModel({"sun": 3.0})

_AXIAL_TILT = math.radians(23.44)
_DAYS_FROM_SOLSTICE_TO_NEW_YEAR = 10


def get_design_attributes(systems_df: DataFrame) -> DataFrame:
    """Return the inputs to `design_features` for each `sid`, filling missing values with neutral defaults.

    Systems without a valid location are assigned their country's mean latitude.
    """
    latitude = when(has_valid_location(), col("latitude"))
    country_means_df = systems_df.groupBy("country_sid").agg(
        F.round(avg(latitude), 3).alias("typical_latitude")
    )
    sites_df = join_skewed_to_aggregate(
        systems_df, country_means_df, "country_sid", "left"
    )
    sites_df = sites_df.withColumn(
        "site_latitude", coalesce(latitude, "typical_latitude", lit(0.0))
    )
    tilt = when(col("tilt_deg").between(0, 90), col("tilt_deg"))
    attributes = {
        "towards_equator": cos(radians(solar.aspect())) * signum("site_latitude"),
        "tilt_mismatch": F.abs(tilt - F.abs("site_latitude")) / 90,
        **{
            f"shading_{level}": (fold("shading") == level).cast("double")
            for level in SHADING_LEVELS
        },
    }
    return sites_df.select("sid", "site_latitude", *alias_columns(attributes)).fillna(
        0.0, list(attributes)
    )


def with_solar_radiation(attributes_df: DataFrame, year_angle: Column) -> DataFrame:
    """Add `sun` (daily top-of-atmosphere radiation relative to the equator at equinox) and the seasonal term `summer`."""
    latitude = radians("site_latitude")
    declination = col("declination")
    sunset = col("sunset")
    angle_from_solstice = (
        year_angle + 2 * math.pi * _DAYS_FROM_SOLSTICE_TO_NEW_YEAR / 365.25
    )
    sunset_cosine = least(
        greatest(-tan(latitude) * tan(declination), lit(-1.0)), lit(1.0)
    )
    radiation = cos(latitude) * cos(declination) * sin(sunset) + sunset * sin(
        latitude
    ) * sin(declination)
    return (
        attributes_df.withColumn("declination", -_AXIAL_TILT * cos(angle_from_solstice))
        .withColumn("sunset", acos(sunset_cosine))
        .withColumns({"sun": radiation, "summer": latitude * declination})
        .drop("declination", "sunset")
    )


def design_features() -> dict[str, Column]:
    """Return feature expressions over the columns produced by `get_design_attributes` and `with_solar_radiation`."""
    radiation = col("sun")
    seasonality = col("summer")
    scaled_latitude = F.abs("site_latitude") / 90
    interaction_cols = [
        "towards_equator",
        "tilt_mismatch",
        *(f"shading_{level}" for level in SHADING_LEVELS),
    ]
    return {
        "sun": radiation,
        "summer": seasonality,
        "polewards": scaled_latitude,
        "polewards_squared": scaled_latitude * scaled_latitude,
        "summer_polewards": seasonality * scaled_latitude,
        **{
            f"sun_{col_name}": radiation * col(col_name)
            for col_name in interaction_cols
        },
    }


def expected_yield(model: LinearModel) -> Column:
    """Return the model's predicted daily yield in kWh per kW, floored at zero."""
    return greatest(model.predict(design_features()), lit(0.0))


def _with_monthly_radiation(attributes_df: DataFrame) -> DataFrame:
    return with_solar_radiation(
        attributes_df, 2 * math.pi * (col("gen_month") - 0.5) / 12
    )


def build_monthly_examples(monthly_df: DataFrame, systems_df: DataFrame) -> DataFrame:
    """Return `actual_efficiency`, fold and feature inputs per calendar month for each system with a valid location."""
    is_valid = col("gen_month").between(1, 12) & col("efficiency_kwh_per_kw").between(
        0, solar.MAX_KWH_PER_KW
    )
    mean_efficiency = exact_mean("efficiency_kwh_per_kw").alias("actual_efficiency")
    actuals_df = (
        monthly_df.filter(is_valid).groupBy("sid", "gen_month").agg(mean_efficiency)
    )
    examples = _with_monthly_radiation(
        actuals_df.join(
            get_design_attributes(systems_df.filter(has_valid_location())), "sid"
        )
    )
    return materialize(examples.withColumn("fold", fold_no()), "examples")


def fit_monthly(examples: DataFrame) -> LinearModel:
    return LinearModel.fit(
        examples, design_features(), "actual_efficiency", DEFAULT_MODEL
    )


def cross_predict(examples: DataFrame) -> DataFrame:
    """Add out-of-fold `predicted_efficiency`, scoring each system with a model trained on the other folds."""
    fit_tasks = [
        partial(fit_monthly, examples.filter(col("fold") != fold_id))
        for fold_id in range(NUM_FOLDS)
    ]
    models = run_concurrently(examples.sparkSession, fit_tasks)
    fold_predictions = [
        when(col("fold") == fold_id, expected_yield(model))
        for fold_id, model in enumerate(models)
    ]
    return examples.withColumn("predicted_efficiency", coalesce(*fold_predictions))


def predict_monthly_efficiency(model: LinearModel, systems_df: DataFrame) -> DataFrame:
    """Return `sid`, `gen_month` and `predicted_efficiency` for all 12 months per system. No history is required."""
    monthly_df = get_design_attributes(systems_df).withColumn(
        "gen_month", explode(sequence(lit(1), lit(12)))
    )
    prediction = expected_yield(model).alias("predicted_efficiency")
    return _with_monthly_radiation(monthly_df).select("sid", "gen_month", prediction)
