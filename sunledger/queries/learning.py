"""Jobs that train models on stored data, evaluate them on holdout data and run inference."""

from __future__ import annotations

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sunledger.models import (
    design,
    faults,
    forecast,
    orientation,
    performance,
    seasons,
    sky,
)
from sunledger.models.daily_yield import DailyYieldModel, with_baseline
from sunledger.models.examples import (
    DAILY_YIELD_ERRORS,
    FORECAST_ERRORS,
    build_daily_examples,
    compute_holdout_errors,
)
from sunledger.queries.common import open_output_store, read_live
from sunledger.runtime import run_concurrently, materialize
from sunledger.schemas import (
    DAILY,
    EFFICIENCY,
    FAULT_REPORTS,
    GENERATED,
    MONTHLY,
    SYSTEMS,
)
from sunledger.sources.store import read_table

HELD_OUT_FROM = datetime.date(2022, 11, 1)


def predict_daily_generation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    held_out_from: datetime.date = HELD_OUT_FROM,
) -> DataFrame:
    """Train and save a model of daily generation given sky conditions, and return its holdout predictions."""
    daily_df = read_live(spark, data_dir, DAILY, GENERATED, "conditions")
    systems = read_table(spark, data_dir, SYSTEMS)
    output_store = open_output_store(spark, output)
    examples = materialize(build_daily_examples(daily_df, systems), "examples")
    is_held_out = col("gen_date") >= held_out_from
    train_df = examples.filter(~is_held_out)
    DailyYieldModel.fit(train_df, systems).save(output_store)
    predictions = DailyYieldModel.load(output_store).predict(
        examples.filter(is_held_out), systems
    )
    predictions = materialize(predictions, "predictions")
    evaluation_df = with_baseline(predictions, train_df)
    errors = compute_holdout_errors(
        evaluation_df, {"model": "predicted_kwh", "baseline": "baseline_kwh"}
    )
    output_store.replace(DAILY_YIELD_ERRORS, errors)
    return predictions.select("sid", "gen_date", "actual_kwh", "predicted_kwh")


def forecast_next_day(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    held_out_from: datetime.date = HELD_OUT_FROM,
) -> DataFrame:
    """Train and save the next-day forecast model, and forecast each holdout day from the preceding days."""
    daily_df = read_live(spark, data_dir, DAILY, GENERATED)
    examples = build_daily_examples(daily_df, read_table(spark, data_dir, SYSTEMS))
    features = materialize(
        forecast.outlooks(examples).filter(col("actual_kwh").isNotNull()), "outlooks"
    )
    is_held_out = col("gen_date") >= held_out_from
    model = forecast.fit(features.filter(~is_held_out))
    output_store = open_output_store(spark, output)
    forecasts = forecast.with_forecast(features.filter(is_held_out), model)
    errors = compute_holdout_errors(
        forecasts, {"model": "forecast_kwh", "baseline": "previous_kwh"}
    )
    save_model = partial(model.save, output_store, forecast.MODEL_NAME)
    run_concurrently(
        spark, [save_model, partial(output_store.replace, FORECAST_ERRORS, errors)]
    )
    return forecasts.select(
        "sid", "gen_date", "actual_kwh", "previous_kwh", "forecast_kwh"
    )


def predict_new_system_yield(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a monthly yield model on location and design, and return out-of-fold predictions per system."""
    monthly_df = read_live(spark, data_dir, MONTHLY, EFFICIENCY)
    examples = design.build_monthly_examples(
        monthly_df, read_table(spark, data_dir, SYSTEMS)
    )

    def fit_and_save_model() -> None:
        design.fit_monthly(examples).save(
            open_output_store(spark, output), design.MODEL_NAME
        )

    predictions, _ = run_concurrently(
        spark, [partial(design.cross_predict, examples), fit_and_save_model]
    )
    return predictions.select(
        "sid", "gen_month", "fold", "actual_efficiency", "predicted_efficiency"
    )


def fit_seasonal_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an annual sinusoid to each system's yield, giving its expected output on any day."""
    daily_df = read_live(spark, data_dir, DAILY, EFFICIENCY)
    return seasons.seasonal_curves(daily_df)


def cluster_seasonal_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None, groups: int = 4
) -> DataFrame:
    """Cluster systems by seasonal profile, write the centroids, and return each system's distance to its centroid."""
    monthly_df = read_live(spark, data_dir, MONTHLY, GENERATED)
    clustered_profiles = seasons.cluster_profiles(seasons.profiles(monthly_df), groups)
    output_store = open_output_store(spark, output)
    output_store.replace(
        seasons.PROFILE_GROUPS, seasons.summarize_profile_groups(clustered_profiles)
    )
    distances = seasons.with_centroid_distance(
        clustered_profiles, output_store.read(seasons.PROFILE_GROUPS)
    )
    return distances.select("sid", "peak_month", "group_no", "centre_distance")


def infer_conditions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    held_out_from: datetime.date = HELD_OUT_FROM,
) -> DataFrame:
    """Train and save the sky condition classifier, and apply it to unlabelled days and holdout days."""
    daily_df = read_live(spark, data_dir, DAILY, EFFICIENCY, "conditions")
    daily_df = materialize(sky.with_brightness(daily_df), "brightness")
    is_training = col("stated_conditions").isNotNull() & (
        col("gen_date") < held_out_from
    )
    model = sky.SkyConditionClassifier.fit(daily_df.filter(is_training))
    model.save(open_output_store(spark, output))
    return model.infer(daily_df.filter(~is_training)).drop("brightness")


def infer_orientation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each system's orientation (east, west or noon) from peak times, alongside the owner-reported value."""
    daily_df = read_live(spark, data_dir, DAILY, "peak_time")
    return orientation.infer_sides(daily_df, read_table(spark, data_dir, SYSTEMS))


def weather_adjusted_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each system against its peers in the same country, adjusting for differences in reporting days."""
    daily_df = read_live(spark, data_dir, DAILY, EFFICIENCY)
    return performance.compute_weather_adjusted_performance(
        daily_df, read_table(spark, data_dir, SYSTEMS)
    )


def detect_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every system-day for outages, string failures and soiling or shading, and estimate the losses."""
    daily_df = read_live(spark, data_dir, DAILY, EFFICIENCY, "conditions")
    return faults.score_days(daily_df, read_table(spark, data_dir, SYSTEMS))


def check_fault_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each owner-reported fault with the faults detected on the same days, and estimate its loss."""
    return faults.evaluate_fault_reports(
        read_table(spark, data_dir, FAULT_REPORTS), detect_faults(spark, data_dir)
    )
