"""Seasonality models: a regression curve per system, and clusters of systems with similar monthly profiles."""

from __future__ import annotations

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    bit_count,
    bit_or,
    col,
    cos,
    covar_pop,
    expr,
    greatest,
    lit,
    sin,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType

from sunledger.functions.solar import MAX_KWH_PER_KW, year_angle
from sunledger.operators.rows import alias_columns
from sunledger.runtime import checkpoint, run_concurrently, materialize
from sunledger.schemas import BIGINT, DOUBLE, INT, Table

PROFILE_GROUPS = Table(
    "seasonal_profile_groups",
    {"group_no": INT, "system_count": BIGINT, "mean_profile": ArrayType(DOUBLE)},
    key=("group_no",),
)

# K-means converges to a local optimum, so fit with several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3)
_MIN_PARTITIONS = 4
_PROFILES_PER_PARTITION = 250_000

_CURVE_RIDGE_PENALTY = 0.01
_COVARIANCE_PAIRS = ("cc", "cs", "ss", "cy", "sy", "yy")


def valid_positive_yield() -> Column:
    """Return the daily efficiency as a double if it is positive and physically possible, otherwise null."""
    efficiency = col("efficiency_kwh_per_kw")
    return when(
        (efficiency > 0) & (efficiency <= MAX_KWH_PER_KW), efficiency.cast("double")
    )


def _regression_terms(value: Column) -> dict[str, Column]:
    angle = when(value.isNotNull(), year_angle("gen_date"))
    return {"c": cos(angle), "s": sin(angle), "y": value}


def _moments() -> dict[str, Column]:
    """Return the means and covariances of `_regression_terms`, the sufficient statistics for the fit."""
    return {
        **{term: avg(term) for term in "csy"},
        **{pair: covar_pop(*pair) for pair in _COVARIANCE_PAIRS},
    }


def _solve_weights(damping: float) -> dict[str, Column]:
    """Solve the two normal equations in closed form, with `damping` as the ridge penalty."""
    cc, cs, ss, cy, sy, _ = map(col, _COVARIANCE_PAIRS)
    cc, ss = cc + damping, ss + damping
    determinant = cc * ss - cs * cs
    return {
        "cos_weight": try_divide(cy * ss - sy * cs, determinant),
        "sin_weight": try_divide(sy * cc - cy * cs, determinant),
    }


def _base_level() -> Column:
    return col("y") - col("cos_weight") * col("c") - col("sin_weight") * col("s")


def seasonal_curves(daily_df: DataFrame, min_months: int = 6) -> DataFrame:
    """Fit `base_level + cos_weight cos t + sin_weight sin t` to each system's yield by least squares.

    Here t is the day of the year as an angle. A system needs valid yields in at least `min_months` distinct months.
    """
    month_count = bit_count(bit_or(expr("shiftleft(1, month(gen_date))")))
    residual_variance = (
        col("yy") - col("cos_weight") * col("cy") - col("sin_weight") * col("sy")
    )
    return (
        daily_df.withColumns(_regression_terms(valid_positive_yield()))
        .filter(col("y").isNotNull())
        .groupBy("sid")
        .agg(
            F.count("*").alias("day_count"),
            month_count.alias("month_count"),
            *alias_columns(_moments()),
        )
        .filter(col("month_count") >= min_months)
        .withColumns(_solve_weights(damping=0.0))
        .withColumns(
            {
                "base_level": _base_level(),
                "rmse": sqrt(greatest(residual_variance, lit(0.0))),
            }
        )
        .select("sid", "day_count", "base_level", "cos_weight", "sin_weight", "rmse")
    )


def with_seasonal_curve(
    daily_df: DataFrame, value: Column, output_col: str
) -> DataFrame:
    """Add each system's fitted seasonal curve to live daily rows as `output_col`.

    `value` must be positive or null, and nulls are ignored. A small ridge penalty stabilizes the fit on short
    histories, and the curve is clipped to stay above zero.
    """
    system_window = Window.partitionBy("sid")
    angle = year_angle("gen_date")
    curve = (
        _base_level() + col("cos_weight") * cos(angle) + col("sin_weight") * sin(angle)
    )
    return (
        daily_df.withColumns(_regression_terms(value))
        .withColumns(
            {
                moment: aggregate.over(system_window)
                for moment, aggregate in _moments().items()
            }
        )
        .withColumns(_solve_weights(_CURVE_RIDGE_PENALTY))
        .select(*daily_df.columns, greatest(curve, col("y") / 20).alias(output_col))
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, lit(0.0), lambda acc, value: acc + value)


def profiles(monthly_df: DataFrame) -> DataFrame:
    """Compute `peak_month` and `profile` (monthly shares of a mean year) for systems with all twelve months."""
    generated = when(col("generated_kwh") >= 0, col("generated_kwh"))
    means = array(
        *[avg(when(col("gen_month") == month, generated)) for month in range(1, 13)]
    )
    return (
        monthly_df.groupBy("sid")
        .agg(means.alias("means"))
        .withColumn("year", _array_sum(col("means")))
        .filter(col("year") > 0)
        .select(
            "sid",
            array_position("means", array_max("means")).cast("int").alias("peak_month"),
            transform("means", lambda mean: mean / col("year")).alias("profile"),
        )
    )


def cluster_profiles(profiles_df: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Cluster the output of `profiles` with k-means and add the cluster label as `group_no`."""
    profiles_df = materialize(profiles_df, "profiles")
    count = profiles_df.count()
    if not count:
        return profiles_df.withColumn("group_no", lit(0))
    vectors = profiles_df.withColumn("features", array_to_vector("profile"))
    # Initial centroids are sampled per partition, so make the partitioning and row order deterministic.
    n_partitions = max(_MIN_PARTITIONS, math.ceil(count / _PROFILES_PER_PARTITION))
    training_df = checkpoint(
        vectors.select("sid", "features")
        .repartition(n_partitions, "sid")
        .sortWithinPartitions("sid")
    )
    fit_tasks = [
        partial(
            KMeans(k=n_clusters, seed=seed, predictionCol="group_no").fit, training_df
        )
        for seed in _SEEDS
    ]
    best_model = min(
        run_concurrently(profiles_df.sparkSession, fit_tasks),
        key=lambda model: round(model.summary.trainingCost / count, 12),
    )
    return best_model.transform(vectors).drop("features")


def summarize_profile_groups(clustered: DataFrame) -> DataFrame:
    """Aggregate clustered profiles into `PROFILE_GROUPS` rows."""
    mean_profile = array(*[avg(col("profile")[index]) for index in range(12)])
    return clustered.groupBy("group_no").agg(
        F.count("*").alias("system_count"), mean_profile.alias("mean_profile")
    )


def with_centroid_distance(clustered: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add `centre_distance`, each profile's Euclidean distance to its centroid. Large values indicate outliers."""
    squared_diffs = zip_with(
        "profile", "mean_profile", lambda value, mean: (value - mean) ** 2
    )
    distance = sqrt(_array_sum(squared_diffs)).alias("centre_distance")
    return clustered.join(centroids, "group_no").select(*clustered.columns, distance)
