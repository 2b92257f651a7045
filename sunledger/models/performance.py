"""Estimate each system's performance, adjusted for season and weather.

Log daily yield is modelled as a system effect `a` plus a country-day effect `b`, fitted by least
squares with an L2 penalty on `a`. The optimal `b` is a mean, and substituting it gives one linear
equation per system:

    a + (sum over its days of (a - the day's mean a)) = sum over its days of (log yield - the day's mean)

The equations are solved by the conjugate gradient method on a table with one row per system. Each
country has its own step size, but all sums use partial aggregation, so no task has to process a whole
country. A country's effects sum to zero; constraining the steps to do the same removes the one slowly
converging direction.

The inverse of the coefficient matrix has non-negative rows that sum to 1, so the largest absolute
residual bounds the error in every effect. This is the convergence criterion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    lit,
    log,
    size,
    try_divide,
    unix_date,
)

from sunledger.operators.rows import join_skewed_to_aggregate, union_all
from sunledger.runtime import materialize

MAX_ITERATIONS = 1_000

_DAY_KEY = ["country_sid", "day"]
_SYSTEM_KEY = ["sid", "country_sid"]


def compute_weather_adjusted_performance(
    daily_df: DataFrame, systems_df: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Return `day_count` and `performance` per system, where a performance of 1 is typical.

    Only systems that share a reading date with another system in the same country are included.
    The logarithm of `performance` is within `tolerance` of its exact value.
    """
    readings_df = (
        daily_df.filter(col("efficiency_kwh_per_kw") > 0)
        .join(systems_df.select(*_SYSTEM_KEY), "sid")
        .select(
            *_SYSTEM_KEY,
            unix_date("gen_date").alias("day"),
            log("efficiency_kwh_per_kw").alias("log_yield"),
        )
    )
    initial_df = _sum_daily_deviations(readings_df, "log_yield").withColumnRenamed(
        "lead", "residual"
    )
    state_df = materialize(
        initial_df.withColumns(
            dict.fromkeys(["effect", "direction", "image"], lit(0.0))
        ),
        "effects",
    )
    converged_dfs = []
    for _ in range(MAX_ITERATIONS):
        unconverged_df = state_df.filter(F.abs("residual") > tolerance).select(
            "country_sid"
        )
        converged_dfs.append(
            join_skewed_to_aggregate(
                state_df, unconverged_df.distinct(), "country_sid", "left_anti"
            )
        )
        if unconverged_df.isEmpty():
            day_count = size("days").cast("bigint")
            performance = exp("effect")
            return union_all(converged_dfs).select(
                *_SYSTEM_KEY,
                day_count.alias("day_count"),
                performance.alias("performance"),
            )
        state_df = materialize(
            _with_matvec_product(_step(state_df, tolerance)), "effects"
        )
    raise RuntimeError(
        f"the system effects did not settle within {MAX_ITERATIONS} steps"
    )


def _sum_daily_deviations(
    readings_df: DataFrame, value_col: str, *passthrough_cols: str
) -> DataFrame:
    """Sum each system's deviations from the country-day mean of `value_col` as `lead`.

    `days` lists the days shared with other systems, and `diagonal` is the system's diagonal entry in the
    coefficient matrix.
    """
    daily_means_df = readings_df.groupBy(*_DAY_KEY).agg(
        avg(value_col).alias("mean"), count("*").alias("company")
    )
    return (
        join_skewed_to_aggregate(
            readings_df, daily_means_df.filter(col("company") > 1), _DAY_KEY
        )
        .groupBy(*_SYSTEM_KEY, *passthrough_cols)
        .agg(
            F.sum(col(value_col) - col("mean")).alias("lead"),
            collect_list("day").alias("days"),
            (1 + F.sum(1 - 1 / col("company"))).alias("diagonal"),
        )
    )


def _with_matvec_product(state_df: DataFrame) -> DataFrame:
    """Add `image`, the product of the coefficient matrix and the search `direction` vector."""
    deviations_df = _sum_daily_deviations(
        state_df.withColumn("day", explode("days")),
        "direction",
        "effect",
        "residual",
        "direction",
    )
    return deviations_df.withColumn("image", col("direction") + col("lead")).drop(
        "lead"
    )


def _step(state_df: DataFrame, tolerance: float) -> DataFrame:
    """Apply one conjugate gradient step to each unconverged country and compute its next search direction."""
    effect, residual, direction, matvec, diagonal = map(
        col, ["effect", "residual", "direction", "image", "diagonal"]
    )
    residual_norm_sq = F.sum(residual * residual / diagonal)
    alpha = coalesce(try_divide(residual_norm_sq, F.sum(direction * matvec)), lit(0.0))
    # Derive the updated residual norm from sums over the current residuals to avoid an extra pass.
    cross_term = F.sum(residual * matvec / diagonal)
    matvec_norm_sq = F.sum(matvec * matvec / diagonal)
    step_params_df = state_df.groupBy("country_sid").agg(
        alpha.alias("length"),
        try_divide(
            residual_norm_sq - 2 * alpha * cross_term + alpha * alpha * matvec_norm_sq,
            residual_norm_sq,
        ).alias("momentum"),
        (avg(residual / diagonal) - alpha * avg(matvec / diagonal)).alias("drift"),
        F.max(F.abs(residual)).alias("worst"),
    )
    return (
        join_skewed_to_aggregate(
            state_df, step_params_df.filter(col("worst") > tolerance), "country_sid"
        )
        .withColumns(
            {
                "effect": effect + col("length") * direction,
                "residual": residual - col("length") * matvec,
            }
        )
        .withColumn(
            "direction",
            residual / diagonal - col("drift") + col("momentum") * direction,
        )
    )
