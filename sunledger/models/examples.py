"""Training examples, cross-validation folds and evaluation metrics for the models."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, pmod, sqrt, try_divide

from sunledger.functions.solar import MAX_KWH_PER_KW, capacity_kw
from sunledger.operators.rows import alias_columns
from sunledger.schemas import BIGINT, DOUBLE, TEXT, Table

NUM_FOLDS = 5

_ERROR_COLUMNS = {
    "predictor": TEXT,
    "example_count": BIGINT,
    "mae_kwh_per_kw": DOUBLE,
    "rmse_kwh_per_kw": DOUBLE,
}
DAILY_YIELD_ERRORS = Table("daily_yield_errors", _ERROR_COLUMNS, key=("predictor",))
FORECAST_ERRORS = Table("forecast_errors", _ERROR_COLUMNS, key=("predictor",))


def fold_no() -> Column:
    """Return the system's cross-validation fold number."""
    return pmod("sid", lit(NUM_FOLDS)).cast("int")


def build_daily_examples(daily_df: DataFrame, systems_df: DataFrame) -> DataFrame:
    """Return the physically possible live daily readings for systems with a known capacity.

    Adds `actual_kwh`, `kw` and their ratio, `daily_yield`.
    """
    actual_kwh = col("generated_kwh").cast("double")
    return (
        daily_df.join(systems_df.select("sid", capacity_kw().alias("kw")), "sid")
        .filter(actual_kwh.between(0, MAX_KWH_PER_KW * col("kw")))
        .withColumn("actual_kwh", actual_kwh)
        .withColumn("daily_yield", coalesce(try_divide("actual_kwh", "kw"), lit(0.0)))
    )


def compute_holdout_errors(
    predictions_df: DataFrame, prediction_cols: Mapping[str, str]
) -> DataFrame:
    """Compute MAE and RMSE for each named prediction column, normalized per kW so large systems don't dominate."""
    errors = {
        name: try_divide(col(column) - col("actual_kwh"), "kw")
        for name, column in prediction_cols.items()
    }
    return (
        predictions_df.select(*alias_columns(errors))
        .unpivot([], list(errors), "predictor", "error")
        .groupBy("predictor")
        .agg(
            count("error").alias("example_count"),
            avg(F.abs("error")).alias("mae_kwh_per_kw"),
            sqrt(avg(col("error") ** 2)).alias("rmse_kwh_per_kw"),
        )
    )
