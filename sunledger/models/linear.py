"""A linear model fitted with MLlib, applied as a plain column expression and saved as a small table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, map_from_arrays

from sunledger.operators.rows import alias_columns
from sunledger.schemas import DOUBLE, TEXT, Table
from sunledger.sources.store import Store

INTERCEPT = "intercept"

# Minimal ridge penalty to stabilize the fit when features are constant or collinear in a small fleet.
RIDGE_PENALTY = 1e-3

# Round weights so that nondeterministic task completion order doesn't affect predictions.
_WEIGHT_DIGITS = 7


def _parameter_table(name: str) -> Table:
    return Table(name, {"name": TEXT, "value": DOUBLE}, key=("name",))


def save_parameters(store: Store, name: str, parameters: Mapping[str, float]) -> None:
    """Save model parameters as a small name/value table."""
    entries = map_from_arrays(
        lit(list(parameters)), lit(list(parameters.values()))
    ).cast("map<string, double>")
    parameters_df = store.spark.range(1, numPartitions=1).select(
        explode(entries).alias("name", "value")
    )
    store.replace(_parameter_table(name), parameters_df)


def load_parameters(store: Store, name: str) -> dict[str, float]:
    return dict(store.read(_parameter_table(name)).collect())


@dataclass(frozen=True)
class LinearModel:
    """A linear model with weights keyed by feature name and the intercept keyed by `INTERCEPT`."""

    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        examples_df: DataFrame,
        features: Mapping[str, Column],
        label: str,
        default_model: LinearModel,
        weight: str | None = None,
    ) -> LinearModel:
        """Fit by least squares, or return `default_model` if there are no examples. Feature values must be finite."""
        if examples_df.isEmpty():
            return default_model
        label_and_weight = {
            "label": col(label),
            "weight": col(weight) if weight else lit(1),
        }
        train_df = examples_df.select(
            *alias_columns(label_and_weight), *alias_columns(features)
        )
        assembled_df = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(train_df)
        model = LinearRegression(
            solver="normal", regParam=RIDGE_PENALTY, weightCol="weight"
        ).fit(assembled_df)
        values = [model.intercept, *model.coefficients]
        return cls(
            {
                name: round(float(value), _WEIGHT_DIGITS)
                for name, value in zip([INTERCEPT, *features], values)
            }
        )

    def save(self, store: Store, name: str) -> None:
        save_parameters(store, name, self.weights)

    @classmethod
    def load(cls, store: Store, name: str) -> LinearModel:
        return cls(load_parameters(store, name))

    def predict(self, features: Mapping[str, Column]) -> Column:
        terms = (
            column * self.weights[name]
            for name, column in features.items()
            if self.weights.get(name)
        )
        return sum(terms, lit(self.weights.get(INTERCEPT, 0.0)))
