"""Infers daily sky conditions by comparing a system's yield with its seasonal baseline."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, get, least, lit, posexplode

from sunledger.functions.solar import SKY_CONDITIONS, parse_sky_condition
from sunledger.models import seasons
from sunledger.sources.folders import Folder
from sunledger.sources.store import Store

# Approximate brightness for each of SKY_CONDITIONS. One synthetic example per condition is added to the
# training data, so that every class exists even if it has never been reported.
_DEFAULT_BRIGHTNESS = (1.3, 1.1, 0.85, 0.6, 0.35, 0.3)

# Higher values are data errors and are clipped to this limit.
_MAX_BRIGHTNESS = 1.8


def with_brightness(daily_df: DataFrame) -> DataFrame:
    """Return `sid`, `gen_date`, `stated_conditions` and `brightness` for live daily rows with a positive yield.

    Brightness is the yield relative to the system's seasonal curve. It does not depend on the reported conditions.
    """
    positive_days = daily_df.filter(col("efficiency_kwh_per_kw") > 0).withColumn(
        "stated_conditions", parse_sky_condition()
    )
    brightness = least(
        col("efficiency_kwh_per_kw") / col("usual"), lit(_MAX_BRIGHTNESS)
    )
    with_baseline = seasons.with_seasonal_curve(
        positive_days, seasons.valid_positive_yield(), "usual"
    )
    return with_baseline.select(
        "sid", "gen_date", "stated_conditions", brightness.alias("brightness")
    )


def _vectors(daily_df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=["brightness"], outputCol="features").transform(
        daily_df
    )


@dataclass(frozen=True)
class SkyConditionClassifier:
    """A Gaussian naive Bayes classifier for sky conditions, trained in a single pass over the data."""

    classifier: NaiveBayesModel

    @classmethod
    def fit(cls, daily_df: DataFrame) -> SkyConditionClassifier:
        """Train on the rows from `with_brightness` that have non-null `stated_conditions`."""
        label = array_position(lit(list(SKY_CONDITIONS)), col("stated_conditions")) - 1
        labelled = daily_df.filter(col("stated_conditions").isNotNull()).select(
            label.alias("label"), "brightness"
        )
        synthetic = daily_df.sparkSession.range(1, numPartitions=1).select(
            posexplode(lit(list(_DEFAULT_BRIGHTNESS)))
        )
        return cls(
            NaiveBayes(modelType="gaussian").fit(_vectors(labelled.union(synthetic)))
        )

    def infer(self, daily_df: DataFrame) -> DataFrame:
        """Add `inferred_conditions` to the output of `with_brightness`."""
        predictions = (
            self.classifier.copy()
            .setRawPredictionCol("")
            .setProbabilityCol("")
            .transform(_vectors(daily_df))
        )
        sky_condition = get(lit(list(SKY_CONDITIONS)), col("prediction").cast("int"))
        return predictions.select(
            *daily_df.columns, sky_condition.alias("inferred_conditions")
        )

    def save(self, store: Store) -> None:
        model_root = _home(store)
        folder = model_root.next_numbered("model")
        self.classifier.save(folder.path)
        model_root.mark_finished(folder)

    @classmethod
    def load(cls, store: Store) -> SkyConditionClassifier:
        folder = _home(store).latest_finished()
        if folder is None:
            raise FileNotFoundError(f"no sky model in {store.location}")
        return cls(NaiveBayesModel.load(folder.path))


def _home(store: Store) -> Folder:
    return Folder(store.spark, f"{store.location}/sky_model")
