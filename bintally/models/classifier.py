"""Logistic regression on counts, such as lines, movements or idle days."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, greatest, lit, log1p

from bintally.workspace.locations import Location
from bintally.workspace.scratch import eager_checkpoint


def log_scale(count: Column | str) -> Column:
    """ln(1 + x), with null and negative values as 0. It tames counts that span many magnitudes."""
    return log1p(greatest(count, lit(0)))


@dataclass(frozen=True)
class Classifier:
    """A fitted model, and the columns that it reads."""

    model: LogisticRegressionModel
    features: Sequence[str]

    @classmethod
    def fit(
        cls, examples: DataFrame, features: Sequence[str], label: str
    ) -> Classifier:
        """Learn the probability that the boolean ``label`` is true.

        Examples whose scaled features agree to one decimal are merged into one weighted row. All
        of them count, but the optimiser's many passes no longer grow with their number. One blank
        example of either label is added, so that any input gives a model.
        """
        point = array(*(F.round(log_scale(name), 1) for name in features)).alias(
            "point"
        )
        blanks = examples.sparkSession.range(2).select(
            lit([0.0] * len(features)).alias("point"), col("id").alias("label")
        )
        cells = eager_checkpoint(
            examples.select(point, col(label).cast("long").alias("label"))
            .unionByName(blanks)
            .groupBy("point", "label")
            .count()
            .withColumn("features", array_to_vector("point"))
        )
        return cls(
            LogisticRegression(weightCol="count", regParam=1e-3).fit(cells), features
        )

    @classmethod
    def load(cls, source: Location, features: Sequence[str]) -> Classifier:
        return cls(LogisticRegressionModel.load(source.path), features)

    def save(self, folder: Location, name: str) -> Location:
        return folder.put_with(name, self.model.save)

    def probability(self) -> Column:
        """The prediction as a plain expression, which stays inside generated code."""
        terms = zip(self.model.coefficients.toArray().tolist(), self.features)
        margin = sum(
            (weight * log_scale(name) for weight, name in terms), self.model.intercept
        )
        return F.round(1 / (1 + exp(-margin)), 6)
