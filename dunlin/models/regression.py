"""Boosted trees that predict the target probability itself."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.errors import InputError
from dunlin.functions.numbers import clip
from dunlin.models.settings import TreeSettings


@dataclass(frozen=True)
class TargetRegressor:
    """Fitted for squared error, so predictions can be multiplied by amounts to give expected recoveries."""

    model: GBTRegressionModel

    @classmethod
    def fit(cls, rows: DataFrame, settings: TreeSettings) -> Self:
        """Learn from the rows that have a `target`."""
        known = rows.filter(F.col("target").isNotNull())
        if known.isEmpty():
            raise InputError("no example to learn from has a target")
        return cls(
            GBTRegressor(
                **settings.for_mllib(), labelCol="target", predictionCol="_prediction"
            ).fit(known)
        )

    def score(self, rows: DataFrame, into: str = "score") -> DataFrame:
        """Add the predicted target, clipped to [0, 1]."""
        # Only a prediction that is named just once can be skipped for the rows that do not use it.
        clipped = F.transform(
            F.array("_prediction"), lambda prediction: clip(prediction)
        )[0]
        return self.model.transform(rows).select(*rows.columns, clipped.alias(into))
