"""A logistic regression scorecard, used as an interpretable baseline for the tree models."""

import math
from dataclasses import replace

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.errors import InputError
from dunlin.features.space import FEATURES_COLUMN, FeatureSpace
from dunlin.models.boosting import checkpoint_for_training
from dunlin.session import create_small_dataframe

INTERCEPT = "(intercept)"
REG_PARAM = 0.005


def fit_logistic_scorecard(
    train_df: DataFrame, feature_space: FeatureSpace, l2_penalty: float = REG_PARAM
) -> DataFrame:
    """Fit a scorecard and return each feature's `center` (mean), `spread` (standard deviation) and `coefficient`.

    A coefficient is the change in log-odds per standard deviation. Missing values are imputed as 0. The
    coefficients minimise the mean logistic loss plus `l2_penalty` times the sum of their squares. The intercept is
    the log-odds with every feature at its mean, and is not penalised.
    """
    if train_df.isEmpty():
        raise InputError("there are no training examples")
    features_df = (
        replace(feature_space, missing=0.0)
        .with_vector(train_df)
        .select("id", "label", FEATURES_COLUMN)
    )
    metrics = Summarizer.metrics("mean", "std", "min", "max").summary(
        F.col(FEATURES_COLUMN)
    )
    summary, num_examples, num_positives = features_df.agg(
        metrics, F.count("*"), F.sum("label")
    ).first()
    means = summary.mean.toArray()
    stddevs = np.where(
        summary.min.toArray() < summary.max.toArray(), summary.std.toArray(), 0.0
    )

    if 0 < num_positives < num_examples:
        # MLlib penalises half the squares of the standardised coefficients, but reports them on the original scale.
        estimator = LogisticRegression(
            regParam=2 * l2_penalty, standardization=True, tol=1e-7, maxIter=500
        )
        model = estimator.fit(checkpoint_for_training(features_df, num_examples))
        raw_coefficients = model.coefficients.toArray()
        coefficients = raw_coefficients * stddevs
        intercept = model.intercept + float(raw_coefficients @ means)
    else:
        # With a single class the optimal intercept is infinite; adding 0.5 to each class count keeps it finite.
        coefficients = np.zeros_like(means)
        intercept = math.log(
            (num_positives + 0.5) / (num_examples - num_positives + 0.5)
        )

    rows = list(
        zip(
            feature_space.names, means.tolist(), stddevs.tolist(), coefficients.tolist()
        )
    )
    rows.append((INTERCEPT, None, None, intercept))
    return create_small_dataframe(
        train_df.sparkSession,
        rows,
        "feature string, center double, spread double, coefficient double",
    )
