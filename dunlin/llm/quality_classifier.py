"""A quality classifier: regularised quadratic discriminant analysis over text statistics.

Each class is modelled as a Gaussian with its own covariance. This suits the task: good texts cluster tightly, while
low-quality texts deviate in many directions. Fitting needs only sums and sums of products, so it takes a single
aggregation over all labelled documents.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from dunlin.llm.quality_rules import get_consistent_labels
from dunlin.llm.tables import store
from dunlin.llm.text_statistics import share, compute_text_statistics

# Ratios are square-root transformed, which stabilises the variance of counts and stays finite at zero.
RATIO_FEATURES = (
    ("n_symbols", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_stops", "word_chars"),
    ("n_exclamations", "word_chars"),
    ("n_short_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_dup_lines", "n_lines"),
)

# Added to every variance so that a constant feature cannot make a covariance matrix singular.
MIN_VARIANCE = 1e-4


def features() -> list[Column]:
    """Build the classifier's feature expressions from the output columns of `compute_text_statistics`."""
    length_features = (
        F.col("n_words"),
        share("word_chars", "n_words"),
        share("n_words", "n_lines"),
    )
    inverse_sqrt_length = 1 / F.sqrt(1 + F.col("n_words"))
    return [
        *map(F.log1p, length_features),
        inverse_sqrt_length,
        *(F.sqrt(share(num, denom)) for num, denom in RATIO_FEATURES),
    ]


@dataclass(frozen=True)
class ClassDensity:
    """The Gaussian density of one class, weighted by its prior. The covariance is factorised once, at fit time."""

    mean: np.ndarray
    inverse_cholesky: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, prior: float, mean: np.ndarray, covariance: np.ndarray) -> Self:
        cholesky = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky),
            np.log(prior) - np.log(np.diag(cholesky)).sum(),
        )

    def log_density(self, feature_matrix: np.ndarray) -> np.ndarray:
        squared_mahalanobis = np.square(
            (feature_matrix - self.mean) @ self.inverse_cholesky.T
        ).sum(axis=1)
        return self.log_weight - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    bad: ClassDensity
    good: ClassDensity

    def probability(self, feature_matrix: np.ndarray) -> np.ndarray:
        return np.exp(
            -np.logaddexp(
                0,
                self.bad.log_density(feature_matrix)
                - self.good.log_density(feature_matrix),
            )
        )

    def score(self) -> Column:
        """Return the probability that a text is good, as an expression over the `compute_text_statistics` columns."""

        @F.arrow_udf("double")
        def predict_quality(feature_vectors: pa.Array) -> pa.Array:
            return pa.array(
                self.probability(
                    feature_vectors.flatten()
                    .to_numpy()
                    .reshape(-1, len(self.good.mean))
                )
            )

        return predict_quality(F.array(*features()))


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    pooling: float = 0.1,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit the model on every row from `compute_text_statistics` that has a label (doc_id, quality).

    Each class covariance is shrunk toward the pooled covariance by `pooling`, then toward its own diagonal by
    `shrinkage`. If a class has no examples, every text is scored with the smoothed fraction of good labels, which is
    0.5 when there are no labels.
    """
    if not (0 <= pooling <= 1 and 0 <= shrinkage <= 1):
        raise ValueError("pooling and shrinkage must lie between 0 and 1")
    num_features = len(features())
    examples = statistics.join(get_consistent_labels(labels), "doc_id").select(
        "good", F.array(*features()).alias("point")
    )
    feature_cols = [F.col("point")[i] for i in range(num_features)]
    moments = examples.groupBy("good").agg(
        F.count("*").alias("examples"),
        F.array(*map(F.sum, feature_cols)).alias("sums"),
        F.array(
            *(F.sum(a * b) for a, b in combinations_with_replacement(feature_cols, 2))
        ).alias("products"),
    )
    class_moments = sorted(moments.collect(), key=lambda row: row["good"])
    num_examples = sum(row["examples"] for row in class_moments)
    good_prior = (sum(row["examples"] for row in class_moments if row["good"]) + 1) / (
        num_examples + 2
    )
    priors = 1 - good_prior, good_prior
    if len(class_moments) < 2:
        return QualityModel(
            *(
                ClassDensity(
                    np.zeros(num_features),
                    np.zeros((num_features, num_features)),
                    np.log(p),
                )
                for p in priors
            )
        )

    class_params = [_mean_and_covariance(row) for row in class_moments]
    pooled_cov = sum(
        row["examples"] / num_examples * cov
        for row, (_, cov) in zip(class_moments, class_params)
    )

    def regularise(cov: np.ndarray) -> np.ndarray:
        blended_cov = (1 - pooling) * cov + pooling * pooled_cov
        return (1 - shrinkage) * blended_cov + np.diag(
            shrinkage * np.diag(blended_cov) + MIN_VARIANCE
        )

    return QualityModel(
        *(
            ClassDensity.of(p, mean, regularise(cov))
            for p, (mean, cov) in zip(priors, class_params)
        )
    )


def score_quality(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.1, shrinkage: float = 0.1
) -> DataFrame:
    """Train on the labelled subset of `docs` (doc_id, text), and return doc_id, `score` and `predicted` for all rows.

    Texts are read once, and a score depends only on the text. `predicted` is 1 when the score is at least 0.5. Every
    row is scored, including duplicate rows and null ids, and null texts score the same as empty ones. Null or
    conflicting labels and other columns are ignored, and empty input returns no rows.
    """
    statistics = store(compute_text_statistics(docs))
    model = fit_quality_model(statistics, labels, pooling, shrinkage)
    scored = statistics.select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _mean_and_covariance(moments: Row) -> tuple[np.ndarray, np.ndarray]:
    mean = np.array(moments["sums"]) / moments["examples"]
    products = np.zeros((len(mean), len(mean)))
    upper_indices = np.triu_indices(len(mean))
    products[upper_indices] = products.T[upper_indices] = moments["products"]
    return mean, products / moments["examples"] - np.outer(mean, mean)
