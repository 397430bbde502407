"""Per-example score explanations using exact Shapley values of the trees, in log-odds."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from dunlin.features.space import FEATURES_COLUMN
from dunlin.models.scorer import Scorer
from dunlin.session import register_pickle_by_value

register_pickle_by_value(__name__)

DEFAULT_NUM_REASONS = 3

# Enough quadrature points for MLlib's maximum tree depth.
QUADRATURES = [
    np.polynomial.legendre.leggauss(num_points) for num_points in range(1, 17)
]

# A feature that is only a transformation of another column is attributed to that column.
DERIVED_FEATURE_SOURCES = {"log_total_due": "total_due"}


def explain_scores(
    examples_df: DataFrame,
    scorer: Scorer,
    nodes_df: DataFrame,
    num_reasons: int = DEFAULT_NUM_REASONS,
) -> DataFrame:
    """Return the top `num_reasons` source columns by absolute contribution per enriched example, one row each.

    `nodes_df` is the scorer's `saved_nodes`. Contributions are attributed to the source columns that agents know,
    so all one-hot features of a categorical column count as that column. `contribution` is in log-odds; summed over
    all source columns, it is the log-odds difference between the example's `score` and `base_score`, the score of
    a typical training example.
    """
    feature_sources = [
        DERIVED_FEATURE_SOURCES.get(feature.source, feature.source)
        for feature in scorer.space.features
    ]
    source_cols = sorted(set(feature_sources))
    leaves = list(
        _iter_leaves(
            nodes_df.collect(),
            scorer.trees.model.treeWeights,
            [source_cols.index(name) for name in feature_sources],
        )
    )
    base_log_odds = sum(leaf.log_odds * leaf.shares.prod() for leaf in leaves)

    @F.pandas_udf("facts array<int>, contributions array<double>")
    def compute_top_contributions(vectors: pd.Series) -> pd.DataFrame:
        unique_vectors, inverse = np.unique(
            np.stack(vectors.to_numpy()), axis=0, return_inverse=True
        )
        features = np.ascontiguousarray(unique_vectors.T)
        shap_values = np.zeros((len(source_cols), len(unique_vectors)))
        for leaf in leaves:
            shap_values[leaf.facts] += leaf.shapley_values(features)
        top_indices = np.argsort(-np.abs(shap_values), axis=0, kind="stable")[
            :num_reasons
        ]
        contributions = np.take_along_axis(shap_values, top_indices, axis=0)
        return pd.DataFrame(
            {
                "facts": list(top_indices.T[inverse]),
                "contributions": list(contributions.T[inverse]),
            }
        )

    scored_df = scorer.trees.score(scorer.space.with_vector(examples_df)).select(
        "id",
        "score",
        F.array(*(F.col(name).cast("string") for name in source_cols)).alias("values"),
        compute_top_contributions(vector_to_array(FEATURES_COLUMN)).alias("reasons"),
    )
    contribution = F.get("reasons.contributions", "place")
    return scored_df.select(
        "*", F.posexplode_outer("reasons.facts").alias("place", "fact")
    ).select(
        "id",
        (F.col("place") + 1).alias("reason_rank"),
        F.get(F.lit(source_cols), "fact").alias("feature"),
        F.get("values", "fact").alias("value"),
        contribution.alias("contribution"),
        F.when(contribution > 0, "raised")
        .when(contribution < 0, "lowered")
        .otherwise("none")
        .alias("effect"),
        "score",
        F.lit(float(1 / (1 + np.exp(-base_log_odds)))).alias("base_score"),
    )


@dataclass(frozen=True)
class _SplitCondition:
    """A split on the path to a leaf, with the fraction of the node's training rows that took this branch."""

    fact: int
    feature: int
    threshold: float
    goes_left: bool
    share: float


class _Leaf:
    """A leaf modelled as a cooperative game between the source columns (`facts`) on its path.

    The value function is the leaf's log-odds times one factor per column. For a column in the coalition, the
    factor is 1 if the example satisfies its split conditions and 0 otherwise. For any other column, it is the
    fraction of training rows that satisfied them.
    """

    def __init__(self, log_odds: float, path: Sequence[_SplitCondition]) -> None:
        self.log_odds = log_odds
        self.facts = sorted({split.fact for split in path})
        self.shares = np.array(
            [
                np.prod([split.share for split in path if split.fact == source_index])
                for source_index in self.facts
            ]
        )
        split_records = [
            (
                split.feature,
                split.threshold,
                split.goes_left,
                1 << self.facts.index(split.fact),
            )
            for split in path
        ]
        self.tests = np.array(
            split_records,
            [("feature", "i4"), ("threshold", "f8"), ("goes_left", "?"), ("bit", "i4")],
        )

    def shapley_values(self, features: np.ndarray) -> np.ndarray:
        """Compute a (`facts`, examples) matrix of Shapley values from a (features, examples) matrix.

        Only the observed patterns of failed conditions are evaluated, which avoids an exponentially large lookup
        table for deep trees.
        """
        splits = self.tests[:, None]
        failed = (features[self.tests["feature"]] <= splits["threshold"]) != splits[
            "goes_left"
        ]
        pattern_indices, patterns = pd.factorize(
            np.bitwise_or.reduce(failed * splits["bit"], axis=0)
        )

        # A column's Shapley value is the integral of the value function's partial derivative, along the line from the
        # empty to the full coalition. The derivative is a polynomial, so Gauss-Legendre quadrature is exact.
        points, weights = QUADRATURES[len(self.facts) // 2]
        slope = (
            1
            - (patterns >> np.arange(len(self.facts))[:, None] & 1)
            - self.shares[:, None]
        )
        factors = self.shares[:, None, None] + slope[:, :, None] * (points + 1) / 2
        return (
            self.log_odds * slope * ((factors.prod(axis=0) / factors) @ weights / 2)
        ).take(pattern_indices, axis=1)


def _iter_leaves(
    nodes: Sequence[Row], tree_weights: Sequence[float], source_indices: Sequence[int]
) -> Iterator[_Leaf]:
    nodes_by_id = {(node.tree, node.node): node for node in nodes}
    stack = [(nodes_by_id[key], ()) for key in sorted(nodes_by_id) if key[1] == 0]
    while stack:
        node, path = stack.pop()
        if node.left < 0:
            # MLlib's margin is half the log-odds.
            yield _Leaf(2 * tree_weights[node.tree] * node.prediction, path)
            continue
        for child, goes_left in (
            (nodes_by_id[node.tree, node.left], True),
            (nodes_by_id[node.tree, node.right], False),
        ):
            fraction = child.rows / node.rows
            split = _SplitCondition(
                source_indices[node.feature_index],
                node.feature_index,
                node.threshold,
                goes_left,
                fraction,
            )
            stack.append((child, (*path, split)))
