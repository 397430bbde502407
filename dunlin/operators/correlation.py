"""Pearson correlations between all column pairs, using pairwise-complete observations."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunlin.functions.numbers import clip
from dunlin.operators.frames import quoted_col
from dunlin.session import register_pickle_by_value

register_pickle_by_value(__name__)

SIDES = ("a", "b")
PER_SIDE_STATS = ("mean", "squares", "low", "high")
MOMENTS_SCHEMA = "a int, b int, n bigint, products double, " + ", ".join(
    f"{name}_{side} double" for name in PER_SIDE_STATS for side in SIDES
)


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `column_a`, `column_b`, `pairs` and `correlation` for each column pair with any complete observations.

    The correlation is null where either column is constant over those rows. Each task reduces its partition to
    one set of centred moments using matrix products, and only those are shuffled. MLlib's `Correlation` cannot
    skip missing values, and hundreds of `corr` aggregates are too large for Spark to compile.
    """
    numeric_df = df.select(
        *(
            quoted_col(name).cast("double").alias(f"c{index}")
            for index, name in enumerate(columns)
        )
    )
    moments_df = numeric_df.mapInPandas(_compute_partition_moments, MOMENTS_SCHEMA)

    n = F.col("n")
    pair_window = Window.partitionBy(*SIDES)
    overall_mean = {
        side: F.sum(n * F.col(f"mean_{side}")).over(pair_window)
        / F.sum(n).over(pair_window)
        for side in SIDES
    }
    shifted_df = moments_df.withColumns(
        {f"shift_{side}": F.col(f"mean_{side}") - overall_mean[side] for side in SIDES}
    )
    cross_products = F.sum(F.col("products") + n * F.col("shift_a") * F.col("shift_b"))
    norm_a, norm_b = (
        F.sqrt(F.sum(F.col(f"squares_{side}") + n * F.col(f"shift_{side}") ** 2))
        for side in SIDES
    )
    varies_a, varies_b = (
        F.min(f"low_{side}") < F.max(f"high_{side}") for side in SIDES
    )
    correlations_df = shifted_df.groupBy(*SIDES).agg(
        F.sum(n).alias("pairs"),
        F.when(
            varies_a & varies_b, F.try_divide(cross_products, norm_a * norm_b)
        ).alias("correlation"),
    )
    column_names = F.lit(list(columns))
    return correlations_df.select(
        *(F.get(column_names, side).alias(f"column_{side}") for side in SIDES),
        "pairs",
        clip(F.col("correlation"), -1.0, 1.0).alias("correlation"),
    )


@dataclass(frozen=True)
class _Moments:
    """Square matrices whose entry [i, j] describes column i over the rows in which i and j are both present."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of_block(cls, block: np.ndarray) -> Self:
        """Compute the moments of a block of rows that share the same null pattern."""
        present = ~np.isnan(block[0])
        both_present = np.outer(present, present)
        mean = block.mean(axis=0)
        cross_products = (block - mean).T @ (block - mean)
        return cls(
            n=both_present * len(block),
            mean=np.where(both_present, mean[:, None], 0.0),
            squares=np.where(both_present, cross_products.diagonal()[:, None], 0.0),
            products=np.where(both_present, cross_products, 0.0),
            low=np.where(both_present, block.min(axis=0)[:, None], np.inf),
            high=np.where(both_present, block.max(axis=0)[:, None], -np.inf),
        )

    def merge(self, other: Self) -> Self:
        n = self.n + other.n
        other_weight = other.n / np.maximum(n, 1)
        delta = other.mean - self.mean
        return type(self)(
            n=n,
            mean=self.mean + delta * other_weight,
            squares=self.squares
            + other.squares
            + self.n * other_weight * delta * delta,
            products=self.products
            + other.products
            + self.n * other_weight * delta * delta.T,
            low=np.minimum(self.low, other.low),
            high=np.maximum(self.high, other.high),
        )


def _compute_partition_moments(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    block_moments = (
        _Moments.of_block(block)
        for batch in batches
        for block in _group_by_null_pattern(batch.to_numpy(dtype=float))
    )
    first = next(block_moments, None)
    if first is None:
        return
    moments = reduce(_Moments.merge, block_moments, first)
    a, b = np.nonzero(np.triu(moments.n, k=1))
    side_indices = {"a": (a, b), "b": (b, a)}
    side_stats = {
        f"{name}_{side}": getattr(moments, name)[side_indices[side]]
        for name in PER_SIDE_STATS
        for side in SIDES
    }
    yield pd.DataFrame(
        {
            "a": a,
            "b": b,
            "n": moments.n[a, b],
            "products": moments.products[a, b],
            **side_stats,
        }
    )


def _group_by_null_pattern(values: np.ndarray) -> Iterator[np.ndarray]:
    """Yield blocks of rows, grouped by which columns are missing."""
    null_patterns = pd.DataFrame(np.packbits(np.isnan(values), axis=1))
    for row_indices in null_patterns.groupby(
        list(null_patterns.columns)
    ).indices.values():
        yield values[row_indices]
