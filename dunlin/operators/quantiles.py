"""Distributed exact quantiles. Spark's `percentile` holds all of a group's distinct values in one task's memory."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunlin.functions.numbers import integer_divide
from dunlin.operators.frames import unpivot_features
from dunlin.operators.running import with_running_aggregates, group_sum, sum_before
from dunlin.operators.skew import route_hot_keys

HALF = Fraction(1, 2)


def rank_values(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's distinct non-null `value`s with count (`copies`), 0-based rank (`below`) and group `size`."""
    value_counts_df = (
        df.filter(F.col("value").isNotNull())
        .groupBy(*by, "value")
        .agg(F.count("*").alias("copies"))
    )
    value_count = F.col("copies")
    return with_running_aggregates(
        value_counts_df,
        by,
        ["value"],
        below=sum_before(value_count),
        size=group_sum(value_count),
    )


def quantile(share: Fraction) -> Column:
    """Aggregate `rank_values` output to the linearly interpolated value at position share * (size - 1).

    The position uses integer arithmetic, so a whole-number position returns that row's value exactly.
    """
    lower, upper = quantile_bounds(share)
    fractional_part = (
        F.max((F.col("size") - 1) * share.numerator % share.denominator)
        / share.denominator
    )
    return F.when(fractional_part == 0, lower).otherwise(
        lower + (upper - lower) * fractional_part
    )


def quantile_bounds(share: Fraction) -> tuple[Column, Column]:
    """Aggregate `rank_values` output to the lower and upper values that `quantile` interpolates between."""
    position = integer_divide((F.col("size") - 1) * share.numerator, share.denominator)
    lower, upper = (
        F.max(F.when(F.col("below") <= position + offset, F.col("value")))
        for offset in (0, 1)
    )
    return lower, upper


def exact_quantiles(
    df: DataFrame, by: Sequence[str], probabilities: Mapping[str, Fraction]
) -> DataFrame:
    """Compute the named quantiles of `value` for each group with at least one non-null value."""
    return (
        rank_values(df, by)
        .groupBy(*by)
        .agg(*(quantile(prob).alias(name) for name, prob in probabilities.items()))
    )


def with_medians(
    df: DataFrame, key: str, median_cols: Mapping[str, str], size: str
) -> DataFrame:
    """Add exact per-key medians to every row, plus the per-key row count in the column named by `size`.

    `median_cols` maps each output column to its source column. The key and source columns must not be null.
    """

    def add_window_medians(subset_df: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(key)
        median_exprs = {
            name: F.percentile(source, 0.5).over(key_window)
            for name, source in median_cols.items()
        }
        return subset_df.withColumns(
            {size: F.count("*").over(key_window), **median_exprs}
        )

    def add_hot_key_medians(subset_df: DataFrame) -> DataFrame:
        ranked_df = rank_values(
            unpivot_features(subset_df, [key], list(median_cols.values())),
            [key, "feature_no"],
        )
        medians_df = ranked_df.groupBy(key, "feature_no").agg(
            quantile(HALF).alias("median"), F.max("size").alias("size")
        )
        median_exprs = (
            F.max(F.when(F.col("feature_no") == index, F.col("median"))).alias(name)
            for index, name in enumerate(median_cols)
        )
        hot_key_stats_df = medians_df.groupBy(key).agg(
            F.max("size").alias(size), *median_exprs
        )
        return subset_df.join(F.broadcast(hot_key_stats_df), key)

    return route_hot_keys(df, key, add_window_medians, add_hot_key_medians)
