"""Model-agnostic evaluation reports for examples with an `id`, a 0/1 `label` and a `score`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.codes import ALL_LABEL
from dunlin.features.examples import CATEGORICAL_COLUMNS
from dunlin.functions.numbers import integer_divide
from dunlin.functions.text import label_null
from dunlin.operators.auc import roc_auc
from dunlin.operators.running import (
    with_running_aggregates,
    group_sum,
    running_sum,
    sum_before,
)


def evaluate_segments(
    scored_df: DataFrame, dimensions: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Compute counts, mean score, Brier score and exact AUC, overall and for every level of each dimension."""
    keys = ["dimension", "level"]
    labelled_df = scored_df.select(
        "label",
        "score",
        F.lit(ALL_LABEL).alias(ALL_LABEL),
        *map(label_null, dimensions)
    )
    segments_df = labelled_df.unpivot(["label", "score"], None, *keys)
    metrics_df = segments_df.groupBy(*keys).agg(
        F.count("*").alias("examples"),
        F.sum("label").alias("positives"),
        F.avg("score").alias("mean_score"),
        F.avg((F.col("score") - F.col("label")) ** 2).alias("brier"),
    )
    return metrics_df.join(roc_auc(segments_df, keys).select(*keys, "auc"), keys)


def compute_gains_table(scored_df: DataFrame, num_buckets: int = 10) -> DataFrame:
    """Compute the positive rate, lift and cumulative share of positives per `decile`, ranked by descending score."""
    one, label = F.lit(1), F.col("label")
    ranked_df = with_running_aggregates(
        scored_df.select("id", "label", "score"),
        [],
        [F.desc("score"), "id"],
        place=sum_before(one),
        found=running_sum(label),
        all_examples=group_sum(one),
        all_positives=group_sum(label),
    )
    decile = (
        integer_divide(F.col("place") * num_buckets, F.col("all_examples")) + 1
    ).cast("int")
    return ranked_df.groupBy(decile.alias("decile")).agg(
        F.count("*").alias("examples"),
        F.sum(label).alias("positives"),
        F.min("score").alias("min_score"),
        F.avg("score").alias("mean_score"),
        F.max("score").alias("max_score"),
        F.avg(label).alias("positive_rate"),
        F.try_divide(
            F.avg(label) * F.max("all_examples"), F.max("all_positives")
        ).alias("lift"),
        F.try_divide(F.max("found"), F.max("all_positives")).alias("captured"),
    )
