"""Diagnostic reports on the numeric features of enriched examples."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.codes import ALL_LABEL
from dunlin.features.examples import (
    CATEGORICAL_COLUMNS,
    TEST,
    TRAIN,
    get_numeric_features,
)
from dunlin.functions.numbers import flag, zero_if_null, row_total
from dunlin.operators.auc import auc_from_counts, count_labels_by_score
from dunlin.operators.correlation import pairwise_correlations
from dunlin.operators.frames import unpivot_features, union_all
from dunlin.operators.quantiles import HALF, quantile
from dunlin.operators.running import with_running_aggregates, group_sum, sum_before
from dunlin.session import create_small_dataframe
from dunlin.sources.storage import pin

DRIFT_BINS = 10
MIN_BIN_FRACTION = 0.0001
BIN_RANK_ACCURACY = 10_000


def feature_statistics(examples: DataFrame) -> DataFrame:
    """Compute counts, min, max, mean, exact median and standard deviation per feature and split from value counts."""
    features = get_numeric_features(examples)
    keys = ["split", "feature_no"]
    value, count = F.col("value"), F.col("count")
    non_null_count = F.when(value.isNotNull(), count)
    ranked = with_running_aggregates(
        unpivot_features(examples, ["split"], features).groupBy(*keys, "value").count(),
        keys,
        ["value"],
        below=sum_before(non_null_count),
        size=group_sum(non_null_count),
        total=group_sum(value * non_null_count),
    )
    mean = F.try_divide("total", "size")
    stats = ranked.groupBy(*keys).agg(
        F.max("size").alias("present"),
        F.sum(F.when(value.isNull(), count)).alias("missing"),
        F.sum(F.when(value == 0, count)).alias("zeros"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.max(mean).alias("mean_value"),
        quantile(HALF).alias("median_value"),
        F.sqrt(
            F.try_divide(F.sum(non_null_count * (value - mean) ** 2), F.max("size") - 1)
        ).alias("std_value"),
    )
    spine = _build_report_spine(examples, features).withColumn(
        "split", F.explode(F.lit([TRAIN, TEST]))
    )
    return (
        spine.join(stats, keys, "left")
        .fillna(0, ["present", "missing", "zeros"])
        .drop("feature_no")
    )


def feature_auc(train: DataFrame) -> DataFrame:
    """Compute each feature's univariate AUC, overall and per action."""
    features = get_numeric_features(train)
    keys = ["feature_no", "segment"]
    values = unpivot_features(train, ["suggested_action", "label"], features)
    # Spine rows do not affect the counts, but keep every feature in the report when the input is empty.
    per_action = union_all(
        [
            count_labels_by_score(values, ["feature_no", "suggested_action"], "value"),
            _build_report_spine(train, features),
        ]
    )
    segments = F.array_compact(
        F.array_distinct(F.array(F.lit(ALL_LABEL), "suggested_action"))
    )
    label_counts = (
        per_action.withColumn("segment", F.explode(segments))
        .groupBy(*keys, "value")
        .agg(
            F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
        )
    )
    feature_name = F.get(F.lit(features), "feature_no").alias("feature")
    return auc_from_counts(label_counts, keys, "value").select(
        feature_name, "segment", "positives", "negatives", "auc"
    )


def feature_correlations(train: DataFrame) -> DataFrame:
    """Compute pairwise correlations among the numeric features and the target."""
    columns = sorted([*get_numeric_features(train), "target"])
    correlations = pairwise_correlations(train, columns).withColumnsRenamed(
        {"column_a": "feature_a", "column_b": "feature_b"}
    )
    spine = create_small_dataframe(
        train.sparkSession,
        combinations(columns, 2),
        "feature_a string, feature_b string",
    )
    return spine.join(correlations, spine.columns, "left").fillna(0, ["pairs"])


def approx_feature_bins(train: DataFrame, num_bins: int = 5) -> DataFrame:
    """Estimate interior equal-frequency bin edges for the features and target in one pass, using quantile sketches."""
    columns = [*get_numeric_features(train), "target"]
    probabilities = [edge / num_bins for edge in range(1, num_bins)]
    bin_edges = (
        unpivot_features(train, [], columns)
        .groupBy("feature_no")
        .agg(
            F.count("value").alias("present"),
            F.percentile_approx("value", probabilities, BIN_RANK_ACCURACY).alias(
                "edges"
            ),
        )
    )
    spine = _build_report_spine(train, columns).withColumn(
        "edge_no", F.explode(F.lit(list(range(1, num_bins))))
    )
    return spine.join(bin_edges, "feature_no", "left").select(
        "feature",
        "edge_no",
        zero_if_null("present").alias("present"),
        F.get("edges", F.col("edge_no") - 1).alias("edge"),
    )


def feature_drift(
    examples: DataFrame, categorical_cols: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Compute each feature's population stability index (PSI) between the train and test splits.

    Numeric features are binned by training decile and categorical features by value, with a separate bin for nulls.
    As a rule of thumb, a PSI above 0.1 warrants investigation and one above 0.25 calls for retraining.
    """
    features = get_numeric_features(examples)
    examples = pin(examples.select("split", *features, *categorical_cols))
    split_counts = [
        F.count_if(F.col("split") == split).alias(split) for split in (TRAIN, TEST)
    ]

    value_counts = (
        unpivot_features(examples, ["split"], features)
        .groupBy("feature_no", "value")
        .agg(*split_counts)
    )
    train_count = F.when(F.col("value").isNotNull(), F.col(TRAIN))
    ranked = with_running_aggregates(
        value_counts,
        ["feature_no"],
        ["value"],
        below=sum_before(train_count),
        size=group_sum(train_count),
    )
    # A value exceeds the k-th bin edge if and only if it exceeds at least k/10 of the training values.
    count_below = F.col("below")
    total_count = F.col("size")
    bin_index = row_total(
        [
            flag(count_below * DRIFT_BINS >= total_count * edge)
            for edge in range(1, DRIFT_BINS)
        ]
    )
    feature_name = F.get(F.lit(features), "feature_no").alias("feature")
    numeric_bins = ranked.groupBy(
        feature_name, F.when(F.col("value").isNotNull(), bin_index).alias("bin")
    ).agg(*(F.sum(split).alias(split) for split in (TRAIN, TEST)))
    categorical_values = examples.unpivot(
        "split", list(categorical_cols), "feature", "level"
    )
    categorical_bins = categorical_values.groupBy("feature", "level").agg(*split_counts)

    binned = union_all([numeric_bins, categorical_bins]).withColumn(
        "sizes", examples.agg(F.struct(*split_counts)).scalar()
    )
    train_fraction, test_fraction = (
        F.when(
            F.col("sizes")[split] > 0,
            F.greatest(F.col(split) / F.col("sizes")[split], F.lit(MIN_BIN_FRACTION)),
        )
        for split in (TRAIN, TEST)
    )
    drift = binned.groupBy("feature").agg(
        F.count("*").cast("int").alias("bins"),
        F.sum(
            (test_fraction - train_fraction) * F.log(test_fraction / train_fraction)
        ).alias("psi"),
    )
    spine = _build_report_spine(examples, [*features, *categorical_cols]).drop(
        "feature_no"
    )
    return spine.join(drift, "feature", "left").fillna(0, ["bins"])


def _build_report_spine(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Build one row per feature so that reports also include features with no values."""
    return create_small_dataframe(
        examples.sparkSession, enumerate(features), "feature_no int, feature string"
    )
