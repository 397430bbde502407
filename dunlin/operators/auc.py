"""Exact area under the ROC curve, computed for many groups at once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunlin.functions.numbers import zero_if_null
from dunlin.operators.running import PRECEDING_FRAME, SLICE_COLUMN, with_slices
from dunlin.session import get_shuffle_partitions


def roc_auc(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    score: str = "score",
    label: str = "label",
) -> DataFrame:
    """Compute `positives`, `negatives` and `auc` for each group.

    The AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties counting as
    half. It is null unless both classes are present. Rows with a null score are not counted, but their group is
    still reported.
    """
    return auc_from_counts(
        count_labels_by_score(df, group_cols, score, label), group_cols, score
    )


def count_labels_by_score(
    df: DataFrame,
    group_cols: Sequence[str],
    score: str,
    label: str = "label",
    copies: str | None = None,
) -> DataFrame:
    """Count `positives` and `negatives` per group and score, weighting rows by the `copies` column if given."""

    def count_label(value: int) -> Column:
        matches = F.col(score).isNotNull() & (F.col(label) == value)
        return (
            F.sum(F.when(matches, F.col(copies)).otherwise(0))
            if copies
            else F.count_if(matches)
        )

    return df.groupBy(*group_cols, score).agg(
        count_label(1).alias("positives"), count_label(0).alias("negatives")
    )


def auc_from_counts(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    score: str,
    slice_expr: Column | None = None,
) -> DataFrame:
    """Compute `roc_auc` from the output of `count_labels_by_score`.

    Pairs are never materialised. Counts are aggregated by slice of the score range and then by group; at each
    step, a row's positives outrank the negatives of all lower-scoring rows. If the range is known, pass a
    `slice_expr` whose slice IDs increase with the score to avoid a sampling pass and a shuffle.
    """
    num_pairs = F.col("positives").cast("double") * F.col("negatives")
    if slice_expr is None:
        sliced_df = with_slices(counts_df, [*group_cols, score]).repartitionById(
            get_shuffle_partitions(counts_df.sparkSession), SLICE_COLUMN
        )
    else:
        sliced_df = counts_df.withColumn(SLICE_COLUMN, slice_expr)
    partials_df = sliced_df.withColumn("wins", num_pairs / 2)
    totals_df = _merge_partial_counts(
        _merge_partial_counts(partials_df, [*group_cols, SLICE_COLUMN], score),
        group_cols,
        SLICE_COLUMN,
    )
    return totals_df.select(
        *group_cols,
        "positives",
        "negatives",
        F.try_divide("wins", num_pairs).alias("auc")
    )


def _merge_partial_counts(
    partials_df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    preceding_negatives = zero_if_null(
        F.sum("negatives").over(
            Window.partitionBy(*group_cols)
            .orderBy(order_col)
            .rowsBetween(*PRECEDING_FRAME)
        )
    )
    wins_df = partials_df.withColumn(
        "wins", F.col("wins") + F.col("positives").cast("double") * preceding_negatives
    )
    return wins_df.groupBy(*group_cols).agg(
        *(
            zero_if_null(F.sum(name)).alias(name)
            for name in ("positives", "negatives", "wins")
        )
    )
