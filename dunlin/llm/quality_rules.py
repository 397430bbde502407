"""Quality rules with cutoffs calibrated to guarantee a bound on the false rejection rate.

Each rule sets an upper limit on one text metric. Within a stratum, such as a language, all cutoffs share a level on a
threshold grid: at each level they lie the same number of interquartile ranges (IQRs) above the stratum's medians. The
candidate cutoffs are computed from the whole corpus without labels. The labelled documents then serve as a holdout set
on which an exact binomial test certifies levels.

Testing many levels and strata requires two multiple-testing corrections. Levels are nested, so they use fixed-sequence
testing from the most lenient, which needs no adjustment to the significance level. The significance level is split
equally across strata (Bonferroni).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.llm.binomial import lower_tail_cutoff, upper_bound
from dunlin.llm.tables import ScratchDirectory, null_safe_key, store
from dunlin.llm.text_statistics import STATISTICS, share, compute_text_statistics
from dunlin.operators.skew import join_dimensions

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# IQR multiplier for each threshold level, from 1 to 64: how far above the median its cutoffs lie.
THRESHOLD_GRID = tuple(2 ** (level / 8) for level in range(49))

# Metrics are rounded and capped before computing medians, which bounds their cardinality per stratum.
MEASURE_DIGITS = 3
MEASURE_LIMIT = 100.0

POOLED_STRATUM = "pooled"


@dataclass(frozen=True)
class QualityRule:
    """Rejects a text whose `sign * part / whole` is too high. `least_spread` floors the IQR of near-constant metrics."""

    name: str
    part: str
    whole: str
    least_spread: float
    sign: int = 1

    def measure(self) -> Column:
        return self.sign * F.least(share(self.part, self.whole), F.lit(MEASURE_LIMIT))


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", 0.01),
    QualityRule("capitals", "n_capitals", "word_chars", 0.02),
    QualityRule("digits", "n_digits", "word_chars", 0.04),
    QualityRule("exclamations", "n_exclamations", "n_words", 0.02),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", 0.1),
    QualityRule("repeated_words", "n_repeat_words", "n_words", 0.05),
    QualityRule("long_words", "word_chars", "n_words", 0.4),
    QualityRule("short_words", "word_chars", "n_words", 0.4, sign=-1),
)


@dataclass(frozen=True)
class QualityResult:
    """`verdicts` has one row per input row, and `cutoffs` one per stratum."""

    verdicts: DataFrame
    cutoffs: DataFrame


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    alpha: float = 0.05,
    rules: Sequence[QualityRule] = RULES,
) -> QualityResult:
    """Evaluate `docs` (doc_id, text and the `stratum` column) against cutoffs certified on `labels` (doc_id, quality).

    A text fails the base rules if it has fewer than 50 words or more than half of them are in repeated text. Among the
    good documents that pass the base rules, the false rejection rate is at most `max_false_rejection` in all strata
    simultaneously with probability 1 - `alpha` (the allowed error), provided the labelled documents are a random
    sample. The certified level with the fewest misclassifications on the labels is used, so the actual rate is usually
    far lower. Strata with too few labels to certify any level are pooled, and the guarantee then applies to the pool.
    If that also fails, or a stratum has no good labels, only the base rules apply.

    `verdicts` contains doc_id, the text statistics, `base_failed`, `broken_rules` and `kept`. `cutoffs` contains
    `stratum`, `pooled`, `cutoffs` by rule, and the holdout's `good_labels`, `false_rejections` and exact `risk_bound`.

    Every row is evaluated, including duplicate rows and null ids. Null and empty texts fail the base rules, null is a
    separate stratum, and a metric equal to its cutoff passes. Null or conflicting labels are ignored, as are other
    columns. Empty inputs return empty results.
    """
    if not (0 < max_false_rejection < 1 and 0 < alpha < 0.5):
        raise ValueError(
            "max_false_rejection must lie between 0 and 1, and error between 0 and 0.5"
        )
    word_count = F.col("n_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * word_count
    )
    statistics = store(
        compute_text_statistics(docs, F.col(stratum).cast("string").alias("stratum"))
    )
    flagged = statistics.withColumns(
        {"key": null_safe_key("stratum"), "base_failed": base_failed}
    )
    passing = flagged.where(~F.col("base_failed"))
    scratch = ScratchDirectory(docs.sparkSession).sized_for(statistics.count())
    quartiles = scratch.store(_compute_quartiles(passing, rules))
    holdout = join_dimensions(
        passing.join(get_consistent_labels(labels), "doc_id"),
        "key",
        quartiles.drop("stratum"),
    )
    certified_levels = _certify_threshold_levels(
        holdout, rules, max_false_rejection, alpha, scratch
    )

    iqr_multiplier = F.get(F.lit(list(THRESHOLD_GRID)), "rung")
    cutoffs_by_rule = F.map_from_arrays(
        F.lit([rule.name for rule in rules]),
        F.array(*(_cutoff(rule, iqr_multiplier) for rule in rules)),
    )
    holdout_cols = ["pooled", "good_labels", "false_rejections", "risk_bound"]
    selected_cutoffs = F.when(F.col("rung").isNotNull(), cutoffs_by_rule).alias(
        "cutoffs"
    )
    cutoffs = scratch.store(
        quartiles.join(certified_levels, "key", "left").select(
            "key", "stratum", selected_cutoffs, *holdout_cols
        )
    )

    violations = [
        F.when(rule.measure() > F.col("cutoffs")[rule.name], rule.name)
        for rule in rules
    ]
    verdicts = join_dimensions(flagged, "key", cutoffs.select("key", "cutoffs")).select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        F.array_compact(F.array(*violations)).alias("broken_rules")
    )
    passes_all_rules = ~F.col("base_failed") & (F.size("broken_rules") == 0)
    return QualityResult(
        verdicts.withColumn("kept", passes_all_rules), cutoffs.drop("key")
    )


def get_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return one row (doc_id, good) for each document whose labels are all 1 or all 0."""
    valid_labels = labels.where(F.col("quality").isin(0, 1)).select(
        "doc_id", (F.col("quality") == 1).alias("good")
    )
    labels_by_doc = valid_labels.groupBy("doc_id").agg(
        F.min("good").alias("good"), (F.min("good") == F.max("good")).alias("agreed")
    )
    return labels_by_doc.where("agreed").drop("agreed")


def select_threshold_level(
    good_counts: np.ndarray, bad_counts: np.ndarray, max_risk: float, alpha: float
) -> tuple[int, int] | None:
    """Return the best certified threshold level and its false rejection count, or None if no level is certified.

    `good_counts[i]` and `bad_counts[i]` count the holdout documents rejected by exactly the `i` strictest levels.
    """
    false_rejections = good_counts.sum() - np.cumsum(good_counts)[:-1]
    certified_levels = np.flatnonzero(
        false_rejections <= lower_tail_cutoff(int(good_counts.sum()), max_risk, alpha)
    )
    if not len(certified_levels):
        return None
    misclassifications = (false_rejections + np.cumsum(bad_counts)[:-1])[
        certified_levels
    ]
    best_levels = certified_levels[misclassifications == misclassifications.min()]
    level = int(best_levels[len(best_levels) // 2])
    return level, int(false_rejections[level])


def _compute_quartiles(
    statistics: DataFrame, rules: Sequence[QualityRule]
) -> DataFrame:
    """Compute the quartiles of each rule's metric per stratum."""
    quartiles = (
        F.percentile(F.round(rule.measure(), MEASURE_DIGITS), [0.25, 0.5, 0.75]).alias(
            rule.name
        )
        for rule in rules
    )
    return statistics.groupBy("key", "stratum").agg(
        F.struct(*quartiles).alias("quartiles")
    )


def _cutoff(rule: QualityRule, iqr_multiplier: Column) -> Column:
    q1, median, q3 = (F.col("quartiles")[rule.name][i] for i in range(3))
    return median + iqr_multiplier * F.greatest(q3 - q1, F.lit(rule.least_spread))


def _certify_threshold_levels(
    holdout: DataFrame,
    rules: Sequence[QualityRule],
    max_risk: float,
    alpha: float,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return the selected threshold level and its holdout statistics for each stratum that has a certified level."""

    def violates_any_rule(iqr_multiplier: Column) -> Column:
        return F.array_max(
            F.array(*(rule.measure() > _cutoff(rule, iqr_multiplier) for rule in rules))
        )

    num_rejecting_levels = F.size(
        F.filter(F.lit(list(THRESHOLD_GRID)), violates_any_rule)
    )
    # Deduplicate by document, since duplicate rows are not independent samples.
    unique_docs = holdout.groupBy("key", "doc_id", "good").agg(
        F.max(num_rejecting_levels).alias("rejecting")
    )
    label_counts = [
        F.count_if("good").alias("good"),
        F.count_if(~F.col("good")).alias("bad"),
    ]
    histograms = scratch.store(
        unique_docs.groupBy("key", "rejecting").agg(*label_counts)
    )
    strata = (
        histograms.groupBy("key").agg(F.sum("good").alias("labels")).where("labels > 0")
    )
    adjusted_alpha = alpha / max(strata.count(), 1)
    is_pooled = F.col("labels") < math.log(adjusted_alpha) / math.log1p(-max_risk)
    test_groups = strata.select(
        "key",
        is_pooled.alias("pooled"),
        F.when(is_pooled, POOLED_STRATUM).otherwise(F.col("key")).alias("test"),
    )

    def certify_group(key: tuple, counts: pd.DataFrame) -> pd.DataFrame:
        good_counts, bad_counts = (
            np.bincount(counts["rejecting"], counts[name], len(THRESHOLD_GRID) + 1)
            for name in ("good", "bad")
        )
        selection = select_threshold_level(
            good_counts, bad_counts, max_risk, adjusted_alpha
        )
        trials = int(good_counts.sum())
        return pd.DataFrame(
            [
                (
                    *key,
                    *selection,
                    trials,
                    upper_bound(selection[1], trials, adjusted_alpha),
                )
            ]
            if selection
            else []
        )

    sums = [F.sum(name).alias(name) for name in ("good", "bad")]
    histograms_by_test = (
        histograms.join(test_groups, "key")
        .groupBy("test", "rejecting")
        .agg(*sums)
        .groupBy("test")
    )
    schema = "test string, rung int, false_rejections long, good_labels long, risk_bound double"
    return test_groups.join(
        histograms_by_test.applyInPandas(certify_group, schema), "test"
    )
