"""Expected recovery and ROI per action. An example's `target` is treated as its success probability."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.features.examples import CATEGORICAL_COLUMNS
from dunlin.features.folds import SEED
from dunlin.functions.numbers import (
    finite_or_null,
    flag,
    is_probability,
    row_total,
    safe_rate,
    seeded_hash,
    seeded_uniform,
    threshold_label,
)
from dunlin.functions.text import label_rollup_total, label_null
from dunlin.operators.skew import join_dimensions, join_category_dimension
from dunlin.sources.schemas import LEAD

ACTION_COLUMN = "suggested_action"

BOOTSTRAP_RESAMPLES = 1000
BOOTSTRAP_BUCKETS = 1024
CONFIDENCE_LEVEL = 0.95

# CDF of the Poisson(1) distribution, evaluated at 0 through 11.
POISSON_CDF = tuple(
    accumulate(math.exp(-1) / math.factorial(count) for count in range(12))
)


def recoverable_amount(total_due: Column) -> Column:
    """Return the amount a successful action recovers: the amount due, or 0 for a credit or unknown balance."""
    return F.greatest(finite_or_null(total_due), F.lit(0.0))


def return_on_cost(recovery: Column, cost: Column) -> Column:
    """Compute ROI as net recovery per unit of cost, or 0 when the cost is zero."""
    return safe_rate(recovery - cost, cost)


def priced_examples(
    examples: DataFrame, leads: DataFrame, costs: DataFrame
) -> DataFrame:
    """Add `cost` and expected `recovery`, keeping only examples with a valid probability and a priced action."""
    with_total_due = join_dimensions(
        examples.filter(is_probability(F.col("target"))),
        LEAD,
        leads.select(LEAD, "total_due"),
    )
    priced = join_category_dimension(with_total_due, ACTION_COLUMN, costs, "inner")
    return priced.withColumn(
        "recovery", F.col("target") * recoverable_amount(F.col("total_due"))
    )


def roi_report(examples: DataFrame, leads: DataFrame, costs: DataFrame) -> DataFrame:
    """Report expected recovery, total cost, ROI and the number of loss-making examples for each priced action."""
    totals = (
        priced_examples(examples, leads, costs)
        .groupBy(ACTION_COLUMN)
        .agg(
            F.count("*").alias("examples"),
            F.sum("recovery").alias("expected_recovery"),
            F.count_if(F.col("recovery") < F.col("cost")).alias("loss_making"),
        )
    )
    report = (
        costs.join(totals, ACTION_COLUMN, "left")
        .fillna(0)
        .withColumn("total_cost", F.col("examples") * F.col("cost"))
    )
    roi = return_on_cost(F.col("expected_recovery"), F.col("total_cost"))
    return report.select(
        ACTION_COLUMN,
        "examples",
        "expected_recovery",
        "total_cost",
        roi.alias("roi"),
        "loss_making",
    )


def roi_intervals(
    examples: DataFrame,
    leads: DataFrame,
    costs: DataFrame,
    num_resamples: int = BOOTSTRAP_RESAMPLES,
    seed: int = SEED,
    num_buckets: int = BOOTSTRAP_BUCKETS,
) -> DataFrame:
    """Compute each action's ROI with a Poisson bootstrap confidence interval at `CONFIDENCE_LEVEL`.

    Examples are pre-aggregated into `num_buckets` hash buckets, and each resample gives every bucket a Poisson
    weight. Random bucketing preserves the sampling variance, so the interval width matches a row-level bootstrap to
    within about 1 / sqrt(2 * num_buckets), and the work after the initial scan does not grow with the row count.
    """
    bucket = F.pmod(seeded_hash(seed, "id"), F.lit(num_buckets)).alias("bundle")
    bucket_totals = (
        priced_examples(examples, leads, costs)
        .groupBy(ACTION_COLUMN, bucket)
        .agg(
            F.count("*").alias("examples"),
            F.sum("recovery").alias("recovery"),
            F.sum("cost").alias("cost"),
        )
    )

    # Resample 0 gives every bucket a weight of 1, which yields the exact point estimate.
    is_point_estimate = F.col("redraw") == 0
    weight = F.when(is_point_estimate, 1).otherwise(
        row_total([flag(F.col("chance") >= threshold) for threshold in POISSON_CDF])
    )
    resamples = (
        bucket_totals.withColumn(
            "redraw", F.explode(F.sequence(F.lit(0), F.lit(num_resamples)))
        )
        .withColumn("chance", seeded_uniform(seed, "bundle", "redraw"))
        .withColumn("times", weight)
        .groupBy(ACTION_COLUMN, "redraw")
        .agg(
            *(
                F.sum(F.col("times") * F.col(name)).alias(name)
                for name in ("examples", "recovery", "cost")
            )
        )
    )

    roi = return_on_cost(F.col("recovery"), F.col("cost"))
    resampled_roi = F.when(~is_point_estimate & (F.col("examples") > 0), roi)
    return resamples.groupBy(ACTION_COLUMN).agg(
        F.max(F.when(is_point_estimate, F.col("examples"))).alias("examples"),
        F.max(F.when(is_point_estimate, roi)).alias("roi"),
        F.percentile(resampled_roi, (1 - CONFIDENCE_LEVEL) / 2).alias("roi_low"),
        F.percentile(resampled_roi, (1 + CONFIDENCE_LEVEL) / 2).alias("roi_high"),
    )


def action_success_cube(examples: DataFrame, leads: DataFrame) -> DataFrame:
    """Build a cube of example, lead and success counts and mean target by action, days-past-due bucket and state.

    Examples are pre-aggregated by lead and action so that high-volume leads do not skew the join or the cube.
    """
    target = finite_or_null(F.col("target"))
    per_lead = examples.groupBy(LEAD, ACTION_COLUMN).agg(
        F.count("*").alias("examples"),
        F.sum(threshold_label(F.col("target"))).alias("positives"),
        F.count(target).alias("targets"),
        F.sum(target).alias("target_sum"),
    )
    with_dimensions = per_lead.join(leads, LEAD, "left").withColumns(
        {name: label_null(name) for name in CATEGORICAL_COLUMNS}
    )
    cube = with_dimensions.cube(*CATEGORICAL_COLUMNS).agg(
        F.sum("examples").alias("examples"),
        F.count_distinct(LEAD).alias("leads"),
        F.sum("positives").alias("positives"),
        F.try_divide(F.sum("target_sum"), F.sum("targets")).alias("mean_target"),
    )
    return cube.withColumns(
        {name: label_rollup_total(name) for name in CATEGORICAL_COLUMNS}
    )
