"""Uplift in payment probability from each treatment action, relative to a baseline message.

More expensive actions go to accounts that are further overdue, so a naive difference in means is confounded.
The doubly robust estimator corrects for this with an outcome model for each action and a propensity model for
action assignment. It is consistent if either model is correct, provided that the features capture every
confounder of the action and the outcome.

This yields a noisy but unbiased effect estimate for each example and action. The mean of these estimates is the
average uplift, and a random forest that regresses them on the features gives the per-lead uplift (the DR-learner
of Kennedy, 2023).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist
from typing import Self

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.decisions.returns import ACTION_COLUMN, CONFIDENCE_LEVEL
from dunlin.errors import InputError
from dunlin.features.folds import SEED, with_lead_folds
from dunlin.features.space import FEATURES_COLUMN, FeatureSpace
from dunlin.functions.numbers import clip, is_probability, zero_if_null
from dunlin.models.boosting import checkpoint_for_training
from dunlin.models.regression import TargetRegressor
from dunlin.models.settings import TreeSettings
from dunlin.models.validation import FoldModels
from dunlin.operators.frames import union_all
from dunlin.session import map_concurrently, run_concurrently
from dunlin.sources.schemas import LEAD
from dunlin.sources.storage import pin

BASELINE_ACTION = "message"
TREATMENT_ACTIONS = ("bot", "call", "visit")
CROSS_FIT_FOLDS = 2

# Clip propensities to cap each example's inverse propensity weight at 1 / MIN_PROPENSITY.
MIN_PROPENSITY = 0.02

# Use large leaves because both forests estimate means of noisy values.
RANDOM_FOREST_PARAMS = {
    "numTrees": 30,
    "maxDepth": 6,
    "minInstancesPerNode": 50,
    "featureSubsetStrategy": "0.5",
    "seed": SEED,
}


@dataclass(frozen=True)
class _ActionModels:
    """Nuisance models that predict a lead's expected outcome and propensity for each arm."""

    outcomes: Sequence[TargetRegressor]
    assignment: RandomForestClassificationModel

    @classmethod
    def fit(cls, df: DataFrame, arms: int, settings: TreeSettings) -> Self:
        propensity_estimator = RandomForestClassifier(
            labelCol="arm", **RANDOM_FOREST_PARAMS
        )
        outcome_tasks = (
            partial(TargetRegressor.fit, df.filter(F.col("arm") == arm), settings)
            for arm in range(arms)
        )
        propensity_model, *outcome_models = run_concurrently(
            df.sparkSession, partial(propensity_estimator.fit, df), *outcome_tasks
        )
        return cls(outcome_models, propensity_model)

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a struct column with `outcome` and `propensity` arrays, each indexed by arm."""
        outcome_cols = [f"_outcome_{arm}" for arm in range(len(self.outcomes))]
        scored = self.assignment.transform(df)
        for model, name in zip(self.outcomes, outcome_cols):
            scored = model.score(scored, name)
        predictions = F.struct(
            F.array(*outcome_cols).alias("outcome"),
            vector_to_array("probability").alias("propensity"),
        )
        return scored.select(*df.columns, predictions.alias(output_col))


@dataclass(frozen=True)
class UpliftStudy:
    """Examples with cross-fitted `effects`, each estimated by models trained on the other fold of leads.

    The first entry of `actions` is the baseline. A treatment is included only if it has examples in both folds.
    """

    actions: Sequence[str]
    space: FeatureSpace
    examples: DataFrame
    models: FoldModels

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        settings: TreeSettings,
        baseline: str = BASELINE_ACTION,
        treatments: Sequence[str] = TREATMENT_ACTIONS,
    ) -> Self:
        """Fit on the enriched examples that have a valid target and a baseline or treatment action."""
        is_eligible = is_probability(F.col("target")) & F.col(ACTION_COLUMN).isin(
            baseline, *treatments
        )
        eligible = with_lead_folds(train.filter(is_eligible), folds=CROSS_FIT_FOLDS)
        fold_coverage = eligible.groupBy(ACTION_COLUMN).agg(
            F.count("*").alias("examples"), F.count_distinct("fold").alias("halves")
        )
        action_counts = {
            row[ACTION_COLUMN]: row.examples
            for row in fold_coverage.collect()
            if row.halves == CROSS_FIT_FOLDS
        }
        if baseline not in action_counts or len(action_counts) < 2:
            raise InputError(
                f"too few examples to compare {baseline} with any of {', '.join(treatments)}"
            )
        actions = [
            action for action in (baseline, *treatments) if action in action_counts
        ]

        feature_space = FeatureSpace.fit(train, categories=("dpd_bucket", "state"))
        arm = (F.array_position(F.lit(actions), F.col(ACTION_COLUMN)) - 1).cast("int")
        vectors = feature_space.with_vector(eligible).select(
            "id", LEAD, "fold", arm.alias("arm"), "target", FEATURES_COLUMN
        )
        examples = checkpoint_for_training(
            vectors.filter(F.col("arm") >= 0), sum(action_counts.values())
        )
        fit_models = partial(_ActionModels.fit, arms=len(actions), settings=settings)
        models = FoldModels.fit(examples, fit_models, folds=CROSS_FIT_FOLDS)
        effects = F.array(
            *(
                _doubly_robust_outcome(arm_index) - _doubly_robust_outcome(0)
                for arm_index in range(len(actions))
            )
        )
        # Random forest sampling depends on row order, so materialize the rows in fold order.
        scored_folds = (
            models.out_of_fold(examples.filter(F.col("fold") == fold), "expected")
            for fold in range(CROSS_FIT_FOLDS)
        )
        return cls(
            actions,
            feature_space,
            pin(union_all(scored_folds).withColumn("effects", effects)),
            models,
        )

    def average(self) -> DataFrame:
        """Compute the unadjusted `observed_difference` and doubly robust `average_uplift` for each treatment.

        Standard errors are clustered by lead because examples from the same lead are not independent.
        """
        arm, target = F.col("arm"), F.col("target")
        scored = self._per_dearer_action(self.examples)
        is_treated = arm == F.col("dearer_arm")
        is_control = arm == 0
        per_lead = scored.groupBy(
            ACTION_COLUMN, LEAD, F.when(F.col(LEAD).isNull(), F.col("id"))
        ).agg(
            F.count("*").cast("double").alias("size"),
            F.sum(F.get("effects", "dearer_arm")).alias("effect"),
            F.count_if(is_treated).alias("treated"),
            F.sum(F.when(is_treated, target)).alias("treated_sum"),
            F.count_if(is_control).alias("untreated"),
            F.sum(F.when(is_control, target)).alias("untreated_sum"),
        )
        size, effect = F.col("size"), F.col("effect")
        mean = F.sum(effect) / F.sum(size)
        sum_squared_residuals = (
            F.sum(effect * effect)
            - 2 * mean * F.sum(effect * size)
            + mean * mean * F.sum(size * size)
        )
        std_error = F.sqrt(F.greatest(sum_squared_residuals, F.lit(0.0))) / F.sum(size)
        margin = NormalDist().inv_cdf((1 + CONFIDENCE_LEVEL) / 2) * std_error
        observed_difference = F.sum("treated_sum") / F.sum("treated") - F.sum(
            "untreated_sum"
        ) / F.sum("untreated")
        return per_lead.groupBy(ACTION_COLUMN).agg(
            F.sum("treated").alias("examples"),
            observed_difference.alias("observed_difference"),
            mean.alias("average_uplift"),
            std_error.alias("std_error"),
            (mean - margin).alias("uplift_low"),
            (mean + margin).alias("uplift_high"),
        )

    def per_lead(self, leads: DataFrame) -> DataFrame:
        """Predict `uplift` and the baseline and treated payment probabilities for each enriched lead and treatment."""
        estimators = [
            RandomForestRegressor(
                labelCol="effect",
                predictionCol=f"_uplift_{arm}",
                **RANDOM_FOREST_PARAMS,
            )
            for arm in range(1, len(self.actions))
        ]
        forests = map_concurrently(
            leads.sparkSession,
            lambda index: estimators[index].fit(
                self.examples.withColumn("effect", F.col("effects")[index + 1])
            ),
            range(len(estimators)),
        )
        leads_with_folds = with_lead_folds(
            leads.withColumn("id", F.lit(None).cast("bigint")), folds=CROSS_FIT_FOLDS
        )
        scored = self.models.out_of_fold(
            self.space.with_vector(leads_with_folds), "expected"
        )
        for forest in forests:
            scored = forest.transform(scored)

        baseline = F.col("expected.outcome")[0]
        uplift = F.element_at(
            F.array(*(forest.getPredictionCol() for forest in forests)),
            F.col("dearer_arm"),
        )
        return self._per_dearer_action(scored).select(
            LEAD,
            ACTION_COLUMN,
            baseline.alias("baseline_chance"),
            clip(baseline + uplift).alias("action_chance"),
            uplift.alias("uplift"),
        )

    def _per_dearer_action(self, df: DataFrame) -> DataFrame:
        exploded = df.select(
            "*",
            F.posexplode(F.lit(list(self.actions))).alias("dearer_arm", ACTION_COLUMN),
        )
        return exploded.filter(F.col("dearer_arm") > 0)


def _doubly_robust_outcome(arm: int) -> Column:
    """Return the predicted outcome under `arm`, plus the inverse-propensity-weighted residual for examples in it."""
    expected = F.col("expected.outcome")[arm]
    propensity = F.greatest(F.col("expected.propensity")[arm], F.lit(MIN_PROPENSITY))
    return expected + zero_if_null(
        F.when(F.col("arm") == arm, (F.col("target") - expected) / propensity)
    )
