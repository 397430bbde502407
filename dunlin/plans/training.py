"""Training steps shared by several jobs, each writing its own artifacts."""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.features.space import FeatureSpace
from dunlin.functions.numbers import clip
from dunlin.models import importance, search
from dunlin.models.boosting import BoostedTrees
from dunlin.models.scorer import Scorer
from dunlin.models.settings import TrainingBudget, get_default_budget
from dunlin.models.validation import ValidationCurve, FoldModels, fit_early_stopped
from dunlin.session import map_concurrently, run_concurrently
from dunlin.sources.csv_files import write_scores
from dunlin.sources.stages import Stages
from dunlin.sources.storage import Location

log = logging.getLogger(__name__)

SCORE_FILE = "scores.csv"


def resolve_and_record_budget(
    budget: TrainingBudget | None, output: Location
) -> TrainingBudget:
    """Return the given or default training budget, and record it in `budget.json`."""
    budget = budget or get_default_budget()
    budget_file = output / "budget.json"
    if budget_file.read_json() != asdict(budget):
        budget_file.write_json(asdict(budget))
    return budget


def train_fold_models(
    train: DataFrame, budget: TrainingBudget, output: Location
) -> tuple[FoldModels, list[ValidationCurve]]:
    """Train the fold models with early stopping, and record the budget and metrics in `cross_validation.json`."""
    settings = budget.tree_settings()
    models, curves = fit_early_stopped(train, settings, budget.patience)
    fold_metrics = [
        {"best_round": curve.best_round, "auc": curve.aucs[curve.best_round - 1]}
        for curve in curves
    ]
    report = {
        "trees": budget.trees,
        "patience": budget.patience,
        "settings": asdict(settings),
        "folds": fold_metrics,
    }
    (output / "cross_validation.json").write_json(report)
    log.info(
        "cross-validation with up to %d trees and patience %d: %s",
        budget.trees,
        budget.patience,
        fold_metrics,
    )
    return models, curves


def write_cross_validation(
    train: DataFrame,
    test: DataFrame,
    feature_space: FeatureSpace,
    budget: TrainingBudget,
    output: Location,
) -> None:
    """Cross-validate and write `out_of_fold_scores`, the test examples' `fold_mean_scores`, and feature importances."""
    models, curves = train_fold_models(train, budget, output)
    best_round = F.lit([curve.best_round for curve in curves])[F.col("fold")].alias(
        "best_round"
    )
    run_concurrently(
        output.spark,
        lambda: (output / "out_of_fold_scores").write_table(
            models.out_of_fold(train).select("id", "label", "fold", best_round, "score")
        ),
        lambda: (output / "fold_mean_scores").write_table(
            models.averaged(test).select("id", "score")
        ),
        lambda: write_importances(models, feature_space, output),
    )


def write_importances(
    models: FoldModels, feature_space: FeatureSpace, output: Location
) -> DataFrame:
    """Save the models under `fold_models`, and write and return `fold_importances`."""

    def save_model_and_read_nodes(fold: int) -> DataFrame:
        folder = output / f"fold_models/{fold}"
        models.models[fold].save(folder)
        return models.models[fold].saved_nodes(folder)

    nodes = map_concurrently(
        output.spark, save_model_and_read_nodes, range(len(models.models))
    )
    return (output / "fold_importances").write_table(
        importance.fold_importances(nodes, feature_space)
    )


def write_search(
    train: DataFrame, budget: TrainingBudget, stages: Stages
) -> tuple[search.Trial, DataFrame]:
    """Run the random search and write `search.json` and `search_results`. Return the best trial and results table."""
    output = stages.folder
    trials = search.run_search(train, budget, stages)
    best_trial = search.best_trial(trials)
    log.info(
        "the best of %d candidates has mean AUC %s: %s",
        len(trials),
        best_trial.mean_auc,
        best_trial.settings,
    )
    (output / "search.json").write_json(
        {
            "budget": asdict(budget),
            "best_candidate": best_trial.candidate,
            "best_settings": asdict(best_trial.settings),
            "mean_auc": best_trial.mean_auc,
        }
    )
    return best_trial, (output / "search_results").write_table(
        search.trials_table(output.spark, trials)
    )


def write_tuned_scores(
    train: DataFrame,
    test: DataFrame,
    feature_space: FeatureSpace,
    budget: TrainingBudget,
    stages: Stages,
) -> search.Trial:
    """Tune hyperparameters, refit on all training rows, save `model` and export test scores. Return the best trial."""
    output = stages.folder
    best_trial, _ = write_search(train, budget, stages)
    model = BoostedTrees.fit(train, best_trial.settings)
    scored = model.score(test).withColumn("score", clip(F.col("score")))
    run_concurrently(
        output.spark,
        lambda: write_scores(scored, "score", (output / SCORE_FILE).path),
        lambda: Scorer(feature_space, model).save(output / "model"),
    )
    return best_trial
