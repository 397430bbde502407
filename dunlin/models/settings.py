"""Tree hyperparameters and training budgets."""

import os
from dataclasses import dataclass

from dunlin.features.folds import SEED


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters of a boosted-tree model, under the names that boosting libraries commonly use.

    MLlib grows trees level by level and has no leaf limit; the default depth allows 32 leaves. It samples the
    `colsample_bytree` fraction of features per node rather than per tree. It has no L1 or L2 regularisation on
    leaves; `min_split_gain` is the closest alternative.
    """

    n_estimators: int = 1000
    learning_rate: float = 0.05
    max_depth: int = 5
    min_child_samples: int = 20
    min_split_gain: float = 0.0
    subsample: float = 0.8
    colsample_bytree: float = 0.8
    max_bins: int = 64
    seed: int = SEED

    def for_mllib(self) -> dict:
        """Return the settings as keyword arguments for `GBTClassifier` and `GBTRegressor`."""
        return {
            "maxIter": self.n_estimators,
            "stepSize": self.learning_rate,
            "maxDepth": self.max_depth,
            "minInstancesPerNode": self.min_child_samples,
            "minInfoGain": self.min_split_gain,
            "subsamplingRate": self.subsample,
            "featureSubsetStrategy": str(float(self.colsample_bytree)),
            "maxBins": self.max_bins,
            "seed": self.seed,
        }


@dataclass(frozen=True)
class TrainingBudget:
    """Limits on the size of a training run. The defaults are for a full run, which takes hours."""

    trees: int = 1000
    patience: int = 100
    candidates: int = 50
    min_search_trees: int = 100
    max_search_trees: int = 1000
    # Maximum number of concurrent cross-validation runs in a hyperparameter search or ablation.
    # Every fit caches its own binned copy of the examples, and waits until enough memory is available.
    parallelism: int = 3

    def __post_init__(self) -> None:
        if min(self.trees, self.patience, self.min_search_trees, self.parallelism) < 1:
            raise ValueError("trees, patience and parallelism must be at least 1")
        if self.candidates < 2 or self.min_search_trees > self.max_search_trees:
            raise ValueError(
                "a search needs at least 2 candidates and a range of trees that is not empty"
            )

    def tree_settings(self) -> TreeSettings:
        """Return the default settings with this budget's number of trees."""
        return TreeSettings(n_estimators=self.trees)


FULL_BUDGET = TrainingBudget()

# Runs in seconds instead of hours, for exploring new data. Lowers AUC by about four points.
QUICK_BUDGET = TrainingBudget(
    trees=20, patience=5, candidates=3, min_search_trees=10, max_search_trees=20
)

BUDGETS = {"full": FULL_BUDGET, "quick": QUICK_BUDGET}
BUDGET_ENV_VAR = "DUNLIN_BUDGET"


def get_default_budget() -> TrainingBudget:
    """Return the default budget for a job: the full budget, unless `DUNLIN_BUDGET` is set to "quick"."""
    return BUDGETS[os.environ.get(BUDGET_ENV_VAR, "full")]
