"""Cross-validation: one model for each fold, trained on the other folds."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.features.folds import NUM_FOLDS
from dunlin.functions.numbers import clip, row_total
from dunlin.models.boosting import BoostedTrees
from dunlin.models.memory import cached_bytes, room_for
from dunlin.models.settings import TreeSettings
from dunlin.operators.auc import auc_from_counts, count_labels_by_score, roc_auc
from dunlin.operators.frames import union_all
from dunlin.session import map_concurrently, get_shuffle_partitions

# Maximum number of trees evaluated per job, as an exact AUC sorts the held-out rows once for every tree.
STRETCH = 50


class Model(Protocol):
    def score(self, rows: DataFrame, output_col: str = "score") -> DataFrame: ...


@dataclass(frozen=True)
class FoldModels:
    """Cross-validation models, where `models[k]` is trained without the rows whose `column` is k."""

    models: Sequence[Model]
    column: str = "fold"

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        fit_model: Callable[[DataFrame], Model],
        fold_col: str = "fold",
        folds: int = NUM_FOLDS,
    ) -> Self:
        return cls(_train_folds(rows, fit_model, fold_col, range(folds)), fold_col)

    def out_of_fold(self, rows: DataFrame, output_col: str = "score") -> DataFrame:
        """Score every training row with the model that held it out, in one scan.

        Spark inlines each model into the branch that uses its score, so each row is evaluated by only one model.
        """
        row_fold = F.col(self.column)
        scored_df = rows.filter(row_fold.between(0, len(self.models) - 1))
        branches = []
        for fold, model in enumerate(self.models):
            scored_df = model.score(scored_df, f"_score_{fold}")
            branches.append(F.when(row_fold == fold, F.col(f"_score_{fold}")))
        return scored_df.select(*rows.columns, F.coalesce(*branches).alias(output_col))

    def averaged(self, rows: DataFrame, output_col: str = "score") -> DataFrame:
        """Score new rows with every model, as `score_<fold>`, and add the mean clipped to [0, 1]. Does not shuffle."""
        score_cols = [f"score_{fold}" for fold in range(len(self.models))]
        for model, score_col in zip(self.models, score_cols):
            rows = model.score(rows, score_col)
        return rows.withColumn(
            output_col, clip(row_total(score_cols) / len(score_cols))
        )

    def held_out_aucs(self, rows: DataFrame) -> list[float | None]:
        """Return each fold's exact AUC, or None for a fold that does not contain both classes."""
        auc_by_fold = dict(
            roc_auc(self.out_of_fold(rows), [self.column])
            .select(self.column, "auc")
            .collect()
        )
        return [auc_by_fold.get(fold) for fold in range(len(self.models))]


@dataclass(frozen=True)
class ValidationCurve:
    """A fold's validation AUC after each boosting round, up to the stopping point."""

    aucs: tuple[float | None, ...]
    best_round: int
    lost_patience: bool

    @classmethod
    def follow(cls, aucs: Sequence[float | None], patience: int) -> Self:
        """Build a curve from `aucs`, stopping early after `patience` consecutive rounds without a new best AUC."""
        best_index = 0
        for index, auc in enumerate(aucs):
            if auc is not None and auc > aucs[best_index]:
                best_index = index
            if index - best_index >= patience:
                return cls(tuple(aucs[: index + 1]), best_index + 1, True)
        return cls(tuple(aucs), best_index + 1, False)


def mean_auc(aucs: Sequence[float | None]) -> float | None:
    """Return the mean AUC, ignoring folds without one."""
    valid_aucs = [auc for auc in aucs if auc is not None]
    return sum(valid_aucs) / len(valid_aucs) if valid_aucs else None


def fit_early_stopped(
    rows: DataFrame, settings: TreeSettings, patience: int
) -> tuple[FoldModels, list[ValidationCurve]]:
    """Train a model for each `fold` and truncate it to the round with the best held-out AUC.

    MLlib can neither monitor AUC nor resume training, so each fold trains the full number of trees once. The
    validation curve is then computed from those trees, only until early stopping triggers.
    """

    def fit_trees(train_df: DataFrame) -> BoostedTrees:
        trees = BoostedTrees.fit(train_df, settings)
        # Load the leaf outputs eagerly so that all folds fetch them concurrently.
        trees.leaf_outputs()
        return trees

    models = _train_folds(rows, fit_trees, "fold", range(NUM_FOLDS))
    curves = _compute_validation_curves(models, rows, patience)
    return (
        FoldModels(
            [model.cut(curve.best_round) for model, curve in zip(models, curves)]
        ),
        curves,
    )


def compute_staged_aucs(margins: DataFrame, copies: str | None = None) -> DataFrame:
    """Compute the exact AUC per fold and round. Margins span a few units, so fixed-width slices distribute them."""
    group_cols = ["fold", "round_no"]
    slices_per_unit = get_shuffle_partitions(margins.sparkSession) / STRETCH
    counts_df = count_labels_by_score(margins, group_cols, "margin", copies=copies)
    return auc_from_counts(
        counts_df, group_cols, "margin", F.floor(F.col("margin") * slices_per_unit)
    )


def _train_folds(
    rows: DataFrame,
    fit_model: Callable[[DataFrame], Model],
    fold_col: str,
    folds: Sequence[int],
) -> list:
    """Train folds concurrently as memory allows, so one fold's tasks use the idle time between another's stages."""
    spark = rows.sparkSession
    train_bytes = cached_bytes(rows) * (len(folds) - 1) / len(folds)

    def fit_fold(fold: int) -> Model:
        with room_for(spark, train_bytes):
            return fit_model(rows.filter(F.col(fold_col) != fold))

    return map_concurrently(spark, fit_fold, folds)


def _compute_validation_curves(
    models: Sequence[BoostedTrees], rows: DataFrame, patience: int
) -> list[ValidationCurve]:
    """Compute each fold's validation curve in batches of `STRETCH` trees, until early stopping or the last tree."""
    curves = [ValidationCurve.follow([], patience)] * len(models)
    while active_models := {
        fold: model.cut(min(len(curves[fold].aucs) + STRETCH, model.rounds))
        for fold, model in enumerate(models)
        if not curves[fold].lost_patience and len(curves[fold].aucs) < model.rounds
    }:
        margins_df = union_all(
            model.staged_margins(
                rows.filter(F.col("fold") == fold), after=len(curves[fold].aucs)
            )
            for fold, model in active_models.items()
        )
        auc_by_fold_round = {
            (row.fold, row.round_no): row.auc
            for row in compute_staged_aucs(margins_df, "copies").collect()
        }
        for fold, model in active_models.items():
            previous_aucs = curves[fold].aucs
            new_aucs = (
                auc_by_fold_round.get((fold, tree + 1))
                for tree in range(len(previous_aucs), model.rounds)
            )
            curves[fold] = ValidationCurve.follow([*previous_aucs, *new_aucs], patience)
    return curves
