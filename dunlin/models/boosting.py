"""Gradient-boosted tree models that can be truncated to their first N trees after training."""

import json
import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.errors import InputError
from dunlin.models.settings import TreeSettings
from dunlin.session import memoize
from dunlin.sources.storage import Location, resolve_output_folder, pin

# Every tree level is a Spark job, so scheduling overhead dominates tasks much smaller than this.
MIN_TASK_ROWS = 30_000
MAX_TASK_ROWS = 500_000

# Tasks stay at the minimum size until there are this many, and only then grow.
EARLY_TASKS = 8


def checkpoint_for_training(rows: DataFrame, count: int, key: str = "id") -> DataFrame:
    """Checkpoint `count` rows in partitions sized for training, partitioned and sorted by a unique key.

    MLlib samples rows by position. This deterministic layout makes the same rows produce the same model,
    regardless of cluster size, input order or input partitioning.
    """
    return pin(repartition_for_training(rows, count, key).sortWithinPartitions(key))


def repartition_for_training(rows: DataFrame, count: int, key: str = "id") -> DataFrame:
    """Repartition by `key` for training. `checkpoint_for_training` does not reshuffle rows partitioned this way."""
    if count < 2:
        raise InputError(f"training needs at least 2 examples, but there are {count}")
    num_partitions = max(
        min(EARLY_TASKS, math.ceil(count / MIN_TASK_ROWS)),
        math.ceil(count / MAX_TASK_ROWS),
    )
    return rows.repartition(num_partitions, key)


@dataclass(frozen=True)
class BoostedTrees:
    """A classifier that predicts `label` from `features` using its first `rounds` trees.

    `partitions` is the partition count of the training data. `leaf_outputs` returns each leaf's contribution to
    the margin, per tree; it is only needed when the model is truncated.
    """

    model: GBTClassificationModel
    rounds: int
    partitions: int
    leaf_outputs: Callable[[], list[list[float]]]

    @classmethod
    def fit(cls, rows: DataFrame, settings: TreeSettings) -> Self:
        model = GBTClassifier(**settings.for_mllib(), leafCol="_leaves").fit(rows)
        model.setProbabilityCol("_probability").setPredictionCol(
            ""
        ).setRawPredictionCol("")

        def extract_leaf_outputs() -> list[list[float]]:
            folder = resolve_output_folder(rows.sparkSession, None)
            model.save((folder / "trees").path)
            return _read_leaf_outputs(model, folder)

        return cls(
            model,
            model.getNumTrees,
            rows.rdd.getNumPartitions(),
            memoize(extract_leaf_outputs),
        )

    @classmethod
    def load(cls, folder: Location) -> Self:
        model = GBTClassificationModel.load((folder / "trees").path)
        metadata = (folder / "rounds.json").read_json()
        return cls(
            model,
            metadata["rounds"],
            metadata["partitions"],
            memoize(lambda: _read_leaf_outputs(model, folder)),
        )

    def save(self, folder: Location) -> None:
        self.model.write().overwrite().save((folder / "trees").path)
        (folder / "rounds.json").write_json(
            {"rounds": self.rounds, "partitions": self.partitions}
        )

    def saved_nodes(self, folder: Location) -> DataFrame:
        """Read the nodes of the first `rounds` trees from the saved model. Leaf nodes have a negative `left`."""
        return _read_nodes(folder).filter(F.col("tree") < self.rounds)

    def cut(self, rounds: int) -> Self:
        return replace(self, rounds=rounds)

    def score(self, rows: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the predicted probability of label 1 as `output_col`."""
        if self.rounds == self.model.getNumTrees:
            probability = vector_to_array("_probability")[1]
        else:
            probability = 1 / (
                1
                + F.exp(-2 * _sum_outputs(self._tree_outputs(_leaves(0, self.rounds))))
            )
        return self.model.transform(rows).select(
            *rows.columns, probability.alias(output_col)
        )

    def staged_margins(self, rows: DataFrame, after: int = 0) -> DataFrame:
        """Return the examples' `fold`, `label` and cumulative `margin` for each `round_no` greater than `after`.

        Margins rank examples in the same order as probabilities. Examples that reach the same leaves are grouped
        and evaluated once, with their count in `copies`.
        """
        initial_margin = (
            _sum_outputs(self._tree_outputs(_leaves(0, after))) if after else F.lit(0.0)
        )
        grouped = self.model.transform(rows).groupBy(
            "fold",
            "label",
            initial_margin.alias("start"),
            _leaves(after, self.rounds).alias("leaves"),
        )
        margins = F.aggregate(
            self._tree_outputs(F.col("leaves"), after),
            F.array("start"),
            lambda acc, output: F.array_append(acc, F.element_at(acc, -1) + output),
        )
        staged_df = grouped.agg(F.count("*").alias("copies")).select(
            "*", F.posexplode(margins).alias("added", "margin")
        )
        round_no = (F.col("added") + after).alias("round_no")
        return staged_df.filter(F.col("added") > 0).select(
            "fold", "label", round_no, "margin", "copies"
        )

    def _tree_outputs(self, leaf_indices: Column, after: int = 0) -> Column:
        """Look up each tree's margin contribution by MLlib's predicted leaf index, skipping the first `after` trees."""
        lookup_table = F.from_json(
            F.lit(json.dumps(self.leaf_outputs()[after : self.rounds])),
            "array<array<double>>",
        )
        return F.transform(leaf_indices, lambda leaf, tree: lookup_table[tree][leaf])


def _leaves(after: int, rounds: int) -> Column:
    return F.slice(vector_to_array("_leaves"), after + 1, rounds - after).cast(
        "array<int>"
    )


def _read_nodes(folder: Location) -> DataFrame:
    return (
        (folder / "trees/data")
        .read_table()
        .select(
            F.col("treeID").alias("tree"),
            F.col("nodeData.id").alias("node"),
            F.col("nodeData.leftChild").alias("left"),
            F.col("nodeData.rightChild").alias("right"),
            F.col("nodeData.split.featureIndex").alias("feature_index"),
            F.get("nodeData.split.leftCategoriesOrThreshold", 0).alias("threshold"),
            F.col("nodeData.impurityStats")[0].alias("rows"),
            "nodeData.gain",
            "nodeData.prediction",
        )
    )


def _read_leaf_outputs(
    model: GBTClassificationModel, folder: Location
) -> list[list[float]]:
    """Read each tree's weighted leaf predictions, ordered by leaf index.

    Sorting by node ID gives that order because MLlib numbers both saved nodes and leaves from left to right.
    """
    weights = model.treeWeights
    outputs = [[] for _ in weights]
    for tree, _, prediction in sorted(
        _read_nodes(folder)
        .filter("left < 0")
        .select("tree", "node", "prediction")
        .collect()
    ):
        outputs[tree].append(weights[tree] * prediction)
    return outputs


def _sum_outputs(outputs: Column) -> Column:
    return F.aggregate(outputs, F.lit(0.0), lambda acc, output: acc + output)
