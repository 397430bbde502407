"""Training data preparation shared by the feature and model jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from dunlin.features.examples import (
    CATEGORICAL_COLUMNS,
    TEST,
    TRAIN,
    union_splits,
    enrich_examples,
    filter_split,
)
from dunlin.features.space import FEATURES_COLUMN, FeatureSpace
from dunlin.models.boosting import checkpoint_for_training, repartition_for_training
from dunlin.operators.frames import require_unique
from dunlin.profiles.summaries import customer_profile
from dunlin.session import map_concurrently, run_concurrently
from dunlin.sources.inputs import Tables
from dunlin.sources.schemas import LEAD, REMOTE_LOGS
from dunlin.sources.storage import Location, pin

TRAINING_TABLES = ("train_examples", "leads", *REMOTE_LOGS)
MODEL_TABLES = (*TRAINING_TABLES, "test_examples")

FoldAssigner = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ModelData:
    """Materialized enriched `examples`, their feature `space`, and the `train` rows partitioned for training."""

    examples: DataFrame
    space: FeatureSpace
    train: DataFrame

    @property
    def test(self) -> DataFrame:
        return self.space.with_vector(filter_split(self.examples, TEST)).select(
            "id", FEATURES_COLUMN
        )


def build_enriched_examples(
    tables: Tables, profile: DataFrame | None = None
) -> DataFrame:
    """Join the example splits present in `tables` to their accounts and profiles.

    Fails if `leads` has duplicate keys. `profile` defaults to the customer profile built from the logs in `tables`.
    """
    leads = tables["leads"]

    def union_and_enrich() -> DataFrame:
        examples = union_splits(
            tables.get("train_examples"), tables.get("test_examples")
        )
        if profile is None:
            return enrich_examples(examples, leads, customer_profile(tables))
        return enrich_examples(examples, leads, profile, stored=True)

    enriched, _ = run_concurrently(
        leads.sparkSession,
        union_and_enrich,
        lambda: require_unique(leads, LEAD, "leads"),
    )
    return enriched


def prepare_model_data(
    tables: Tables,
    fold_assigner: FoldAssigner | None = None,
    examples: DataFrame | None = None,
    categories: Sequence[str] = CATEGORICAL_COLUMNS,
) -> ModelData:
    """Build the features while `fold_assigner`, if given, concurrently assigns the training examples to folds.

    If given, `examples` must already be enriched and materialized; otherwise they are built from `tables`.
    """
    train_examples = tables["train_examples"]

    def build_features() -> tuple[DataFrame, FeatureSpace]:
        enriched = (
            pin(build_enriched_examples(tables)) if examples is None else examples
        )
        return enriched, FeatureSpace.fit(enriched, categories)

    (enriched, feature_space), folds, row_count = run_concurrently(
        train_examples.sparkSession,
        build_features,
        lambda: fold_assigner(train_examples) if fold_assigner else None,
        train_examples.count,
    )
    return ModelData(
        enriched,
        feature_space,
        training_rows(
            filter_split(enriched, TRAIN), feature_space.with_vector, folds, row_count
        ),
    )


def training_rows(
    examples: DataFrame,
    with_vector: Callable[[DataFrame], DataFrame],
    folds: DataFrame | None,
    row_count: int,
) -> DataFrame:
    """Return `id`, `target`, `label`, `features` and any fold columns from `folds`, partitioned for training.

    The examples are shuffled only once: vector assembly and the fold join reuse the training partitioning.
    """
    train = with_vector(repartition_for_training(examples, row_count)).select(
        "id", "target", "label", FEATURES_COLUMN
    )
    if folds is not None:
        train = train.join(
            folds.select(
                "id", *(name for name in folds.columns if name.endswith("fold"))
            ),
            "id",
        )
    return checkpoint_for_training(train, row_count)


def write_matrices(
    examples: DataFrame, feature_space: FeatureSpace, output: Location
) -> None:
    """Write `train_matrix` and `test_matrix` with the same features, and their metadata to `feature_space.json`."""
    passthrough_columns = {TRAIN: ["id", "target", "label"], TEST: ["id"]}

    def write_split(split: str) -> None:
        (output / f"{split}_matrix").write_table(
            feature_space.matrix(
                filter_split(examples, split), passthrough_columns[split]
            )
        )

    map_concurrently(output.spark, write_split, passthrough_columns)
    (output / "feature_space.json").write_json(feature_space.to_json())
