"""Jobs for feature engineering and feature diagnostics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.features import categories, diagnostics, folds, keywords, undeclared
from dunlin.features.examples import (
    CATEGORICAL_COLUMNS,
    union_splits,
    get_numeric_features,
    clean_numeric_columns,
    with_label,
)
from dunlin.features.space import FeatureSpace
from dunlin.operators.skew import join_dimensions
from dunlin.plans.preparation import (
    MODEL_TABLES,
    TRAINING_TABLES,
    build_enriched_examples,
    write_matrices,
)
from dunlin.profiles.measures import summarise_merged
from dunlin.profiles.summaries import profile_feature_names, profile_measures
from dunlin.profiles.tallies import merge_log_partials, build_remote_partials
from dunlin.session import map_concurrently
from dunlin.sources.inputs import (
    FEATURE_TABLES,
    read_table,
    read_tables,
    read_with_undeclared,
)
from dunlin.sources.schemas import EXAMPLE_TABLES, LEAD, REMOTE_LOGS
from dunlin.sources.storage import resolve_output_folder, pin


def feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build train and test matrices with the same numeric features from examples, accounts and profiles.

    Writes `train_matrix`, `test_matrix` and `feature_space.json`. The returned DataFrame has a fixed schema: it
    lists each row's active one-hot features in `hot_features` instead of having a column for each.
    """
    examples = _materialize_by_split(
        build_enriched_examples(read_tables(spark, data_dir, *MODEL_TABLES))
    )
    feature_space = FeatureSpace.fit(examples)
    write_matrices(examples, feature_space, resolve_output_folder(spark, output_dir))
    numeric_features = set(get_numeric_features(examples))
    return examples.select(
        "split",
        "id",
        "target",
        *(name for name in examples.columns if name in numeric_features),
        feature_space.hot_features().alias("hot_features"),
        F.lit(len(feature_space.features)).alias("feature_count"),
    )


def undeclared_column_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add every undeclared numeric column in the accounts and examples as a feature of both splits.

    Writes `train_matrix`, `test_matrix`, `feature_space.json` and `undeclared_columns`, which lists each undeclared column's
    type and whether it was kept, zero-filled in the other split, or dropped. Returns the new features' values.
    """
    output = resolve_output_folder(spark, output_dir)
    dfs, types = zip(
        *map_concurrently(
            spark,
            lambda name: read_with_undeclared(spark, data_dir, name),
            FEATURE_TABLES,
        )
    )
    tables = read_tables(spark, data_dir, *REMOTE_LOGS) | dict(zip(FEATURE_TABLES, dfs))
    columns = undeclared.classify_undeclared_columns(
        tables, dict(zip(FEATURE_TABLES, types))
    )
    # Derive the log end times from the materialized aggregates to avoid parsing any CSV file twice.
    aggregates = resolve_output_folder(spark, None).write_table(
        merge_log_partials(build_remote_partials(tables))
    )
    profile = summarise_merged(aggregates, profile_measures())
    examples = _materialize_by_split(
        build_enriched_examples(
            undeclared.drop_rejected_columns(tables, columns), profile
        )
    )
    feature_space = FeatureSpace.fit(examples)
    write_matrices(examples, feature_space, output)
    (output / "undeclared_columns").write_table(
        undeclared.build_undeclared_report(spark, columns)
    )
    return undeclared.unpivot_undeclared_features(examples, feature_space, columns)


def encode_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode action, bucket and state as integer codes shared by both splits.

    Writes the level-to-code mapping to `category_codes`, and the result to `coded_examples`.
    """
    output = resolve_output_folder(spark, output_dir)
    examples = pin(
        _read_examples_with_accounts(spark, data_dir).select(
            "split", "id", *CATEGORICAL_COLUMNS
        )
    )
    codes = (output / "category_codes").write_table(
        categories.build_category_codes(examples)
    )
    encoded = categories.with_codes(examples, codes).select(
        "split", "id", *categories.CODE_COLUMNS.values()
    )
    return (output / "coded_examples").write_table(encoded)


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every one-hot feature with its matrix index, identifying levels unseen in training."""
    examples = _read_examples_with_accounts(spark, data_dir)
    return categories.category_vocabulary(
        examples, [*get_numeric_features(examples), *profile_feature_names()]
    )


def target_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a binary label and five equal-frequency strata from the continuous target."""
    examples = folds.with_strata(
        with_label(read_table(spark, data_dir, "train_examples"))
    )
    return examples.select("id", "label", "stratum", "lower_edge", "upper_edge")


def stratified_folds(
    spark: SparkSession, data_dir: str, seed: int = folds.SEED
) -> DataFrame:
    """Assign the training examples to five shuffled folds, stratified once by target stratum and once by label."""
    examples = read_table(spark, data_dir, "train_examples").select("id", "target")
    return folds.with_cv_and_search_folds(examples, seed).select(
        "id", "label", "stratum", "fold", "search_fold"
    )


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for every numeric feature in the training and test examples."""
    return diagnostics.feature_statistics(
        build_enriched_examples(read_tables(spark, data_dir, *MODEL_TABLES))
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the training and test examples."""
    return diagnostics.feature_drift(
        build_enriched_examples(read_tables(spark, data_dir, *MODEL_TABLES))
    )


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's univariate AUC, overall and per action."""
    return diagnostics.feature_auc(
        build_enriched_examples(read_tables(spark, data_dir, *TRAINING_TABLES))
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations to identify redundant features and those correlated with the target."""
    return diagnostics.feature_correlations(
        build_enriched_examples(read_tables(spark, data_dir, *TRAINING_TABLES))
    )


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quintile edges of the target and of every numeric feature."""
    return diagnostics.approx_feature_bins(
        build_enriched_examples(read_tables(spark, data_dir, *TRAINING_TABLES))
    )


def remark_keyword_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words in visit remarks that correlate with success or failure, as candidates for keyword flags."""
    return keywords.compute_word_correlations(
        *read_tables(spark, data_dir, "field_visits", "train_examples").values()
    )


def _materialize_by_split(examples: DataFrame) -> DataFrame:
    """Materialize the examples partitioned by split. Unlike `pin`, this allows partition and column pruning."""
    return resolve_output_folder(examples.sparkSession, None).write_table(
        examples, ["split"]
    )


def _read_examples_with_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test, leads = read_tables(spark, data_dir, *EXAMPLE_TABLES, "leads").values()
    return clean_numeric_columns(
        join_dimensions(union_splits(train, test), LEAD, leads)
    )
