"""Enrichment of examples with lead account and profile data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.functions.numbers import finite_or_null, log_amount, threshold_label
from dunlin.operators.frames import (
    common_columns,
    numeric_columns,
    quoted_col,
    union_all,
)
from dunlin.operators.skew import join_dimensions
from dunlin.sources.schemas import LEAD

TRAIN, TEST = "train", "test"
CATEGORICAL_COLUMNS = ("suggested_action", "dpd_bucket", "state")
FLOAT_TYPES = ("float", "double")

# Numeric columns excluded from the features: identifiers, the target and columns derived from them.
NON_FEATURE_COLUMNS = (
    "id",
    "target",
    "label",
    "stratum",
    "lower_edge",
    "upper_edge",
    "fold",
    "search_fold",
)


def union_splits(train: DataFrame | None, test: DataFrame | None) -> DataFrame:
    """Union the train and test examples, tagged with a `split` column, so that both are transformed consistently.

    Numeric features missing from one split are filled with 0, and other unshared columns are dropped. `target`
    and `label` are null for test examples. Either input may be None.
    """
    splits = {
        split: df for split, df in ((TRAIN, train), (TEST, test)) if df is not None
    }
    shared_cols = [
        name for name in common_columns(*splits.values()) if name != "target"
    ]
    unshared_cols = sorted(
        {name for df in splits.values() for name in get_numeric_features(df)}
        - set(shared_cols)
    )
    target_cols = {
        TRAIN: ["target", threshold_label(F.col("target")).alias("label")],
        TEST: [],
    }

    def align_schema(split: str, df: DataFrame) -> DataFrame:
        columns = (
            quoted_col(name) if name in df.columns else F.lit(0).alias(name)
            for name in [*shared_cols, *unshared_cols]
        )
        return df.select(F.lit(split).alias("split"), *columns, *target_cols[split])

    return union_all(align_schema(split, df) for split, df in splits.items())


def filter_split(examples: DataFrame, split: str) -> DataFrame:
    """Filter the output of `union_splits` to the train or test split."""
    return examples.filter(F.col("split") == split)


def with_label(examples: DataFrame) -> DataFrame:
    """Add the binary `label` column used to train the classifiers."""
    return examples.withColumn("label", threshold_label(F.col("target")))


def enrich_examples(
    examples: DataFrame, leads: DataFrame, profile: DataFrame, stored: bool = False
) -> DataFrame:
    """Left join account and profile data to the examples. Unmatched leads get nulls rather than zeros.

    Set `stored` when the profile is materialized (as a table or with `pin`) and therefore cheap to scan twice.
    """
    if stored:
        return clean_numeric_columns(join_dimensions(examples, LEAD, leads, profile))
    return clean_numeric_columns(
        join_dimensions(examples, LEAD, leads, derived=[profile])
    )


def enrich_leads(leads: DataFrame, profile: DataFrame) -> DataFrame:
    """Build the same account and profile columns as `enrich_examples`, with one row per account."""
    return clean_numeric_columns(leads.join(profile, LEAD, "left"))


def clean_numeric_columns(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null, and insert `log_total_due` after `total_due`."""
    cleaned = df.withColumns(
        {
            name: finite_or_null(quoted_col(name))
            for name, dtype in df.dtypes
            if dtype in FLOAT_TYPES
        }
    )
    insert_index = df.columns.index("total_due") + 1
    log_total_due = log_amount(F.col("total_due")).alias("log_total_due")
    return cleaned.select(
        *map(quoted_col, df.columns[:insert_index]),
        log_total_due,
        *map(quoted_col, df.columns[insert_index:])
    )


def get_numeric_features(examples: DataFrame) -> list[str]:
    """Return the sorted names of the numeric feature columns in the enriched examples."""
    return numeric_columns(examples, without=NON_FEATURE_COLUMNS)
