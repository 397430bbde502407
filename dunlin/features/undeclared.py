"""Handle columns of the account and example tables that are not in their declared schemas."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.features.examples import NON_FEATURE_COLUMNS, TEST, TRAIN
from dunlin.features.space import FEATURES_COLUMN, FeatureSpace
from dunlin.operators.frames import quoted_col
from dunlin.profiles.summaries import profile_measures
from dunlin.session import create_small_dataframe
from dunlin.sources.inputs import FEATURE_TABLES, Tables
from dunlin.sources.schemas import SCHEMAS

KEPT = "kept"
ZERO_FILLED = "zero-filled"
DROPPED = "dropped"
OTHER_SPLIT = {"train_examples": TEST, "test_examples": TRAIN}
FEATURE_VALUES_SCHEMA = "array<struct<feature: string, feature_index: int, feature_value: double, filled: boolean>>"


class UndeclaredColumn(NamedTuple):
    table: str
    name: str
    type: str
    treatment: str


def classify_undeclared_columns(
    tables: Tables, column_types: Mapping[str, Mapping[str, str]]
) -> list[UndeclaredColumn]:
    """Classify each undeclared column from `read_with_undeclared` as kept, zero-filled or dropped.

    A column is dropped if it is non-numeric or its name is reserved or in use. Account columns take precedence.
    """
    reserved_names = {
        "split",
        "log_total_due",
        FEATURES_COLUMN,
        *NON_FEATURE_COLUMNS,
        *profile_measures(),
    }
    reserved_names |= {name for table in FEATURE_TABLES for name in SCHEMAS[table]}

    def get_treatment(table: str, name: str) -> str:
        has_name_conflict = table in OTHER_SPLIT and name.lower() in map(
            str.lower, tables["leads"].columns
        )
        if (
            name not in tables[table].columns
            or name.lower() in reserved_names
            or has_name_conflict
        ):
            return DROPPED
        missing_in_other_split = (
            table in OTHER_SPLIT
            and name not in tables[f"{OTHER_SPLIT[table]}_examples"].columns
        )
        return ZERO_FILLED if missing_in_other_split else KEPT

    return [
        UndeclaredColumn(table, name, data_type, get_treatment(table, name))
        for table, columns in column_types.items()
        for name, data_type in columns.items()
    ]


def drop_rejected_columns(
    tables: Tables, columns: Sequence[UndeclaredColumn]
) -> Tables:
    return {
        table: df.drop(
            *(
                column.name
                for column in columns
                if (column.table, column.treatment) == (table, DROPPED)
            )
        )
        for table, df in tables.items()
    }


def build_undeclared_report(
    spark: SparkSession, columns: Sequence[UndeclaredColumn]
) -> DataFrame:
    return create_small_dataframe(
        spark,
        columns,
        "table_name string, column_name string, inferred_type string, treatment string",
    )


def unpivot_undeclared_features(
    examples: DataFrame, space: FeatureSpace, columns: Sequence[UndeclaredColumn]
) -> DataFrame:
    """Return one row per enriched example and undeclared feature, marked `filled` if its split lacks the column."""
    zero_filled_splits = {
        col.name: OTHER_SPLIT[col.table]
        for col in columns
        if col.treatment == ZERO_FILLED
    }

    def build_struct(name: str) -> Column:
        is_filled = F.col("split").eqNullSafe(zero_filled_splits.get(name))
        return F.struct(
            F.lit(name),
            F.lit(space.names.index(name)),
            quoted_col(name).cast("double"),
            is_filled,
        )

    names = sorted({col.name for col in columns if col.treatment != DROPPED})
    return examples.select(
        "split",
        "id",
        F.inline(F.array(*map(build_struct, names)).cast(FEATURE_VALUES_SCHEMA)),
    )
