"""Helpers for combining DataFrames and selecting or reshaping their columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from dunlin.errors import InputError


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in `select` or `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def quoted_col(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def common_columns(first_df: DataFrame, *other_dfs: DataFrame) -> list[str]:
    """Return the column names shared by all DataFrames, in the order of `first_df`."""
    return [
        name for name in first_df.columns if all(name in df.columns for df in other_dfs)
    ]


def numeric_columns(df: DataFrame, without: Sequence[str] = ()) -> list[str]:
    """Return the sorted names of the numeric columns, excluding those in `without`."""
    numeric_names = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    return sorted(name for name in numeric_names if name not in without)


def unpivot_features(
    df: DataFrame, id_cols: Sequence[str], feature_cols: Sequence[str]
) -> DataFrame:
    """Unpivot numeric features to long format, with `id_cols`, `feature_no` and the `value` as a double.

    `feature_no` is the index into `feature_cols`, which is much cheaper to group and sort by than the name.
    """
    values = F.array(*(quoted_col(name).cast("double") for name in feature_cols))
    return df.select(*id_cols, F.posexplode(values).alias("feature_no", "value"))


def require_unique(df: DataFrame, key: str, table_name: str) -> None:
    """Raise `InputError` on a duplicate non-null key, because a join on it would silently multiply rows."""
    duplicate = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .count()
        .filter(F.col("count") > 1)
        .first()
    )
    if duplicate is not None:
        raise InputError(
            f"{table_name} has {key} {duplicate[key]!r} {duplicate['count']} times"
        )
