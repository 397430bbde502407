"""Data skew handling: detect hot keys and process them separately.

A catch-all account can hold a third of a log. A join or window on its key would send all of those rows to one
task, so hot keys are detected first and handled by a plan that never groups their rows. Both paths are exact:
which keys are classified as hot affects a job's performance but never its result.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.session import get_shuffle_partitions
from dunlin.sources.storage import pin

Route = Callable[[DataFrame], DataFrame]

HOT_KEY_ROWS_SETTING = "spark.dunlin.heavyKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
SAMPLES_PER_HOT_KEY = 100
HOT_KEYS_PER_PARTITION = 4
BROADCAST_BYTES = 8 << 20


def heavy_keys(df: DataFrame, key: str, count: int | None = None) -> list:
    """Return the hot keys (those with too many rows for one task), including null, estimated from a small sample.

    Returns at most four keys per shuffle partition, most frequent first. Any key cut off by this limit holds
    under a quarter of an average partition, which the regular path handles well. If the total row `count` is
    given, every key above that quarter is treated as hot, however small the partitions are.
    """
    spark = df.sparkSession
    threshold = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    max_keys = HOT_KEYS_PER_PARTITION * get_shuffle_partitions(spark)
    if count is not None:
        threshold = min(threshold, max(count // max_keys, SAMPLES_PER_HOT_KEY))
    min_samples = min(SAMPLES_PER_HOT_KEY, threshold)
    sample_counts_df = (
        df.select(key).sample(min_samples / threshold, seed=0).groupBy(key).count()
    )
    hot_keys_df = sample_counts_df.filter(F.col("count") >= min_samples).orderBy(
        F.desc("count"), key
    )
    return [row[key] for row in hot_keys_df.take(max_keys)]


def route_hot_keys(
    df: DataFrame,
    key: str,
    regular_fn: Route,
    hot_fn: Route,
    source_df: DataFrame | None = None,
    count: int | None = None,
) -> DataFrame:
    """Apply `hot_fn` to rows with hot keys and `regular_fn` to all other rows, then union the results.

    If `df` is expensive to compute, pass its upstream DataFrame as `source_df` to detect hot keys there instead.
    `count` is passed to `heavy_keys`.
    """
    hot_keys = heavy_keys(df if source_df is None else source_df, key, count)
    if not hot_keys:
        return regular_fn(df)
    is_hot = _null_safe_isin(F.col(key), hot_keys)
    return regular_fn(df.filter(~is_hot)).unionByName(hot_fn(df.filter(is_hot)))


def join_dimensions(
    df: DataFrame,
    key: str,
    *dimensions: DataFrame,
    derived: Sequence[DataFrame] = (),
    how: str = "left",
) -> DataFrame:
    """Join `df` to dimension tables that each have one row per join key, using a "left" or "inner" join.

    Rows with hot keys avoid the shuffle: they are broadcast-joined to just the matching dimension rows, one per
    key from `heavy_keys`. This reads each dimension twice, so pass expensive ones in `derived` instead, which
    are materialized if any hot keys are found.
    """

    def join_all(fact_df: DataFrame, dim_dfs: Iterable[DataFrame]) -> DataFrame:
        return reduce(lambda left, right: left.join(right, key, how), dim_dfs, fact_df)

    hot_keys = heavy_keys(df, key)
    if not hot_keys:
        return join_all(df, [*dimensions, *derived])
    dim_dfs = [*dimensions, *map(pin, derived)]
    is_hot = _null_safe_isin(F.col(key), hot_keys)
    hot_joined_df = join_all(
        df.filter(is_hot), (F.broadcast(dim_df.filter(is_hot)) for dim_df in dim_dfs)
    )
    return join_all(df.filter(~is_hot), dim_dfs).unionByName(hot_joined_df)


def join_category_dimension(
    df: DataFrame, key: str, dim_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join like `join_dimensions`, but on a low-cardinality key where any value may be hot.

    `dim_df` is broadcast if its file size statistics show it is small, regardless of the session's threshold.
    """
    if (
        int(str(dim_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= BROADCAST_BYTES
    ):
        return df.join(F.broadcast(dim_df), key, how)
    return join_dimensions(df, key, dim_df, how=how)


def _null_safe_isin(key: Column, values: list) -> Column:
    """Return an `isin` predicate that is never null, so every row matches either it or its negation."""
    is_match = key.isNotNull() & key.isin(
        [value for value in values if value is not None]
    )
    return is_match | key.isNull() if None in values else is_match
