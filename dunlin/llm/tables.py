"""Intermediate tables in the shared folder, and joins that avoid shuffling large text columns where possible."""

import copy
import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dunlin.operators.frames import alias_columns
from dunlin.operators.skew import join_dimensions, route_hot_keys
from dunlin.session import get_shuffle_partitions
from dunlin.sources.storage import get_shared_folder

BROADCAST_ROWS_SETTING = "spark.dunlin.llm.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000

NARROW_ROWS_PER_FILE = 1_000_000
# Repartitioning costs a shuffle, so it must reduce the file count by at least this factor.
MAX_COALESCED_FILES = 4

STORE_SETTINGS = {
    # Shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Sending a batch to Python holds several copies of it in memory, all outside the executor's heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


class ScratchDirectory:
    """A new directory for an operator's intermediate tables, which truncate lineage and survive executor loss.

    As a context manager it deletes the directory on exit, so persist results with the module-level `store` first.
    """

    def __init__(self, spark: SparkSession):
        self._folder = get_shared_folder(spark) / f"corpus-{uuid.uuid4().hex}"
        self._files: int | None = None

    def sized_for(self, rows: int) -> Self:
        """Return a copy that uses the same directory and sizes its output for up to about `rows` narrow rows.

        Tables are computed at normal parallelism, then repartitioned into fewer files, with at least one per core.
        Creating, committing and reopening a small file per task would cost more than shuffling the rows.
        """
        spark, sized = self._folder.spark, copy.copy(self)
        num_files = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(rows / NARROW_ROWS_PER_FILE),
        )
        sized._files = (
            num_files
            if num_files * MAX_COALESCED_FILES <= get_shuffle_partitions(spark)
            else None
        )
        return sized

    def store(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize a DataFrame as Parquet and read it back."""
        spark = df.sparkSession
        path = (self._folder / uuid.uuid4().hex).path
        output_df = df.repartition(self._files) if self._files else df
        with _apply_store_settings(spark):
            output_df.write.partitionBy(*partition_by).parquet(path, compression="zstd")
        return spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        spark = self._folder.spark
        path = spark._jvm.org.apache.hadoop.fs.Path(self._folder.path)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def store(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a DataFrame as a table that persists in the shared folder."""
    return ScratchDirectory(df.sparkSession).store(df, partition_by)


def store_narrow(df: DataFrame, rows: int) -> DataFrame:
    """Like `store`, but limits the file count for a table of up to about `rows` narrow rows."""
    return ScratchDirectory(df.sparkSession).sized_for(rows).store(df)


@contextmanager
def _apply_store_settings(spark: SparkSession) -> Iterator[None]:
    """Apply `STORE_SETTINGS` for the duration of one write."""
    original_conf = {
        key: current
        for key, value in STORE_SETTINGS.items()
        if (current := spark.conf.get(key)) != value
    }
    for key in original_conf:
        spark.conf.set(key, STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def broadcast_if_small(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is within the row limit; otherwise the join shuffles.

    `rows` is a known upper bound on the row count. Without it `df` is counted, so it should already be materialized.
    """
    return F.broadcast(df) if _is_broadcastable(df, rows) else df


def join_stored(
    rows: DataFrame, key: str, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join to a narrow, materialized table with unique keys, using a broadcast if small or else a skew-aware join."""
    return (
        rows.join(F.broadcast(lookup_df), key, how)
        if _is_broadcastable(lookup_df)
        else join_dimensions(rows, key, lookup_df, how=how)
    )


def with_key_aggregates(rows: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add per-key aggregates to a materialized DataFrame in one shuffle. Rows with hot keys are not shuffled."""

    def aggregate_regular_keys(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: aggregate.over(Window.partitionBy(key))
                for name, aggregate in aggregates.items()
            }
        )

    def aggregate_hot_keys(df: DataFrame) -> DataFrame:
        return df.join(
            F.broadcast(df.groupBy(key).agg(*alias_columns(aggregates))), key
        )

    return route_hot_keys(
        rows, key, aggregate_regular_keys, aggregate_hot_keys, count=rows.count()
    )


def _is_broadcastable(df: DataFrame, rows: int | None = None) -> bool:
    limit = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )
    return (df.count() if rows is None else rows) <= limit


def deduplicate_by_id(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping the row whose JSON representation sorts last.

    The duplicate check reads only the id column. If the ids are unique, no other column is shuffled.
    """
    rows = rows.filter(F.col(key).isNotNull())
    if (
        rows.groupBy(key).agg(F.count("*").alias("times")).filter("times > 1").count()
        == 0
    ):
        return rows
    return (
        wrap_in_struct(rows, key)
        .groupBy(key)
        .agg(F.max_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )


def wrap_in_struct(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Select the key and a `row` struct of all columns, to avoid column name collisions in joins."""
    return rows.select(key, F.struct("*").alias("row"))


def filter_by_verdicts(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Drop documents whose `kept` flag is false in the materialized `verdicts` table."""
    rejected_ids = broadcast_if_small(verdicts.filter(~F.col("kept")).select("doc_id"))
    return (
        wrap_in_struct(docs).join(rejected_ids, "doc_id", "left_anti").select("row.*")
    )


def select_id_and_text(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_columns
    )


def null_safe_key(column: Column | str) -> Column:
    """Build a non-null join key from a string column, preserving its code point sort order with nulls last."""
    return F.coalesce(F.concat(F.lit("="), column), F.lit("null"))
