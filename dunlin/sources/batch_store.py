"""Partitioned Parquet tables that are committed together in sequentially numbered batches.

A batch stages the new contents of the affected partitions, writes a commit file, and then has Spark overwrite those
partitions. A job that stops before the commit has changed nothing; one that stops after it publishes the staged
partitions when it resumes. Between batches, any Parquet reader sees exactly the current rows.
"""

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dunlin.session import map_concurrently, get_shuffle_partitions
from dunlin.sources.storage import Location, pin

log = logging.getLogger(__name__)

PARTITION_COLUMN = "part"
DELETED_COLUMN = "_deleted"
BUCKETS_SETTING = "spark.dunlin.store.buckets"

# Rewritten rows are rebalanced by partition only if the output files would otherwise average fewer rows than this.
MIN_FILE_ROWS = 10_000


@dataclass(frozen=True)
class StoredTable:
    """A table definition. With a key, rows are upserted; without one, each batch appends a partition.

    `partition` is a SQL expression over the key columns that must never be null. It may use `{buckets}`, and
    defaults to hash partitioning on the key.
    """

    name: str
    key: tuple[str, ...] = ()
    partition: str = "pmod(xxhash64({key}), {buckets})"

    def part(self, buckets: int) -> Column:
        return (
            F.expr(self.partition.format(key=", ".join(self.key), buckets=buckets))
            .cast("string")
            .alias(PARTITION_COLUMN)
        )


@dataclass(frozen=True)
class PartitionOverwrite:
    """Replacement `rows` for the partitions of a keyed table listed in `parts`. They may also create new partitions."""

    parts: set[str]
    rows: DataFrame


Changes = Mapping[StoredTable, DataFrame | PartitionOverwrite]


class BatchStore:
    """A single-writer store for a directory of `StoredTable`s. The bucket count is fixed by the first batch."""

    def __init__(self, folder: Location) -> None:
        self.folder = folder

    def batches(self) -> int:
        """Return the number of committed batches."""
        return self._last_commit()["batch"] + 1

    def stream_position(self) -> int:
        """Return the ID of the last committed streaming micro-batch, or -1 if there is none."""
        return self._last_commit()["stream_position"]

    def read(
        self,
        table: StoredTable,
        matching: DataFrame | None = None,
        parts: DataFrame | None = None,
    ) -> DataFrame | None:
        """Read the table, or return None before its first batch. The result is valid until the next commit.

        `matching` holds a subset of the key columns and filters the result with a semi join. Partitions that cannot
        contain those keys are pruned; if the columns do not determine the partitions, `parts` must list those to read.
        """
        commit = self._last_commit()
        entry = commit["tables"].get(table.name)
        if entry is None:
            return None
        if matching is None:
            return self._partitions(table.name, entry, entry["parts"])
        partitions = _collect_distinct_partitions(
            matching.select(table.part(commit["buckets"])) if parts is None else parts
        )
        return _null_safe_join(
            self._partitions(table.name, entry, partitions), matching, "semi"
        )

    def part_of(self, table: StoredTable) -> Column:
        """Return the partition expression for a keyed table."""
        return table.part(self._last_commit()["buckets"])

    def rewrite(
        self,
        table: StoredTable,
        parts: DataFrame,
        merge: Callable[[DataFrame | None], DataFrame],
    ) -> PartitionOverwrite:
        """Build an overwrite of the listed partitions by applying `merge` to their current rows.

        Unlike a read and upsert by key, this needs no join. Before the table's first batch, `merge` receives None.
        """
        entry = self._last_commit()["tables"].get(table.name)
        if entry is None:
            return PartitionOverwrite(set(), merge(None))
        partitions = _collect_distinct_partitions(parts) & set(entry["parts"])
        return PartitionOverwrite(
            partitions, merge(self._partitions(table.name, entry, partitions))
        )

    def commit(self, changes: Changes, stream_position: int | None = None) -> None:
        """Commit the next batch to all tables atomically. In a keyed table, a true `DELETED_COLUMN` deletes the row."""
        previous = self._last_commit()
        batch_id = previous["batch"] + 1
        missing_tables = set(previous["tables"]) - {table.name for table in changes}
        if missing_tables:
            raise ValueError(
                f"batch {batch_id} of {self.folder.path} leaves out {', '.join(sorted(missing_tables))}"
            )

        def stage_table(table: StoredTable) -> tuple[str, dict]:
            change = changes[table]
            df = change.rows if isinstance(change, PartitionOverwrite) else change
            entry = previous["tables"].get(
                table.name,
                {"schema": df.drop(DELETED_COLUMN).schema.jsonValue(), "parts": []},
            )
            if isinstance(change, PartitionOverwrite):
                return table.name, entry | self._stage_rewrite(
                    table, entry, change, table.part(previous["buckets"])
                )
            if table.key:
                return table.name, entry | self._stage_upsert(
                    table, entry, pin(df), table.part(previous["buckets"])
                )
            self._partition(table.name, batch_id).write_table(df)
            return table.name, entry | {"parts": [*entry["parts"], str(batch_id)]}

        position = (
            previous["stream_position"] if stream_position is None else stream_position
        )
        tables = dict(map_concurrently(self.folder.spark, stage_table, changes))
        commit = previous | {
            "batch": batch_id,
            "stream_position": position,
            "tables": tables,
        }
        # Alternate between two commit files so that the last valid commit is never the one being overwritten.
        (self.folder / f"_commits/{batch_id % 2}.json").write_json(commit)
        self._publish(commit)
        log.info("committed batch %d to %s", batch_id, self.folder.path)

    def _stage_upsert(
        self, table: StoredTable, entry: dict, df: DataFrame, part_col: Column
    ) -> dict:
        affected_parts = _collect_distinct_partitions(df.select(part_col))
        has_delete_flag = DELETED_COLUMN in df.columns
        unchanged_df = _null_safe_join(
            self._partitions(table.name, entry, affected_parts),
            df.select(*table.key),
            "anti",
        )
        merged_df = unchanged_df.unionByName(
            df.filter(~F.col(DELETED_COLUMN).eqNullSafe(True)).drop(DELETED_COLUMN)
            if has_delete_flag
            else df
        )
        staged_df = (self.folder / f"_staged/{table.name}").write_table(
            merged_df.select("*", part_col).hint("rebalance", PARTITION_COLUMN)
        )
        emptied_parts = (
            affected_parts
            - _collect_distinct_partitions(staged_df.select(PARTITION_COLUMN))
            if has_delete_flag
            else set()
        )
        return {
            "parts": sorted({*entry["parts"], *affected_parts} - emptied_parts),
            "emptied": sorted(emptied_parts),
            "scattered": False,
        }

    def _stage_rewrite(
        self,
        table: StoredTable,
        entry: dict,
        change: PartitionOverwrite,
        part_col: Column,
    ) -> dict:
        staging_dir = self.folder / f"_staged/{table.name}"
        df = change.rows.select("*", part_col)
        df.write.mode("overwrite").parquet(staging_dir.path, compression="zstd")
        file_stats_df = (
            staging_dir.read_table(df.schema)
            .groupBy(PARTITION_COLUMN, F.spark_partition_id())
            .count()
        )
        part_stats = (
            file_stats_df.groupBy(PARTITION_COLUMN)
            .agg(F.count("*").alias("files"), F.sum("count").alias("rows"))
            .collect()
        )
        staged_parts = {row[PARTITION_COLUMN] for row in part_stats}
        file_count = sum(row.files for row in part_stats)
        needs_rebalance = (
            file_count > 2 * len(staged_parts)
            and sum(row.rows for row in part_stats) < MIN_FILE_ROWS * file_count
        )
        emptied_parts = change.parts - staged_parts
        active_parts = {*entry["parts"], *staged_parts} - emptied_parts
        return {
            "parts": sorted(active_parts),
            "emptied": sorted(emptied_parts),
            "scattered": needs_rebalance,
        }

    def _publish(self, commit: dict) -> None:
        def publish_table(name: str) -> None:
            staged_df = (self.folder / f"_staged/{name}").read_table(
                _parse_schema(commit["tables"][name]).add(PARTITION_COLUMN, "string")
            )
            output_df = (
                staged_df.hint("rebalance", PARTITION_COLUMN)
                if commit["tables"][name].get("scattered")
                else staged_df
            )
            writer = output_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.partitionBy(PARTITION_COLUMN).parquet(
                (self.folder / name).path, compression="zstd"
            )
            for partition in commit["tables"][name]["emptied"]:
                self._partition(name, partition).write_table(
                    staged_df.drop(PARTITION_COLUMN).limit(0)
                )

        keyed_tables = [
            name for name, entry in commit["tables"].items() if "emptied" in entry
        ]
        map_concurrently(self.folder.spark, publish_table, keyed_tables)
        (self.folder / "_commits/published.json").write_json({"batch": commit["batch"]})

    def _last_commit(self) -> dict:
        spark = self.folder.spark
        commits = list(
            filter(
                None,
                (
                    (self.folder / f"_commits/{slot}.json").read_json()
                    for slot in range(2)
                ),
            )
        )
        if not commits:
            buckets = int(
                spark.conf.get(BUCKETS_SETTING, str(get_shuffle_partitions(spark)))
            )
            return {
                "batch": -1,
                "stream_position": -1,
                "buckets": buckets,
                "tables": {},
            }
        last_commit = max(commits, key=lambda commit: commit["batch"])
        if (self.folder / "_commits/published.json").read_json() != {
            "batch": last_commit["batch"]
        }:
            self._publish(last_commit)
        return last_commit

    def _partitions(
        self, name: str, entry: dict, partitions: Collection[str]
    ) -> DataFrame:
        paths = (
            self._partition(name, partition).path
            for partition in sorted(set(partitions) & set(entry["parts"]))
        )
        return self.folder.spark.read.schema(_parse_schema(entry)).parquet(*paths)

    def _partition(self, name: str, partition: object) -> Location:
        return self.folder / f"{name}/{PARTITION_COLUMN}={partition}"


def _parse_schema(entry: dict) -> StructType:
    return StructType.fromJson(entry["schema"])


def _collect_distinct_partitions(df: DataFrame) -> set[str]:
    return {partition for (partition,) in df.distinct().collect()}


def _null_safe_join(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    aliased_df = keys_df.toDF(*(f"_wanted_{name}" for name in keys_df.columns))
    return df.join(
        aliased_df,
        [F.col(name).eqNullSafe(F.col(f"_wanted_{name}")) for name in keys_df.columns],
        how,
    )
