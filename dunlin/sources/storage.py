"""Access to folders, small JSON documents and Parquet tables on the cluster's shared file system."""

import json
import os
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
LOCAL_FOLDER_ENV_VAR = "DUNLIN_LOCAL_DIR"


@dataclass(frozen=True)
class Location:
    """A path on any file system Spark supports: local, HDFS or an object store."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        fs, path = self._hadoop()
        return fs.exists(path)

    def modified_at(self) -> int | None:
        """Return the file's modification time in epoch milliseconds, or None if it does not exist."""
        fs, path = self._hadoop()
        return fs.getFileStatus(path).getModificationTime() if fs.exists(path) else None

    def last_match(self, pattern: str) -> Self | None:
        """Return the last entry by name in this folder that matches a glob pattern, or None if nothing matches."""
        fs, path = (self / pattern)._hadoop()
        matches = fs.globStatus(path)
        return self / matches[len(matches) - 1].getPath().getName() if matches else None

    def read_json(self) -> Any:
        """Read a small JSON document, or return None if it does not exist."""
        fs, path = self._hadoop()
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, document: Any) -> None:
        """Write a small JSON document to a temporary file and rename it, so readers never see a partial write."""
        fs, path = self._hadoop()
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path)
        try:
            stream.write(json.dumps(document, indent=2).encode())
        finally:
            stream.close()
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        options = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileUtil.rename(fs, temp_path, path, options)

    def read_table(self, schema: StructType | None = None) -> DataFrame:
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            self.path
        )

    def write_table(
        self, frame: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the Parquet table at this path and read it back."""
        writer = frame.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy(*partition_by).parquet(self.path)
        return self._read_like(frame)

    def replace_partitions(
        self, frame: DataFrame, partition_by: Sequence[str]
    ) -> DataFrame:
        """Overwrite only the partitions present in `frame`, and return the whole table."""
        writer = frame.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(*partition_by).parquet(self.path)
        return self._read_like(frame)

    def _read_like(self, frame: DataFrame) -> DataFrame:
        return self.read_table(frame.schema).to(frame.schema.toNullable())

    def _hadoop(self) -> tuple[Any, Any]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder that all executors share for intermediate data, as named in `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset. It then uses the folder in `DUNLIN_LOCAL_DIR`, or its warehouse.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        folder = (
            os.environ.get(LOCAL_FOLDER_ENV_VAR)
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/dunlin-shared"
        )
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return Location(spark, folder)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Location:
    """Return a job's output location: `output_dir` if given, otherwise a unique path under the shared folder."""
    if output_dir is None:
        return get_shared_folder(spark) / f"dunlin-run-{uuid.uuid4().hex}"
    return Location(spark, str(output_dir))


def pin(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, so its rows and partitioning survive executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()
