"""Test helpers for creating input tables and comparing results."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from dunlin.operators.skew import HOT_KEY_ROWS_SETTING
from dunlin.session import create_small_dataframe
from dunlin.sources.schemas import SCHEMAS, to_ddl
from dunlin.specifications import load_sql_specification

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Exercise the large-data code paths on a few hundred rows: hot keys, many partitions and no automatic broadcast.
LARGE_DATA_CONF = {
    HOT_KEY_ROWS_SETTING: "20",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

ts = datetime.fromisoformat


class Stopped(Exception):
    """Raised to simulate a job being killed mid-run."""


@contextmanager
def override_spark_conf(spark, settings):
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def frame(spark, table_name, rows):
    return create_small_dataframe(spark, rows, to_ddl(SCHEMAS[table_name]))


def append_parquet_file(data_dir, table_name, rows):
    """Add one Parquet part file to the table's directory."""
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in SCHEMAS[table_name].items()}
    )
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet",
    )


def write_tables(data_dir, tables):
    for table_name, rows in tables.items():
        append_parquet_file(data_dir, table_name, rows)
    return str(data_dir)


def run_sql(data_dir, query):
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(data_dir) / f"{table_name}.parquet"
        if path.exists():
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection.sql(query).to_arrow_table().to_pandas()


def run_sql_specification(data_dir, name):
    return run_sql(data_dir, load_sql_specification(name))


def to_pandas(df):
    return df if isinstance(df, pd.DataFrame) else df.toArrow().to_pandas()


def run_concurrently(run_job, names, max_workers=5):
    """Map each name to a completed future holding `run_job(name)` as a pandas DataFrame.

    Jobs run concurrently because query planning dominates their runtime on small data.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        return {
            name: pool.submit(lambda name: to_pandas(run_job(name)), name)
            for name in names
        }


def assert_same_rows(actual, expected):
    """Assert that columns, types and rows match, ignoring row order, with a numeric tolerance of 1e-9."""
    actual, expected = to_pandas(actual), to_pandas(expected)
    assert list(actual.columns) == list(expected.columns)
    sort_cols = sorted(actual.columns, key=lambda name: actual[name].dtype.kind == "f")
    actual, expected = (
        pdf.sort_values(sort_cols, ignore_index=True) for pdf in (actual, expected)
    )
    pd.testing.assert_frame_equal(actual, expected, rtol=1e-9, atol=1e-9)


def pairwise_auc(labels, scores):
    """Compute a reference AUC by comparing every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    differences = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return (
        ((differences > 0).sum() + (differences == 0).sum() / 2) / differences.size
        if differences.size
        else None
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
