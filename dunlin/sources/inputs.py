"""Readers for the input folder, where each table is a `<table>.parquet` or `<table>.csv` file or folder of files."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dunlin.errors import InputError
from dunlin.operators.frames import numeric_columns, quoted_col
from dunlin.session import map_concurrently
from dunlin.sources.csv_files import CSV_SETTINGS, CsvTable, Dialect
from dunlin.sources.schemas import EXAMPLE_TABLES, SCHEMAS, to_ddl, require_schema
from dunlin.sources.storage import Location

log = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]

# `spark.dunlin.input.<table>` overrides a table's default file name.
FILE_NAME_SETTING_PREFIX = "spark.dunlin.input."

# `spark.dunlin.extraColumns.<table>` declares additional columns, such as "age int, income double".
EXTRA_COLUMNS_SETTING_PREFIX = "spark.dunlin.extraColumns."

# If this is "true", every undeclared numeric column in `FEATURE_TABLES` becomes a feature.
UNDECLARED_FEATURES_SETTING = "spark.dunlin.undeclaredFeatures"
FEATURE_TABLES = ("leads", *EXAMPLE_TABLES)


def read_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> dict[str, DataFrame]:
    """Read several tables by name, validating all of them before any processing starts."""
    dfs = map_concurrently(
        spark, lambda table: read_table(spark, data_dir, table), tables
    )
    return dict(zip(tables, dfs))


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with the columns from `get_declared_columns`. Raise if one is missing or has the wrong type.

    Undeclared columns of `FEATURE_TABLES` are never dropped silently: numeric ones are kept if
    `UNDECLARED_FEATURES_SETTING` is enabled, and the rest are logged in a warning.
    """
    keep_numeric = (
        table in FEATURE_TABLES
        and spark.conf.get(UNDECLARED_FEATURES_SETTING, "false") == "true"
    )
    df, undeclared = read_with_undeclared(spark, data_dir, table, keep_numeric)
    ignored = [name for name in undeclared if name not in df.columns]
    if ignored and table in FEATURE_TABLES:
        log.warning(
            "%s: ignoring the column(s) %s; see %s",
            table,
            ", ".join(ignored),
            UNDECLARED_FEATURES_SETTING,
        )
    return df


def read_with_undeclared(
    spark: SparkSession, data_dir: str, table: str, keep_numeric: bool = True
) -> tuple[DataFrame, dict[str, str]]:
    """Return a table with its declared and undeclared numeric columns, plus the types of all undeclared columns.

    For CSV, inferring these types scans all rows. If `keep_numeric` is false, only declared columns are selected,
    the scan is skipped and undeclared CSV columns are reported as strings.
    """
    path = resolve_table_path(spark, data_dir, table)
    declared = get_declared_columns(spark, table)
    declared_names = {name.lower() for name in declared}
    if ".csv" in path.rpartition("/")[2].lower():
        source = CsvTable.open(spark, path, Dialect.declared(spark, path, table))
        undeclared_names = [
            name for name in source.header if name.lower() not in declared_names
        ]
        undeclared = (
            source.infer_types(undeclared_names)
            if keep_numeric
            else dict.fromkeys(undeclared_names, "string")
        )
        df = source.select(declared, undeclared if keep_numeric else None)
    else:
        df = spark.read.parquet(path)
        require_schema(df, declared, table)
        undeclared = {
            name: dtype
            for name, dtype in df.dtypes
            if name.lower() not in declared_names
        }
    numeric_names = numeric_columns(df, without=list(declared)) if keep_numeric else []
    return df.select(*map(quoted_col, [*declared, *numeric_names])), undeclared


def get_declared_columns(spark: SparkSession, table: str) -> dict[str, str]:
    """Return the table's standard columns and their types, followed by any extra columns from the session config."""
    extra_ddl = spark.conf.get(EXTRA_COLUMNS_SETTING_PREFIX + table, None)
    fields = StructType.fromDDL(extra_ddl) if extra_ddl else ()
    return SCHEMAS[table] | {
        field.name: field.dataType.simpleString() for field in fields
    }


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Read the folder `<table>.parquet` as a streaming file source.

    Spark would read a missing column as nulls, so the schema of one existing file, if any, is validated first.
    """
    folder = Location(spark, str(data_dir)) / f"{table}.parquet"
    columns = get_declared_columns(spark, table)
    existing_file = folder.last_match("[!._]*.parquet")
    if existing_file:
        require_schema(existing_file.read_table(), columns, table)
    return (
        spark.readStream.schema(to_ddl(columns))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder.path)
    )


def resolve_table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return a table's path, preferring Parquet if both formats exist."""
    configured_name = spark.conf.get(FILE_NAME_SETTING_PREFIX + table, None)
    names = (
        [configured_name] if configured_name else [f"{table}.parquet", f"{table}.csv"]
    )
    for name in names:
        location = Location(spark, str(data_dir)) / name
        if location.exists():
            return location.path
    raise InputError(f"{data_dir} holds no {' or '.join(names)}")


def fingerprint_tables(
    spark: SparkSession, data_dir: str, tables: Sequence[str]
) -> str:
    """Compute a fingerprint of the tables' file metadata and reader settings, without reading file contents."""
    paths = [resolve_table_path(spark, data_dir, table) for table in tables]
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    count, digest = files.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    settings = [
        *CSV_SETTINGS,
        UNDECLARED_FEATURES_SETTING,
        *(EXTRA_COLUMNS_SETTING_PREFIX + table for table in tables),
    ]
    return ":".join(
        [
            str(count),
            str(digest),
            *(spark.conf.get(setting, "") for setting in settings),
        ]
    )
