"""Read and write CSV files with a header row.

Spark's CSV parser silently accepts malformed input: it pads short rows, and an unclosed quote consumes the rest of a
file. Here Spark only splits files into lines, and each record is validated against RFC 4180. All files stay splittable.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from dunlin.errors import InputError
from dunlin.functions.csv_text import (
    BYTE_ORDER_MARK,
    FIELD_CLASSES,
    RAW_NULL_TOKENS,
    classify_field,
    parse_field,
    infer_column_type,
    null_if_missing,
    split_raw_fields,
    unquote,
)
from dunlin.functions.numbers import zero_if_null
from dunlin.functions.times import parse_logged_time
from dunlin.operators.frames import quoted_col
from dunlin.operators.running import PRECEDING_FRAME
from dunlin.sources.schemas import to_ddl
from dunlin.sources.storage import Location

WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# With quoting off and two Unicode noncharacters as the delimiter, Spark returns whole lines and validates each file's header.
RAW_LINE_READ_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "quote": "",
    "sep": "\uffff\ufffe",
    "mode": "FAILFAST",
}

TIME_PATTERN_SETTING = "spark.dunlin.csv.timePattern"
TIME_ZONE_SETTING = "spark.dunlin.csv.timeZone"
MISSING_VALUES_SETTING = "spark.dunlin.csv.missing"
LINE_BREAKS_SETTING = "spark.dunlin.csv.tablesWithLineBreaks"
CSV_SETTINGS = (
    TIME_PATTERN_SETTING,
    TIME_ZONE_SETTING,
    MISSING_VALUES_SETTING,
    LINE_BREAKS_SETTING,
)

DIALECT_FILE = "_dialect.json"

# Column names and types of a score file.
SCORE_COLUMNS = {"id": "bigint", "TARGET": "double"}


@dataclass(frozen=True)
class Dialect:
    """CSV parsing options: `line_breaks` allows multiline quoted fields; `missing` lists raw null tokens, including quotes."""

    line_breaks: bool = False
    missing: Sequence[str] = RAW_NULL_TOKENS

    @classmethod
    def declared(cls, spark: SparkSession, path: str, table: str | None = None) -> Self:
        """Load the dialect from the sidecar file written by `write_csv`, falling back to the session config for the table."""
        saved_options = (Location(spark, path) / DIALECT_FILE).read_json()
        if saved_options:
            return cls(**saved_options)
        dialect = cls(
            line_breaks=table
            in spark.conf.get(LINE_BREAKS_SETTING, "field_visits").split(",")
        )
        null_tokens = spark.conf.get(MISSING_VALUES_SETTING, None)
        return (
            dialect
            if null_tokens is None
            else replace(dialect, missing=null_tokens.split(","))
        )


@dataclass(frozen=True)
class CsvTable:
    """A CSV file, or a directory of files with the same header, whose `records` are validated against that header.

    Validation is lazy: a record with malformed quoting or the wrong field count fails the job, and the error names its file.
    """

    path: str
    header: list[str]
    records: DataFrame
    dialect: Dialect

    @classmethod
    def open(cls, spark: SparkSession, path: str, dialect: Dialect) -> Self:
        first_row = (
            spark.read.text(path)
            .filter(F.trim("value") != "")
            .select("value", _parse_header(F.col("value")))
            .first()
        )
        if first_row is None or first_row[1] is None:
            raise InputError(f"{path} has no readable header")
        header_line, header = first_row
        raw_df = (
            _read_multiline_records
            if dialect.line_breaks
            else _read_single_line_records
        )(spark, path, header_line)
        fields = F.col("fields")
        validated_fields = F.when(
            F.array_size(fields) == len(header), fields
        ).otherwise(
            _raise_parse_error(
                F.when(fields.isNull(), "broken quotes").otherwise(
                    f"not {len(header)} fields"
                ),
                F.col("record"),
            )
        )
        # `explode` blocks predicate pushdown, so each record is split once and none bypasses validation.
        fields_df = raw_df.withColumn("fields", split_raw_fields(F.col("record")))
        return cls(
            path,
            header,
            fields_df.select(
                "file", F.explode(F.array(validated_fields)).alias("fields")
            ),
            dialect,
        )

    def select(
        self,
        declared_types: Mapping[str, str],
        inferred_types: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Select and cast the given columns, matching header names regardless of order, surrounding whitespace or case."""
        string_cols = {name: self._text(name) for name in declared_types}
        string_cols |= {
            name: null_if_missing(self._text(name)) for name in inferred_types or {}
        }
        dtypes = {**declared_types, **(inferred_types or {})}
        return self.records.select(
            *(
                self._typed(text, name, dtypes[name]).alias(name)
                for name, text in string_cols.items()
            )
        )

    def infer_types(self, columns: Sequence[str]) -> dict[str, str]:
        """Infer the type of each given column from all its values. All-null columns default to double."""
        if not columns:
            return {}
        string_values = F.array(
            *(null_if_missing(self._text(name)) for name in columns)
        )
        cells_df = self.records.select(
            F.posexplode(string_values).alias("place", "text")
        )
        classified_df = cells_df.withColumn("kind", classify_field(F.col("text")))
        overflows_bigint = (F.col("kind") == "integers") & F.col("text").try_cast(
            "bigint"
        ).isNull()
        field_class = F.when(overflows_bigint, "decimals").otherwise(F.col("kind"))
        counts_df = classified_df.groupBy("place").agg(
            *(F.count_if(field_class == name).alias(name) for name in FIELD_CLASSES)
        )
        types_by_index = dict(
            counts_df.select(
                "place", infer_column_type(without_values="double")
            ).collect()
        )
        return {
            name: types_by_index.get(index, "double")
            for index, name in enumerate(columns)
        }

    def _text(self, name: str) -> Column:
        indices = [
            index
            for index, header_name in enumerate(self.header)
            if header_name.lower() == name.lower()
        ]
        if len(indices) != 1:
            raise InputError(
                f"{self.path} needs exactly one column {name}, but its header is {', '.join(self.header)}"
            )
        return parse_field(F.get("fields", indices[0]), self.dialect.missing)

    def _typed(self, text: Column, name: str, dtype: str) -> Column:
        if dtype == "string":
            return text
        if dtype == "timestamp_ntz":
            get_conf = self.records.sparkSession.conf.get
            value = parse_logged_time(
                text,
                get_conf(TIME_PATTERN_SETTING, None),
                get_conf(TIME_ZONE_SETTING, None),
            )
        else:
            value = text.try_cast(dtype)
        return F.when(
            text.isNotNull(),
            F.coalesce(
                value,
                _raise_parse_error(F.lit(f"unreadable {dtype} in column {name}"), text),
            ),
        )


def read_csv(
    spark: SparkSession, path: str, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Read the declared `columns` of a CSV table or, if none are given, all columns with types inferred from all rows."""
    table = CsvTable.open(spark, path, Dialect.declared(spark, path))
    return (
        table.select(columns)
        if columns
        else table.select({}, table.infer_types(table.header))
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite `path` with a directory of CSV files, each with a header row.

    Only nulls are written as empty fields, and the `Dialect` is saved in a sidecar file, so all strings round-trip unchanged.
    """
    string_cols = [quoted_col(name) for name, dtype in df.dtypes if dtype == "string"]
    observation = Observation()
    observed_df = df.observe(
        observation,
        F.count_if(F.concat_ws("", *string_cols).rlike(r"[\r\n]")).alias("with_breaks"),
    )
    observed_df.write.mode("overwrite").options(
        **WRITE_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(path)
    dialect = Dialect(line_breaks=observation.get["with_breaks"] > 0, missing=[""])
    (Location(df.sparkSession, path) / DIALECT_FILE).write_json(asdict(dialect))


def write_scores(scores_df: DataFrame, score_col: str, path: str) -> None:
    """Export one score per example under the header `id,TARGET`."""
    scores_df.select("id", score_col).toDF(*SCORE_COLUMNS).write.mode(
        "overwrite"
    ).options(**WRITE_OPTIONS).csv(path)


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported score file into `id` and `target` columns."""
    return (
        spark.read.options(**WRITE_OPTIONS)
        .schema(to_ddl(SCORE_COLUMNS))
        .csv(path)
        .toDF("id", "target")
    )


def _parse_header(header: Column) -> Column:
    """Parse a header line into column names, stripping surrounding whitespace and any byte-order mark."""
    fields = split_raw_fields(F.ltrim(header, F.lit(BYTE_ORDER_MARK)))
    return F.transform(fields, lambda field: F.trim(unquote(field), F.lit(" \t")))


def _read_single_line_records(spark: SparkSession, path: str, header: str) -> DataFrame:
    lines_df = (
        spark.read.schema(StructType().add(header, StringType()))
        .options(**RAW_LINE_READ_OPTIONS)
        .csv(path)
    )
    return lines_df.select(
        quoted_col(header).alias("record"), F.col("_metadata.file_path").alias("file")
    )


def _read_multiline_records(spark: SparkSession, path: str, header: str) -> DataFrame:
    """Read records that may span lines. A line starts inside a quoted field if an odd number of quotes precedes it.

    Each input split counts its own quotes and adds the total from preceding splits, so no task has to read a whole file.
    """
    line = F.col("line")
    split_keys = ["file", "split"]
    lines_df = spark.read.text(path, lineSep="\n").select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
    )
    lines_df = lines_df.withColumn(
        "odd", (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2
    )

    def sum_preceding_parity(partition_cols: Sequence[str], order_col: str) -> Column:
        return zero_if_null(
            F.sum("odd").over(
                Window.partitionBy(*partition_cols)
                .orderBy(order_col)
                .rowsBetween(*PRECEDING_FRAME)
            )
        )

    split_totals_df = lines_df.groupBy(*split_keys).agg(F.sum("odd").alias("odd"))
    parity_offsets_df = split_totals_df.select(
        *split_keys, sum_preceding_parity(["file"], "split").alias("carried")
    )
    is_first_line = (
        F.row_number().over(Window.partitionBy(*split_keys).orderBy("place")) == 1
    )
    annotated_df = lines_df.join(parity_offsets_df, split_keys).withColumns(
        {
            "before": F.col("carried") + sum_preceding_parity(split_keys, "place"),
            "is_header": (F.col("split") == 0) & is_first_line,
        }
    )
    is_complete_record = (F.col("before") % 2 == 0) & (F.col("odd") == 0)
    concatenated_lines = F.array_join(
        F.sort_array(F.collect_list(F.struct("split", "place", "line")))["line"], "\n"
    )
    multiline_groups = annotated_df.filter(~is_complete_record).groupBy(
        "file", F.expr("before div 2").alias("number")
    )
    records_df = (
        annotated_df.filter(is_complete_record)
        .select("file", "is_header", line)
        .unionByName(
            multiline_groups.agg(
                F.max("is_header").alias("is_header"), concatenated_lines.alias("line")
            ).drop("number")
        )
    )
    record = F.rtrim(line, F.lit("\r"))
    is_data = F.when(~F.col("is_header"), record != "").when(record == header, False)
    data_rows_df = records_df.filter(
        is_data.otherwise(_raise_parse_error(F.lit("a different header"), record))
    )
    return data_rows_df.select(record.alias("record"), "file")


def _raise_parse_error(reason: Column, text: Column) -> Column:
    return F.raise_error(
        F.concat_ws(
            "", "file", F.lit(" has "), reason, F.lit(": "), F.left(text, F.lit(200))
        )
    )
