"""Raw CSV deliveries of the remote contact logs: one row per file, with the whole file in `content`."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.functions.csv_text import (
    BYTE_ORDER_MARK,
    FIELD_CLASSES,
    classify_field,
    parse_field,
    infer_column_type,
    split_raw_fields,
    unquote,
)
from dunlin.functions.numbers import coerce_number
from dunlin.functions.times import parse_full_time, to_interval
from dunlin.operators.frames import alias_columns, union_all
from dunlin.sources.batch_store import BatchStore, Changes, StoredTable
from dunlin.sources.schemas import CALL_LOGS, LEAD, LOGS, REMOTE_LOGS, SCHEMAS
from dunlin.sources.storage import pin

FEED_TABLES = {feed: StoredTable(feed) for feed in REMOTE_LOGS}
QUARANTINE = StoredTable("quarantine")

# Partition by file ID range so that a batch of new files reads only a few partitions.
LEDGER = StoredTable(
    "ledger", key=("file_id",), partition="pmod(file_id div 65536, {buckets})"
)

FIELDS = (LEAD, "status", "event_time", "duration", "transcript_json")
LINEAGE_COLUMNS = ("file_id", "line_no")
ACCEPTED = "ok"
REJECTION_REASONS = ("header", "shape", "time")
LATE_AFTER = timedelta(hours=24)


def build_delivery_changes(files: DataFrame, store: BatchStore) -> Changes:
    """Build the feed table, quarantine and ledger changes for files that have not been ingested yet."""
    lines = pin(parse_lines(filter_new_files(files, store)))
    accepted = {
        table: select_accepted_rows(lines, feed) for feed, table in FEED_TABLES.items()
    }
    return accepted | {
        QUARANTINE: select_rejected_lines(lines),
        LEDGER: build_ledger_entries(lines),
    }


def read_stored_lines(store: BatchStore) -> DataFrame:
    """Read all accepted and rejected lines from the store, using the common field names."""
    accepted = (
        store.read(table)
        .withColumnsRenamed(
            {column: field for field, column in _feed_columns(feed).items()}
        )
        .withColumns({"feed": F.lit(feed), "verdict": F.lit(ACCEPTED)})
        for feed, table in FEED_TABLES.items()
    )
    rejected = store.read(QUARANTINE).withColumnRenamed("reason", "verdict")
    return union_all([*accepted, rejected]).select(
        *LINEAGE_COLUMNS, "feed", "verdict", *FIELDS
    )


def filter_new_files(files: DataFrame, store: BatchStore) -> DataFrame:
    """Deduplicate files by `file_id` and drop those already in the store's ledger."""
    deduplicated = files.dropDuplicates(["file_id"])
    ledger = store.read(LEDGER, matching=files.select("file_id"))
    return (
        deduplicated if ledger is None else deduplicated.join(ledger, "file_id", "anti")
    )


def parse_lines(files: DataFrame) -> DataFrame:
    """Validate each line against its file's header and its feed's schema, and cast the fields of valid lines.

    `verdict` is the first of `REJECTION_REASONS` that applies, otherwise "ok". Accepted lines populate `FIELDS` and
    rejected lines populate `raw_text`. Line 1 has a null verdict; it is kept so that empty files are still recorded.
    """
    header, fields = F.col("header"), F.col("fields")
    declared = _by_feed({feed: F.lit(list(SCHEMAS[feed])) for feed in REMOTE_LOGS})
    is_valid_header = F.forall(
        declared,
        lambda name: F.size(F.array_remove(header, name)) == F.size(header) - 1,
    )
    positions = F.struct(
        *alias_columns(
            {
                field: F.array_position(header, _column_for(field)).cast("int") - 1
                for field in FIELDS
            }
        )
    )
    with_positions = _with_header(files).withColumn(
        "places", F.when(is_valid_header, positions)
    )

    parsed = _explode_lines(with_positions).withColumns(
        {field: parse_field(F.get(fields, F.col("places")[field])) for field in FIELDS}
    )
    event_time = parse_full_time(F.col("event_time"))
    verdict = (
        F.when(F.col("line_no") == 1, None)
        .when(F.col("places").isNull(), "header")
        .when(~_matches_header_length(), "shape")
        .when(F.col("event_time").isNotNull() & F.col("time").isNull(), "time")
        .otherwise(ACCEPTED)
    )
    validated = parsed.withColumn("time", event_time).withColumn("verdict", verdict)

    typed_columns = {field: F.col(field) for field in FIELDS} | {
        "event_time": F.col("time"),
        "duration": F.when(
            F.col("feed").isin(*CALL_LOGS), coerce_number(F.col("duration"))
        ),
    }
    is_accepted = F.col("verdict") == ACCEPTED
    return validated.select(
        *LINEAGE_COLUMNS,
        "feed",
        "delivered_at",
        "verdict",
        *(
            F.when(is_accepted, value).alias(field)
            for field, value in typed_columns.items()
        ),
        F.when(~is_accepted, F.col("line")).alias("raw_text"),
    )


def select_accepted_rows(
    lines: DataFrame, feed: str, keep: Sequence[str] = LINEAGE_COLUMNS
) -> DataFrame:
    """Select a feed's accepted lines, with the `keep` columns and the fields renamed to match the feed's schema."""
    columns = (
        F.col(field).alias(column) for field, column in _feed_columns(feed).items()
    )
    return lines.filter(
        (F.col("feed") == feed) & (F.col("verdict") == ACCEPTED)
    ).select(*keep, *columns)


def select_rejected_lines(lines: DataFrame) -> DataFrame:
    """Select the lines to quarantine, with the lineage, reason and raw text needed to locate and repair them."""
    rejected = lines.filter(F.col("verdict") != ACCEPTED)
    return rejected.select(
        *LINEAGE_COLUMNS, "feed", F.col("verdict").alias("reason"), "raw_text"
    )


def build_ledger_entries(lines: DataFrame) -> DataFrame:
    """Compute each file's accepted, rejected and late line counts and its event time range."""
    verdict = F.col("verdict")
    event_time = F.col("event_time")
    return lines.groupBy("file_id", "feed", "delivered_at").agg(
        F.count_if(verdict == ACCEPTED).alias("accepted"),
        *(
            F.count_if(verdict == reason).alias(f"bad_{reason}")
            for reason in REJECTION_REASONS
        ),
        F.count_if(event_time < F.col("delivered_at") - to_interval(LATE_AFTER)).alias(
            "late"
        ),
        F.min(event_time).alias("first_event"),
        F.max(event_time).alias("last_event"),
    )


def infer_schemas(files: DataFrame) -> DataFrame:
    """For each feed and column name, count the values by `FIELD_CLASSES` and infer a type that fits them all."""
    header = F.col("header")
    lines = _explode_lines(_with_header(files.dropDuplicates(["file_id"])))
    # Duplicate column names resolve to the first occurrence. Lines with the wrong field count yield no cells.
    cells = F.transform(
        F.array_distinct(header),
        lambda name: F.struct(
            name.alias("column_name"),
            F.element_at("fields", F.array_position(header, name).cast("int")).alias(
                "field"
            ),
        ),
    )
    fields = lines.select(
        "feed", "line_no", F.inline(F.when(_matches_header_length(), cells))
    )

    field_class = F.when(F.col("line_no") == 1, "files").otherwise(
        classify_field(F.col("value"))
    )
    classified = fields.withColumn("value", parse_field(F.col("field"))).withColumn(
        "kind", field_class
    )
    class_counts = classified.groupBy("feed", "column_name").agg(
        *(
            F.count_if(F.col("kind") == name).alias(name)
            for name in ("files", *FIELD_CLASSES)
        )
    )
    return class_counts.withColumn(
        "inferred_type", infer_column_type(without_values="string")
    )


def _with_header(files: DataFrame) -> DataFrame:
    """Replace `content` with `lines` and `header` arrays. `header` is null if line 1 is empty or malformed."""
    lines = F.split(F.regexp_replace("content", f"^{BYTE_ORDER_MARK}", ""), r"\r?\n")
    header_line = F.nullif(F.get("lines", 0), F.lit(""))
    column_names = F.transform(
        split_raw_fields(header_line), lambda field: F.trim(unquote(field))
    )
    return (
        files.withColumn("lines", lines)
        .withColumn("header", column_names)
        .drop("content")
    )


def _explode_lines(files: DataFrame) -> DataFrame:
    """Explode `lines` into rows with `line_no`, `line` and raw `fields`, dropping empty lines other than line 1."""
    lines = files.select("*", F.posexplode_outer("lines").alias("index", "line")).drop(
        "lines"
    )
    filtered = lines.filter((F.col("index") == 0) | (F.col("line") != ""))
    return filtered.withColumns(
        {"line_no": F.col("index") + 1, "fields": split_raw_fields(F.col("line"))}
    )


def _matches_header_length() -> Column:
    return F.coalesce(F.array_size("fields") == F.array_size("header"), F.lit(False))


def _feed_columns(feed: str) -> dict[str, str]:
    """Map each of the `FIELDS` present in the feed to its column name in the feed's schema."""
    log_spec = LOGS[feed]
    common_names = {log_spec.result: "status", log_spec.time: "event_time"}
    return {common_names.get(column, column): column for column in SCHEMAS[feed]}


def _column_for(field: str) -> Column:
    return _by_feed(
        {feed: F.lit(_feed_columns(feed).get(field)) for feed in REMOTE_LOGS}
    )


def _by_feed(values: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(F.col("feed") == feed, value) for feed, value in values.items())
    )
