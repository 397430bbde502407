"""Jobs that ingest and validate raw input."""

from pyspark.sql import DataFrame, SparkSession

from dunlin.sources import deliveries, quality
from dunlin.sources.batch_store import BatchStore
from dunlin.sources.inputs import read_table, read_tables
from dunlin.sources.schemas import ALL_LOGS, DATED_LOGS, EXAMPLE_TABLES
from dunlin.sources.storage import resolve_output_folder


def ingest_log_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw CSV deliveries into one typed table per feed, and quarantine malformed lines.

    Skips files already ingested into the `deliveries` store. Returns all stored lines with their validation status.
    """
    store = BatchStore(resolve_output_folder(spark, output_dir) / "deliveries")
    store.commit(
        deliveries.build_delivery_changes(
            read_table(spark, data_dir, "log_files"), store
        )
    )
    return deliveries.read_stored_lines(store)


def infer_log_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV feed's column types from all their values, and count the nonconforming values."""
    return deliveries.infer_schemas(read_table(spark, data_dir, "log_files"))


def input_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the rows of each input that training would drop, zero-fill or miscount.

    Fails if a declared column is missing or has the wrong type. Writes `input_validation`.
    """
    tables = read_tables(
        spark, data_dir, *EXAMPLE_TABLES, *ALL_LOGS, "leads", "action_costs"
    )
    return (resolve_output_folder(spark, output_dir) / "input_validation").write_table(
        quality.build_validation_report(tables)
    )


def lead_code_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the mistyped lead codes in the logs and examples, each with its unambiguous account match."""
    tables = read_tables(spark, data_dir, "leads", *EXAMPLE_TABLES, *ALL_LOGS)
    return quality.lead_code_repairs(tables.pop("leads"), tables)


def log_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dated log's latest timestamp, which is the reference time for its recency features."""
    return quality.log_coverage(read_tables(spark, data_dir, *DATED_LOGS))
