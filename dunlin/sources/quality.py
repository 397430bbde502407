"""Data quality checks that count the input rows downstream steps would silently drop, zero out or miscount."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunlin.functions.numbers import finite_or_null, is_probability, parse_number
from dunlin.functions.text import ascii_upper
from dunlin.functions.times import seconds_between
from dunlin.operators.frames import union_all
from dunlin.operators.skew import join_category_dimension
from dunlin.session import create_small_dataframe
from dunlin.sources.inputs import Tables
from dunlin.sources.schemas import CALL_LOGS, EXAMPLE_TABLES, LEAD, LOGS, LogSpec

TOTAL_ROWS = "total_rows"

# Long text columns are compared by SHA-256 hash to avoid shuffling the full text.
LONG_TEXT_COLUMNS = ("transcript_json", "remarks")


def build_validation_report(tables: Tables) -> DataFrame:
    """Return one row per table and check, with the table's `total_rows` and the failure count in `bad_rows`.

    Each table is pre-aggregated by lead, so the join that finds unknown leads processes one row per lead
    and table, regardless of skew.
    """
    per_lead = {
        name: _run_example_checks(tables[name], tables["action_costs"])
        for name in EXAMPLE_TABLES
    }
    per_lead |= {
        name: _run_log_checks(tables[name], log_spec) for name, log_spec in LOGS.items()
    }
    lead_counts = union_all(
        counts.withColumn("table_name", F.lit(name))
        for name, counts in per_lead.items()
    )

    accounts = _run_account_checks(tables["leads"])
    lead = F.col(LEAD)
    joined = lead_counts.join(
        accounts.select(LEAD, F.lit(True).alias("known")), LEAD, "left"
    )
    lead_checks = {
        "null_lead": lead.isNull(),
        "unknown_lead": lead.isNotNull() & F.col("known").isNull(),
    }
    checked = joined.withColumns(
        {
            name: F.when(failed, F.col(TOTAL_ROWS))
            for name, failed in lead_checks.items()
        }
    )

    all_counts = union_all(
        [checked.drop("known"), accounts.withColumn("table_name", F.lit("leads"))]
    ).drop(LEAD)
    count_columns = [name for name in all_counts.columns if name != "table_name"]
    totals = all_counts.groupBy("table_name").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    results = totals.unpivot(["table_name", TOTAL_ROWS], None, "check_name", "bad_rows")

    # List the checks independently of the data so that empty tables still appear in the report.
    check_keys = [
        (name, check)
        for name, counts in per_lead.items()
        for check in (*_get_check_names(counts), *lead_checks)
    ]
    check_keys += [("leads", check) for check in _get_check_names(accounts)]
    checks = create_small_dataframe(
        accounts.sparkSession, check_keys, "table_name string, check_name string"
    )
    return checks.join(results, checks.columns, "left").fillna(0)


def lead_code_repairs(leads: DataFrame, tables: Tables) -> DataFrame:
    """Find unknown lead codes that match exactly one account after trimming spaces and normalizing ASCII case.

    All other joins match codes exactly, so the `affected_rows` are missing from that account's profile.
    """
    lead_codes = union_all(
        table.select(F.lit(name).alias("table_name"), LEAD)
        for name, table in tables.items()
    )
    counts = (
        lead_codes.filter(F.col(LEAD).isNotNull())
        .groupBy("table_name", LEAD)
        .agg(F.count("*").alias("affected_rows"))
    )
    normalized_code = ascii_upper(F.trim(LEAD)).alias("plain")
    accounts = leads.groupBy(normalized_code).agg(
        F.count("*").alias("accounts"), F.min(LEAD).alias("account_code")
    )
    matched = counts.select("*", normalized_code).join(
        accounts.filter(F.col("accounts") == 1), "plain"
    )
    repairs = matched.filter(F.col(LEAD) != F.col("account_code"))
    return repairs.select("table_name", LEAD, "account_code", "affected_rows")


def log_coverage(tables: Tables) -> DataFrame:
    """Return each log's event time range and its lag behind the latest event across all logs.

    Recency features are relative to each log's last event, so a stalled feed makes its leads look recently contacted.
    Empty logs are included.
    """
    time_ranges = union_all(
        log_df.select(F.col(LOGS[name].time).alias("time")).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias(TOTAL_ROWS),
            F.count("time").alias("dated_rows"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
        for name, log_df in tables.items()
    )
    latest_time = F.max("last_time").over(Window.partitionBy())
    return time_ranges.withColumn(
        "seconds_behind", seconds_between(F.col("last_time"), latest_time)
    )


def _run_log_checks(df: DataFrame, log_spec: LogSpec) -> DataFrame:
    result = F.col(log_spec.result)
    matches_normalized = ascii_upper(F.trim(result)).isin(
        [value.upper() for value in log_spec.known_results]
    )
    checks = {
        "misspelt_value": ~result.isin(*log_spec.known_results) & matches_normalized
    }
    if log_spec.time:
        checks["null_time"] = F.col(log_spec.time).isNull()
    if log_spec.table in CALL_LOGS:
        checks["bad_duration"] = parse_number(F.col("duration")).isNull()

    row_count = F.col("count")
    group_keys = (
        F.sha2(name, 256).alias(name) if name in LONG_TEXT_COLUMNS else name
        for name in df.columns
    )
    return (
        df.groupBy(*group_keys)
        .count()
        .groupBy(LEAD)
        .agg(
            F.sum(row_count).alias(TOTAL_ROWS),
            F.sum(row_count - 1).alias("repeated_row"),
            *(
                F.sum(F.when(failed, row_count)).alias(name)
                for name, failed in checks.items()
            ),
        )
    )


def _run_example_checks(examples: DataFrame, costs: DataFrame) -> DataFrame:
    known_actions = costs.select(
        "suggested_action", F.lit(True).alias("priced")
    ).distinct()
    checks = {"unknown_action": F.col("priced").isNull()}
    if "target" in examples.columns:
        checks["bad_target"] = ~is_probability(F.col("target"))
    return _count_per_lead(
        join_category_dimension(examples, "suggested_action", known_actions), checks
    )


def _run_account_checks(leads: DataFrame) -> DataFrame:
    total_due = finite_or_null(F.col("total_due"))
    counts = _count_per_lead(leads, {"bad_due": total_due.isNull() | (total_due < 0)})
    return counts.withColumn(
        "repeated_key", F.col(TOTAL_ROWS) - F.col(LEAD).isNotNull().cast("int")
    )


def _count_per_lead(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    failure_counts = (F.count_if(failed).alias(name) for name, failed in checks.items())
    return df.groupBy(LEAD).agg(F.count("*").alias(TOTAL_ROWS), *failure_counts)


def _get_check_names(counts: DataFrame) -> list[str]:
    return [name for name in counts.columns if name not in (LEAD, TOTAL_ROWS)]
