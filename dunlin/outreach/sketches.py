"""Approximate aggregations using fixed-size sketches, where an exact result would shuffle an entire log."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.codes import CALL_ANSWERED
from dunlin.functions.numbers import parse_number
from dunlin.functions.text import label_rollup_total
from dunlin.functions.times import month_label
from dunlin.operators.frames import union_all
from dunlin.outreach.contacts import contacts
from dunlin.sources.inputs import Tables
from dunlin.sources.schemas import CALL_LOGS, LEAD, LOGS

# 2^14 registers take at most 16 KB and give a standard error of 0.8%.
REACH_PRECISION = 14

TALK_TIME_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
RANK_ACCURACY = 5_000

HEAVY_HITTER_FRACTION = 0.005


def daily_reach_sketches(logs: Tables) -> DataFrame:
    """Compute the exact `contacts` count and a HyperLogLog sketch of `leads` for each channel and date."""
    daily_groups = contacts(logs).groupBy(
        "channel", F.col("event_time").cast("date").alias("contact_date")
    )
    # Hash the lead code first, because the sketch ignores empty strings.
    return daily_groups.agg(
        F.count("*").alias("contacts"),
        F.hll_sketch_agg(F.xxhash64(LEAD), REACH_PRECISION).alias("leads"),
    )


def estimate_monthly_reach(sketches_df: DataFrame) -> DataFrame:
    """Merge daily sketches into contact counts and approximate distinct leads by channel and month, with all totals."""
    report_df = (
        sketches_df.withColumn("period", month_label(F.col("contact_date")))
        .cube("channel", "period")
        .agg(
            F.sum("contacts").alias("contacts"),
            F.hll_sketch_estimate(F.hll_union_agg("leads")).alias("approx_leads"),
        )
    )
    return report_df.select(
        label_rollup_total("channel"),
        label_rollup_total("period"),
        "contacts",
        "approx_leads",
    )


def talk_time_quantiles(logs: Tables) -> DataFrame:
    """Estimate weekly quantiles of answered call duration, with relative rank error of at most 1 / `RANK_ACCURACY`.

    Unparseable and negative durations are excluded, because treating them as zero would bias the quantiles downward.
    """
    answered_df = union_all(
        logs[name]
        .filter(
            (F.col("disposition") == CALL_ANSWERED) & F.col("start_time").isNotNull()
        )
        .select(
            F.lit(LOGS[name].channel).alias("channel"),
            F.trunc(F.col("start_time").cast("date"), "week").alias("week_start"),
            parse_number(F.col("duration")).alias("seconds"),
        )
        for name in CALL_LOGS
    )
    estimates = F.percentile_approx(
        "seconds", list(TALK_TIME_QUANTILES.values()), RANK_ACCURACY
    )
    quantile_cols = (
        estimates[index].alias(name) for index, name in enumerate(TALK_TIME_QUANTILES)
    )
    weekly_groups = answered_df.filter(F.col("seconds") >= 0).groupBy(
        "channel", "week_start"
    )
    return weekly_groups.agg(F.count("*").alias("calls"), *quantile_cols)


def find_heavy_hitters(
    logs: Tables, support: float = HEAVY_HITTER_FRACTION
) -> DataFrame:
    """Find each log's heavy hitters: all leads above the `support` fraction of its rows, and none below half of that.

    Each task sketches its own rows and emits its top k = 10 / support leads. An omitted lead has under
    support / 10 of the task's rows, and the sketch error is under support / 20, so the error in `approx_rows` is
    at most support / 5 of `log_rows`, regardless of row order. Only the per-task top-k lists are shuffled.
    """
    top_k = math.ceil(10 / support)
    lead_keys_df = union_all(
        log_df.filter(F.col(LEAD).isNotNull()).select(
            F.lit(name).alias("table_name"), LEAD
        )
        for name, log_df in logs.items()
    )
    sketch = F.call_function(
        "approx_top_k", F.col(LEAD), F.lit(top_k), F.lit(6 * top_k)
    )
    partition_top_k_df = (
        lead_keys_df.withColumn("task", F.spark_partition_id())
        .groupBy("table_name", "task")
        .agg(sketch.alias("top"))
    )
    estimates_df = (
        partition_top_k_df.select("table_name", F.inline("top"))
        .groupBy("table_name", F.col("item").alias(LEAD))
        .agg(F.sum("count").alias("approx_rows"))
    )
    log_counts_df = lead_keys_df.groupBy("table_name").agg(
        F.count("*").alias("log_rows")
    )
    joined_df = estimates_df.join(F.broadcast(log_counts_df), "table_name")
    heavy_hitters_df = joined_df.filter(
        F.col("approx_rows") > 0.75 * support * F.col("log_rows")
    )
    return heavy_hitters_df.select("table_name", LEAD, "log_rows", "approx_rows")
