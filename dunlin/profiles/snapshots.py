"""Point-in-time profile snapshots at each month end, to avoid leaking later contacts into training data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunlin.functions.times import days_since, month_start
from dunlin.operators.frames import alias_columns, union_all
from dunlin.profiles.measures import call_measures, last_event_time, message_measures
from dunlin.profiles.tallies import (
    merge_log_partials,
    merge_expression,
    build_remote_partials,
)
from dunlin.sources.inputs import Tables
from dunlin.sources.schemas import CALL_LOGS, LEAD, LOGS

SNAPSHOT_LOGS = ("messages", *CALL_LOGS)
CHANNELS = tuple(LOGS[name].channel for name in SNAPSHOT_LOGS)


def profile_snapshots(logs: Tables, cutoffs: Sequence[date] | None = None) -> DataFrame:
    """Return one row per cutoff and lead, built only from the lead's events before that cutoff.

    A cutoff is the first day of a month; by default there is one after every month with at least one contact.
    The `SNAPSHOT_LOGS` are aggregated once, by lead and month, regardless of the number of cutoffs.
    """
    if cutoffs is not None and (
        not cutoffs or any(cutoff.day != 1 for cutoff in cutoffs)
    ):
        raise ValueError("give at least one cutoff, each the first day of a month")
    log_partials = [
        _assign_first_cutoff(df, max(cutoffs) if cutoffs else None)
        for df in build_remote_partials(logs)
    ]
    if cutoffs is None:
        cutoffs_df = union_all(
            df.select("counts_from") for df in log_partials
        ).distinct()
        cutoff_array = cutoffs_df.agg(F.collect_list("counts_from")).scalar()
    else:
        cutoff_array = F.lit(sorted(set(cutoffs)))

    # A lead has one row per active month, so each window partition is bounded by the number of months.
    keys = [LEAD, "counts_from"]
    monthly_df = merge_log_partials(log_partials, keys)
    lead_window = Window.partitionBy(LEAD).orderBy("counts_from")
    cumulative_df = monthly_df.select(
        LEAD,
        *(
            merge_expression(name).over(lead_window).alias(name)
            for name in monthly_df.columns
            if name not in keys
        ),
        "counts_from",
        F.lead("counts_from").over(lead_window).alias("outdated_at"),
    )
    applicable_cutoffs = F.filter(
        "wanted",
        lambda cutoff: (cutoff >= F.col("counts_from"))
        & F.coalesce(cutoff < F.col("outdated_at"), F.lit(True)),
    )
    exploded_df = cumulative_df.withColumn("wanted", cutoff_array).withColumn(
        "cutoff", F.explode(applicable_cutoffs)
    )
    last_interaction_time = last_event_time(*CHANNELS)
    return exploded_df.select(
        "cutoff",
        LEAD,
        *alias_columns(
            message_measures() | call_measures("call") | call_measures("bot")
        ),
        last_interaction_time.alias("last_interaction_time"),
        days_since(last_interaction_time, F.col("cutoff").cast("timestamp_ntz")).alias(
            "days_before_cutoff"
        ),
    )


def _assign_first_cutoff(partials_df: DataFrame, max_cutoff: date | None) -> DataFrame:
    """Add `counts_from`, the first cutoff that includes the row, to one log's partial aggregates.

    Rows with a null lead or event time are dropped, as are rows at or after `max_cutoff` if it is given.
    """
    (event_time,) = (
        F.col(name) for name in partials_df.columns if name.startswith("last_")
    )
    in_range = (
        event_time.isNotNull()
        if max_cutoff is None
        else event_time < F.lit(max_cutoff).cast("timestamp_ntz")
    )
    filtered_df = partials_df.filter(F.col(LEAD).isNotNull() & in_range)
    return filtered_df.withColumn(
        "counts_from", F.add_months(month_start(event_time), 1)
    )
