"""Incrementally merge new deliveries into a stored profile without rereading historical logs.

The store holds each lead's partial aggregates rather than its final features. Idle days change for every lead whenever
a log's end time advances; computing them only at publish time lets a batch rewrite just the affected buckets.
"""

import uuid
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunlin.functions.numbers import zero_if_null
from dunlin.operators.frames import alias_columns, union_all
from dunlin.operators.skew import join_dimensions
from dunlin.profiles.measures import LOG_END_TIMES, Measures, summarise_merged
from dunlin.profiles.summaries import profile_measures
from dunlin.profiles.tallies import (
    merge_log_partials,
    merge_partials,
    merge_expression,
    build_remote_partials,
)
from dunlin.session import create_small_dataframe
from dunlin.sources import deliveries
from dunlin.sources.batch_store import (
    PARTITION_COLUMN,
    BatchStore,
    PartitionOverwrite,
    StoredTable,
)
from dunlin.sources.inputs import Tables
from dunlin.sources.schemas import LEAD, REMOTE_LOGS
from dunlin.sources.storage import get_shared_folder

PROFILE_AGGREGATES = StoredTable("profile_tallies", key=(LEAD,))
PUBLISHED_PROFILE = "customer_profile"
DAY = "day"
STEP = "_step"

# Called with the sorted days and their new partial aggregates by `DAY`, before the first day is committed.
BeforeDaysHook = Callable[[Sequence[date], DataFrame], None]


def initialize_profile(logs: Tables, store: BatchStore) -> None:
    """Commit the profile aggregates of the four remote logs as the first batch."""
    aggregates = _with_origin(
        merge_log_partials(build_remote_partials(logs)), delivered=False
    )
    store.commit(
        {
            PROFILE_AGGREGATES: PartitionOverwrite(
                set(), aggregates.repartition(store.part_of(PROFILE_AGGREGATES))
            )
        }
    )


def apply_deliveries(
    files: DataFrame, store: BatchStore, before_days_hook: BeforeDaysHook | None = None
) -> None:
    """Merge unprocessed files into the store, committing one batch per calendar day of `delivered_at`."""
    parsed = deliveries.parse_lines(deliveries.filter_new_files(files, store))
    staging = get_shared_folder(files.sparkSession) / f"dunlin-lines-{uuid.uuid4().hex}"
    lines = staging.write_table(
        parsed.withColumn(DAY, F.col("delivered_at").cast("date")), [DAY]
    )
    accepted = {
        feed: deliveries.select_accepted_rows(lines, feed, keep=[DAY])
        for feed in REMOTE_LOGS
    }
    partials = _with_origin(
        union_all(build_remote_partials(accepted, keep=[DAY])), delivered=True
    )

    days = sorted(day for (day,) in lines.select(DAY).distinct().collect())
    if before_days_hook:
        before_days_hook(days, partials)
    for day in days:
        daily_lines, daily_partials = (
            df.filter(F.col(DAY) == day).drop(DAY) for df in (lines, partials)
        )
        store.commit(
            {
                PROFILE_AGGREGATES: _merge_affected_buckets(store, daily_partials),
                deliveries.QUARANTINE: deliveries.select_rejected_lines(daily_lines),
                deliveries.LEDGER: deliveries.build_ledger_entries(daily_lines),
            }
        )


def read_stored_profile(store: BatchStore, extra: Measures | None = None) -> DataFrame:
    """Return the customer profile as of the store's latest batch."""
    return summarise_merged(
        store.read(PROFILE_AGGREGATES), profile_measures() | (extra or {})
    )


def publish_profile(store: BatchStore, extra: Measures | None = None) -> DataFrame:
    """Write the current profile to the `customer_profile` table in the store's folder for downstream consumers."""
    return (store.folder / PUBLISHED_PROFILE).write_table(
        read_stored_profile(store, extra)
    )


def with_daily_profiles(
    df: DataFrame,
    stored_aggregates: DataFrame,
    days: Sequence[date],
    new_partials: DataFrame,
) -> DataFrame:
    """Repeat each row with its lead's profile: from `stored_aggregates` at `STEP` 0, then after each of the `days`.

    `new_partials` holds those days' partial aggregates. The profile is null until the lead has aggregates. Regardless of
    the number of days, `df` is joined once, to one version of each lead's aggregates per day on which they changed.
    """
    calendar = create_small_dataframe(
        df.sparkSession, enumerate([None, *days]), f"{STEP} int, {DAY} date"
    )
    daily_aggregates = (
        merge_partials(new_partials, [LEAD, DAY])
        .join(F.broadcast(calendar), DAY)
        .drop(DAY)
    )
    changes = union_all(
        [stored_aggregates.withColumn(STEP, F.lit(0)), daily_aggregates]
    )
    versions = _build_aggregate_versions(
        changes.join(df.select(LEAD).distinct(), LEAD, "left_semi")
    )

    joined = join_dimensions(
        df.select(LEAD, F.struct("*").alias("row")), LEAD, derived=[versions]
    )
    steps = F.explode(
        F.sequence(zero_if_null("from_step"), F.coalesce("to_step", F.lit(len(days))))
    )
    exploded = joined.withColumn(STEP, steps).join(
        F.broadcast(_log_end_times(changes, calendar)), STEP
    )
    profile_columns = {
        name: F.when(F.col(STEP) >= F.col("since"), measure)
        for name, measure in profile_measures().items()
    }
    return exploded.select("row.*", STEP, *alias_columns(profile_columns))


def row_state_measures() -> Measures:
    """Build the `row_state` measure: "inserted" or "updated" by deliveries, or "carried" over from the initial load."""
    upsert_state = F.when(F.col("any_logged"), "updated").otherwise("inserted")
    return {
        "row_state": F.when(F.col("any_delivered"), upsert_state).otherwise("carried")
    }


def _merge_affected_buckets(
    store: BatchStore, new_partials: DataFrame
) -> PartitionOverwrite:
    """Merge `new_partials` into the affected buckets. The merge shuffle also partitions them for writing."""
    partition_expr = store.part_of(PROFILE_AGGREGATES)

    def merge(existing: DataFrame) -> DataFrame:
        partitioned = (
            union_all([existing, merge_partials(new_partials)])
            .select("*", partition_expr)
            .repartition(PARTITION_COLUMN)
        )
        return merge_partials(partitioned, [PARTITION_COLUMN, LEAD]).drop(
            PARTITION_COLUMN
        )

    return store.rewrite(PROFILE_AGGREGATES, new_partials.select(partition_expr), merge)


def _build_aggregate_versions(changes: DataFrame) -> DataFrame:
    """Return each lead's cumulative aggregates at each step that changed them (`since`), with their validity range.

    The first version's range also includes all earlier steps, so every step maps to a version.
    """
    lead_window = Window.partitionBy(LEAD).orderBy(STEP)
    step = F.col(STEP)
    return changes.select(
        LEAD,
        step.alias("since"),
        F.when(F.lag(step).over(lead_window).isNotNull(), step).alias("from_step"),
        (F.lead(step).over(lead_window) - 1).alias("to_step"),
        *(
            merge_expression(name).over(lead_window).alias(name)
            for name in changes.columns
            if name not in (LEAD, STEP)
        ),
    )


def _log_end_times(changes: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return one row per step with each log's latest timestamp across all leads as of that step."""
    time_columns = [name for name in changes.columns if name.startswith("last_")]
    latest_per_step = merge_partials(
        union_all([changes.select(STEP, *time_columns), calendar.select(STEP)]), [STEP]
    )
    running_maxes = (
        F.max(name).over(Window.orderBy(STEP)).alias(name) for name in time_columns
    )
    return latest_per_step.select(STEP, F.struct(*running_maxes).alias(LOG_END_TIMES))


def _with_origin(aggregates: DataFrame, delivered: bool) -> DataFrame:
    return aggregates.withColumns(
        {"any_logged": F.lit(not delivered), "any_delivered": F.lit(delivered)}
    )
