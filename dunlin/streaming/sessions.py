"""Sessionization of outreach: group each lead's contacts into sessions separated by an inactivity gap.

Spark's `session_window` requires a watermark on a stream and drops late data. Here the stored table holds
the state, so an arbitrarily late contact can still extend a session or merge two sessions.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunlin.functions.numbers import flag
from dunlin.functions.times import seconds_between, to_interval
from dunlin.operators.running import PRECEDING_FRAME, CUMULATIVE_FRAME
from dunlin.operators.skew import route_hot_keys
from dunlin.sources.batch_store import BatchStore, Changes, StoredTable
from dunlin.sources.schemas import LEAD, LOGS

SESSION_BOUND_COLUMNS = ("session_start", "session_end")
SESSION_GAP = timedelta(hours=6)

# Sessions are partitioned by start date. The few that extend beyond the next day go to a dedicated partition.
LONG_SESSION_PARTITION = "long"
SESSIONS = StoredTable(
    "sessions",
    key=(LEAD, *SESSION_BOUND_COLUMNS),
    partition=f"if(date(session_end) > date(session_start) + 1, '{LONG_SESSION_PARTITION}', string(date(session_start)))",
)


def compute_session_changes(
    contacts: DataFrame, store: BatchStore, gap: timedelta = SESSION_GAP
) -> Changes:
    """Merge new contacts into the stored sessions of the affected partitions and return the changes."""
    partial_sessions = route_hot_keys(
        contacts,
        LEAD,
        _to_partial_sessions,
        lambda hot_df: _aggregate_by_time_bucket(_to_partial_sessions(hot_df), gap),
    )

    def merge(stored_df: DataFrame | None) -> DataFrame:
        return _merge_sessions(
            (
                partial_sessions
                if stored_df is None
                else partial_sessions.unionByName(stored_df.drop("channels"))
            ),
            gap,
        )

    return {
        SESSIONS: store.rewrite(
            SESSIONS, _get_candidate_partitions(contacts, gap), merge
        )
    }


def read_sessions(store: BatchStore) -> DataFrame:
    """Read the current sessions with their counts of contacts, contacts that reached the lead, and distinct channels."""
    return store.read(SESSIONS).drop("channel_bits")


def _merge_sessions(partial_sessions: DataFrame, gap: timedelta) -> DataFrame:
    # A hot lead has at most one new and one stored partial session per `gap` interval, regardless of its contact count.
    lead_window = Window.partitionBy(LEAD).orderBy(*SESSION_BOUND_COLUMNS)
    is_new_session = F.col("session_start") > F.max("session_end").over(
        lead_window.rowsBetween(*PRECEDING_FRAME)
    ) + to_interval(gap)
    session_index = F.sum("opens").over(lead_window.rangeBetween(*CUMULATIVE_FRAME))
    indexed_df = partial_sessions.withColumn("opens", flag(is_new_session)).withColumn(
        "session", session_index
    )
    sessions = _aggregate_sessions(indexed_df, F.col("session"))
    channel_count = F.bit_count("channel_bits").alias("channels")
    return sessions.select(
        LEAD,
        *SESSION_BOUND_COLUMNS,
        "contacts",
        "reached",
        channel_count,
        "channel_bits",
    )


def _get_candidate_partitions(contacts: DataFrame, gap: timedelta) -> DataFrame:
    """Return the partitions that may contain a session within `gap` of a contact."""
    start_date = (F.col("event_time") - to_interval(gap)).cast("date")
    end_date = (F.col("event_time") + to_interval(gap)).cast("date")
    date_ranges = contacts.select(
        start_date.alias("first"), end_date.alias("last")
    ).distinct()
    partition_dates = F.sequence(F.date_sub("first", 1), "last").cast("array<string>")
    return date_ranges.select(
        F.explode(F.array_append(partition_dates, LONG_SESSION_PARTITION))
    )


def _to_partial_sessions(contacts: DataFrame) -> DataFrame:
    """Convert each contact to a single-contact partial session."""
    channel_position = F.array_position(
        F.lit([log.channel for log in LOGS.values()]), F.col("channel")
    )
    return contacts.select(
        LEAD,
        *(F.col("event_time").alias(bound) for bound in SESSION_BOUND_COLUMNS),
        F.lit(1).cast("bigint").alias("contacts"),
        F.col("reached").cast("bigint"),
        F.call_function("shiftleft", F.lit(1), channel_position.cast("int")).alias(
            "channel_bits"
        ),
    )


def _aggregate_by_time_bucket(partial_sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate partial sessions by lead and fixed time bucket. A bucket is `gap` wide, so it cannot contain two sessions."""
    seconds = seconds_between(
        F.lit("0001-01-01").cast("timestamp_ntz"), F.col("session_start")
    )
    return _aggregate_sessions(partial_sessions, F.floor(seconds / gap.total_seconds()))


def _aggregate_sessions(partial_sessions: DataFrame, group_key: Column) -> DataFrame:
    return (
        partial_sessions.groupBy(LEAD, group_key.alias("group"))
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("contacts").alias("contacts"),
            F.sum("reached").alias("reached"),
            F.bit_or("channel_bits").alias("channel_bits"),
        )
        .drop("group")
    )
