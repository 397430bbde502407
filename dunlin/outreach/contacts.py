"""Normalize the logs to a common schema and build each lead's contact timeline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunlin.functions.times import seconds_between
from dunlin.operators.frames import union_all
from dunlin.operators.quantiles import HALF, exact_quantiles
from dunlin.operators.running import (
    with_running_aggregates_by_key,
    previous,
    row_number,
)
from dunlin.sources.inputs import Tables
from dunlin.sources.schemas import LEAD, LOGS
from dunlin.sources.storage import pin


def union_attempts(logs: Tables) -> DataFrame:
    """Union the given logs into one schema: `lead_code`, `event_time`, `channel`, `result` and `reached`.

    `reached` is true if the message was read, the call was answered or the borrower was met.
    """
    return union_all(
        logs[name].select(
            LEAD,
            (
                F.col(spec.time) if spec.time else F.lit(None).cast("timestamp_ntz")
            ).alias("event_time"),
            F.lit(spec.channel).alias("channel"),
            F.col(spec.result).alias("result"),
            F.coalesce(
                F.col(spec.result).isin(*spec.reached_results), F.lit(False)
            ).alias("reached"),
        )
        for name, spec in LOGS.items()
        if name in logs
    )


def is_contact() -> Column:
    """Check that an attempt has a non-null lead and event time, both of which a timeline requires."""
    return F.col(LEAD).isNotNull() & F.col("event_time").isNotNull()


def contacts(logs: Tables) -> DataFrame:
    """Return the `union_attempts` rows with a non-null lead and event time."""
    return union_attempts(logs).filter(is_contact())


def build_timeline(logs: Tables) -> DataFrame:
    """Return each lead's contacts with a 1-based `seq` and the whole seconds since the previous contact."""
    return _sequence_contacts(logs).select(
        LEAD, "seq", "event_time", "channel", "result", "reached", "gap_seconds"
    )


def channel_transitions(logs: Tables) -> DataFrame:
    """Summarize channel-to-channel transitions: frequency, median gap and follow-ups that reached the lead."""
    source_keys = ["from_channel", "from_reached"]
    transition_keys = [*source_keys, "to_channel"]
    prev_contact = F.col("before")
    transitions_df = pin(
        _sequence_contacts(logs)
        .filter(prev_contact.isNotNull())
        .select(
            prev_contact["channel"].alias("from_channel"),
            prev_contact["reached"].alias("from_reached"),
            F.col("channel").alias("to_channel"),
            LEAD,
            "reached",
            F.col("gap_seconds").cast("double").alias("value"),
        )
    )
    counts_df = transitions_df.groupBy(*transition_keys).agg(
        F.count("*").alias("transitions"),
        F.count_distinct(LEAD).alias("leads"),
        F.count_if("reached").alias("reached"),
    )
    share = F.col("transitions") / F.sum("transitions").over(
        Window.partitionBy(*source_keys)
    )
    return counts_df.withColumn("share", share).join(
        exact_quantiles(transitions_df, transition_keys, {"median_gap_seconds": HALF}),
        transition_keys,
    )


def _sequence_contacts(logs: Tables) -> DataFrame:
    order_by = ["event_time", "channel", "result"]
    sequenced_df = with_running_aggregates_by_key(
        contacts(logs),
        LEAD,
        order_by,
        seq=row_number(),
        before=previous(F.struct(*order_by, "reached")),
    )
    return sequenced_df.withColumn(
        "gap_seconds", seconds_between(F.col("before.event_time"), F.col("event_time"))
    )
