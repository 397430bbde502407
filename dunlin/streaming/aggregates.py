"""Streaming aggregations backed by Spark's state store. They also work on batch DataFrames.

No watermark is used, because late rows must always be counted. The state is one fixed-size row per key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.codes import INTENTS
from dunlin.functions.numbers import finite_or_null, safe_rate
from dunlin.functions.times import hour_start
from dunlin.functions.transcripts import parse_transcript
from dunlin.operators.frames import alias_columns
from dunlin.profiles.tallies import merge_partials, message_partials
from dunlin.sources.schemas import LEAD


def hourly_funnel(messages: DataFrame) -> DataFrame:
    """Aggregate message funnel counts and rates by hour, across all leads."""
    timestamped = messages.filter(F.col("sent_at").isNotNull())
    partials = timestamped.select(
        hour_start(F.col("sent_at")).alias("hour_start"),
        *alias_columns(message_partials()),
    )
    sent, read, replied = (
        F.col(f"message_{stage}") for stage in ("sent", "read", "replied")
    )
    return merge_partials(partials.drop("last_message"), by=["hour_start"]).select(
        "hour_start",
        F.col("message_rows").alias("total"),
        sent.alias("sent"),
        F.col("message_delivered").alias("delivered"),
        read.alias("was_read"),
        replied.alias("replied"),
        safe_rate(read, sent).alias("read_rate"),
        safe_rate(replied, sent).alias("reply_rate"),
    )


def get_latest_intents(callbacks: DataFrame) -> DataFrame:
    """Return each lead's latest tagged intent, breaking ties alphabetically, and the time of its last promise to pay.

    Tracking the latest timestamp per intent makes the result independent of arrival order.
    """
    start_time = F.col("start_time")
    intent = F.col("intent")
    valid = callbacks.filter(
        F.col(LEAD).isNotNull()
        & start_time.isNotNull()
        & F.col("transcript_json").isNotNull()
    )
    # `inline` blocks predicate pushdown, which would otherwise parse every transcript a second time.
    parsed = valid.select(
        LEAD,
        start_time,
        F.inline(F.array(parse_transcript(F.col("transcript_json"), ["intent"]))),
    )
    last_times = {name: F.col(f"last_{name}") for name in sorted(INTENTS)}
    last_time_aggs = (
        F.max(F.when(intent == name, start_time)).alias(f"last_{name}")
        for name in last_times
    )
    state = (
        parsed.filter(intent.isin(*INTENTS))
        .groupBy(LEAD)
        .agg(F.count("*").alias("tagged_calls"), *last_time_aggs)
    )
    latest_time = F.greatest(*last_times.values())
    return state.select(
        LEAD,
        F.coalesce(
            *(
                F.when(last_time == latest_time, name)
                for name, last_time in last_times.items()
            )
        ).alias("intent"),
        latest_time.alias("intent_time"),
        "tagged_calls",
        last_times["pay"].alias("last_pay_time"),
    )


def with_total_due(per_lead: DataFrame, leads: DataFrame) -> DataFrame:
    """Add each lead's `total_due`, which is null if the lead is unknown or the amount is missing or non-finite."""
    return per_lead.join(
        leads.select(LEAD, finite_or_null(F.col("total_due")).alias("total_due")),
        LEAD,
        "left",
    )
