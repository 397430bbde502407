"""Partial aggregates ("partials"): the mergeable sums and maxima from which every profile feature is derived.

Each log row maps to its own partials, and any set of partials can be merged. The same definitions therefore
serve full rebuilds, month-end snapshots, daily incremental updates and streaming. Merging is an aggregation,
so the map-side combine reduces skew from high-volume leads before the shuffle.

A partial's name determines how it is merged: names starting with one of `MAX_PREFIXES` use max, and all others
use sum. A partial is null for a lead that is absent from its log. Rows without a lead are aggregated under
a null key, because their timestamps still count towards the log's end time.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin import codes
from dunlin.functions.geo import has_gps_fix
from dunlin.functions.numbers import coerce_number, flag, flag_equals, flag_in
from dunlin.functions.text import has_word
from dunlin.functions.transcripts import parse_transcript, extract_sentiment
from dunlin.operators.frames import alias_columns, quoted_col, union_all
from dunlin.sources.inputs import Tables
from dunlin.sources.schemas import LEAD

PartialAggregates = dict[str, Column]

MAX_PREFIXES = ("last_", "max_", "any_")
FUNNEL_STAGES = ("sent", "delivered", "read", "replied")


def select_partials(
    log_df: DataFrame, partials: Mapping[str, Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the lead, the `keep` columns and the partial aggregates for each log row."""
    return log_df.select(LEAD, *keep, *alias_columns(partials))


def merge_expression(name: str) -> Column:
    """Return the aggregate expression (max or sum) that merges the named partial."""
    return (
        F.max(quoted_col(name))
        if name.startswith(MAX_PREFIXES)
        else F.sum(quoted_col(name))
    )


def merge_partials(df: DataFrame, by: Sequence[str] = (LEAD,)) -> DataFrame:
    """Merge partial aggregates, grouping on the `by` columns."""
    return df.groupBy(*by).agg(
        *(merge_expression(name).alias(name) for name in df.columns if name not in by)
    )


def merge_log_partials(
    log_partials: Sequence[DataFrame], by: Sequence[str] = (LEAD,)
) -> DataFrame:
    """Merge the partial aggregates of several logs without a join.

    Each log is aggregated separately first, so its shuffle carries only its own columns. The results are
    co-partitioned, which lets Spark union and merge them without another shuffle.
    """
    merged_dfs = [merge_partials(df, by) for df in log_partials]
    return (
        merge_partials(union_all(merged_dfs), by)
        if len(merged_dfs) > 1
        else merged_dfs[0]
    )


def message_partials(stages: Sequence[str] = codes.MESSAGE_STAGES) -> PartialAggregates:
    """Return the partials for the message funnel.

    A message logs only the furthest of the four `stages` it reached, so it also counts towards all earlier stages.
    """
    stage_flags = {
        f"message_{stage}": flag_in(F.col("status"), stages[i:])
        for i, stage in enumerate(FUNNEL_STAGES)
    }
    return {"message_rows": F.lit(1), **stage_flags, "last_message": F.col("sent_at")}


def sms_partials() -> PartialAggregates:
    """Return the partials for SMS receipts, which have a delivery status but no timestamp."""
    return {
        "sms_rows": F.lit(1),
        "sms_delivered": flag_equals(F.col("status"), codes.SMS_DELIVERED),
    }


def call_partials(channel: str) -> PartialAggregates:
    """Return the partials for human ("call") or bot ("bot") calls. An unparseable duration counts as 0 seconds."""
    seconds = coerce_number(F.col("duration").cast("string"))
    return {
        f"{channel}_rows": F.lit(1),
        f"{channel}_answered": flag_equals(F.col("disposition"), codes.CALL_ANSWERED),
        f"{channel}_seconds": seconds,
        f"max_{channel}_seconds": seconds,
        f"last_{channel}": F.col("start_time"),
    }


def with_transcript(callbacks: DataFrame) -> DataFrame:
    """Add the parsed `transcript` column required by `transcript_partials`."""
    return callbacks.withColumn(
        "transcript",
        parse_transcript(F.col("transcript_json"), ["intent", "sentiment"]),
    )


def transcript_partials(intents: Sequence[str] = codes.INTENTS) -> PartialAggregates:
    """Return the partials for bot call transcripts. Requires the column added by `with_transcript`."""
    transcript = F.col("transcript")
    sentiment = extract_sentiment(transcript)
    return {
        "transcripts": flag(transcript.isNotNull()),
        "unreadable": flag(transcript.isNull() & F.col("transcript_json").isNotNull()),
        **{
            f"intent_{intent}": flag_equals(transcript["intent"], intent)
            for intent in intents
        },
        "sentiment_rows": flag(sentiment.isNotNull()),
        "sentiment_sum": sentiment,
    }


def visit_partials() -> PartialAggregates:
    """Return the partials for field visits. Coordinates are included only for visits with a GPS fix."""
    has_location = has_gps_fix(F.col("lat"), F.col("lon"))
    return {
        "visit_rows": F.lit(1),
        **{
            f"visits_{outcome.lower()}": flag_equals(F.col("outcome"), outcome)
            for outcome in codes.VISIT_OUTCOMES
        },
        "located_visits": flag(has_location),
        "lat_sum": F.when(has_location, F.col("lat")),
        "lon_sum": F.when(has_location, F.col("lon")),
        "last_visit": F.col("visited_at"),
    }


def remark_partials(
    keywords: Sequence[str] = codes.REMARK_KEYWORDS,
) -> PartialAggregates:
    """Flag whether a visit's remark contains each keyword as a whole word."""
    return {
        f"any_remark_{keyword}": flag(has_word(F.col("remarks"), keyword))
        for keyword in keywords
    }


def build_remote_partials(logs: Tables, keep: Sequence[str] = ()) -> list[DataFrame]:
    """Build the partials for whichever of the message, SMS, human-call and bot-call logs are present."""
    builders = {
        "messages": message_partials,
        "sms_receipts": sms_partials,
        "placed_calls": lambda: call_partials("call"),
        "callbacks": lambda: call_partials("bot"),
    }
    return [
        select_partials(logs[name], builder(), keep)
        for name, builder in builders.items()
        if name in logs
    ]


def build_all_channel_partials(logs: Tables) -> list[DataFrame]:
    """Build the partials for all five logs, including transcripts and remarks."""
    return [
        select_partials(logs["messages"], message_partials()),
        select_partials(logs["sms_receipts"], sms_partials()),
        select_partials(logs["placed_calls"], call_partials("call")),
        select_partials(
            with_transcript(logs["callbacks"]),
            call_partials("bot") | transcript_partials(),
        ),
        select_partials(logs["field_visits"], visit_partials() | remark_partials()),
    ]
