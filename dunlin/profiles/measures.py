"""Profile columns, defined as expressions over merged partial aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin import codes
from dunlin.functions.numbers import (
    count_positive,
    flag,
    zero_if_null,
    row_total,
    safe_rate,
)
from dunlin.functions.times import days_since, row_latest
from dunlin.operators.frames import alias_columns, quoted_col, union_all
from dunlin.profiles.tallies import FUNNEL_STAGES, merge_log_partials
from dunlin.sources.schemas import LEAD

Measures = dict[str, Column]

LOG_END_TIMES = "_log_ends"

# Output column names per call channel: total calls, answered calls, mean duration, max duration and answer rate.
CALL_COLUMNS = {
    "call": (
        "call_placed_total_calls",
        "call_placed_answered_calls",
        "call_placed_avg_duration",
        "call_placed_max_duration",
        "call_placed_answer_rate",
    ),
    "bot": (
        "teleco_total_callbacks",
        "teleco_answered_callbacks",
        "teleco_avg_duration",
        "teleco_max_duration",
        "teleco_callback_answer_rate",
    ),
}


def summarise(log_partials: Sequence[DataFrame], measures: Measures) -> DataFrame:
    """Merge the partial aggregates of the given logs into one row per lead and compute the measures.

    Recency is measured against each log's latest timestamp. That comes from a scalar subquery that reads only the
    timestamp columns, and that Spark prunes when no measure references it.
    """
    return summarise_merged(merge_log_partials(log_partials), measures, log_partials)


def summarise_merged(
    merged_df: DataFrame, measures: Measures, log_partials: Sequence[DataFrame] = ()
) -> DataFrame:
    """Compute measures from per-lead aggregates. Without `log_partials`, log end times also come from `merged_df`."""
    leads_df = merged_df.filter(F.col(LEAD).isNotNull())
    time_columns = [name for name in leads_df.columns if name.startswith("last_")]
    if time_columns:
        timestamped_df = union_all(
            df
            for df in log_partials or [merged_df]
            if set(time_columns) & set(df.columns)
        )
        end_times_df = timestamped_df.agg(
            F.struct(*(F.max(name).alias(name) for name in time_columns))
        )
        leads_df = leads_df.withColumn(LOG_END_TIMES, end_times_df.scalar())
    return leads_df.select(LEAD, *alias_columns(measures))


def channel_row_count(*channels: str) -> Column:
    """Return the lead's total row count across the logs of the given channels."""
    return row_total([f"{channel}_rows" for channel in channels])


def last_event_time(*channels: str) -> Column:
    """Return the lead's latest event time across the given channels, or null if there is none."""
    return row_latest([F.col(f"last_{channel}") for channel in channels])


def idle_days(*channels: str) -> Column:
    """Return whole days from the lead's latest event to the overall latest event on these channels, or null."""
    end_time = row_latest(
        [F.col(LOG_END_TIMES)[f"last_{channel}"] for channel in channels]
    )
    return days_since(last_event_time(*channels), end_time)


def message_measures() -> Measures:
    """Return message funnel counts and rates. Rates divide by sent messages, so failed ones do not dilute them."""
    sent = F.col("message_sent")
    return {
        "whatsapp_total_messages": channel_row_count("message"),
        **{
            f"whatsapp_{stage}_messages": zero_if_null(f"message_{stage}")
            for stage in FUNNEL_STAGES
        },
        "whatsapp_read_rate": safe_rate(F.col("message_read"), sent),
        "whatsapp_reply_rate": safe_rate(F.col("message_replied"), sent),
    }


def sms_measures() -> Measures:
    """Return the SMS count, delivered count and delivery rate."""
    return {
        "ai_sms_total_activities": channel_row_count("sms"),
        "ai_sms_delivered_count": zero_if_null("sms_delivered"),
        "ai_sms_delivered_rate": safe_rate(F.col("sms_delivered"), F.col("sms_rows")),
    }


def sms_flag() -> Measures:
    """Flag whether any SMS was delivered to the lead."""
    return {"sms_delivered_flag": flag(F.col("sms_delivered") > 0)}


def call_measures(channel: str) -> Measures:
    """Return the five `CALL_COLUMNS` measures for a channel. Durations include unanswered calls."""
    calls = F.col(f"{channel}_rows")
    answered = F.col(f"{channel}_answered")
    values = (
        zero_if_null(calls),
        zero_if_null(answered),
        safe_rate(F.col(f"{channel}_seconds"), calls),
        zero_if_null(f"max_{channel}_seconds"),
        safe_rate(answered, calls),
    )
    return dict(zip(CALL_COLUMNS[channel], values, strict=True))


def transcript_measures(intents: Sequence[str] = codes.INTENTS) -> Measures:
    """Return the lead's count for each intent and their mean sentiment."""
    intent_counts = counts(*(f"intent_{intent}" for intent in intents))
    return intent_counts | {
        "mean_sentiment": F.try_divide("sentiment_sum", "sentiment_rows")
    }


def visit_measures() -> Measures:
    """Return visit counts by outcome, mean coordinates and recency."""
    return {
        "total_visits": channel_row_count("visit"),
        **counts(*(f"visits_{outcome.lower()}" for outcome in codes.VISIT_OUTCOMES)),
        "mean_lat": F.try_divide("lat_sum", "located_visits"),
        "mean_lon": F.try_divide("lon_sum", "located_visits"),
        "last_visit_time": last_event_time("visit"),
        "days_since_last_visit": idle_days("visit"),
    }


def remark_measures(keywords: Sequence[str] = codes.REMARK_KEYWORDS) -> Measures:
    """Flag whether each keyword appears in any of the lead's remarks."""
    return {
        f"remark_{keyword}": zero_if_null(quoted_col(f"any_remark_{keyword}"))
        for keyword in keywords
    }


def activity_measures(channel_groups: Sequence[Sequence[str]]) -> Measures:
    """Return the lead's total interaction count and number of active channel groups."""
    group_counts = [channel_row_count(*channels) for channels in channel_groups]
    return {
        "total_interactions": row_total(group_counts),
        "number_of_active_channels": count_positive(group_counts),
    }


def counts(*names: str) -> Measures:
    """Expose aggregates as measures under the same names, replacing null with 0."""
    return {name: zero_if_null(quoted_col(name)) for name in names}
