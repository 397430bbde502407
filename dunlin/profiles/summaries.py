"""Single-channel summaries and cross-channel profiles, each with one row per lead."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dunlin import codes
from dunlin.functions.numbers import zero_if_null
from dunlin.profiles import measures, tallies
from dunlin.profiles.measures import (
    Measures,
    idle_days,
    last_event_time,
    channel_row_count,
    summarise,
)
from dunlin.profiles.tallies import select_partials
from dunlin.sources.inputs import Tables

VOICE_CHANNELS = ("call", "bot")


def message_funnel(
    messages: DataFrame, stages: Sequence[str] = codes.MESSAGE_STAGES
) -> DataFrame:
    """Summarise messages sent, delivered, read and replied to, with rates and recency."""
    recency = {
        "whatsapp_days_since_last_message": idle_days("message"),
        "whatsapp_last_message_date": last_event_time("message"),
    }
    return summarise(
        [select_partials(messages, tallies.message_partials(stages))],
        measures.message_measures() | recency,
    )


def sms_delivery(receipts: DataFrame) -> DataFrame:
    """Summarise SMS counts and delivery rate, and flag whether any SMS was delivered."""
    return summarise(
        [select_partials(receipts, tallies.sms_partials())],
        measures.sms_measures() | measures.sms_flag(),
    )


def voice_summary(placed_calls: DataFrame, callbacks: DataFrame) -> DataFrame:
    """Summarise human and bot calls in separate columns, with a combined recency."""
    return summarise(
        tallies.build_remote_partials(
            {"placed_calls": placed_calls, "callbacks": callbacks}
        ),
        {
            **measures.call_measures("call"),
            "call_placed_last_call_date": last_event_time("call"),
            **measures.call_measures("bot"),
            "teleco_last_callback_date": last_event_time("bot"),
            "human_calls_last_interaction_date": last_event_time(*VOICE_CHANNELS),
            "human_calls_days_since_last_interaction": zero_if_null(
                idle_days(*VOICE_CHANNELS)
            ),
        },
    )


def bot_and_human_recency(placed_calls: DataFrame, callbacks: DataFrame) -> DataFrame:
    """Return the count and recency of human and bot calls, measuring recency against each log's latest timestamp."""
    return summarise(
        tallies.build_remote_partials(
            {"placed_calls": placed_calls, "callbacks": callbacks}
        ),
        {
            "human_calls": channel_row_count("call"),
            "last_human_call": last_event_time("call"),
            "days_since_last_human_call": idle_days("call"),
            "bot_calls": channel_row_count("bot"),
            "last_bot_call": last_event_time("bot"),
            "days_since_last_bot_call": idle_days("bot"),
        },
    )


def transcript_signals(
    callbacks: DataFrame, intents: Sequence[str] = codes.INTENTS
) -> DataFrame:
    """Compute intent counts and mean sentiment from bot call transcripts."""
    df = select_partials(
        tallies.with_transcript(callbacks), tallies.transcript_partials(intents)
    )
    return summarise(
        [df],
        measures.counts("transcripts", "unreadable")
        | measures.transcript_measures(intents),
    )


def visit_summary(visits: DataFrame) -> DataFrame:
    """Summarise visit outcomes, mean coordinates and recency."""
    df = select_partials(visits, tallies.visit_partials())
    return summarise(
        [df], measures.visit_measures() | measures.counts("located_visits")
    )


def remark_flags(
    visits: DataFrame, keywords: Sequence[str] = codes.REMARK_KEYWORDS
) -> DataFrame:
    """Return a 0/1 column per keyword, indicating whether any remark contains it as a whole word."""
    return summarise(
        [select_partials(visits, tallies.remark_partials(keywords))],
        measures.remark_measures(keywords),
    )


def customer_profile(logs: Tables) -> DataFrame:
    """Compute the 25 behavioural features and the last interaction time from the four remote-channel logs."""
    return summarise(tallies.build_remote_partials(logs), profile_measures())


def profile_measures() -> Measures:
    """Return the column expressions of `customer_profile`.

    Numeric features are never null: a lead that was never contacted on a channel has 0 idle days there, just like
    one contacted today, and only the counts distinguish them. Human and bot calls count as one channel.
    """
    return {
        **measures.message_measures(),
        "whatsapp_days_since_last_message": zero_if_null(idle_days("message")),
        **measures.sms_measures(),
        **measures.call_measures("call"),
        **measures.call_measures("bot"),
        "human_calls_days_since_last_interaction": zero_if_null(
            idle_days(*VOICE_CHANNELS)
        ),
        **measures.activity_measures([["message"], ["sms"], VOICE_CHANNELS]),
        "days_since_last_interaction": zero_if_null(
            idle_days("message", *VOICE_CHANNELS)
        ),
        "last_interaction_time": last_event_time("message", *VOICE_CHANNELS),
    }


def profile_feature_names() -> list[str]:
    """Return the names of the numeric columns of `customer_profile`."""
    return [name for name in profile_measures() if name != "last_interaction_time"]


def five_channel_profile(logs: Tables) -> DataFrame:
    """Build the extended profile, which adds transcripts, visits and remarks and treats bot calls as their own channel.

    Unlike in `customer_profile`, idle days are null for a lead with no event time on the channel.
    """
    timestamped_channels = ("message", *VOICE_CHANNELS, "visit")
    return summarise(
        tallies.build_all_channel_partials(logs),
        {
            **measures.message_measures(),
            "whatsapp_days_since_last_message": idle_days("message"),
            **measures.sms_flag(),
            **measures.call_measures("call"),
            "days_since_last_human_call": idle_days("call"),
            **measures.call_measures("bot"),
            "last_bot_call": last_event_time("bot"),
            "days_since_last_bot_call": idle_days("bot"),
            **measures.transcript_measures(),
            **measures.visit_measures(),
            **measures.remark_measures(),
            **measures.activity_measures(
                [[channel] for channel in ("sms", *timestamped_channels)]
            ),
            "days_since_last_interaction": idle_days(*timestamped_channels),
            "last_interaction_time": last_event_time(*timestamped_channels),
        },
    )
