"""Call pattern analyses per lead.

Lookback windows before each call use a sweep-line algorithm rather than a range join: each row emits +1 when
it enters the window and -1 when it leaves, and a running sum gives the count inside. This takes a single
sort, even for a lead with millions of rows in every window.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.codes import MESSAGE_STAGES
from dunlin.functions.numbers import flag, zero_if_null
from dunlin.functions.times import to_interval
from dunlin.operators.frames import union_all
from dunlin.operators.running import (
    with_running_aggregates_by_key,
    running_max,
    running_min,
    running_sum,
    sum_before,
)
from dunlin.sources.schemas import LEAD

CALL_LIMIT = 7
CALL_LIMIT_WINDOW = timedelta(days=7)
MESSAGE_LEAD_TIME = timedelta(hours=72)


def best_call_hour(calls_df: DataFrame) -> DataFrame:
    """Return the hour of day in which each lead answered most often, with the overall answer rate for that hour.

    `calls_df` is the `contacts` output for the call logs. Ties are broken by fewest calls, then earliest hour.
    """
    with_hour_df = calls_df.withColumn("best_hour", F.hour("event_time"))
    hourly_counts_df = with_hour_df.groupBy(LEAD, "best_hour").agg(
        F.count("*").alias("calls"), F.count_if("reached").alias("answered")
    )
    sort_key = F.struct(-F.col("answered"), "calls", "best_hour")
    best_hour_df = (
        hourly_counts_df.filter(F.col("answered") > 0)
        .groupBy(LEAD)
        .agg(
            F.min_by(F.struct("best_hour", "calls", "answered"), sort_key).alias("best")
        )
        .select(LEAD, "best.*")
    )
    hourly_rates_df = with_hour_df.groupBy("best_hour").agg(
        F.avg(F.col("reached").cast("int")).alias("overall_rate")
    )
    answer_rate = (F.col("answered") / F.col("calls")).alias("answer_rate")
    return best_hour_df.join(F.broadcast(hourly_rates_df), "best_hour").select(
        *best_hour_df.columns, answer_rate, "overall_rate"
    )


def call_streaks(calls_df: DataFrame) -> DataFrame:
    """Compute each lead's attempts to first answer, and its longest and current missed-call streaks.

    `calls_df` is the `contacts` output for the call logs. On timestamp ties, missed calls sort before answered ones.
    """
    missed = F.col("missed")
    answer_time = F.col("answer_time")
    return (
        _missed_call_runs(calls_df)
        .groupBy(LEAD)
        .agg(
            (F.sum(missed) + F.count(answer_time)).alias("calls"),
            F.max(
                F.when((F.col("run") == 0) & answer_time.isNotNull(), missed + 1)
            ).alias("attempts_to_answer"),
            F.min(answer_time).alias("first_answer_time"),
            F.max(missed).alias("longest_miss_streak"),
            zero_if_null(F.max(F.when(answer_time.isNull(), missed))).alias(
                "current_miss_streak"
            ),
        )
    )


def call_fatigue(calls_df: DataFrame) -> DataFrame:
    """Compute the answer rate by number of consecutive preceding missed calls, to show when to stop calling.

    `calls_df` is the `contacts` output for the call logs. Buckets double in width: 0, 1, 2 to 3, 4 to 7 and so on.
    """
    missed, bucket = F.col("missed"), F.col("band")
    totals_df = (
        _missed_call_runs(calls_df)
        .groupBy(missed)
        .agg(F.count("*").alias("runs"), F.count("answer_time").alias("answered"))
    )

    # A run of m misses has one missed call after each of 0 to m - 1 misses; its answered call follows m misses.
    bucket_end = F.call_function("shiftleft", F.lit(1).cast("bigint"), bucket)
    bucketed_df = totals_df.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.length(F.bin(missed))))
    ).withColumns(
        {"misses_from": F.shiftright(bucket_end, 1), "misses_to": bucket_end - 1}
    )
    lower = F.col("misses_from")
    upper = F.col("misses_to")
    unanswered = F.sum(
        F.col("runs") * F.greatest(F.least(missed, upper + 1) - lower, F.lit(0))
    )
    answered = F.sum(F.col("answered") * flag(missed.between(lower, upper)))
    report_df = bucketed_df.groupBy(lower, upper).agg(
        (unanswered + answered).alias("calls"), answered.alias("answered")
    )
    return report_df.filter(F.col("calls") > 0).withColumn(
        "answer_rate", F.col("answered") / F.col("calls")
    )


def call_limit_breaches(
    calls_df: DataFrame, limit: int = CALL_LIMIT, within: timedelta = CALL_LIMIT_WINDOW
) -> DataFrame:
    """Return each call timestamp at which a lead had more than `limit` calls in the trailing window.

    `calls_df` is the `contacts` output for the call logs. A call exactly `within` earlier is outside the window.
    """
    start_time = F.col("start_time")
    call_count = F.col("calls_at_time")
    call_counts_df = calls_df.groupBy(
        LEAD, F.col("event_time").alias("start_time")
    ).agg(F.count("*").alias("calls_at_time"))
    # Sweep in reverse time order: a call enters at its expiry, so the last to enter is the window's earliest call.
    sweep_events = F.array(
        F.struct(
            (start_time + to_interval(within)).alias("at"),
            F.lit(False).alias("is_call"),
            call_count.alias("change"),
        ),
        F.struct(
            start_time.alias("at"),
            F.lit(True).alias("is_call"),
            (-call_count).alias("change"),
        ),
    )
    sweep_df = with_running_aggregates_by_key(
        call_counts_df.select("*", F.inline(sweep_events)),
        LEAD,
        [F.desc("at"), F.desc("is_call")],
        weigh=calls_df,
        earlier_calls=running_sum(F.col("change")),
        span_first_call=running_min(start_time),
    )
    windows_df = sweep_df.filter("is_call").withColumn(
        "calls_in_span", F.col("earlier_calls") + call_count
    )
    return windows_df.filter(F.col("calls_in_span") > limit).select(
        *call_counts_df.columns, "calls_in_span", "span_first_call"
    )


def message_before_call(
    placed_calls: DataFrame, messages: DataFrame, within: timedelta = MESSAGE_LEAD_TIME
) -> DataFrame:
    """Return each call with the lead's message count and latest message in the lookback window.

    Both window bounds are inclusive. `message_stage` ranges from 1 (sent) to 4 (replied), or is 0 for other statuses.
    """
    enter_event, call_event, exit_event = 0, 1, 2
    sent_at = F.col("sent_at")
    stage = zero_if_null(
        F.array_position(F.lit(list(MESSAGE_STAGES)), F.col("status"))
    ).cast("int")
    sweep_events = F.array(
        F.struct(sent_at.alias("at"), F.lit(enter_event).alias("kind")),
        F.struct(
            (sent_at + to_interval(within)).alias("at"), F.lit(exit_event).alias("kind")
        ),
    )
    valid_messages_df = messages.filter(F.col(LEAD).isNotNull() & sent_at.isNotNull())
    calls_df = placed_calls.select(
        LEAD,
        F.col("start_time").alias("at"),
        F.lit(call_event).alias("kind"),
        "disposition",
    )

    event_type = F.col("kind")
    sweep_df = with_running_aggregates_by_key(
        union_all(
            [
                valid_messages_df.select(
                    LEAD, F.inline(sweep_events), stage.alias("stage")
                ),
                calls_df,
            ]
        ),
        LEAD,
        ["at", "kind"],
        messages_before=running_sum(
            F.when(event_type == enter_event, 1).when(event_type == exit_event, -1)
        ),
        latest=running_max(F.when(event_type == enter_event, F.struct("at", "stage"))),
    )
    latest_message = F.when(F.col("messages_before") > 0, F.col("latest"))
    return sweep_df.filter(event_type == call_event).select(
        LEAD,
        F.col("at").alias("start_time"),
        "disposition",
        "messages_before",
        latest_message["at"].alias("message_time"),
        latest_message["stage"].alias("message_stage"),
    )


def _missed_call_runs(calls_df: DataFrame) -> DataFrame:
    """Return each lead's runs of `missed` calls, numbered from 0. A run ends at `answer_time` (null if still open)."""
    reached = F.col("reached")
    with_run_id_df = with_running_aggregates_by_key(
        calls_df.select(LEAD, "event_time", "reached"),
        LEAD,
        ["event_time", "reached"],
        run=sum_before(reached.cast("int")),
    )
    return with_run_id_df.groupBy(LEAD, "run").agg(
        F.count_if(~reached).alias("missed"),
        F.min(F.when(reached, F.col("event_time"))).alias("answer_time"),
    )
