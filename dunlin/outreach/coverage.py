"""Contact coverage: which borrowers have and have not been contacted.

The logs are always aggregated to one row per lead before joining to the accounts, so hot keys cannot skew the joins.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunlin.codes import VISIT_SHIFTED
from dunlin.functions.numbers import finite_or_null, zero_if_null, row_total, safe_rate
from dunlin.functions.text import label_rollup_total, label_null
from dunlin.functions.times import days_since
from dunlin.operators.frames import alias_columns
from dunlin.outreach.contacts import union_attempts
from dunlin.sources.inputs import Tables
from dunlin.sources.schemas import LEAD, LOGS

DORMANT_AFTER_DAYS = 30
WORKLIST_LENGTH = 25
MIN_REMOTE_ATTEMPTS = 3


def channel_overlap(leads_df: DataFrame, logs: Tables) -> DataFrame:
    """Aggregate borrower count, interaction count and total debt by the combination of channels used."""
    channel_flags = {
        f"has_{spec.channel}": F.bool_or(F.col("channel") == spec.channel)
        for spec in LOGS.values()
    }
    channel_usage_df = (
        union_attempts(logs)
        .groupBy(LEAD)
        .agg(F.count("*").alias("rows"), *alias_columns(channel_flags))
    )
    joined_df = leads_df.join(channel_usage_df, LEAD, "left").fillna(
        False, list(channel_flags)
    )
    return joined_df.groupBy(*channel_flags).agg(
        F.count("*").alias("leads"),
        zero_if_null(F.sum("rows")).alias("interactions"),
        zero_if_null(F.sum(finite_or_null(F.col("total_due")))).alias("total_due"),
    )


def segment_engagement(leads_df: DataFrame, profile_df: DataFrame) -> DataFrame:
    """Roll up debt, coverage and response rates by state and days-past-due bucket, with state and grand totals."""
    segment_cols = ["state", "dpd_bucket"]
    joined_df = leads_df.withColumns(
        {name: label_null(name) for name in segment_cols}
    ).join(profile_df, LEAD, "left")
    total_calls = row_total(["call_placed_total_calls", "teleco_total_callbacks"])
    answered_calls = row_total(
        ["call_placed_answered_calls", "teleco_answered_callbacks"]
    )
    report_df = joined_df.rollup(*segment_cols).agg(
        F.count("*").alias("leads"),
        F.count("total_interactions").alias("contacted_leads"),
        zero_if_null(F.sum(finite_or_null(F.col("total_due")))).alias("total_due"),
        zero_if_null(F.sum("total_interactions")).alias("interactions"),
        safe_rate(
            F.sum("whatsapp_read_messages"), F.sum("whatsapp_sent_messages")
        ).alias("read_rate"),
        safe_rate(
            F.sum("ai_sms_delivered_count"), F.sum("ai_sms_total_activities")
        ).alias("sms_rate"),
        safe_rate(F.sum(answered_calls), F.sum(total_calls)).alias("answer_rate"),
        # The median keeps one counter per distinct value, and n log rows allow only sqrt(2n) distinct counts.
        F.median(zero_if_null("total_interactions")).alias("median_interactions"),
    )
    return report_df.withColumns(
        {name: label_rollup_total(name) for name in segment_cols}
    )


def dormant_leads(
    leads_df: DataFrame, logs: Tables, min_idle_days: int = DORMANT_AFTER_DAYS
) -> DataFrame:
    """Return borrowers in debt who were "never" contacted, have only "undated" attempts, or are "idle"."""
    attempts_df = union_attempts(logs)
    last_contact_df = attempts_df.groupBy(LEAD).agg(
        F.max("event_time").alias("last_contact"), F.lit(True).alias("seen")
    )
    idle_days = days_since(
        F.col("last_contact"), attempts_df.agg(F.max("event_time")).scalar()
    )
    reason = (
        F.when(F.col("seen").isNull(), "never")
        .when(F.col("last_contact").isNull(), "undated")
        .when(F.col("idle_days") >= min_idle_days, "idle")
    )
    classified_df = (
        _filter_leads_in_debt(leads_df)
        .join(last_contact_df, LEAD, "left")
        .withColumn("idle_days", idle_days)
        .withColumn("reason", reason)
    )
    return classified_df.filter(F.col("reason").isNotNull()).select(
        LEAD, "total_due", "reason", "last_contact", "idle_days"
    )


def visit_worklists(
    leads_df: DataFrame,
    logs: Tables,
    top_n: int = WORKLIST_LENGTH,
    min_attempts: int = MIN_REMOTE_ATTEMPTS,
) -> DataFrame:
    """Return each state's `top_n` borrowers by debt among those never reached by message or call.

    `logs` are the logs with timestamps. Borrowers found to have moved at their latest visit are excluded.
    """
    is_visit = F.col("channel") == "visit"
    event_time = F.col("event_time")
    history_df = (
        union_attempts(logs)
        .groupBy(LEAD)
        .agg(
            F.count_if(~is_visit).alias("attempts"),
            F.bool_or(~is_visit & F.col("reached")).alias("reached_remotely"),
            F.max(F.when(is_visit, event_time)).alias("last_visit_time"),
            F.max(
                F.when(is_visit & (F.col("result") == VISIT_SHIFTED), event_time)
            ).alias("last_found_moved"),
        )
    )
    has_moved = F.coalesce(
        F.col("last_found_moved") == F.col("last_visit_time"), F.lit(False)
    )
    unreachable_df = history_df.filter(
        (F.col("attempts") >= min_attempts) & ~F.col("reached_remotely") & ~has_moved
    )

    # Spark also applies the `row_number` filter before the shuffle, so each task sends only `top_n` rows per state.
    rank = F.row_number().over(
        Window.partitionBy("state").orderBy(F.desc("total_due"), LEAD)
    )
    ranked_df = (
        _filter_leads_in_debt(leads_df)
        .filter(F.col("state").isNotNull())
        .join(unreachable_df, LEAD)
        .withColumn("place", rank)
    )
    worklist_df = ranked_df.filter(F.col("place") <= top_n)
    return worklist_df.select(
        "state", "place", LEAD, "total_due", "attempts", "last_visit_time"
    )


def _filter_leads_in_debt(leads_df: DataFrame) -> DataFrame:
    return leads_df.filter(finite_or_null(F.col("total_due")) > 0)
