"""Jobs that report on borrower outreach."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.functions.times import month_label
from dunlin.outreach import activity, calls, contacts, coverage, sketches, visits
from dunlin.profiles.summaries import customer_profile
from dunlin.session import run_concurrently
from dunlin.sources.inputs import read_table, read_tables
from dunlin.sources.schemas import ALL_LOGS, CALL_LOGS, DATED_LOGS, REMOTE_LOGS
from dunlin.sources.storage import resolve_output_folder


def contact_timeline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the dated logs into one sequentially numbered contact history per lead.

    Overwrites `contact_timeline` (partitioned by month) and `unplaced_contacts` (rows missing a lead or timestamp).
    """
    logs = read_tables(spark, data_dir, *DATED_LOGS)
    output = resolve_output_folder(spark, output_dir)
    timeline = contacts.build_timeline(logs).withColumn(
        "month", month_label(F.col("event_time"))
    )
    stored_timeline, _ = run_concurrently(
        spark,
        lambda: (output / "contact_timeline").write_table(timeline, ["month"]),
        lambda: (output / "unplaced_contacts").write_table(
            contacts.union_attempts(logs).filter(~contacts.is_contact())
        ),
    )
    return stored_timeline.drop("month")


def channel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report channel-to-channel transitions with the time between contacts and the follow-up success rate."""
    return contacts.channel_transitions(read_tables(spark, data_dir, *DATED_LOGS))


def recent_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each lead's contacts in the last 7, 30 and 90 days, and compute a time-decayed engagement score."""
    return activity.compute_recent_activity(read_tables(spark, data_dir, *DATED_LOGS))


def daily_channel_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's daily volume, success, new leads and exact seven-day reach."""
    return activity.daily_channel_activity(read_tables(spark, data_dir, *DATED_LOGS))


def best_call_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hour of day at which each lead answers most often."""
    return calls.best_call_hour(_read_calls(spark, data_dir))


def call_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each lead's calls up to the first answer, and its longest and current missed-call streaks."""
    return calls.call_streaks(_read_calls(spark, data_dir))


def call_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the answer rate by the number of consecutive calls a lead has previously missed."""
    return calls.call_fatigue(_read_calls(spark, data_dir))


def call_limit_breaches(
    spark: SparkSession,
    data_dir: str,
    limit: int = calls.CALL_LIMIT,
    within: timedelta = calls.CALL_LIMIT_WINDOW,
) -> DataFrame:
    """Find every timestamp at which calls to a borrower exceeded the call frequency limit."""
    return calls.call_limit_breaches(_read_calls(spark, data_dir), limit, within)


def message_before_call(
    spark: SparkSession, data_dir: str, within: timedelta = calls.MESSAGE_LEAD_TIME
) -> DataFrame:
    """Join each human call to the messages that preceded it, to assess whether they improve call outcomes."""
    return calls.message_before_call(
        **read_tables(spark, data_dir, "placed_calls", "messages"), within=within
    )


def channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate borrower counts and debt by the combination of channels used to contact them."""
    tables = read_tables(spark, data_dir, "leads", *ALL_LOGS)
    return coverage.channel_overlap(tables["leads"], tables)


def segment_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report debt, contact coverage and response rates by state and delinquency bucket."""
    tables = read_tables(spark, data_dir, "leads", *REMOTE_LOGS)
    return coverage.segment_engagement(tables["leads"], customer_profile(tables))


def dormant_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find borrowers with outstanding debt who have had no dated contact for 30 days, or none at all."""
    tables = read_tables(spark, data_dir, "leads", *ALL_LOGS)
    return coverage.dormant_leads(tables["leads"], tables)


def visit_worklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each state's largest debts whose borrowers cannot be reached remotely and have not moved."""
    tables = read_tables(spark, data_dir, "leads", *DATED_LOGS)
    return coverage.visit_worklists(tables["leads"], tables)


def distant_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find field visits logged far from the lead's usual visit location."""
    return visits.distant_visits(read_table(spark, data_dir, "field_visits"))


def visit_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent high-density grid cells into zones for planning field visits."""
    return visits.visit_zones(read_table(spark, data_dir, "field_visits"))


def approx_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct leads contacted by channel and month.

    Writes `daily_reach_sketches`, then `monthly_reach` using only those sketches.
    """
    output = resolve_output_folder(spark, output_dir)
    daily_sketches = sketches.daily_reach_sketches(
        read_tables(spark, data_dir, *DATED_LOGS)
    )
    stored_sketches = (output / "daily_reach_sketches").write_table(daily_sketches)
    return (output / "monthly_reach").write_table(
        sketches.estimate_monthly_reach(stored_sketches)
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly talk-time quantiles for answered human and bot calls."""
    return sketches.talk_time_quantiles(read_tables(spark, data_dir, *CALL_LOGS))


def approx_heavy_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: catch-all or abnormally active accounts with a disproportionate share of a log."""
    return sketches.find_heavy_hitters(read_tables(spark, data_dir, *ALL_LOGS))


def _read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return contacts.contacts(read_tables(spark, data_dir, *CALL_LOGS))
