"""Jobs that aggregate the contact logs by lead."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dunlin.codes import REMARK_KEYWORDS
from dunlin.profiles import incremental, snapshots, summaries
from dunlin.sources.batch_store import BatchStore
from dunlin.sources.inputs import read_table, read_tables
from dunlin.sources.schemas import ALL_LOGS, CALL_LOGS, REMOTE_LOGS
from dunlin.sources.storage import resolve_output_folder


def customer_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the four remote logs into 25 behavioural features per lead.

    Overwrites the `customer_profile` table.
    """
    profile = summaries.customer_profile(read_tables(spark, data_dir, *REMOTE_LOGS))
    return (resolve_output_folder(spark, output_dir) / "customer_profile").write_table(
        profile
    )


def five_channel_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate all five logs into an extended profile with intents, sentiment, visits and remarks.

    Overwrites the `five_channel_profile` table.
    """
    profile = summaries.five_channel_profile(read_tables(spark, data_dir, *ALL_LOGS))
    return (
        resolve_output_folder(spark, output_dir) / "five_channel_profile"
    ).write_table(profile)


def profile_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] | None = None,
) -> DataFrame:
    """Backfill point-in-time profiles for each month end, excluding contacts after the cutoff.

    Writes `profile_snapshots` partitioned by cutoff. If `cutoffs` is given, only those partitions are rebuilt.
    """
    profiles = snapshots.profile_snapshots(
        read_tables(spark, data_dir, *snapshots.SNAPSHOT_LOGS), cutoffs
    )
    table = resolve_output_folder(spark, output_dir) / "profile_snapshots"
    write = table.write_table if cutoffs is None else table.replace_partitions
    return write(profiles, ["cutoff"])


def profile_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the deliveries in `log_files` into the stored profile, one day at a time.

    The logs are read only to initialize `profile_store`. Subsequent or resumed runs merge only the files
    not yet recorded in the store's ledger. The profile is published as `profile_store/customer_profile`.
    """
    store = BatchStore(resolve_output_folder(spark, output_dir) / "profile_store")
    if store.batches() == 0:
        incremental.initialize_profile(
            read_tables(spark, data_dir, *REMOTE_LOGS), store
        )
        incremental.publish_profile(store, incremental.row_state_measures())
    incremental.apply_deliveries(read_table(spark, data_dir, "log_files"), store)
    return incremental.publish_profile(store, incremental.row_state_measures())


def message_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each lead's messages sent, delivered, read and replied to, with rates and recency."""
    return summaries.message_funnel(read_table(spark, data_dir, "messages"))


def sms_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each lead's sent and delivered SMS messages, and flag whether any were delivered."""
    return summaries.sms_delivery(read_table(spark, data_dir, "sms_receipts"))


def voice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each lead's human and bot calls side by side."""
    return summaries.voice_summary(**read_tables(spark, data_dir, *CALL_LOGS))


def bot_and_human_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time and recency of each lead's latest human call and latest bot call."""
    return summaries.bot_and_human_recency(**read_tables(spark, data_dir, *CALL_LOGS))


def transcript_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lead's intent counts and mean sentiment from bot transcripts."""
    return summaries.transcript_signals(read_table(spark, data_dir, "callbacks"))


def visit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each lead's field visits: outcomes, mean position and recency."""
    return summaries.visit_summary(read_table(spark, data_dir, "field_visits"))


def remark_flags(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = REMARK_KEYWORDS
) -> DataFrame:
    """Flag the leads whose visit remarks mention each keyword."""
    return summaries.remark_flags(read_table(spark, data_dir, "field_visits"), keywords)
