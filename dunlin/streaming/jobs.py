"""Entry points for the streaming jobs, which read the input tables and incrementally update their stores."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.features.examples import clean_numeric_columns
from dunlin.models.scorer import Scorer
from dunlin.operators.frames import require_unique, union_all
from dunlin.operators.skew import join_dimensions
from dunlin.outreach.contacts import contacts
from dunlin.profiles.incremental import PROFILE_AGGREGATES, publish_profile
from dunlin.profiles.tallies import merge_partials, build_remote_partials
from dunlin.sources import deliveries
from dunlin.sources.batch_store import BatchStore, Changes, StoredTable
from dunlin.sources.inputs import Tables, read_table, stream_table
from dunlin.sources.schemas import CALL_LOGS, DATED_LOGS, LEAD, REMOTE_LOGS
from dunlin.sources.storage import Location, resolve_output_folder
from dunlin.streaming import aggregates, followups, sessions
from dunlin.streaming.runner import TriggerConfig, run_stream

HOURLY_FUNNEL = StoredTable(
    "hourly_funnel", key=("hour_start",), partition="trunc(date(hour_start), 'month')"
)
LATEST_INTENTS = StoredTable("latest_intents", key=(LEAD,))
LEAD_FEATURES = StoredTable("lead_features", key=(LEAD,))
EXAMPLE_SCORES = StoredTable("example_scores")

DEFAULT_TRIGGER_CONFIG = TriggerConfig()


def stream_customer_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER_CONFIG,
) -> DataFrame:
    """Incrementally update each lead's profile from the four remote logs.

    Each micro-batch upserts its leads' aggregates. The profile is published to `profile_stream/customer_profile` once
    all available data is processed, or after every batch if `pace.poll_interval` is set.
    """
    store = _open_store(spark, output_dir, "profile_stream")
    lead_aggregates = merge_partials(
        union_all(
            build_remote_partials(_read_streams(spark, data_dir, pace, *REMOTE_LOGS))
        )
    )
    after_batch = publish_profile if pace.poll_interval else None
    run_stream(
        lead_aggregates,
        store,
        lambda updates: {PROFILE_AGGREGATES: updates},
        pace,
        "update",
        after_batch,
    )
    return publish_profile(store)


def stream_hourly_funnel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER_CONFIG,
) -> DataFrame:
    """Incrementally aggregate the hourly message funnel. Late receipts update the hour of their event time."""
    store = _open_store(spark, output_dir, "funnel_stream")
    funnel = aggregates.hourly_funnel(
        **_read_streams(spark, data_dir, pace, "messages")
    )
    run_stream(
        funnel, store, lambda updates: {HOURLY_FUNNEL: updates}, pace, mode="update"
    )
    return store.read(HOURLY_FUNNEL)


def stream_latest_intent(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER_CONFIG,
) -> DataFrame:
    """Update each borrower's latest intent as transcripts arrive, and return it with the amount due.

    The amount is joined at read time, so it is never stale and micro-batches do not need to scan the leads table.
    """
    store = _open_store(spark, output_dir, "intent_stream")
    leads = read_table(spark, data_dir, "leads")
    intents = aggregates.get_latest_intents(
        **_read_streams(spark, data_dir, pace, "callbacks")
    )
    run_stream(
        intents, store, lambda updates: {LATEST_INTENTS: updates}, pace, mode="update"
    )
    return aggregates.with_total_due(store.read(LATEST_INTENTS), leads)


def stream_log_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER_CONFIG,
) -> DataFrame:
    """Ingest each delivered CSV file exactly once as it arrives, and return the ledger of per-file statistics."""
    store = _open_store(spark, output_dir, "deliveries")
    files = stream_table(spark, data_dir, "log_files", pace.files_per_batch)
    run_stream(
        files, store, partial(deliveries.build_delivery_changes, store=store), pace
    )
    return store.read(deliveries.LEDGER)


def stream_contact_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER_CONFIG,
) -> DataFrame:
    """Sessionize each lead's contacts across all channels as they arrive."""
    store = _open_store(spark, output_dir, "session_stream")
    contact_stream = contacts(_read_streams(spark, data_dir, pace, *DATED_LOGS))
    run_stream(
        contact_stream,
        store,
        partial(sessions.compute_session_changes, store=store),
        pace,
    )
    return sessions.read_sessions(store)


def stream_missed_call_followup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER_CONFIG,
) -> DataFrame:
    """Match each missed human call to the first answered bot call in the next 24 hours, regardless of arrival order."""
    store = _open_store(spark, output_dir, "followup_stream")
    call_stream = contacts(_read_streams(spark, data_dir, pace, *CALL_LOGS))
    run_stream(
        call_stream,
        store,
        partial(followups.compute_followup_changes, store=store),
        pace,
    )
    return followups.read_followups(store)


def stream_score_examples(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    profile_table: str,
    output_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER_CONFIG,
) -> DataFrame:
    """Score test examples as they arrive, with a saved model and a stored customer profile."""
    store = _open_store(spark, output_dir, "score_stream")
    scorer = Scorer.load(Location(spark, model_dir))
    leads = read_table(spark, data_dir, "leads")
    require_unique(leads, LEAD, "leads")
    profile = (
        Location(spark, profile_table)
        .read_table()
        .withColumn("has_profile", F.lit(True))
    )
    # Join once and store the result bucketed by lead, so each micro-batch reads only the buckets it needs.
    feature_store = BatchStore(resolve_output_folder(spark, None))
    feature_store.commit({LEAD_FEATURES: leads.join(profile, LEAD, "full")})

    def score_batch(examples: DataFrame) -> Changes:
        features = feature_store.read(
            LEAD_FEATURES, matching=examples.select(LEAD).distinct()
        )
        scored = scorer.score(
            clean_numeric_columns(join_dimensions(examples, LEAD, features))
        )
        return {
            EXAMPLE_SCORES: scored.select(
                "id", F.col("has_profile").isNotNull().alias("has_profile"), "score"
            )
        }

    run_stream(
        stream_table(spark, data_dir, "test_examples", pace.files_per_batch),
        store,
        score_batch,
        pace,
    )
    return store.read(EXAMPLE_SCORES)


def _open_store(spark: SparkSession, output_dir: str | None, name: str) -> BatchStore:
    return BatchStore(resolve_output_folder(spark, output_dir) / name)


def _read_streams(
    spark: SparkSession, data_dir: str, pace: TriggerConfig, *tables: str
) -> Tables:
    return {
        table: stream_table(spark, data_dir, table, pace.files_per_batch)
        for table in tables
    }
