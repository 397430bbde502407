"""Match each missed human call to the first answered bot call within the follow-up window.

A stream-stream join would produce every missed/answered pair within the window and would drop late rows.
Instead, a running aggregate is computed over each batch plus the stored rows for the same leads and nearby days.
"""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.functions.times import seconds_between, to_interval
from dunlin.operators.frames import union_all
from dunlin.operators.running import with_running_aggregates_by_key, running_min
from dunlin.sources.batch_store import BatchStore, Changes, StoredTable
from dunlin.sources.schemas import LEAD
from dunlin.sources.storage import pin

MISSED_CALLS = StoredTable(
    "missed_calls", key=(LEAD, "day", "missed_at"), partition="day"
)
ANSWERS = StoredTable("answers", key=(LEAD, "day", "at"), partition="day")
FOLLOWUP_WINDOW = timedelta(hours=24)


def compute_followup_changes(
    calls: DataFrame, store: BatchStore, within: timedelta = FOLLOWUP_WINDOW
) -> Changes:
    """Return upserts for a batch of call `contacts`: new answers, and missed calls whose count or match changed."""
    is_answer = F.col("is_answer")
    event_time = F.col("event_time")
    new_events = pin(
        calls.filter(F.col("reached") == (F.col("channel") == "bot"))
        .groupBy(
            LEAD,
            event_time.cast("date").alias("day"),
            event_time.alias("at"),
            F.col("reached").alias("is_answer"),
        )
        .agg(F.count("*").alias("missed_calls"))
        .withColumns(
            {"is_new": F.lit(True), "answered_at": F.lit(None).cast("timestamp_ntz")}
        )
    )
    events = (
        _with_stored_neighbours(new_events, store, within)
        if store.batches()
        else new_events
    )

    # Sort by time descending. Missed calls come first on ties, because a matching answer must be strictly later.
    with_next_answer = with_running_aggregates_by_key(
        events,
        LEAD,
        [F.desc("at"), "is_answer"],
        weigh=new_events,
        next_answer=running_min(F.when(is_answer, F.col("at"))),
    )
    # Keep the stored match unless an earlier answer is found; it may be in a day partition that was not read.
    answered_at = F.least(
        "answered_at",
        F.when(
            F.col("next_answer") <= F.col("at") + to_interval(within),
            F.col("next_answer"),
        ),
    )
    changed = with_next_answer.filter(
        ~is_answer & (F.col("is_new") | ~answered_at.eqNullSafe(F.col("answered_at")))
    )
    missed = changed.select(
        LEAD,
        "day",
        F.col("at").alias("missed_at"),
        "missed_calls",
        answered_at.alias("answered_at"),
    )
    return {
        MISSED_CALLS: missed,
        ANSWERS: new_events.filter(is_answer).select(*ANSWERS.key),
    }


def read_followups(store: BatchStore) -> DataFrame:
    """Read missed calls per lead and timestamp, with `answered_at` and `wait_seconds` (null if unmatched)."""
    wait_seconds = seconds_between(F.col("missed_at"), F.col("answered_at"))
    return store.read(MISSED_CALLS).drop("day").withColumn("wait_seconds", wait_seconds)


def _with_stored_neighbours(
    new_events: DataFrame, store: BatchStore, within: timedelta
) -> DataFrame:
    days = math.ceil(within / timedelta(days=1))
    date_range = F.sequence(F.date_sub("day", days), F.date_add("day", days))
    lookup_keys = new_events.select(LEAD, F.explode(date_range).alias("day")).distinct()
    missed = store.read(MISSED_CALLS, matching=lookup_keys).withColumn(
        "is_answer", F.lit(False)
    )
    answers = store.read(ANSWERS, matching=lookup_keys).withColumn(
        "is_answer", F.lit(True)
    )
    events = union_all(
        [new_events, missed.withColumnRenamed("missed_at", "at"), answers]
    )
    return events.groupBy(LEAD, "day", "at", "is_answer").agg(
        F.sum("missed_calls").alias("missed_calls"),
        F.max("is_new").alias("is_new"),
        F.max("answered_at").alias("answered_at"),
    )
