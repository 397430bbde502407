"""Streaming results must match batch results regardless of micro-batch boundaries, arrival order or restarts."""

import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from dunlin import plans, streaming
from dunlin.errors import InputError
from dunlin.outreach.contacts import contacts
from dunlin.session import create_small_dataframe
from dunlin.sources import deliveries
from dunlin.sources.batch_store import BatchStore
from dunlin.sources.schemas import CALL_LOGS, DATED_LOGS, REMOTE_LOGS
from dunlin.sources.storage import Location
from dunlin.streaming.runner import TriggerConfig
from dunlin.streaming.sessions import SESSIONS, compute_session_changes
from tests.messy import generate_messy_tables
from tests.support import (
    Stopped,
    append_parquet_file,
    assert_same_rows,
    ts,
    get_file_mtimes,
    frame,
    get_physical_plan,
    run_sql_specification,
    to_pandas,
    write_tables,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)

STREAMS = [
    pytest.param(
        streaming.stream_customer_profile, REMOTE_LOGS, "customer_profile", id="profile"
    ),
    pytest.param(
        streaming.stream_hourly_funnel, ["messages"], "hourly_funnel", id="funnel"
    ),
    pytest.param(
        streaming.stream_latest_intent, ["callbacks"], "latest_intent", id="intent"
    ),
    pytest.param(
        streaming.stream_log_deliveries,
        ["log_files"],
        "delivery_ledger",
        id="deliveries",
    ),
    pytest.param(
        streaming.stream_contact_sessions, DATED_LOGS, "contact_sessions", id="sessions"
    ),
    pytest.param(
        streaming.stream_missed_call_followup,
        CALL_LOGS,
        "missed_call_followup",
        id="followup",
    ),
]


def append_random_split(data_dir, tables, split_index, num_splits):
    """Append one of `num_splits` random splits of each messy table to `data_dir`."""
    messy_tables = generate_messy_tables()
    for table in tables:
        random.Random(table).shuffle(messy_tables[table])
        append_parquet_file(
            data_dir, table, messy_tables[table][split_index::num_splits]
        )


def crash_at_next_commit(monkeypatch, run_stream, after_commit):
    """Simulate a crash just before the store's next commit, or just after it but before Spark commits the batch."""
    original_write_json = Location.write_json

    def failing_write_json(location, document):
        is_output = "/out/" in location.path
        if after_commit or not is_output:
            original_write_json(location, document)
        if is_output:
            raise Stopped

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(Location, "write_json", failing_write_json)
        run_stream()


def test_stream_fails_to_start_on_missing_column(spark, tmp_path):
    missing_column_df = create_small_dataframe(
        spark, [("L1", "READ")], "lead_code string, status string"
    )
    missing_column_df.write.parquet(f"{tmp_path}/messages.parquet")
    with pytest.raises(InputError, match="sent_at"):
        streaming.stream_hourly_funnel(spark, str(tmp_path))


def test_late_contact_merges_two_sessions(spark, tmp_path):
    initial_messages = [
        ("A", "sent", ts("2025-01-01 00:00")),
        ("A", "READ", ts("2025-01-01 12:00")),
    ]
    landing_dir = write_tables(
        tmp_path / "in", dict.fromkeys(DATED_LOGS, ()) | {"messages": initial_messages}
    )
    assert (
        streaming.stream_contact_sessions(
            spark, landing_dir, str(tmp_path / "out")
        ).count()
        == 2
    )
    append_parquet_file(
        landing_dir, "placed_calls", [("A", ts("2025-01-01 06:00"), "BUSY", "0")]
    )
    sessions = streaming.stream_contact_sessions(
        spark, landing_dir, str(tmp_path / "out")
    ).collect()
    assert [tuple(row) for row in sessions] == [
        ("A", ts("2025-01-01 00:00"), ts("2025-01-01 12:00"), 3, 1, 2)
    ]
    assert [
        row.contacts
        for row in spark.read.parquet(
            f"{tmp_path}/out/session_stream/sessions"
        ).collect()
    ] == [3]


def test_contacts_are_merged_into_stored_sessions_in_one_shuffle(
    spark, tmp_path, as_if_large
):
    store = BatchStore(Location(spark, str(tmp_path)))
    for sent_at in ("2025-01-02 01:00", "2025-01-01 23:00"):
        changes = compute_session_changes(
            contacts(
                {"messages": frame(spark, "messages", [("A", "READ", ts(sent_at))])}
            ),
            store,
        )
        plan = get_physical_plan(changes[SESSIONS].rows)
        assert plan.count("Exchange") == 1 and "Join" not in plan
        store.commit(changes)
    expected = [("A", ts("2025-01-01 23:00"), ts("2025-01-02 01:00"), 2, 2, 1)]
    assert [
        row[:6] for row in spark.read.parquet(f"{tmp_path}/sessions").collect()
    ] == expected


def test_extending_multi_day_session_does_not_rewrite_unrelated_partitions(
    spark, tmp_path
):
    start = ts("2025-01-01 00:00")
    step = timedelta(hours=5)
    landing_dir = write_tables(tmp_path / "in", dict.fromkeys(DATED_LOGS, ()))
    append_parquet_file(
        landing_dir, "messages", [("B", "sent", ts("2025-03-01 12:00"))]
    )
    sessions_dir = tmp_path / "out/session_stream/sessions"
    unrelated_mtimes = []
    for step_indices in (range(1, 4), range(4, 30), [0, 30]):
        append_parquet_file(
            landing_dir,
            "messages",
            [("A", "sent", start + step * i) for i in step_indices],
        )
        streaming.stream_contact_sessions(spark, landing_dir, str(tmp_path / "out"))
        unrelated_mtimes.append(get_file_mtimes(sessions_dir / "part=2025-03-01"))
    assert unrelated_mtimes[0] == unrelated_mtimes[2] != {}
    sessions = spark.read.parquet(str(sessions_dir)).where("lead_code = 'A'").collect()
    assert [(row.session_start, row.session_end, row.contacts) for row in sessions] == [
        (start, start + 30 * step, 31)
    ]


def test_followup_match_is_preserved_when_previous_day_calls_arrive_late(
    spark, tmp_path
):
    calls = {
        "placed_calls": [("A", ts("2025-01-02 20:00"), "BUSY", "0")],
        "callbacks": [("A", ts("2025-01-03 08:00"), "ANSWERED", "9", None)],
    }
    landing_dir = write_tables(tmp_path / "in", calls)
    streaming.stream_missed_call_followup(spark, landing_dir, str(tmp_path / "out"))
    append_parquet_file(
        landing_dir, "placed_calls", [("A", ts("2025-01-01 09:00"), "BUSY", "0")]
    )
    actual = streaming.stream_missed_call_followup(
        spark, landing_dir, str(tmp_path / "out")
    ).orderBy("missed_at")
    assert [row.wait_seconds for row in actual.collect()] == [None, 12 * 3600]


def test_streaming_and_batch_ingestion_share_delivery_store(spark, messy_dir, tmp_path):
    landing_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    append_random_split(landing_dir, ["log_files"], 0, 2)
    plans.ingest_log_files(spark, landing_dir, output_dir)
    append_random_split(landing_dir, ["log_files"], 1, 2)
    streaming.stream_log_deliveries(spark, landing_dir, output_dir, ONE_FILE_PER_BATCH)
    stored_df = deliveries.read_stored_lines(
        BatchStore(Location(spark, output_dir) / "deliveries")
    )
    assert_same_rows(stored_df, run_sql_specification(messy_dir, "ingest_log_files"))
