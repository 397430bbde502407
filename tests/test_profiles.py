from datetime import date

import pytest

from dunlin import plans
from dunlin.features.examples import enrich_examples
from dunlin.profiles import summaries
from tests.support import (
    assert_same_rows,
    ts,
    get_file_mtimes,
    frame,
    run_sql_specification,
    to_pandas,
    write_tables,
)

LOGS = {
    "messages": [
        ("A", "sent", ts("2024-01-01 10:00")),
        ("A", "DELIVERED", ts("2024-01-02 10:00")),
        ("A", "READ", ts("2024-01-03 10:00")),
        ("A", "REPLIED", ts("2024-01-08 23:00")),
        ("B", "SENT", ts("2024-01-05 12:00")),
        ("B", None, None),
        (None, "READ", ts("2024-01-10 01:00")),
    ],
    "sms_receipts": [
        ("A", "DELIVERED"),
        ("A", "FAILED"),
        *[("C", "DELIVERED")] * 3,
        ("C", "delivered"),
    ],
    "placed_calls": [
        ("A", ts("2024-01-04 09:00"), "ANSWERED", "60"),
        ("A", ts("2024-01-06 09:00"), "NO ANSWER", "junk"),
        ("D", ts("2024-01-02 09:00"), "ANSWERED", "30"),
    ],
    "callbacks": [
        ("D", ts("2024-01-07 09:00"), "BUSY", None, None),
        ("E", ts("2024-01-12 08:00"), "ANSWERED", "45.5", None),
    ],
}

# Hand-computed values for leads A to E.
EXPECTED_PROFILE = {
    "whatsapp_total_messages": [4, 2, 0, 0, 0],
    "whatsapp_sent_messages": [4, 0, 0, 0, 0],
    "whatsapp_delivered_messages": [3, 0, 0, 0, 0],
    "whatsapp_read_messages": [2, 0, 0, 0, 0],
    "whatsapp_replied_messages": [1, 0, 0, 0, 0],
    "whatsapp_read_rate": [0.5, 0, 0, 0, 0],
    "whatsapp_reply_rate": [0.25, 0, 0, 0, 0],
    "whatsapp_days_since_last_message": [1, 4, 0, 0, 0],
    "ai_sms_total_activities": [2, 0, 4, 0, 0],
    "ai_sms_delivered_count": [1, 0, 3, 0, 0],
    "ai_sms_delivered_rate": [0.5, 0, 0.75, 0, 0],
    "call_placed_total_calls": [2, 0, 0, 1, 0],
    "call_placed_answered_calls": [1, 0, 0, 1, 0],
    "call_placed_avg_duration": [30, 0, 0, 30, 0],
    "call_placed_max_duration": [60, 0, 0, 30, 0],
    "call_placed_answer_rate": [0.5, 0, 0, 1, 0],
    "teleco_total_callbacks": [0, 0, 0, 1, 1],
    "teleco_answered_callbacks": [0, 0, 0, 0, 1],
    "teleco_avg_duration": [0, 0, 0, 0, 45.5],
    "teleco_max_duration": [0, 0, 0, 0, 45.5],
    "teleco_callback_answer_rate": [0, 0, 0, 0, 1],
    "human_calls_days_since_last_interaction": [5, 0, 0, 4, 0],
    "total_interactions": [8, 2, 4, 2, 1],
    "number_of_active_channels": [3, 1, 1, 1, 1],
    "days_since_last_interaction": [3, 6, 0, 4, 0],
}


@pytest.fixture(scope="module")
def logs(spark):
    return {table: frame(spark, table, rows) for table, rows in LOGS.items()}


def test_customer_profile_matches_hand_computed_values(logs):
    profile = (
        to_pandas(summaries.customer_profile(logs)).set_index("lead_code").sort_index()
    )
    assert list(profile.index) == list("ABCDE")
    assert (
        profile.drop(columns="last_interaction_time").to_dict("list")
        == EXPECTED_PROFILE
    )


def test_lead_absent_from_logs_has_null_features(spark, logs):
    examples = frame(spark, "test_examples", [(1, "F", "call")])
    leads = frame(spark, "leads", [("F", 10.0, None, None)])
    enriched = enrich_examples(
        examples, leads, summaries.customer_profile(logs)
    ).first()
    assert enriched.total_due == 10.0
    assert {enriched[name] for name in EXPECTED_PROFILE} == {None}


def test_message_funnel_accepts_custom_stage_names(logs):
    funnel = summaries.message_funnel(
        logs["messages"], stages=["SENT", "DELIVERED", "READ", "REPLIED"]
    )
    assert dict(funnel.select("lead_code", "whatsapp_sent_messages").collect()) == {
        "A": 3,
        "B": 1,
    }


def test_remark_flags_accepts_custom_keywords(spark):
    visits = frame(
        spark,
        "field_visits",
        [("A", None, None, None, None, "Lost job; will pay Rs. 500")],
    )
    flags = summaries.remark_flags(visits, ["lost job", "rs.", "ill"]).first().asDict()
    assert flags == {
        "lead_code": "A",
        "remark_lost job": 1,
        "remark_rs.": 1,
        "remark_ill": 0,
    }


def test_customer_profile_overwrites_previous_output(spark, messy_dir, tmp_path):
    plans.customer_profile(spark, messy_dir, str(tmp_path / "out"))
    plans.customer_profile(
        spark, write_tables(tmp_path / "in", LOGS), str(tmp_path / "out")
    )
    assert spark.read.parquet(str(tmp_path / "out/customer_profile")).count() == 5


def test_snapshot_rebuild_overwrites_only_its_partition(spark, messy_dir, tmp_path):
    plans.profile_snapshots(spark, messy_dir, str(tmp_path))
    march_dir, april_dir = (
        tmp_path / f"profile_snapshots/cutoff=2025-0{month}-01" for month in (3, 4)
    )
    mtimes_before = get_file_mtimes(march_dir), get_file_mtimes(april_dir)
    rebuilt_df = plans.profile_snapshots(
        spark, messy_dir, str(tmp_path), cutoffs=[date(2025, 3, 1)]
    )
    assert get_file_mtimes(march_dir) != mtimes_before[0]
    assert get_file_mtimes(april_dir) == mtimes_before[1] != {}
    assert_same_rows(rebuilt_df, run_sql_specification(messy_dir, "profile_snapshots"))
