"""Small hand-computed cases that verify jobs independently of their SQL specifications."""

import math
from datetime import timedelta

import pytest

from dunlin import plans
from dunlin.sources.schemas import SCHEMAS
from tests.support import ts, write_tables

START = ts("2025-03-01 00:00")
ONE_MICROSECOND = timedelta(microseconds=1)


def ts_at_hour(hour):
    return START + timedelta(hours=hour)


def call(lead_code, start_time, disposition="BUSY"):
    return lead_code, start_time, disposition, "0"


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, **tables):
        return [
            tuple(row)
            for row in job(
                spark, write_tables(tmp_path, dict.fromkeys(SCHEMAS, ()) | tables)
            ).collect()
        ]

    return run_job


# In order, A's calls are: missed, missed, answered (at the same time as the second), then missed three times.
STREAK_CALLS = {
    "placed_calls": [
        call("A", ts_at_hour(1), "ANSWERED"),
        call("A", ts_at_hour(0), None),
        *[call("A", ts_at_hour(2))] * 3,
        call("B", ts_at_hour(0), "answered"),
        call("B", None, "ANSWERED"),
    ],
    "callbacks": [(*call("A", ts_at_hour(1)), None)],
}


def test_missed_call_sorts_before_answered_call_on_timestamp_tie(run):
    assert sorted(run(plans.call_streaks, **STREAK_CALLS)) == [
        ("A", 6, 3, ts_at_hour(1), 3, 3),
        ("B", 1, None, None, 1, 1),
    ]


def test_call_fatigue_buckets_calls_by_preceding_misses(run):
    assert sorted(run(plans.call_fatigue, **STREAK_CALLS)) == [
        (0, 0, 3, 0, 0),
        (1, 1, 2, 0, 0),
        (2, 3, 2, 1, 0.5),
    ]


def test_call_limit_window_excludes_call_exactly_168_hours_earlier(run):
    boundary_calls = [
        call("outside", ts_at_hour(0)),
        call("inside", ts_at_hour(0) + ONE_MICROSECOND),
    ]
    calls = boundary_calls + [
        call(lead_code, ts_at_hour(hour))
        for lead_code in ("outside", "inside")
        for hour in [5] * 5 + [168] * 2
    ]
    assert run(plans.call_limit_breaches, placed_calls=calls) == [
        ("inside", ts_at_hour(168), 2, 8, ts_at_hour(0) + ONE_MICROSECOND)
    ]


def test_72_hour_message_lookback_includes_both_bounds(run):
    messages = [
        ("A", "REPLIED", sent_at)
        for sent_at in (
            ts_at_hour(0) - ONE_MICROSECOND,
            ts_at_hour(0),
            ts_at_hour(72) + ONE_MICROSECOND,
            None,
        )
    ]
    messages += [
        ("A", "sent", ts_at_hour(72)),
        ("A", "READ", ts_at_hour(72)),
        ("B", "SENT", ts_at_hour(0)),
        (None, "READ", ts_at_hour(1)),
    ]
    calls = [
        call("A", ts_at_hour(72)),
        call("B", ts_at_hour(72)),
        call("B", ts_at_hour(72) + ONE_MICROSECOND),
        call(None, ts_at_hour(2)),
    ]
    assert set(
        run(plans.message_before_call, placed_calls=calls, messages=messages)
    ) == {
        ("A", ts_at_hour(72), "BUSY", 3, ts_at_hour(72), 3),
        ("B", ts_at_hour(72), "BUSY", 1, ts_at_hour(0), 0),
        ("B", ts_at_hour(72) + ONE_MICROSECOND, "BUSY", 0, None, None),
        (None, ts_at_hour(2), "BUSY", 0, None, None),
    }


def test_transitions_between_channels(run):
    actual = run(
        plans.channel_transitions,
        messages=[
            ("A", "sent", ts_at_hour(0)),
            ("A", "sent", ts_at_hour(0)),
            ("B", "sent", ts_at_hour(0)),
        ],
        placed_calls=[call("A", ts_at_hour(1), "ANSWERED"), call("B", ts_at_hour(2))],
        field_visits=[("A", ts_at_hour(3), "MET", None, None, None)],
    )
    assert sorted(actual) == [
        ("call", True, "visit", 1, 1, 1, 1, 7200),
        ("message", False, "call", 2, 2, 1, 2 / 3, 5400),
        ("message", False, "message", 1, 1, 0, 1 / 3, 0),
    ]


def test_drift_psi_for_categorical_and_numeric_features(run):
    actual = run(
        plans.feature_drift,
        leads=[
            ("low", 1.0, "0-30", "N"),
            ("high", 2.0, "0-30", "N"),
            ("beyond", 3.0, "0-30", "N"),
        ],
        train_examples=[(1, "low", "call", 0.0), (2, "high", "bot", 0.0)],
        test_examples=[
            (1, "low", "call"),
            (2, "low", "call"),
            (3, "high", "call"),
            (4, "beyond", "bot"),
        ],
    )
    drift = {feature: (bins, psi) for feature, bins, psi in actual}
    assert drift["state"] == (1, 0)
    assert drift["suggested_action"] == (
        2,
        pytest.approx(0.25 * math.log(1.5) + 0.25 * math.log(2)),
    )
    assert drift["total_due"] == (
        3,
        pytest.approx(0.25 * math.log(2) + 0.2499 * math.log(2500)),
    )


def test_schema_inference_falls_back_to_string_on_one_invalid_value(run):
    # The synthetic file is delivered twice. Its last line has too few fields.
    content = "n, x ,t,j\n 1,2,2025-01-01 10:00:00,3\n+2,1e2,NA,12d\n9,9\n"
    assert sorted(
        run(plans.infer_log_schemas, log_files=[(1, "messages", START, content)] * 2)
    ) == [
        ("messages", "j", 1, 0, 1, 0, 0, 1, "string"),
        ("messages", "n", 1, 0, 2, 0, 0, 0, "bigint"),
        ("messages", "t", 1, 1, 0, 0, 1, 0, "timestamp_ntz"),
        ("messages", "x", 1, 0, 1, 1, 0, 0, "double"),
    ]


def test_only_unambiguous_lead_codes_are_repaired(run):
    leads = [(code, 1.0, None, None) for code in ("L-1", "TWIN", "twin")]
    receipts = [
        (code, "DELIVERED") for code in ("L-1", " l-1", " l-1", "Twin", "L-2", None)
    ]
    assert run(plans.lead_code_repairs, leads=leads, sms_receipts=receipts) == [
        ("sms_receipts", " l-1", "L-1", 2)
    ]


def test_log_coverage_includes_empty_logs(run):
    messages = [
        ("A", "sent", ts_at_hour(0)),
        (None, "sent", ts_at_hour(5)),
        ("A", "sent", None),
    ]
    assert sorted(
        run(
            plans.log_coverage,
            messages=messages,
            placed_calls=[call("A", ts_at_hour(4))],
        )
    ) == [
        ("callbacks", 0, 0, None, None, None),
        ("field_visits", 0, 0, None, None, None),
        ("messages", 3, 2, ts_at_hour(0), ts_at_hour(5), 0),
        ("placed_calls", 1, 1, ts_at_hour(4), ts_at_hour(4), 3600),
    ]


def test_keyword_is_counted_once_per_example_of_matching_leads(run):
    remarks = [
        ("A", "Paid, PAID ok"),
        ("A", "paid"),
        ("B", "ok É"),
        ("C", None),
        (None, "lost"),
    ]
    visits = [
        (lead_code, None, None, None, None, remark) for lead_code, remark in remarks
    ]
    targets = [("A", 0.9), ("A", 0.6), ("B", 0.5), ("C", None), ("D", 1.0)]
    examples = [
        (example_id, lead_code, None, target)
        for example_id, (lead_code, target) in enumerate(targets)
    ]
    assert sorted(
        run(
            plans.remark_keyword_discovery, field_visits=visits, train_examples=examples
        )
    ) == [
        ("ok", 2, 3, 2, pytest.approx(3**-0.5)),
        ("paid", 1, 2, 2, 1),
        ("É", 1, 1, 0, pytest.approx(-(3**-0.5))),
    ]
