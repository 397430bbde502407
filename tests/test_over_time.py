"""Test point-in-time correctness: later data must never change an earlier result."""

import json
from datetime import date

import pandas as pd
import pytest
from pyspark.sql import functions as F

from dunlin import plans
from dunlin.codes import MESSAGE_STAGES
from dunlin.models.backtest import COUNTS
from dunlin.models.settings import TrainingBudget
from dunlin.operators.frames import union_all
from dunlin.profiles.incremental import DAY, STEP, with_daily_profiles
from dunlin.profiles.measures import summarise_merged
from dunlin.profiles.summaries import profile_measures
from dunlin.profiles.tallies import merge_partials, build_remote_partials
from dunlin.session import create_small_dataframe
from dunlin.sources.schemas import REMOTE_LOGS
from tests.support import (
    assert_same_rows,
    ts,
    frame,
    pairwise_auc,
    run_sql_specification,
    to_pandas,
)

BUDGET = TrainingBudget(trees=3)


def test_incremental_daily_profiles_match_full_recompute(spark, either_scale):
    days = [date(2025, 7, day) for day in (1, 2, 3, 4)]
    messages = [
        ("busy", "2025-06-01"),
        ("quiet", "2025-06-10"),
        ("busy", "2025-07-01"),
        ("closed", "2025-07-01"),
        ("late", "2025-07-03"),
        ("busy", "2025-07-03"),
        ("busy", "2025-07-03"),
        (None, "2025-07-04"),
    ]
    logs = {name: frame(spark, name, []) for name in REMOTE_LOGS}
    message_rows = [
        (lead_code, MESSAGE_STAGES[2], ts(day)) for lead_code, day in messages
    ]
    logs["messages"] = create_small_dataframe(
        spark, message_rows, "lead_code string, status string, sent_at timestamp_ntz"
    )
    partials_df = union_all(build_remote_partials(logs))
    day = F.col("last_message").cast("date")
    lead_codes = ["busy"] * 30 + ["quiet", "late", "unknown", None]
    examples_df = create_small_dataframe(
        spark, enumerate(lead_codes), "id long, lead_code string"
    )

    snapshots = [
        merge_partials(partials_df.where(day <= cutoff))
        for cutoff in (date(2025, 6, 30), *days)
    ]
    expected = union_all(
        examples_df.join(
            summarise_merged(snapshot_df, profile_measures()), "lead_code", "left"
        ).withColumn(STEP, F.lit(step))
        for step, snapshot_df in enumerate(snapshots)
    )
    actual = with_daily_profiles(
        examples_df,
        snapshots[0],
        days,
        partials_df.where(day >= days[0]).withColumn(DAY, day),
    )
    assert_same_rows(actual.select(*expected.columns), expected)


def test_call_features_use_only_strictly_earlier_contacts(
    spark, messy_dir, as_if_large
):
    contacts = run_sql_specification(messy_dir, "contacts").query("channel != 'visit'")
    expected_labels = (
        contacts.query("channel == 'call'")
        .groupby(["lead_code", "event_time"])["reached"]
        .max()
    )
    actual = to_pandas(plans.call_answer_backtest(spark, messy_dir))
    assert (
        dict(zip(zip(actual["lead_code"], actual["start_time"]), actual["label"]))
        == expected_labels.to_dict()
    )
    month_index = actual["start_time"].dt.year * 12 + actual["start_time"].dt.month
    for row in actual.itertuples():
        history = contacts[
            (contacts["lead_code"] == row.lead_code)
            & (contacts["event_time"] < row.start_time)
        ]
        reached_by_channel = (
            history.loc[history["channel"] == channel, "reached"]
            for channel in ("message", "call", "bot")
        )
        assert [getattr(row, name) for name in COUNTS] == [
            n for flags in reached_by_channel for n in (len(flags), flags.sum())
        ]
        assert row.idle_days == pytest.approx(
            (row.start_time - history["event_time"].max()).days, nan_ok=True
        )
        train_labels = actual["label"][month_index < month_index[row.Index]]
        assert (row.training_rows, pd.isna(row.score)) == (
            len(train_labels),
            train_labels.nunique() < 2,
        )


def test_call_answer_backtest_auc_is_in_expected_range(spark, medium_dir, tmp_path):
    scored_pdf = to_pandas(
        plans.call_answer_backtest(spark, medium_dir, str(tmp_path))
    ).dropna(subset="score")
    assert 0.62 <= pairwise_auc(scored_pdf["label"], scored_pdf["score"]) <= 0.85
    assert (
        pd.read_parquet(tmp_path / "monthly_auc")["auc"].count()
        == scored_pdf["start_time"].dt.month.nunique()
    )
