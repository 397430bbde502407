"""Check that approximate results stay within their documented error bounds."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from dunlin import plans
from dunlin.outreach import sketches
from dunlin.sources.schemas import LOGS
from tests.support import run_sql_specification, to_pandas


@pytest.fixture(params=["messy_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_rank_within(values, estimate, quantile, tolerance):
    assert (values < estimate).sum() <= (quantile + tolerance) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - tolerance) * len(values) - 1
    assert values.min() <= estimate <= values.max()


def test_approx_reach_is_within_five_percent(spark, data_dir):
    contacts = run_sql_specification(data_dir, "contacts").assign(
        period=lambda df: df["event_time"].dt.strftime("%Y-%m")
    )
    cube_levels = [
        {},
        {"channel": "(all)"},
        {"period": "(all)"},
        {"channel": "(all)", "period": "(all)"},
    ]
    grouped_leads = pd.concat(
        [contacts.assign(**level) for level in cube_levels]
    ).groupby(["channel", "period"])["lead_code"]
    actual = (
        to_pandas(plans.approx_reach(spark, data_dir))
        .set_index(["channel", "period"])
        .sort_index()
    )
    assert actual["contacts"].equals(grouped_leads.size())
    assert (
        (actual["approx_leads"] - grouped_leads.nunique()).abs()
        <= (0.05 * grouped_leads.nunique()).clip(lower=3)
    ).all()


def test_duration_quantiles_are_within_rank_tolerance(spark, data_dir):
    calls = (
        run_sql_specification(data_dir, "call_rows")
        .query("answered and seconds >= 0")
        .dropna(subset="start_time")
    )
    weekly_durations = calls.groupby(
        ["channel", calls["start_time"].dt.to_period("W").dt.start_time.dt.date]
    )["seconds"]
    actual = plans.approx_duration_quantiles(spark, data_dir).collect()
    assert len(actual) == weekly_durations.ngroups
    for row in actual:
        durations = weekly_durations.get_group((row.channel, row.week_start))
        assert row.calls == len(durations)
        for column, quantile in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            assert_rank_within(durations, row[column], quantile, 0.002)


def assert_heavy_leads(actual, exact_counts):
    total = exact_counts.sum()
    estimates = actual.set_index("lead_code")["approx_rows"]
    assert set(actual["log_rows"]) <= {total}
    assert (
        set(exact_counts[exact_counts > 0.005 * total].index)
        <= set(estimates.index)
        <= set(exact_counts[exact_counts >= 0.0025 * total].index)
    )
    assert ((estimates - exact_counts[estimates.index]).abs() <= 0.001 * total).all()


def test_finds_all_heavy_hitters(spark, data_dir):
    attempts = run_sql_specification(data_dir, "attempts")
    actual = to_pandas(plans.approx_heavy_leads(spark, data_dir))
    for table, log in LOGS.items():
        exact_counts = attempts[attempts["channel"] == log.channel][
            "lead_code"
        ].value_counts()
        assert_heavy_leads(actual[actual["table_name"] == table], exact_counts)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    lead_code = (
        F.when(row_id < 1600, "early")
        .when(row_id >= 298_400, "late")
        .when(row_id % 190 == 0, "thin")
        .when(row_id % 450 == 1, "light")
        .otherwise(row_id.cast("string"))
    )
    log_df = spark.range(0, 300_000, numPartitions=3).select(
        lead_code.alias("lead_code")
    )
    assert_heavy_leads(
        to_pandas(sketches.find_heavy_hitters({"log": log_df})),
        to_pandas(log_df)["lead_code"].value_counts(),
    )
