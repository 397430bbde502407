import math
import random
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dunlin import plans
from dunlin.decisions import actions, allocation, returns
from dunlin.decisions.uplift import UpliftStudy
from dunlin.models.settings import TreeSettings
from dunlin.session import create_small_dataframe
from dunlin.sources.inputs import read_tables
from tests.support import assert_same_rows, frame, run_sql_specification, to_pandas

ACTION_COSTS = {"bot": 10.0, "message": 0.0, "visit": 100.0}


class FixedProbabilityModel:
    """Stub model that returns a fixed probability for each action."""

    def score(self, df, into="score"):
        probabilities = F.map_from_arrays(
            F.lit(["message", "bot", "visit"]), F.lit([0.25, 0.5, 1.0])
        )
        return df.withColumn(into, probabilities[F.col("suggested_action")])


@pytest.fixture(scope="module")
def leads(spark):
    amounts_due = {"large": 1000.0, "tied": 40.0, "credit": -5.0, "unknown": math.nan}
    return frame(
        spark,
        "leads",
        [(lead_code, amount, None, None) for lead_code, amount in amounts_due.items()],
    )


def test_actions_are_ranked_by_net_value_then_lowest_cost(leads):
    ranked_df = actions.rank_actions(leads, ACTION_COSTS, FixedProbabilityModel())
    assert ranked_df.count() == 12
    best_actions = {
        row.lead_code: (row.suggested_action, row.net)
        for row in ranked_df.where("action_rank = 1").collect()
    }
    assert (best_actions["large"], best_actions["tied"]) == (
        ("visit", 900),
        ("message", 10),
    )
    assert best_actions["credit"] == best_actions["unknown"] == ("message", 0)


def test_policy_comparison_matches_hand_computed_values(spark, leads):
    matched_rows = [("large", "bot"), ("large", "bot"), ("tied", "visit")]
    input_rows = [*matched_rows, ("tied", "letter"), ("closed", "bot"), (None, "bot")]
    examples_df = frame(
        spark, "test_examples", [(i, *example) for i, example in enumerate(input_rows)]
    )
    actual = actions.compare_policies(
        examples_df, leads, ACTION_COSTS, FixedProbabilityModel()
    ).collect()
    assert {policy: tuple(metrics) for policy, *metrics in actual} == {
        "suggested": (3, 1040, 120, 920, 920 / 120),
        "best": (3, 2010, 200, 1810, 1810 / 200),
        "always_message": (3, 510, 0, 510, 0),
        "always_bot": (3, 1020, 30, 990, 33),
        "always_visit": (3, 2040, 300, 1740, 5.8),
    }
    without_costs = actions.compare_policies(
        examples_df, leads, {}, FixedProbabilityModel()
    ).collect()
    assert sorted(map(tuple, without_costs)) == [
        ("best", 0, 0, 0, 0, 0),
        ("suggested", 0, 0, 0, 0, 0),
    ]


def test_explicit_budget_funds_worklist_in_rank_order(spark, small_dir):
    worklist = to_pandas(
        plans.budget_worklist(spark, small_dir, spend=500.0)
    ).sort_values("place")
    funded_count = worklist["funded"].sum()
    assert worklist["funded"][:funded_count].all()
    assert (
        worklist["cost"][:funded_count].sum()
        <= 500
        < worklist["cost"][: funded_count + 1].sum()
    )


def compute_optimal_net_value(candidates, max_calls, max_visits):
    """Compute the maximum total net value by dynamic programming over call and visit capacity."""
    dp = np.zeros((max_calls + 1, max_visits + 1))
    for _, lead_candidates in candidates.groupby("lead_code"):
        net_by_action = lead_candidates.groupby("suggested_action")["net"].max()
        next_dp = dp + max([0, *net_by_action.drop(["call", "visit"], errors="ignore")])
        next_dp[1:, :] = np.maximum(
            next_dp[1:, :], dp[:-1, :] + net_by_action.get("call", 0)
        )
        next_dp[:, 1:] = np.maximum(
            next_dp[:, 1:], dp[:, :-1] + net_by_action.get("visit", 0)
        )
        dp = next_dp
    return dp.max()


def validate_and_score_plan(
    plan, candidates, call_share=Fraction(1, 10), visit_share=Fraction(1, 25)
):
    """Assert that the plan is feasible and return its net value as a fraction of the optimum."""
    max_calls = math.ceil(len(plan) * call_share)
    max_visits = math.ceil(len(plan) * visit_share)
    assert (
        plan.set_index("lead_code")["candidates"]
        .sort_index()
        .equals(candidates.groupby("lead_code").size())
    )
    assert (plan["suggested_action"] == "call").sum() <= max_calls
    assert (plan["suggested_action"] == "visit").sum() <= max_visits
    selected = plan.dropna(subset="id")
    assert len(
        selected.merge(candidates, on=["lead_code", "id", "suggested_action", "net"])
    ) == len(selected)
    return plan["net"].sum() / compute_optimal_net_value(
        candidates, max_calls, max_visits
    )


@pytest.mark.parametrize(
    ("lead_count", "largest_net"),
    [(1, 9), (2, 9), (7, 1), (30, 3), (120, 4), (200, 10_000)],
)
def test_capacity_plan_is_optimal_with_many_ties(spark, lead_count, largest_net):
    rng = random.Random(lead_count)
    lead_actions = [
        (f"L{i // 3}", rng.choice(["call", "visit", "bot"]))
        for i in range(3 * lead_count)
    ]
    rows = [
        (i, *lead_action, 1.0, float(rng.randint(1, largest_net)))
        for i, lead_action in enumerate(lead_actions)
    ]
    candidates_df = create_small_dataframe(
        spark,
        rows,
        "id int, lead_code string, suggested_action string, cost double, net double",
    )
    for shares in [
        (Fraction(1, 10), Fraction(1, 25)),
        (Fraction(1, 2), Fraction(1, 3)),
    ]:
        plan = to_pandas(allocation.allocate_by_capacity(candidates_df, *shares))
        assert validate_and_score_plan(plan, to_pandas(candidates_df), *shares) == 1


def test_capacity_plan_is_near_optimal_at_low_search_precision(
    spark, medium_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr(allocation, "PRECISION", 200)
    priced_pdf = run_sql_specification(medium_dir, "priced_examples").eval(
        "net = recovery - cost"
    )
    plan = to_pandas(plans.capacity_action_plan(spark, medium_dir))
    assert (
        validate_and_score_plan(plan, priced_pdf.query("cost > 0 and net > 0")) > 0.999
    )


@pytest.mark.parametrize("folder", ["messy_dir", "medium_dir"])
def test_roi_intervals_approximate_reference_bootstrap(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    actual = to_pandas(plans.roi_intervals(spark, data_dir))
    exact_cols = ["suggested_action", "examples", "roi"]
    assert_same_rows(
        actual[exact_cols],
        run_sql_specification(data_dir, "roi_report").query("examples > 0")[exact_cols],
    )
    for action, examples in (
        run_sql_specification(data_dir, "priced_examples")
        .query("cost > 0")
        .groupby("suggested_action")
    ):
        rois = (examples["recovery"] / examples["cost"] - 1).to_numpy()
        low, high = np.percentile(
            np.random.default_rng(0).choice(rois, (4000, len(rois))).mean(axis=1),
            [2.5, 97.5],
        )
        interval = actual.set_index("suggested_action").loc[
            action, ["roi_low", "roi_high"]
        ]
        assert list(interval) == pytest.approx([low, high], abs=(high - low) / 8)


def test_roi_intervals_are_independent_of_row_order(spark, small_dir):
    examples_df, *lookup_dfs = read_tables(
        spark, small_dir, "train_examples", "leads", "action_costs"
    ).values()
    assert_same_rows(
        returns.roi_intervals(examples_df, *lookup_dfs),
        returns.roi_intervals(examples_df.repartition(5), *lookup_dfs),
    )


def test_uplift_recovers_treatment_effects_under_confounding(spark):
    rng, num_rows = np.random.default_rng(11), 6000
    overdue = rng.random(num_rows) < 0.5
    visited = rng.random(num_rows) < np.where(overdue, 0.85, 0.15)
    true_effect = np.where(overdue, 0.2, 0.0)
    examples_pdf = pd.DataFrame(
        {
            "id": np.arange(num_rows),
            "lead_code": [f"L{i}" for i in range(num_rows)],
            "suggested_action": np.where(visited, "visit", "message"),
            "dpd_bucket": np.where(overdue, "180+", "0-30"),
            "state": "North",
            "noise": rng.random(num_rows),
            "target": np.where(overdue, 0.2, 0.7)
            + visited * true_effect
            + rng.uniform(-0.1, 0.1, num_rows),
        }
    )
    train_df = spark.createDataFrame(examples_pdf)
    study = UpliftStudy.fit(train_df, TreeSettings(n_estimators=5))

    (estimate,) = study.average().collect()
    assert estimate.suggested_action == "visit"
    assert estimate.observed_difference < -0.1
    assert estimate.average_uplift == pytest.approx(true_effect.mean(), abs=0.01)
    assert (
        estimate.uplift_low
        < true_effect.mean()
        < estimate.uplift_high
        < estimate.uplift_low + 0.02
    )

    per_lead_pdf = to_pandas(
        study.per_lead(train_df.drop("id", "suggested_action", "target"))
    ).merge(examples_pdf, on="lead_code")
    uplift_by_bucket = per_lead_pdf.groupby("dpd_bucket")["uplift"].mean().to_dict()
    assert uplift_by_bucket == pytest.approx({"0-30": 0, "180+": 0.2}, abs=0.02)
