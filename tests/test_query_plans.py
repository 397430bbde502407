"""Check physical plan properties that cannot be verified from results on small datasets."""

import re

import pytest
from pyspark.sql import functions as F

from dunlin import plans
from dunlin.decisions import returns
from dunlin.models import boosting
from dunlin.models.validation import compute_staged_aucs
from dunlin.plans.preparation import prepare_model_data
from dunlin.profiles import summaries
from dunlin.sources import quality
from dunlin.sources.inputs import read_tables
from dunlin.sources.schemas import ALL_LOGS, SCHEMAS
from tests.support import assert_same_rows, get_physical_plan


@pytest.mark.parametrize(
    ("profile", "logs"),
    [(summaries.customer_profile, 4), (summaries.five_channel_profile, 5)],
)
def test_profile_shuffles_each_log_once_without_joins(spark, small_dir, profile, logs):
    plan = get_physical_plan(profile(read_tables(spark, small_dir, *ALL_LOGS)))
    assert plan.count("Exchange hashpartitioning") == logs
    assert "Join" not in plan
    assert "SortAggregate" not in plan


def test_customer_profile_prunes_transcript_column(spark, small_dir):
    assert "transcript_json" not in get_physical_plan(
        summaries.customer_profile(read_tables(spark, small_dir, *ALL_LOGS))
    )


def test_transcript_is_reparsed_only_if_first_parse_fails(spark, small_dir):
    plan = get_physical_plan(plans.transcript_signals(spark, small_dir))
    assert plan.count("from_json") == 2
    assert "coalesce(transform(array(from_json" in plan


def test_coverage_scans_each_log_once(spark, small_dir):
    assert (
        get_physical_plan(plans.log_coverage(spark, small_dir)).count("FileScan") == 4
    )


def test_validation_does_not_shuffle_long_text_columns(spark, small_dir):
    plan = get_physical_plan(
        quality.build_validation_report(read_tables(spark, small_dir, *SCHEMAS))
    )
    assert not re.search(r"Exchange .*(transcript_json|remarks)#", plan)


def test_action_costs_are_broadcast_regardless_of_threshold(
    spark, small_dir, as_if_large
):
    priced_df = returns.priced_examples(
        *read_tables(
            spark, small_dir, "train_examples", "leads", "action_costs"
        ).values()
    )
    assert "BroadcastHashJoin [suggested_action" in get_physical_plan(priced_df)


def test_fold_assignment_does_not_reshuffle_sorted_rows(spark, small_dir, as_if_large):
    assert "Exchange" not in get_physical_plan(plans.stratified_folds(spark, small_dir))


def test_training_examples_are_shuffled_once(spark, as_if_large, monkeypatch):
    def assign_folds(df):
        return df.withColumn("fold", F.col("id") % 5)

    input_df = spark.range(40_000).selectExpr("id * 3 as id", "id / 40000 as target")
    examples = input_df.selectExpr(
        "*", "'train' as split", "int(target > 0.5) as label", "id % 7 as amount"
    )
    monkeypatch.setattr(boosting, "pin", lambda df: df)
    model_data = prepare_model_data(
        {"train_examples": input_df}, assign_folds, examples, categories=()
    )
    # One shuffle for the examples and one for their fold assignments.
    assert get_physical_plan(model_data.train).count("Exchange") == 2

    expected = boosting.checkpoint_for_training(
        assign_folds(model_data.space.with_vector(examples)), 40_000
    )
    comparison_columns = (
        "id",
        "fold",
        F.hash("features").alias("features"),
        F.monotonically_increasing_id().alias("place"),
    )
    assert_same_rows(
        model_data.train.select(*comparison_columns),
        expected.select(*comparison_columns),
    )


def test_staged_aucs_avoid_range_partitioning(spark):
    margins = spark.range(100).selectExpr(
        "id % 5 as fold", "id % 3 as round_no", "id % 2 as label", "id / 9 as margin"
    )
    plan = get_physical_plan(compute_staged_aucs(margins))
    assert "rangepartitioning" not in plan
    assert plan.count("Exchange") == 3


def test_recent_activity_aggregates_unskewed_leads_after_one_shuffle(spark, small_dir):
    plan = get_physical_plan(plans.recent_activity_features(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "HashAggregate" not in plan.partition("Exchange hashpartitioning")[2]


def test_worklist_limit_is_applied_before_shuffle(spark, small_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(plans.visit_worklists(spark, small_dir)),
    )


@pytest.mark.parametrize(
    "job",
    [
        plans.message_funnel,
        plans.profile_snapshots,
        plans.infer_log_schemas,
        plans.dormant_leads,
        plans.daily_channel_activity,
        plans.call_limit_breaches,
        plans.message_before_call,
        plans.budget_worklist,
        plans.feature_auc,
        plans.roi_intervals,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, small_dir, as_if_large, job):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|InPandas",
        get_physical_plan(job(spark, small_dir)),
    )
