"""Jobs that recommend and evaluate actions using success probabilities and action costs."""

from pyspark.sql import DataFrame, SparkSession

from dunlin.decisions import actions, allocation, returns
from dunlin.decisions.uplift import UpliftStudy
from dunlin.features.examples import enrich_leads
from dunlin.models.boosting import BoostedTrees
from dunlin.models.scorer import Scorer
from dunlin.models.settings import TrainingBudget, get_default_budget
from dunlin.operators.frames import require_unique
from dunlin.operators.skew import join_category_dimension
from dunlin.plans import training
from dunlin.plans.preparation import (
    TRAINING_TABLES,
    build_enriched_examples,
    prepare_model_data,
)
from dunlin.profiles.summaries import customer_profile
from dunlin.sources.inputs import Tables, read_table, read_tables
from dunlin.sources.schemas import EXAMPLE_TABLES, LEAD, REMOTE_LOGS
from dunlin.sources.storage import Location, resolve_output_folder, pin


def next_best_action(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: TrainingBudget | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every action for every lead and rank them by expected net recovery.

    Loads the model from `model_dir` if given, otherwise trains one. Overwrites `ranked_actions` and
    `next_best_action`, which holds each lead's top-ranked action.
    """
    output = resolve_output_folder(spark, output_dir)
    budget = None if model_dir else training.resolve_and_record_budget(budget, output)
    tables, leads, scorer = _prepare_leads_and_model(spark, data_dir, budget, model_dir)
    action_costs = actions.collect_action_costs(tables["action_costs"])
    ranked = (output / "ranked_actions").write_table(
        actions.rank_actions(leads, action_costs, scorer)
    )
    (output / "next_best_action").write_table(
        ranked.filter(ranked["action_rank"] == 1).drop("action_rank")
    )
    return ranked


def policy_comparison(
    spark: SparkSession,
    data_dir: str,
    budget: TrainingBudget | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compare the predicted returns of the suggested-action, best-action and single-action policies.

    Loads the model from `model_dir` if given, otherwise trains one.
    """
    examples = read_table(spark, data_dir, "test_examples")
    tables, leads, scorer = _prepare_leads_and_model(spark, data_dir, budget, model_dir)
    return actions.compare_policies(
        examples, leads, actions.collect_action_costs(tables["action_costs"]), scorer
    )


def roi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each action's expected recovery, cost and ROI over the training examples."""
    return returns.roi_report(*_read_examples_leads_and_costs(spark, data_dir))


def roi_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 95% confidence interval for each action's ROI by resampling."""
    return returns.roi_intervals(*_read_examples_leads_and_costs(spark, data_dir))


def budget_worklist(
    spark: SparkSession, data_dir: str, spend: float | None = None
) -> DataFrame:
    """Rank the profitable actions by ROI and fund them until the `spend` budget is exhausted."""
    candidates = allocation.get_profitable_actions(
        *_read_examples_leads_and_costs(spark, data_dir)
    )
    return allocation.budget_worklist(candidates, spend)


def capacity_action_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign at most one action per lead to maximise recovery under call and visit capacity constraints."""
    return allocation.allocate_by_capacity(
        allocation.get_profitable_actions(
            *_read_examples_leads_and_costs(spark, data_dir)
        )
    )


def action_success_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate success metrics by action, delinquency bucket and state, with all subtotals."""
    return returns.action_success_cube(
        *read_tables(spark, data_dir, "train_examples", "leads").values()
    )


def action_uplift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: TrainingBudget | None = None,
) -> DataFrame:
    """Estimate the per-lead uplift in payment probability of each higher-cost action relative to a message.

    Writes `average_uplift`, with each action's adjusted average effect, its confidence interval and the unadjusted
    difference in means, and `lead_uplift`, with one row per lead and higher-cost action.
    """
    tables = read_tables(spark, data_dir, *TRAINING_TABLES)
    output = resolve_output_folder(spark, output_dir)
    budget = training.resolve_and_record_budget(budget, output)
    profile = pin(customer_profile(tables))
    study = UpliftStudy.fit(
        pin(build_enriched_examples(tables, profile)), budget.tree_settings()
    )
    average_uplift = (output / "average_uplift").write_table(study.average())
    lead_uplift = study.per_lead(enrich_leads(tables["leads"], profile))
    comparison = join_category_dimension(
        lead_uplift, returns.ACTION_COLUMN, average_uplift, "inner"
    ).select(*lead_uplift.columns, "average_uplift", "std_error", "observed_difference")
    return (output / "lead_uplift").write_table(comparison)


def _read_examples_leads_and_costs(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return list(
        read_tables(spark, data_dir, "train_examples", "leads", "action_costs").values()
    )


def _prepare_leads_and_model(
    spark: SparkSession,
    data_dir: str,
    budget: TrainingBudget | None,
    model_dir: str | None,
) -> tuple[Tables, DataFrame, Scorer]:
    example_table_names = () if model_dir else EXAMPLE_TABLES
    tables = read_tables(
        spark, data_dir, "leads", "action_costs", *REMOTE_LOGS, *example_table_names
    )
    profile = customer_profile(tables)
    if model_dir:
        require_unique(tables["leads"], LEAD, "leads")
        scorer = Scorer.load(Location(spark, model_dir))
    else:
        profile = pin(profile)
        model_data = prepare_model_data(
            tables, examples=pin(build_enriched_examples(tables, profile))
        )
        scorer = Scorer(
            model_data.space,
            BoostedTrees.fit(
                model_data.train, (budget or get_default_budget()).tree_settings()
            ),
        )
    return tables, enrich_leads(tables["leads"], profile), scorer
