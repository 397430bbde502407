"""Model-based action selection for each lead."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunlin.decisions.returns import ACTION_COLUMN, recoverable_amount, return_on_cost
from dunlin.models.validation import Model
from dunlin.session import create_small_dataframe
from dunlin.sources.schemas import LEAD


def collect_action_costs(costs: DataFrame) -> dict[str, float]:
    """Collect action costs to the driver. This is a config table, so it does not grow with leads or contacts."""
    return dict(sorted(costs.select(ACTION_COLUMN, "cost").collect()))


def rank_actions(
    leads: DataFrame, action_costs: Mapping[str, float], model: Model
) -> DataFrame:
    """Rank the actions in `action_costs` by expected net recovery for each enriched lead.

    Ties are broken by lowest cost.
    """
    cost_map = F.map_from_arrays(
        F.lit(list(action_costs)), F.lit(list(action_costs.values()))
    ).cast("map<string, double>")
    scored = model.score(
        leads.select("*", F.explode(cost_map).alias(ACTION_COLUMN, "cost"))
    )
    rank_window = Window.partitionBy(LEAD).orderBy(F.desc("net"), "cost", ACTION_COLUMN)
    return (
        scored.select(
            LEAD,
            ACTION_COLUMN,
            recoverable_amount(F.col("total_due")).alias("due"),
            "cost",
            "score",
        )
        .withColumn("net", F.col("score") * F.col("due") - F.col("cost"))
        .withColumn("action_rank", F.row_number().over(rank_window))
    )


def compare_policies(
    examples: DataFrame,
    leads: DataFrame,
    action_costs: Mapping[str, float],
    model: Model,
) -> DataFrame:
    """Compare the predicted returns of the suggested-action, best-action and fixed-action policies.

    Only includes examples whose lead is in the enriched `leads` and whose action is in `action_costs`. Each lead
    is scored once and weighted by its example count.
    """
    action_counts = (
        examples.filter(F.col(ACTION_COLUMN).isin(list(action_costs)))
        .groupBy(LEAD, ACTION_COLUMN)
        .count()
    )
    counts_by_lead = action_counts.groupBy(LEAD).agg(
        F.sum("count").alias("of_lead"),
        F.map_from_entries(F.collect_list(F.struct(ACTION_COLUMN, "count"))).alias(
            "of_action"
        ),
    )
    ranked = rank_actions(
        leads.join(counts_by_lead, LEAD, "semi"), action_costs, model
    ).join(counts_by_lead, LEAD)

    policy_weights = F.map_from_arrays(
        F.array(
            F.lit("suggested"), F.lit("best"), F.concat(F.lit("always_"), ACTION_COLUMN)
        ),
        F.array(
            F.try_element_at("of_action", ACTION_COLUMN),
            F.when(F.col("action_rank") == 1, F.col("of_lead")),
            "of_lead",
        ),
    )
    weight = F.col("weight")
    totals = (
        ranked.select("*", F.explode(policy_weights).alias("policy", "weight"))
        .groupBy("policy")
        .agg(
            F.sum(weight).alias("examples"),
            F.sum(weight * (F.col("score") * F.col("due"))).alias("expected_recovery"),
            F.sum(weight * F.col("cost")).alias("total_cost"),
        )
    )
    policies = ["suggested", "best", *(f"always_{action}" for action in action_costs)]
    spine = create_small_dataframe(
        examples.sparkSession, [(policy,) for policy in policies], "policy string"
    )
    recovery = F.col("expected_recovery")
    cost = F.col("total_cost")
    report = spine.join(totals, "policy", "left").fillna(0)
    return report.withColumns(
        {"net": recovery - cost, "roi": return_on_cost(recovery, cost)}
    )
