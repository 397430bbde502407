"""Action allocation that maximizes recovery under budget or call and visit capacity constraints."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.decisions.returns import ACTION_COLUMN, priced_examples
from dunlin.functions.numbers import zero_if_null
from dunlin.operators.running import (
    with_running_aggregates,
    group_sum,
    row_number,
    running_sum,
    sum_before,
)
from dunlin.sources.schemas import LEAD
from dunlin.sources.storage import pin

BUDGET_SHARE = 0.25
CALL_SHARE = Fraction(1, 10)
VISIT_SHARE = Fraction(1, 25)

# Number of candidate split positions evaluated per search pass.
SEARCH_PROBES = 12

# Accuracy of the quantile sketch used for shadow prices. The relative rank error is at most 1 / PRECISION.
PRECISION = 10_000


def get_profitable_actions(
    examples: DataFrame, leads: DataFrame, costs: DataFrame
) -> DataFrame:
    """Return priced examples whose expected recovery exceeds their cost, with the difference in `net`."""
    priced = priced_examples(examples, leads, costs).withColumn(
        "net", F.col("recovery") - F.col("cost")
    )
    return priced.filter((F.col("cost") > 0) & (F.col("net") > 0) & ~F.isnan("net"))


def budget_worklist(candidates: DataFrame, budget: float | None = None) -> DataFrame:
    """Rank each lead's best candidate by ROI and flag rows as `funded` while the cumulative cost is within budget.

    `candidates` is the output of `get_profitable_actions`. The budget defaults to `BUDGET_SHARE` of the
    worklist's total cost.
    """
    best_per_lead = candidates.groupBy(LEAD).agg(
        _best_candidate(F.lit(True)).alias("best")
    )
    cost = F.col("cost")
    ranked = with_running_aggregates(
        best_per_lead.select(
            LEAD, "best.id", f"best.{ACTION_COLUMN}", "best.cost", "best.net"
        ),
        [],
        [(F.col("net") / cost).desc(), "id"],
        place=row_number(),
        running_cost=running_sum(cost),
        whole_cost=group_sum(cost),
    )
    budget_limit = (
        BUDGET_SHARE * F.col("whole_cost") if budget is None else F.lit(budget)
    )
    return ranked.withColumn("funded", F.col("running_cost") <= budget_limit).drop(
        "whole_cost"
    )


def allocate_by_capacity(
    candidates: DataFrame,
    call_share: Fraction = CALL_SHARE,
    visit_share: Fraction = VISIT_SHARE,
) -> DataFrame:
    """Assign at most one action per lead, with calls and visits each capped at a share of the leads.

    `candidates` is the output of `get_profitable_actions`. The gain of a capacity-constrained action is its net
    recovery above that of the lead's best unconstrained action. Leads are sorted by visit gain minus call gain,
    descending. A called lead ranked above a visited lead can swap actions with it at no loss, so some optimal
    allocation has a split position: visits go to the largest gains before it, and calls to the largest after it.
    """
    action = F.col(ACTION_COLUMN)
    options = candidates.groupBy(LEAD).agg(
        F.count("*").alias("candidates"),
        _best_candidate(action == "call").alias("call"),
        _best_candidate(action == "visit").alias("visit"),
        _best_candidate(~action.isin("call", "visit")).alias("unlimited"),
    )
    call_gain, visit_gain = (
        F.greatest(
            F.col(action_name)["net"] - zero_if_null("unlimited.net"), F.lit(0.0)
        )
        for action_name in ("call", "visit")
    )
    gains = options.withColumns(
        {
            "call_gain": call_gain,
            "visit_gain": visit_gain,
            "advantage": visit_gain - call_gain,
        }
    )
    ranked_leads = pin(
        with_running_aggregates(
            gains, [], [F.desc("advantage"), LEAD], place=sum_before(F.lit(1))
        )
    )

    num_leads = ranked_leads.count()
    max_calls = math.ceil(num_leads * call_share)
    max_visits = math.ceil(num_leads * visit_share)
    is_visit_eligible = F.col("may_visit")
    split_leads = ranked_leads.withColumn(
        "may_visit",
        F.col("place")
        < _find_split_position(ranked_leads, num_leads, max_calls, max_visits),
    )
    eligible_gains = split_leads.withColumn(
        "gain",
        F.when(is_visit_eligible, F.col("visit_gain")).otherwise(F.col("call_gain")),
    )
    ranked_by_gain = with_running_aggregates(
        eligible_gains, ["may_visit"], [F.desc("gain"), "place"], turn=row_number()
    )

    is_allocated = (F.col("gain") > 0) & (
        F.col("turn") <= F.when(is_visit_eligible, max_visits).otherwise(max_calls)
    )
    chosen = (
        F.when(is_allocated & is_visit_eligible, F.col("visit"))
        .when(is_allocated, F.col("call"))
        .otherwise(F.col("unlimited"))
    )
    return ranked_by_gain.withColumn("chosen", chosen).select(
        LEAD,
        "candidates",
        "chosen.id",
        f"chosen.{ACTION_COLUMN}",
        zero_if_null("chosen.net").alias("net"),
    )


def _best_candidate(condition: Column) -> Column:
    """Build an aggregate that selects the matching candidate with the highest `net`, breaking ties by lowest id."""
    return F.min(
        F.when(
            condition,
            F.struct(
                (-F.col("net")).alias("order"), "id", ACTION_COLUMN, "cost", "net"
            ),
        )
    )


def _find_split_position(
    ranked_leads: DataFrame, leads: int, max_calls: int, max_visits: int
) -> int:
    """Find the position of the first lead that is worth more in the call group than in the visit group.

    In either group, a lead must beat the shadow price, which is the smallest allocated gain. As the position
    increases, the visit price rises while the call price and the lead's advantage fall, so the comparison
    flips exactly once.
    """
    position, low, high = F.col("place"), 0, leads

    def prefers_visit(probe: int) -> Column:
        is_probe_group = F.col("probe") == probe
        visit_price = _shadow_price(
            F.when(is_probe_group & (position < probe), F.col("visit_gain")),
            probe,
            max_visits,
        )
        call_price = _shadow_price(
            F.when(is_probe_group & (position > probe), F.col("call_gain")),
            leads - probe - 1,
            max_calls,
        )
        return F.when(
            is_probe_group,
            F.max(F.when(position == probe, F.col("advantage")))
            >= visit_price - call_price,
        )

    while low < high:
        probes = sorted(
            {
                low + (high - low) * step // (SEARCH_PROBES + 1)
                for step in range(1, SEARCH_PROBES + 1)
            }
        )
        # Group by probe so that no single task has to merge every probe's quantile sketches.
        by_probe = ranked_leads.withColumn("probe", F.explode(F.lit(probes))).groupBy(
            "probe"
        )
        visit_preferred = dict(
            by_probe.agg(F.coalesce(*map(prefers_visit, probes))).collect()
        )
        high = min(
            (probe for probe in probes if not visit_preferred[probe]), default=high
        )
        low = max((probe + 1 for probe in probes if probe < high), default=low)
    return low


def _shadow_price(gain: Column, num_leads: int, capacity: int) -> Column:
    """Build an aggregate that estimates the smallest of the top `capacity` gains, or 0 if there is spare capacity."""
    if capacity == 0:
        return F.lit(math.inf)
    if num_leads < capacity:
        return F.lit(0.0)
    return F.percentile_approx(
        gain, (num_leads - capacity + 0.5) / num_leads, PRECISION
    )
