"""Assign training examples to folds. Assignment is deterministic for the same examples and seed."""

from bisect import bisect_left
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.features.examples import with_label
from dunlin.functions.numbers import finite_or_null, flag, row_total, seeded_hash
from dunlin.operators.quantiles import quantile, rank_values, quantile_bounds
from dunlin.operators.running import with_row_index
from dunlin.sources.schemas import LEAD

NUM_FOLDS = 5
NUM_STRATA = 5
SEED = 42


def compute_quantile_bins(
    df: DataFrame, column: str, num_bins: int
) -> list[tuple[float, float]]:
    """Return the lower and upper edges of a column's non-empty equal-frequency bins, using exact quantiles.

    Bins are right-inclusive, and the first also includes its lower edge. Duplicate edges are merged.
    """
    probabilities = [Fraction(i, num_bins) for i in range(num_bins + 1)]
    ranked_df = rank_values(
        df.select(finite_or_null(F.col(column)).alias("value")), by=[]
    )
    bound_exprs = (
        bound for probability in probabilities for bound in quantile_bounds(probability)
    )
    quantiles, bounds = ranked_df.agg(
        F.array(*map(quantile, probabilities)), F.array(*bound_exprs)
    ).first()
    if quantiles[0] is None:
        return []
    edges = sorted(set(quantiles))
    candidate_bins = list(pairwise(edges)) or [(edges[0], edges[0])]
    # A non-empty bin always contains the value adjacent to its upper edge, so checking the bounds is enough.
    non_empty_indices = {max(bisect_left(edges, value) - 1, 0) for value in bounds}
    return [candidate_bins[i] for i in sorted(non_empty_indices)]


def with_strata(examples: DataFrame, num_strata: int = NUM_STRATA) -> DataFrame:
    """Add the target's `stratum` and its bin edges. Examples without a finite target go in an extra stratum."""
    bins = compute_quantile_bins(examples, "target", num_strata)
    target = finite_or_null(F.col("target"))
    bin_index = row_total([F.lit(0), *(flag(target > upper) for _, upper in bins)])
    stratified_df = examples.withColumn(
        "stratum", F.when(target.isNotNull(), bin_index).otherwise(len(bins))
    )
    return stratified_df.withColumns(
        {
            name: F.get(
                F.lit([edges[i] for edges in bins]).cast("array<double>"), "stratum"
            )
            for i, name in enumerate(("lower_edge", "upper_edge"))
        }
    )


def assign_stratified_folds(
    examples: DataFrame,
    stratum_col: str,
    output_col: str,
    folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Assign folds round-robin to `output_col`, with rows ordered by stratum and randomly within each stratum.

    Fold sizes differ by at most one, both within each stratum and overall.
    """
    hashed_df = examples.withColumn("_draw", seeded_hash(seed, F.lit(output_col), "id"))
    indexed_df = with_row_index(hashed_df, [stratum_col, "_draw", "id"], "_place")
    return indexed_df.select(
        *examples.columns, (F.col("_place") % folds).cast("int").alias(output_col)
    )


def with_target_folds(examples: DataFrame, seed: int = SEED) -> DataFrame:
    """Add `stratum` and a `fold` column stratified by it."""
    return assign_stratified_folds(
        with_strata(examples).drop("lower_edge", "upper_edge"),
        "stratum",
        "fold",
        seed=seed,
    )


def with_search_folds(examples: DataFrame, seed: int = SEED) -> DataFrame:
    """Add `label` and a `search_fold` column stratified by it."""
    return assign_stratified_folds(
        with_label(examples), "label", "search_fold", seed=seed
    )


def with_cv_and_search_folds(examples: DataFrame, seed: int = SEED) -> DataFrame:
    """Add `fold` for cross-validation and an independently assigned `search_fold` for hyperparameter tuning."""
    return with_search_folds(with_target_folds(examples, seed), seed)


def with_lead_folds(
    examples: DataFrame, seed: int = SEED, folds: int = NUM_FOLDS
) -> DataFrame:
    """Add a `fold` shared by all examples of the same lead. Examples without a lead are assigned by their own ID."""
    group_hash = F.when(F.col(LEAD).isNotNull(), seeded_hash(seed, LEAD)).otherwise(
        seeded_hash(seed, "id")
    )
    return examples.withColumn("fold", F.pmod(group_hash, F.lit(folds)).cast("int"))
