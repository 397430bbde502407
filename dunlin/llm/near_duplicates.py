"""Near-duplicate removal using MinHash with sequential Bayesian verification (Satuluri and Parthasarathy, 2012).

Candidate pairs come from LSH banding. Their signatures are compared one batch at a time, and a pair is pruned as soon as
the posterior probability that it reaches the threshold is negligible. The rest are verified on their full shingle sets.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.llm.binomial import lower_tail_cutoff
from dunlin.llm.blocks import SignatureFilter
from dunlin.llm.linking import MAX_BLOCK_MEMBERS, Linker, to_exact_fraction
from dunlin.llm.minhash import MinHasher

BAND_ROWS = 5
SIGNATURE_BATCH = 32


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_probability: float = 1e-6,
    seed: int = 0,
    block_members: int = MAX_BLOCK_MEMBERS,
) -> DataFrame:
    """Cluster `docs` (doc_id, text) into connected components, linking pairs with Jaccard similarity >= `threshold`.

    Returns doc_id, `n_shingles`, `component_id` (the smallest id in the cluster) and `kept` (true for that document).
    There are no false positives. A true link is missed with probability at most `miss_probability`, split evenly
    between banding and pruning. `block_members` bounds per-task memory and does not affect the result.

    Texts with no words, including nulls, are never linked. The threshold is inclusive. Null and duplicate ids are
    handled by `deduplicate_by_id`. Other columns are ignored, and empty input returns no rows.
    """
    exact_threshold = to_exact_fraction(threshold)
    num_bands = math.ceil(
        math.log(miss_probability / 2) / math.log1p(-(threshold**BAND_ROWS))
    )
    num_batches = math.ceil(num_bands * BAND_ROWS / SIGNATURE_BATCH)
    hasher = MinHasher(shingle_words, num_batches * SIGNATURE_BATCH, seed)
    signature_filter = build_bayesian_filter(
        threshold, miss_probability / 2, num_batches
    )
    clusters = Linker(
        hasher, exact_threshold, BAND_ROWS, signature_filter, block_members
    ).classes(docs)
    return clusters.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def build_bayesian_filter(
    threshold: float,
    miss_probability: float,
    looks: int,
    batch_size: int = SIGNATURE_BATCH,
) -> SignatureFilter:
    """Build a filter requiring enough matches after each batch to keep P(similarity >= threshold | matches) above a bound.

    With a uniform prior, m matches in n values give the posterior Beta(m + 1, n - m + 1). Its mass above a threshold t
    is P(Binomial(n + 1, t) <= m). A pair exactly at t has m matches or fewer with at most 1 / (1 - t) times that
    probability, so the bound keeps the false negative rate over all `looks` batches within `miss_probability` for any
    prior.
    """
    posterior_bound = miss_probability * (1 - threshold) / looks
    prefix_lengths = range(batch_size, looks * batch_size + 1, batch_size)
    return SignatureFilter(
        batch_size,
        tuple(
            lower_tail_cutoff(length + 1, threshold, posterior_bound) + 1
            for length in prefix_lengths
        ),
    )
