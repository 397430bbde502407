"""MinHash fingerprints that can be stored and compared later, and a similarity join on their LSH bands."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.llm.arrays import matrix_to_binary, text_slices
from dunlin.llm.binomial import lower_tail_cutoff
from dunlin.llm.blocks import SignatureFilter
from dunlin.llm.linking import Linker, to_exact_fraction
from dunlin.llm.minhash import SIGNATURE_VALUE, MinHasher

DIGITS_PER_VALUE = 2 * SIGNATURE_VALUE.itemsize
BAND_MISS_PROBABILITY = 1e-4
ESTIMATE_MISS_PROBABILITY = 1e-6


def fingerprint(text: Column | str, hasher: MinHasher = MinHasher()) -> Column:
    """Return the MinHash signature of a whole text as a hex string, with four digits per permutation.

    The result depends only on the text and the hasher. Nulls and texts without words produce all zeros.
    """

    @F.arrow_udf("binary")
    def signature(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string())
        signature_chunks = [
            hasher.signatures(*hasher.shingle_sets(texts[chunk]))
            for chunk in text_slices(texts)
        ]
        return matrix_to_binary(np.concatenate(signature_chunks))

    return F.hex(signature(text))


def estimate_jaccard(first: Column | str, second: Column | str) -> Column:
    """Return the fraction of matching positions in two fingerprints, an unbiased estimate of Jaccard similarity."""
    hash_arrays = (
        F.regexp_extract_all(column, F.lit("." * DIGITS_PER_VALUE), 0)
        for column in (first, second)
    )
    matches = F.filter(
        F.zip_with(*hash_arrays, lambda left, right: left == right),
        lambda is_match: is_match,
    )
    return F.size(matches) * DIGITS_PER_VALUE / F.length(first)


def cluster_similar_documents(
    docs: DataFrame, threshold: float = 0.8, hasher: MinHasher = MinHasher()
) -> DataFrame:
    """Cluster `docs` (doc_id, text) by joining on the LSH bands of their fingerprints. Return doc_id and `class_id`.

    A cluster is a connected component of pairs whose Jaccard similarity, verified on the full shingle sets, is at
    least `threshold`. Its id is its smallest doc_id. The band size is the largest that keeps the false negative rate
    under 1 in 10,000 for a pair exactly at the threshold.

    Null texts and texts without words form singleton clusters. Null and duplicate ids are handled by
    `deduplicate_by_id`. Other columns are ignored, and empty input returns no rows.
    """
    exact_threshold = to_exact_fraction(threshold)
    num_hashes = hasher.length
    valid_band_sizes = [
        rows
        for rows in range(1, num_hashes + 1)
        if (1 - threshold**rows) ** (num_hashes // rows) <= BAND_MISS_PROBABILITY
    ]
    signature_filter = SignatureFilter(
        num_hashes,
        (lower_tail_cutoff(num_hashes, threshold, ESTIMATE_MISS_PROBABILITY) + 1,),
    )
    clusters = Linker(
        hasher, exact_threshold, max(valid_band_sizes, default=1), signature_filter
    ).classes(docs)
    return clusters.select("doc_id", F.col("component_id").alias("class_id"))
