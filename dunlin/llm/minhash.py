"""MinHash signatures of texts. The fraction of matching positions in two signatures estimates Jaccard similarity."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dunlin.llm.arrays import matrix_to_binary, splitmix64, rebatch_by_text_size
from dunlin.llm.words import WordOffsets

SIGNATURE_VALUE = np.dtype("<u2")


def generate_permutations(count: int, seed: int) -> list[tuple[np.uint32, np.uint32]]:
    """Generate pairs (a, b) for the universal hash family x -> a * x + b mod 2^32. An odd a makes each a permutation."""
    coefficients = splitmix64(
        np.arange(2 * count, dtype=np.uint64) + splitmix64(np.array([seed]))
    ).astype(np.uint32)
    return list(zip(coefficients[0::2] | 1, coefficients[1::2]))


@dataclass(frozen=True)
class MinHasher:
    """Computes shingle sets and MinHash signatures.

    A text's shingle set holds the 64-bit hashes of its distinct n-grams of `shingle_words` words, with ASCII letters
    lower-cased. A text with fewer words has one shingle, and a text without words has none.
    """

    shingle_words: int = 5
    length: int = 128
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        shingles, offsets = WordOffsets(texts, fold_case=True).shingles(
            self.shingle_words
        )
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_new = np.ones(len(shingles) + 1, bool)
        is_new[1:-1] = shingles[1:] != shingles[:-1]
        is_new[offsets] = True
        distinct_idx = np.flatnonzero(is_new[:-1])
        return shingles[distinct_idx], np.searchsorted(distinct_idx, offsets)

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each set's minimum under every permutation, XOR-folded to 16 bits. Empty sets produce all zeros."""
        non_empty = np.diff(offsets) > 0
        starts = offsets[:-1][non_empty]
        keys = (shingles >> 32).astype(np.uint32)
        minima = np.empty((self.length, len(starts)), np.uint32)
        permuted = np.empty_like(keys)
        for row, (multiplier, increment) in zip(
            minima, generate_permutations(self.length, self.seed)
        ):
            np.multiply(keys, multiplier, out=permuted)
            permuted += increment
            np.minimum.reduceat(permuted, starts, out=row)
        signatures = np.zeros((len(non_empty), self.length), SIGNATURE_VALUE)
        signatures[non_empty] = (minima ^ minima >> 16).astype(SIGNATURE_VALUE).T
        return signatures

    def sketches(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, `n_shingles`, `signature`, and a 128-bit `digest` that is equal for identical shingle sets."""

        def compute_sketches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_size(batches):
                shingles, offsets = self.shingle_sets(batch["text"])
                prefix_sums = (
                    np.cumulative_sum(hashes, include_initial=True)
                    for hashes in (shingles, splitmix64(shingles))
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_shingles": np.diff(offsets),
                        "signature": matrix_to_binary(
                            self.signatures(shingles, offsets)
                        ),
                        "digest": matrix_to_binary(
                            np.column_stack(
                                [np.diff(sums[offsets]) for sums in prefix_sums]
                            )
                        ),
                    }
                )

        return docs.mapInArrow(
            compute_sketches,
            "doc_id long, n_shingles long, signature binary, digest binary",
        )

    def full_sets(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, `signature` and the full set of `shingles` for each document."""

        def compute_full_sets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_size(batches):
                shingles, offsets = self.shingle_sets(batch["text"])
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "signature": matrix_to_binary(
                            self.signatures(shingles, offsets)
                        ),
                        "shingles": pa.ListArray.from_arrays(
                            offsets.astype(np.int32), shingles.view(np.int64)
                        ),
                    }
                )

        return docs.mapInArrow(
            compute_full_sets, "doc_id long, signature binary, shingles array<long>"
        )
