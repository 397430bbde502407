"""Find similar documents within bounded-size blocks without materializing all pairs."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.llm.arrays import (
    from_binary,
    from_lists,
    splitmix64,
    columns_to_numpy,
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
    rebatch_by_group,
)
from dunlin.llm.minhash import SIGNATURE_VALUE

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SignatureFilter:
    """Compares signatures `batch` values at a time, pruning pairs with under `needed[i]` matches after batch `i`."""

    batch: int
    needed: tuple[int, ...]

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> Pairs:
        matches = np.zeros(len(left), np.int64)
        for batch_index, min_matches in enumerate(self.needed):
            values = signatures[
                :, batch_index * self.batch : (batch_index + 1) * self.batch
            ]
            matches += (values[left] == values[right]).sum(axis=1)
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        return left, right


def link_blocks(
    members: DataFrame, prefilter: SignatureFilter, threshold: Fraction | None = None
) -> DataFrame:
    """Return links (doc_id, other) connecting all similar members of each block, using fewer links than members.

    `members` has `block`, `doc_id`, `signature`, `known` (members with equal values are already connected) and `leads`
    (a pair is compared only if this is true for at least one member). A pair is similar if it passes `prefilter`
    and, when `threshold` is set, has at least that Jaccard similarity on its full `shingles`.
    """

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _compute_block_links(batch, prefilter, threshold)
            for batch in rebatch_by_group(batches, "block")
        )

    partitioned_df = members.repartition("block").sortWithinPartitions(
        "block", F.desc("leads"), "doc_id"
    )
    return partitioned_df.mapInArrow(link_partition, "doc_id long, other long")


def _compute_block_links(
    batch: pa.RecordBatch, prefilter: SignatureFilter, threshold: Fraction | None
) -> pa.RecordBatch:
    block_ids, doc_ids, known_components, is_pivot = columns_to_numpy(
        batch, "block", "doc_id", "known", "leads"
    )
    offsets = run_offsets(block_ids)
    signatures = from_binary(batch["signature"], SIGNATURE_VALUE)[0].reshape(
        len(batch), -1
    )
    shingle_sets = (
        _BlockShingleSets(batch["shingles"], offsets_to_row_indices(offsets), threshold)
        if threshold
        else None
    )

    def filter_similar(left: np.ndarray, right: np.ndarray) -> Pairs:
        candidates = prefilter.survivors(signatures, left, right)
        return shingle_sets.confirmed(*candidates) if shingle_sets else candidates

    components = _dense_ids(
        offsets_to_row_indices(offsets) * len(batch) + _dense_ids(known_components)
    )
    left, right = _find_spanning_links(
        offsets, row_sums(is_pivot, offsets), components, filter_similar
    )
    return pa.record_batch({"doc_id": doc_ids[left], "other": doc_ids[right]})


def _find_spanning_links(
    offsets: np.ndarray,
    pivot_counts: np.ndarray,
    components: np.ndarray,
    filter_similar: Callable[[np.ndarray, np.ndarray], Pairs],
) -> Pairs:
    """Link each pivot to similar later members outside its connected component, vectorized across all blocks."""
    pivots, block_ends = offsets[:-1], offsets[1:]
    pivot_ends = np.minimum(pivots + pivot_counts, block_ends - 1)
    links = [np.empty((2, 0), np.int64)]
    while (is_active := pivots < pivot_ends).any():
        pivots = pivots[is_active]
        pivot_ends = pivot_ends[is_active]
        block_ends = block_ends[is_active]
        pair_counts = block_ends - pivots - 1
        left = np.repeat(pivots, pair_counts)
        right = concat_ranges(pivots + 1, pair_counts)
        is_unconnected = components[left] != components[right]
        left, right = filter_similar(left[is_unconnected], right[is_unconnected])
        merged_components, first_indices = np.unique(
            components[right], return_index=True
        )
        links.append(np.stack([left[first_indices], right[first_indices]]))
        component_map = np.arange(len(components))
        component_map[merged_components] = components[left[first_indices]]
        components = component_map[components]
        pivots = np.where(
            row_sums(is_unconnected, counts_to_offsets(pair_counts)) > 0,
            pivots + 1,
            pivot_ends,
        )
    return tuple(np.concatenate(links, axis=1))


class _BlockShingleSets:
    """Members' shingle sets, encoded with separate IDs per block so that all blocks can share one membership mask."""

    def __init__(self, shingles: pa.ListArray, block: np.ndarray, threshold: Fraction):
        values, offsets = from_lists(shingles)
        self._starts = offsets[:-1]
        self._sizes = np.diff(offsets)
        self._threshold = threshold
        self._codes = _dense_ids(
            values.to_numpy().view(np.uint64)
            ^ np.repeat(splitmix64(block), self._sizes)
        )
        self._marks = np.zeros(len(self._codes), bool)

    def confirmed(self, left: np.ndarray, right: np.ndarray) -> Pairs:
        """Return the pairs that meet the Jaccard threshold. All pairs in a block must have the same left member."""
        left_codes = self._codes_of(np.unique(left))
        self._marks[left_codes] = True
        intersection_sizes = row_sums(
            self._marks[self._codes_of(right)], counts_to_offsets(self._sizes[right])
        )
        self._marks[left_codes] = False
        union_sizes = self._sizes[left] + self._sizes[right] - intersection_sizes
        meets_threshold = (
            intersection_sizes * self._threshold.denominator
            >= union_sizes * self._threshold.numerator
        )
        return left[meets_threshold], right[meets_threshold]

    def _codes_of(self, member_indices: np.ndarray) -> np.ndarray:
        return self._codes[
            concat_ranges(self._starts[member_indices], self._sizes[member_indices])
        ]


def _dense_ids(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode values as consecutive integer IDs starting at 0."""
    return pa.array(values).dictionary_encode().indices.to_numpy()
