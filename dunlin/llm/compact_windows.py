"""Compact windows (Peng, Wang and Deng, 2023): a compressed representation of the min-hashes of all passages of a text.

The tokens of a text are its word shingles. In the Cartesian tree over their hashes, a node at `centre` that spans
`left` to `right` represents every passage within that span that contains the centre, as they all share its min-hash.
Only nodes at least as wide as the shortest passage are needed, about two per passage length of text. For passages of
that length, each node covers an interval of start positions, `first` to `last`.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa

from dunlin.llm.arrays import (
    splitmix64,
    columns_to_numpy,
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    rebatch_by_text_size,
)
from dunlin.llm.binomial import binomial_cdf
from dunlin.llm.linking import to_exact_fraction
from dunlin.llm.minhash import generate_permutations
from dunlin.llm.words import WordOffsets

# A window's position is packed into one 64-bit integer. `before` is centre - first, and `further` is last - first.
POSITION_DTYPE = np.dtype(
    [
        ("centre", "<u4"),
        ("before", "u1"),
        ("further", "u1"),
        ("function", "u1"),
        ("tied", "?"),
    ]
)
MAX_TOKENS = 256

CELL_SCHEMA = "min_hash long, signature long, doc_id long, place long"
POSITION_EXPRESSIONS = {
    "centre": "place & 4294967295",
    "first": "(place & 4294967295) - (place >> 32 & 255)",
    "last": "(place & 4294967295) - (place >> 32 & 255) + (place >> 40 & 255)",
    "tied": "(place >> 56) > 0",
}

# Hash ties are broken by position times this odd number, which keeps the tree shallow for repetitive text.
HASH_MULTIPLIER = 0x9E3779B1
HASH_MULTIPLIER_INVERSE = pow(HASH_MULTIPLIER, -1, 1 << 32)

MAX_CACHED_HASHES = 1 << 20


@dataclass(frozen=True)
class PassageSearch:
    """Parameters for near-duplicate passage search.

    Two passages of `min_words` words are candidates if `needed` of their `hashes` min-hashes match. Candidates are
    near duplicates if their shingle sets have a Jaccard similarity of at least `threshold`. The false negative rate
    for a pair exactly at the threshold is at most `miss_probability`.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 0.002
    needed: int = 2
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "the threshold and the miss probability must lie between 0 and 1"
            )
        if not (1 < self.tokens <= MAX_TOKENS and 1 <= self.needed <= self.hashes):
            raise ValueError(
                f"a passage needs 2 to {MAX_TOKENS} shingles, and `needed` must be within `hashes`"
            )

    @cached_property
    def hashes(self) -> int:
        """The minimum number of hash functions that satisfies `miss_probability`."""
        for num_hashes in range(self.needed, MAX_TOKENS + 1):
            if (
                binomial_cdf(self.needed - 1, num_hashes, self.threshold)[-1]
                <= self.miss_probability
            ):
                return num_hashes
        raise ValueError(
            f"this miss probability needs more than {MAX_TOKENS} hash functions"
        )

    @cached_property
    def exact_threshold(self) -> Fraction:
        return to_exact_fraction(self.threshold)

    @property
    def tokens(self) -> int:
        return self.min_words - self.shingle_words + 1


def cartesian_nodes(hashes: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Return row, left, centre and right (exclusive) of the nodes at least `width` wide in each row's Cartesian tree.

    All trees are built together, breadth first. Positions are relative to the start of their row.
    """
    keys = np.zeros(len(hashes) + 1, np.uint64)
    keys[:-1] = hashes.astype(np.uint64) << 32 | concat_ranges(
        0, np.diff(offsets)
    ).astype(np.uint32) * np.uint32(HASH_MULTIPLIER)
    row = np.arange(len(offsets) - 1)
    right = np.diff(offsets)
    left = np.zeros_like(right)
    nodes = [np.empty((4, 0), np.int64)]
    while (is_wide := right - left >= width).any():
        row = row[is_wide]
        left = left[is_wide]
        right = right[is_wide]
        min_keys = np.minimum.reduceat(
            keys, _interleave(offsets[row] + left, offsets[row] + right)
        )[::2]
        centre = (
            min_keys.astype(np.uint32) * np.uint32(HASH_MULTIPLIER_INVERSE)
        ).astype(np.int64)
        nodes.append(np.stack([row, left, centre, right]))
        row = np.repeat(row, 2)
        left = _interleave(left, centre + 1)
        right = _interleave(centre, right)
    return np.concatenate(nodes, axis=1)


def generate_compact_windows(
    batches: Iterable[pa.RecordBatch], search: PassageSearch
) -> Iterator[pa.RecordBatch]:
    """Yield the windows (`min_hash`, doc_id, `place`) of a partition's documents for every hash function.

    Once a task has emitted a min-hash from two documents, further windows with it are flagged `known_shared`. These
    need no grouping by min-hash, so even a hot key found in every document receives only a few rows from each task.
    """
    shared_hash_cache = np.zeros(MAX_CACHED_HASHES, np.int64)
    for batch in rebatch_by_text_size(batches):
        min_hash, row, position = _compute_windows(batch["text"], search)
        order = np.argsort(min_hash)
        runs = run_offsets(min_hash[order])
        min_row = np.empty_like(row)
        max_row = np.empty_like(row)
        min_row[order] = np.minimum.reduceat(row[order], runs[:-1])[
            offsets_to_row_indices(runs)
        ]
        max_row[order] = np.maximum.reduceat(row[order], runs[:-1])[
            offsets_to_row_indices(runs)
        ]
        slot = min_hash % MAX_CACHED_HASHES
        is_shared = min_row < max_row
        known_shared = (shared_hash_cache[slot] == min_hash) | (
            (min_row < row) & (row < max_row)
        )
        shared_hash_cache[slot[is_shared]] = min_hash[is_shared]
        doc_id = batch["doc_id"].take(row)
        yield pa.record_batch(
            {
                "min_hash": min_hash,
                "doc_id": doc_id,
                "place": position,
                "known_shared": known_shared,
            }
        )


def generate_signature_cells(
    windows: pa.RecordBatch, search: PassageSearch
) -> Iterator[pa.RecordBatch]:
    """Intersect each document's window intervals for every combination of `needed` hash functions.

    Each output row (`CELL_SCHEMA`) is an interval of passages that share all selected min-hashes, combined into their
    `signature`. It retains the first function's `min_hash` and centre. The centre can be used to align two cells
    unless it is `tied`.
    """
    min_hash, doc_id, position = columns_to_numpy(
        windows, "min_hash", "doc_id", "place"
    )
    position, doc_offset = (
        position.view(POSITION_DTYPE),
        offsets_to_row_indices(run_offsets(doc_id)) << 32,
    )
    window_first = doc_offset + position["centre"] - position["before"]
    window_last = window_first + position["further"]
    order = np.argsort(window_first)
    indices_by_function = [
        order[position["function"][order] == hash_index]
        for hash_index in range(search.hashes)
    ]
    for anchor, *others in combinations(indices_by_function, search.needed):
        signature = min_hash[anchor]
        first = window_first[anchor]
        last = window_last[anchor]
        for other in others:
            start = np.searchsorted(window_last[other], first)
            num_overlaps = (
                np.searchsorted(window_first[other], last, side="right") - start
            )
            cell_idx = np.repeat(np.arange(len(first)), num_overlaps)
            window_idx = other[concat_ranges(start, num_overlaps)]
            anchor = anchor[cell_idx]
            signature = (
                splitmix64(signature[cell_idx]).view(np.int64) ^ min_hash[window_idx]
            )
            first = np.maximum(first[cell_idx], window_first[window_idx])
            last = np.minimum(last[cell_idx], window_last[window_idx])
        cell_position = position.take(anchor)
        cell_position["before"], cell_position["further"] = (
            doc_offset[anchor] + cell_position["centre"] - first,
            last - first,
        )
        cells = {
            "signature": signature,
            "doc_id": doc_id[anchor],
            "place": cell_position.view(np.int64),
        }
        yield pa.record_batch({"min_hash": min_hash[anchor]} | cells)


def _compute_windows(texts: pa.Array, search: PassageSearch) -> list[np.ndarray]:
    shingles, offsets = WordOffsets(texts, fold_case=True).shingles(
        search.shingle_words
    )
    keys = (shingles >> 32).astype(np.uint32)
    is_tied = _recurs_nearby(keys, offsets, search.tokens)
    windows = []
    for hash_index, (multiplier, increment) in enumerate(
        generate_permutations(search.hashes, search.seed)
    ):
        row, left, centre, right = cartesian_nodes(
            keys * multiplier + increment, offsets, search.tokens
        )
        first = np.maximum(left, centre - search.tokens + 1)
        last = np.minimum(centre, right - search.tokens)
        shingle_idx = offsets[row] + centre
        position = np.empty(len(row), POSITION_DTYPE)
        for name, values in zip(
            POSITION_DTYPE.names,
            (centre, centre - first, last - first, hash_index, is_tied[shingle_idx]),
        ):
            position[name] = values
        windows.append(
            (
                (shingles[shingle_idx] + hash_index).view(np.int64),
                row,
                position.view(np.int64),
            )
        )
    return [np.concatenate(column) for column in zip(*windows)]


def _recurs_nearby(
    keys: np.ndarray, offsets: np.ndarray, window_size: int
) -> np.ndarray:
    """Return a mask of the keys that have a duplicate in the same row fewer than `window_size` positions away."""
    counts = np.diff(offsets)
    padded_offsets = counts_to_offsets(counts + window_size)
    positions = concat_ranges(padded_offsets[:-1], counts)
    sorted_keys = np.sort(keys.astype(np.uint64) << 32 | positions.astype(np.uint64))
    duplicate_idx = np.flatnonzero(np.diff(sorted_keys) < window_size)
    has_duplicate = np.zeros(padded_offsets[-1], bool)
    has_duplicate[
        sorted_keys[np.concatenate([duplicate_idx, duplicate_idx + 1])].astype(
            np.uint32
        )
    ] = True
    return has_duplicate[positions]


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    return np.column_stack([even, odd]).ravel()
