"""Find near-duplicate spans of a text, at or above the minimum passage length, using arrays of shingle hashes.

A span matches a source if some source span has the same first and last shingles and the Jaccard similarity of their
shingle sets meets the threshold. Anchoring both ends stops a match from extending into unrelated surrounding words.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import Self

import numpy as np

from dunlin.llm.arrays import (
    CHUNK_BYTES,
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
)
from dunlin.llm.compact_windows import PassageSearch


class ShingledText:
    """A text's shingles, dictionary-encoded as `codes` into the sorted `distinct` hashes for reuse across comparisons."""

    def __init__(self, shingles: np.ndarray):
        self.distinct, self.codes = np.unique(shingles, return_inverse=True)

    @classmethod
    def of_source(cls, shingles: np.ndarray) -> Self:
        """Encode a source text, collapsing consecutive duplicate shingles because source span length is irrelevant.

        Likewise, a cycle needs only three repetitions: one for a span to start in, a full one, and one to end in.
        """
        collapsed = cls(shingles[run_offsets(shingles)[:-1]])
        if len(collapsed.distinct) == len(collapsed.codes):
            return collapsed
        periods = np.where(
            collapsed.previous < 0,
            len(collapsed.codes),
            np.arange(len(collapsed.codes)) - collapsed.previous,
        )
        runs = run_offsets(periods)
        period = periods[runs[:-1]]
        excess = np.maximum(np.diff(runs) // period - 2, 0) * period
        return (
            cls(
                collapsed.distinct[
                    np.delete(collapsed.codes, concat_ranges(runs[:-1], excess))
                ]
            )
            if excess.any()
            else collapsed
        )

    @cached_property
    def previous(self) -> np.ndarray:
        return (
            np.full(len(self.codes), -1)
            if len(self.distinct) == len(self.codes)
            else _previous_occurrences(self.codes)
        )

    @cached_property
    def runs(self) -> tuple["_Runs", "_Runs"]:
        """Forward and backward indexes of the shingle positions."""
        return _Runs(self.codes), _Runs(self.codes[::-1])


class _Runs:
    """An index of a text's positions, sorted by code and then by the preceding code."""

    def __init__(self, codes: np.ndarray):
        self.base = len(codes) + 3
        keys = codes * self.base + np.append(1, codes[:-1] + 2)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def starts(
        self, query_codes: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and indexed start positions of maximal matching runs that start at one of `positions`."""
        min_keys = query_codes[positions] * self.base
        keys = min_keys + (query_codes[positions - 1] + 2) * (positions > 0)
        # Positions with the same code are contiguous in the index. Skip those whose preceding code also matches.
        bounds = self.keys.searchsorted(
            np.column_stack([min_keys, keys, keys + 1, min_keys + self.base]).ravel()
        )
        starts = bounds[::2]
        counts = bounds[1::2] - bounds[::2]
        return (
            positions.repeat(2).repeat(counts),
            self.order[concat_ranges(starts, counts)],
        )


def find_candidate_shingles(
    query: np.ndarray,
    in_source: np.ndarray,
    known_spans: np.ndarray,
    search: PassageSearch,
) -> np.ndarray:
    """Return a mask of the shingles through which a source could cover a word outside `known_spans`.

    `in_source` marks the shingles the source contains. `known_spans` has a row of start and end word offsets per passage.
    """
    uncovered_cumsum = counts_to_offsets(
        ~_coverage_mask(*known_spans.T, len(query) + search.shingle_words - 1)
    )
    candidates = np.zeros_like(in_source)
    if not uncovered_cumsum[-1]:
        return candidates
    previous = _previous_occurrences(query)
    threshold = search.exact_threshold
    covered_end = -1
    end_bounds = _span_end_bounds(in_source, previous, search)
    scores = in_source * threshold.denominator - threshold.numerator
    for start in np.flatnonzero(
        (end_bounds >= 0) & ~np.append(False, in_source[:-1])
    ).tolist():
        if end_bounds[start] <= covered_end:
            continue
        window = slice(start, end_bounds[start] + 1)
        end_offsets = np.flatnonzero(
            in_source[window]
            & (np.cumsum(scores[window] * (previous[window] < start)) >= 0)
        )
        if end_offsets[-1] + 1 >= search.tokens:
            end = start + end_offsets[-1]
            candidates[start : end + 1] |= (
                uncovered_cumsum[end + search.shingle_words] > uncovered_cumsum[start]
            )
            covered_end = max(covered_end, end)
    return candidates & in_source


def may_add_coverage(
    queries: Sequence[ShingledText],
    codes: np.ndarray,
    source: ShingledText,
    target_mask: np.ndarray,
    search: PassageSearch,
) -> np.ndarray:
    """Prefilter a batch of texts against one source, returning False where `find_target_spans` cannot find a match.

    `codes` holds the shingles of all texts in the source's encoding (-1 if absent), and `target_mask` marks those with
    a target word. Applies the score test from `_find_anchors` at each shingle's best-case position in the source.
    """
    in_source = codes >= 0
    positions = np.flatnonzero(in_source)
    row = offsets_to_row_indices(
        counts_to_offsets([len(query.codes) for query in queries])
    )[positions]
    code = codes[positions]
    # Rank the source's distinct shingles by first occurrence.
    is_first = source.previous < 0
    first_rank = np.argsort(source.codes[is_first])[code]
    last_rank = np.zeros(len(source.distinct), np.int64)
    np.maximum.at(last_rank, source.codes, np.cumsum(is_first) - 1)
    row_offset = row * len(source.distinct)
    penalties = np.full(
        len(queries) * len(source.distinct), search.exact_threshold.numerator
    )
    penalties[row_offset + first_rank] = 0
    penalties = np.cumsum(penalties)
    scores = _cumulative_match_scores(
        in_source, np.concatenate([query.previous for query in queries]), search
    )
    # Shift each text's scores far enough below the previous text's that no span can cross a text boundary.
    score_shift = row * (search.exact_threshold.denominator * (len(codes) + 1))
    start_scores = (
        scores[positions] - penalties[row_offset + last_rank[code]] - score_shift
    )
    end_scores = np.full(len(codes) + search.tokens, np.iinfo(np.int64).min)
    end_scores[positions] = (
        scores[positions + 1] - penalties[row_offset + first_rank] - score_shift
    )
    next_target = np.append(np.flatnonzero(target_mask), len(codes))[
        counts_to_offsets(target_mask)[positions]
    ]
    best_end_scores = np.maximum.accumulate(end_scores[::-1])[::-1][
        np.maximum(positions + search.tokens - 1, next_target)
    ]
    return np.bincount(row[best_end_scores >= start_scores], minlength=len(queries)) > 0


def find_similar_spans(
    query: np.ndarray, source: np.ndarray, search: PassageSearch
) -> Iterator[tuple[int, int]]:
    """Yield start and end word offsets of spans matching `source`. Their union covers every matching span of `query`."""
    target_mask = np.ones(len(query) + search.shingle_words - 1, bool)
    return find_target_spans(
        ShingledText(query), ShingledText.of_source(source), target_mask, search
    )


def find_target_spans(
    query: ShingledText,
    source: ShingledText,
    target_mask: np.ndarray,
    search: PassageSearch,
) -> Iterator[tuple[int, int]]:
    """Like `find_similar_spans`, but only guarantees coverage of spans containing a word marked in `target_mask`."""
    missing_code = len(source.distinct)
    insertion_points = source.distinct.searchsorted(query.distinct)
    codes = np.where(
        source.distinct.take(insertion_points, mode="clip") == query.distinct,
        insertion_points,
        missing_code,
    )[query.codes]
    threshold = search.exact_threshold
    covered_end = -1
    start_anchors, (ends, source_ends, end_scores) = _find_anchors(
        query, codes, source, target_mask, search
    )
    for start, source_start, start_score, lo, hi in start_anchors.tolist():
        if ends[lo] <= covered_end:
            continue
        end_range = slice(lo, hi)
        is_feasible = (
            (end_scores[end_range] >= start_score)
            & (source_ends[end_range] >= source_start)
            & (ends[end_range] > covered_end)
        )
        if not is_feasible.any():
            continue
        end = ends[end_range][is_feasible]
        source_end = source_ends[end_range][is_feasible]
        # Count each distinct shingle once, at its first occurrence in the span.
        first_positions = start + np.flatnonzero(
            query.previous[start : end[0] + 1] < start
        )
        source_first_positions = source_start + np.flatnonzero(
            source.previous[source_start : source_end.max() + 1] < source_start
        )
        size = first_positions.searchsorted(end, "right")
        source_size = source_first_positions.searchsorted(source_end, "right")
        min_overlap = -(
            -(size + source_size)
            * threshold.numerator
            // (threshold.numerator + threshold.denominator)
        )
        position_by_code = np.full(missing_code + 1, len(source.codes))
        position_by_code[source.codes[source_first_positions]] = source_first_positions
        match_positions = position_by_code[codes[first_positions]]
        chunk_size = max(CHUNK_BYTES // len(first_positions), 1)
        max_overlap = np.minimum(
            np.cumsum(match_positions < len(source.codes))[size - 1],
            np.sort(match_positions).searchsorted(source_end, "right"),
        )
        candidates = np.flatnonzero(max_overlap >= min_overlap)
        for offset in range(0, len(candidates), chunk_size):
            chunk = candidates[offset : offset + chunk_size]
            overlap = (
                (first_positions <= end[chunk, None])
                & (match_positions <= source_end[chunk, None])
            ).sum(axis=1)
            if len(matches := chunk[overlap >= min_overlap[chunk]]):
                covered_end = int(end[matches[0]])
                yield start, covered_end + search.shingle_words
                break


def _find_anchors(
    query: ShingledText,
    codes: np.ndarray,
    source: ShingledText,
    target_mask: np.ndarray,
    search: PassageSearch,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, source) position pairs where a span can start, ascending, and where it can end, descending.

    `codes` holds the query shingles in the source's encoding. Each anchor has a cumulative score that rises with shared
    shingles and falls with those in only one text, so a matching span's end score is at least its start score. Each
    start anchor also includes the index range of its candidate end anchors.

    Extending both spans by the same shingle never lowers similarity, so only boundaries of matching runs are checked.
    Consecutive duplicate shingles do not change the sets, so only the outermost one is checked.
    """
    in_source = codes < len(source.distinct)
    target_cumsum = counts_to_offsets(target_mask)
    end_bounds = _span_end_bounds(in_source, query.previous, search)
    code_changes = codes[1:] != codes[:-1]
    may_cover_target = (end_bounds >= 0) & (
        target_cumsum[end_bounds + search.shingle_words] > target_cumsum[: len(codes)]
    )
    if not may_cover_target.any():
        return np.empty((0, 5), np.int64), np.empty((3, 0), np.int64)
    forward_index, backward_index = source.runs
    starts, source_starts = forward_index.starts(
        codes, np.flatnonzero(may_cover_target & np.append(True, code_changes))
    )
    can_end = (
        in_source
        & np.append(code_changes, True)
        & (
            np.maximum.accumulate(end_bounds * may_cover_target)
            >= np.arange(len(codes))
        )
    )
    reversed_ends, reversed_source_ends = backward_index.starts(
        codes[::-1], np.flatnonzero(can_end[::-1])
    )
    ends = len(codes) - 1 - reversed_ends
    source_ends = len(source.codes) - 1 - reversed_source_ends

    in_query = np.bincount(codes, minlength=len(source.distinct))[source.codes] > 0
    penalties = (
        counts_to_offsets(~in_query & (source.previous < 0))
        * search.exact_threshold.numerator
    )
    scores = _cumulative_match_scores(in_source, query.previous, search)
    start_scores = scores[starts] - penalties[source_starts]
    end_scores = scores[ends + 1] - penalties[source_ends + 1]
    first_target_shingle = (
        target_cumsum.searchsorted(target_cumsum[starts], "right")
        - search.shingle_words
    )
    hi = reversed_ends.searchsorted(
        len(codes) - 1 - np.maximum(starts + search.tokens - 1, first_target_shingle),
        "right",
    )
    lo = np.maximum.accumulate(end_scores).searchsorted(start_scores)
    start_anchors = np.column_stack([starts, source_starts, start_scores, lo, hi])[
        lo < hi
    ]
    return start_anchors, np.stack([ends, source_ends, end_scores])


def _span_end_bounds(
    in_source: np.ndarray, previous: np.ndarray, search: PassageSearch
) -> np.ndarray:
    """For each start position, return an upper bound on the last shingle of a matching span, or -1 if none can match.

    Both ends and at least the threshold fraction of distinct shingles must be `in_source`. Shared shingles count on
    every occurrence and the others only on their first, so the bound also holds for repetitive text.
    """
    positions = np.flatnonzero(in_source)
    scores = _cumulative_match_scores(in_source, previous, search)
    suffix_max = np.maximum.accumulate(scores[positions + 1][::-1])[::-1]
    ends = positions[np.searchsorted(-suffix_max, -scores[positions], side="right") - 1]
    end_bounds = np.full(len(in_source), -1)
    end_bounds[positions] = np.where(ends - positions + 1 >= search.tokens, ends, -1)
    return end_bounds


def _cumulative_match_scores(
    in_source: np.ndarray, previous: np.ndarray, search: PassageSearch
) -> np.ndarray:
    threshold = search.exact_threshold
    match_score = threshold.denominator - threshold.numerator
    penalty = threshold.numerator
    return counts_to_offsets(
        np.where(in_source, match_score, -penalty * (previous < 0))
    )


def _previous_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's previous occurrence, or -1 for a first occurrence."""
    previous = np.full(len(values), -1)
    if np.diff(np.sort(values)).all():
        return previous
    order = np.argsort(values, kind="stable")
    duplicates = np.flatnonzero(values[order[1:]] == values[order[:-1]])
    previous[order[duplicates + 1]] = order[duplicates]
    return previous


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    start_counts, end_counts = (
        np.bincount(bounds, minlength=length)[:length] for bounds in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts) > 0
