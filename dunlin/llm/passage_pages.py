"""Verify candidate passages using pages of word hashes.

Pages have a fixed size, so the cost per candidate does not grow for very long or frequently matched documents. A page's
margins cover every passage centred on that page, and positions outside the text are zero-padded.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from dunlin.llm.arrays import (
    from_binary,
    from_lists,
    matrix_to_binary,
    splitmix64,
    columns_to_numpy,
    offsets_to_row_indices,
    concat_ranges,
    rolling_hashes,
    run_offsets,
)
from dunlin.llm.compact_windows import PassageSearch
from dunlin.llm.linking import to_exact_fraction
from dunlin.llm.words import WordOffsets

WORD_HASH_DTYPE = np.dtype("<u4")
PAGE_WORDS = 256

# Maximum number of words by which insertions or deletions may shift a passage's endpoints relative to its centre.
ALIGNMENT_TOLERANCE = 6

PAGE_SCHEMA = "doc_id long, page long, is_own boolean, is_source boolean, words binary"
FINDING_SCHEMA = (
    "doc_id long, start long, end long, source_id long, digest long, first_word long"
)

PASSAGES_PER_SORT = 4096


def page_margin(search: PassageSearch) -> int:
    return search.min_words + ALIGNMENT_TOLERANCE


def extract_pages(docs: pa.RecordBatch, search: PassageSearch) -> pa.RecordBatch:
    """Extract the pages listed in each document's `pages` column as `PAGE_SCHEMA` rows."""
    words = WordOffsets(docs["text"], fold_case=True)
    pages, offsets = from_lists(docs["pages"])
    row_indices = offsets_to_row_indices(offsets)
    page_columns = {name: pages.field(name) for name in ("page", "is_own", "is_source")}
    positions = page_columns["page"].to_numpy()[:, None] * PAGE_WORDS + np.arange(
        -page_margin(search), PAGE_WORDS + page_margin(search)
    )
    hashes = (
        words.hashes()
        .astype(WORD_HASH_DTYPE)
        .take(words.offsets[row_indices, None] + positions, mode="clip")
    )
    hashes[(positions < 0) | (positions >= words.counts[row_indices, None])] = 0
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(row_indices),
            **page_columns,
            "words": matrix_to_binary(hashes),
        }
    )


def verify_passages(
    pages: pa.RecordBatch, search: PassageSearch
) -> Iterator[pa.RecordBatch]:
    """Verify every passage in each page's `candidates` against its source `excerpt`, yielding `FINDING_SCHEMA` batches.

    A finding with a source_id is a run of verified passages. A finding with a `digest` is a single passage that has no
    exact match among its candidate sources, but may still have one in another document.
    """
    candidates, offsets = from_lists(pages["candidates"])
    first, last, source_id = (
        candidates.field(name).to_numpy() for name in ("first", "last", "source_id")
    )
    row_indices = offsets_to_row_indices(offsets)
    passage_counts = last - first + 1
    doc_id, page = (
        column[row_indices] for column in columns_to_numpy(pages, "doc_id", "page")
    )
    target_words, target_offsets = from_binary(pages["words"], WORD_HASH_DTYPE)
    source_words, source_offsets = from_binary(
        candidates.field("excerpt"), WORD_HASH_DTYPE
    )
    target_hashes = splitmix64(target_words)
    source_hashes = splitmix64(source_words)

    candidate_indices = np.repeat(np.arange(len(passage_counts)), passage_counts)
    start = concat_ranges(first, passage_counts)
    target_starts = (
        start
        + (target_offsets[row_indices] + page_margin(search) - page * PAGE_WORDS)[
            candidate_indices
        ]
    )
    source_starts = concat_ranges(
        source_offsets[:-1] + ALIGNMENT_TOLERANCE, passage_counts
    )
    is_cross_doc = (source_id != doc_id)[candidate_indices]
    digest = rolling_hashes(target_hashes, search.min_words)[target_starts]
    is_match = is_cross_doc & (
        digest == rolling_hashes(source_hashes, search.min_words)[source_starts]
    )
    has_exact_match = np.zeros(len(target_hashes), bool)
    has_exact_match[target_starts[is_match]] = True
    inexact_indices = np.flatnonzero(~has_exact_match[target_starts])
    fuzzy_indices = inexact_indices[is_cross_doc[inexact_indices]]
    shingles = (
        rolling_hashes(hashes, search.shingle_words)
        for hashes in (target_hashes, source_hashes)
    )
    is_match[fuzzy_indices] = _are_near_duplicates(
        *shingles, target_starts[fuzzy_indices], source_starts[fuzzy_indices], search
    )

    match_indices = np.flatnonzero(is_match)
    runs = run_offsets(
        match_indices - np.arange(len(match_indices)) + candidate_indices[match_indices]
    )
    run_first = match_indices[runs[:-1]]
    run_last = match_indices[runs[1:] - 1]
    yield _build_findings_batch(
        doc_id[candidate_indices[run_first]],
        start[run_first],
        start[run_last],
        search,
        source_id=source_id[candidate_indices[run_first]],
    )
    unique_indices = inexact_indices[
        np.unique(target_starts[inexact_indices], return_index=True)[1]
    ]
    fingerprint = {
        "digest": digest[unique_indices].view(np.int64),
        "first_word": target_words[target_starts[unique_indices]].astype(np.int64),
    }
    yield _build_findings_batch(
        doc_id[candidate_indices[unique_indices]],
        start[unique_indices],
        start[unique_indices],
        search,
        **fingerprint
    )


def _build_findings_batch(
    doc_id: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    search: PassageSearch,
    **optional_columns: np.ndarray
) -> pa.RecordBatch:
    null_columns = dict.fromkeys(
        ("source_id", "digest", "first_word"), pa.nulls(len(doc_id), pa.int64())
    )
    return pa.record_batch(
        {"doc_id": doc_id, "start": first, "end": last + search.min_words}
        | null_columns
        | optional_columns
    )


def _are_near_duplicates(
    target_shingles: np.ndarray,
    source_shingles: np.ndarray,
    target_starts: np.ndarray,
    source_starts: np.ndarray,
    search: PassageSearch,
) -> np.ndarray:
    """Check whether each passage is a near-duplicate of a span in its source.

    The passage's first and last shingles must occur in the source, and the span between them must meet the Jaccard
    threshold. Anchoring both ends prevents a match from extending into the unrelated words around a duplicate.
    """
    last_offset = search.tokens - 1
    threshold = to_exact_fraction(search.threshold)
    source_first = _find_nearby(
        target_shingles[target_starts], source_shingles, source_starts
    )
    source_last = _find_nearby(
        target_shingles[target_starts + last_offset],
        source_shingles,
        source_starts + last_offset,
    )
    is_match = (source_first >= 0) & (source_last >= source_first)
    anchored_indices = np.flatnonzero(is_match)
    for offset in range(0, len(anchored_indices), PASSAGES_PER_SORT):
        chunk = anchored_indices[offset : offset + PASSAGES_PER_SORT]
        left = target_shingles[target_starts[chunk, None] + np.arange(search.tokens)]
        right = source_shingles[
            np.minimum(
                source_first[chunk, None]
                + np.arange(search.tokens + 2 * ALIGNMENT_TOLERANCE),
                source_last[chunk, None],
            )
        ]
        union_size = _count_distinct_per_row(np.hstack([left, right]))
        intersection_size = (
            _count_distinct_per_row(left) + _count_distinct_per_row(right) - union_size
        )
        is_match[chunk] = (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )
    return is_match


def _find_nearby(
    query_shingles: np.ndarray, shingles: np.ndarray, expected_positions: np.ndarray
) -> np.ndarray:
    """Find the occurrence of each query shingle nearest its expected position, or -1 if none is within `ALIGNMENT_TOLERANCE`."""
    positions = np.full(len(query_shingles), -1)
    for offset in sorted(
        range(-ALIGNMENT_TOLERANCE, ALIGNMENT_TOLERANCE + 1), key=abs, reverse=True
    ):
        np.copyto(
            positions,
            expected_positions + offset,
            where=shingles[expected_positions + offset] == query_shingles,
        )
    return positions


def _count_distinct_per_row(rows: np.ndarray) -> np.ndarray:
    return 1 + np.count_nonzero(np.diff(np.sort(rows, axis=1), axis=1), axis=1)
