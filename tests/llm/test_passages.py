import random
import time
from collections import defaultdict
from fractions import Fraction
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dunlin.llm import passage_candidates
from dunlin.llm.arrays import counts_to_offsets
from dunlin.llm.compact_windows import (
    PassageSearch,
    cartesian_nodes,
    generate_compact_windows,
)
from dunlin.llm.passages import find_repeated_passages, remove_passages
from dunlin.llm.queries import read_corpus_table, deduplicated_passages
from dunlin.llm.shared_shingles import pack_shingles, filter_shared_shingles
from dunlin.llm.stretches import (
    ShingledText,
    may_add_coverage,
    find_similar_spans,
    find_candidate_shingles,
)
from dunlin.llm.tables import ScratchDirectory
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    split_lowercase_words,
    jaccard,
    replace_words,
    collect_rows,
    generate_words,
    split_words,
)


def find_exact_duplicate_positions(texts, length=50):
    """Return every (doc_id, word position) in a sequence of `length` words that occurs in an earlier document."""
    first_doc_by_ngram, covered = {}, set()
    for doc_id in sorted(texts):
        words = split_lowercase_words(texts[doc_id])
        for start in range(len(words) - length + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[start : start + length]), doc_id
                )
                != doc_id
            ):
                covered.update((doc_id, pos) for pos in range(start, start + length))
    return covered


def hash_shingles(text, search):
    words = split_lowercase_words(text)
    return tuple(
        map(hash, zip(*(words[offset:] for offset in range(search.shingle_words))))
    )


def enumerate_spans(shingles, bit_indices):
    """Yield (start, end, bitset) for every span. The bitset is an integer with one bit per distinct shingle."""
    for start in range(len(shingles)):
        bitset = 0
        for end, shingle in enumerate(shingles[start:], start + 1):
            bitset |= 1 << bit_indices.setdefault(shingle, len(bit_indices))
            yield start, end, bitset


def find_near_duplicate_positions(texts, search):
    """Return every (doc_id, word position) in a near-duplicate passage of any length, by brute force. A passage must
    meet the Jaccard threshold against a span of an earlier document with the same first and last shingles.
    """
    earlier_spans = defaultdict(lambda: defaultdict(set))
    bit_indices = {}
    covered = set()

    def has_similar_span(bitset, bitsets_by_size):
        size = bitset.bit_count()
        # Unequal sets have a union larger than their intersection.
        candidates = (
            sets
            for n, sets in bitsets_by_size.items()
            if min(n, size) / max(n, size, min(n, size) + 1) >= threshold
        )
        similarities = (
            (bitset & other).bit_count() / (bitset | other).bit_count()
            for sets in candidates
            for other in sets
        )
        return bitset in bitsets_by_size.get(size, ()) or any(
            similarity >= threshold for similarity in similarities
        )

    threshold = search.threshold
    for doc_id in sorted(texts):
        shingles = hash_shingles(texts[doc_id], search)
        covered_end = 0
        spans = list(enumerate_spans(shingles, bit_indices))
        for start, end, bitset in spans:
            is_candidate = end > covered_end and end - start >= search.tokens
            if is_candidate and has_similar_span(
                bitset, earlier_spans[shingles[start], shingles[end - 1]]
            ):
                covered_end = end
                covered.update(
                    (doc_id, pos)
                    for pos in range(start, end + search.shingle_words - 1)
                )
        for start, end, bitset in spans:
            earlier_spans[shingles[start], shingles[end - 1]][bitset.bit_count()].add(
                bitset
            )
    return covered


def find_near_duplicate_positions_by_runs(texts, search):
    """Find near-duplicate positions in texts too long for brute force, checking only spans bounded by matching runs."""
    shingles_by_doc = {
        doc_id: hash_shingles(texts[doc_id], search) for doc_id in sorted(texts)
    }
    inverted_index = defaultdict(list)
    covered = set()
    threshold = Fraction(str(search.threshold))
    for doc_id, shingles in shingles_by_doc.items():
        matches = defaultdict(set)
        for target_pos, shingle in enumerate(shingles):
            for source_id, source_pos in inverted_index[shingle]:
                matches[source_id].add((target_pos, source_pos))
        for source_id, pairs in matches.items():
            run_starts, run_ends = (
                [(a, b) for a, b in pairs if (a + step, b + step) not in pairs]
                for step in (-1, 1)
            )
            for (start, source_start), (end, source_end) in product(
                run_starts, run_ends
            ):
                target_span = shingles[start : end + 1]
                source_span = shingles_by_doc[source_id][source_start : source_end + 1]
                if (
                    len(target_span) >= search.tokens
                    and jaccard(set(target_span), set(source_span)) >= threshold
                ):
                    covered.update(
                        (doc_id, pos)
                        for pos in range(start, end + search.shingle_words)
                    )
        for target_pos, shingle in enumerate(shingles):
            inverted_index[shingle].append((doc_id, target_pos))
    return covered


def collect_spans(passages_df):
    spans = defaultdict(list)
    for row in sorted(collect_rows(passages_df), key=lambda row: row["start"]):
        spans[row["doc_id"]].append((row["start"], row["end"], row["source_id"]))
    return spans


@given(
    st.lists(st.lists(st.integers(0, 9), max_size=30), min_size=1, max_size=4),
    st.integers(1, 8),
)
@settings(deadline=None)
def test_each_long_subsequence_maps_to_one_window_with_its_minimum(rows, width):
    hashes = np.array([value for row in rows for value in row], np.uint32)
    nodes = cartesian_nodes(
        hashes, counts_to_offsets([len(row) for row in rows]), width
    ).T.tolist()
    for row_index, row in enumerate(rows):
        for start in range(len(row)):
            for end in range(start + width, len(row) + 1):
                minima = [
                    row[c]
                    for r, left, c, right in nodes
                    if r == row_index and left <= start <= c < end <= right
                ]
                assert minima == [min(row[start:end])]


def test_passage_in_all_documents_sends_two_rows_per_min_hash_to_one_task():
    batch = pa.record_batch(
        {"doc_id": range(5000), "text": [" ".join(generate_words(0, 50))] * 5000}
    )
    windows = pa.Table.from_batches(
        generate_compact_windows([batch], PassageSearch())
    ).to_pandas()
    assert len(windows) == 6 * 5000
    assert (
        windows[~windows["known_shared"]].groupby("min_hash").size().tolist() == [2] * 6
    )


def test_removes_exact_and_near_duplicates_at_exact_word_offsets(spark):
    passage = generate_words("passage", 700)
    injected_passages = {
        0: passage,
        1: passage[:50],
        2: passage[100:149],
        3: [word.upper() if word.isascii() else word for word in passage],
        4: replace_words(passage[200:280], 40),
        5: passage[300:340] + passage[341:380],
        6: [*passage[400:440], "inserted", *passage[440:480]],
        7: replace_words(passage[500:600], *range(0, 100, 12)),
        8: generate_words("twice", 60) * 2,
    }
    prefixes = {
        doc_id: generate_words(f"before {doc_id}", 230 + 7 * doc_id) + [f"edge{doc_id}"]
        for doc_id in injected_passages
    }
    texts = {
        doc_id: " ".join([*prefixes[doc_id], *words, f"end{doc_id}"])
        for doc_id, words in injected_passages.items()
    }
    docs_df = create_documents_df(spark, texts.items())
    passages_df = find_repeated_passages(docs_df)
    duplicate_ids = (1, 3, 4, 5, 6)
    assert collect_spans(passages_df) == {
        n: [(len(prefixes[n]), len(prefixes[n]) + len(injected_passages[n]), 0)]
        for n in duplicate_ids
    }
    assert collect_by_id(remove_passages(docs_df, passages_df), "text") == texts | {
        n: " ".join([*prefixes[n], f"end{n}"]) for n in duplicate_ids
    }


def test_hash_count_is_derived_from_miss_probability():
    assert [
        PassageSearch(miss_probability=probability).hashes
        for probability in (0.03, 0.002, 1e-6)
    ] == [4, 6, 11]
    assert PassageSearch(threshold=0.5).hashes == 13
    with pytest.raises(ValueError, match="more than 256"):
        PassageSearch(threshold=0.001)


def test_recall_is_high_for_isolated_passages_at_threshold(spark):
    originals = [generate_words(f"lone {index}", 50) for index in range(2000)]
    texts = map(
        " ".join, [*originals, *(replace_words(words, 25) for words in originals)]
    )
    passages_df = find_repeated_passages(create_documents_df(spark, enumerate(texts)))
    # Three false negatives are expected; only one seed in 3,000 would produce more than ten.
    assert passages_df.where("source_id = doc_id - 2000").count() >= 1990


def test_detects_chained_near_duplicates(spark):
    texts = {}
    for chain in range(20):
        passage = generate_words(f"chain {chain}", 50)
        for step, edit_positions in enumerate([(), (10,), (10, 30)]):
            texts[3 * chain + step] = " ".join(replace_words(passage, *edit_positions))
    spans = collect_spans(
        find_repeated_passages(create_documents_df(spark, texts.items()))
    )
    assert all(doc_id % 3 for doc_id in spans)
    assert [spans[last_id] for last_id in range(2, 60, 3)] == [
        [(0, 50, last_id - 1)] for last_id in range(2, 60, 3)
    ]


def test_finds_single_similar_source_among_many_candidates(spark):
    # Every source shingle occurs in dozens of earlier documents, none of which meets the similarity threshold.
    passage = generate_words("crowded", 50)
    distractors = [
        replace_words(passage, *[(6, 18), (30, 42)][n % 2], mark=f"edit{n}-")
        for n in range(100)
    ]
    texts = [
        " ".join(words) for words in (*distractors, passage, replace_words(passage, 24))
    ]
    assert collect_spans(
        find_repeated_passages(create_documents_df(spark, enumerate(texts)))
    ) == {101: [(0, 50, 100)]}


def test_detects_long_passage_that_meets_threshold_only_as_a_whole(spark):
    short = generate_words("short", 98)
    long = generate_words("long", 900)
    injected_passages = [
        short,
        replace_words(short, 48, 49),
        long,
        [*long[:450], *generate_words("inserted", 70), *long[450:]],
    ]
    texts = [
        " ".join([f"edge{doc_id}", *words, f"end{doc_id}"])
        for doc_id, words in enumerate(injected_passages)
    ]
    assert collect_spans(
        find_repeated_passages(create_documents_df(spark, enumerate(texts)))
    ) == {1: [(1, 99, 0)], 3: [(1, 971, 2)]}


@given(
    st.lists(st.text("abcd", min_size=2, max_size=30), min_size=2, max_size=2),
    st.sampled_from([0.5, 0.8]),
)
@settings(deadline=None, max_examples=500)
def test_spans_of_all_lengths_match_brute_force(letters, threshold):
    texts = dict(enumerate(map(" ".join, letters)))
    search = PassageSearch(min_words=6, shingle_words=2, threshold=threshold)
    source, target = (np.array(hash_shingles(text, search)) for text in texts.values())
    spans = list(find_similar_spans(target, source, search))
    covered = {(1, pos) for start, end in spans for pos in range(start, end)}
    assert (
        covered
        == find_near_duplicate_positions(texts, search)
        == find_near_duplicate_positions_by_runs(texts, search)
    )
    candidate_mask = find_candidate_shingles(
        target, np.isin(target, source), np.empty((0, 2), np.int64), search
    )
    assert all(
        candidate_mask[start] and candidate_mask[end - search.shingle_words]
        for start, end in spans
    )


def run_prefilter(source, targets, uncovered_masks, search):
    source_text = ShingledText.of_source(source)
    shingles = np.concatenate(targets)
    codes = np.where(
        np.isin(shingles, source), source_text.distinct.searchsorted(shingles), -1
    )
    return may_add_coverage(
        list(map(ShingledText, targets)),
        codes,
        source_text,
        np.concatenate(uncovered_masks),
        search,
    ).tolist()


@given(
    st.lists(st.text("abcxyz", min_size=1, max_size=16), min_size=2, max_size=6),
    st.integers(0, 8),
)
@settings(deadline=None, max_examples=500)
def test_prefilter_has_no_false_negatives(letters, uncovered_pos):
    search = PassageSearch(min_words=3, shingle_words=1, threshold=0.6)
    source, *targets = (
        np.array(hash_shingles(" ".join(text), search)) for text in letters
    )
    for target, passed in zip(
        targets,
        run_prefilter(
            source,
            targets,
            [np.arange(len(target)) == uncovered_pos for target in targets],
            search,
        ),
    ):
        assert passed or not any(
            start <= uncovered_pos < end
            for start, end in find_similar_spans(target, source, search)
        )


def test_prefilter_rejects_dissimilar_texts():
    passage = generate_words("screened", 50)
    search = PassageSearch()
    texts = [
        passage,
        passage[:30],
        passage[26:],
        replace_words(passage, 25),
        replace_words(passage, 24, 27),
        passage,
    ]
    source, *targets = (
        np.array(hash_shingles(" ".join(words), search)) for words in texts
    )
    uncovered_masks = [
        np.full(len(target), target is not targets[-1]) for target in targets
    ]
    assert run_prefilter(source, targets, uncovered_masks, search) == [
        False,
        False,
        True,
        False,
        False,
    ]


@given(
    st.lists(
        st.tuples(
            st.lists(st.integers(0, 5), min_size=1, max_size=4), st.integers(1, 7)
        ),
        max_size=3,
    )
)
@settings(deadline=None, max_examples=300)
def test_source_compaction_preserves_distinct_spans(cycles):
    def get_distinct_spans(text):
        return {
            (text[a], text[b], frozenset(text[a : b + 1]))
            for b in range(len(text))
            for a in range(b + 1)
        }

    text = [shingle for cycle, repeats in cycles for shingle in cycle * repeats]
    source = ShingledText.of_source(np.array(text, np.int64))
    assert get_distinct_spans(
        source.distinct[source.codes].tolist()
    ) == get_distinct_spans(text)


def test_repeated_source_line_is_compared_at_most_three_times():
    assert len(ShingledText.of_source(np.tile(np.arange(31), 300)).codes) == 3 * 31


def test_materializes_cells_only_for_skewed_min_hashes_without_changing_candidates(
    spark, monkeypatch
):
    rng = random.Random(5)
    passage = generate_words("packed", 300)
    original_store = ScratchDirectory.store
    stored_columns = set()
    texts = [replace_words(passage, 7 * n)[n:] for n in range(12)] + [
        rng.choices("ab", k=120) for _ in range(8)
    ]
    docs_df = create_documents_df(spark, enumerate(map(" ".join, texts))).select(
        "doc_id", "text"
    )

    def spy_store(scratch, df):
        stored_columns.update(df.columns)
        return original_store(scratch, df)

    def collect_candidates():
        with ScratchDirectory(spark) as scratch:
            return sorted(
                passage_candidates.find_candidates(
                    docs_df, PassageSearch(), scratch
                ).collect()
            )

    monkeypatch.setattr(ScratchDirectory, "store", spy_store)
    bucketed_candidates = collect_candidates()
    assert bucketed_candidates and "signature" not in stored_columns
    monkeypatch.setattr(
        passage_candidates,
        "heavy_keys",
        lambda df, *_: [key for key, in df.collect() if key % 2],
    )
    assert collect_candidates() == bucketed_candidates and "signature" in stored_columns


def test_long_runs_of_one_word_are_compared_quickly():
    search = PassageSearch()
    words = generate_words("stutter", 16)
    texts = (
        " ".join(word for word in order for _ in range(400))
        for order in (words, words[::-1])
    )
    target, source = (np.array(hash_shingles(text, search)) for text in texts)
    start_time = time.process_time()
    spans = list(find_similar_spans(target, source, search))
    assert time.process_time() - start_time < 2
    assert spans == [(start, start + 400) for start in range(0, 6400, 400)]


def test_does_not_materialize_all_pairs_for_unmatched_documents(spark, monkeypatch):
    passage = generate_words("crowded", 50)
    original_store = ScratchDirectory.store
    row_counts = []

    def spy_store(scratch, df):
        stored_df = original_store(scratch, df)
        if not {"signature", "shingle", "page"} & set(df.columns):
            row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(ScratchDirectory, "store", spy_store)
    # Each of the 30 targets shares all but five shingles with the 200 distractors, but meets the threshold with none.
    distractors = [
        replace_words(passage, *[(5, 44), (15, 30)][n % 2], mark=f"edit{n}-")
        for n in range(200)
    ]
    targets = [replace_words(passage, 10 + n, mark=f"ask{n}-") for n in range(30)]
    texts = {
        doc_id: " ".join(words) for doc_id, words in enumerate([*distractors, *targets])
    }
    spans = collect_spans(
        find_repeated_passages(create_documents_df(spark, texts.items()))
    )
    covered = {
        (doc_id, pos)
        for doc_id, doc_spans in spans.items()
        for start, end, _ in doc_spans
        for pos in range(start, end)
    }
    assert covered == find_near_duplicate_positions_by_runs(texts, PassageSearch())
    assert max(row_counts) <= 2 * len(texts)


def test_distributes_hot_shingle_across_buckets_and_drops_singletons():
    texts = [f"common own{doc_id} pair{doc_id % 200}" for doc_id in range(400)]
    docs = pa.record_batch({"doc_id": range(400), "text": texts})
    tasks = (
        pack_shingles([docs.slice(start, 20)], width=1, buckets=50)
        for start in range(0, 400, 20)
    )
    blocks = pa.Table.from_batches(
        [block for task in tasks for block in task]
    ).to_pandas()
    buckets = [
        pa.record_batch(group.reset_index(drop=True))
        for _, group in blocks.groupby("bucket")
    ]
    shared_batches = [
        batch for bucket in buckets for batch in filter_shared_shingles([bucket])
    ]
    assert sorted(
        pa.Table.from_batches(shared_batches).to_pandas().groupby("shingle").size()
    ) == [2] * 200 + [400]
    assert max(map(len, shared_batches)) < 150


def test_finds_all_exact_duplicates_in_repetitive_texts(spark, without_broadcasts):
    # A three-word vocabulary causes frequent min-hash ties, so the first document with a signature is rarely the source.
    rng = random.Random(3)
    texts = {
        doc_id: " ".join(rng.choices("abc", [6, 2, 1], k=rng.randint(0, 300)))
        for doc_id in range(60)
    }
    search = PassageSearch(min_words=16, shingle_words=5, threshold=0.99)
    spans = collect_spans(
        find_repeated_passages(create_documents_df(spark, texts.items()), search)
    )
    covered = {
        (doc_id, pos)
        for doc_id, doc_spans in spans.items()
        for start, end, _ in doc_spans
        for pos in range(start, end)
    }
    expected = find_exact_duplicate_positions(texts, 16)
    assert len(expected) > 1000
    assert expected <= covered <= find_near_duplicate_positions(texts, search)
    assert all(
        source_id < doc_id
        for doc_id, doc_spans in spans.items()
        for _, _, source_id in doc_spans
    )


def test_deduplicates_passages_in_sample_corpus(spark, medium_dir):
    texts = collect_by_id(read_corpus_table(spark, medium_dir, "documents"), "text")
    rows = collect_rows(deduplicated_passages(spark, medium_dir))
    expected = find_exact_duplicate_positions(texts)
    covered = {
        (row["doc_id"], pos)
        for row in rows
        for p in row["passages"]
        for pos in range(p["start"], p["end"])
    }
    assert len(rows) == len(texts)
    near_duplicates = find_near_duplicate_positions_by_runs(texts, PassageSearch())
    assert expected <= covered <= near_duplicates and len(covered) > 0.99 * len(
        near_duplicates
    )
    for row in rows:
        words = split_words(texts[row["doc_id"]])
        assert split_words(row["text"]) == [
            word
            for pos, word in enumerate(words)
            if (row["doc_id"], pos) not in covered
        ]
        assert row["removed_words"] == len(words) - len(split_words(row["text"]))
        assert row["repeated"] or row["text"] == texts[row["doc_id"]]


def test_handles_edge_case_rows(odd_docs):
    passages_df = find_repeated_passages(odd_docs)
    assert collect_spans(passages_df) == {7: [(0, 120, -(2**63))]}
    deduplicated_df = remove_passages(odd_docs, passages_df)
    assert deduplicated_df.columns == odd_docs.columns
    assert collect_by_id(deduplicated_df, "text") == EDGE_CASE_TEXTS | {7: ""}


def test_handles_empty_input(no_docs):
    assert collect_rows(remove_passages(no_docs, find_repeated_passages(no_docs))) == []
