from collections import Counter
from math import comb
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dunlin.llm.arrays import rebatch_by_group
from dunlin.llm.binomial import binomial_cdf, lower_tail_cutoff, upper_bound
from dunlin.llm.tables import ScratchDirectory, deduplicate_by_id, store
from dunlin.llm.words import WordOffsets
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, shingle_set, split_words

TEXTS = st.lists(
    st.none() | st.text("aAbé\U0001f600\x00\x1c  \t\n\r", max_size=60),
    min_size=1,
    max_size=6,
)


@given(TEXTS)
@settings(deadline=None)
def test_hashes_match_iff_words_are_equal(texts):
    words = WordOffsets(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ] == expected
    assert (
        len(set(expected))
        == len(set(words.hashes()))
        == len(set(zip(expected, words.hashes())))
    )


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashes, offsets = WordOffsets(
        pa.array(texts, pa.string()), fold_case=True
    ).shingles(width)
    actual = [set(doc_hashes) for doc_hashes in np.split(hashes, offsets[1:-1])]
    expected = [shingle_set(text, width) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@given(st.lists(st.integers(0, 6), max_size=30), st.integers(1, 7))
@settings(deadline=None)
def test_no_group_is_split_between_batches(keys, batch_size):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    rebatched = [
        batch["key"].to_pylist()
        for batch in rebatch_by_group(table.to_batches(batch_size), "key")
    ]
    assert [key for batch in rebatched for key in batch] == sorted(keys)
    assert set(Counter(key for batch in rebatched for key in set(batch)).values()) <= {
        1
    }


def test_binomial_tails_are_exact():
    exact_cdf = np.cumsum([comb(60, k) * 0.3**k * 0.7 ** (60 - k) for k in range(61)])
    assert binomial_cdf(60, 60, 0.3) == pytest.approx(exact_cdf)
    assert lower_tail_cutoff(60, 0.3, 0.01) == np.flatnonzero(exact_cdf <= 0.01)[-1]
    assert (lower_tail_cutoff(58, 0.05, 0.05), lower_tail_cutoff(59, 0.05, 0.05)) == (
        -1,
        0,
    )
    assert upper_bound(0, 100, 0.05) == pytest.approx(1 - 0.05 ** (1 / 100))


def test_deduplicates_to_one_row_per_id(odd_docs):
    deduplicated_df = deduplicate_by_id(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert collect_by_id(deduplicated_df, "text") == EDGE_CASE_TEXTS


def test_scratch_cleanup_deletes_temporary_tables_and_keeps_stored_tables(spark):
    with ScratchDirectory(spark) as scratch:
        temp_df = scratch.store(spark.range(3))
        temp_files = temp_df.inputFiles()
        stored_df = store(temp_df)
    assert temp_files and not any(
        Path(urlparse(file).path).exists() for file in temp_files
    )
    assert stored_df.count() == 3
