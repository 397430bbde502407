import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dunlin.llm.packing import (
    BestFitPacker,
    Piece,
    merge_leftovers,
    pack_documents,
    explode_sequence_pieces,
)
from dunlin.llm.queries import read_corpus_table, packed_pieces
from dunlin.llm.tokens import TOKEN_DTYPE, Encoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    create_documents_df,
    generate_prose,
    collect_rows,
)

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"aZsé'.,!#<|1 \n\tßÿİΣ̸́  \x1c\x85", "'ll", "<|endoftext|>", "The"]
)


@pytest.fixture(scope="module")
def ids_of(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def cramped_encoder(tokenizer_path):
    return Encoder(
        Path(tokenizer_path).read_text(encoding="utf-8"),
        True,
        cache_slots=16,
        cache_tokens=64,
    )


def make_chunks(*lengths):
    return [
        Piece(doc_id, 0, length, np.zeros(length, TOKEN_DTYPE))
        for doc_id, length in enumerate(lengths)
    ]


def get_chunk_lengths(windows):
    return [[len(chunk.ids) for chunk in window.pieces] for window in windows]


@given(
    texts=st.lists(
        st.none() | st.text() | st.lists(EDGE_CASE_FRAGMENTS, max_size=40).map("".join),
        min_size=1,
        max_size=4,
    )
)
@settings(deadline=None, max_examples=500)
def test_word_cache_does_not_change_token_ids(cramped_encoder, ids_of, texts):
    assert cramped_encoder.by_word
    token_ids, offsets = cramped_encoder.encode(pa.array(texts, pa.string()))
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
    ] == list(map(ids_of, texts))


def test_whitespace_preserving_tokenizer_encodes_whole_text(tokenizer_path):
    path = Path(tokenizer_path).with_name("byte_bpe_50k.json")
    text = "Two  spaces,\n\nthen more."
    token_ids, _ = Encoder(
        path.read_text(encoding="utf-8"), parse_specials=True
    ).encode(pa.array([text]))
    assert Tokenizer.from_file(str(path)).encode(text).ids == token_ids.tolist()


def test_special_tokens_can_be_encoded_as_plain_text(tokenizer_path, ids_of):
    encoder = Encoder(
        Path(tokenizer_path).read_text(encoding="utf-8"), parse_specials=False
    )
    assert encoder.encode(pa.array(["<|endoftext|>"]))[0].tolist() == ids_of(
        "<| endoftext |>"
    )


def test_packer_uses_best_fit_and_evicts_fullest_window():
    packer = BestFitPacker(capacity=10, limit=2)
    assert get_chunk_lengths(packer.place(make_chunks(5, 7, 2, 6, 10, 4, 8))) == [
        [7, 2],
        [10],
        [6, 4],
    ]
    assert get_chunk_lengths(packer.windows) == [[8], [5]]


def test_merge_leftovers_splits_chunks_only_to_fill_remaining_capacity():
    assert get_chunk_lengths(merge_leftovers(make_chunks(30, 60, 70, 60, 60), 100)) == [
        [70, 30],
        [60, 40],
        [20, 60],
    ]


def test_packed_documents_round_trip_across_partitions(spark, tokenizer_path, ids_of):
    texts = {
        doc_id: generate_prose(
            doc_id, random.Random(doc_id).choice([3, 10, 25, 40, 300])
        )
        for doc_id in range(900)
    }
    docs = create_documents_df(spark, texts.items(), partitions=18)
    sequences = collect_rows(
        pack_documents(
            docs, tokenizer_path, end_id=2, capacity=256, open_windows=8, pad_id=9
        )
    )
    chunks_by_doc = defaultdict(dict)
    for row in sequences:
        token_ids = np.frombuffer(row["ids"], TOKEN_DTYPE).tolist()
        num_tokens = row["n_tokens"]
        assert token_ids[num_tokens:] == [9] * (
            0 if num_tokens.bit_count() == 1 else 256 - num_tokens
        )
        assert [c["offset"] for c in row["pieces"]] + [num_tokens] == [
            0,
            *np.cumsum([c["length"] for c in row["pieces"]]),
        ]
        for chunk in row["pieces"]:
            chunks_by_doc[chunk["doc_id"]][chunk["start"]] = token_ids[
                chunk["offset"] :
            ][: chunk["length"]]
    restored = {
        doc_id: [token for start in sorted(chunks) for token in chunks[start]]
        for doc_id, chunks in chunks_by_doc.items()
    }
    assert restored == {doc_id: [*ids_of(text), 2] for doc_id, text in texts.items()}
    assert len({row["sequence_id"] for row in sequences}) == len(sequences)
    assert (
        sum(row["n_tokens"] for row in sequences)
        == sum(map(len, restored.values()))
        > 0.97 * 256 * len(sequences)
    )


def test_sample_corpus_packs_with_low_padding_overhead(
    spark, small_dir, tokenizer_path, ids_of
):
    texts = collect_by_id(read_corpus_table(spark, small_dir, "documents"), "text")
    tokens_by_doc = {
        doc_id: np.array([*ids_of(text), 2], TOKEN_DTYPE)
        for doc_id, text in texts.items()
    }
    rows = collect_rows(packed_pieces(spark, small_dir, tokenizer_path))
    for row in rows:
        doc_tokens = tokens_by_doc[row["doc_id"]]
        assert (row["doc_tokens"], row["ids_crc32"]) == (
            len(doc_tokens),
            zlib.crc32(doc_tokens[row["start"] :][: row["length"]]),
        )
    total_tokens = sum(map(len, tokens_by_doc.values()))
    assert sum(row["length"] for row in rows) == total_tokens
    assert len({row["sequence_id"] for row in rows}) <= 1.01 * total_tokens / 4096 + 1


def test_handles_edge_case_rows(odd_docs, tokenizer_path, ids_of):
    chunks = collect_rows(
        explode_sequence_pieces(pack_documents(odd_docs, tokenizer_path, end_id=2))
    )
    token_counts = Counter(
        (row["doc_id"], token)
        for row in chunks
        for token in np.frombuffer(row["ids"], TOKEN_DTYPE).tolist()
    )
    assert token_counts == Counter(
        (doc_id, token)
        for doc_id, text, *_ in EDGE_CASE_ROWS
        for token in [*ids_of(text), 2]
    )


def test_handles_empty_input(no_docs, tokenizer_path):
    assert collect_rows(pack_documents(no_docs, tokenizer_path, end_id=2)) == []
