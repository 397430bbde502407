"""Encode texts as token ids using a `tokenizers` vocabulary file."""

import os
import re
import string
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from dunlin.llm.arrays import counts_to_offsets, concat_ranges, to_binary
from dunlin.llm.words import WordOffsets

TOKEN_DTYPE = np.dtype("<u4")
CACHE_SLOTS = 1 << 22
CACHE_TOKENS = 1 << 23

# Latin-1 letters, and the punctuation marks that split a word when they follow a letter in a-z.
LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
IS_PUNCTUATION = bytes(
    chr(byte) in string.punctuation.replace("'", "") for byte in range(256)
)

# If whole-text and per-word encoding agree on this text, the tokenizer ignores case and context across splits.
PROBE_TEXT = f" It's 1 2.5,\tthen\n\nthe  END. 'll \u0301\xe9\r\n\x0b\x0c(x) e.g., a.'s <|b|> {LETTERS} \xc9t\xe9"


class Encoder:
    """Encodes batches of texts without adding special tokens. `parse_specials` recognizes those present in the text.

    If the tokenizer encodes words independently, each word is tokenized once and its ids are stored in a fixed-size
    cache keyed by the word's 64-bit hash. This produces the same ids more than ten times faster.
    """

    def __init__(
        self,
        vocabulary: str,
        parse_specials: bool,
        cache_slots: int = CACHE_SLOTS,
        cache_tokens: int = CACHE_TOKENS,
    ):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.encode_special_tokens = not parse_specials
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added = "|".join(
            rf"\Q{token.content}\E"
            for token in added_tokens
            if parse_specials or not token.special
        )
        self._slots = np.zeros(
            cache_slots, [("hash", "u8"), ("start", "i4"), ("count", "i4")]
        )
        self._pool = np.empty(cache_tokens, TOKEN_DTYPE)
        self._filled = 0
        self._ids_of_word = _build_word_tokenizer(self._tokenizer)
        probe = pa.array([PROBE_TEXT])
        self.by_word = np.array_equal(
            self._encode_whole(probe)[0], self._encode_words(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets."""
        # The tokenizer matches added tokens before splitting the text into words.
        has_added_tokens = (
            self._added and pc.any(pc.match_substring_regex(texts, self._added)).as_py()
        )
        return (
            self._encode_words(texts)
            if self.by_word and not has_added_tokens
            else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.fill_null("").to_pylist(), add_special_tokens=False
        )
        return _flatten_token_ids(encoding.ids for encoding in encodings)

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._filled > 0.9 * len(self._pool):
            self._slots[:], self._filled = 0, 0
        words = WordOffsets(texts, fold_case=True)
        starts, ends = _split_at_punctuation(words)
        hashes = words.range_hashes(starts, ends)
        entries = self._slots.take(self._slot_of(hashes))
        misses = np.flatnonzero(entries["hash"] != hashes)
        uncached_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        lengths = (ends - starts)[misses[first_indices]]
        uncached_words = to_binary(
            words.data[concat_ranges(starts[misses[first_indices]], lengths)],
            counts_to_offsets(lengths),
        )
        entries[misses] = self._learn(
            uncached_words.cast(pa.string()), uncached_hashes
        )[inverse]
        counts = entries["count"].astype(np.int64)
        return (
            self._pool[concat_ranges(entries["start"], counts)],
            counts_to_offsets(counts)[np.searchsorted(starts, words.bounds)],
        )

    def _learn(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Tokenize and cache distinct words, returning their new cache entries."""
        ids, offsets = _flatten_token_ids(
            map(self._ids_of_word, words.to_numpy(zero_copy_only=False))
        )
        if self._filled + len(ids) > len(self._pool):
            self._pool = np.resize(self._pool, self._filled + len(ids))
        self._pool[self._filled : self._filled + len(ids)] = ids
        entries = np.empty(len(words), self._slots.dtype)
        entries["hash"], entries["start"], entries["count"] = (
            hashes,
            self._filled + offsets[:-1],
            np.diff(offsets),
        )
        self._slots[self._slot_of(hashes)] = entries
        self._filled += len(ids)
        return entries

    def _slot_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % len(self._slots)).astype(np.int64)


def _split_at_punctuation(words: WordOffsets) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end offsets, splitting "word," in two to avoid a cache entry per punctuation suffix."""
    punctuation_positions = np.flatnonzero(
        np.frombuffer(words.data.tobytes().translate(IS_PUNCTUATION), bool)
    )
    previous_bytes = words.data[punctuation_positions - 1]
    split_points = punctuation_positions[
        (previous_bytes >= ord("a")) & (previous_bytes <= ord("z"))
    ]
    return tuple(
        np.sort(np.concatenate([bounds, split_points]), kind="stable")
        for bounds in (words.starts, words.ends)
    )


def _build_word_tokenizer(tokenizer: Tokenizer) -> Callable[[str], list[int]]:
    """Build a word encoder. Normalization costs more than the model, so letter-only words use a precomputed table."""

    def preprocess_letter(letter: str) -> str:
        text = (
            tokenizer.normalizer.normalize_str(letter)
            if tokenizer.normalizer is not None
            else letter
        )
        pieces = (
            tokenizer.pre_tokenizer.pre_tokenize_str(text)
            if tokenizer.pre_tokenizer is not None
            else [(text, 0)]
        )
        return "".join(piece for piece, _ in pieces)

    translation_table = {ord(letter): preprocess_letter(letter) for letter in LETTERS}
    is_letters_only = re.compile(f"[{LETTERS}]+").fullmatch
    tokenize = tokenizer.model.tokenize

    def encode_word(word: str) -> list[int]:
        if is_letters_only(word):
            return [token.id for token in tokenize(word.translate(translation_table))]
        return tokenizer.encode(word, add_special_tokens=False).ids

    return encode_word


def _flatten_token_ids(sequences: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids, offsets = [], [0]
    for sequence in sequences:
        ids += sequence
        offsets.append(len(ids))
    return np.array(ids, TOKEN_DTYPE), np.array(offsets)


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, parse_specials: bool
) -> Callable[[], Encoder]:
    """Return a function that tasks call to get their worker's lazily initialized `Encoder`.

    The vocabulary is broadcast, so executors do not need a copy of the file. Workers retain broadcast values
    across tasks, so the encoder's cache is reused too.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"vocabulary": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast_state.value:
            # Spark already runs one task per core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["vocabulary"], parse_specials
            )
        return broadcast_state.value["encoder"]

    return get_encoder
