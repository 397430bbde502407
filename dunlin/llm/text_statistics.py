"""Per-document text statistics used by the quality rules and the quality classifier."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from dunlin.llm.arrays import splitmix64, rolling_hashes, rebatch_by_text_size
from dunlin.llm.tables import select_id_and_text
from dunlin.llm.words import WordOffsets

# Byte classes to count. Continuation bytes are UTF-8 bytes that do not start a code point.
BYTE_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_stops": b".",
    "n_exclamations": b"!?",
    "continuation": bytes(range(0x80, 0xC0)),
}
CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(BYTE_CLASSES.values(), 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)

REPEAT_NGRAM_SIZE = 3
SHORT_WORD_BYTES = 3

STATISTICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "the characters # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in runs of three that occur twice or more, the first time included",
    "n_lines": "lines with a word",
    "n_short_words": "words of at most three bytes",
    "n_capitals": "the letters A to Z",
    "n_digits": "the digits 0 to 9",
    "n_stops": "full stops",
    "n_exclamations": "exclamation and question marks",
}


def compute_text_statistics(docs: DataFrame, *passthrough_columns: Column) -> DataFrame:
    """Return doc_id, `passthrough_columns` and the `STATISTICS` of each row's full text. Null text yields all zeros."""
    input_df = select_id_and_text(docs, *passthrough_columns)
    passthrough_schema = input_df.drop("text").schema

    def compute_batch_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words = WordOffsets(batch["text"])
            counts = (
                _byte_counts(words)
                | _line_counts(words)
                | {"n_repeat_words": _repeated_word_counts(words)}
            )
            columns = [
                *batch.drop_columns("text").columns,
                *(counts[name] for name in STATISTICS),
            ]
            yield pa.record_batch(columns, [*passthrough_schema.names, *STATISTICS])

    return input_df.mapInArrow(
        compute_batch_statistics,
        StructType(
            [
                *passthrough_schema,
                *(StructField(name, LongType()) for name in STATISTICS),
            ]
        ),
    )


def share(numerator: str, denominator: str) -> Column:
    """Return the ratio of two count columns, treating 0 / 0 as 0."""
    return F.col(numerator) / F.greatest(F.col(denominator), F.lit(1))


def _byte_counts(words: WordOffsets) -> dict[str, np.ndarray]:
    num_texts = len(words.counts)
    num_classes = len(BYTE_CLASSES)
    classes = np.frombuffer(words.data.tobytes().translate(CLASS_OF_BYTE), np.uint8)
    positions = np.flatnonzero(classes > 0)
    flat_counts = np.bincount(
        words.text_of_byte(positions) * num_classes + classes[positions] - 1,
        minlength=num_texts * num_classes,
    )
    counts = dict(zip(BYTE_CLASSES, flat_counts.reshape(num_texts, num_classes).T))
    text_indices = words.text_of_word()
    lengths = words.ends - words.starts
    return counts | {
        "n_words": words.counts,
        "word_chars": np.bincount(text_indices, lengths, num_texts).astype(np.int64)
        - counts["continuation"],
        "n_short_words": np.bincount(
            text_indices[lengths <= SHORT_WORD_BYTES], minlength=num_texts
        ),
    }


def _line_counts(words: WordOffsets) -> dict[str, np.ndarray]:
    ends = np.flatnonzero(words.data == 0x0A)
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_words = np.searchsorted(words.starts, ends) > np.searchsorted(
        words.starts, starts
    )
    starts, ends = starts[has_words], ends[has_words]
    text_indices = words.text_of_byte(starts)
    _, first_indices = np.unique(
        words.range_hashes(starts, ends) ^ splitmix64(text_indices), return_index=True
    )
    line_counts, distinct_counts = (
        np.bincount(indices, minlength=len(words.counts))
        for indices in (text_indices, text_indices[first_indices])
    )
    return {"n_lines": line_counts, "n_dup_lines": line_counts - distinct_counts}


def _repeated_word_counts(words: WordOffsets) -> np.ndarray:
    text_indices = words.text_of_word()
    # Salt word hashes with the text index so n-grams match only within a text, and never when they span two texts.
    ngram_hashes = rolling_hashes(
        words.hashes() ^ splitmix64(text_indices), REPEAT_NGRAM_SIZE
    )
    order = np.argsort(ngram_hashes)
    duplicates = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    repeat_starts = np.concatenate([order[duplicates], order[duplicates + 1]])
    is_repeated = np.zeros(len(text_indices), bool)
    for offset in range(REPEAT_NGRAM_SIZE):
        is_repeated[repeat_starts + offset] = True
    return np.bincount(text_indices[is_repeated], minlength=len(words.counts))
