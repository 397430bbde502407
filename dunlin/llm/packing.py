"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Each task tokenizes its own documents and keeps a fixed number of sequences open. A piece is added to the open sequence
with the tightest fit; if none has room, the fullest is flushed to free a slot. Only the sequences still open at the
end of a task are shuffled, to be merged with the leftovers of a few other tasks.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count, islice
from operator import attrgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dunlin.llm.arrays import rebatch_by_text_size
from dunlin.llm.tables import select_id_and_text, store
from dunlin.llm.tokens import TOKEN_DTYPE, Encoder, broadcast_encoder

PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(pa.struct({name: pa.int64() for name in PIECE_FIELDS})),
        "leftover": pa.bool_(),
    }
)

IDS_PER_TASK = 1 << 32
TASKS_PER_MERGE = 8
SEQUENCES_PER_BATCH = 256

# Leftover sequences that still need more padding than this after merging are filled by splitting a document.
MAX_PADDING_FRACTION = 1 / 64


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def part(self, offset: int, length: int) -> Self:
        return Piece(
            self.doc_id,
            self.start + offset,
            self.doc_tokens,
            self.ids[offset : offset + length].copy(),
        )


@dataclass
class SequenceBuffer:
    """Accumulates the pieces of one sequence and tracks its remaining capacity."""

    room: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.room -= len(piece.ids)


class BestFitPacker:
    """Online best-fit packer with at most `limit` open buffers, kept in `windows` from fullest to emptiest."""

    def __init__(self, capacity: int, limit: int):
        self.capacity = capacity
        self.limit = limit
        self.windows = []

    def place(self, pieces: Iterable[Piece]) -> Iterator[SequenceBuffer]:
        """Pack the pieces in input order, yielding each buffer when it is full or evicted."""
        remaining_capacity = attrgetter("room")
        for piece in pieces:
            best_index = bisect_left(
                self.windows, len(piece.ids), key=remaining_capacity
            )
            buffer = (
                self.windows.pop(best_index)
                if best_index < len(self.windows)
                else SequenceBuffer(self.capacity)
            )
            buffer.add(piece)
            if buffer.room == 0:
                yield buffer
                continue
            if len(self.windows) == self.limit:
                yield self.windows.pop(0)
            insort(self.windows, buffer, key=remaining_capacity)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    open_windows: int = 128,
    pad_id: int = 0,
    parse_specials: bool = True,
) -> DataFrame:
    """Pack `docs` (doc_id, text) into sequences of at most `capacity` tokens, appending `end_id` to each document.

    Returns one row per sequence: `sequence_id` (unique, not consecutive), `n_tokens`, `ids` (little-endian unsigned
    32-bit integers) and `pieces`, which lists each piece's doc_id, `start` within the document, `length`, the
    document's `doc_tokens`, and `offset` in the sequence. `ids` is padded to `capacity` with `pad_id`, unless
    `n_tokens` is a power of two. A document is split only if it exceeds `capacity`, or to fill the last sequences.
    As in the tokenizer itself, special tokens in the text are encoded as their ids, unless `parse_specials` is False.

    Every row is packed, including duplicates, and a null doc_id stays null. A null or empty text produces only the
    end token. Other columns are ignored, and empty input returns no sequences.
    """
    if capacity < 1 or open_windows < 1:
        raise ValueError("capacity and open_windows must be positive")
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, parse_specials)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(capacity, open_windows)
        sequence_ids = count(TaskContext.get().partitionId() * IDS_PER_TASK)
        yield from _to_record_batches(
            packer.place(
                _tokenize_into_pieces(batches, get_encoder(), end_id, capacity)
            ),
            sequence_ids,
            False,
        )
        yield from _to_record_batches(packer.windows, sequence_ids, True)

    def merge_group(leftovers: pa.Table) -> pa.Table:
        leftovers = leftovers.sort_by("sequence_id")
        # Each task assigns ids to its leftovers last, so the ids after the highest leftover id are unused.
        sequence_ids = count(leftovers["sequence_id"][-1].as_py() + 1)
        buffers = merge_leftovers(_deserialize_pieces(leftovers), capacity)
        return pa.Table.from_batches(
            _to_record_batches(buffers, sequence_ids, False), SEQUENCE_SCHEMA
        )

    schema = from_arrow_schema(SEQUENCE_SCHEMA)
    # Leftovers depend on row order, so materialize the output to ensure both reads below see the same task attempts.
    packed = store(
        select_id_and_text(docs).mapInArrow(pack_partition, schema),
        partition_by=["leftover"],
    )
    merge_key = F.expr(f"sequence_id div {IDS_PER_TASK * TASKS_PER_MERGE}").alias(
        "neighbours"
    )
    merged = (
        packed.where("leftover").groupBy(merge_key).applyInArrow(merge_group, schema)
    )
    padded = F.rpad(
        "ids",
        capacity * TOKEN_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes()),
    )
    token_ids = (
        F.when(F.bit_count("n_tokens") == 1, F.col("ids"))
        .otherwise(padded)
        .alias("ids")
    )
    return (
        packed.where("not leftover")
        .unionByName(merged)
        .select("sequence_id", "n_tokens", token_ids, "pieces")
    )


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with `sequence_id`, the piece's fields and its token `ids`."""
    byte_offset, byte_length = (
        F.col(name).cast("int") * TOKEN_DTYPE.itemsize for name in ("offset", "length")
    )
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    return pieces.withColumn("ids", F.substring("ids", byte_offset + 1, byte_length))


def merge_leftovers(pieces: list[Piece], capacity: int) -> Iterator[SequenceBuffer]:
    """Repack using best-fit decreasing, then compact underfilled buffers by splitting pieces so only the last is partial."""
    packer = BestFitPacker(capacity, len(pieces))
    yield from packer.place(sorted(pieces, key=lambda piece: -len(piece.ids)))
    output_buffer = SequenceBuffer(capacity)
    for buffer in packer.windows:
        if buffer.room <= MAX_PADDING_FRACTION * capacity:
            yield buffer
            continue
        for piece in buffer.pieces:
            remaining_capacity = output_buffer.room
            output_buffer.add(piece.part(0, remaining_capacity))
            if output_buffer.room == 0:
                yield output_buffer
                output_buffer = SequenceBuffer(capacity)
            if remaining_capacity < len(piece.ids):
                output_buffer.add(piece.part(remaining_capacity, capacity))
    if output_buffer.pieces:
        yield output_buffer


def _tokenize_into_pieces(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int, capacity: int
) -> Iterator[Piece]:
    for batch in rebatch_by_text_size(batches):
        token_ids, offsets = encoder.encode(batch["text"])
        tokens_by_doc = np.split(
            np.insert(token_ids, offsets[1:], end_id),
            offsets[1:-1] + np.arange(1, len(batch)),
        )
        for doc_id, tokens in zip(batch["doc_id"].to_pylist(), tokens_by_doc):
            full_doc = Piece(doc_id, 0, len(tokens), tokens)
            yield from (
                full_doc.part(start, capacity)
                for start in range(0, len(tokens), capacity)
            )


def _deserialize_pieces(sequences: pa.Table) -> list[Piece]:
    pieces = []
    for token_bytes, piece_metadata in zip(
        sequences["ids"].to_pylist(), sequences["pieces"].to_pylist()
    ):
        token_ids = np.frombuffer(token_bytes, TOKEN_DTYPE)
        for doc_id, start, length, doc_tokens, offset in map(
            dict.values, piece_metadata
        ):
            pieces.append(
                Piece(doc_id, start, doc_tokens, token_ids[offset : offset + length])
            )
    return pieces


def _to_record_batches(
    buffers: Iterable[SequenceBuffer], sequence_ids: Iterator[int], is_leftover: bool
) -> Iterator[pa.RecordBatch]:
    rows = (
        _to_row(buffer) | {"sequence_id": next(sequence_ids), "leftover": is_leftover}
        for buffer in buffers
    )
    while batch := list(islice(rows, SEQUENCES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch, SEQUENCE_SCHEMA)


def _to_row(buffer: SequenceBuffer) -> dict:
    piece_metadata, offset = [], 0
    for piece in buffer.pieces:
        piece_metadata.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        )
        offset += len(piece.ids)
    return {
        "n_tokens": offset,
        "ids": b"".join(piece.ids.tobytes() for piece in buffer.pieces),
        "pieces": piece_metadata,
    }
