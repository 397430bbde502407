"""Helpers for NumPy operations inside Spark tasks.

Ragged arrays are stored as one flat array plus `offsets`: row `i` is `values[offsets[i]:offsets[i + 1]]`.
"""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process data in chunks of about this size to keep temporary arrays small and in the CPU cache.
CHUNK_BYTES = 1 << 19

# The increment and the two multipliers of the SplitMix64 generator.
SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to 64-bit hashes."""
    hashes = values.astype(np.uint64)
    hashes += SPLITMIX_GAMMA
    hashes ^= hashes >> 30
    hashes *= SPLITMIX_MULTIPLIERS[0]
    hashes ^= hashes >> 27
    hashes *= SPLITMIX_MULTIPLIERS[1]
    hashes ^= hashes >> 31
    return hashes


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` consecutive hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    window_hashes = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        window_hashes *= SPLITMIX_GAMMA
        window_hashes += hashes[offset : offset + num_windows]
    return splitmix64(window_hashes)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers starting at `starts[i]`."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(counts_to_offsets(values)[offsets])


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets that split an array into runs of equal values."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each row's values as one byte string."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    return to_binary(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def from_binary(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a string or binary column. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def from_lists(column: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the values and offsets of a list column, treating null lists as empty."""
    return column.flatten(), counts_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def text_slices(texts: pa.Array) -> list[slice]:
    """Return slices of consecutive texts totalling about `CHUNK_BYTES` each. Individual texts are never split."""
    starts = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    return [
        slice(*bounds)
        for bounds in pairwise(run_offsets(starts // CHUNK_BYTES).tolist())
    ]


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying `text_slices` to its `text` column."""
    return (
        batch[row_slice]
        for batch in _release_memory_after(batches)
        for row_slice in text_slices(batch["text"])
    )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 8 * CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch into batches of about `target_bytes` bytes."""
    for batch in _release_memory_after(batches):
        rows_per_batch = max(len(batch) * target_bytes // max(batch.nbytes, 1), 1)
        yield from (
            batch.slice(start, rows_per_batch)
            for start in range(0, len(batch), rows_per_batch)
        )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield small batches without splitting any group. The input must be sorted by the integer column `key`."""
    buffer = []
    for chunk in rebatch_by_size(batches):
        keys = chunk[key].to_numpy()
        last_group_start = int(run_offsets(keys)[-2])
        if last_group_start or (buffer and buffer[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*buffer, chunk[:last_group_start]])
            buffer = []
        buffer.append(chunk[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def _release_memory_after(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield all batches, then release unused memory so that reused Spark workers do not retain their peak usage."""
    yield from batches
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
