"""Shuffle large volumes of small numeric records as packed blocks, materializing only the needed ones as Spark rows.

Blocks use a byte-plane layout: the first byte of every value, then the second byte, and so on. This keeps the high
bytes of IDs and positions contiguous, so they compress well during the shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dunlin.llm.arrays import run_offsets, rebatch_by_group
from dunlin.session import get_shuffle_partitions

Columns = Sequence[np.ndarray]

BLOCK_SCHEMA = "bucket long, block binary"

# Approximate bytes of source text per bucket, and approximate number of rows that a task packs at a time.
BUCKET_BYTES = 1 << 22
ROWS_PER_PACK = 1 << 19
BUCKETS_PER_PARTITION = 4


def bucket_count(spark: SparkSession, text_bytes: int) -> int:
    """Return a bucket count high enough to keep buckets small and spread them across all shuffle partitions."""
    return max(
        text_bytes // BUCKET_BYTES + 1,
        BUCKETS_PER_PARTITION * get_shuffle_partitions(spark),
    )


def repartition_by_bucket(blocks: DataFrame) -> DataFrame:
    return blocks.repartition("bucket").sortWithinPartitions("bucket")


def coalesce_chunks(chunks: Iterable[Columns]) -> Iterator[Columns]:
    """Concatenate column chunks into batches of about `ROWS_PER_PACK` rows."""
    buffer, num_rows = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_rows += len(chunk[0])
        if num_rows >= ROWS_PER_PACK:
            concatenated, buffer, num_rows = (
                [np.concatenate(column) for column in zip(*buffer)],
                [],
                0,
            )
            yield concatenated
    if num_rows:
        yield [np.concatenate(column) for column in zip(*buffer)]


def pack_buckets(columns: Columns, hashes: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Pack rows into a `BLOCK_SCHEMA` batch. Rows with equal `hashes` go to the same bucket."""
    bucket_ids = (hashes.view(np.uint64) % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    offsets = run_offsets(bucket_ids[order])
    planes = np.stack(
        [plane for column in columns for plane in _to_byte_planes(column[order])]
    )
    blocks = [
        planes[:, start:end].copy().tobytes()
        for start, end in pairwise(offsets.tolist())
    ]
    return pa.record_batch(
        {"bucket": bucket_ids[order[offsets[:-1]]].astype(np.int64), "block": blocks}
    )


def unpack_buckets(
    batches: Iterable[pa.RecordBatch], *dtypes: type
) -> Iterator[Columns]:
    """Unpack `BLOCK_SCHEMA` batches sorted by bucket, yielding the columns of a few complete buckets at a time."""
    width = sum(np.dtype(dtype).itemsize for dtype in dtypes)
    for batch in rebatch_by_group(batches, "bucket"):
        planes = np.hstack(
            [
                np.frombuffer(block, np.uint8).reshape(width, -1)
                for block in batch["block"].to_pylist()
            ]
        )
        columns = [np.empty(planes.shape[1], dtype) for dtype in dtypes]
        for target, plane in zip(
            (target for column in columns for target in _to_byte_planes(column)), planes
        ):
            target[:] = plane
        yield columns


class Groups:
    """Rows grouped by key. `order` holds the indices that sort rows by key, and `sizes` the row count per group."""

    def __init__(self, keys: np.ndarray):
        self.order = np.argsort(keys)
        offsets = run_offsets(keys[self.order])
        self._starts = offsets[:-1]
        self.sizes = np.diff(offsets)

    def total(self, reducer: np.ufunc, sorted_values: np.ndarray) -> np.ndarray:
        """Reduce each group and repeat the result for each of its rows. `sorted_values` must be arranged by `order`."""
        return reducer.reduceat(sorted_values, self._starts).repeat(self.sizes)


def _to_byte_planes(column: np.ndarray) -> np.ndarray:
    return column.view(np.uint8).reshape(-1, column.itemsize).T
