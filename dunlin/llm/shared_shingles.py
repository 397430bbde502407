"""Find shingles that occur in more than one document.

Most shingles occur in only one document, so shingles are shuffled in packed blocks and filtered before being expanded
into rows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.llm.arrays import (
    splitmix64,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    rebatch_by_text_size,
)
from dunlin.llm.buckets import (
    BLOCK_SCHEMA,
    Columns,
    Groups,
    bucket_count,
    repartition_by_bucket,
    coalesce_chunks,
    pack_buckets,
    unpack_buckets,
)
from dunlin.llm.tables import ScratchDirectory, with_key_aggregates
from dunlin.llm.words import WordOffsets

Batches = Iterator[pa.RecordBatch]

POSTING_SCHEMA = "shingle long, doc_id long, earliest long, holders long"


def find_shared_shingles(
    docs: DataFrame, text_bytes: int, width: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return materialised (shingle, doc_id) postings for every shingle that occurs in more than one document.

    Each posting includes the shingle's smallest doc_id (`earliest`) and its document frequency (`holders`).
    `text_bytes` is the approximate total size of the texts.
    """
    pack = partial(
        pack_shingles, width=width, buckets=bucket_count(docs.sparkSession, text_bytes)
    )
    # The bucket of a hot shingle depends on row order, so sort to keep task retries deterministic.
    blocks = docs.sortWithinPartitions("doc_id").mapInArrow(pack, BLOCK_SCHEMA)
    postings = scratch.store(
        repartition_by_bucket(blocks).mapInArrow(filter_shared_shingles, POSTING_SCHEMA)
    )
    hot_postings = postings.filter("holders is null").select("shingle", "doc_id")
    hot_with_aggregates = scratch.store(
        with_key_aggregates(
            hot_postings, "shingle", earliest=F.min("doc_id"), holders=F.count("*")
        )
    )
    return postings.filter("holders is not null").unionByName(hot_with_aggregates)


def pack_shingles(batches: Batches, width: int, buckets: int) -> Batches:
    """Pack the distinct shingles of each text into `BLOCK_SCHEMA` blocks, salting hot shingles to avoid skew.

    A shingle is hot if it has four or more postings in a chunk. Two go to the shingle's own bucket and the rest to a
    salted bucket, and all are flagged. This distributes even a shingle that occurs in every document, while each
    posting of a shared shingle is still co-located with at least one other.
    """
    for shingles, doc_ids in coalesce_chunks(
        _extract_distinct_shingles(batch, width)
        for batch in rebatch_by_text_size(batches)
    ):
        groups = Groups(shingles)
        is_hot = np.empty(len(doc_ids), bool)
        bucket_keys = shingles.copy()
        is_hot[groups.order] = is_hot_sorted = np.repeat(
            groups.sizes >= 4, groups.sizes
        )
        salted_indices = groups.order[
            is_hot_sorted & (concat_ranges(0, groups.sizes) >= 2)
        ]
        bucket_keys[salted_indices] = splitmix64(
            shingles[salted_indices] ^ splitmix64(doc_ids[:1])
        )
        yield pack_buckets([shingles, doc_ids, is_hot], bucket_keys, buckets)


def filter_shared_shingles(batches: Batches) -> Batches:
    """Yield `POSTING_SCHEMA` rows for the shingles that occur more than once in their bucket.

    Expects `BLOCK_SCHEMA` batches sorted by bucket. The aggregates are null for shingles salted across buckets.
    """
    for shingles, doc_ids, is_hot in unpack_buckets(batches, np.int64, np.int64, bool):
        all_groups = Groups(shingles)
        shared_indices = all_groups.order[
            np.repeat(all_groups.sizes > 1, all_groups.sizes)
        ]
        shared_groups = Groups(shingles[shared_indices])
        shared_indices = shared_indices[shared_groups.order]
        null_mask = shared_groups.total(np.logical_or, is_hot[shared_indices])
        min_doc_ids = pa.array(
            shared_groups.total(np.minimum, doc_ids[shared_indices]), mask=null_mask
        )
        doc_counts = pa.array(
            shared_groups.sizes.repeat(shared_groups.sizes), mask=null_mask
        )
        yield pa.record_batch(
            dict(
                shingle=shingles[shared_indices],
                doc_id=doc_ids[shared_indices],
                earliest=min_doc_ids,
                holders=doc_counts,
            )
        )


def _extract_distinct_shingles(docs: pa.RecordBatch, width: int) -> Columns:
    """Return the distinct shingles of each text and their corresponding document ids."""
    shingles, offsets = WordOffsets(docs["text"], fold_case=True).shingles(width)
    row_indices = offsets_to_row_indices(offsets)
    dedup_keys = shingles ^ splitmix64(row_indices)
    keep_mask = np.zeros(len(row_indices), bool)
    order = np.argsort(dedup_keys)
    keep_mask[order[run_offsets(dedup_keys[order])[:-1]]] = True
    return shingles[keep_mask], docs["doc_id"].to_numpy()[row_indices[keep_mask]]
