"""Generate candidate passages: group windows by min-hash, build cells from the shared ones, and pair cells by signature."""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.llm.arrays import (
    rebatch_by_size,
    from_lists,
    splitmix64,
    columns_to_numpy,
    offsets_to_row_indices,
    run_offsets,
    rebatch_by_group,
)
from dunlin.llm.buckets import (
    BLOCK_SCHEMA,
    Groups,
    bucket_count,
    repartition_by_bucket,
    coalesce_chunks,
    pack_buckets,
    unpack_buckets,
)
from dunlin.llm.compact_windows import (
    CELL_SCHEMA,
    POSITION_DTYPE,
    POSITION_EXPRESSIONS,
    PassageSearch,
    generate_compact_windows,
    generate_signature_cells,
)
from dunlin.llm.passage_pages import PAGE_WORDS
from dunlin.llm.tables import ScratchDirectory, with_key_aggregates
from dunlin.operators.skew import heavy_keys

Batches = Iterator[pa.RecordBatch]

SHARED_WINDOW_SCHEMA = "min_hash long, doc_id long, place long"
WINDOW_LIST_SCHEMA = "doc_id long, min_hash array<long>, place array<long>"
ALIGNMENT_KEYS = ("doc_id", "page", "source_id", "source_page", "shift")
CANDIDATE_SCHEMA = ", ".join(
    f"{name} long" for name in (*ALIGNMENT_KEYS, "first", "last")
)


def find_candidates(
    docs: DataFrame, search: PassageSearch, scratch: ScratchDirectory
) -> DataFrame:
    """Materialize candidate passage intervals per page, each with its source page and word offset (`shift`) to the source.

    Cells are bucketed by their first min-hash. Cells of a hot key, too frequent for one bucket, are paired as plain rows.
    """
    num_buckets = bucket_count(
        docs.sparkSession, docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    )
    with ScratchDirectory(docs.sparkSession) as staging:
        windows = staging.store(_find_shared_windows(docs, search, num_buckets))
        min_hashes = windows.select(F.explode("min_hash").alias("min_hash"))
        hot_keys = np.array(
            heavy_keys(min_hashes, "min_hash", min_hashes.count()), np.int64
        )

        def bucket_cells(batches: Batches) -> Batches:
            cells = (
                columns_to_numpy(batch, *batch.column_names)
                for batch in _generate_filtered_cells(
                    batches, search, hot_keys, among=False
                )
            )
            return (
                pack_buckets(columns, min_hash, num_buckets)
                for min_hash, *columns in coalesce_chunks(cells)
            )

        pairs = repartition_by_bucket(
            windows.mapInArrow(bucket_cells, BLOCK_SCHEMA)
        ).mapInArrow(_pair_bucketed_cells, CANDIDATE_SCHEMA)
        if len(hot_keys):
            hot_cells = windows.mapInArrow(
                partial(
                    _generate_filtered_cells,
                    search=search,
                    min_hashes=hot_keys,
                    among=True,
                ),
                CELL_SCHEMA,
            )
            pairs = pairs.unionByName(
                _pair_stored_cells(staging.store(hot_cells.drop("min_hash")))
            )
        return scratch.store(
            pairs.groupBy(*ALIGNMENT_KEYS).agg(
                F.min("first").alias("first"), F.max("last").alias("last")
            )
        )


def _find_shared_windows(
    docs: DataFrame, search: PassageSearch, buckets: int
) -> DataFrame:
    """Return each document's windows whose min-hash also occurs in another document, as `WINDOW_LIST_SCHEMA` rows."""

    def bucket_windows(batches: Batches) -> Batches:
        column_names = "min_hash", "doc_id", "place", "known_shared"
        for columns in coalesce_chunks(
            columns_to_numpy(windows, *column_names)
            for windows in generate_compact_windows(batches, search)
        ):
            min_hash, doc_id, _, known_shared = columns
            yield pack_buckets(
                columns, splitmix64(min_hash ^ doc_id * known_shared), buckets
            )

    def filter_shared(batches: Batches) -> Batches:
        for min_hash, doc_id, position, is_shared in unpack_buckets(
            batches, np.int64, np.int64, np.int64, bool
        ):
            groups = Groups(min_hash)
            grouped_doc_ids = doc_id[groups.order]
            is_shared[groups.order] |= groups.total(
                np.minimum, grouped_doc_ids
            ) < groups.total(np.maximum, grouped_doc_ids)
            yield pa.record_batch(
                {"min_hash": min_hash, "doc_id": doc_id, "place": position}
            ).filter(is_shared)

    def group_by_document(batches: Batches) -> Batches:
        for windows in rebatch_by_group(batches, "doc_id"):
            doc_offsets = run_offsets(windows["doc_id"].to_numpy()).astype(np.int32)
            list_columns = {
                name: pa.ListArray.from_arrays(doc_offsets, windows[name])
                for name in ("min_hash", "place")
            }
            yield pa.record_batch(
                {"doc_id": windows["doc_id"].take(doc_offsets[:-1])} | list_columns
            )

    # `known_shared` depends on row order, so sort the input to keep task retries deterministic.
    shared_windows = repartition_by_bucket(
        docs.sortWithinPartitions("doc_id").mapInArrow(bucket_windows, BLOCK_SCHEMA)
    ).mapInArrow(filter_shared, SHARED_WINDOW_SCHEMA)
    return (
        shared_windows.repartition("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(group_by_document, WINDOW_LIST_SCHEMA)
    )


def _generate_filtered_cells(
    batches: Batches, search: PassageSearch, min_hashes: np.ndarray, among: bool
) -> Batches:
    """Generate `CELL_SCHEMA` batches from `WINDOW_LIST_SCHEMA` batches, filtered on each cell's first min-hash.

    `min_hashes` lists the values to include if `among` is true, and the values to exclude otherwise.
    """
    for batch in rebatch_by_size(batches):
        (min_hash, offsets), (position, _) = from_lists(batch["min_hash"]), from_lists(
            batch["place"]
        )
        windows = {
            "min_hash": min_hash,
            "doc_id": batch["doc_id"].take(offsets_to_row_indices(offsets)),
            "place": position,
        }
        for cells in generate_signature_cells(pa.record_batch(windows), search):
            yield cells.filter(
                np.isin(cells["min_hash"].to_numpy(), min_hashes) == among
            )


def _pair_bucketed_cells(batches: Batches) -> Batches:
    """Pair each bucketed cell with the earliest cell that has the same signature, yielding `CANDIDATE_SCHEMA` batches."""
    for signature, doc_id, position in unpack_buckets(
        batches, np.int64, np.int64, np.int64
    ):
        groups = Groups(signature)
        doc_id = doc_id[groups.order]
        position = position[groups.order].view(POSITION_DTYPE)
        centre = position["centre"].astype(np.int64)
        source_id = groups.total(np.minimum, doc_id)
        source_centre = groups.total(
            np.minimum, np.where(doc_id == source_id, centre, centre.max())
        )
        # Tied centres can misalign identical passages. In that case, keep the earliest cell too so it can match by digest.
        is_paired = (
            groups.total(np.logical_or, position["tied"])
            | (doc_id != source_id)
            | (centre != source_centre)
        )
        pair_indices = np.flatnonzero(
            is_paired & (source_id < groups.total(np.maximum, doc_id))
        )
        doc_id = doc_id[pair_indices]
        centre = centre[pair_indices]
        source_id = source_id[pair_indices]
        source_centre = source_centre[pair_indices]
        alignment = [
            doc_id,
            centre // PAGE_WORDS,
            source_id,
            source_centre // PAGE_WORDS,
            source_centre - centre,
        ]
        first = centre - position["before"][pair_indices]
        yield _merge_aligned_intervals(
            alignment, first, first + position["further"][pair_indices]
        )


def _merge_aligned_intervals(
    alignment: list[np.ndarray], first: np.ndarray, last: np.ndarray
) -> pa.RecordBatch:
    """Merge intervals with the same `ALIGNMENT_KEYS` into `CANDIDATE_SCHEMA` rows that span them."""
    order = np.argsort(
        reduce(lambda key, column: splitmix64(key).view(np.int64) ^ column, alignment)
    )
    group_starts = np.flatnonzero(
        np.bincount(
            np.concatenate([run_offsets(column[order])[:-1] for column in alignment])
        )
    )
    bounds = {
        "first": np.minimum.reduceat(first[order], group_starts),
        "last": np.maximum.reduceat(last[order], group_starts),
    }
    return pa.record_batch(
        {
            name: column[order[group_starts]]
            for name, column in zip(ALIGNMENT_KEYS, alignment)
        }
        | bounds
    )


def _pair_stored_cells(cells: DataFrame) -> DataFrame:
    """Pair materialized cells as `_pair_bucketed_cells` does, with no limit on the number of cells per signature."""
    position_columns = {
        name: F.expr(expression) for name, expression in POSITION_EXPRESSIONS.items()
    }
    earliest = F.min(
        F.struct(
            F.col("doc_id").alias("source_id"),
            position_columns["centre"].alias("source_centre"),
        )
    )
    aggregates = {
        "earliest": earliest,
        "latest": F.max("doc_id"),
        "any_tied": F.max(position_columns["tied"]),
    }
    cells_with_aggregates = with_key_aggregates(
        cells, "signature", **aggregates
    ).withColumns(position_columns)
    cells_with_source = cells_with_aggregates.select("*", "earliest.*").filter(
        "source_id < latest"
    )
    return cells_with_source.filter(
        "any_tied or doc_id != source_id or centre != source_centre"
    ).selectExpr(
        "doc_id",
        f"centre div {PAGE_WORDS} as page",
        "source_id",
        f"source_centre div {PAGE_WORDS} as source_page",
        "source_centre - centre as shift",
        "first",
        "last",
    )
