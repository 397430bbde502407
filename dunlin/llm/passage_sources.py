"""Compare each document with every earlier document that could still add to its repeated passages.

Pairing all documents that share a signature would be quadratic for every common line. Instead, a document stays
unresolved only while it has an uncovered span made up mostly of shingles that occur in earlier documents. Any source
must contain one of the rarest of those shingles, so each pass probes more of the documents that contain them. A shingle
is dropped once all its documents have been tried, and the passes continue until every span is covered or has no source.

Documents that probe the same sources are batched into a probe group (`hand`). A source's text is sent once per group,
with a bitmask (`seats`) of the members to compare it with, so no table needs a row per pair.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import cached_property, partial
from itertools import compress, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.llm.arrays import (
    from_lists,
    counts_to_offsets,
    run_offsets,
    rebatch_by_text_size,
)
from dunlin.llm.compact_windows import PassageSearch
from dunlin.llm.shared_shingles import find_shared_shingles
from dunlin.llm.stretches import (
    ShingledText,
    may_add_coverage,
    find_candidate_shingles,
    find_target_spans,
)
from dunlin.llm.tables import ScratchDirectory, broadcast_if_small
from dunlin.llm.words import WordOffsets
from dunlin.operators.running import with_row_index
from dunlin.session import get_shuffle_partitions

Batches = Iterator[pa.RecordBatch]

UNRESOLVED_SCHEMA = "doc_id long, text string, seen array<struct<shingle: long, holders: long, earliest: long>>, decisive long"
SPAN_SCHEMA = "doc_id long, start long, end long, source_id long"

# Approximate number of documents probed per shingle in the first pass, and the growth factor for each later pass.
INITIAL_DOC_FREQUENCY_LIMIT = 4
DOC_FREQUENCY_GROWTH_FACTOR = 16

# A probe group has one member per bit of a long. Its sources are split into tiles of about `TILE_PAIRS` comparisons.
DOCS_PER_GROUP = 64
TILE_PAIRS = 4096

# If a source must be compared with at least this many short texts, they are prefiltered together in one batch.
SCREENED_TEXTS = 3
SHORT_SHINGLES = 4096

NO_SOURCE = np.iinfo(np.int64).max


def complete_spans(
    docs: DataFrame,
    doc_ids: DataFrame,
    spans: DataFrame,
    search: PassageSearch,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Extend `spans` (`SPAN_SCHEMA`) to cover all passages repeated among the documents in `doc_ids`.

    `doc_ids` and `spans` must be materialized, and `spans` must already contain the exact repeats. Only the first of
    several identical texts is then needed, as either target or source.
    """
    num_docs = doc_ids.count()
    narrow_scratch = scratch.sized_for(num_docs)
    by_text = _semi_join(docs, doc_ids, num_docs).groupBy(
        F.sha2("text", 256), F.octet_length("text").alias("bytes")
    )
    representatives = narrow_scratch.store(
        by_text.agg(F.min("doc_id").alias("doc_id")).select("doc_id", "bytes")
    )
    unique_docs = _semi_join(docs, representatives.select("doc_id"), num_docs)
    postings = find_shared_shingles(
        unique_docs,
        representatives.agg(F.sum("bytes")).first()[0] or 0,
        search.shingle_words,
        scratch,
    )
    seen_shingles = F.collect_list(F.struct("shingle", "holders", "earliest")).alias(
        "seen"
    )
    unresolved = unique_docs.join(
        postings.filter("doc_id > earliest").groupBy("doc_id").agg(seen_shingles),
        "doc_id",
    )
    # A document uses the same sampling hash for all its shingles, so adjacent shingles select the same sources.
    sample_rank = F.pmod(F.xxhash64("doc_id"), 1 << 32) / (1 << 32) * F.col("holders")
    previous_limit = 0
    frequency_limit = INITIAL_DOC_FREQUENCY_LIMIT
    while True:
        flattened_spans = F.flatten(F.collect_set(F.array("start", "end", "source_id")))
        known_spans = broadcast_if_small(
            spans.groupBy("doc_id").agg(flattened_spans.alias("found")), spans.count()
        )
        docs_with_spans = unresolved.join(known_spans, "doc_id", "left")
        unresolved = scratch.store(
            docs_with_spans.mapInArrow(
                partial(_filter_unresolved, tried=previous_limit, search=search),
                UNRESOLVED_SCHEMA,
            )
        )
        probes = unresolved.select("doc_id", "decisive", F.inline("seen")).filter(
            "holders <= decisive"
        )
        if not (num_unresolved := unresolved.count()):
            return spans
        probe_shingles = probes.filter("holders > 2").select("shingle")
        eligible_postings = postings.filter(
            F.col("holders") > max(previous_limit, 2)
        ).filter((sample_rank < frequency_limit) | F.expr("doc_id = earliest"))
        source_postings = _semi_join(
            eligible_postings, probe_shingles, probe_shingles.count()
        ).select("shingle", "doc_id")
        group_assignments = broadcast_if_small(
            _assign_probe_groups(probes), num_unresolved
        )
        candidates = narrow_scratch.store(
            _join_candidate_sources(
                probes.join(group_assignments, "doc_id"), source_postings
            )
        )
        group_members = (
            unresolved.select("doc_id", "text")
            .join(group_assignments, "doc_id")
            .join(known_spans, "doc_id", "left")
        )
        spans = spans.unionByName(
            narrow_scratch.store(
                _compare_candidate_sources(candidates, group_members, docs, search)
            )
        )
        previous_limit = frequency_limit
        frequency_limit = frequency_limit * DOC_FREQUENCY_GROWTH_FACTOR


def _semi_join(df: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    return df.join(broadcast_if_small(keys, key_count), keys.columns, "left_semi")


def _filter_unresolved(batches: Batches, tried: int, search: PassageSearch) -> Batches:
    """Yield unresolved documents (`UNRESOLVED_SCHEMA`), keeping only the `seen` shingles that still need probing."""
    for batch in rebatch_by_text_size(batches):
        (seen, offsets), (found, span_offsets) = from_lists(batch["seen"]), from_lists(
            batch["found"]
        )
        shingles = seen.field("shingle").to_numpy().view(np.uint64)
        doc_frequencies = seen.field("holders").to_numpy()
        flattened_spans, candidate_indices, frequency_bounds = (
            found.to_numpy(),
            [],
            np.zeros(len(batch), np.int64),
        )
        for row, doc_shingles in enumerate(_shingles_by_text(batch["text"], search)):
            sorted_indices = offsets[row] + np.argsort(
                shingles[offsets[row] : offsets[row + 1]]
            )
            seen_indices = sorted_indices.take(
                np.searchsorted(shingles[sorted_indices], doc_shingles), mode="clip"
            )
            is_available = (shingles[seen_indices] == doc_shingles) & (
                doc_frequencies[seen_indices] > tried
            )
            known_spans = flattened_spans[
                span_offsets[row] : span_offsets[row + 1]
            ].reshape(-1, 3)[:, :2]
            is_candidate = find_candidate_shingles(
                doc_shingles, is_available, known_spans, search
            )
            candidate_indices.append(np.unique(seen_indices[is_candidate]))
            if is_candidate.any():
                frequency_bounds[row] = _doc_frequency_bound(
                    doc_shingles,
                    doc_frequencies[seen_indices] * is_candidate,
                    known_spans,
                    search,
                )
        counts = np.array([len(indices) for indices in candidate_indices])
        candidate_shingles = pa.ListArray.from_arrays(
            counts_to_offsets(counts).astype(np.int32),
            seen.take(np.concatenate(candidate_indices)),
        )
        columns = {
            "doc_id": batch["doc_id"],
            "text": batch["text"],
            "seen": candidate_shingles,
            "decisive": frequency_bounds,
        }
        yield pa.record_batch(columns).filter(counts > 0)


def _doc_frequency_bound(
    doc_shingles: np.ndarray,
    doc_frequencies: np.ndarray,
    found: np.ndarray,
    search: PassageSearch,
) -> int:
    """Return the smallest bound such that any source must contain a shingle with document frequency at or below it."""
    bounds = np.unique(doc_frequencies).tolist()
    return bounds[
        bisect_left(
            bounds,
            True,
            key=lambda bound: not find_candidate_shingles(
                doc_shingles, doc_frequencies > bound, found, search
            ).any(),
        )
    ]


def _assign_probe_groups(probes: DataFrame) -> DataFrame:
    """Assign each document a probe group (`hand`) and a bit in the group's bitmask (`seats`).

    Documents that probe the same frequent shingle are sorted next to each other.
    """
    sort_keys = probes.groupBy("doc_id").agg(
        F.max("holders").alias("holders"), F.max("shingle").alias("shingle")
    )
    indexed = with_row_index(sort_keys, ["holders", "shingle", "doc_id"], "place")
    return indexed.selectExpr(
        "doc_id",
        f"place div {DOCS_PER_GROUP} as hand",
        f"shiftleft(1L, int(place % {DOCS_PER_GROUP})) as seats",
    )


def _join_candidate_sources(probes: DataFrame, source_postings: DataFrame) -> DataFrame:
    """Return one row per probe group and candidate source, with a bitmask (`seats`) of the members probing its shingles.

    A shingle that occurs in exactly two documents needs no join, because the earlier one is its only possible source.
    """
    member_mask = F.bit_or("seats").alias("seats")
    single_source_probes = probes.filter("holders = 2")
    group_probes = (
        probes.filter("holders > 2")
        .groupBy("hand", "shingle")
        .agg(member_mask, F.max("doc_id").alias("latest"))
    )
    candidates = (
        group_probes.join(source_postings, "shingle")
        .filter("doc_id < latest")
        .select("hand", "doc_id", "seats")
    )
    return (
        candidates.union(single_source_probes.select("hand", "earliest", "seats"))
        .groupBy("hand", "doc_id")
        .agg(member_mask)
    )


def _compare_candidate_sources(
    candidates: DataFrame,
    group_members: DataFrame,
    docs: DataFrame,
    search: PassageSearch,
) -> DataFrame:
    """Compare group members with the materialized `candidates`, returning spans that are new or have an earlier source."""
    num_candidates = candidates.count()
    tile_counts = candidates.groupBy("hand").agg(
        F.ceil(F.sum(F.bit_count("seats")) / TILE_PAIRS).alias("tiles")
    )
    tiled_candidates = candidates.join(tile_counts, "hand").withColumn(
        "tile", F.pmod(F.xxhash64("doc_id"), F.col("tiles"))
    )
    sources = docs.join(
        broadcast_if_small(tiled_candidates, num_candidates), "doc_id"
    ).withColumn("is_source", F.lit(True))
    tile_ids = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile")
    targets = group_members.join(
        broadcast_if_small(tile_counts, num_candidates), "hand"
    ).select("*", tile_ids, F.lit(False).alias("is_source"))
    rows = targets.unionByName(sources, allowMissingColumns=True)
    # The comparisons are CPU-bound, so set the partition count explicitly to stop AQE from coalescing by data size.
    partitioned = rows.repartition(
        get_shuffle_partitions(rows.sparkSession), "hand", "tile"
    )
    sorted_rows = partitioned.sortWithinPartitions(
        "hand", "tile", "is_source", "doc_id"
    )
    return sorted_rows.mapInArrow(partial(_compare_tiles, search=search), SPAN_SCHEMA)


def _compare_tiles(batches: Batches, search: PassageSearch) -> Batches:
    """Keep one probe group in memory at a time and compare it with a stream of its sources."""
    rows = (
        row | {"shingles": shingles}
        for batch in rebatch_by_text_size(batches)
        for row, shingles in zip(
            batch.drop_columns("text").to_pylist(),
            _shingles_by_text(batch["text"], search),
        )
    )
    for _, tile in groupby(rows, itemgetter("hand", "tile")):
        group = _ProbeGroup(search)
        for row in tile:
            if row["is_source"]:
                group.meet(
                    ShingledText.of_source(row["shingles"]), row["doc_id"], row["seats"]
                )
            else:
                group.seated[row["seats"]] = _RepeatTracker(
                    row["doc_id"], row["shingles"], row["found"] or [], search
                )
        spans = np.array(
            [span for tracker in group.seated.values() for span in tracker.news()],
            np.int64,
        ).reshape(-1, 4)
        yield pa.record_batch(
            dict(zip(("doc_id", "start", "end", "source_id"), spans.T))
        )


class _ProbeGroup:
    """Documents that share candidate sources. All members must be added to `seated` before any source is compared."""

    def __init__(self, search: PassageSearch):
        self.seated: dict[int, _RepeatTracker] = {}
        self._search = search

    def meet(self, source: ShingledText, source_id: int, member_mask: int) -> None:
        member_bits = [
            bit
            for bit, tracker in self.seated.items()
            if bit & member_mask and source_id < tracker.doc_id
        ]
        for bit in set(member_bits).difference(
            self._hopeless(member_bits, source, source_id)
        ):
            self.seated[bit].compare(source, source_id)

    def _hopeless(
        self, member_bits: list[int], source: ShingledText, source_id: int
    ) -> Iterable[int]:
        short_text_bits = [
            bit
            for bit in member_bits
            if len(self.seated[bit].own.codes) <= SHORT_SHINGLES
        ]
        if len(short_text_bits) < SCREENED_TEXTS or len(source.codes) > SHORT_SHINGLES:
            return ()
        vocabulary, encoded_texts = self._index
        positions = vocabulary.searchsorted(source.distinct)
        shared_codes = np.flatnonzero(
            vocabulary.take(positions, mode="clip") == source.distinct
        )
        source_code_lookup = np.full(len(vocabulary), -1)
        source_code_lookup[positions[shared_codes]] = shared_codes
        codes = source_code_lookup[
            np.concatenate([encoded_texts[bit] for bit in short_text_bits])
        ]
        can_improve = (
            np.concatenate(
                [self.seated[bit].latest_sources() for bit in short_text_bits]
            )
            > source_id
        )
        targets = [self.seated[bit].own for bit in short_text_bits]
        return compress(
            short_text_bits,
            ~may_add_coverage(targets, codes, source, can_improve, self._search),
        )

    @cached_property
    def _index(self) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """The sorted distinct shingles of all short texts, and each of those texts dictionary-encoded against them."""
        short_texts = {
            bit: tracker.own
            for bit, tracker in self.seated.items()
            if len(tracker.own.codes) <= SHORT_SHINGLES
        }
        vocabulary = np.sort(
            np.concatenate([text.distinct for text in short_texts.values()])
        )
        vocabulary = vocabulary[run_offsets(vocabulary)[:-1]]
        return vocabulary, {
            bit: vocabulary.searchsorted(text.distinct)[text.codes]
            for bit, text in short_texts.items()
        }


class _RepeatTracker:
    """Tracks one document's repeated passages. Each word maps to its passage's earliest source, or to `NO_SOURCE`."""

    def __init__(
        self, doc_id: int, shingles: np.ndarray, found: list[int], search: PassageSearch
    ):
        self.doc_id = doc_id
        self.own = ShingledText(shingles)
        self._search = search
        self._sources = np.full(len(shingles) + search.shingle_words - 1, NO_SOURCE)
        self._add(zip(found[::3], found[1::3], found[2::3]))
        self._known = self._sources.copy()

    def latest_sources(self) -> np.ndarray:
        """Return the maximum source id among the words of each shingle."""
        if self._latest is None:
            word_offsets = range(self._search.shingle_words)
            self._latest = np.max(
                [
                    self._sources[offset : offset + len(self.own.codes)]
                    for offset in word_offsets
                ],
                axis=0,
            )
        return self._latest

    def compare(self, source: ShingledText, source_id: int) -> None:
        can_improve = self._sources > source_id
        if can_improve.any() and (
            spans := list(
                find_target_spans(self.own, source, can_improve, self._search)
            )
        ):
            self._add((start, end, source_id) for start, end in spans)

    def news(self) -> Iterator[tuple[int, int, int, int]]:
        """Yield the spans added or updated since initialization, as `SPAN_SCHEMA` tuples."""
        for start, end in pairwise(run_offsets(self._sources).tolist()):
            if (self._sources[start:end] < self._known[start:end]).any():
                yield self.doc_id, start, end, self._sources[start]

    def _add(self, spans: Iterable[tuple[int, int, int]]) -> None:
        for start, end, source_id in spans:
            self._sources[start:end] = np.minimum(self._sources[start:end], source_id)
        runs = run_offsets(self._sources == NO_SOURCE)
        self._sources = np.minimum.reduceat(self._sources, runs[:-1]).repeat(
            np.diff(runs)
        )
        self._latest = None


def _shingles_by_text(texts: pa.Array, search: PassageSearch) -> list[np.ndarray]:
    shingles, offsets = WordOffsets(texts, fold_case=True).shingles(
        search.shingle_words
    )
    return np.split(shingles, offsets[1:-1])
