"""Substring deduplication: find and remove passages that are exact or near duplicates of text in an earlier document.

1. Generate compact windows for each text under several hash functions, keeping only those whose min-hash also occurs
   in another document.
2. Interval-join the windows across hash functions to get cells of passages that share enough min-hashes.
3. Pair each cell with the earliest cell of the same signature, so a passage in n documents yields n - 1 candidates.
4. Verify each candidate by comparing the words on both sides.
5. Match passages that differ from their source against each other. The earliest cell may be only a near duplicate of
   a passage that two later documents share, so this step ensures that no exact duplicate is missed.
6. Compare the remaining text with every earlier document that could be its source, using spans of any length:
   a long span can meet the similarity threshold even if none of the minimum-length passages within it does.
"""

from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunlin.llm import passage_pages
from dunlin.llm.arrays import (
    CHUNK_BYTES,
    rebatch_by_size,
    rebatch_by_text_size,
    text_slices,
)
from dunlin.llm.compact_windows import PassageSearch
from dunlin.llm.passage_candidates import find_candidates
from dunlin.llm.passage_pages import PAGE_WORDS, ALIGNMENT_TOLERANCE, WORD_HASH_DTYPE
from dunlin.llm.passage_sources import complete_spans
from dunlin.llm.tables import (
    ScratchDirectory,
    broadcast_if_small,
    select_id_and_text,
    deduplicate_by_id,
    store_narrow,
    with_key_aggregates,
    wrap_in_struct,
)
from dunlin.llm.words import WordOffsets
from dunlin.operators.skew import join_dimensions

Batches = Iterator[pa.RecordBatch]


def find_repeated_passages(
    docs: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Find the spans in `docs` (doc_id, text) that duplicate text from a document with a smaller id.

    Returns a materialised table of doc_id, `start` and `end` (zero-based word positions, end exclusive) and
    `source_id`, an earlier document that the span duplicates text from. Spans within a document are never overlapping
    or adjacent. Matching ignores whitespace and ASCII case.

    Every exact duplicate of at least `min_words` is found. A near duplicate can be missed only if its document or its
    source shares no signature with any other document. For an isolated passage of `min_words` exactly at the
    threshold, the probability of that is at most the search's `miss_probability`, 0.002 by default.

    A near duplicate has at least `min_words`, starts and ends on the same shingles as a span of its source, and meets
    the similarity threshold as a whole. The full span is reported, including the words that differ.

    Duplicates within a single document are ignored, as are null, empty and short texts. Null and duplicate ids are
    handled by `deduplicate_by_id`. Other columns are ignored, and empty input returns no rows.
    """
    docs = deduplicate_by_id(select_id_and_text(docs))
    with ScratchDirectory(docs.sparkSession) as scratch:
        with ScratchDirectory(docs.sparkSession) as candidate_scratch:
            candidates = find_candidates(docs, search, candidate_scratch)
            with ScratchDirectory(docs.sparkSession) as page_scratch:
                findings = candidate_scratch.store(
                    _verify_candidates(
                        candidates,
                        _build_candidate_pages(docs, candidates, search, page_scratch),
                        search,
                    )
                )
            verified = findings.filter("source_id is not null").select(
                "doc_id", "start", "end", "source_id"
            )
            sized_scratch = scratch.sized_for(findings.count())
            spans = sized_scratch.store(
                _merge_spans(
                    verified.unionByName(
                        _find_exact_duplicates(findings.filter("digest is not null"))
                    )
                )
            )
            candidate_ids = sized_scratch.store(
                candidates.select(
                    F.explode(F.array("doc_id", "source_id")).alias("doc_id")
                ).distinct()
            )
        spans = complete_spans(docs, candidate_ids, spans, search, scratch)
        return store_narrow(_merge_spans(spans), spans.count())


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove `passages` from the `text` column of `docs`, returning one row per id with all columns preserved.

    Each passage is removed along with its trailing whitespace. Texts without passages, including nulls, are unchanged.
    """

    @F.arrow_udf("string")
    def remove_spans(texts: pa.Array, boundaries: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_word_ranges(texts[chunk], boundaries[chunk].to_pylist())
                for chunk in text_slices(texts)
            ]
        )

    boundaries = passages.groupBy("doc_id").agg(
        F.sort_array(F.flatten(F.collect_list(F.array("start", "end")))).alias("at")
    )
    joined = wrap_in_struct(deduplicate_by_id(docs)).join(
        broadcast_if_small(boundaries, passages.count()), "doc_id", "left"
    )
    text = F.col("row.text").cast("string")
    # Mark the UDF as nondeterministic so that a downstream filter on the text does not evaluate it again.
    cleaned_text = F.coalesce(
        remove_spans.asNondeterministic()(F.when(F.col("at").isNotNull(), text), "at"),
        text,
    )
    # Use the join key as doc_id so that a downstream join on it can reuse the partitioning.
    row = (
        F.col("row")
        .withField("text", cleaned_text)
        .withField("doc_id", F.col("doc_id"))
    )
    return joined.select(row.alias("row")).select("row.*")


def _build_candidate_pages(
    docs: DataFrame,
    candidates: DataFrame,
    search: PassageSearch,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Extract the pages that contain a candidate (`is_own`) or a candidate's source (`is_source`)."""

    def extract_batch_pages(batches: Batches) -> Batches:
        return (
            passage_pages.extract_pages(batch, search)
            for batch in rebatch_by_text_size(batches)
        )

    candidate_pages = candidates.select("doc_id", "page", F.lit(True).alias("own"))
    required_pages = candidate_pages.union(
        candidates.select("source_id", "source_page", F.lit(False))
    )
    page_roles = required_pages.groupBy("doc_id", "page").agg(
        F.max("own").alias("is_own"), F.max(~F.col("own")).alias("is_source")
    )
    page_lists = page_roles.groupBy("doc_id").agg(
        F.collect_list(F.struct("page", "is_own", "is_source")).alias("pages")
    )
    pages_by_doc = scratch.sized_for(required_pages.count()).store(page_lists)
    page_count = pages_by_doc.agg(F.sum(F.size("pages"))).first()[0] or 0
    return scratch.store(
        docs.join(broadcast_if_small(pages_by_doc, page_count), "doc_id").mapInArrow(
            extract_batch_pages, passage_pages.PAGE_SCHEMA
        )
    )


def _verify_candidates(
    candidates: DataFrame, pages: DataFrame, search: PassageSearch
) -> DataFrame:
    def verify(batches: Batches) -> Batches:
        return (
            findings
            for batch in rebatch_by_size(batches, CHUNK_BYTES)
            for findings in passage_pages.verify_passages(batch, search)
        )

    def build_join_key(doc_id_col: str, page_col: str) -> Column:
        return F.concat_ws(":", doc_id_col, page_col).alias("address")

    word_offset = (
        F.expr(f"first + shift - source_page * {PAGE_WORDS}")
        + passage_pages.page_margin(search)
        - ALIGNMENT_TOLERANCE
    )
    word_count = F.expr("last - first") + search.min_words + 2 * ALIGNMENT_TOLERANCE
    byte_offset, byte_count = (
        (words * WORD_HASH_DTYPE.itemsize).cast("int")
        for words in (word_offset, word_count)
    )
    keyed_candidates = candidates.select(
        "*", build_join_key("source_id", "source_page")
    )
    source_pages = pages.filter("is_source").select(
        build_join_key("doc_id", "page"), "words"
    )
    joined = join_dimensions(keyed_candidates, "address", source_pages, how="inner")
    candidate = F.struct(
        "first",
        "last",
        "source_id",
        F.substring("words", byte_offset + 1, byte_count).alias("excerpt"),
    )
    candidates_by_page = joined.groupBy("doc_id", "page").agg(
        F.collect_list(candidate).alias("candidates")
    )
    candidate_pages = pages.filter("is_own").select("doc_id", "page", "words")
    return candidates_by_page.join(candidate_pages, ["doc_id", "page"]).mapInArrow(
        verify, passage_pages.FINDING_SCHEMA
    )


def _find_exact_duplicates(passages: DataFrame) -> DataFrame:
    """Return the passages that also occur in an earlier document. The first word guards against digest collisions."""
    first_word_aggs = {
        "lowest_word": F.min("first_word"),
        "highest_word": F.max("first_word"),
    }
    matched = with_key_aggregates(
        passages.drop("source_id"),
        "digest",
        source_id=F.min("doc_id"),
        **first_word_aggs,
    )
    duplicates = matched.filter("doc_id != source_id and lowest_word = highest_word")
    return duplicates.select("doc_id", "start", "end", "source_id")


def _merge_spans(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_group_starts = spans.withColumn(
        "opens",
        F.when(prev_max_end.isNull() | (prev_max_end < F.col("start")), F.col("start")),
    )
    span_groups = with_group_starts.select(
        "doc_id", F.max("opens").over(doc_window).alias("start"), "end", "source_id"
    )
    return span_groups.groupBy("doc_id", "start").agg(
        F.max("end").alias("end"), F.min("source_id").alias("source_id")
    )


def _remove_word_ranges(
    texts: pa.Array, boundaries: list[list[int] | None]
) -> pa.Array:
    """Remove word ranges from each text, given its boundaries as a flat list of alternating start and end positions."""
    words, cleaned_texts = WordOffsets(texts), []
    for row, positions in enumerate(boundaries):
        if positions is None:
            cleaned_texts.append(None)
            continue
        starts, end = (
            words.starts[words.offsets[row] : words.offsets[row + 1]],
            words.bounds[row + 1] - 1,
        )
        byte_offsets = [
            words.bounds[row],
            *(starts[word] if word < len(starts) else end for word in positions),
            end,
        ]
        cleaned_texts.append(
            b"".join(
                words.data[start:stop]
                for start, stop in list(pairwise(byte_offsets))[::2]
            )
        )
    return pa.array(cleaned_texts, pa.binary()).cast(pa.string())
