"""Queries that run the corpus operators with production settings on full tables from an input folder."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.llm import (
    licenses,
    mixing,
    near_duplicates,
    packing,
    passages,
    quality_classifier,
    quality_rules,
    warc,
)
from dunlin.llm.tables import broadcast_if_small
from dunlin.sources.storage import Location, resolve_output_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
SOURCE_WEIGHTS = (1, 2, 3)


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return (Location(spark, str(data_dir)) / f"{table}.parquet").read_table()


def default_tokenizer_path() -> str:
    """Return the path of the vocabulary file in the folder set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences, and return each piece's position and token id checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sequences = packing.pack_documents(
        docs, tokenizer_path or default_tokenizer_path(), END_OF_DOCUMENT_ID
    )
    return packing.explode_sequence_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (80% similarity on four-word shingles) and whether it is kept."""
    return near_duplicates.cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in `<output_dir>/archives`, then read them back and return per-page metadata."""
    archive_dir = (resolve_output_folder(spark, output_dir) / "archives").path
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    payload_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": warc.payload_digest(F.col("payload")),
    }
    records = warc.read_archives(spark, archive_dir).withColumns(payload_cols)
    metadata = records.select(
        "page_id", "record_type", "record_id", "refers_to_record", *payload_cols
    )
    return warc.resolve_revisits(metadata, *payload_cols).select(
        "page_id", *payload_cols, "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and quality rule results, with false rejections bounded per language."""
    docs, labels = (
        read_corpus_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    return quality_rules.apply_quality_rules(docs, labels).verdicts


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document's `text` the `passages` of at least 50 words that duplicate an earlier document.

    `removed_words` counts the words removed. `repeated` flags documents that had a passage removed or are listed as
    the source of one.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    duplicate_spans = passages.find_repeated_passages(docs)
    matched_docs = duplicate_spans.select(
        "doc_id", F.struct("start", "end", "source_id").alias("passage")
    ).unionByName(
        duplicate_spans.select(F.col("source_id").alias("doc_id")).distinct(),
        allowMissingColumns=True,
    )
    passages_by_doc = matched_docs.groupBy("doc_id").agg(
        F.sum(F.expr("passage.end - passage.start")).alias("removed_words"),
        F.sort_array(F.collect_list("passage")).alias("passages"),
    )
    cleaned_docs = passages.remove_passages(docs, duplicate_spans)
    return cleaned_docs.join(
        broadcast_if_small(passages_by_doc, 2 * duplicate_spans.count()),
        "doc_id",
        "left",
    ).select(
        "doc_id",
        F.col("passages").isNotNull().alias("repeated"),
        F.coalesce("removed_words", F.lit(0)).alias("removed_words"),
        F.coalesce("passages", F.array()).alias("passages"),
        "text",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good. A `held_out` third is excluded from training as a test set."""
    docs, labels = (
        read_corpus_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    ).eqNullSafe(1)
    scores = quality_classifier.score_quality(docs, labels.filter(~is_held_out))
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and how restrictive they are."""
    return licenses.scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's number of copies in a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    mix = mixing.mix_sources(
        read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    )
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )
