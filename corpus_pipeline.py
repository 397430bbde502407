"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns, including
any extra ones. The first four use doc_id as the primary key: they drop rows with a null doc_id and deduplicate on it.
Null text is treated as an empty string, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.llm.mixing import WORD_PATTERN, mix_sources, apply_mix
from dunlin.llm.near_duplicates import cluster_near_duplicates
from dunlin.llm.packing import pack_documents
from dunlin.llm.passages import find_repeated_passages, remove_passages
from dunlin.llm.quality_rules import apply_quality_rules
from dunlin.llm.queries import (
    END_OF_DOCUMENT_ID,
    SOURCE_WEIGHTS,
    read_corpus_table,
    default_tokenizer_path,
)
from dunlin.llm.tables import filter_by_verdicts, deduplicate_by_id, store


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, using thresholds validated on the `labels` table in `sf_dir`."""
    docs = deduplicate_by_id(docs)
    return filter_by_verdicts(
        docs,
        apply_quality_rules(docs, read_corpus_table(spark, sf_dir, "labels")).verdicts,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster (5-word shingles, similarity 0.8)."""
    docs = deduplicate_by_id(docs)
    return filter_by_verdicts(docs, cluster_near_duplicates(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, update `n_chars`, and drop documents with no words left."""
    deduplicated = remove_passages(docs, find_repeated_passages(docs))
    return deduplicated.filter(F.col("text").rlike(WORD_PATTERN)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to source weights cycling through 1, 2, 3, preserving corpus size with up to 3 copies per document."""
    docs = deduplicate_by_id(docs)
    return apply_mix(docs, mix_sources(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including upsampled copies, and pack them into 4,096-token sequences."""
    return pack_documents(docs, default_tokenizer_path(), END_OF_DOCUMENT_ID)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
