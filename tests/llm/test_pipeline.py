from collections import Counter

import pytest

import corpus_pipeline
from dunlin.llm.tables import MAX_COALESCED_FILES, store
from dunlin.session import create_small_dataframe
from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    generate_low_quality_text,
    generate_prose,
    collect_rows,
    split_words,
)
from tests.support import override_spark_conf

pytestmark = pytest.mark.usefixtures("tokenizer_path")


def write_labels(spark, data_dir, rows):
    create_small_dataframe(spark, rows, "doc_id long, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )


@pytest.fixture(params=[1, MAX_COALESCED_FILES], ids=["direct", "gathered"])
def either_file_layout(request, spark):
    """Cover both write paths: with several shuffle partitions per core, narrow tables are compacted before writing."""
    num_partitions = request.param * spark.sparkContext.defaultParallelism
    with override_spark_conf(
        spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
    ):
        yield


@pytest.mark.usefixtures("either_file_layout")
def test_applies_every_stage_and_handles_edge_case_rows(spark, tmp_path, odd_docs):
    clean = {doc_id: generate_prose(doc_id, 200) for doc_id in range(100, 220)}
    spam = {
        doc_id: generate_low_quality_text(doc_id, 200) for doc_id in range(300, 320)
    }
    duplicates = {400: clean[100], 401: f"{clean[101]} One more word."}
    excerpts = [" ".join(split_words(clean[doc_id])[:70]) for doc_id in (102, 103)]
    partial_duplicates = {
        500: f"{excerpts[0]}\n{generate_prose(500, 200)}",
        501: excerpts[1],
    }
    regular_rows = [
        (doc_id, text, "en", "abc"[doc_id % 3])
        for doc_id, text in (clean | spam | duplicates | partial_duplicates).items()
    ]
    write_labels(
        spark, tmp_path, [(doc_id, int(doc_id in clean)) for doc_id in clean | spam]
    )

    results = [
        odd_docs.union(
            create_documents_df(spark, regular_rows).selectExpr(
                "*", *["'extra'"] * (len(odd_docs.columns) - 5)
            )
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(store(stage(spark, results[-1], str(tmp_path))))
    _, filtered_df, doc_deduped_df, passage_deduped_df, mixed_df, packed_df = results
    assert (
        filtered_df.columns
        == doc_deduped_df.columns
        == passage_deduped_df.columns
        == mixed_df.columns
        == odd_docs.columns
    )

    assert set(collect_by_id(filtered_df, "text")) == {
        *clean,
        *duplicates,
        *partial_duplicates,
        5,
        7,
        -(2**63),
    }
    assert set(collect_by_id(doc_deduped_df, "text")) == {
        *clean,
        *partial_duplicates,
        5,
        -(2**63),
    }
    texts = collect_by_id(passage_deduped_df, "text")
    assert texts == clean | {
        500: generate_prose(500, 200),
        5: generate_prose(5, 90_000),
        -(2**63): generate_prose(7, 120),
    }
    assert collect_by_id(passage_deduped_df, "n_chars") == {
        doc_id: len(text) for doc_id, text in texts.items()
    }
    sample_counts = Counter(row["doc_id"] for row in collect_rows(mixed_df))
    assert set(sample_counts) <= set(texts) and max(sample_counts.values()) == 3
    assert (
        Counter(
            p["doc_id"]
            for row in collect_rows(packed_df)
            for p in row["pieces"]
            if p["start"] == 0
        )
        == sample_counts
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path, no_docs):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    write_labels(spark, tmp_path, [])
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
