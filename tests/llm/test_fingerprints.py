import pytest

from dunlin.llm.fingerprints import (
    fingerprint,
    estimate_jaccard,
    cluster_similar_documents,
)
from dunlin.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_classes,
    collect_by_id,
    create_documents_df,
    jaccard,
    collect_rows,
    shingle_set,
    generate_words,
)
from tests.llm.test_near_duplicates import generate_near_duplicate_corpus


def test_estimate_jaccard_approximates_exact_similarity(spark):
    word_lists = [generate_words(shift, 600) for shift in range(0, 301, 3)]
    pairs = [
        (" ".join(words[:300]), " ".join(words[3 * step :][:300]))
        for step, words in enumerate(word_lists)
    ]
    fingerprints_df = create_small_dataframe(spark, pairs, "a string, b string").select(
        "*", fingerprint("a"), fingerprint("b")
    )
    rows = collect_rows(
        fingerprints_df.toDF("a", "b", "first", "second").withColumn(
            "likeness", estimate_jaccard("first", "second")
        )
    )
    errors = [
        row["likeness"] - jaccard(shingle_set(row["a"]), shingle_set(row["b"]))
        for row in rows
    ]
    assert max(map(abs, errors)) < 0.18
    assert sum(errors) / len(errors) == pytest.approx(0, abs=0.015)
    assert (rows[0]["likeness"], rows[-1]["likeness"]) == (1, 0)


def test_fingerprint_depends_only_on_text(odd_docs):
    rows = collect_rows(odd_docs.select("doc_id", fingerprint("text").alias("print")))
    fingerprints = {row["doc_id"]: row["print"] for row in rows}
    assert {len(row["print"]) for row in rows} == {512}
    assert fingerprints[1] == fingerprints[2] == fingerprints[3] == "0" * 512
    assert fingerprints[7] == fingerprints[-(2**63)] != fingerprints[None]


def test_lsh_band_join_matches_brute_force(spark):
    texts = generate_near_duplicate_corpus()
    assert collect_by_id(
        cluster_similar_documents(create_documents_df(spark, texts.items())), "class_id"
    ) == brute_force_classes(texts)


def test_handles_edge_case_rows(odd_docs):
    assert collect_by_id(
        cluster_similar_documents(odd_docs), "class_id"
    ) == brute_force_classes(EDGE_CASE_TEXTS)


def test_handles_empty_input(no_docs):
    assert (
        collect_rows(no_docs.select(fingerprint("text")))
        == collect_rows(cluster_similar_documents(no_docs))
        == []
    )
