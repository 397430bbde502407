import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dunlin.llm.quality_classifier import (
    MIN_VARIANCE,
    features,
    fit_quality_model,
    score_quality,
)
from dunlin.llm.quality_rules import (
    THRESHOLD_GRID,
    apply_quality_rules,
    select_threshold_level,
)
from dunlin.llm.queries import read_corpus_table, quality_scores, quality_verdicts
from dunlin.llm.text_statistics import compute_text_statistics
from dunlin.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    create_documents_df,
    generate_low_quality_text,
    generate_prose,
    collect_rows,
    split_words,
)
from tests.support import pairwise_auc

BASE_FEATURE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
EDGE_CASE_LABELS = [
    (1, 0),
    (2, 0),
    (4, 1),
    (4, 0),
    (5, 1),
    (5, 1),
    (6, None),
    (7, 1),
    (None, 1),
    (99, 1),
]


def create_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, quality int")


def compute_base_features(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference_implementation(spark):
    texts = [
        "a a a a",
        "a b c",
        "a b c",
        "a b",
        "c a b c",
        "x\nx\n\n\n x\nx\r\n \n ",
        "A b c a b c #|<é>",
    ]
    texts += [generate_low_quality_text(3, 90)]
    rows = collect_rows(
        compute_text_statistics(
            create_documents_df(spark, enumerate(texts), partitions=1)
        )
    )
    assert {
        row["doc_id"]: tuple(map(row.get, BASE_FEATURE_COLUMNS)) for row in rows
    } == dict(enumerate(map(compute_base_features, texts)))


def test_risk_bound_holds_when_classes_overlap():
    rng = np.random.default_rng(0)
    levels = np.arange(len(THRESHOLD_GRID) + 1)
    good_probs = 0.8**levels / (0.8**levels).sum()
    bad_counts = np.full(len(levels), 1000)
    risks = [
        good_probs[
            select_threshold_level(
                rng.multinomial(400, good_probs), bad_counts, 0.05, 0.1
            )[0]
            + 1 :
        ].sum()
        for _ in range(2000)
    ]
    assert np.mean(np.array(risks) > 0.05) <= 0.1
    assert np.mean(risks) > 0.02


def test_selects_no_threshold_with_too_few_labels():
    assert (
        select_threshold_level(np.array([58, 0, 0]), np.array([0, 0, 9]), 0.05, 0.05)
        is None
    )
    assert select_threshold_level(
        np.array([59, 0, 0]), np.array([0, 9, 0]), 0.05, 0.05
    ) == (0, 0)


def test_calibrates_cutoffs_per_stratum(spark):
    stratum_sizes = {
        "en": 400,
        "shouted": 400,
        "small": 160,
        None: 160,
        "unlabelled": 40,
    }
    strata = [stratum for stratum, size in stratum_sizes.items() for _ in range(size)]
    is_good = [doc_id % 5 > 0 for doc_id in range(len(strata))]
    texts = [
        (
            generate_prose(doc_id, 150)
            if good
            else generate_low_quality_text(doc_id // 5 * 2, 150)
        )
        for doc_id, good in enumerate(is_good)
    ]
    rows = [
        (n, text.upper() if strata[n] == "shouted" else text, strata[n], "web")
        for n, text in enumerate(texts)
    ]
    labels = [
        (n, int(is_good[n]))
        for n in range(0, len(strata), 2)
        if strata[n] != "unlabelled"
    ]
    result = apply_quality_rules(
        create_documents_df(spark, rows), create_labels_df(spark, labels)
    )

    assert collect_by_id(result.verdicts, "kept") == {
        n: good or strata[n] == "unlabelled" for n, good in enumerate(is_good)
    }
    cutoffs = {row["stratum"]: row for row in collect_rows(result.cutoffs)}
    assert [cutoffs[stratum]["pooled"] for stratum in stratum_sizes] == [
        False,
        False,
        True,
        True,
        None,
    ]
    assert [cutoffs[stratum]["good_labels"] for stratum in stratum_sizes] == [
        160,
        160,
        128,
        128,
        None,
    ]
    assert cutoffs["en"]["risk_bound"] == pytest.approx(1 - (0.05 / 4) ** (1 / 160))
    assert (
        dict(cutoffs["en"]["cutoffs"])["capitals"]
        < 0.7
        < dict(cutoffs["shouted"]["cutoffs"])["capitals"]
    )


def test_rules_keep_good_and_drop_low_quality_documents_in_sample_corpus(
    spark, medium_dir
):
    texts = collect_by_id(read_corpus_table(spark, medium_dir, "documents"), "text")
    labels = collect_by_id(read_corpus_table(spark, medium_dir, "labels"), "quality")
    kept_by_label = {0: [], 1: [], None: []}
    for row in collect_rows(quality_verdicts(spark, medium_dir)):
        assert tuple(map(row.get, BASE_FEATURE_COLUMNS)) == compute_base_features(
            texts[row["doc_id"]]
        )
        assert row["base_failed"] == (
            row["n_words"] < 50 or 2 * row["n_repeat_words"] > row["n_words"]
        )
        assert not (row["base_failed"] and row["kept"])
        kept_by_label[labels.get(row["doc_id"])] += (
            [] if row["base_failed"] else [row["kept"]]
        )
    assert np.mean(kept_by_label[1]) > 0.98 and np.mean(kept_by_label[0]) < 0.1


def test_rules_handle_edge_case_rows(spark, odd_docs):
    verdicts = collect_rows(
        apply_quality_rules(
            odd_docs, create_labels_df(spark, EDGE_CASE_LABELS)
        ).verdicts
    )
    actual = Counter(
        (row["doc_id"], tuple(map(row.get, BASE_FEATURE_COLUMNS)), row["kept"])
        for row in verdicts
    )
    assert actual == Counter(
        (doc_id, compute_base_features(text), len(split_words(text)) >= 50)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    )


def test_scores_are_the_posterior_of_two_regularised_gaussians(spark):
    rows = [
        (
            n,
            (
                generate_prose(n, 40 + n)
                if n % 3
                else generate_low_quality_text(n, 40 + n)
            ),
        )
        for n in range(150)
    ]
    statistics_df = compute_text_statistics(create_documents_df(spark, rows))
    model = fit_quality_model(
        statistics_df,
        create_labels_df(spark, [(n, int(n % 3 > 0)) for n, _ in rows]),
        0.3,
        0.2,
    )
    features_by_doc = collect_by_id(
        statistics_df.select("doc_id", F.array(*features()).alias("point")), "point"
    )
    feature_matrix = np.array([features_by_doc[n] for n in range(150)])
    is_good = np.arange(150) % 3 > 0
    class_covariances = [
        np.cov(feature_matrix[class_mask].T, bias=True)
        for class_mask in (~is_good, is_good)
    ]
    for density, class_mask, covariance in zip(
        (model.bad, model.good), (~is_good, is_good), class_covariances
    ):
        blended_cov = 0.7 * covariance + 0.3 * (
            class_covariances[0] / 3 + 2 * class_covariances[1] / 3
        )
        shrunk_cov = 0.8 * blended_cov + np.diag(
            0.2 * np.diag(blended_cov) + MIN_VARIANCE
        )
        centred = feature_matrix - feature_matrix[class_mask].mean(axis=0)
        squared_mahalanobis = np.einsum(
            "ij,ji->i", centred, np.linalg.solve(shrunk_cov, centred.T)
        )
        expected = (
            np.log((class_mask.sum() + 1) / 152)
            - (np.linalg.slogdet(shrunk_cov)[1] + squared_mahalanobis) / 2
        )
        assert density.log_density(feature_matrix) == pytest.approx(expected, abs=1e-5)


def test_classifier_is_accurate_on_held_out_labels(spark, medium_dir):
    scores_df = quality_scores(spark, medium_dir).where("held_out")
    rows = (
        scores_df.join(read_corpus_table(spark, medium_dir, "labels"), "doc_id")
        .toArrow()
        .to_pandas()
    )
    assert pairwise_auc(rows["quality"], rows["score"]) > 0.97
    assert (rows["predicted"] == rows["quality"]).mean() > 0.93


def test_classifier_handles_edge_case_rows(spark, odd_docs):
    rows = collect_rows(
        score_quality(odd_docs, create_labels_df(spark, EDGE_CASE_LABELS))
    )
    assert Counter(row["doc_id"] for row in rows) == Counter(
        doc_id for doc_id, *_ in EDGE_CASE_ROWS
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )
    scores = {row["doc_id"]: row["score"] for row in rows}
    assert scores[1] == scores[2] == scores[3] < 0.5 < scores[7]


@pytest.mark.parametrize(("known", "score"), [([], 0.5), ([(4, 1), (5, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(
    spark, odd_docs, known, score
):
    assert {
        round(row["score"], 9)
        for row in collect_rows(score_quality(odd_docs, create_labels_df(spark, known)))
    } == {score}


def test_handles_empty_input(spark, no_docs):
    result = apply_quality_rules(no_docs, create_labels_df(spark, []))
    assert collect_rows(result.verdicts) == collect_rows(result.cutoffs) == []
    assert collect_rows(score_quality(no_docs, create_labels_df(spark, []))) == []
