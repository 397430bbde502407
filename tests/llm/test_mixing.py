from collections import Counter

import numpy as np
import pytest

from dunlin.llm import cube
from dunlin.llm.mixing import mix_sources, apply_mix
from dunlin.llm.queries import source_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    collect_rows,
    split_words,
)


def create_sized_documents_df(spark, sizes_by_source, partitions=3):
    rows = [
        ("w " * size, "en", source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return create_documents_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], partitions
    )


def summarize_by_source(mix_df):
    grouped = (
        mix_df.toArrow().to_pandas().fillna({"source": "(null)"}).groupby("source")
    )
    return grouped.agg(
        target=("target", "max"),
        taken=("taken", "sum"),
        copies=("copies", "sum"),
        largest=("size", "max"),
    )


@pytest.mark.parametrize("spread", [0, 1.5])
def test_flight_phase_preserves_totals_and_inclusion_probabilities(spread):
    rng = np.random.default_rng(0)
    sizes = -np.sort(-rng.lognormal(5, spread, 90).round())
    probabilities = np.full(90, 0.3)
    runs = []
    for _ in range(250):
        runs.append(
            cube.run_approach_phase(
                cube.run_flight_phase(probabilities, sizes, rng), sizes, rng
            )
        )
        assert np.count_nonzero(runs[-1] % 1) <= cube.LANDING_UNITS
        assert (runs[-1].sum(), runs[-1] @ sizes) == pytest.approx(
            (27, 0.3 * sizes.sum())
        )
    assert np.abs(np.mean(runs, axis=0) - 0.3).max() < 0.12


def test_landing_phase_selects_closest_total():
    assert cube.run_landing_phase(
        np.array([0.5, 1, 0.5, 0.5, 0.5]), np.array([90.0, 80, 60, 50, 10])
    ).tolist() in (
        [1, 1, 0, 0, 1],
        [0, 1, 1, 1, 0],
    )


def test_redistributes_excess_until_no_target_exceeds_cap(spark):
    # In code point order, B, a, c, é, null get weights 1, 2, 3, 1, 2. Capping c at 60 pushes a over its cap of 240 too.
    docs = create_sized_documents_df(
        spark,
        {"a": [8] * 10, "B": [10] * 30, "c": [20], "é": [5] * 40, None: [4] * 100},
    )
    summary = summarize_by_source(mix_sources(docs, (1, 2, 3)))
    assert summary["target"].to_dict() == pytest.approx(
        {"B": 175, "a": 240, "c": 60, "é": 175, "(null)": 350}
    )
    assert (
        (summary["taken"] - summary["target"]).abs() <= summary["largest"] / 2
    ).all()


def test_large_source_is_balanced_across_blocks_regardless_of_partitioning(spark):
    sizes = np.random.default_rng(1).lognormal(3, 1, 1000).astype(int).tolist()
    single_partition_df, multi_partition_df = (
        mix_sources(
            create_sized_documents_df(
                spark,
                {"hot": sizes[:900], "rare": sizes[900:], "unlisted": [5]},
                partitions,
            ),
            {"hot": 3, "rare": 2},
            budget_share=0.5,
            block_documents=160,
        )
        for partitions in (1, 5)
    )
    assert collect_by_id(single_partition_df, "copies") == collect_by_id(
        multi_partition_df, "copies"
    )
    summary = summarize_by_source(single_partition_df)
    total_words = sum(sizes) + 5
    assert summary["target"].tolist() == pytest.approx(
        [0.3 * total_words, 0.2 * total_words, 0]
    )
    assert summary["taken"].tolist() == pytest.approx(
        summary["target"].tolist(), abs=10
    )
    assert summary["copies"]["hot"] == pytest.approx(
        900 * 0.3 * total_words / sum(sizes[:900]), abs=2
    )


def test_sample_corpus_meets_source_targets(spark, medium_dir):
    summary = summarize_by_source(source_mix(spark, medium_dir))
    relative_errors = (summary["taken"] / summary["target"] - 1).abs()
    assert relative_errors.max() < 0.05 and relative_errors.median() < 0.001


def test_handles_edge_case_rows(odd_docs):
    mix_df = mix_sources(odd_docs, (1, 2, 3))
    assert collect_by_id(mix_df, "size") == {
        doc_id: len(split_words(text)) for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert all(
        0 <= row["copies"] <= 3 and row["taken"] == row["copies"] * row["size"]
        for row in collect_rows(mix_df)
    )
    sampled_df = apply_mix(odd_docs, mix_df)
    assert sampled_df.columns == odd_docs.columns
    assert Counter(row["doc_id"] for row in collect_rows(sampled_df)) == Counter(
        collect_by_id(mix_df, "copies")
    )


def test_handles_empty_input(no_docs):
    assert collect_rows(apply_mix(no_docs, mix_sources(no_docs, (1, 2, 3)))) == []
