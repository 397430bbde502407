import random
from collections import defaultdict
from fractions import Fraction
from itertools import product

import numpy as np
import pytest

from dunlin.llm import linking
from dunlin.llm.components import connected_components
from dunlin.llm.linking import Linker, in_tiles
from dunlin.llm.minhash import MinHasher
from dunlin.llm.near_duplicates import build_bayesian_filter, cluster_near_duplicates
from dunlin.llm.queries import read_corpus_table, duplicate_classes
from dunlin.llm.tables import ScratchDirectory
from dunlin.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_classes,
    collect_by_id,
    create_documents_df,
    jaccard,
    replace_words,
    collect_rows,
    shingle_set,
    find_connected_components,
    generate_words,
)


def generate_near_duplicate_corpus():
    """Generate exact duplicates, near duplicates around the threshold, templated texts, and a chain of overlapping texts."""
    rng = random.Random(1)
    base = generate_words("base", 100)
    template = generate_words("form", 80)
    chain = generate_words("c", 500)
    word_lists = [base] * 40
    word_lists += [
        replace_words(
            base, *rng.sample(range(100), rng.randint(1, 4)), mark=f"m{n % 3}"
        )
        for n in range(90)
    ]
    word_lists += [template + generate_words(n, rng.randint(8, 30)) for n in range(70)]
    word_lists += [chain[start : start + 100] for start in range(0, 400, 10)]
    word_lists += [generate_words(f"alone {n}", 60) for n in range(30)]
    rng.shuffle(word_lists)
    return {doc_id: " ".join(words) for doc_id, words in enumerate(word_lists)}


def test_clusters_are_exact_when_groups_exceed_block_size(spark, without_broadcasts):
    texts = generate_near_duplicate_corpus()
    expected = brute_force_classes(texts)
    assert 60 < len(set(expected.values())) < 160
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, texts.items()), block_members=8
    )
    assert collect_by_id(clusters_df, "component_id") == expected


def collect_ids_by_tile(tiles_df):
    """Return two lists of document ids per tile: those with `leads` set, and the rest."""
    ids_by_tile = defaultdict(lambda: ([], []))
    for row in collect_rows(tiles_df.select("block", "doc_id", "leads")):
        ids_by_tile[row["block"]][not row["leads"]].append(row["doc_id"])
    return list(ids_by_tile.values())


def test_avoids_all_pairs_comparison_for_variants_of_one_document(spark, monkeypatch):
    rng = random.Random(3)
    original = generate_words("original", 200)
    compared_pairs = []

    def make_variant(variant_id, num_changes):
        return replace_words(
            original,
            *rng.sample(range(5, 195, 5), num_changes),
            mark=f"edit{variant_id}x",
        )

    # Variants with four changes match only the original; those with five match nothing. The truncated copy defeats size-based pruning.
    word_lists = [
        *(make_variant(n, 4 if n < 150 else 5) for n in range(250)),
        original[:165],
        original,
    ]
    rng.shuffle(word_lists)
    texts = {doc_id: " ".join(words) for doc_id, words in enumerate(word_lists)}
    expected = brute_force_classes(texts)
    assert len(set(expected.values())) == 101

    def in_tiles_spy(assignments_df):
        compared_pairs.extend(
            pair
            for sides in collect_ids_by_tile(in_tiles(assignments_df))
            for pair in product(*sides)
        )
        return in_tiles(assignments_df)

    monkeypatch.setattr(linking, "in_tiles", in_tiles_spy)
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, texts.items()), block_members=16
    )
    assert collect_by_id(clusters_df, "component_id") == expected
    # Only the 100 unmatched variants remain, and they are compared only with the tile column containing the original.
    assert 0 < len(compared_pairs) <= 100 * 16


def test_tiling_covers_each_candidate_pair_once_with_bounded_tile_size(
    spark, as_if_large
):
    rng = random.Random(4)
    members = [
        (n % 3, n, 100, n, n % 3 < 2 and rng.random() < 0.6, rng.randint(-20, 8))
        for n in range(300)
    ]
    schema = "group long, doc_id long, n_shingles long, known long, leads boolean, surplus long"
    members_df = create_small_dataframe(spark, members, schema)
    linker = Linker(
        MinHasher(),
        Fraction(4, 5),
        5,
        build_bayesian_filter(0.8, 0.01, looks=4),
        block_members=7,
    )
    tiles = collect_ids_by_tile(in_tiles(linker.staircase(members_df)))
    compared_pairs = [pair for sides in tiles for pair in product(*sides)]
    candidate_pairs = {
        (a[1], b[1])
        for a, b in product(members, members)
        if a[0] == b[0] and a[4] and a[5] + b[5] >= 0
    }
    assert candidate_pairs <= set(compared_pairs) and len(set(compared_pairs)) == len(
        compared_pairs
    ) < 2 * len(candidate_pairs)
    assert max(len(side) for sides in tiles for side in sides) == 7


def test_similarity_threshold_is_inclusive(spark):
    words_a = generate_words(1, 104)
    words_b = generate_words(2, 104)
    word_lists = [
        words_a,
        words_a[:84],
        words_b,
        words_b[:83],
        ["A", "b"],
        ["a", "B"],
        ["É"],
        ["é"],
        ["b", "a"],
    ]
    texts = [" ".join(words) for words in word_lists]
    assert jaccard(shingle_set(texts[0]), shingle_set(texts[1])) == Fraction(4, 5)
    cluster_ids = collect_by_id(
        cluster_near_duplicates(create_documents_df(spark, enumerate(texts))),
        "component_id",
    )
    assert cluster_ids == dict(enumerate([0, 0, 2, 3, 4, 4, 6, 7, 8]))


def test_sample_corpus_matches_brute_force(spark, small_dir):
    texts = collect_by_id(read_corpus_table(spark, small_dir, "documents"), "text")
    expected = {
        (doc_id, len(shingle_set(texts[doc_id], 4)), root, doc_id == root)
        for doc_id, root in brute_force_classes(texts, 4).items()
    }
    assert {
        tuple(row.values()) for row in collect_rows(duplicate_classes(spark, small_dir))
    } == expected


def test_handles_edge_case_rows(odd_docs):
    clusters_df = cluster_near_duplicates(odd_docs)
    assert collect_by_id(clusters_df, "component_id") == brute_force_classes(
        EDGE_CASE_TEXTS
    )
    assert collect_by_id(clusters_df, "n_shingles") == {
        doc_id: len(shingle_set(text)) for doc_id, text in EDGE_CASE_TEXTS.items()
    }


def test_handles_empty_input(no_docs):
    assert cluster_near_duplicates(no_docs).count() == 0


def test_pruning_thresholds_match_posterior():
    bayesian_filter = build_bayesian_filter(0.8, 0.01, looks=4)
    similarity = np.linspace(0, 1, 200_001)

    def compute_posterior(num_matches, num_compared):
        density = similarity**num_matches * (1 - similarity) ** (
            num_compared - num_matches
        )
        return density[similarity >= 0.8].sum() / density.sum()

    for stage, min_matches in enumerate(bayesian_filter.needed, start=1):
        assert (
            compute_posterior(min_matches - 1, 32 * stage)
            <= 0.01 * 0.2 / 4
            < compute_posterior(min_matches, 32 * stage)
        )


@pytest.mark.parametrize(
    ("similarity", "least", "most"), [(0.8, 0.99, 1), (0.5, 0, 0.001)]
)
def test_pruning_error_rates_are_within_bounds(similarity, least, most):
    num_pairs = 20_000
    mismatches = np.random.default_rng(0).random((num_pairs, 128)) >= similarity
    signatures = np.vstack([np.zeros((1, 128), bool), mismatches])
    left_indices, _ = build_bayesian_filter(0.8, 0.01, looks=4).survivors(
        signatures, np.zeros(num_pairs, int), np.arange(1, num_pairs + 1)
    )
    assert least <= len(left_indices) / num_pairs <= most


def test_connected_components_when_graph_exceeds_per_task_edge_limit(spark):
    nodes = random.Random(2).sample(range(-500, 500), 260)
    edges = [
        *zip(nodes[:150], nodes[1:151]),
        *((nodes[151], leaf) for leaf in nodes[152:240]),
    ]
    edges += zip(nodes[240::2], nodes[241::2])
    with ScratchDirectory(spark) as scratch:
        components_df = connected_components(
            create_small_dataframe(spark, edges, "doc_id long, other long"),
            scratch,
            links_per_task=60,
        )
        assert collect_by_id(
            components_df, "component_id"
        ) == find_connected_components(nodes, edges)
