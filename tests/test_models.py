"""Test training and evaluation components against brute-force reference implementations."""

import inspect
import math
import threading
import time
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext

from dunlin.cli import JOBS
from dunlin.features.space import FeatureSpace
from dunlin.models import evaluation, validation
from dunlin.models.boosting import BoostedTrees, checkpoint_for_training
from dunlin.models.settings import BUDGET_ENV_VAR, TreeSettings, get_default_budget
from dunlin.models.validation import ValidationCurve, fit_early_stopped
from dunlin.session import map_concurrently
from tests.support import assert_same_rows, pairwise_auc, to_pandas

SETTINGS = TreeSettings(n_estimators=5, max_depth=3, learning_rate=0.2)


@pytest.fixture(scope="module")
def examples(spark):
    rng, num_rows = np.random.default_rng(2), 1500
    pdf = pd.DataFrame(
        {
            "id": np.arange(num_rows),
            "a": rng.normal(size=num_rows),
            "b": rng.normal(size=num_rows),
        }
    )
    pdf = pdf.assign(
        flat=1.0, kind=rng.choice(["x", "y", "z"], num_rows), fold=pdf["id"] % 5
    )
    signal = pdf["a"] + pdf["b"] * (pdf["kind"] == "x") + (pdf["kind"] == "y")
    pdf = pdf.assign(
        label=(signal + rng.normal(size=num_rows) > 0).astype("int32"),
        search_fold=pdf["fold"],
    )
    return spark.createDataFrame(pdf)


@pytest.fixture(scope="module")
def space(examples):
    return FeatureSpace.fit(examples, ["kind"])


@pytest.fixture(scope="module")
def rows(examples, space):
    return checkpoint_for_training(space.with_vector(examples), examples.count())


@pytest.fixture(scope="module")
def scored(spark):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame({"id": rng.permutation(503), "score": rng.random(503).round(2)})
    pdf["label"] = (rng.random(503) < pdf["score"] ** 2).astype("int32")
    pdf["kind"] = rng.choice(np.array(["x", "y", None]), 503)
    return pdf


@pytest.mark.parametrize(
    ("aucs", "kept", "best_round", "lost_patience"),
    [
        ([0.6, 0.7, 0.8], 3, 3, False),
        ([0.6, 0.7, 0.7, 0.65, 0.9], 4, 2, True),
        ([0.6, 0.5, 0.7, 0.5], 4, 3, False),
        ([None] * 5, 3, 1, True),
    ],
)
def test_early_stopping_triggers_when_auc_stops_improving(
    aucs, kept, best_round, lost_patience
):
    assert ValidationCurve.follow(aucs, patience=2) == ValidationCurve(
        tuple(aucs[:kept]), best_round, lost_patience
    )


def test_training_is_independent_of_cluster_size(examples, space, rows, monkeypatch):
    def fit_and_score(cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        model = BoostedTrees.fit(
            checkpoint_for_training(space.with_vector(examples), count=70_000), SETTINGS
        )
        assert model.partitions == 3
        return to_pandas(model.score(rows).select("id", "score"))

    assert_same_rows(fit_and_score(cores=1), fit_and_score(cores=64))


def test_jobs_do_not_override_default_training_budget(monkeypatch):
    monkeypatch.delenv(BUDGET_ENV_VAR, raising=False)
    job_params = (inspect.signature(job).parameters for job in JOBS.values())
    assert {
        params["budget"].default for params in job_params if "budget" in params
    } == {None}
    assert (
        get_default_budget().trees,
        get_default_budget().patience,
        get_default_budget().candidates,
    ) == (1000, 100, 50)


def test_early_stopping_matches_validation_curve_of_fully_trained_model(
    rows, monkeypatch
):
    monkeypatch.setattr(validation, "STRETCH", 3)
    settings = replace(SETTINGS, n_estimators=9, learning_rate=0.1)
    models, curves = fit_early_stopped(rows, settings, patience=1)
    assert {model.model.getNumTrees for model in models.models} == {9}

    fold = max(range(5), key=lambda fold: curves[fold].best_round)
    full_model = BoostedTrees.fit(rows.where(f"fold != {fold}"), settings)
    held_out_df = rows.where(f"fold = {fold}")
    staged_scores = (
        to_pandas(full_model.cut(num_trees).score(held_out_df).select("label", "score"))
        for num_trees in range(1, 10)
    )
    expected = ValidationCurve.follow(
        [pairwise_auc(pdf["label"], pdf["score"]) for pdf in staged_scores], patience=1
    )
    assert curves[fold].aucs == pytest.approx(expected.aucs)
    assert models.held_out_aucs(rows) == pytest.approx(
        [max(curve.aucs) for curve in curves]
    )


@pytest.mark.parametrize(("rows_for_each_byte", "expected"), [(0, 10), (1, 1)])
def test_folds_train_concurrently_only_if_they_fit_in_memory(
    spark, rows, monkeypatch, rows_for_each_byte, expected
):
    heap_bytes = spark._jvm.Runtime.getRuntime().maxMemory()
    active_fits = []
    concurrency_samples = []
    monkeypatch.setattr(type(rows), "count", lambda _: rows_for_each_byte * heap_bytes)
    start_barrier = threading.Barrier(expected, timeout=60)

    def fake_fit(train_df):
        active_fits.append(train_df)
        start_barrier.wait()
        time.sleep(0.2)
        concurrency_samples.append(len(active_fits))
        active_fits.pop()

    map_concurrently(
        spark, lambda _: validation.FoldModels.fit(rows, fake_fit), range(2)
    )
    assert (len(concurrency_samples), max(concurrency_samples)) == (10, expected)


def test_segment_metrics_match_pandas_reference(spark, scored, either_scale):
    actual = evaluation.evaluate_segments(
        spark.createDataFrame(scored), ["kind"]
    ).collect()
    segments = {"(all)": scored} | dict(list(scored.fillna("(none)").groupby("kind")))
    assert len(actual) == 4
    for _, level, *metrics in actual:
        label = segments[level]["label"]
        score = segments[level]["score"]
        expected = [
            len(label),
            label.sum(),
            score.mean(),
            ((score - label) ** 2).mean(),
            pairwise_auc(label, score),
        ]
        assert metrics == pytest.approx(expected)


@pytest.mark.parametrize("size", [7, 503])
def test_gains_table_matches_global_sort_reference(spark, scored, either_scale, size):
    sorted_pdf = scored[:size].sort_values(
        ["score", "id"], ascending=[False, True], ignore_index=True
    )
    deciles = sorted_pdf.groupby(
        pd.Series(sorted_pdf.index * 10 // size + 1, name="decile", dtype="int32")
    )
    expected = deciles.agg(
        examples=("id", "size"),
        positives=("label", "sum"),
        min_score=("score", "min"),
        mean_score=("score", "mean"),
        max_score=("score", "max"),
        positive_rate=("label", "mean"),
    ).astype({"positives": "int64"})
    expected["lift"] = expected["positive_rate"] / sorted_pdf["label"].mean()
    expected["captured"] = expected["positives"].cumsum() / sorted_pdf["label"].sum()
    assert_same_rows(
        evaluation.compute_gains_table(spark.createDataFrame(scored[:size])),
        expected.reset_index(),
    )
