"""Test the accuracy of model training jobs on held-out examples."""

import json

import numpy as np
import pandas as pd
import pytest

from dunlin import plans
from dunlin.codes import INTENTS
from dunlin.models.settings import TrainingBudget
from dunlin.plans import training
from dunlin.sources.csv_files import write_csv
from dunlin.sources.inputs import read_table
from tests.support import (
    pairwise_auc,
    run_sql,
    run_sql_specification,
    to_pandas,
)

BUDGET = TrainingBudget(
    trees=8, patience=3, candidates=2, min_search_trees=4, max_search_trees=6
)
TINY_BUDGET = TrainingBudget(
    trees=2, patience=1, candidates=2, min_search_trees=1, max_search_trees=2
)


def assert_scores_every_example(data_dir, table_name, ids, scores):
    assert sorted(ids) == sorted(
        run_sql(data_dir, f"SELECT id FROM {table_name}")["id"]
    )
    assert scores.between(0, 1).all()


def assert_good_test_scores(data_dir, scores):
    """Check the coverage, consistency and AUC of `scores`, a Series indexed by test id.

    AUC is evaluated on the (lead, action) pairs that also appear in the training set.
    """
    assert_scores_every_example(data_dir, "test_examples", scores.index, scores)
    join_keys = ["lead_code", "suggested_action"]
    test_pdf = run_sql(data_dir, "FROM test_examples").assign(
        score=lambda pdf: pdf["id"].map(scores)
    )
    assert test_pdf.groupby(join_keys, dropna=False)["score"].nunique().max() == 1
    mean_targets = (
        run_sql(data_dir, "FROM train_examples")
        .groupby(join_keys)["target"]
        .mean()
        .dropna()
    )
    labeled_pdf = test_pdf.drop_duplicates(join_keys).join(
        mean_targets, on=join_keys, how="inner"
    )
    assert len(labeled_pdf) >= 100
    assert pairwise_auc(labeled_pdf["target"] > 0.5, labeled_pdf["score"]) >= 0.7


def read_exported_scores(output_dir):
    part_files = (output_dir / "scores.csv").glob("*.csv")
    dtypes = {"id": "int64", "TARGET": "float64"}
    scores_pdf = pd.concat(
        pd.read_csv(path, dtype=dtypes, float_precision="round_trip")
        for path in part_files
    )
    assert list(scores_pdf.columns) == ["id", "TARGET"]
    return scores_pdf.set_index("id")["TARGET"].sort_index()


def test_intent_model_meets_holdout_accuracy_threshold(spark, medium_dir):
    predictions = to_pandas(plans.transcript_intent_model(spark, medium_dir))
    held_out = predictions[predictions["held_out"]]
    assert 0.15 <= len(held_out) / predictions["tagged_intent"].count() <= 0.25
    assert (held_out["predicted_intent"] == held_out["tagged_intent"]).mean() >= 0.7


def test_intent_is_predicted_for_every_parseable_transcript(spark, messy_dir):
    predictions = to_pandas(plans.transcript_intent_model(spark, messy_dir))
    assert (
        len(predictions)
        == run_sql_specification(messy_dir, "transcripts")["document"].nunique()
    )
    assert predictions["predicted_intent"].isin(INTENTS).all()
    assert predictions[predictions["held_out"]]["tagged_intent"].notna().all()
