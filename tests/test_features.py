import json
from math import inf, nan

import numpy as np
import pandas as pd
import pytest

from dunlin import plans
from dunlin.errors import InputError
from dunlin.features import folds
from dunlin.features.examples import union_splits
from dunlin.features.space import FeatureSpace
from dunlin.session import create_small_dataframe
from dunlin.sources.inputs import (
    EXTRA_COLUMNS_SETTING_PREFIX,
    UNDECLARED_FEATURES_SETTING,
    read_table,
)
from dunlin.sources.storage import Location
from tests.messy import generate_messy_tables
from tests.support import (
    assert_same_rows,
    override_spark_conf,
    get_physical_plan,
    run_sql_specification,
    to_pandas,
    write_tables,
)


def create_examples_df(spark, targets):
    return create_small_dataframe(
        spark, list(enumerate(targets)), "id bigint, target double"
    )


@pytest.mark.parametrize(
    ("targets", "strata"),
    [
        (
            [0, 0, 0, 0, 0.25, 0.5, 0.5, 0.75, 0.75, 1, 1],
            [0, 0, 0, 0, 0, 1, 1, 2, 2, 3, 3],
        ),
        ([0] * 5 + [1] * 5, [0] * 10),
        ([0.3, 0.3, None], [0, 0, 1]),
        ([0, 1, nan], [0, 1, 2]),
        ([None, inf], [0, 0]),
    ],
    ids=["merged edges", "binary", "constant", "empty bins", "no targets"],
)
def test_strata_match_hand_computed_values(spark, targets, strata):
    actual = (
        folds.with_strata(create_examples_df(spark, targets)).orderBy("id").collect()
    )
    assert [row.stratum for row in actual] == strata


def test_strata_match_pandas_quantile_bins(spark, either_scale):
    targets = np.random.default_rng(5).beta(2, 3, 403).round(2)
    actual = to_pandas(
        folds.with_strata(create_examples_df(spark, targets.tolist()))
    ).sort_values("id")
    assert list(actual["stratum"]) == list(pd.qcut(targets, 5, labels=False))


def test_folds_are_balanced_overall_and_within_every_stratum(
    spark, messy_dir, either_scale
):
    folds_pdf = to_pandas(plans.stratified_folds(spark, messy_dir))
    assert_same_rows(
        folds_pdf[["id", "label", "stratum"]],
        run_sql_specification(messy_dir, "target_strata").iloc[:, :3],
    )
    for stratum_col, fold_col in [("stratum", "fold"), ("label", "search_fold")]:
        fold_sizes = pd.crosstab(
            folds_pdf[stratum_col], folds_pdf[fold_col], margins=True
        ).drop(columns="All")
        assert list(fold_sizes.columns) == [0, 1, 2, 3, 4]
        assert (fold_sizes.max(axis=1) - fold_sizes.min(axis=1)).max() <= 1


def test_folds_depend_on_seed_not_partitioning(spark, small_dir, as_if_large):
    examples_df = read_table(spark, small_dir, "train_examples")

    def assign_folds(df, seed):
        return (
            to_pandas(folds.with_target_folds(df, seed))
            .set_index("id")["fold"]
            .sort_index()
        )

    baseline = assign_folds(examples_df, 42)
    assert baseline.equals(assign_folds(examples_df.repartition(7), 42))
    assert 0.1 < (baseline == assign_folds(examples_df, 43)).mean() < 0.3


def test_lead_folds_assign_each_lead_to_one_fold(spark, medium_dir):
    folds_pdf = to_pandas(
        folds.with_lead_folds(read_table(spark, medium_dir, "train_examples"))
    )
    folds_by_lead = folds_pdf.groupby("lead_code")["fold"]
    assert folds_by_lead.nunique().max() == 1
    assert folds_by_lead.first().value_counts(normalize=True).between(0.15, 0.25).all()
    assert folds_pdf[folds_pdf["lead_code"].isna()]["fold"].nunique() > 1


def test_both_splits_get_all_one_hot_and_numeric_features(spark):
    train_df = create_small_dataframe(
        spark,
        [(1, "a", 5, 9, 1.0), (2, "b", 6, 9, 0.0), (3, None, None, 9, 0.0)],
        "id int, x string, age int, only_in_train int, target double",
    )
    examples_df = union_splits(
        train_df,
        create_small_dataframe(
            spark, [(4, "b", 7), (5, "B", 8)], "id int, x string, age int"
        ),
    )
    matrix_df = FeatureSpace.fit(examples_df, ["x"]).matrix(examples_df, ["id"])
    assert matrix_df.columns == ["id", "age", "only_in_train", "x_B", "x_a", "x_b~"]
    assert sorted(map(tuple, matrix_df.collect())) == [
        (1, 5, 9, 0, 1, 0),
        (2, 6, 9, 0, 0, 1),
        (3, None, 9, 0, 0, 0),
        (4, 7, 0, 0, 0, 1),
        (5, 8, 0, 1, 0, 0),
    ]


def test_extra_numeric_leads_column_becomes_feature(spark, tmp_path):
    tables = generate_messy_tables()
    del tables["leads"]
    (tmp_path / "leads.csv").write_text(
        "lead_code,total_due,dpd_bucket,state,age\nbusy,10,0-30,North,44\n"
    )
    with override_spark_conf(
        spark, {EXTRA_COLUMNS_SETTING_PREFIX + "leads": "age int"}
    ):
        matrix_df = plans.feature_matrix(spark, write_tables(tmp_path, tables))
    assert {row.age for row in matrix_df.collect()} == {44, None}


def test_undeclared_columns_are_logged_and_dropped_unless_enabled(
    spark, tmp_path, caplog
):
    (tmp_path / "leads.csv").write_text(
        "lead_code,total_due,dpd_bucket,state,income,note\nbusy,10,0-30,North,44,x\n"
    )
    assert "income" not in read_table(spark, str(tmp_path), "leads").columns
    assert "ignoring the column(s) income, note" in caplog.text
    with override_spark_conf(spark, {UNDECLARED_FEATURES_SETTING: "true"}):
        assert read_table(spark, str(tmp_path), "leads").dtypes[4:] == [
            ("income", "bigint")
        ]


def test_undeclared_numeric_columns_become_features_in_both_splits(spark, tmp_path):
    csv_files = {
        "leads": "lead_code,total_due,dpd_bucket,state,net.pay,empty,code\nA,1,b,N, 1e2 ,NA,12d\nB,1,b,N,NaN,,7\n",
        "train_examples": "id,lead_code,suggested_action,target,spent,fold\n1,A,call,1,5,0\n2,B,call,0,,1\n",
        "test_examples": "id,lead_code,suggested_action\n1,unknown,call\n",
    }
    for table_name, content in csv_files.items():
        (tmp_path / f"{table_name}.csv").write_text(content)
    logs = {
        name: rows
        for name, rows in generate_messy_tables().items()
        if name not in csv_files
    }
    actual = plans.undeclared_column_features(
        spark, write_tables(tmp_path, logs), f"{tmp_path}/out"
    ).collect()
    non_null_rows = [row for row in actual if row.feature_value is not None]
    assert {
        (row.split, row.id, row.feature): (row.feature_value, row.filled)
        for row in non_null_rows
    } == {
        ("train", 1, "net.pay"): (100, False),
        ("train", 1, "spent"): (5, False),
        ("test", 1, "spent"): (0, True),
    }
    feature_names = spark.read.parquet(f"{tmp_path}/out/test_matrix").columns[1:]
    assert len(actual) == 9 and all(
        feature_names[row.feature_index] == row.feature for row in actual
    )
    assert {
        tuple(row)[1:]
        for row in spark.read.parquet(f"{tmp_path}/out/undeclared_columns").collect()
    } == {
        ("net.pay", "double", "kept"),
        ("empty", "double", "kept"),
        ("code", "string", "dropped"),
        ("spent", "bigint", "zero-filled"),
        ("fold", "bigint", "dropped"),
    }


def test_vectors_stay_sparse_for_high_cardinality_columns(spark):
    # The numeric column x_05 sorts between the one-hot columns of x.
    rows = [(i, f"{i:05d}", 2.5) for i in range(10_500)] + [
        (-1, None, None),
        (-2, "", 0.0),
    ]
    examples_df = create_small_dataframe(spark, rows, "id int, x string, x_05 double")
    space = FeatureSpace.fit(examples_df, ["x"])
    sample_df = examples_df.where("id in (-2, -1, 7, 10499)").union(
        spark.sql("SELECT -3, 'new', 1D")
    )
    vectors = dict(space.matrix(sample_df, ["id"]).collect())
    assert {
        row_id: {space.names[i]: v[int(i)] for i in v.indices}
        for row_id, v in vectors.items()
    } == {
        -3: {"x_05": 1},
        -2: {"x_": 1},
        -1: {"x_05": space.missing},
        7: {"x_00007": 1, "x_05": 2.5},
        10499: {"x_10499": 1, "x_05": 2.5},
    }


@pytest.mark.parametrize("job", [plans.feature_matrix])
def test_duplicate_lead_raises_input_error(spark, tmp_path, job):
    tables = generate_messy_tables()
    with pytest.raises(InputError, match="'busy' 2 times"):
        job(
            spark,
            write_tables(
                tmp_path, tables | {"leads": tables["leads"] + tables["leads"][:1]}
            ),
        )


def test_undeclared_features_scan_each_log_once(spark, messy_dir, monkeypatch):
    original_write_table = Location.write_table
    scans = []

    def spy_write_table(location, df, *args):
        scans.extend(
            line for line in get_physical_plan(df).splitlines() if "FileScan" in line
        )
        return original_write_table(location, df, *args)

    monkeypatch.setattr(Location, "write_table", spy_write_table)
    plans.undeclared_column_features(spark, messy_dir)
    assert sum("sent_at" in scan for scan in scans) == 1
