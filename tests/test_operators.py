import random
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dunlin.errors import InputError
from dunlin.operators import running
from dunlin.operators.auc import roc_auc
from dunlin.operators.correlation import pairwise_correlations
from dunlin.operators.frames import require_unique
from dunlin.operators.grid import label_connected_regions
from dunlin.operators.quantiles import exact_quantiles
from dunlin.operators.skew import heavy_keys, join_dimensions
from dunlin.session import create_small_dataframe
from tests.support import assert_same_rows, pairwise_auc, get_physical_plan, to_pandas


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    keys = ["busy"] * 200 + [None] * 100 + [f"k{i % 40}" for i in range(300)]
    values = [None, *range(-5, 30)]
    rows = [
        (i, key, rng.choice(values), rng.randint(0, 1)) for i, key in enumerate(keys)
    ]
    rng.shuffle(rows)
    return create_small_dataframe(
        spark, rows, "id int, key string, value double, label int"
    )


def test_hot_keys_include_null(skewed, as_if_large):
    assert heavy_keys(skewed, "key") == ["busy", None]


def test_no_hot_keys_below_row_threshold(skewed):
    assert heavy_keys(skewed, "key") == []


@pytest.mark.parametrize("how", ["left", "inner"])
def test_join_dimensions_matches_standard_join(spark, skewed, either_scale, how):
    dimension_df = create_small_dataframe(
        spark,
        [("busy", 1), ("k1", 2), (None, 3), ("unused", 4)],
        "key string, size int",
    )
    assert_same_rows(
        join_dimensions(skewed, "key", derived=[dimension_df], how=how),
        skewed.join(dimension_df, "key", how),
    )


def test_join_dimensions_does_not_shuffle_hot_key_rows(spark, skewed, as_if_large):
    joined_df = join_dimensions(
        skewed,
        "key",
        create_small_dataframe(spark, [("busy", 1), ("k1", 2)], "key string, size int"),
    )
    partition_ids_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .where("key = 'busy'")
        .select("task")
        .distinct()
    )
    assert partition_ids_df.count() == skewed.rdd.getNumPartitions()
    assert get_physical_plan(joined_df).count("BroadcastHashJoin") == 1


@pytest.mark.parametrize("route", ["whole table", "groups", "keys"])
def test_running_aggregates_match_window_functions(skewed, either_scale, route):
    value = F.col("value")
    order_by = [F.desc("label"), "id"]
    aggregates = {
        "number": running.row_number(),
        "through": running.running_sum(value),
        "before": running.sum_before(value),
        "whole": running.group_sum(value),
        "low": running.running_min(value),
        "high": running.running_max(value),
        "earlier": running.previous(F.struct(-F.col("label"), "id")),
    }
    partition_cols = [] if route == "whole table" else ["key"]
    if route == "keys":
        actual = running.with_running_aggregates_by_key(
            skewed, "key", order_by, **aggregates
        )
    else:
        actual = running.with_running_aggregates(
            skewed, partition_cols, order_by, **aggregates
        )

    cumulative_window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    preceding_window = cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_cols = {
        "number": F.row_number().over(cumulative_window).cast("bigint"),
        "through": F.coalesce(F.sum(value).over(cumulative_window), F.lit(0)),
        "before": F.coalesce(F.sum(value).over(preceding_window), F.lit(0)),
        "whole": F.sum(value).over(Window.partitionBy(*partition_cols)),
        "low": F.min(value).over(cumulative_window),
        "high": F.max(value).over(cumulative_window),
        "earlier": F.lag("id").over(cumulative_window),
    }
    assert_same_rows(
        actual.withColumn("earlier", F.col("earlier.id")),
        skewed.withColumns(expected_cols),
    )


def test_row_numbering_spreads_duplicate_rows_across_partitions(spark, as_if_large):
    duplicates_df = create_small_dataframe(
        spark, [("busy", 1)] * 500, "key string, value int"
    )
    numbered_df = running.with_running_aggregates_by_key(
        duplicates_df, "key", ["value"], number=running.row_number()
    )
    actual = to_pandas(numbered_df.withColumn("task", F.spark_partition_id()))
    assert sorted(actual["number"]) == list(range(1, 501))
    assert actual["task"].value_counts().max() < 250


def test_quantiles_match_numpy(skewed, either_scale):
    probabilities = {
        "low": Fraction(0),
        "third": Fraction(1, 3),
        "half": Fraction(1, 2),
        "top": Fraction(1),
    }
    pdf = to_pandas(skewed.fillna("none")).dropna()
    actual = exact_quantiles(skewed, ["key"], probabilities).collect()
    assert len(actual) == pdf["key"].nunique()
    for key, *quantiles in actual:
        values = pdf[pdf["key"] == (key or "none")]["value"]
        assert quantiles == pytest.approx(
            np.quantile(values, [float(p) for p in probabilities.values()])
        )


def test_auc_counts_ties_as_half(spark):
    scored_df = create_small_dataframe(
        spark, [(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)], "score double, label int"
    )
    assert tuple(roc_auc(scored_df).first()) == (2, 2, 0.875)
    assert roc_auc(scored_df.where("label = 1")).first().auc is None


def test_auc_matches_pairwise_reference(skewed, either_scale):
    pdf = to_pandas(skewed.fillna("none")).dropna()
    for row in roc_auc(skewed, ["key"], score="value").collect():
        group = pdf[pdf["key"] == (row.key or "none")]
        assert row.auc == pytest.approx(pairwise_auc(group["label"], group["value"]))
        assert row.positives + row.negatives == len(group)


def test_correlations_drop_missing_values_pairwise(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=500)
    pdf = pd.DataFrame(
        {
            "base": base,
            "offset": 1e9 + base + rng.normal(size=500),
            "gappy": -(base**3),
            "flat": 0.1,
        }
    )
    pdf.loc[::3, "gappy"] = np.nan
    # This column varies only in rows where `gappy` is missing.
    pdf["hidden"] = np.where(pdf["gappy"].isna(), base, 0.7)

    actual = pairwise_correlations(
        spark.createDataFrame(pdf).repartition(5), list(pdf.columns)
    ).collect()
    assert len(actual) == 10
    for col_a, col_b, pair_count, correlation in actual:
        pairs_pdf = pdf[[col_a, col_b]].dropna()
        assert pair_count == len(pairs_pdf)
        expected = (
            None
            if pairs_pdf.nunique().min() == 1
            else np.corrcoef(pairs_pdf[col_a], pairs_pdf[col_b])[0, 1]
        )
        assert correlation == pytest.approx(expected, abs=1e-6)


def flood_fill(cells):
    region_by_cell = {}
    for seed_cell in sorted(cells):
        frontier = [seed_cell]
        while frontier:
            y, x = cell = frontier.pop()
            if cell in cells and cell not in region_by_cell:
                region_by_cell[cell] = seed_cell
                frontier += [(y + dy, x + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)]
    return region_by_cell


def compute_regions(spark, cells, **options):
    labeled_cells = label_connected_regions(
        create_small_dataframe(spark, cells, "y int, x int"),
        F.col("y"),
        F.col("x"),
        **options,
    ).collect()
    assert len(labeled_cells) == len(cells)
    return {(y, x): (region_y, region_x) for y, x, region_y, region_x in labeled_cells}


@pytest.mark.parametrize("density", [0.25, 0.4])
def test_connected_regions_match_flood_fill(spark, density):
    rng = random.Random(density)
    cells = {(y, x) for y in range(64) for x in range(64) if rng.random() < density}
    assert compute_regions(spark, cells, tile_bits=(3, 4, 6)) == flood_fill(cells)


def test_connected_cells_spanning_grid_form_one_region(spark):
    cells = {(abs(x % 1400 - 700) + 3800, x) for x in range(18_001)}
    assert set(compute_regions(spark, cells).values()) == {min(cells)}


def test_require_unique_reports_duplicate_key(skewed):
    require_unique(skewed, "id", "rows")
    with pytest.raises(InputError, match="'busy' 200 times"):
        require_unique(skewed.where("key = 'busy' OR key IS NULL"), "key", "rows")
