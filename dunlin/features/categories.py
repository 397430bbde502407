"""The levels of category columns, kept as tables so that there may be any number of them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.features.examples import CATEGORICAL_COLUMNS, TEST, TRAIN
from dunlin.operators.frames import union_all
from dunlin.operators.running import with_running_aggregates, sum_before
from dunlin.operators.skew import join_category_dimension
from dunlin.session import create_small_dataframe

CODE_COLUMNS = dict(
    zip(CATEGORICAL_COLUMNS, ("action_code", "bucket_code", "state_code"), strict=True)
)


def unpivot_categories(
    examples: DataFrame,
    categories: Sequence[str] = CATEGORICAL_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """A row with `source_column` and `level` for every non-null category value of every example."""
    values = examples.unpivot(list(keep), list(categories), "source_column", "level")
    return values.filter(F.col("level").isNotNull())


def build_category_codes(
    examples: DataFrame, categories: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Each category's levels with their `code`: their place in ascending order, from 0."""
    levels = unpivot_categories(examples, categories).distinct()
    numbered = with_running_aggregates(
        levels, ["source_column"], ["level"], code=sum_before(F.lit(1))
    )
    return numbered.withColumn("code", F.col("code").cast("int"))


def with_codes(
    examples: DataFrame, codes: DataFrame, columns: Mapping[str, str] = CODE_COLUMNS
) -> DataFrame:
    """Add an integer code for each category. A null or unknown value gets the code after the last level.

    `codes` should be a stored `category_codes` table: its size is then known, and it is broadcast if it is small.
    """
    coded = examples
    for source, name in columns.items():
        levels = codes.filter(F.col("source_column") == source)
        matched = join_category_dimension(
            coded, source, levels.select("level", "code").toDF(source, name)
        )
        coded = matched.withColumn(
            name, F.coalesce(name, levels.agg(F.count("*").cast("int")).scalar())
        )
    return coded.select(*examples.columns, *columns.values())


def category_vocabulary(examples: DataFrame, numeric: Sequence[str]) -> DataFrame:
    """Every one-hot feature with its place among all features, `numeric` ones included, and its use per split."""
    used = (
        unpivot_categories(examples, keep=["split"])
        .groupBy("source_column", "level")
        .agg(
            *(
                F.count_if(F.col("split") == split).alias(f"{split}_rows")
                for split in (TRAIN, TEST)
            )
        )
    )
    flags = used.withColumn("feature", F.concat_ws("_", "source_column", "level"))
    others = create_small_dataframe(
        examples.sparkSession, [(name,) for name in numeric], "feature string"
    )
    placed = with_running_aggregates(
        union_all([flags, others]), [], ["feature"], feature_index=sum_before(F.lit(1))
    )
    return placed.filter(F.col("level").isNotNull()).select(
        "source_column",
        "level",
        "feature",
        F.col("feature_index").cast("int"),
        "train_rows",
        "test_rows",
    )
