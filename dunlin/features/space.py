"""Define and compute the ordered list of features that a model was trained on."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import groupby
from typing import Self

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.features.categories import unpivot_categories
from dunlin.features.examples import CATEGORICAL_COLUMNS, get_numeric_features
from dunlin.functions.numbers import flag, flag_equals, row_total
from dunlin.operators.frames import alias_columns, quoted_col
from dunlin.sources.schemas import require_columns

FEATURES_COLUMN = "features"

# MLlib's tree models reject missing values. A sentinel below all real values lets them split those rows off instead.
MISSING_SENTINEL = -1e30

# Above this many features, the feature matrix uses a single sparse vector instead of one column per feature.
MAX_TABLE_COLUMNS = 2_000


@dataclass(frozen=True)
class Feature:
    """A numeric column or, if `level` is set, the one-hot flag for one level of a categorical column."""

    source: str
    level: str | None = None

    @property
    def name(self) -> str:
        return self.source if self.level is None else f"{self.source}_{self.level}"

    def value(self) -> Column:
        return (
            quoted_col(self.source)
            if self.level is None
            else flag_equals(quoted_col(self.source), self.level)
        )


@dataclass(frozen=True)
class FeatureSpace:
    """Features sorted by name, and the sentinel used for missing values in the feature vector."""

    features: tuple[Feature, ...]
    missing: float = MISSING_SENTINEL

    @classmethod
    def fit(
        cls, examples: DataFrame, categories: Sequence[str] = CATEGORICAL_COLUMNS
    ) -> Self:
        """Build a feature space from enriched examples: all numeric features plus a one-hot flag per observed level."""
        features = [Feature(name) for name in get_numeric_features(examples)]
        if categories:
            features += [
                Feature(*row)
                for row in unpivot_categories(examples, categories).distinct().collect()
            ]
        return cls(tuple(sorted(features, key=lambda feature: feature.name)))

    @classmethod
    def from_json(cls, document: dict) -> Self:
        return cls(
            tuple(Feature(**feature) for feature in document["features"]),
            document["missing"],
        )

    def to_json(self) -> dict:
        return asdict(self)

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.features]

    @property
    def column_names(self) -> list[str]:
        """Unique column names. Spark is case-insensitive, so names that differ only by case get a `~` suffix."""
        unique_names: dict[str, str] = {}
        for name in self.names:
            while name.upper().casefold() in unique_names:
                name += "~"
            unique_names[name.upper().casefold()] = name
        return list(unique_names.values())

    def matrix(self, examples: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Select `keep_cols` followed by one numeric column per feature. Missing values stay null.

        With more than `MAX_TABLE_COLUMNS` features, the `features` vector replaces the per-feature columns.
        """
        if len(self.features) > MAX_TABLE_COLUMNS:
            return self.with_vector(examples).select(*keep_cols, FEATURES_COLUMN)
        self._require_sources(examples)
        feature_cols = (
            feature.value().alias(name)
            for feature, name in zip(self.features, self.column_names)
        )
        return examples.select(*keep_cols, *feature_cols)

    def with_vector(self, examples: DataFrame) -> DataFrame:
        """Add the `features` vector to enriched examples. Cost scales with the active flags, not the level count."""
        self._require_sources(examples)
        groups = [
            list(group)
            for _, group in groupby(
                self.features, lambda f: (f.source, f.level is None)
            )
        ]
        inputs = {
            f"_feature_{i}": quoted_col(group[0].source)
            for i, group in enumerate(groups)
        }
        levels = {
            name: [f.level for f in group]
            for name, group in zip(inputs, groups)
            if group[0].level is not None
        }
        return self._assemble(examples, examples.columns, inputs, levels)

    def matrix_with_vector(self, matrix: DataFrame) -> DataFrame:
        """Replace the feature columns of a `matrix` with the `features` vector."""
        if len(self.features) > MAX_TABLE_COLUMNS:
            return matrix
        feature_cols = self.column_names
        keep_cols = [name for name in matrix.columns if name not in feature_cols]
        inputs = {
            f"_feature_{i}": quoted_col(name) for i, name in enumerate(feature_cols)
        }
        return self._assemble(matrix, keep_cols, inputs, levels={})

    def hot_features(self) -> Column:
        """Return the names of the row's active one-hot features, sorted and joined with `|`."""
        active_names = [
            F.when(
                F.col(source).isin(levels), F.concat(F.lit(f"{source}_"), F.col(source))
            )
            for source, levels in self._levels(CATEGORICAL_COLUMNS).items()
        ]
        return F.array_join(F.sort_array(F.array(*active_names)), "|")

    def unseen_levels(self) -> Column:
        """Count the row's non-null categorical values that have no one-hot feature."""
        known_levels = self._levels(CATEGORICAL_COLUMNS).items()
        return row_total(
            [
                flag(F.col(name).isNotNull() & ~F.col(name).isin(levels))
                for name, levels in known_levels
            ]
        )

    def _levels(self, categories: Sequence[str]) -> dict[str, list[str]]:
        levels: dict[str, list[str]] = {source: [] for source in categories}
        for feature in self.features:
            if feature.level is not None:
                levels.setdefault(feature.source, []).append(feature.level)
        return levels

    def _assemble(
        self,
        df: DataFrame,
        keep_cols: Sequence[str],
        inputs: Mapping[str, Column],
        levels: Mapping[str, list[str]],
    ) -> DataFrame:
        """Assemble `inputs` into one vector. Inputs listed in `levels` are categorical; the rest are numeric."""
        imputed = {
            name: F.ifnull(value, F.lit(self.missing))
            for name, value in inputs.items()
            if name not in levels
        }
        input_df = df.select(
            *map(quoted_col, keep_cols), *alias_columns({**inputs, **imputed})
        )
        input_cols = [f"{name}_flags" if name in levels else name for name in inputs]
        assembler = VectorAssembler(inputCols=input_cols, outputCol=FEATURES_COLUMN)
        # Drop the per-feature metadata to keep query plans and serialized tasks small.
        vector = F.col(FEATURES_COLUMN).alias(
            FEATURES_COLUMN, metadata={"ml_attr": {"num_attrs": len(self.features)}}
        )
        return assembler.transform(_one_hot_encode(input_df, levels)).select(
            *map(quoted_col, keep_cols), vector
        )

    def _require_sources(self, examples: DataFrame) -> None:
        require_columns(
            examples, (feature.source for feature in self.features), "the model's input"
        )


def _one_hot_encode(df: DataFrame, levels: Mapping[str, list[str]]) -> DataFrame:
    """Add a sparse vector `<name>_flags` for each categorical column. Null and unseen values encode as all zeros."""
    for name, labels in levels.items():
        index_col = f"{name}_index"
        indexed_df = StringIndexerModel.from_labels(
            labels, name, index_col, handleInvalid="keep"
        ).transform(df)
        # The encoder drops the last index (null and unseen values). With the size in the metadata, `fit` reads no data.
        annotated_df = indexed_df.withMetadata(
            index_col, {"ml_attr": {"type": "nominal", "num_vals": len(labels) + 1}}
        )
        df = (
            OneHotEncoder(inputCol=index_col, outputCol=f"{name}_flags")
            .fit(annotated_df)
            .transform(annotated_df)
        )
    return df
