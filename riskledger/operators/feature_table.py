"""A wide table with one row per account and one column per feature."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, posexplode

ID_COLUMNS = ("acct", "label", "is_unlabeled")
SIMPLE_NAME_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_]*")


def column_names(features: Iterable[str]) -> dict[str, str]:
    """Map each feature name to a Spark-safe column name.

    Feature names embed channel codes from the data, so they may contain arbitrary characters or differ
    only by case, which Spark can't distinguish. Such features get a positional column name.
    """
    columns, seen = {}, set()
    for position, feature in enumerate(features):
        is_safe = SIMPLE_NAME_PATTERN.fullmatch(feature) and feature.lower() not in seen
        columns[feature] = feature if is_safe else f"_feature_{position}"
        seen.add(feature.lower())
    return columns


@dataclass(frozen=True)
class FeatureTable:
    """Id columns followed by one double column per feature, named by ``column_names``."""

    frame: DataFrame
    features: tuple[str, ...]

    @classmethod
    def from_frame(cls, df: DataFrame) -> FeatureTable:
        """Build a table that treats every column outside ``ID_COLUMNS`` as a feature, preserving their order."""
        columns = column_names(name for name in df.columns if name not in ID_COLUMNS)
        renamed = df.toDF(*[columns.get(name, name) for name in df.columns])
        return cls.from_columns(renamed, tuple(columns))

    @classmethod
    def from_columns(cls, source: DataFrame, features: Sequence[str]) -> FeatureTable:
        """Wrap a DataFrame whose numeric feature columns already follow ``column_names``, casting them to double."""
        table = cls(source, tuple(features))
        cast_exprs = [
            f"double(`{column}`) AS `{column}`" for column in table.columns.values()
        ]
        return table.transform(lambda df: df.selectExpr(*table.id_columns, *cast_exprs))

    @property
    def columns(self) -> dict[str, str]:
        """The mapping from feature name to column name."""
        return column_names(self.features)

    @property
    def id_columns(self) -> list[str]:
        """The names of the non-feature columns."""
        feature_columns = set(self.columns.values())
        return [name for name in self.frame.columns if name not in feature_columns]

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> FeatureTable:
        """Apply a DataFrame transformation that preserves the feature columns."""
        return FeatureTable(func(self.frame), self.features)

    def conform(
        self, features: Sequence[str], ignore_case: bool = False
    ) -> FeatureTable:
        """Align the schema to exactly ``features``, in order, filling missing features with 0.

        If ``ignore_case`` is set and several names match, the first in code-point order is used.
        """
        normalise = str.lower if ignore_case else str
        lookup: dict[str, str] = {}
        for feature, column in sorted(self.columns.items()):
            lookup.setdefault(normalise(feature), f"`{column}`")
        exprs = [
            f"{lookup.get(normalise(name), '0D')} AS `{column}`"
            for name, column in column_names(features).items()
        ]
        return FeatureTable(
            self.frame.selectExpr(*self.id_columns, *exprs), tuple(features)
        )

    def wide(self) -> DataFrame:
        """Return the table in wide format, with the original feature names as column names."""
        return self.frame.select(*self.id_columns, *self.columns.values()).toDF(
            *self.id_columns, *self.features
        )

    def cells(self) -> DataFrame:
        """Unpivot to one row per account and feature, with the id columns, ``feature`` and ``value``."""
        values = posexplode(array(*self.columns.values())).alias("position", "value")
        feature = lit(list(self.features))[col("position")].alias("feature")
        return self.frame.select(*self.id_columns, values).select(
            *self.id_columns, feature, "value"
        )


def union_train_and_predict(train: DataFrame, predict: DataFrame) -> DataFrame:
    """Union both DataFrames by name with a leading ``side`` column, filling missing columns with null."""
    return train.select(lit("train").alias("side"), "*").unionByName(
        predict.select(lit("predict").alias("side"), "*"), allowMissingColumns=True
    )
