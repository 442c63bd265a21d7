"""Ordinal encoding of categorical features, fitted on the training set.

Values are compared exactly and ordered by Unicode code point. Vocabularies are kept as Spark
DataFrames, so there is no limit on a column's cardinality.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.columns import CATEGORY_FEATURES, MISSING_CATEGORY
from panelcast.functions.expressions import to_agg_columns, quoted
from panelcast.operators.lookup import LookupTable
from panelcast.operators.ranking import SUM, with_running_aggregate
from panelcast.operators.reshape import explode_entries, fill_missing_keys
from panelcast.operators.skew import GroupSizes
from panelcast.operators.splits import SPLIT, SPLIT_NAMES
from panelcast.sources import filesystem
from panelcast.sources.scratch import materialize

LEVEL_KEYS = ("feature", "category")


def fill_missing_category(name: str) -> Column:
    """Cast a categorical column to string, replacing nulls with 'missing'."""
    return F.expr(f"coalesce(string({quoted(name)}), '{MISSING_CATEGORY}')")


def explode_categories(
    features: Sequence[str] = CATEGORY_FEATURES, *, fill: bool = True
) -> Column:
    """Explode each row into one (``feature``, ``category``) row per categorical column."""
    return explode_entries(
        {
            "feature": name,
            "category": (
                fill_missing_category(name) if fill else F.col(name).cast("string")
            ),
        }
        for name in features
    )


class VocabularySize(NamedTuple):
    """A feature's distinct value count, and the size in bytes of those values and their codes."""

    n_values: int
    n_bytes: int


@dataclass(frozen=True)
class CategoryEncoder:
    """Encodes each feature's sorted training values as 1 to K, and unseen values as 0."""

    levels: DataFrame
    vocabularies: Mapping[str, VocabularySize]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        features: Sequence[str] = CATEGORY_FEATURES,
        *,
        sizes: GroupSizes | None = None,
    ) -> CategoryEncoder:
        """Fit the vocabularies and record their sizes so that small ones can be broadcast."""
        levels = train.select(explode_categories(features)).distinct()
        sizes = sizes or GroupSizes(train)
        increments = {"code": F.lit(1)}
        codes_df = materialize(
            with_running_aggregate(
                levels, ["feature"], ["category"], SUM, increments, sizes=sizes
            )
        )
        size_aggs = to_agg_columns(
            n_values="count(*)", n_bytes="sum(octet_length(category) + 16)"
        )
        vocab_sizes = {
            row[0]: row[1:]
            for row in codes_df.groupBy("feature").agg(*size_aggs).collect()
        }
        return cls(
            codes_df,
            {name: VocabularySize(*vocab_sizes.get(name, (0, 0))) for name in features},
        )

    @property
    def code_columns(self) -> list[str]:
        return [f"{name}_code" for name in self.vocabularies]

    def encode(self, df: DataFrame) -> DataFrame:
        """Add a ``<feature>_code`` column for each feature."""
        encoded = df
        for (name, size), column in zip(self.vocabularies.items(), self.code_columns):
            levels = self.levels.filter(F.col("feature") == name)
            lookup = LookupTable(levels, ["category"], size.n_bytes)
            encoded = lookup.attach(
                encoded, [fill_missing_category(name)], {column: "code"}, keys_as_in=df
            )
        return encoded.withColumns(
            {name: F.coalesce(name, F.lit(0)) for name in self.code_columns}
        )

    def cardinalities(self) -> list[int]:
        """Return the number of codes per feature, including code 0 for unseen values."""
        return [size.n_values + 1 for size in self.vocabularies.values()]

    def save(self, spark: SparkSession, path: str) -> None:
        self.levels.write.mode("overwrite").parquet(f"{path}/levels")
        sizes = {name: size._asdict() for name, size in self.vocabularies.items()}
        filesystem.write_json(spark, f"{path}/encoder.json", sizes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryEncoder:
        sizes = filesystem.read_json(spark, f"{path}/encoder.json")
        reader = spark.read.schema("feature string, category string, code bigint")
        vocabularies = {name: VocabularySize(**size) for name, size in sizes.items()}
        return cls(reader.parquet(f"{path}/levels"), vocabularies)


def _count_categories_by_split(
    df: DataFrame, features: Sequence[str], *, fill: bool
) -> DataFrame:
    counts = [
        F.count_if(F.col(SPLIT) == name).alias(f"n_{name}") for name in SPLIT_NAMES
    ]
    return (
        df.select(SPLIT, explode_categories(features, fill=fill))
        .groupBy(*LEVEL_KEYS)
        .agg(*counts)
    )


def category_cardinalities(
    df: DataFrame, features: Sequence[str] = CATEGORY_FEATURES
) -> DataFrame:
    """Report each feature's cardinality and count validation and test rows with unseen values.

    The input must have a ``split`` column.
    """
    in_train = F.col("n_train") > 0
    report = (
        _count_categories_by_split(df, features, fill=True)
        .groupBy("feature")
        .agg(
            (F.count_if(in_train) + 1).alias("cardinality"),
            F.sum(F.when(~in_train, F.col("n_valid") + F.col("n_test"))).alias(
                "n_unseen_rows"
            ),
        )
    )
    return fill_missing_keys(
        report, "feature", features, {"cardinality": 1, "n_unseen_rows": 0}
    )


def nominal_levels(
    df: DataFrame, features: Sequence[str] = CATEGORY_FEATURES
) -> DataFrame:
    """Return every non-null category with its row count in each split.

    The input must have a ``split`` column. ``level_index`` is a zero-based index over the
    categories seen in training.
    """
    counts = _count_categories_by_split(df, features, fill=False).dropna(
        subset="category"
    )
    in_train = F.col("n_train") > 0
    increments = {"_n_levels": in_train.cast("int")}
    indexed = with_running_aggregate(
        counts, ["feature"], ["category"], SUM, increments, sizes=GroupSizes(df)
    )
    return indexed.select(
        *LEVEL_KEYS,
        F.when(in_train, F.col("_n_levels") - 1).alias("level_index"),
        *[f"n_{name}" for name in SPLIT_NAMES],
    )
