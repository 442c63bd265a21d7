"""Model inputs: arrays of numeric features and category codes used to predict ``y``.

Networks and linear models use the standardised features in ``x_num``. Trees use ``x_raw``: they
need no scaling, and centring on a mean skewed by an extreme outlier would erase a feature's signal.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.columns import CATEGORY_FEATURES, LABEL, NUMERIC_FEATURES
from panelcast.concurrency import run_concurrently
from panelcast.functions.numbers import finite_or_null
from panelcast.operators.categories import CategoryEncoder
from panelcast.operators.row_keys import ROW_KEY, with_content_key
from panelcast.operators.scaling import FeatureScale, NumericScaler
from panelcast.operators.skew import GroupSizes
from panelcast.sources import filesystem
from panelcast.sources.scratch import checkpoint_folder, materialize

X_RAW = "x_raw"
X_NUM = "x_num"
X_CAT = "x_cat"
INPUT_ARRAYS = (X_RAW, X_NUM, X_CAT)

# MLlib trees do not support missing values. A sentinel below every real value lets a tree split
# off the missing rows, and needs no imputation statistic that could leak between folds.
_MISSING_VALUE = -1e300

# Shards are added once each holds _MIN_SHARD_ROWS rows, and beyond the ``spread`` limit only to
# stay within MAX_SHARD_ROWS. A random forest uses several hundred bytes of memory per row.
_MIN_SHARD_ROWS = 5_000
MAX_SHARD_ROWS = 250_000


@dataclass(frozen=True)
class Preprocessor:
    """Vocabularies, medians, means and scales, fitted once and applied unchanged afterwards.

    ``scaler`` is None when the preprocessor is only used for tree models.
    """

    numeric: Sequence[str]
    scaler: NumericScaler | None
    encoder: CategoryEncoder

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        numeric: Sequence[str] = NUMERIC_FEATURES,
        categorical: Sequence[str] = CATEGORY_FEATURES,
    ) -> Preprocessor:
        """Fit on ``train``, which is scanned several times; materialize it if it is expensive."""
        fit_tasks = [
            partial(NumericScaler.fit, train, numeric),
            partial(CategoryEncoder.fit, train, categorical),
        ]
        return cls(numeric, *run_concurrently(train.sparkSession, fit_tasks))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add imputed ``x_raw``, encoded ``x_cat`` and, if there is a scaler, scaled ``x_num``."""
        return self.assemble(self.encoder.encode(df))

    def assemble(self, encoded_df: DataFrame) -> DataFrame:
        """Assemble the feature arrays for rows whose categorical columns are already encoded."""
        if self.scaler is None:
            numeric_arrays = {X_RAW: _tree_input_array(self.numeric)}
        else:
            numeric_arrays = {
                X_RAW: self.scaler.filled(),
                X_NUM: self.scaler.standardized(),
            }
        code_cols = self.encoder.code_columns
        return encoded_df.withColumns(
            numeric_arrays | {X_CAT: F.array(*code_cols)}
        ).drop(*code_cols)

    def save(self, spark: SparkSession, path: str) -> None:
        scales = self.scaler and {
            name: s._asdict() for name, s in self.scaler.scales.items()
        }
        metadata = {"features": list(self.numeric), "scales": scales}
        filesystem.write_json(spark, f"{path}/numbers.json", metadata)
        self.encoder.save(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preprocessor:
        metadata = filesystem.read_json(spark, f"{path}/numbers.json")
        scaler = None
        if metadata["scales"] is not None:
            scaler = NumericScaler(
                {k: FeatureScale(**s) for k, s in metadata["scales"].items()}
            )
        return cls(metadata["features"], scaler, CategoryEncoder.load(spark, path))


@dataclass(frozen=True)
class TrainingSet:
    """Checkpointed rows with feature arrays and the label ``y``, plus the feature dimensions."""

    rows: DataFrame
    n_numeric: int
    cardinalities: Sequence[int] = ()


def _tree_input_array(numeric: Sequence[str]) -> Column:
    return F.array(
        *[F.coalesce(finite_or_null(name), F.lit(_MISSING_VALUE)) for name in numeric]
    )


def with_tree_inputs(df: DataFrame, numeric: Sequence[str]) -> DataFrame:
    """Add tree feature arrays built from the given numeric columns, with no categoricals."""
    return df.withColumns(
        {X_RAW: _tree_input_array(numeric), X_CAT: F.array().cast("array<bigint>")}
    )


def checkpoint_shards(
    df: DataFrame,
    key: str,
    *,
    spread: int = 8,
    max_rows: int = MAX_SHARD_ROWS,
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Checkpoint training rows in balanced shards of bounded size, each sorted by a unique key.

    Random sampling during training depends on the shard and row position. The partitioning is
    determined by the data and ``spread`` (the maximum shard count for a small table), not by the
    cluster, so training is deterministic across core counts and task retries. Shards of a large
    table hold about ``max_rows`` rows each. Pass the ``sizes`` of a DataFrame with the same row
    count to evaluate ``df`` only once.
    """
    n_rows = (sizes or GroupSizes(df)).n_rows
    if n_rows == 0:
        raise ValueError("There are no training rows")
    spread = min(math.ceil(n_rows / _MIN_SHARD_ROWS), spread)
    n_shards = max(2, spread, math.ceil(n_rows / max_rows))
    checkpoint_folder(df.sparkSession)
    return (
        df.repartition(n_shards, key)
        .sortWithinPartitions(*_sort_keys(df, key))
        .checkpoint()
    )


def _sort_keys(df: DataFrame, key: str) -> list[Column]:
    """Return sort columns, expanding a struct key into fields for a faster, equivalent sort."""
    key_type = df.select(key).schema[0].dataType
    if isinstance(key_type, StructType):
        return [F.col(key)[name] for name in key_type.names]
    return [F.col(key)]


def fit_inputs(
    train: DataFrame,
    key: str | None,
    numeric: Sequence[str] = NUMERIC_FEATURES,
    categorical: Sequence[str] = CATEGORY_FEATURES,
    *,
    scaled: bool = True,
) -> tuple[Preprocessor, TrainingSet]:
    """Fit a preprocessor on materialized training data and build the training set.

    If no unique ``key`` is given, one is derived from row content. Trees can use ``scaled=False``.
    """
    df = train.select(*([key] if key else []), *numeric, *categorical, LABEL)
    sizes = GroupSizes(df)
    encoder = CategoryEncoder.fit(df, categorical, sizes=sizes)
    if key is None:
        key = ROW_KEY
        df = materialize(with_content_key(df))
    df = checkpoint_shards(encoder.encode(df).drop(*categorical), key, sizes=sizes)
    scaler = NumericScaler.fit(df, numeric) if scaled else None
    preprocessor = Preprocessor(numeric, scaler, encoder)
    features_df = preprocessor.assemble(df).drop(*numeric)
    n_numeric = len(scaler.scales if scaled else numeric)
    return preprocessor, TrainingSet(features_df, n_numeric, encoder.cardinalities())
