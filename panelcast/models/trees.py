"""Gradient-boosted trees and random forests, backed by MLlib models."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace
from itertools import groupby, pairwise, zip_longest
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.columns import LABEL, SCORE
from panelcast.concurrency import CacheBudget
from panelcast.functions.expressions import json_literal
from panelcast.functions.scores import sigmoid
from panelcast.models.boosting import PackedBoosting, packed_bytes_per_row
from panelcast.models.forest import PackedForest
from panelcast.models.inputs import INPUT_ARRAYS, X_CAT, X_RAW, TrainingSet
from panelcast.models.network import as_matrix
from panelcast.models.packing import MAX_PACKED_BINS
from panelcast.operators.splits import SEED, class_weights
from panelcast.shipping import ship_package
from panelcast.sources.scratch import short_lived_tables, temporary_folder

UNLIMITED = -1

_MLLIB_MAX_DEPTH = 30
_VECTOR_COLUMN = "_inputs"

# Caching node IDs per row and tree multiplies memory use, so it only pays off beyond this depth.
_MAX_RETRACED_DEPTH = 8

# Minimum row count for packed training. Smaller tables do not justify the Python task overhead.
_MIN_PACKED_ROWS = 200_000

# Session config key and default for the cache budget, in bytes per core, of all running tree fits.
# A fit scans its cached rows for every level of every tree, so spilling to disk is expensive.
FIT_BYTES_CONF_KEY = "spark.panelcast.fitBytesPerCore"
DEFAULT_FIT_BYTES = 512 * 1024 * 1024

_fit_cache_budget = CacheBudget()


@dataclass(frozen=True)
class TreeModel:
    """A fitted random forest or gradient-boosted model."""

    model: GBTClassificationModel | RandomForestClassificationModel

    def predict(self, df: DataFrame, name: str = SCORE) -> DataFrame:
        """Add the probability of class 1 to a DataFrame of model inputs."""
        scored_df = self._transform(df, probabilityCol="_probability")
        return scored_df.withColumn(name, vector_to_array("_probability")[1]).drop(
            "_probability"
        )

    def _transform(self, df: DataFrame, **output_cols: str) -> DataFrame:
        outputs = {
            "predictionCol": "",
            "rawPredictionCol": "",
            "probabilityCol": "",
        } | output_cols
        params = {
            self.model.getParam(param): column for param, column in outputs.items()
        }
        return self.model.transform(
            df.withColumn(_VECTOR_COLUMN, _input_vector()), params
        ).drop(_VECTOR_COLUMN)

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(path)


class Forest(TreeModel):
    """A fitted random forest."""

    @classmethod
    def load(cls, path: str) -> Forest:
        return cls(RandomForestClassificationModel.load(path))


class Node(NamedTuple):
    """A node of a boosted tree: either a split, or a leaf with its logit contribution."""

    logit: float
    left: int
    right: int
    feature: int
    left_codes_or_threshold: list[float]
    n_codes: int

    @property
    def is_leaf(self) -> bool:
        return self.left < 0

    def sends_left(self, features: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the rows that are routed to the left child."""
        if self.is_leaf:
            return np.zeros(len(features), bool)
        if self.n_codes < 0:
            return features[:, self.feature] <= self.left_codes_or_threshold[0]
        return np.isin(features[:, self.feature], self.left_codes_or_threshold)


def _tree_logits(tree: Sequence[Node], features: np.ndarray) -> np.ndarray:
    """Return a tree's logit contribution for each row of the feature matrix."""
    node_ids = np.zeros(len(features), np.min_scalar_type(len(tree)))
    for index, node in enumerate(tree):
        if not node.is_leaf:
            at_node = node_ids == index
            goes_left = node.sends_left(features)
            node_ids += (at_node & goes_left) * node_ids.dtype.type(node.left - index)
            node_ids += (at_node & ~goes_left) * node_ids.dtype.type(node.right - index)
    return np.array([node.logit for node in tree]).take(node_ids)


@dataclass(frozen=True)
class BoostedTrees(TreeModel):
    """A fitted gradient-boosted model that supports staged prediction after any number of trees."""

    _trees: list[list[Node]] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    @classmethod
    def load(cls, path: str) -> BoostedTrees:
        return cls(GBTClassificationModel.load(path))

    @property
    def n_rounds(self) -> int:
        return self.model.getNumTrees

    def predict(self, df: DataFrame, name: str = SCORE) -> DataFrame:
        """Add the probability of class 1, computed in vectorised batches rather than row by row."""
        logit = self._logits(df.sparkSession, [self.n_rounds])[0]
        return df.withColumn(name, logit).withColumn(name, sigmoid(name))

    def staged_predict(
        self,
        df: DataFrame,
        lengths: Iterable[int] | None = None,
        *,
        copies: str | None = None,
    ) -> DataFrame:
        """Return each row once per length, with the ``pred_prob`` of the first ``n_rounds`` trees.

        Every tree is evaluated once and the sums are taken within the row, so nothing is shuffled.
        ``lengths`` defaults to every possible number of trees.

        If ``copies`` is set, rows with the same leaves and non-feature columns are deduplicated
        first and counted in a column of that name. This costs a shuffle but yields far fewer rows.
        """
        lengths = sorted(lengths or range(1, self.n_rounds + 1))
        keep_cols = [name for name in df.columns if name not in INPUT_ARRAYS]
        if copies:
            base_df = self._transform(df, predictionCol="_class", leafCol="_leaves")
            base_df = base_df.withColumn(
                "_leaves", vector_to_array("_leaves").cast("array<int>")
            )
            base_df = base_df.groupBy(*keep_cols, "_leaves").agg(
                F.count("*").alias(copies)
            )
            keep_cols.append(copies)
            logits = self._logits_of_leaves(df.sparkSession, lengths)
        else:
            base_df = df
            logits = self._logits(df.sparkSession, lengths)
        staged_df = base_df.select(
            *keep_cols, F.posexplode(logits).alias("_stage", "_logit")
        )
        n_rounds = json_literal(lengths, "array<int>")[F.col("_stage")].alias(
            "n_rounds"
        )
        return staged_df.select(*keep_cols, n_rounds, sigmoid("_logit").alias(SCORE))

    def _logits(self, spark: SparkSession, lengths: Sequence[int]) -> Column:
        """Return each row's logit at each tree count in ``lengths``, which must be ascending."""
        trees = self.trees(spark)
        n_features = self.model.numFeatures
        stages = [trees[start:end] for start, end in pairwise([0, *lengths])]
        if lengths[0] < 1 or lengths[-1] > len(trees):
            raise IndexError(f"Lengths must lie between 1 and {len(trees)}: {lengths}")
        ship_package(spark)

        @F.arrow_udf("array<double>")
        def boosted_logits(feature_lists: pa.Array) -> pa.Array:
            features = np.asfortranarray(as_matrix(feature_lists, n_features))
            logit = np.zeros(len(features))
            staged_logits = np.empty((len(features), len(stages)))
            for stage_index, stage in enumerate(stages):
                for tree in stage:
                    logit += _tree_logits(tree, features)
                staged_logits[:, stage_index] = logit
            offsets = len(stages) * np.arange(len(features) + 1, dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, staged_logits.ravel())

        return boosted_logits(_input_array())

    def _logits_of_leaves(self, spark: SparkSession, lengths: Sequence[int]) -> Column:
        """Compute ``_logits`` from the leaf indices in ``_leaves`` instead of from the features."""
        leaf_logits = self._leaf_logits(spark)

        @F.arrow_udf("array<double>")
        def running_logits(leaf_lists: pa.Array) -> pa.Array:
            leaves = leaf_lists.flatten().to_numpy().reshape(len(leaf_lists), -1)
            cum_logits = leaf_logits[np.arange(len(leaf_logits)), leaves].cumsum(axis=1)
            offsets = len(lengths) * np.arange(len(leaves) + 1, dtype=np.int32)
            return pa.ListArray.from_arrays(
                offsets, cum_logits[:, np.subtract(lengths, 1)].ravel()
            )

        return running_logits("_leaves")

    def trees(self, spark: SparkSession) -> list[list[Node]]:
        """Return each tree's nodes, parents before children, read from MLlib's saved model data.

        Predictions are doubled because MLlib's margin is half the logit.
        """
        if not self._trees:
            self._trees[:] = self._read_trees(spark)
        return self._trees

    def _read_trees(self, spark: SparkSession) -> list[list[Node]]:
        with short_lived_tables():
            path = f"{temporary_folder(spark).path}/model"
            self.model.save(path)
            nodes_df = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
            fields = ["prediction", "leftChild", "rightChild", "split.*"]
            rows = nodes_df.select("treeID", "id", *fields).collect()
        trees = zip(groupby(sorted(rows), itemgetter(0)), self.model.treeWeights)
        return [
            [Node(2 * row[2] * weight, *row[3:]) for row in group]
            for (_, group), weight in trees
        ]

    def _leaf_logits(self, spark: SparkSession) -> np.ndarray:
        """Return the logit contribution of each leaf of each tree, ordered by node ID."""
        leaves = [
            [node.logit for node in tree if node.is_leaf] for tree in self.trees(spark)
        ]
        return np.array(list(zip_longest(*leaves, fillvalue=0.0))).T


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient-boosted trees. The defaults match the panel's main model."""

    n_rounds: int = 1000
    learning_rate: float = 0.03
    max_leaves: int = 31
    max_depth: int = UNLIMITED
    min_leaf_rows: int = 20
    row_sampling: float = 0.8
    column_sampling: float = 0.8
    balanced: bool = False
    seed: int = SEED

    @property
    def depth(self) -> int:
        """Largest depth within ``max_leaves`` and ``max_depth``; MLlib grows trees level-wise."""
        leaf_depth = int(math.log2(self.max_leaves))
        return (
            leaf_depth
            if self.max_depth == UNLIMITED
            else min(leaf_depth, self.max_depth)
        )

    def shared_fit(self) -> BoostingSettings:
        """Return a key that is equal for settings whose models differ at most in tree count."""
        return replace(self, n_rounds=0, max_leaves=2**self.depth, max_depth=UNLIMITED)

    def fit(self, training: TrainingSet) -> BoostedTrees:
        estimator = GBTClassifier(
            maxIter=self.n_rounds,
            stepSize=self.learning_rate,
            maxDepth=self.depth,
            minInstancesPerNode=self.min_leaf_rows,
            subsamplingRate=self.row_sampling,
            featureSubsetStrategy=str(float(self.column_sampling)),
            seed=self.seed,
        )
        return BoostedTrees(_fit(estimator, training, self.balanced))


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for a random forest."""

    n_trees: int = 100
    max_depth: int = 10
    min_split_rows: int = 5
    criterion: str = "gini"
    balanced: bool = True
    seed: int = SEED

    def shared_fit(self) -> ForestSettings:
        """Return ``self``, since forests with different settings cannot share a fit."""
        return self

    def fit(self, training: TrainingSet) -> Forest:
        depth = _MLLIB_MAX_DEPTH if self.max_depth == UNLIMITED else self.max_depth
        estimator = RandomForestClassifier(
            numTrees=self.n_trees,
            maxDepth=depth,
            # MLlib's minimum applies to each child of a split, not to the node being split.
            minInstancesPerNode=math.ceil(self.min_split_rows / 2),
            impurity=self.criterion,
            cacheNodeIds=depth > _MAX_RETRACED_DEPTH,
            seed=self.seed,
        )
        return Forest(_fit(estimator, training, self.balanced))


TreeSettings = BoostingSettings | ForestSettings


def _input_array() -> Column:
    return F.concat(X_RAW, F.col(X_CAT).cast("array<double>"))


def _input_vector() -> Column:
    return array_to_vector(_input_array())


def _fit(
    estimator: GBTClassifier | RandomForestClassifier,
    training: TrainingSet,
    balanced: bool,
) -> GBTClassificationModel | RandomForestClassificationModel:
    weights = _balanced_class_weights(training.rows) if balanced else (1.0, 1.0)
    weight = F.when(F.col(LABEL) == 1, weights[1]).otherwise(weights[0])
    vector = _input_vector().alias(_VECTOR_COLUMN, metadata=_feature_metadata(training))
    # Declare two classes even if the training data contains only one.
    label = F.col(LABEL).alias(
        LABEL, metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}
    )
    train_df = training.rows.select(vector, label, weight.alias("_weight"))

    # MLlib requires at least as many rows as category codes. If every row has a distinct value, the
    # extra code for unseen values exceeds that limit, so pad with a zero-weight row.
    max_cardinality = max(training.cardinalities, default=0)
    n_rows = train_df.count()
    if max_cardinality > n_rows:
        train_df = train_df.union(train_df.limit(1).withColumn("_weight", F.lit(0.0)))
    max_bins = max(estimator.getMaxBins(), max_cardinality)
    estimator.setParams(
        featuresCol=_VECTOR_COLUMN,
        labelCol=LABEL,
        weightCol="_weight",
        maxBins=max_bins,
    )

    n_features = training.n_numeric + len(training.cardinalities)
    limit = _cache_limit(train_df)
    is_packable = max_bins <= MAX_PACKED_BINS and n_rows >= _MIN_PACKED_ROWS
    if is_packable and isinstance(estimator, GBTClassifier):
        with _fit_cache_budget.room_for(
            n_rows * packed_bytes_per_row(n_features), limit
        ):
            return PackedBoosting(estimator, training, n_rows, weights).fit()
    if (
        is_packable
        and (forest := PackedForest(estimator, training, weights)).has_small_levels
    ):
        with _fit_cache_budget.room_for(n_rows * forest.bytes_per_row, limit):
            return forest.fit()
    if n_rows * _bytes_per_row(estimator, n_features) > limit:
        estimator.setCacheNodeIds(False)
    with _fit_cache_budget.room_for(
        n_rows * _bytes_per_row(estimator, n_features), limit
    ):
        return estimator.fit(train_df)


def _cache_limit(rows: DataFrame) -> int:
    spark = rows.sparkSession
    bytes_per_core = int(spark.conf.get(FIT_BYTES_CONF_KEY, str(DEFAULT_FIT_BYTES)))
    return bytes_per_core * spark.sparkContext.defaultParallelism


def _bytes_per_row(
    estimator: GBTClassifier | RandomForestClassifier, n_features: int
) -> int:
    """Estimate cached bytes per row: binned features plus the latest margins or per-tree arrays."""
    binned_bytes = 56 + 4 * n_features
    if isinstance(estimator, GBTClassifier):
        return binned_bytes + 170
    n_arrays = 4 if estimator.getCacheNodeIds() else 1
    return binned_bytes + 24 + n_arrays * (20 + 4 * estimator.getNumTrees())


def _feature_metadata(training: TrainingSet) -> dict:
    """Build ML attribute metadata so that trees split category codes as unordered sets."""
    numeric = [{"idx": index} for index in range(training.n_numeric)]
    cardinalities = enumerate(training.cardinalities, training.n_numeric)
    nominal = [{"idx": index, "num_vals": n_codes} for index, n_codes in cardinalities]
    by_type = {
        key: attrs
        for key, attrs in (("numeric", numeric), ("nominal", nominal))
        if attrs
    }
    return {"ml_attr": {"attrs": by_type, "num_attrs": len(numeric) + len(nominal)}}


def _balanced_class_weights(rows: DataFrame) -> tuple[float, float]:
    weights = {
        row[LABEL]: row["weight"] for row in class_weights(rows, LABEL).collect()
    }
    return weights.get(0, 1.0), weights.get(1, 1.0)
