"""What tree fits on packed rows share: the way from rows to bins, and from nodes to a model."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import SparkSession

from panelcast.columns import LABEL
from panelcast.models.inputs import X_CAT, X_RAW
from panelcast.models.network import as_matrix
from panelcast.operators.reshape import literal_table
from panelcast.sources.scratch import short_lived_tables, temporary_folder

# A bin is stored in one byte.
MAX_PACKED_BINS = 256

_NODE_SCHEMA = """treeID int, nodeData struct<id: int, prediction: double, impurity: double,
    impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>
"""

# The gain, children and split of a saved leaf.
NO_SPLIT = (-1.0, -1, -1, (-1, [], -1))


def take_unchecked(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``take`` along the last axis for places that exist, without its slow check of each one."""
    return values.take(places, axis=-1, mode="wrap")


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of which all but the last have ``n_rows`` or a few more."""
    waiting = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= n_rows:
            yield pa.concat_batches(waiting)
            waiting = []
    if waiting:
        yield pa.concat_batches(waiting)


def bins_and_labels(
    batch: pa.RecordBatch, thresholds: Sequence[np.ndarray], n_codes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Training rows as bytes: a line of bins for each input, and the labels."""
    numbers = as_matrix(batch[X_RAW], len(thresholds))
    codes = as_matrix(batch[X_CAT], n_codes)
    labels = batch[LABEL].to_numpy()
    if not (np.isin(labels, (0, 1)).all() and np.isfinite(numbers).all()):
        raise ValueError("Trees need labels of 0 or 1 and finite inputs")
    bins = np.array([*map(np.searchsorted, thresholds, numbers.T), *codes.T], np.uint8)
    return bins, labels.astype(np.uint8)


def to_mllib_model(
    spark: SparkSession,
    estimator: GBTClassifier | RandomForestClassifier,
    n_inputs: int,
    trees: Sequence[Sequence[tuple]],
    tree_weights: Sequence[float],
) -> GBTClassificationModel | RandomForestClassificationModel:
    """Write trees, each a list of ``nodeData`` rows, as a saved model and load that."""
    model = RandomForestClassificationModel
    tree = "classification.DecisionTreeClassificationModel"
    if isinstance(estimator, GBTClassifier):
        model = GBTClassificationModel
        tree = "regression.DecisionTreeRegressionModel"

    def described(kind: str, **more: object) -> str:
        params = {
            "paramMap": {},
            "defaultParamMap": {"impurity": estimator.getImpurity()},
        }
        origin = {"timestamp": 0, "sparkVersion": spark.version, "uid": estimator.uid}
        return json.dumps(
            {"class": f"org.apache.spark.ml.{kind}"} | origin | params | more
        )

    settings = {
        param.name: value for param, value in estimator.extractParamMap().items()
    }
    facts = {
        "paramMap": settings,
        "numFeatures": n_inputs,
        "numClasses": 2,
        "numTrees": len(trees),
    }
    whole = [{"value": described(f"classification.{model.__name__}", **facts)}]
    member = described(tree)
    members = [
        {"treeID": number, "metadata": member, "weights": weight}
        for number, weight in enumerate(tree_weights)
    ]
    nodes = [(number, node) for number, own in enumerate(trees) for node in own]
    with short_lived_tables():
        path = temporary_folder(spark).path
        literal_table(spark, whole, "value string").write.text(f"{path}/metadata")
        listed = literal_table(
            spark, members, "treeID int, metadata string, weights double"
        )
        listed.write.parquet(f"{path}/treesMetadata")
        table = spark.createDataFrame(
            spark.sparkContext.parallelize(nodes, 1), _NODE_SCHEMA
        )
        table.write.parquet(f"{path}/data")
        return model.load(path)
