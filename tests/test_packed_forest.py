"""Tests that random forest training on packed rows produces the same trees as MLlib."""

from dataclasses import replace

import pytest
from pyspark.ml.classification import RandomForestClassifier

from panelcast.columns import SCORE
from panelcast.models import forest, trees
from panelcast.models.inputs import TrainingSet, checkpoint_shards
from panelcast.models.trees import UNLIMITED, Forest, ForestSettings
from tests.helpers import column


@pytest.fixture(scope="module")
def training(spark):
    """Build a training set with four numeric and two categorical features.

    The numeric features are continuous, partly missing, mostly zero and constant, respectively.
    """
    uniform_exprs = [f"pmod(xxhash64(id, {n}), 100000) / 1e5 AS u{n}" for n in range(6)]
    df = spark.range(36_000).selectExpr("id", *uniform_exprs)
    df = df.selectExpr(
        "id",
        "array(u0 - 0.5, if(u1 < 0.1, -1e300, u1), double(floor(u2 * u2 * 4)), 3D) AS x_raw",
        "array(1 + floor(u3 * 39), 1 + floor(u4 * 3)) AS x_cat",
        "bigint(u0 * u1 + u2 / 3 + floor(u3 * 39) % 3 / 5 + u4 / 4 + u5 > 1.5) AS y",
    )
    return TrainingSet(checkpoint_shards(df, "id", spread=3), 4, [40, 4])


def force_packed_training(monkeypatch):
    monkeypatch.setattr(trees, "_MIN_PACKED_ROWS", 1)
    monkeypatch.setattr(forest, "_BLOCK_ROWS", 5000)
    monkeypatch.setattr(
        RandomForestClassifier,
        "fit",
        lambda *_: pytest.fail("Rows were visited singly"),
    )


def scores(model, training):
    return column(model.predict(training.rows.filter("id < 5000")), SCORE, "id")


@pytest.mark.parametrize(
    "learner",
    [
        ForestSettings(n_trees=50, max_depth=8, min_split_rows=20),
        ForestSettings(n_trees=3, criterion="entropy", balanced=False, seed=7),
        ForestSettings(n_trees=1, max_depth=4),
    ],
)
def test_packed_forest_matches_mllib(spark, training, monkeypatch, tmp_path, learner):
    expected = learner.fit(training)
    force_packed_training(monkeypatch)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    packed = learner.fit(training)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids
    assert packed.model.totalNumNodes == expected.model.totalNumNodes
    assert scores(packed, training) == pytest.approx(
        scores(expected, training), abs=1e-12
    )

    packed.save(f"{tmp_path}/forest")
    assert scores(Forest.load(f"{tmp_path}/forest"), training) == scores(
        packed, training
    )


def test_packed_forest_handles_single_class_and_empty_shards(training, monkeypatch):
    one_class = replace(
        training, rows=training.rows.filter("y = 1 AND spark_partition_id() = 1")
    )
    learner = ForestSettings(n_trees=2, max_depth=2)
    expected = scores(learner.fit(one_class), training)
    force_packed_training(monkeypatch)
    assert scores(learner.fit(one_class), training) == pytest.approx(
        expected, abs=1e-12
    )


def test_unlimited_depth_forest_falls_back_to_mllib(training, monkeypatch):
    force_packed_training(monkeypatch)
    monkeypatch.setattr(RandomForestClassifier, "fit", lambda *_: "grown in parts")
    assert ForestSettings(max_depth=UNLIMITED).fit(training).model == "grown in parts"
