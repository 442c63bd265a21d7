"""Tests that gradient boosting on packed rows produces the same trees as MLlib."""

import gc
from dataclasses import replace

import pytest
from pyspark.ml.classification import GBTClassifier

from panelcast.columns import SCORE
from panelcast.models import boosting, trees
from panelcast.models.inputs import TrainingSet, checkpoint_shards
from panelcast.models.trees import BoostedTrees, BoostingSettings
from tests.helpers import column


@pytest.fixture(scope="module")
def training(spark):
    """Build a training set with four numeric and two categorical features.

    The numeric features are continuous, partly missing, mostly zero and constant, respectively.
    """
    uniform_exprs = [f"pmod(xxhash64(id, {n}), 100000) / 1e5 AS u{n}" for n in range(6)]
    df = spark.range(30_000).selectExpr("id", *uniform_exprs)
    df = df.selectExpr(
        "id",
        "array(u0 - 0.5, if(u1 < 0.1, -1e300, u1), double(floor(u2 * u2 * 4)), 3D) AS x_raw",
        "array(1 + floor(u3 * 39), 1 + floor(u4 * 3)) AS x_cat",
        "bigint(u0 * u1 + u2 / 3 + floor(u3 * 39) % 3 / 5 + u4 / 4 + u5 > 1.5) AS y",
    )
    return TrainingSet(checkpoint_shards(df, "id"), 4, [40, 4])


def force_packed_training(monkeypatch):
    monkeypatch.setattr(trees, "_MIN_PACKED_ROWS", 1)
    monkeypatch.setattr(boosting, "_MIN_TASKS", 2)
    monkeypatch.setattr(boosting, "_TREES_PER_CACHE", 2)
    monkeypatch.setattr(boosting, "_TREES_PER_PACKING", 4)
    monkeypatch.setattr(
        GBTClassifier, "fit", lambda *_: pytest.fail("Rows were visited singly")
    )


def scores(model, training):
    return column(model.predict(training.rows.filter("id < 5000")), SCORE, "id")


@pytest.mark.parametrize(
    "learner",
    [BoostingSettings(n_rounds=5)],
)
def test_packed_boosting_matches_mllib(spark, training, monkeypatch, tmp_path, learner):
    expected = scores(learner.fit(training), training)
    force_packed_training(monkeypatch)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    packed = learner.fit(training)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids
    assert scores(packed, training) == pytest.approx(expected, abs=1e-12)

    packed.save(f"{tmp_path}/trees")
    assert scores(BoostedTrees.load(f"{tmp_path}/trees"), training) == scores(
        packed, training
    )


def test_boosting_workers_freeze_gc(training, monkeypatch):
    histograms = boosting.histograms

    def histograms_with_gc_check(*args):
        if gc.get_freeze_count() < 10_000:
            raise RuntimeError("Every task would end with a full garbage collection")
        return histograms(*args)

    force_packed_training(monkeypatch)
    monkeypatch.setattr(boosting, "histograms", histograms_with_gc_check)
    assert BoostingSettings(n_rounds=1, max_leaves=2).fit(training).n_rounds == 1
