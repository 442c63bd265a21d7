"""Tests that concurrent tree model fits share an executor memory budget."""

from contextlib import suppress
from functools import partial
from threading import Barrier, BrokenBarrierError

import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier

from panelcast.concurrency import CacheBudget, run_concurrently
from panelcast.models.inputs import TrainingSet, checkpoint_shards, with_tree_inputs
from panelcast.models.trees import FIT_BYTES_CONF_KEY, BoostingSettings, ForestSettings
from tests.helpers import column, settings


@pytest.fixture(scope="module")
def training(spark):
    df = spark.range(200).selectExpr("id", "bigint(id % 30 > 11) AS y")
    return TrainingSet(checkpoint_shards(with_tree_inputs(df, ["id"]), "id"), 1)


@pytest.mark.parametrize(("n_bytes", "overlap"), [(1, False), (2**29, True)])
def test_fits_run_concurrently_only_within_memory_budget(
    spark, training, monkeypatch, n_bytes, overlap
):
    barrier = Barrier(2, timeout=60 if overlap else 2)
    arrivals = []

    def fake_fit(estimator, df):
        with suppress(BrokenBarrierError):
            arrivals.append(barrier.wait())

    for estimator in (GBTClassifier, RandomForestClassifier):
        monkeypatch.setattr(estimator, "fit", fake_fit)
    fit_tasks = [
        partial(config.fit, training)
        for config in (BoostingSettings(), ForestSettings())
    ]
    with settings(spark, {FIT_BYTES_CONF_KEY: n_bytes}):
        assert len(run_concurrently(spark, fit_tasks)) == 2
    assert len(arrivals) == (2 if overlap else 0)


def test_cache_budget_releases_reservation_on_error():
    budget = CacheBudget()
    with pytest.raises(RuntimeError), budget.room_for(5, limit=1):
        raise RuntimeError
    assert budget._held == 0


def test_low_memory_disables_node_id_cache_without_changing_predictions(
    spark, training
):
    config = ForestSettings(n_trees=3, max_depth=10)
    cached_forest = config.fit(training)
    with settings(spark, {FIT_BYTES_CONF_KEY: 1}):
        uncached_forest = config.fit(training)
    assert (
        cached_forest.model.getCacheNodeIds(),
        uncached_forest.model.getCacheNodeIds(),
    ) == (True, False)
    scores = [
        column(forest.predict(training.rows), "pred_prob", "id")
        for forest in (cached_forest, uncached_forest)
    ]
    assert scores[0] == scores[1]
