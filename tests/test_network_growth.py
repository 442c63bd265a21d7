"""Tests for how neural network training cost scales with row count."""

import gc

import numpy as np
import pytest

from panelcast.columns import SCORE
from panelcast.models import neural
from panelcast.models.inputs import TrainingSet
from panelcast.models.network import adamw_step
from panelcast.models.neural import NeuralSettings

ONE_EPOCH_SETTINGS = NeuralSettings(
    n_members=2, hidden=(4,), n_epochs=1, learning_rate=0.02
)


def make_sharded_training_set(spark, n_rows, n_shards):
    columns = [
        "array(id % 7 - 3D) AS x_num",
        "array(id % 300) AS x_cat",
        "bigint(id % 7 > 3) AS y",
    ]
    return TrainingSet(
        spark.range(0, n_rows, 1, n_shards).selectExpr(*columns), 1, [300]
    )


def test_large_shard_is_fully_scanned_once_per_epoch(spark, monkeypatch):
    training = make_sharded_training_set(spark, 250_000, 1)
    sums = []
    aggregate = neural._add_up

    def aggregate_spy(*args):
        sums.append(aggregate(*args))
        return sums[-1]

    monkeypatch.setattr(neural, "_add_up", aggregate_spy)
    networks = ONE_EPOCH_SETTINGS.fit(training)
    assert [totals[0] for totals in sums[:-1]] == [250_000]

    scored = networks.predict(training.rows).select("y", SCORE).toArrow().to_pandas()
    loss = -np.log(np.where(scored["y"], scored[SCORE], 1 - scored[SCORE])).mean()
    assert networks.history == [(0, 250_000, pytest.approx(loss, abs=1e-5))]
    assert loss < 0.1


def test_shard_results_are_aggregated_before_collect(spark, monkeypatch):
    training = make_sharded_training_set(spark, 3000, 30)
    collected = []
    collect = type(training.rows).collect

    def collect_spy(df):
        collected.append(collect(df))
        return collected[-1]

    monkeypatch.setattr(type(training.rows), "collect", collect_spy)
    assert ONE_EPOCH_SETTINGS.fit(training).history[0].n_rows == 3000
    assert max(map(len, collected)) <= 2


def test_neural_workers_freeze_gc(spark, monkeypatch):
    monkeypatch.setattr(
        neural, "_losses", lambda *_: np.array([gc.get_freeze_count()], float)
    )
    (epoch,) = ONE_EPOCH_SETTINGS.fit(make_sharded_training_set(spark, 1, 1)).history
    assert epoch.loss > 10_000


def test_adamw_moments_do_not_underflow_with_zero_gradient():
    state = np.array([[0.5], [1e-3], [1e-30]], np.float32)
    with np.errstate(under="raise"):
        for step in range(1, 1000):
            adamw_step(state, np.zeros(1, np.float32), step, 1e-9, 0.0003)
    assert state[1] == 0
