"""Tests for training, tuning and attribution on synthetic data with a known decision rule."""

import itertools
import math
import random
from dataclasses import replace

import numpy as np
import pytest

from panelcast.columns import SCORE
from panelcast.models import neural
from panelcast.models.attribution import shapley_contributions
from panelcast.models.inputs import TrainingSet, fit_inputs, checkpoint_shards
from panelcast.models.linear import LogisticSettings
from panelcast.models.network import Network
from panelcast.models.neural import NeuralEnsemble, NeuralSettings
from panelcast.models.trees import (
    BoostedTrees,
    BoostingSettings,
    Forest,
    ForestSettings,
    TreeModel,
)
from tests.helpers import column, create_df, pairwise_auc, physical_plan

FAST_BOOSTING_SETTINGS = BoostingSettings(n_rounds=4, learning_rate=0.2, max_leaves=8)
FAST_NEURAL_SETTINGS = NeuralSettings(n_epochs=4, batch_size=16, learning_rate=0.01)


def inputs(spark, rows):
    schema = "id long, x_num array<double>, x_cat array<long>, y long"
    return create_df(spark, schema, rows).selectExpr("*", "x_num AS x_raw")


def make_examples(spark, seed):
    """Generate rows whose label depends on the first numeric feature and category code parity.

    The second numeric feature is constant.
    """
    rng = random.Random(seed)
    samples = [(rng.gauss(0, 1), rng.randint(1, 6)) for _ in range(800)]
    rows = [
        (row_id, [x, 0.0], [code], int(x + 2 * (code % 2) - 1 + rng.gauss(0, 0.3) > 0))
        for row_id, (x, code) in enumerate(samples)
    ]
    return inputs(spark, rows)


@pytest.fixture(scope="module")
def training(spark):
    return TrainingSet(checkpoint_shards(make_examples(spark, 1), "id"), 2, [7])


@pytest.fixture(scope="module")
def held_out(spark):
    return make_examples(spark, 2)


@pytest.fixture(scope="module")
def trees(training):
    return FAST_BOOSTING_SETTINGS.fit(training)


@pytest.fixture(scope="module")
def networks(training):
    return FAST_NEURAL_SETTINGS.fit(training)


@pytest.fixture(scope="module")
def forest(training):
    return ForestSettings(n_trees=5, max_depth=4).fit(training)


@pytest.fixture(scope="module")
def logistic(training):
    return LogisticSettings().fit(training)


def scores(model, df):
    return column(model.predict(df), SCORE, "id")


@pytest.mark.parametrize("family", ["trees", "networks", "forest", "logistic"])
def test_model_learns_signal_and_handles_extreme_inputs(
    spark, request, held_out, family
):
    model = request.getfixturevalue(family)
    scored = model.predict(held_out).toPandas()
    assert pairwise_auc(scored["y"], scored[SCORE]) > 0.93
    (outlier_score,) = scores(model, inputs(spark, [(0, [1e308, -1e308], [0], 1)]))
    assert 0 <= outlier_score <= 1


def test_fit_is_independent_of_input_partitioning(spark, training, trees, held_out):
    repartitioned = replace(
        training, rows=checkpoint_shards(make_examples(spark, 1).repartition(5), "id")
    )
    assert scores(FAST_BOOSTING_SETTINGS.fit(repartitioned), held_out) == scores(
        trees, held_out
    )


def test_fit_is_independent_of_default_parallelism(spark, held_out, monkeypatch):
    df = make_examples(spark, 1).selectExpr("*", "explode(sequence(0, 19)) AS copy")
    df = df.withColumn("id", df.id * 20 + df["copy"])
    learners = (FAST_BOOSTING_SETTINGS, NeuralSettings(n_epochs=1))
    results = []
    for n_cores in (2, 64):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", n_cores)
        training = TrainingSet(checkpoint_shards(df, "id"), 2, [7])
        results.append(
            [scores(learner.fit(training), held_out) for learner in learners]
        )
    assert results[0] == results[1]


@pytest.mark.parametrize(
    "learner",
    [
        LogisticSettings(),
        FAST_BOOSTING_SETTINGS,
        replace(FAST_NEURAL_SETTINGS, batch_size=128),
    ],
)
def test_model_learns_signal_from_rare_categories(spark, learner):
    common = spark.range(6000).selectExpr("id", "id % 1000 AS kind", "id div 3000 AS y")
    rare = spark.range(6000, 8000).selectExpr(
        "id", "1000 + id % 500 AS kind", "id % 2 AS y"
    )
    df = common.union(rare).selectExpr("*", "1.0 AS x")
    preprocessor, training = fit_inputs(df, "id", ["x"], ["kind"])
    assert training.cardinalities == [1501]
    model = learner.fit(training)
    scored = model.predict(preprocessor.transform(df.filter("kind >= 1000"))).toPandas()
    assert pairwise_auc(scored["y"], scored[SCORE]) > 0.99


def test_feature_with_all_distinct_values_stays_categorical(spark):
    df = spark.range(10, 70).selectExpr("id", "1.0 AS x", "id AS kind", "id % 2 AS y")
    preprocessor, training = fit_inputs(df, "id", ["x"], ["kind"], scaled=False)
    stump = BoostingSettings(
        n_rounds=1, max_leaves=2, row_sampling=1, column_sampling=1
    )
    scored = stump.fit(training).predict(preprocessor.transform(df)).toPandas()
    assert pairwise_auc(scored["y"], scored[SCORE]) == 1


def test_intra_epoch_averaging_reports_averaged_model_loss(training):
    networks = replace(FAST_NEURAL_SETTINGS, n_epochs=2, steps_per_average=10).fit(
        training
    )
    scored = networks.predict(training.rows).toPandas()
    loss = -np.log(np.where(scored["y"], scored[SCORE], 1 - scored[SCORE])).mean()
    assert networks.history[-1] == (1, 800, pytest.approx(loss, abs=1e-5))
    assert loss < 0.3


def test_trees_are_robust_to_extreme_outlier(spark):
    columns = [
        "id",
        "if(id = 0, 1e150, id) AS x",
        "'a' AS kind",
        "bigint(id > 150) AS y",
    ]
    df = spark.range(300).selectExpr(*columns)
    preprocessor, outlier_training = fit_inputs(df, "id", ["x"], ["kind"])
    scored = (
        FAST_BOOSTING_SETTINGS.fit(outlier_training)
        .predict(preprocessor.transform(df))
        .toPandas()
    )
    assert pairwise_auc(scored["y"], scored[SCORE]) > 0.95


def test_tree_depth_respects_max_leaves():
    depths = [BoostingSettings(max_leaves=leaves).depth for leaves in (15, 31, 32, 63)]
    assert depths == [3, 4, 5, 5]
    assert BoostingSettings(max_leaves=63, max_depth=2).depth == 2


def test_staged_predictions_match_fit_with_fewer_rounds(training, trees, held_out):
    staged = trees.staged_predict(held_out)
    assert "Exchange" not in physical_plan(staged)
    assert trees.staged_predict(held_out, [3, 1]).count() == 2 * held_out.count()
    two_round_model = replace(FAST_BOOSTING_SETTINGS, n_rounds=2).fit(training)
    for model in (two_round_model, trees):
        stage_df = staged.filter(f"n_rounds = {model.n_rounds}")
        assert column(stage_df, SCORE, "id") == pytest.approx(
            scores(model, held_out), abs=1e-12
        )


def test_boosted_batch_scoring_matches_mllib(trees, held_out):
    mllib_model = TreeModel(trees.model)
    assert scores(trees, held_out) == pytest.approx(
        scores(mllib_model, held_out), abs=1e-15
    )
    assert "UDF(" in physical_plan(mllib_model.predict(held_out.repartition(2)))
    for predict in (trees.predict, trees.staged_predict):
        assert "UDF(" not in physical_plan(predict(held_out.repartition(2)))


def test_save_and_load_preserve_scores(
    spark, trees, forest, networks, held_out, tmp_path
):
    trees.save(f"{tmp_path}/trees")
    forest.save(f"{tmp_path}/forest")
    networks.save(spark, f"{tmp_path}/networks.json")
    for model, reloaded in (
        (trees, BoostedTrees.load(f"{tmp_path}/trees")),
        (forest, Forest.load(f"{tmp_path}/forest")),
        (networks, NeuralEnsemble.load(spark, f"{tmp_path}/networks.json")),
    ):
        assert scores(reloaded, held_out) == scores(model, held_out)


def test_network_gradient_matches_finite_differences():
    network = Network(2, [3, 2], [4, 3], 2)
    rng = np.random.default_rng(0)
    batch = (
        rng.normal(size=(9, 2)),
        rng.integers(2, size=(9, 2)),
        rng.integers(2, size=9),
    )
    weights = network.initial_weights(1)

    def loss(delta):
        return network.loss_and_gradient(weights + delta, *batch)[0]

    numerical_grad = [
        (loss(step) - loss(-step)) / 2e-6 for step in 1e-6 * np.eye(len(weights))
    ]
    assert network.loss_and_gradient(weights, *batch)[1] == pytest.approx(
        numerical_grad, abs=1e-8
    )


def test_network_logits_are_independent_of_batch_size(networks):
    rng = np.random.default_rng(0)
    x_num = rng.normal(size=(700, 2))
    x_cat = rng.integers(7, size=(700, 1))
    batch_logits = networks.network.member_logits(networks.weights, x_num, x_cat)
    for row in range(700):
        row_logits = networks.network.member_logits(
            networks.weights, x_num[[row]], x_cat[[row]]
        )
        assert (row_logits == batch_logits[row]).all()


def test_tree_aggregation_matches_direct_sum(training, monkeypatch):
    sharded = replace(training, rows=training.rows.repartition(5, "id").checkpoint())
    one_epoch = replace(FAST_NEURAL_SETTINGS, n_epochs=1)
    baseline = one_epoch.fit(sharded)
    monkeypatch.setattr(neural, "_FAN_IN", 2)
    assert one_epoch.fit(sharded).weights == pytest.approx(baseline.weights, abs=1e-12)
    assert baseline.history[0].n_rows == 800


def test_contributions_approximate_exact_shapley_values(spark, training, trees):
    background = training.rows.filter("id < 200")
    instance = [0.4, 5.0, 3]
    instance_df = inputs(spark, [(0, instance[:2], instance[2:], 1)])
    estimate = shapley_contributions(
        trees,
        replace(training, rows=background),
        instance_df,
        "id",
        "abc",
        n_background=200,
    ).toPandas()

    def evaluate_coalition(coalition):
        x, constant, code = (instance[i] if i in coalition else None for i in range(3))
        masked_rows = [
            (
                0,
                [x or row.x_num[0], constant or row.x_num[1]],
                [code or row.x_cat[0]],
                0,
            )
            for row in background.collect()
        ]
        return np.mean(scores(trees, inputs(spark, masked_rows)))

    coalitions = [
        subset for size in range(4) for subset in itertools.combinations(range(3), size)
    ]
    payoffs = {
        frozenset(coalition): evaluate_coalition(coalition) for coalition in coalitions
    }
    exact = np.zeros(3)
    for order in itertools.permutations(range(3)):
        for position, feature in enumerate(order):
            gain = (
                payoffs[frozenset(order[: position + 1])]
                - payoffs[frozenset(order[:position])]
            )
            exact[feature] += gain / math.factorial(3)

    contributions = estimate.sort_values("feature")["contribution"].to_numpy()
    assert contributions == pytest.approx(exact, abs=0.03)
    assert contributions[1] == 0
    assert contributions.sum() == pytest.approx(exact.sum(), abs=1e-12)


def test_boosted_attribution_matches_generic_path_without_exploding_steps(
    training, trees, held_out
):
    inline_df = shapley_contributions(trees, training, held_out, "id", "abc")
    exploded_df = shapley_contributions(
        TreeModel(trees.model), training, held_out, "id", "abc"
    )
    assert "_stop" in physical_plan(exploded_df)
    assert "_stop" not in physical_plan(inline_df)
    actual, expected = (
        df.toPandas().set_index(["id", "feature"]).sort_index()
        for df in (inline_df, exploded_df)
    )
    assert actual.index.equals(expected.index)
    assert actual.to_numpy() == pytest.approx(expected.to_numpy(), abs=1e-14)


def test_empty_training_set_is_rejected(training):
    with pytest.raises(ValueError, match="no training rows"):
        checkpoint_shards(training.rows.limit(0), "id")
