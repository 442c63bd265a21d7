"""Tests for the model training queries, covering holdout performance and exact invariants."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from panelcast.columns import MODEL_INPUTS, NUMERIC_FEATURES, SCORE
from panelcast.models.neural import NeuralSettings
from panelcast.models.trees import BoostingSettings
from panelcast.plans.study import MODEL_FAMILIES, ModelSettings, Study
from panelcast.queries import modeling, tables
from panelcast.queries.preprocessing_sql import (
    ORDERED_TARGET_STATISTICS,
    REQUEST_INPUTS,
)
from panelcast.queries.tables_sql import DATED_FEATURES, IS_COMPLETE
from tests.helpers import (
    LARGE_DATA_CONFIG,
    assert_same_rows,
    pairwise_auc,
    run_sql,
    settings,
)


@pytest.fixture(scope="module")
def model_rows(small_market):
    rows = run_sql(
        f"FROM {DATED_FEATURES} WHERE {IS_COMPLETE} ORDER BY row_id", small_market
    )
    return rows.to_pandas().set_index("row_id")


@pytest.fixture
def run(spark, small_market):
    return lambda query, *args: query(spark, small_market, *args).toPandas()


def auc_for_split(split, scored, score_col=SCORE):
    rows = scored[scored["split"] == split]
    return pairwise_auc(rows["y"], rows[score_col])


def align_scores(rows, scored):
    """Index and sort scores by row ID, asserting that they match ``rows`` one-to-one."""
    scored = scored.set_index("row_id").sort_index()
    assert list(scored.index) == list(rows.index)
    return scored


def get_holdout_rows(model_rows):
    return model_rows[model_rows["split"] != "train"]


def test_boosted_baseline(run, model_rows):
    scored = align_scores(get_holdout_rows(model_rows), run(modeling.boosted_baseline))
    assert scored["y"].equals(get_holdout_rows(model_rows)["y"])
    assert 0.6 <= auc_for_split("test", scored) <= 0.8


def test_large_data_plans_produce_same_predictions(spark, tiny_market):
    fast_settings = ModelSettings(BoostingSettings(n_rounds=2))
    with settings(spark, LARGE_DATA_CONFIG):
        actual = modeling.boosted_baseline(spark, tiny_market, fast_settings)
    assert_same_rows(
        actual, modeling.boosted_baseline(spark, tiny_market, fast_settings)
    )


def test_networks_trained_on_many_shards_stay_accurate(spark, small_market):
    study = Study.of_panel(tables.panel(spark, small_market), "row_id")
    df = study.training.rows.repartition(64, "row_id").checkpoint()
    networks = NeuralSettings(n_epochs=10).fit(replace(study.training, rows=df))
    assert (
        0.6
        <= auc_for_split("test", networks.predict(study.inputs("test")).toPandas())
        <= 0.8
    )


def test_forest_baseline(run, model_rows):
    scored = align_scores(get_holdout_rows(model_rows), run(modeling.forest_baseline))
    assert 0.6 <= auc_for_split("test", scored) <= 0.8


def test_logistic_baseline_is_additive(run, model_rows):
    rows = get_holdout_rows(model_rows)
    scored = align_scores(rows, run(modeling.logistic_baseline))
    design_matrix = pd.get_dummies(rows[list(MODEL_INPUTS)], dummy_na=True).to_numpy(
        float
    )
    fitted = design_matrix @ np.linalg.lstsq(design_matrix, scored["logit"])[0]
    assert np.allclose(fitted, scored["logit"])
    assert 0.6 <= auc_for_split("test", scored) <= 0.8


def test_direction_model(run, model_rows):
    scored = align_scores(get_holdout_rows(model_rows), run(modeling.direction_model))
    assert (scored["y"] == (get_holdout_rows(model_rows)["future_ret"] > 0)).all()
    assert (scored["label"] == (scored[SCORE] >= 0.5)).all()
    assert 0.56 <= auc_for_split("test", scored) <= 0.8


def test_ordered_target_boosting(run, model_rows, small_market):
    scored = align_scores(
        get_holdout_rows(model_rows), run(modeling.ordered_target_boosting)
    )
    expected = (
        run_sql(ORDERED_TARGET_STATISTICS, small_market).to_pandas().set_index("row_id")
    )
    assert np.allclose(
        scored["industry_stat"], expected.loc[scored.index, "industry_stat"]
    )
    assert 0.6 <= auc_for_split("test", scored) <= 0.8


def test_neural_ensemble(run, model_rows):
    scored = align_scores(get_holdout_rows(model_rows), run(modeling.neural_ensemble))
    member_logits = np.stack(scored["member_outputs"])
    assert len(np.unique(member_logits.T, axis=0)) == member_logits.shape[1] > 1
    assert np.allclose(scored[SCORE], 1 / (1 + np.exp(-member_logits.mean(axis=1))))
    assert 0.6 <= auc_for_split("test", scored) <= 0.8


def test_neural_training_loss(run, model_rows):
    epochs = run(modeling.neural_training_loss)
    assert list(epochs["epoch"]) == list(range(30))
    assert set(epochs["n_rows"]) == {(model_rows["split"] == "train").sum()}
    assert 0 < epochs["loss"].iloc[-1] < min(epochs["loss"].iloc[0], 0.685)


def test_validation_curve(run, model_rows):
    curve = run(modeling.validation_curve).sort_values("n_rounds")
    assert list(curve["n_rounds"]) == list(range(1, len(curve) + 1))
    assert set(curve["n_rows"]) == {(model_rows["split"] == "valid").sum()}
    assert max(0.6, curve["auc"].iloc[0]) < curve["auc"].max() <= 0.8


def test_stock_code_ablation(run, model_rows):
    scored = align_scores(model_rows, run(modeling.stock_code_ablation))
    assert auc_for_split("train", scored, "prob_with") > auc_for_split(
        "train", scored, "prob_without"
    )
    assert 0.6 <= auc_for_split("test", scored, "prob_without") <= 0.8
    assert 0.55 <= auc_for_split("test", scored, "prob_with") <= 0.8


def test_walk_forward_scores(run, model_rows):
    scored = align_scores(
        get_holdout_rows(model_rows), run(modeling.walk_forward_scores)
    )
    starts = pd.to_datetime(["2021-01-01", "2021-07-01", "2022-01-01", "2022-07-01"])
    expected_counts = {
        start: (model_rows["next_date"] < start).sum() for start in starts
    }
    assert dict(zip(scored["period_start"], scored["n_train"])) == expected_counts
    assert 0.6 <= pairwise_auc(scored["y"], scored[SCORE]) <= 0.8


def test_ensemble_experiment(run, model_rows):
    scored = align_scores(
        get_holdout_rows(model_rows), run(modeling.ensemble_experiment)
    )

    def blend(weight):
        blended_prob = (
            weight * scored["boosted_prob"] + (1 - weight) * scored["neural_prob"]
        )
        return scored.assign(pred_prob=blended_prob)

    best = max(
        (step / 10 for step in range(11)),
        key=lambda w: auc_for_split("valid", blend(w)),
    )
    assert set(scored["weight"]) == {best}
    assert np.allclose(scored[SCORE], blend(best)[SCORE])
    assert 0.6 <= auc_for_split("test", scored) <= 0.8


def test_trained_model_comparison(run, model_rows):
    results = run(modeling.trained_model_comparison)
    assert sorted(results["model"]) == sorted([*MODEL_FAMILIES, "blend"])
    assert set(results["n_rows"]) == {(model_rows["split"] == "test").sum()}
    assert results["auc"].between(0.6, 0.8).all()
    assert (results["rank_ic_mean"] > 0).all()


def test_feature_attribution(run, model_rows):
    rows = model_rows[model_rows["split"] == "test"]
    attributions = run(modeling.feature_attribution)
    by_row = attributions.pivot(
        index=["row_id", SCORE, "base_value"], columns="feature"
    )
    by_row = align_scores(rows, by_row["contribution"].reset_index())
    assert np.allclose(
        by_row[list(MODEL_INPUTS)].sum(axis=1), by_row[SCORE] - by_row["base_value"]
    )
    assert by_row["ret_1d"].corr(rows["ret_1d"]) < 0


def test_attribution_importance(run):
    ranking = run(modeling.attribution_importance).sort_values("importance_rank")
    assert list(ranking["importance_rank"]) == list(range(1, 12))
    assert ranking["feature"].iloc[0] == "ret_1d"
    assert ranking["mean_abs"].is_monotonic_decreasing


def test_batch_score(run, small_market):
    scored = run(modeling.batch_score).sort_values("request_id", ignore_index=True)
    valid_requests = run_sql(
        f"{REQUEST_INPUTS} ORDER BY request_id", small_market
    ).to_pandas()
    assert scored["request_id"].equals(valid_requests["request_id"])
    assert np.allclose(
        scored["prob_up"], scored[["boosted_prob", "neural_prob"]] @ [0.6, 0.4]
    )
    assert scored["prob_up"].corr(valid_requests["x_num"].str[0]) < -0.3


def test_daily_stock_picks(run, small_market):
    latest_date_sql = (
        f"FROM {DATED_FEATURES} QUALIFY date = max(date) OVER () ORDER BY row_id"
    )
    rows = (
        run_sql(latest_date_sql, small_market)
        .to_pandas()
        .dropna(subset=list(NUMERIC_FEATURES))
    )
    picks = align_scores(rows.set_index("row_id"), run(modeling.daily_stock_picks))
    assert (
        picks["selected"] == (picks["prob_up"] >= picks["prob_up"].quantile(0.8))
    ).all()


def test_research_run(run):
    results = run(modeling.research_run)
    assert sorted(results["model"]) == sorted([*MODEL_FAMILIES, "blend"])
    assert (results["auc"] > 0.55).all()
    assert results.notna().all(axis=None)
