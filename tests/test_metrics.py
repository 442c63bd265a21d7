"""Tests for classification, ranking and portfolio metrics against hand-computed values."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from panelcast.columns import SCORE
from panelcast.functions.scores import TREE_WEIGHT, threshold_label
from panelcast.operators.blending import best_blend_weight
from panelcast.operators.classification import (
    approx_roc_auc,
    classification_metrics,
    classification_report,
    roc_auc,
)
from panelcast.queries import evaluation, portfolio
from panelcast.queries.tables_sql import DATED_FEATURES, TREE_SCORES
from tests.helpers import column, create_df, pairwise_auc, run_sql

PREDICTION_SCHEMA = "date timestamp_ntz, pred_prob double, future_ret double, y long"


@pytest.fixture(scope="module")
def three_days(spark):
    days = [
        [(0.9, -0.10, 0), (0.5, 0.02, 1), (0.1, 0.00, 0), (math.nan, 0.5, 1)],
        [(0.8, 0.04, 1), (0.8, 0.02, 0), (0.2, -0.01, 0), (None, 0.5, 1)],
        [(0.4, -0.06, 0), (0.4, 0.01, 1), (0.4, -0.01, 0)],
    ]
    rows = [
        (dt.datetime(2022, 1, n), *row) for n, day in enumerate(days, 1) for row in day
    ]
    return create_df(spark, PREDICTION_SCHEMA, rows)


def test_metrics_give_ties_half_credit_and_use_inclusive_threshold(three_days):
    assert tuple(classification_metrics(three_days).first()) == pytest.approx(
        (9, 23 / 36, 2 / 3, 4 / 7)
    )


def test_auc_is_null_for_single_class_or_empty_input(three_days):
    assert classification_metrics(three_days.filter("pred_prob < 0.3")).first() == (
        2,
        None,
        1,
        0,
    )
    assert roc_auc(three_days.limit(0)).first() == (0, None)


def test_report_lists_only_observed_classes(three_days):
    report = classification_report(
        three_days.filter("pred_prob < 0.3"), threshold_label(SCORE)
    )
    assert column(report, "entry", "entry") == [
        "0",
        "accuracy",
        "macro avg",
        "weighted avg",
    ]
    assert classification_report(three_days.limit(0), threshold_label(SCORE)).isEmpty()


def test_blend_weight_ties_resolve_to_smallest(spark):
    aligned = create_df(
        spark, "y int, tree_prob double, net_prob double", [(0, 0, 0), (1, 1, 1)]
    )
    assert best_blend_weight(aligned) == 0
    assert best_blend_weight(aligned.filter("y = 1")) == TREE_WEIGHT


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: 0.5 + rng.randrange(200) * 2**-53,
        lambda rng: rng.choice([-1, 0, 1]) * 10 ** rng.uniform(-320, 308),
    ],
    ids=["neighbouring doubles", "all magnitudes"],
)
def test_auc_is_exact_for_extreme_score_distributions(spark, draw):
    rng = random.Random(5)
    scores = sorted(float(draw(rng)) for _ in range(600))
    rows = [
        (score, int(rng.random() < rank / 600)) for rank, score in enumerate(scores)
    ]
    scored = create_df(spark, "pred_prob double, y int", rows)
    scored_pdf = scored.toPandas()
    expected = pairwise_auc(scored_pdf["y"], scored_pdf["pred_prob"])
    assert roc_auc(scored).first().auc == pytest.approx(expected, rel=1e-12)
    assert approx_roc_auc(scored).first().auc == pytest.approx(expected, abs=0.002)


def test_approx_auc_of_stored_scores_is_close_to_exact(spark, odd_market):
    estimates = {
        row.model: row for row in evaluation.approx_roc_auc(spark, odd_market).collect()
    }
    assert estimates["linear"] == ("linear", 0, 0, None)
    for model in ("tree", "forest"):
        valid = run_sql(
            f"""SELECT y, {model}_prob AS score FROM {DATED_FEATURES} JOIN model_scores
                USING (row_id) WHERE isfinite(score) AND future_ret IS NOT NULL""",
            odd_market,
        ).to_pandas()
        exact = (
            valid["y"].sum(),
            (1 - valid["y"]).sum(),
            pairwise_auc(valid["y"], valid["score"]),
        )
        assert estimates[model][1:] == pytest.approx(exact, abs=0.002)


def test_approx_thresholds_are_within_rank_error_bound(spark, odd_market):
    by_date = (
        run_sql(f"FROM {TREE_SCORES}", odd_market).to_pandas().groupby("date")["score"]
    )
    thresholds = portfolio.approx_quantile_thresholds(spark, odd_market).collect()
    assert len(thresholds) == by_date.ngroups
    for date, n_rows, threshold, n_selected in thresholds:
        scores = by_date.get_group(date).to_numpy()
        assert (n_rows, n_selected) == (len(scores), np.sum(scores >= threshold))
        assert np.sum(scores < threshold) <= 0.81 * n_rows + 1
        assert np.sum(scores > threshold) <= 0.21 * n_rows + 1
