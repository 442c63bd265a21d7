"""End-to-end job tests, mostly through the CLI, covering outputs, reruns and data leakage."""

import datetime as dt
import json

import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from panelcast.cli import main
from panelcast.models.ensemble import Ensemble
from panelcast.models.trees import BoostingSettings
from panelcast.operators.features import build_features
from panelcast.operators.splits import TimeSplit
from panelcast.plans.maintenance import PanelStore
from panelcast.plans.prepare import load_panel
from panelcast.plans.scoring import score_requests
from panelcast.plans.study import Study
from panelcast.plans.walk_forward import walk_forward_scores
from panelcast.queries import evaluation
from panelcast.sources.files import read_table
from panelcast.streaming.scores import BlendStream, DailyMetricsStream
from tests.helpers import (
    assert_same_rows,
    column,
    stop_before_marking,
    read_stored_table,
)

FAST_TRAINING_ARGS = ["--trees", "2", "--epochs", "2"]
PARAM_GRIDS = {
    "forest": {"n_trees": [3], "max_depth": [2], "min_split_rows": [5]},
    "boosted": {"n_rounds": [1, 2], "learning_rate": [0.1], "max_leaves": [4]},
}


def run_cli(*args):
    main([str(arg) for arg in args])


def test_prepare_reports_paths_and_row_counts(spark, tiny_market, tmp_path, capsys):
    feed_path = f"{tiny_market}/price_bars.parquet"
    run_cli("prepare", feed_path, "--output-dir", tmp_path, "--row-id", "bar_id")
    stdout = capsys.readouterr().out
    for name in ("features", "train", "valid", "test"):
        assert (
            f"{len(pd.read_parquet(tmp_path / name))} rows in {tmp_path / name}"
            in stdout
        )


def test_research_resumes_after_failure_and_restarts_on_config_change(
    spark, odd_market, tmp_path
):
    feed_path = f"{odd_market}/price_bars.parquet"
    command = [
        "research",
        feed_path,
        tmp_path,
        "--row-id",
        "bar_id",
        *FAST_TRAINING_ARGS,
    ]
    with stop_before_marking("networks.json"):
        run_cli(*command)
    feature_files = set((tmp_path / "features").iterdir())

    run_cli(*command)
    assert set((tmp_path / "features").iterdir()) == feature_files
    assert len(pd.read_parquet(tmp_path / "comparison")) == 6
    assert len(pd.read_parquet(tmp_path / "importance")) == 11
    assert not pd.read_parquet(tmp_path / "backtest").empty
    assert Ensemble.load(spark, str(tmp_path / "model")).trees.n_rounds == 2

    with stop_before_marking("prepare.json"):
        run_cli(*command, "--train-end", "2021-02-01")


def test_walk_forward_scores_are_null_for_periods_without_training_data(
    spark, odd_market
):
    panel_df = load_panel(spark, f"{odd_market}/stock_panel.parquet").filter(
        "date < '2020-07-01'"
    )
    study = Study.of_panel(panel_df, "row_id", TimeSplit("2019-01-01", "2019-01-01"))
    scores = walk_forward_scores(study, BoostingSettings(n_rounds=1)).toPandas()
    assert (scores["pred_prob"].isna() == (scores["n_train"] == 0)).all()
    assert scores["n_train"].nunique() == 2


def test_panel_store_supports_initial_load_and_updates(spark, tiny_market, tmp_path):
    run_cli(
        "deliver", tmp_path, f"{tiny_market}/panel_updates.parquet", "--id", "update_id"
    )
    n_updated = PanelStore(spark, str(tmp_path)).read().count()
    run_cli(
        "deliver",
        tmp_path,
        f"{tiny_market}/stock_panel.parquet",
        "--id",
        "row_id",
        "--initial",
    )
    sources = column(PanelStore(spark, str(tmp_path)).read(), "source")
    assert len(sources) > sources.count("update") == n_updated


def test_score_streams_process_available_data_and_stop(spark, tiny_market, tmp_path):
    scores_dir, logits_dir = (
        tmp_path / name for name in ("model_scores", "member_logits")
    )
    for input_dir in (scores_dir, logits_dir):
        pq.write_to_dataset(read_stored_table(tiny_market, input_dir.name), input_dir)

    run_cli(
        "stream-blend", scores_dir, logits_dir, tmp_path / "blend", "--row-id", "row_id"
    )
    blended_df = BlendStream(spark, str(tmp_path / "blend"), "row_id").read()
    assert_same_rows(blended_df, evaluation.blend_scores(spark, tiny_market))

    options = ["--row-id", "row_id", "--score", "tree_prob"]
    run_cli(
        "stream-metrics",
        f"{tiny_market}/stock_panel.parquet",
        scores_dir,
        tmp_path / "out",
        *options,
    )
    daily_metrics = (
        DailyMetricsStream(spark, str(tmp_path / "out"), "row_id").read().toPandas()
    )
    row_counts = column(evaluation.classification_metrics(spark, tiny_market), "n_rows")
    assert daily_metrics[["tp", "fp", "fn", "tn"]].to_numpy().sum() == sum(row_counts)
