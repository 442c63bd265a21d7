"""Tests for training and scoring on raw feeds without a row ID."""

import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyarrow import orc

from panelcast.cli import main
from panelcast.columns import NUMERIC_FEATURES
from panelcast.models.inputs import Preprocessor
from panelcast.models.trees import BoostedTrees
from panelcast.operators.normalize import EPOCH_NANOS
from panelcast.plans.prepare import load_panel, prepare_dataset
from panelcast.queries import modeling
from panelcast.queries.tables_sql import (
    BAR_FEATURES,
    DERIVED_COLUMNS_SQL,
    IS_COMPLETE,
    IS_TRAIN,
    VENDOR_FEATURES,
    split_of,
)
from panelcast.sources.files import read_table
from tests.helpers import pairwise_auc, physical_plan, run_sql, read_stored_table


def run_cli(*args):
    main([str(arg) for arg in args])


def assert_same_rows_unordered(actual, expected):
    """Assert that two pandas DataFrames have the same rows, including duplicates, in any order."""

    def sort_rows(pdf):
        pdf = pdf[expected.columns].astype(expected.dtypes)
        return pdf.loc[pdf.round(7).sort_values(list(pdf.columns)).index].reset_index(
            drop=True
        )

    pd.testing.assert_frame_equal(sort_rows(actual), sort_rows(expected), rtol=1e-9)


@pytest.fixture(scope="module")
def export(tiny_market):
    """Return the vendor feed with the vendor's original column names."""
    feed = read_stored_table(tiny_market, "vendor_feed").drop_columns("delivery_id")
    fields = ("open", "close", "high", "low", "volume", "factor")
    return feed.rename_columns({name: f"${name}" for name in fields})


def test_train_on_vendor_export_writes_splits_model_and_validation_curve(
    spark, export, tmp_path
):
    orc.write_table(export, tmp_path / "feed.orc")
    output_dir = tmp_path / "first"
    retrain_dir = tmp_path / "again"
    options = ["--format", "orc", "--date-format", EPOCH_NANOS, "--trees", 3]
    run_cli("train", tmp_path / "feed.orc", output_dir, *options)

    valid_scores = pd.read_parquet(output_dir / "scores").query("split == 'valid'")
    assert len(valid_scores) == len(pd.read_parquet(output_dir / "valid")) > 0
    curve = (
        pd.read_parquet(output_dir / "validation_curve")
        .set_index("n_rounds")
        .sort_index()
    )
    [reported] = json.loads((output_dir / "validation_auc.json").read_text())
    auc = pytest.approx(
        pairwise_auc(valid_scores["y"], valid_scores["pred_prob"]), abs=1e-9
    )
    assert (list(curve.index), curve["auc"][3], reported["auc"]) == (
        [1, 2, 3],
        auc,
        auc,
    )

    valid_df = read_table(spark, output_dir / "valid")
    inputs_df = Preprocessor.load(spark, f"{output_dir}/preprocessing").transform(
        valid_df
    )
    reloaded_scores = (
        BoostedTrees.load(f"{output_dir}/trees").predict(inputs_df).toPandas()
    )
    assert sorted(reloaded_scores["pred_prob"]) == sorted(valid_scores["pred_prob"])

    run_cli("train-prepared", output_dir, retrain_dir, "--trees", 3)
    assert_same_rows_unordered(
        pd.read_parquet(retrain_dir / "scores"), pd.read_parquet(output_dir / "scores")
    )


def test_ensemble_jobs_accept_csv_feed_without_ids(spark, export, tmp_path):
    feed_pdf = export.to_pandas(types_mapper=pd.ArrowDtype).astype(
        {"datetime": "string"}
    )
    feed_pdf.loc[0, "datetime"] = "a date spoilt for the test"
    feed_pdf.to_csv(feed_path := tmp_path / "feed.csv", index=False)
    options = ["--format", "csv", "--single-line", "--date-format", EPOCH_NANOS]
    options += ["--quarantine-dir", tmp_path / "bad"]
    run_cli("ensemble", feed_path, tmp_path, *options, "--trees", 2, "--epochs", 1)
    run_cli("score-feed", tmp_path / "model", feed_path, tmp_path / "history", *options)
    run_cli("picks", tmp_path / "model", feed_path, tmp_path / "picks", *options)
    assert len(pd.read_parquet(tmp_path / "bad")) == 1
    history = pd.read_parquet(tmp_path / "history")
    assert len(history) == feed_pdf["datetime"].count() - 1
    latest_scores = history[
        (history["date"] == history["date"].max()) & (history["n_filled"] == 0)
    ]
    assert_same_rows_unordered(
        pd.read_parquet(tmp_path / "picks"), latest_scores[["stock_code", "prob_up"]]
    )


@pytest.mark.usefixtures("as_if_huge")
def test_ties_and_duplicates_are_ordered_deterministically_without_id(
    spark, tiny_market, tmp_path
):
    feed = read_stored_table(tiny_market, "vendor_feed")
    feed = pa.concat_tables([feed, feed.drop_null().take([500] * (len(feed) // 2))])
    path = tmp_path / "vendor_feed.parquet"
    feed.to_pandas(types_mapper=pd.ArrowDtype).sample(
        frac=1, random_state=0
    ).to_parquet(path)
    options = {"save": False, "keep_incomplete": True, "date_format": EPOCH_NANOS}
    features = prepare_dataset(spark, path, **options).features.toPandas()
    expected = run_sql(
        f"SELECT stock_code, date, {DERIVED_COLUMNS_SQL} FROM {VENDOR_FEATURES}",
        tmp_path,
    )
    assert_same_rows_unordered(features, expected.to_pandas())


def test_single_line_csv_is_splittable_and_parsed_once(spark, tmp_path):
    feed_path = tmp_path / "feed.csv"
    feed_path.write_text(
        "date,code,close,volume,note\n" + f"2020-01-02,A,1,1,{'x' * 999}\n" * 13_000
    )
    for multi_line, n_tasks in ((True, 1), (False, 4)):
        options = {"multi_line": multi_line, "quarantine_dir": tmp_path / "bad"}
        panel_df = load_panel(spark, feed_path, "csv", **options)
        assert (len(panel_df.inputFiles()), panel_df.count()) == (n_tasks, 13_000)
        assert "FileScan csv" not in physical_plan(panel_df)


def test_train_from_feed(spark, small_market):
    scores = modeling.train_from_feed(spark, small_market).toPandas()
    holdout_query = f"""SELECT date, stock_code, {split_of()} AS split, future_ret, y
                FROM {VENDOR_FEATURES} WHERE {IS_COMPLETE} AND NOT {IS_TRAIN}"""
    expected = run_sql(holdout_query, small_market).to_pandas()
    assert list(scores.columns) == [*expected.columns, "pred_prob"]
    assert_same_rows_unordered(scores, expected)
    test_scores = scores[scores["split"] == "test"]
    assert 0.63 <= pairwise_auc(test_scores["y"], test_scores["pred_prob"]) <= 0.82


def test_score_feed(spark, small_market):
    scores = modeling.score_feed(spark, small_market).toPandas()
    numeric_cols = list(NUMERIC_FEATURES)
    train_table = run_sql(
        f"FROM {BAR_FEATURES} WHERE {IS_COMPLETE} AND {IS_TRAIN}", small_market
    )
    expected = run_sql(
        f"FROM {VENDOR_FEATURES} WHERE date IS NOT NULL", small_market
    ).to_pandas()
    expected["n_filled"] = expected[numeric_cols].isna().sum(axis=1)
    expected = expected.fillna(train_table.to_pandas()[numeric_cols].median())
    assert_same_rows_unordered(
        scores,
        expected[["date", "stock_code", "future_ret", "y", *numeric_cols, "n_filled"]],
    )
    assert np.allclose(
        scores["prob_up"], scores[["boosted_prob", "neural_prob"]] @ [0.6, 0.4]
    )
    assert (scores["label"] == (scores["prob_up"] >= 0.5)).all()
    test_scores = scores[
        (scores["date"] >= "2022-01-01") & scores["future_ret"].notna()
    ]
    assert 0.63 <= pairwise_auc(test_scores["y"], test_scores["prob_up"]) <= 0.82
