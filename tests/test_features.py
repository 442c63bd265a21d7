"""Tests for labels and rolling features, using series with hand-computable results."""

import datetime as dt
import math
import re
import statistics
import sys

import pytest

from panelcast.columns import DERIVED_COLUMNS
from panelcast.functions.numbers import finite_or_null
from panelcast.operators.features import (
    build_features,
    drop_incomplete_rows,
    with_series_features,
    with_trailing_features,
)
from panelcast.operators.labels import with_forward_return, with_median_label
from panelcast.operators.normalize import normalize_panel
from panelcast.operators.series import apply_series_step
from panelcast.operators.skew import SLICE_ROWS_SETTING
from panelcast.plans.prepare import load_panel, prepare_dataset
from tests.helpers import assert_same_rows, column, create_df, physical_plan, settings

START_DATE = dt.datetime(2020, 1, 1)


def make_panel(spark, **closes_by_stock):
    rows = [
        (START_DATE + dt.timedelta(days=day), code, close, 1000.0 + day)
        for code, series in closes_by_stock.items()
        for day, close in enumerate(series)
    ]
    schema = "date timestamp_ntz, stock_code string, close double, volume double"
    return normalize_panel(create_df(spark, schema, rows[::-1]))


def test_features_match_expected_values_for_linear_prices(spark):
    closes_a = [100.0 + 2 * day for day in range(25)]
    closes_b = [100.0 + day for day in range(25)]
    features_df = build_features(make_panel(spark, A=closes_a, B=closes_b), None)
    assert tuple(features_df.columns[-12:]) == DERIVED_COLUMNS

    complete_rows = sorted(drop_incomplete_rows(features_df).collect())
    assert [(row.stock_code, row.y) for row in complete_rows] == [
        ("A", 1),
        ("B", 0),
    ] * 4
    returns = [closes_a[day] / closes_a[day - 1] - 1 for day in range(1, 21)]
    assert {name: complete_rows[0][name] for name in DERIVED_COLUMNS} == pytest.approx(
        {
            "future_ret": 2 / 140,
            "median_future_ret": (2 / 140 + 1 / 120) / 2,
            "y": 1,
            "ret_1d": 2 / 138,
            "ret_5d": 10 / 130,
            "ret_20d": 0.4,
            "vol_20d": statistics.stdev(returns),
            "ma_5": 136,
            "ma_20": 121,
            "ma_ratio": 15 / 121,
            "turnover_20d": 1010.5,
            "volume_ratio": 1020 / 1010.5,
        },
        rel=1e-12,
    )


def test_null_close_propagates_only_to_windows_containing_it(spark):
    closes = [None if day == 30 else 100.0 + day for day in range(70)]
    post_warmup_df = with_trailing_features(make_panel(spark, A=closes), None).filter(
        "volume >= 1020"
    )
    null_counts = post_warmup_df.toPandas().isna().sum()
    assert list(null_counts[["ret_1d", "ret_20d", "ma_5", "ma_20", "vol_20d"]]) == [
        2,
        2,
        5,
        20,
        21,
    ]


def test_constant_prices_have_zero_volatility_after_spike(spark):
    features_df = with_trailing_features(
        make_panel(spark, A=[1e-9, 1e9] + [0.1] * 21), None
    )
    assert column(features_df, "vol_20d", "date")[-1] == 0


def test_undefined_ratios_are_null_and_their_label_is_zero(spark):
    features_df = build_features(
        make_panel(spark, A=[0.0] * 21 + [1e-300, 1e300]), None
    )
    assert set(column(features_df, "future_ret")) == {None}
    assert column(features_df, "ma_ratio", "date")[20] is None
    assert set(column(features_df, "y")) == {0}


def test_finite_or_null_preserves_finite_values_exactly(spark):
    finite_values = [
        0.0,
        -0.0,
        5e-324,
        0.1,
        -7.25,
        sys.float_info.max,
        -sys.float_info.max,
    ]
    values = [*finite_values, math.inf, -math.inf, math.nan, None]
    df = create_df(spark, "id int, x double", enumerate(values)).withColumn(
        "x", finite_or_null("x")
    )
    assert repr(column(df, "x", "id")) == repr(finite_values + [None] * 4)


def test_trailing_features_do_not_leak_future_prices(spark):
    closes = [100.0 + day * day for day in range(24)]
    before_df, after_df = (
        with_trailing_features(make_panel(spark, A=[*closes, last_close]), None).filter(
            "volume < 1024"
        )
        for last_close in (1.0, 999.0)
    )
    assert sorted(before_df.collect()) == sorted(after_df.collect())


def test_build_features_is_idempotent(spark):
    features_df = build_features(
        make_panel(spark, A=[100.0 + day for day in range(23)]), None
    )
    assert_same_rows(build_features(features_df, None), features_df)


def test_build_features_uses_two_shuffles(spark, tiny_market):
    panel_df = load_panel(spark, f"{tiny_market}/stock_panel.parquet")
    assert physical_plan(build_features(panel_df, "row_id")).count("Exchange") == 2


def test_build_features_avoids_date_shuffle_when_dates_are_skewed(spark, odd_market):
    panel_df = load_panel(spark, f"{odd_market}/stock_panel.parquet")
    with settings(spark, {SLICE_ROWS_SETTING: 64}):
        features_df = build_features(panel_df, "row_id")
    assert "hashpartitioning(date" not in physical_plan(features_df)
    assert_same_rows(features_df, build_features(panel_df, "row_id"))


def test_codegen_methods_stay_below_jit_size_limit(spark, odd_market, capsys):
    feed_path = f"{odd_market}/price_bars.parquet"
    with settings(spark, {SLICE_ROWS_SETTING: 64, "spark.sql.adaptive.enabled": False}):
        prepare_dataset(spark, feed_path, row_id="bar_id", save=False).features.explain(
            "codegen"
        )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


@pytest.mark.usefixtures("as_if_huge")
def test_forward_returns_of_long_series_use_one_scan(spark, odd_market):
    panel_df = load_panel(spark, f"{odd_market}/stock_panel.parquet")
    assert physical_plan(with_forward_return(panel_df, "row_id")).count("FileScan") == 1


@pytest.mark.usefixtures("as_if_huge")
def test_salted_lookup_join_does_not_recompute_windows(spark, odd_market):
    panel_df = load_panel(spark, f"{odd_market}/stock_panel.parquet")
    plans = [
        physical_plan(transform(panel_df, "row_id"))
        for transform in (with_series_features, build_features)
    ]
    assert "_salt" in plans[1]
    assert plans[0].count("Window [") == plans[1].count("Window [")


def test_median_label_needs_no_join_for_null_date_skew(spark):
    date_expr = "if(id % 2 = 0, timestampadd(DAY, id div 20, TIMESTAMP_NTZ '2020-01-01'), NULL) AS date"
    returns_df = spark.range(2000).selectExpr("id", date_expr, "id / 10 AS future_ret")
    with settings(spark, {SLICE_ROWS_SETTING: 64}):
        labeled_df = with_median_label(returns_df, row_id="id")
    assert "Join" not in physical_plan(labeled_df)
    assert_same_rows(labeled_df, with_median_label(returns_df))


def test_lookback_can_exceed_slice_size(spark):
    def add_lag(df, series):
        return df.selectExpr("*", f"{series.shifted('id', -100)} AS earlier")

    panel_df = spark.range(1000).selectExpr(
        "id", "'A' AS stock_code", "timestamp(NULL) AS date"
    )
    with settings(spark, {SLICE_ROWS_SETTING: 32}):
        lagged_df = apply_series_step(panel_df, add_lag, tiebreak="id", lookback=100)
    assert "_slice" in physical_plan(lagged_df)
    assert column(lagged_df, "earlier", "id") == [None] * 100 + list(range(900))


def test_selecting_one_feature_prunes_unused_columns(spark, tiny_market):
    bars_df = load_panel(spark, f"{tiny_market}/price_bars.parquet")
    plan = physical_plan(with_trailing_features(bars_df, "bar_id").select("ret_5d"))
    assert "volume" not in plan
    assert plan.count("Window ") == 1
