"""Queries that rank and select stocks by the stored tree score, and backtest the portfolios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.columns import DATE, FUTURE_RET, STOCK
from panelcast.operators import backtest, rank_ic, selection
from panelcast.operators.blending import TREE_PROB
from panelcast.operators.reshape import fill_missing_keys
from panelcast.operators.skew import GroupSizes
from panelcast.queries.tables import ROW_ID, ScoredPanel, panel, scored_returns, table

TOP_K = 10

# Percentile thresholds, from holding every scored stock (0) to holding the top decile (90).
SWEEP_PERCENTS = (0, 50, 60, 70, 80, 90)


def _load_dated_scores(spark: SparkSession, data_dir: str) -> ScoredPanel:
    panel_df = panel(spark, data_dir)
    scored = panel_df.join(table(spark, data_dir, "model_scores"), ROW_ID)
    return ScoredPanel(
        scored.select(ROW_ID, DATE, STOCK, TREE_PROB), GroupSizes(panel_df)
    )


def rank_ic_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank IC (Spearman correlation of score and forward return) for each date."""
    scored, sizes = scored_returns(spark, data_dir)
    return rank_ic.rank_ic_by_date(scored, TREE_PROB, sizes=sizes)


def rank_ic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, standard deviation and information ratio of the daily rank IC."""
    return rank_ic.rank_ic_summary(rank_ic_by_date(spark, data_dir))


def top_quantile_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored row with its date's top-quintile threshold and a selection flag."""
    scored, sizes = _load_dated_scores(spark, data_dir)
    return selection.top_quantile_select(scored, TREE_PROB, sizes=sizes)


def approx_quantile_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each date's top-quintile threshold without sorting (rank error within 0.01)."""
    return selection.approx_quantile_thresholds(
        _load_dated_scores(spark, data_dir).rows, TREE_PROB
    )


def top_k_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring stocks for each date."""
    picks = selection.top_k_select(
        _load_dated_scores(spark, data_dir).rows, TREE_PROB, ROW_ID, k=TOP_K
    )
    return picks.select(DATE, "pick_rank", ROW_ID, STOCK, TREE_PROB)


def top_k_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily return, equity and drawdown of holding each date's top ten stocks."""
    scored, sizes = scored_returns(spark, data_dir)
    picks = selection.top_k_select(scored, TREE_PROB, ROW_ID, k=TOP_K)
    return backtest.equity_curve(picks, sizes=sizes)


def quantile_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily return, equity and drawdown of holding each date's top quintile."""
    scored, sizes = scored_returns(spark, data_dir)
    return backtest.quantile_backtest(scored, TREE_PROB, sizes=sizes)


def quantile_backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final equity, Sharpe ratio and maximum drawdown of the top-quintile portfolio."""
    return backtest.backtest_summary(quantile_backtest(spark, data_dir))


def backtest_quantile_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backtest summary for each percentile threshold in ``SWEEP_PERCENTS``."""
    scored, sizes = scored_returns(spark, data_dir)
    df = scored.select(DATE, TREE_PROB, FUTURE_RET)
    group_keys = ["q_percent"]
    holdings = selection.top_percentile_holdings(
        df, TREE_PROB, SWEEP_PERCENTS, sizes=sizes
    )
    summary = backtest.backtest_summary(
        backtest.equity_curve(holdings, by=group_keys, sizes=sizes), by=group_keys
    )
    return fill_missing_keys(summary, "q_percent", SWEEP_PERCENTS, {"n_dates": 0})
