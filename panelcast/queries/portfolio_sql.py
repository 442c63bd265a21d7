"""Reference SQL for the ranking and backtest queries."""

from __future__ import annotations

from panelcast.queries.tables_sql import (
    RANK_IC_METRICS,
    TRADING_METRICS,
    TREE_SCORES,
    daily_rank_ic,
    equity_curve,
    quantile_curve,
    with_threshold,
)

_SCORES = f"""(
    SELECT 'tree' AS model, row_id, date, stock_code, future_ret, score FROM {TREE_SCORES}
)"""
_CURVE_COLUMNS = "date, n_held, daily_ret, cumulative_ret, drawdown"
_SUMMARY = f"""count(date) AS n_dates, arg_max(cumulative_ret, date) AS final_equity,
               {TRADING_METRICS}"""

DAILY_RANK_IC = f"SELECT date, n_rows, rank_ic FROM {daily_rank_ic(_SCORES, 'model')}"

OVERALL_RANK_IC = (
    f"SELECT count(*) AS n_dates, {RANK_IC_METRICS} FROM ({DAILY_RANK_IC})"
)

TOP_QUINTILE = f"""
    SELECT row_id, date, stock_code, score AS tree_prob, threshold,
           (score >= threshold)::INT AS selected
    FROM {with_threshold(_SCORES, "model", "80")}
"""

_TOP_TEN = f"""(
    SELECT *, row_number() OVER (
               PARTITION BY date ORDER BY score DESC, stock_code NULLS LAST, row_id
           )::INT AS pick_rank
    FROM {_SCORES} QUALIFY pick_rank <= 10
)"""

TOP_TEN = (
    f"SELECT date, pick_rank, row_id, stock_code, score AS tree_prob FROM {_TOP_TEN}"
)

TOP_TEN_CURVE = f"SELECT {_CURVE_COLUMNS} FROM {equity_curve(_TOP_TEN, 'model')}"

TOP_QUINTILE_CURVE = f"SELECT {_CURVE_COLUMNS} FROM {quantile_curve(_SCORES, 'model')}"

TOP_QUINTILE_SUMMARY = f"SELECT {_SUMMARY} FROM ({TOP_QUINTILE_CURVE})"

_PERCENTS = "[0, 50, 60, 70, 80, 90]"

SUMMARY_BY_QUANTILE = f"""
    WITH swept AS MATERIALIZED (SELECT *, unnest({_PERCENTS}) AS q_percent FROM {_SCORES})
    SELECT q_percent, {_SUMMARY}
    FROM unnest({_PERCENTS}) percents(q_percent)
    LEFT JOIN {quantile_curve("swept", "q_percent", "q_percent")} USING (q_percent)
    GROUP BY q_percent
"""
