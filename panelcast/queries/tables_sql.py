"""Shared DuckDB SQL fragments used to build the reference SQL for the queries."""

from __future__ import annotations

from panelcast.columns import COMPLETE_ROW_COLUMNS, DERIVED_COLUMNS

DERIVED_COLUMNS_SQL = ", ".join(DERIVED_COLUMNS)
IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in COMPLETE_ROW_COLUMNS)
IS_TRAIN = "date < TIMESTAMP '2021-01-01'"
IS_TEST = "date >= TIMESTAMP '2022-01-01'"


def finite(value: str) -> str:
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def safe_divide(numerator: str, denominator: str) -> str:
    return finite(f"({numerator}) / nullif({denominator}, 0)")


def split_of(date: str = "date") -> str:
    return f"""CASE WHEN {date} < TIMESTAMP '2021-01-01' THEN 'train'
                    WHEN {date} < TIMESTAMP '2022-01-01' THEN 'valid'
                    WHEN {date} IS NOT NULL THEN 'test' END"""


def string_list_literal(values: tuple[str, ...] | list[str]) -> str:
    return "[" + ", ".join(f"'{value}'" for value in values) + "]"


def with_features(panel: str, row_id: str) -> str:
    """Return SQL that adds the twelve derived columns and ``next_date`` to a normalised panel."""

    def rolling_agg(aggregate: str, value: str, window_size: int) -> str:
        return finite(
            f"CASE WHEN count({value}) OVER last{window_size} = {window_size}"
            f" THEN {aggregate}({value}) OVER last{window_size} END"
        )

    windows = f"""WINDOW series AS (PARTITION BY stock_code ORDER BY date NULLS LAST, {row_id}),
                         last5 AS (series ROWS 4 PRECEDING),
                         last20 AS (series ROWS 19 PRECEDING)"""
    return f"""(
        WITH per_stock AS (
            SELECT *,
                   lead(date) OVER series AS next_date,
                   {safe_divide("lead(close) OVER series", "close")} - 1 AS future_ret,
                   {safe_divide("close", "lag(close, 1) OVER series")} - 1 AS ret_1d,
                   {safe_divide("close", "lag(close, 5) OVER series")} - 1 AS ret_5d,
                   {safe_divide("close", "lag(close, 20) OVER series")} - 1 AS ret_20d,
                   {rolling_agg("avg", "close", 5)} AS ma_5,
                   {rolling_agg("avg", "close", 20)} AS ma_20,
                   {rolling_agg("avg", "turnover", 20)} AS turnover_20d,
                   {safe_divide("volume", rolling_agg("avg", "volume", 20))} AS volume_ratio
            FROM {panel} {windows}
        ), per_date AS (
            SELECT *,
                   {rolling_agg("stddev_samp", "ret_1d", 20)} AS vol_20d,
                   {safe_divide("ma_5", "ma_20")} - 1 AS ma_ratio,
                   CASE WHEN date IS NOT NULL
                        THEN median(future_ret) OVER (PARTITION BY date) END AS median_future_ret
            FROM per_stock {windows}
        )
        SELECT *, coalesce(future_ret > median_future_ret, false)::BIGINT AS y FROM per_date
    )"""


def market_of(stock_code: str) -> str:
    return (
        f"coalesce(nullif(regexp_extract({stock_code}, '^[A-Za-z]+'), ''), 'unknown')"
    )


NORMALIZED_BARS = f"""(
    SELECT bar_id, datetime AS date, instrument AS stock_code, open, {finite("close")} AS close,
           high, low, {finite("volume")} AS volume, factor, {finite("volume")} AS turnover,
           {market_of("instrument")} AS market, 'unknown' AS industry, 'unknown' AS size_group
    FROM price_bars
)"""

NORMALIZED_PANEL = f"""(
    SELECT row_id, date, stock_code, {finite("close")} AS close, {finite("volume")} AS volume,
           {finite("turnover")} AS turnover, industry, market, size_group
    FROM stock_panel
)"""

NORMALIZED_VENDOR_FEED = f"""(
    SELECT make_timestamp(datetime // 1000) AS date, instrument AS stock_code,
           {finite("close")} AS close, {finite("volume")} AS volume, {finite("volume")} AS turnover
    FROM vendor_feed
)"""

VENDOR_FEATURES = with_features(
    NORMALIZED_VENDOR_FEED, "close NULLS LAST, volume NULLS LAST"
)
BAR_FEATURES = with_features(NORMALIZED_BARS, "bar_id")
PANEL_FEATURES = with_features(NORMALIZED_PANEL, "row_id")

DATED_FEATURES = (
    f"(SELECT *, {split_of()} AS split FROM {PANEL_FEATURES} WHERE date IS NOT NULL)"
)

# Panel rows with a non-null date and a finite tree probability, aliased as ``score``.
TREE_SCORES = f"""(
    SELECT features.*, tree_prob AS score
    FROM {DATED_FEATURES} features JOIN model_scores USING (row_id)
    WHERE isfinite(tree_prob)
)"""


def class_metrics(scored: str, by: str) -> str:
    """Return SQL for the AUC (rank-sum formula), accuracy and F1 of ``score`` against ``y``."""
    return f"""(
        SELECT {by}, count(*) AS n_rows,
               (sum(place * y) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS auc,
               avg((guess = y)::INT) AS accuracy,
               coalesce(2 * sum(guess * y) / nullif(sum(guess + y), 0), 0) AS f1
        FROM (
            SELECT *, (score >= 0.5)::INT AS guess, {average_rank("score", by)} AS place
            FROM {scored} WHERE score IS NOT NULL AND future_ret IS NOT NULL
        )
        GROUP BY {by}
    )"""


def average_rank(value: str, by: str) -> str:
    return f"""rank() OVER (PARTITION BY {by} ORDER BY {value})
               + (count(*) OVER (PARTITION BY {by}, {value}) - 1) / 2"""


def daily_rank_ic(scored: str, by: str) -> str:
    """Return SQL for the Spearman correlation of ``score`` and ``future_ret`` by group and date."""
    return f"""(
        SELECT {by}, date, count(*) AS n_rows, corr(score_rank, return_rank) AS rank_ic
        FROM (
            SELECT *, {average_rank("score", f"{by}, date")} AS score_rank,
                   {average_rank("future_ret", f"{by}, date")} AS return_rank
            FROM {scored} WHERE score IS NOT NULL AND future_ret IS NOT NULL
        )
        GROUP BY {by}, date
        HAVING min(score) < max(score) AND min(future_ret) < max(future_ret)
    )"""


RANK_IC_METRICS = f"""avg(rank_ic) AS rank_ic_mean, stddev_samp(rank_ic) AS rank_ic_std,
                      {safe_divide("avg(rank_ic)", "stddev_samp(rank_ic)")} AS rank_ic_ir"""


def with_threshold(scored: str, by: str, percentile: str) -> str:
    """Add the interpolated percentile of ``score`` per group and date as ``threshold``."""
    return f"""(
        SELECT rows.*, low + (high - low) * (place % 100) / 100 AS threshold
        FROM {scored} rows JOIN (
            SELECT {by}, date, ({percentile}) * (count(score) - 1) AS place,
                   list(score ORDER BY score) AS sorted,
                   sorted[place // 100 + 1] AS low, sorted[(place + 99) // 100 + 1] AS high
            FROM {scored} WHERE score IS NOT NULL GROUP BY {by}, date
        ) USING ({by}, date)
    )"""


def equity_curve(holdings: str, by: str) -> str:
    return f"""(
        SELECT *, {safe_divide("cumulative_ret", "max(cumulative_ret) OVER so_far")} - 1 AS drawdown
        FROM (
            SELECT {by}, date, count(*) AS n_held, avg(future_ret) AS daily_ret,
                   product(1 + avg(future_ret)) OVER (PARTITION BY {by} ORDER BY date)
                       AS cumulative_ret
            FROM {holdings} WHERE future_ret IS NOT NULL GROUP BY {by}, date
        )
        WINDOW so_far AS (PARTITION BY {by} ORDER BY date)
    )"""


def quantile_curve(scored: str, by: str, percentile: str = "80") -> str:
    holdings = (
        f"(FROM {with_threshold(scored, by, percentile)} WHERE score >= threshold)"
    )
    return equity_curve(holdings, by)


TRADING_METRICS = f"""{safe_divide("avg(daily_ret)", "stddev_samp(daily_ret)")} * sqrt(252) AS sharpe,
                      min(drawdown) AS max_drawdown"""
