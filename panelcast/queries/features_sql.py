"""Reference SQL for the label and feature queries."""

from __future__ import annotations

from panelcast.columns import COMPLETE_ROW_COLUMNS, MODEL_INPUTS, NUMERIC_FEATURES
from panelcast.queries.tables_sql import (
    BAR_FEATURES,
    DERIVED_COLUMNS_SQL,
    IS_COMPLETE,
    IS_TRAIN,
    PANEL_FEATURES,
    RANK_IC_METRICS,
    daily_rank_ic,
    split_of,
    string_list_literal,
)


def _select_bar_features(columns: str) -> str:
    return f"SELECT bar_id, date, stock_code, {columns} FROM {BAR_FEATURES}"


MEDIAN_LABELS = _select_bar_features("future_ret, median_future_ret, y")
DIRECTION_LABELS = _select_bar_features(
    "future_ret, coalesce(future_ret > 0, false)::BIGINT AS y"
)
TRAILING_RETURNS = _select_bar_features("ret_1d, ret_5d, ret_20d")
ROLLING_VOLATILITY = _select_bar_features("ret_1d, vol_20d")
MOVING_AVERAGES = _select_bar_features("ma_5, ma_20, ma_ratio")

PANEL_WITH_FEATURES = f"""
    SELECT row_id, date, stock_code, close, volume, turnover, industry, market, size_group,
           {DERIVED_COLUMNS_SQL}
    FROM {PANEL_FEATURES}
"""

LIQUIDITY = (
    f"SELECT row_id, date, stock_code, turnover_20d, volume_ratio FROM {PANEL_FEATURES}"
)

LATEST_FEATURES = f"""
    SELECT stock_code, row_id, date, {", ".join(MODEL_INPUTS)},
           {" AND ".join(f"{name} IS NOT NULL" for name in MODEL_INPUTS)} AS is_complete
    FROM {PANEL_FEATURES}
    WHERE stock_code IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY date DESC, row_id DESC) = 1
"""

_NULL_CONDITIONS = {name: f"{name} IS NULL" for name in COMPLETE_ROW_COLUMNS} | {
    "any": f"NOT ({IS_COMPLETE})"
}

NULL_COUNTS = f"WITH features AS {PANEL_FEATURES} " + " UNION ALL ".join(
    f"""SELECT coalesce({split_of()}, 'none') AS split, '{field}' AS field, count(*) AS n_rows,
               count(*) FILTER ({null_condition}) AS n_null
        FROM features GROUP BY split"""
    for field, null_condition in _NULL_CONDITIONS.items()
)

SPLIT_LEAKAGE = f"""
    SELECT row_id, stock_code, date, next_date, {split_of()} AS split,
           {split_of("next_date")} AS next_split, future_ret
    FROM {PANEL_FEATURES}
    WHERE future_ret IS NOT NULL AND split <> next_split
"""

# Treat mean turnovers that match to twelve significant digits as ties.
_TRAIN_VALUES = f"""(
    UNPIVOT (
        SELECT * REPLACE (printf('%.11e', turnover_20d)::DOUBLE AS turnover_20d)
        FROM {PANEL_FEATURES} WHERE {IS_TRAIN}
    )
    ON {", ".join(NUMERIC_FEATURES)} INTO NAME feature VALUE score
)"""

RANK_IC_BY_FEATURE = f"""
    SELECT feature, count(rank_ic) AS n_dates, {RANK_IC_METRICS}
    FROM unnest({string_list_literal(NUMERIC_FEATURES)}) names(feature)
    LEFT JOIN {daily_rank_ic(_TRAIN_VALUES, "feature")} USING (feature)
    GROUP BY feature
"""
