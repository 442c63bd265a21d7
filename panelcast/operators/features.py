"""Rolling-window features over each stock's recent history.

Windows are measured in rows, not days. A feature is null unless it has a full window of non-null
values.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.columns import (
    COMPLETE_ROW_COLUMNS,
    DATE,
    DERIVED_COLUMNS,
    MODEL_INPUTS,
    QUOTE_COLUMNS,
    STOCK,
    TRAILING_COLUMNS,
)
from panelcast.functions.expressions import as_column, with_sql_columns, quoted
from panelcast.functions.numbers import finite_sql, simple_return_sql, ratio_sql
from panelcast.operators.labels import NEXT_DATE, forward_return, with_median_label
from panelcast.operators.ranking import top_n_per_group
from panelcast.operators.series import SeriesWindow, apply_series_step
from panelcast.operators.skew import GroupSizes

RETURN_HORIZONS = (1, 5, 20)
SHORT_WINDOW = 5
LONG_WINDOW = 20

# Maximum number of preceding rows that any feature depends on.
LOOKBACK = max(*RETURN_HORIZONS, LONG_WINDOW)

# Lag offsets of the rows in a short window, and of the short-window blocks in a long window.
_ROW_LAGS = range(SHORT_WINDOW)
_BLOCK_LAGS = range(0, LONG_WINDOW, SHORT_WINDOW)
_ROLLING_MEAN_COLUMNS = (*QUOTE_COLUMNS, "ret")


def trailing_features(rows: DataFrame, series: SeriesWindow) -> DataFrame:
    """Add return, volatility, moving average and liquidity features as a series step.

    Spark recomputes a sliding window frame for every row. It is several times faster to aggregate
    each five-row block once and merge four blocks into a long window; nulls then propagate to
    dependent features without extra checks. Spark prunes any columns that are unused downstream.
    """
    rows = rows.drop(*TRAILING_COLUMNS)
    projections = [*_short_window_stats(series), *_long_window_stats(series)]
    features = {
        f"ret_{n}d": simple_return_sql("close", f"_close{n}") for n in RETURN_HORIZONS
    } | {
        "vol_20d": finite_sql(f"sqrt(_scatter / {LONG_WINDOW - 1})"),
        "ma_5": "_short_close",
        "ma_20": "_long_close",
        "ma_ratio": simple_return_sql("_short_close", "_long_close"),
        "turnover_20d": "_long_turnover",
        "volume_ratio": ratio_sql("volume", "_long_volume"),
    }
    return with_sql_columns(rows, *projections, features).selectExpr(
        *map(quoted, rows.columns), *features
    )


def _short_window_stats(series: SeriesWindow) -> list[dict[str, str]]:
    """Build projections for five-row sums of quotes, returns and squared return deviations."""
    close_lags = sorted({*range(SHORT_WINDOW + 1), *RETURN_HORIZONS})
    lagged = _lag_expressions(series, ["close"], close_lags)
    lagged |= _lag_expressions(series, ["volume", "turnover"], _ROW_LAGS)
    returns = {
        f"_ret{n}": simple_return_sql(f"_close{n}", f"_close{n + 1}") for n in _ROW_LAGS
    }
    sums = {
        f"_block_{name}": _sum_lags_sql(f"_{name}", _ROW_LAGS)
        for name in _ROLLING_MEAN_COLUMNS
    }
    sum_of_squares = _sum_of_squares_sql(
        f"_ret{n} - _block_ret / {SHORT_WINDOW}" for n in _ROW_LAGS
    )
    return [lagged, returns, sums, {"_block_scatter": sum_of_squares}]


def _long_window_stats(series: SeriesWindow) -> list[dict[str, str]]:
    """Build projections for the means and sum of squared deviations over the last four blocks.

    The total sum of squares is the within-block plus the between-block sum of squares.
    """
    lagged = _lag_expressions(
        series,
        [f"_block_{name}" for name in (*_ROLLING_MEAN_COLUMNS, "scatter")],
        _BLOCK_LAGS,
    )
    means = {"_short_close": finite_sql(f"_block_close / {SHORT_WINDOW}")} | {
        f"_long_{name}": finite_sql(
            f"{_sum_lags_sql(f'_block_{name}', _BLOCK_LAGS)} / {LONG_WINDOW}"
        )
        for name in _ROLLING_MEAN_COLUMNS
    }
    ss_between = _sum_of_squares_sql(
        f"_block_ret{n} / {SHORT_WINDOW} - _long_ret" for n in _BLOCK_LAGS
    )
    ss_within = _sum_lags_sql("_block_scatter", _BLOCK_LAGS)
    return [lagged, means, {"_scatter": f"{ss_within} + {SHORT_WINDOW} * {ss_between}"}]


def _lag_expressions(
    series: SeriesWindow, names: Sequence[str], lags: Sequence[int]
) -> dict[str, str]:
    """Build a lag expression named ``_<column><n>`` for each column and lag ``n``."""
    return {
        f"_{name.lstrip('_')}{n}": series.shifted(name, -n)
        for name in names
        for n in lags
    }


def _sum_lags_sql(prefix: str, lags: Sequence[int]) -> str:
    return "(" + " + ".join(f"{prefix}{n}" for n in lags) + ")"


def _sum_of_squares_sql(terms: Iterable[str]) -> str:
    return "(" + " + ".join(f"pow({term}, 2)" for term in terms) + ")"


def series_features(rows: DataFrame, series: SeriesWindow) -> DataFrame:
    """Add all per-stock columns (forward return and trailing features) as a series step."""
    return trailing_features(forward_return(rows, series), series)


def with_trailing_features(
    panel: DataFrame, row_id: str | None, *, sizes: GroupSizes | None = None
) -> DataFrame:
    """Add the nine trailing columns to a normalised panel."""
    return apply_series_step(
        panel, trailing_features, tiebreak=row_id, lookback=LOOKBACK, sizes=sizes
    )


def with_series_features(
    panel: DataFrame, row_id: str | None, *, sizes: GroupSizes | None = None
) -> DataFrame:
    """Add the nine trailing columns, ``future_ret`` and ``next_date`` in one shuffle."""
    return apply_series_step(
        panel,
        series_features,
        tiebreak=row_id,
        lookback=LOOKBACK,
        lookahead=1,
        sizes=sizes,
    )


def build_features(
    panel: DataFrame,
    row_id: str | None,
    *,
    keep_next_date: bool = False,
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Append the three label columns and the nine trailing columns to a normalised panel.

    No rows are dropped. ``row_id`` breaks ties between rows with the same stock and date; it may
    be None if that key is unique. The data is shuffled twice: by stock, then by date for the
    median. If a date partition is too large for one task, the medians are joined from a lookup
    table instead and the features are shuffled only once.
    """
    sizes = sizes or GroupSizes(panel)
    stock_features = with_series_features(panel, row_id, sizes=sizes)
    new_columns = [*DERIVED_COLUMNS, *([NEXT_DATE] if keep_next_date else [])]
    passthrough_columns = [
        as_column(name) for name in panel.columns if name not in new_columns
    ]
    labeled = with_median_label(
        stock_features, sizes=sizes, is_wide=True, row_id=row_id
    )
    return labeled.select(*passthrough_columns, *new_columns)


def all_not_null(names: Sequence[str]) -> Column:
    """Return a predicate that is true when all named columns are non-null."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in names))


def drop_incomplete_rows(features: DataFrame) -> DataFrame:
    """Drop rows with a null numeric feature or label. Null categories are allowed."""
    return features.dropna(subset=list(COMPLETE_ROW_COLUMNS))


def latest_features(panel: DataFrame, row_id: str) -> DataFrame:
    """Return the model inputs for each stock's latest dated row, with an ``is_complete`` flag.

    Only the rows in the lookback window are shuffled, not the full history.
    """
    latest_first = [F.desc(DATE), F.desc(row_id)]
    valid_df = panel.dropna(subset=[STOCK, DATE])
    recent_df = top_n_per_group(valid_df, [STOCK], latest_first, LOOKBACK + 1, "_age")
    return (
        trailing_features(recent_df, SeriesWindow(row_id))
        .filter(F.col("_age") == 1)
        .select(
            STOCK,
            row_id,
            DATE,
            *MODEL_INPUTS,
            all_not_null(MODEL_INPUTS).alias("is_complete"),
        )
    )
