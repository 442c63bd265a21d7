"""Labels derived from each stock's forward return to the next row of its series.

All functions take a normalised panel. ``row_id`` names the column that breaks ties between rows
with the same stock and date; it may be None if that key is unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.columns import DATE, FUTURE_RET, LABEL, MEDIAN_RET
from panelcast.functions.expressions import to_column_map
from panelcast.functions.numbers import simple_return_sql
from panelcast.operators.quantiles import with_quantiles
from panelcast.operators.series import SeriesWindow, apply_series_step
from panelcast.operators.skew import GroupSizes

NEXT_DATE = "next_date"


def forward_return(rows: DataFrame, series: SeriesWindow) -> DataFrame:
    """Add ``future_ret`` and ``next_date``, the date it is realised, as a series step."""
    lead_exprs = {
        NEXT_DATE: series.shifted(DATE, 1),
        FUTURE_RET: series.shifted("close", 1),
    }
    lead_df = rows.withColumns(to_column_map(**lead_exprs))
    return lead_df.withColumn(
        FUTURE_RET, F.expr(simple_return_sql(FUTURE_RET, "close"))
    )


def with_forward_return(
    panel: DataFrame, row_id: str | None, *, sizes: GroupSizes | None = None
) -> DataFrame:
    """Add ``future_ret`` and ``next_date``; both are null on the last row of a series."""
    return apply_series_step(
        panel, forward_return, tiebreak=row_id, lookahead=1, sizes=sizes
    )


def with_median_label(returns: DataFrame, **options) -> DataFrame:
    """Add the exact ``median_future_ret`` per timestamp, and set ``y`` to 1 for returns above it.

    ``y`` is never null: ties, null returns and null dates are all labelled 0. ``options`` are
    passed to ``with_quantiles``.
    """
    return (
        with_quantiles(returns, [DATE], FUTURE_RET, {MEDIAN_RET: 0.5}, **options)
        .withColumn(MEDIAN_RET, F.expr(f"if({DATE} IS NULL, NULL, {MEDIAN_RET})"))
        .withColumn(LABEL, return_exceeds(MEDIAN_RET))
    )


def with_direction_label(returns: DataFrame) -> DataFrame:
    """Add ``y``: 1 if the forward return is positive, otherwise 0."""
    return returns.withColumn(LABEL, return_exceeds("0"))


def return_exceeds(threshold_sql: str) -> Column:
    """Return 1 where the forward return exceeds the expression ``threshold_sql``, otherwise 0."""
    return F.expr(f"if({FUTURE_RET} > {threshold_sql}, 1L, 0L)")


def label_beats_median(
    panel: DataFrame, row_id: str | None, *, sizes: GroupSizes | None = None
) -> DataFrame:
    """Label rows by whether they beat the cross-sectional median, a market-neutral target."""
    sizes = sizes or GroupSizes(panel)
    returns = with_forward_return(panel, row_id, sizes=sizes)
    return with_median_label(returns, sizes=sizes, row_id=row_id)


def label_direction(
    panel: DataFrame, row_id: str | None, *, sizes: GroupSizes | None = None
) -> DataFrame:
    """Label rows by whether the forward return is positive."""
    return with_direction_label(with_forward_return(panel, row_id, sizes=sizes))
