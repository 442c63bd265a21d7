"""Row-based window operations over per-stock time series of any length."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.columns import DATE, STOCK
from panelcast.functions.expressions import as_column, over, quoted
from panelcast.operators.ranking import top_n_per_group
from panelcast.operators.skew import SLICE, SliceBoundaries, GroupSizes, nulls_last


@dataclass(frozen=True)
class SeriesWindow:
    """Window expressions partitioned by stock. Rows with a null code are treated as one stock.

    Rows are ordered by date, nulls last, and then by ``tiebreak``.
    """

    tiebreak: str | None
    keys: tuple[str, ...] = (STOCK,)

    def shifted(self, value_col: str, offset: int) -> str:
        """Return SQL for a column's lead (positive ``offset``) or lag (negative ``offset``)."""
        if offset == 0:
            return quoted(value_col)
        function = "lead" if offset > 0 else "lag"
        return f"{function}({quoted(value_col)}, {abs(offset)}) {self._over()}"

    def any_within(self, flag_col: str, lookback: int, lookahead: int) -> str:
        """Return SQL that checks whether a flag is set on any row in the window frame."""
        window_sql = self._over(
            f"ROWS BETWEEN {lookback} PRECEDING AND {lookahead} FOLLOWING"
        )
        return f"max({quoted(flag_col)}) {window_sql}"

    def _over(self, frame: str = "") -> str:
        order = f"{DATE} NULLS LAST" + (
            f", {quoted(self.tiebreak)}" if self.tiebreak else ""
        )
        return over(self.keys, order, frame)


SeriesStep = Callable[[DataFrame, SeriesWindow], DataFrame]


def apply_series_step(
    panel: DataFrame,
    step: SeriesStep,
    *,
    tiebreak: str | None,
    lookback: int = 0,
    lookahead: int = 0,
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Run ``step(rows, window)`` as if each stock's whole series were in one partition.

    The step may read ``lookback`` preceding and ``lookahead`` following rows. Long series are
    split into slices that overlap by that many rows, so the table is still shuffled only once.
    """
    order = [*nulls_last(DATE), *([as_column(tiebreak)] if tiebreak else [])]
    sizes = sizes or GroupSizes(panel)
    boundaries = sizes.cuts(
        panel, [STOCK], order, distinct=True, min_rows=lookback + lookahead
    )
    if boundaries is None:
        return step(panel, SeriesWindow(tiebreak))

    window = SeriesWindow(tiebreak, (STOCK, SLICE))
    if lookback == 0 and lookahead <= 1:
        rows = _slice_with_lookahead(panel, boundaries)
    else:
        rows = _slice_with_lookback(panel, boundaries, window, lookback, lookahead)
    return step(rows, window).filter("_is_kept").drop(SLICE, "_is_kept")


def _slice_with_lookahead(panel: DataFrame, boundaries: SliceBoundaries) -> DataFrame:
    """Assign slices and append a copy of the next slice's first row to each.

    That row is exactly on the boundary, so it can be identified without another scan.
    """
    sliced = boundaries.assign(panel, isolate_ties=True)
    keep_flags = F.expr(
        f"explode(if({SLICE} % 2 = 1, array(true, false), array(true)))"
    )
    target_slice = F.expr(f"({SLICE} + 1) div 2 - int(NOT _is_kept)")
    return sliced.withColumn("_is_kept", keep_flags).withColumn(SLICE, target_slice)


def _slice_with_lookback(
    panel: DataFrame,
    boundaries: SliceBoundaries,
    window: SeriesWindow,
    lookback: int,
    lookahead: int,
) -> DataFrame:
    """Assign slices and prepend copies of the previous slice's last rows, using a second scan."""
    sliced = boundaries.assign(panel)
    descending_order = [as_column(key).desc() for key in boundaries.order]
    long_series = sliced.filter(F.isnotnull(SLICE))
    overlap = top_n_per_group(
        long_series, [SLICE, STOCK], descending_order, lookback + lookahead, "_from_end"
    )
    rows = sliced.unionByName(
        overlap.withColumn(SLICE, F.col(SLICE) + 1), allowMissingColumns=True
    )

    # A slice's last rows have an incomplete lookahead, so keep their copies in the next slice instead.
    is_kept = f"coalesce(_from_end <= {lookahead}, {window.shifted(SLICE, lookahead)} <=> {SLICE})"
    return rows.withColumn("_is_kept", F.expr(is_kept)).drop("_from_end")
