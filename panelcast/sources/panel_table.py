"""A panel table that supports incremental updates by reading only the rows around a change.

Rows are partitioned by period and stock hash bucket. A much smaller table stores row counts per
stock and period, which determine how many periods to read on either side of a change regardless
of gaps in the series. A third table stores the current median returns of dates with many rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.columns import DATE, DELIVERY, STOCK
from panelcast.functions.expressions import to_agg_columns, with_sql_columns, over
from panelcast.operators.lookup import LookupTable
from panelcast.operators.revision import (
    CHANGED,
    compute_initial_labels,
    deduplicate_by_latest_delivery,
    compute_label_updates,
    recompute_changed_series,
    apply_median_overrides,
)
from panelcast.operators.series import SeriesStep, apply_series_step
from panelcast.sources.revisions import IncrementalTable, PartitionLayout
from panelcast.sources.scratch import materialize

_PERIOD = "period"


class PanelTable:
    """A stored panel whose ``rows`` are keyed by stock code, date and an optional ``tiebreak``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tiebreak: str | None,
        layout: PartitionLayout,
    ):
        self._tiebreak = tiebreak
        self._period = layout.by_date(DATE)
        self._n_buckets = layout.stock_buckets
        self._bucket = f"pmod(xxhash64({STOCK}), {self._n_buckets})"
        keys = [STOCK, DATE, *([tiebreak] if tiebreak else [])]
        self.rows = IncrementalTable(spark, path, self._partition(self._period), keys)
        self._counts = IncrementalTable(
            spark, f"{path}/_counts", self._bucket, [STOCK, _PERIOD]
        )
        self._medians = IncrementalTable(spark, f"{path}/_medians", "int(0)", [DATE])

    def read(self) -> DataFrame | None:
        """Return the current rows with up-to-date labels, or None before the first batch."""
        next_batch_id = self.rows.next_number()
        df = self.rows.read(next_batch_id)
        medians = self._medians.read(next_batch_id)
        return df if medians is None else apply_median_overrides(df, medians)

    def revised_series(
        self,
        batch_id: int,
        changes: DataFrame,
        step: SeriesStep,
        lookback: int,
        lookahead: int,
    ) -> DataFrame:
        """Compute a series step for a batch's changed rows and the rows whose windows include them.

        Call this for every batch, since it also maintains the row counts. ``changes`` is scanned
        several times; materialize it first if it is expensive to compute.
        """
        window_args = {
            "tiebreak": self._tiebreak,
            "lookback": lookback,
            "lookahead": lookahead,
        }
        group_cols = [STOCK, F.expr(self._period).alias(_PERIOD)]
        counts = self._counts.read(batch_id, self._counts.partitions_of(changes))
        if counts is None:
            self._counts.write(batch_id, changes.groupBy(*group_cols).count())
            return apply_series_step(changes, step, **window_args)

        periods = _periods_within_margin(
            changes.select(*group_cols), counts, lookback + lookahead
        )
        partitions = (
            periods.table.selectExpr(self._partition(_PERIOD)).distinct().collect()
        )
        stored = self.rows.versions(batch_id, {row[0] for row in partitions})
        history = periods.attach(
            stored.select(*changes.columns, DELIVERY), group_cols, how="left_semi"
        )
        versions = history.unionByName(changes, allowMissingColumns=True)
        latest = deduplicate_by_latest_delivery(versions, self.rows.keys)
        latest = materialize(
            latest.select(*changes.columns, F.isnull(DELIVERY).alias(CHANGED))
        )

        counts = latest.groupBy(*group_cols).agg(
            *to_agg_columns(count="count(*)", is_new=f"max({CHANGED})")
        )
        self._counts.write(batch_id, counts.filter("is_new").drop("is_new"))
        return recompute_changed_series(latest, step, **window_args)

    def revised_labels(self, batch_id: int, updates: DataFrame) -> DataFrame:
        """Label updated rows, and relabel stored rows on dates whose median changes.

        Stored rows on dates with many rows are not returned; ``read`` relabels those instead.
        """
        if self.rows.versions(batch_id, ()) is None:
            return compute_initial_labels(updates)
        updates = materialize(updates)
        periods = [
            row[0] for row in updates.selectExpr(self._period).distinct().collect()
        ]
        partitions = {
            period * self._n_buckets + n
            for period in periods
            for n in range(self._n_buckets)
        }
        stored = self.rows.versions(batch_id, partitions)
        medians = self._medians.read(batch_id)
        labeled, median_updates = compute_label_updates(
            stored, updates, self.rows.keys, medians
        )
        self._medians.write(batch_id, median_updates)
        return labeled

    def _partition(self, period_expr: str) -> str:
        return f"{period_expr} * {self._n_buckets} + {self._bucket}"


def _periods_within_margin(
    changed: DataFrame, counts: DataFrame, margin: int
) -> LookupTable:
    """Return each stock's changed periods and those fewer than ``margin`` rows away from one."""
    changed = changed.distinct()
    periods = counts.join(changed, STOCK, "left_semi")
    periods = periods.unionByName(
        changed.withColumn("touched", F.lit(True)), allowMissingColumns=True
    )
    periods = periods.groupBy(STOCK, _PERIOD).agg(
        *to_agg_columns(n="coalesce(max(count), 0)", touched="count(touched) > 0")
    )
    asc_window = over([STOCK], _PERIOD)
    desc_window = over([STOCK], f"{_PERIOD} DESC")
    gap_exprs = {
        "since": f"total - n - max(if(touched, total, NULL)) {asc_window}",
        "until": f"min(if(touched, total - n, NULL)) {desc_window} - total",
    }
    with_gaps = with_sql_columns(periods, {"total": f"sum(n) {asc_window}"}, gap_exprs)
    within_margin = with_gaps.filter(f"touched OR least(since, until) < {margin}")
    return LookupTable.store(within_margin.select(STOCK, _PERIOD), [STOCK, _PERIOD])
