"""Compute features and labels incrementally from a stream of panel rows.

Arbitrarily late data is accepted, so any past row may need updating. History is therefore kept
in the stored table rather than Spark's state store, where it would grow without bound and a
heavily quoted stock's entire history would be a single state row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelcast.columns import DATE, FUTURE_RET, QUOTE_COLUMNS, STOCK
from panelcast.operators.features import LOOKBACK, trailing_features
from panelcast.operators.labels import NEXT_DATE, forward_return
from panelcast.operators.normalize import normalize_panel
from panelcast.sources.panel_table import PanelTable
from panelcast.sources.revisions import DEFAULT_LAYOUT, PartitionLayout
from panelcast.streaming.batches import start_foreach_batch


def _normalize_and_drop_null_keys(
    df: DataFrame, row_id: str, *value_cols: str
) -> DataFrame:
    return (
        normalize_panel(df)
        .select(row_id, DATE, STOCK, *value_cols)
        .dropna(subset=[DATE, STOCK])
    )


class TrailingFeatureStream:
    """Incrementally updates each bar's trailing features. ``row_id`` must be unique in the feed."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        row_id: str,
        layout: PartitionLayout = DEFAULT_LAYOUT,
    ):
        self._output_dir = output_dir
        self._row_id = row_id
        self._table = PanelTable(spark, f"{output_dir}/features", row_id, layout)

    def start(self, bars: DataFrame, *, interval: str | None = None) -> StreamingQuery:
        """Consume a stream of raw bars, dropping those with a null stock code or date."""
        normalized = _normalize_and_drop_null_keys(bars, self._row_id, *QUOTE_COLUMNS)
        return start_foreach_batch(
            normalized, self._deliver, self._output_dir, interval=interval
        )

    def read(self) -> DataFrame | None:
        """Return the features of all processed bars, or None before the first batch."""
        return self._table.rows.read()

    def _deliver(self, batch: DataFrame, batch_id: int) -> None:
        updates = self._table.revised_series(
            batch_id, batch, trailing_features, LOOKBACK, 0
        )
        self._table.rows.write(batch_id, updates)


class PanelLabelStream:
    """Labels each row once its stock's next close has arrived. ``row_id`` must be unique."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        row_id: str,
        layout: PartitionLayout = DEFAULT_LAYOUT,
    ):
        self._output_dir = output_dir
        self._row_id = row_id
        self._table = PanelTable(spark, f"{output_dir}/labels", row_id, layout)

    def start(self, panel: DataFrame, *, interval: str | None = None) -> StreamingQuery:
        """Consume a stream of panel rows, dropping those with a null stock code or date."""
        normalized = _normalize_and_drop_null_keys(panel, self._row_id, "close")
        return start_foreach_batch(
            normalized, self._deliver, self._output_dir, interval=interval
        )

    def read(self) -> DataFrame | None:
        """Return the rows with a non-null forward return, or None before the first batch."""
        stored = self._table.read()
        return None if stored is None else stored.filter(F.col(FUTURE_RET).isNotNull())

    def _deliver(self, batch: DataFrame, batch_id: int) -> None:
        updates = self._table.revised_series(batch_id, batch, forward_return, 0, 1)
        self._table.rows.write(
            batch_id, self._table.revised_labels(batch_id, updates.drop(NEXT_DATE))
        )
