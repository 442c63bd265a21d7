"""Incremental maintenance of a stored panel and its features as new data and corrections arrive.

Each row records its source. Updates take precedence over the initial load, and higher ids take
precedence over lower ones, so upserts are idempotent and independent of batch order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.columns import (
    CATEGORY_FEATURES,
    DATE,
    DERIVED_COLUMNS,
    QUOTE_COLUMNS,
    STOCK,
)
from panelcast.operators.features import LOOKBACK, series_features
from panelcast.operators.labels import NEXT_DATE
from panelcast.operators.lookup import LookupTable
from panelcast.operators.normalize import normalize_panel
from panelcast.operators.ranking import top_n_per_group
from panelcast.sources.panel_table import PanelTable
from panelcast.sources.revisions import (
    DEFAULT_LAYOUT,
    IncrementalTable,
    PartitionLayout,
)
from panelcast.sources.scratch import materialize, short_lived_tables

_KEY_COLUMNS = [STOCK, DATE]
_SOURCE_COLUMNS = ["source", "source_id"]

# Batches that touch at most this many partitions are written without repartitioning.
_MAX_FILES_PER_TASK = 32


def _select_rows_to_upsert(
    incoming: DataFrame, existing: DataFrame | None
) -> DataFrame:
    """Return incoming rows that supersede all other incoming and existing rows with the same key."""
    candidates = incoming.withColumn("_is_new", F.lit(True))
    if existing is not None:
        keys = LookupTable.store(
            incoming.select(*_KEY_COLUMNS).distinct(), _KEY_COLUMNS
        )
        matched = keys.attach(
            existing.select(*_KEY_COLUMNS, *_SOURCE_COLUMNS),
            _KEY_COLUMNS,
            how="left_semi",
        )
        matched = matched.withColumn("_is_new", F.lit(False))
        candidates = candidates.unionByName(matched, allowMissingColumns=True)
    precedence_order = [F.col("source") != "update", F.desc("source_id"), "_is_new"]
    deduplicated = top_n_per_group(
        candidates, _KEY_COLUMNS, precedence_order, 1, "_rank"
    )
    return deduplicated.filter("_is_new").select(*incoming.columns)


class PanelStore:
    """A stored panel with one row per stock and date.

    Rows with a null key are deduplicated and written to a separate quarantine table. An
    interrupted batch leaves the panel unchanged and is safe to retry.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: PartitionLayout = DEFAULT_LAYOUT
    ):
        self._panel = PanelTable(spark, f"{path}/rows", None, layout)
        quarantine_layout = layout.by_id("source_id")
        self._quarantine = IncrementalTable(
            spark, f"{path}/quarantine", quarantine_layout, _SOURCE_COLUMNS
        )

    def load(self, panel: DataFrame, row_id: str) -> None:
        """Load the initial panel, keeping the row with the highest ``row_id`` for each key."""
        self._deliver(panel, "panel", row_id)

    def update(self, updates: DataFrame, update_id: str) -> None:
        """Upsert full rows, keeping the row with the highest ``update_id`` for each key."""
        self._deliver(updates, "update", update_id)

    def read(self) -> DataFrame | None:
        """Return the current rows, or None if no batch has been written yet."""
        return self._panel.read()

    def quarantined(self) -> DataFrame | None:
        """Return the ingested rows with a null stock code or date."""
        return self._quarantine.read()

    def _deliver(self, raw: DataFrame, source: str, source_id: str) -> None:
        source_cols = [
            F.lit(source).alias("source"),
            F.col(source_id).cast("long").alias("source_id"),
        ]
        df = normalize_panel(raw).select(
            *_KEY_COLUMNS, *QUOTE_COLUMNS, *CATEGORY_FEATURES, *source_cols
        )
        has_key = F.col(STOCK).isNotNull() & F.col(DATE).isNotNull()
        invalid_df = df.filter(~has_key).dropDuplicates(_SOURCE_COLUMNS)
        self._quarantine.write(self._quarantine.next_number(), invalid_df)

        table = self._panel.rows
        revision = table.next_number()
        valid_df = df.filter(has_key)
        with short_lived_tables():
            partitions = table.partitions_of(valid_df)
            affected = self._affected_rows(
                revision,
                _select_rows_to_upsert(valid_df, table.versions(revision, partitions)),
            )
            table.write(
                revision, affected, regroup=len(partitions) > _MAX_FILES_PER_TASK
            )

    def _affected_rows(self, revision: int, changes: DataFrame) -> DataFrame:
        return changes


class FeatureStore(PanelStore):
    """A stored panel whose incrementally updated labels and features match a full rebuild.

    Changing a close price affects the previous row, the next twenty rows, and the labels of other
    stocks on dates whose median changes. Only those rows are rewritten. For dates with many
    stocks, only the median is rewritten, and ``read`` derives the labels from it.
    """

    def _affected_rows(self, revision: int, changes: DataFrame) -> DataFrame:
        changes = materialize(changes)
        revised = self._panel.revised_series(
            revision, changes, series_features, LOOKBACK, 1
        )
        labeled = self._panel.revised_labels(revision, revised.drop(NEXT_DATE))
        return labeled.select(*changes.columns, *DERIVED_COLUMNS)
