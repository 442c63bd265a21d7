"""Dataset preparation: from a raw price feed to feature, train, validation and test tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import TypedDict, Unpack

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.columns import DATE, STOCK
from panelcast.operators.features import build_features, drop_incomplete_rows
from panelcast.operators.normalize import (
    normalize_column_names,
    has_unparseable_date,
    normalize_panel,
)
from panelcast.operators.ranking import sort_with_index
from panelcast.operators.reshape import explode_entries
from panelcast.operators.row_keys import ensure_row_key
from panelcast.operators.skew import nulls_last
from panelcast.operators.splits import DEFAULT_SPLIT, SPLIT_NAMES, TimeSplit
from panelcast.sources.files import (
    WrittenTable,
    read_table,
    report_row_counts,
    write_parquet,
    write_tables,
)
from panelcast.sources.scratch import materialize

logger = logging.getLogger(__name__)


class FeedOptions(TypedDict, total=False):
    """Feed reader options, forwarded to ``load_panel`` by every job that reads a feed."""

    file_format: str
    date_format: str | None
    quarantine_dir: str | None
    multi_line: bool


def load_panel(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    *,
    date_format: str | None = None,
    quarantine_dir: str | None = None,
    multi_line: bool = True,
    row_id: str | None = None,
) -> DataFrame:
    """Read a Parquet, ORC or CSV feed as a normalized panel.

    An unparseable date fails the job unless ``quarantine_dir`` is set, in which case that directory
    is overwritten with the invalid rows. CSV input is parsed once and materialized, with ``row_id``
    cast to bigint. With ``multi_line`` enabled, each CSV file is read by a single task; disable it
    to let Spark split large files that have no embedded newlines.
    """
    raw = _read_feed(spark, path, file_format, multi_line)
    is_csv = file_format == "csv"
    renamed = normalize_column_names(raw)
    if is_csv and row_id is not None:
        renamed = renamed.withColumn(row_id, F.col(row_id).cast("bigint"))
    if quarantine_dir is None:
        panel = normalize_panel(renamed, date_format=date_format)
        return materialize(panel) if is_csv else panel

    renamed = materialize(renamed) if is_csv else renamed
    has_invalid_date = has_unparseable_date(renamed, date_format)
    write_parquet(renamed.filter(has_invalid_date).toDF(*raw.columns), quarantine_dir)
    logger.info("Lines with unreadable dates are set aside in %s", quarantine_dir)
    return normalize_panel(renamed.filter(~has_invalid_date), date_format=date_format)


def _read_feed(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    multi_line: bool = True,
    **_,
) -> DataFrame:
    options = {"multiLine": multi_line} if file_format == "csv" else {}
    return read_table(spark, path, file_format, **options)


@dataclass(frozen=True)
class PreparedDataset:
    """The result of ``prepare_dataset``. ``outputs`` and ``sizes`` are empty if nothing was saved."""

    raw: DataFrame
    panel: DataFrame
    featured: DataFrame
    keep_incomplete: bool
    split: TimeSplit
    row_id: str | None
    outputs: Mapping[str, WrittenTable] = field(default_factory=dict)
    sizes: Mapping[str, int] = field(default_factory=dict)

    @property
    def features(self) -> DataFrame:
        """The feature table, excluding incomplete rows unless ``keep_incomplete`` is set."""
        if self.outputs:
            return self.outputs["features"].rows
        return (
            self.featured
            if self.keep_incomplete
            else drop_incomplete_rows(self.featured)
        )

    @property
    def splits(self) -> dict[str, DataFrame]:
        """The rows of ``features`` in each split, keyed by split name."""
        if self.outputs:
            return {name: self.outputs[name].rows for name in SPLIT_NAMES}
        return self.split.cut(self.features)

    def summary(self) -> DataFrame:
        """Return row and column counts for the raw, featured and model tables and each split."""

        def summarize_stages(
            df: DataFrame, n_columns: int, **stage_filters: Column
        ) -> DataFrame:
            return df.select(
                explode_entries(
                    {
                        "stage": name,
                        "n_rows": F.count_if(condition),
                        "n_columns": n_columns,
                    }
                    for name, condition in stage_filters.items()
                )
            )

        # Feature building preserves row count, so count the panel to avoid recomputing saved features.
        all_rows = F.lit(True)
        n_columns = len(self.featured.columns)
        split_filters = {name: self.split.holds(name) for name in SPLIT_NAMES}
        return (
            summarize_stages(self.raw, len(self.raw.columns), raw=all_rows)
            .union(summarize_stages(self.panel, n_columns, featured=all_rows))
            .union(
                summarize_stages(
                    self.features, n_columns, model=all_rows, **split_filters
                )
            )
        )

    def head(self, n_rows: int = 5) -> DataFrame:
        """Return the first rows of ``features`` in panel order, with a zero-based ``row_index``."""
        sort_keys = panel_sort_keys(self.row_id)
        row_index = F.row_number().over(Window.orderBy(*sort_keys)).cast("bigint") - 1
        return (
            self.features.orderBy(*sort_keys)
            .limit(n_rows)
            .withColumn("row_index", row_index)
        )


def prepare_dataset(
    spark: SparkSession,
    input_path: str,
    output_dir: str | None = None,
    *,
    row_id: str | None = None,
    split: TimeSplit = DEFAULT_SPLIT,
    keep_incomplete: bool = False,
    save: bool = True,
    **feed_options: Unpack[FeedOptions],
) -> PreparedDataset:
    """Normalize a feed, add labels and features, drop incomplete rows and split by time.

    Medians are computed before any rows are dropped. If ``save`` is true, the ``features``,
    ``train``, ``valid`` and ``test`` directories under ``output_dir`` are overwritten, so an
    interrupted run is safe to retry. ``row_id`` names the integer column that breaks ties between
    rows with the same stock and date; if omitted, ties are broken by close, then volume.
    """
    if save and output_dir is None:
        raise ValueError("Give an output folder, or switch saving off")
    raw = _read_feed(spark, input_path, **feed_options)
    panel, row_key = ensure_row_key(
        load_panel(spark, input_path, row_id=row_id, **feed_options), row_id
    )
    featured = build_features(panel, row_key)
    if row_id is None:
        featured = featured.drop(row_key)
    dataset = PreparedDataset(raw, panel, featured, keep_incomplete, split, row_id)
    if not save:
        return dataset

    features = write_parquet(dataset.features, f"{output_dir}/features")
    outputs = {"features": features} | write_tables(
        split.cut(features.rows), output_dir
    )
    return replace(dataset, outputs=outputs, sizes=report_row_counts(outputs))


def panel_sort_keys(
    row_id: str | None, stock: str = STOCK, date: str = DATE
) -> list[Column]:
    """Return the panel sort keys: stock code (as a string) and date, both nulls last, then row id."""
    return [*nulls_last(stock, date), *([F.col(row_id)] if row_id else [])]


def write_sorted_panel(
    panel: DataFrame, path: str, row_id: str, *, stock: str = STOCK, date: str = DATE
) -> WrittenTable:
    """Overwrite ``path`` with the sorted panel, adding a consecutive ``row_index``."""
    sort_keys = panel_sort_keys(row_id, stock, date)
    return write_parquet(sort_with_index(panel, sort_keys, "row_index"), path)


def write_time_splits(
    panel: DataFrame,
    output_dir: str,
    split: TimeSplit = DEFAULT_SPLIT,
    *,
    date: str = DATE,
) -> dict[str, WrittenTable]:
    """Overwrite ``train``, ``valid`` and ``test`` with the panel's splits, excluding null dates."""
    splits = {name: panel.filter(split.holds(name, date=date)) for name in SPLIT_NAMES}
    return write_tables(splits, output_dir)
