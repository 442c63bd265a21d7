"""Queries that validate, normalise, prepare and write price feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.columns import DATE, DERIVED_COLUMNS, STOCK
from panelcast.operators import quality
from panelcast.operators.reshape import union_with_source
from panelcast.operators.splits import SPLIT
from panelcast.plans import prepare
from panelcast.plans.maintenance import PanelStore
from panelcast.queries.tables import BAR_ID, ROW_ID, bars, table, table_path
from panelcast.sources.scratch import new_scratch_path


def _prepare_bars(
    spark: SparkSession, data_dir: str, *, save: bool, keep_incomplete: bool = False
) -> prepare.PreparedDataset:
    return prepare.prepare_dataset(
        spark,
        table_path(data_dir, "price_bars"),
        new_scratch_path(spark, "dataset") if save else None,
        row_id=BAR_ID,
        keep_incomplete=keep_incomplete,
        save=save,
    )


def normalize_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the raw price feed to canonical column names, types and default categories."""
    return bars(spark, data_dir)


def prepare_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare and write the price feed's complete rows; return the union of the saved splits."""
    return union_with_source(_prepare_bars(spark, data_dir, save=True).splits, SPLIT)


def prepare_dataset_keep_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare and write every row of the feed, for models that impute missing values themselves."""
    dataset = _prepare_bars(spark, data_dir, save=True, keep_incomplete=True)
    return dataset.features.withColumn(SPLIT, dataset.split.name())


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of each preparation stage, without saving the dataset."""
    return _prepare_bars(spark, data_dir, save=False).summary()


def panel_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five prepared rows."""
    head = _prepare_bars(spark, data_dir, save=False).head()
    return head.select("row_index", BAR_ID, DATE, STOCK, "close", *DERIVED_COLUMNS)


def panel_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank, parsed and unparseable dates and numbers in the text export."""
    export_df = table(spark, data_dir, "quote_exports")
    return quality.parse_report(
        export_df, "line_id", "trade_date", ["close", "volume", "amount"]
    )


def panel_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (stock, timestamp) keys in the feed, which misalign row-based windows."""
    return quality.key_conflicts(bars(spark, data_dir), BAR_ID)


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw feed as train, validation and test tables; return each bar's split."""
    feed = table(spark, data_dir, "price_bars")
    outputs = prepare.write_time_splits(
        feed, new_scratch_path(spark, "splits"), date="datetime"
    )
    return union_with_source(
        {name: output.rows for name, output in outputs.items()}, SPLIT
    ).select(
        BAR_ID, F.col("datetime").alias(DATE), F.col("instrument").alias(STOCK), SPLIT
    )


def panel_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw feed sorted by stock and timestamp; return each bar's row index."""
    feed = table(spark, data_dir, "price_bars")
    output = prepare.write_sorted_panel(
        feed,
        new_scratch_path(spark, "sorted-panel"),
        BAR_ID,
        stock="instrument",
        date="datetime",
    )
    return output.rows.select(
        BAR_ID,
        F.col("instrument").alias(STOCK),
        F.col("datetime").alias(DATE),
        "row_index",
    )


def panel_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily panel, upsert its updates, and return one row per stock and date."""
    store = PanelStore(spark, new_scratch_path(spark, "panel"))
    store.load(table(spark, data_dir, "stock_panel"), ROW_ID)
    store.update(table(spark, data_dir, "panel_updates"), "update_id")
    return store.read()
