"""Table readers for a market data directory, and base DataFrames shared by the queries."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.columns import DATE, FUTURE_RET
from panelcast.operators.labels import with_forward_return, with_median_label
from panelcast.operators.skew import GroupSizes
from panelcast.operators.splits import DEFAULT_SPLIT, SPLIT_NAMES
from panelcast.plans.prepare import load_panel
from panelcast.sources.files import read_table

# Primary keys of price_bars and stock_panel. ROW_ID is also the join key for stored scores.
BAR_ID = "bar_id"
ROW_ID = "row_id"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table without normalising it."""
    return read_table(spark, table_path(data_dir, name))


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and normalise the price feed."""
    return load_panel(spark, table_path(data_dir, "price_bars"))


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and normalise the daily panel."""
    return load_panel(spark, table_path(data_dir, "stock_panel"))


class ScoredPanel(NamedTuple):
    """Panel rows joined with stored scores, and the group sizes of the source panel."""

    rows: DataFrame
    sizes: GroupSizes


def scored_returns(spark: SparkSession, data_dir: str) -> ScoredPanel:
    """Join each panel row's forward return with its stored model scores."""
    panel_df = panel(spark, data_dir)
    sizes = GroupSizes(panel_df)
    returns_df = with_forward_return(panel_df, ROW_ID, sizes=sizes)
    return ScoredPanel(
        returns_df.join(table(spark, data_dir, "model_scores"), ROW_ID), sizes
    )


def labeled_panel(
    spark: SparkSession, data_dir: str, *splits: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the daily panel's ID, date, label and ``keep`` columns, for ``splits`` if given."""
    panel_df = panel(spark, data_dir)
    if splits:
        # Labels only look ahead, so earlier splits are not needed. Rows with a null date are
        # retained because they sort last in each stock's series.
        required_splits = SPLIT_NAMES[min(map(SPLIT_NAMES.index, splits)) :]
        panel_df = panel_df.filter(
            DEFAULT_SPLIT.holds(*required_splits) | F.isnull(DATE)
        )
    sizes = GroupSizes(panel_df)
    returns_df = with_forward_return(panel_df, ROW_ID, sizes=sizes).select(
        ROW_ID, DATE, FUTURE_RET, *keep
    )
    if splits:
        returns_df = returns_df.filter(DEFAULT_SPLIT.holds(*splits))
    return with_median_label(returns_df, sizes=sizes)
