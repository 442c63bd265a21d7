"""Queries that compute and validate labels and rolling features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.columns import (
    CATEGORY_FEATURES,
    DATE,
    DERIVED_COLUMNS,
    FUTURE_RET,
    LABEL,
    LABEL_COLUMNS,
    NUMERIC_FEATURES,
    QUOTE_COLUMNS,
    STOCK,
)
from panelcast.functions.numbers import round_to_bits
from panelcast.operators import features, labels, quality
from panelcast.operators.rank_ic import screen_features
from panelcast.operators.skew import GroupSizes
from panelcast.operators.splits import DEFAULT_SPLIT
from panelcast.queries.tables import BAR_ID, ROW_ID, bars, panel


def _bar_features(spark: SparkSession, data_dir: str, *feature_cols: str) -> DataFrame:
    df = features.with_trailing_features(bars(spark, data_dir), BAR_ID)
    return df.select(BAR_ID, DATE, STOCK, *feature_cols)


def panel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row of the daily panel with its forward return, label and rolling features."""
    return features.build_features(panel(spark, data_dir), ROW_ID).select(
        ROW_ID, DATE, STOCK, *QUOTE_COLUMNS, *CATEGORY_FEATURES, *DERIVED_COLUMNS
    )


def label_beats_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar by whether its forward return exceeds the median for its timestamp."""
    labeled = labels.label_beats_median(bars(spark, data_dir), BAR_ID)
    return labeled.select(BAR_ID, DATE, STOCK, *LABEL_COLUMNS)


def label_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar by whether the stock price rises in the next period."""
    labeled = labels.label_direction(bars(spark, data_dir), BAR_ID)
    return labeled.select(BAR_ID, DATE, STOCK, FUTURE_RET, LABEL)


def trailing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's trailing returns over 1, 5 and 20 rows."""
    return _bar_features(spark, data_dir, "ret_1d", "ret_5d", "ret_20d")


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of one-period returns over a rolling 20-row window."""
    return _bar_features(spark, data_dir, "ret_1d", "vol_20d")


def moving_average_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute short and long moving averages of the close, and their relative difference."""
    return _bar_features(spark, data_dir, "ma_5", "ma_20", "ma_ratio")


def liquidity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each panel row's rolling mean turnover and its volume relative to recent volume."""
    df = features.with_trailing_features(panel(spark, data_dir), ROW_ID)
    return df.select(ROW_ID, DATE, STOCK, "turnover_20d", "volume_ratio")


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest model inputs for each stock, ready for scoring."""
    return features.latest_features(panel(spark, data_dir), ROW_ID)


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per split in each column required for a complete row."""
    return quality.feature_coverage(panel_features(spark, data_dir))


def split_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel rows whose label horizon crosses a split boundary."""
    return quality.split_leakage(panel(spark, data_dir), ROW_ID)


def feature_rank_ic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's rank IC against forward returns on the training split."""
    df = panel(spark, data_dir)
    sizes = GroupSizes(df)
    features_df = features.with_series_features(df, ROW_ID, sizes=sizes)
    train = features_df.filter(DEFAULT_SPLIT.holds("train"))
    # Turnover has low precision, so its means often tie. Round so floating-point error can't break ties.
    train = train.withColumn("turnover_20d", round_to_bits("turnover_20d", 40))
    return screen_features(train, NUMERIC_FEATURES, sizes=sizes)
