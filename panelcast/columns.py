"""Canonical column names for the panel and the model inputs."""

DATE = "date"
STOCK = "stock_code"
LABEL = "y"
SCORE = "pred_prob"
FUTURE_RET = "future_ret"
MEDIAN_RET = "median_future_ret"

# In incrementally updated tables, the sequence number of the batch that wrote the row.
DELIVERY = "delivery"

# Model inputs, in feature order. The stock code is deliberately excluded because it would let
# a model overfit to individual stocks.
NUMERIC_FEATURES = (
    "ret_1d",
    "ret_5d",
    "ret_20d",
    "vol_20d",
    "ma_ratio",
    "turnover",
    "turnover_20d",
    "volume_ratio",
)
CATEGORY_FEATURES = ("industry", "market", "size_group")
MODEL_INPUTS = NUMERIC_FEATURES + CATEGORY_FEATURES

# Columns added by feature engineering. Label columns use future data and are never model inputs.
LABEL_COLUMNS = (FUTURE_RET, MEDIAN_RET, LABEL)
TRAILING_COLUMNS = (
    "ret_1d",
    "ret_5d",
    "ret_20d",
    "vol_20d",
    "ma_5",
    "ma_20",
    "ma_ratio",
    "turnover_20d",
    "volume_ratio",
)
DERIVED_COLUMNS = LABEL_COLUMNS + TRAILING_COLUMNS

QUOTE_COLUMNS = ("close", "volume", "turnover")

# Columns that must be non-null for a row to be complete and usable for training.
COMPLETE_ROW_COLUMNS = (FUTURE_RET, MEDIAN_RET, *NUMERIC_FEATURES)

# Placeholders for a categorical column absent from the feed and for a null value, respectively.
UNKNOWN_CATEGORY = "unknown"
MISSING_CATEGORY = "missing"
