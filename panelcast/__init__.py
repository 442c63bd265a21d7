"""Stock-panel research on Spark: features, labels, classifiers, blends and backtests."""

__version__ = "0.1.0"
