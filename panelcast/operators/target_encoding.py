"""Smoothed target encoding for categorical features of any cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.columns import CATEGORY_FEATURES, DATE, FUTURE_RET, LABEL
from panelcast.functions.dates import timestamp_literal
from panelcast.operators.categories import (
    LEVEL_KEYS,
    explode_categories,
    fill_missing_category,
)
from panelcast.operators.labels import NEXT_DATE
from panelcast.operators.lookup import LookupTable
from panelcast.operators.ranking import SUM, with_running_aggregate
from panelcast.operators.skew import GroupSizes
from panelcast.operators.splits import DEFAULT_SPLIT, TimeSplit


def _smoothed_mean(n_positive: Column, n_rows: Column) -> Column:
    """Return the mean label, smoothed with one pseudo-observation of 0.5."""
    return (n_positive + 0.5) / (n_rows + 1)


def with_ordered_target_statistics(
    labeled: DataFrame,
    features: Sequence[str] = CATEGORY_FEATURES,
    split: TimeSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Add ``<feature>_stat``, the category's point-in-time mean label, to rows that have a date.

    These are the ordered target statistics of Prokhorenkova et al. (2018), ordered by time. A
    label is available only after its ``next_date``, and the statistics are frozen when training
    ends, so neither a row's own label nor a held-out one can leak. ``labeled`` is scanned several
    times; materialize it first if it is expensive to compute.
    """
    dated = labeled.filter(F.col(DATE).isNotNull())
    as_of = F.least(F.col(DATE), timestamp_literal(split.train_end))
    train = dated.filter(
        F.col(FUTURE_RET).isNotNull() & split.holds("train", date=NEXT_DATE)
    )

    # Build a per-category timeline of when labels become available and when rows look up the mean.
    label_events = train.select(
        explode_categories(features), F.col(NEXT_DATE).alias("moment"), LABEL
    )
    lookup_events = dated.select(explode_categories(features), as_of.alias("moment"))
    timeline = (
        label_events.unionByName(lookup_events, allowMissingColumns=True)
        .groupBy(*LEVEL_KEYS, "moment")
        .agg(
            F.count(LABEL).alias("n_new"),
            F.count_if(F.col(LABEL) == 1).alias("n_new_positive"),
        )
    )
    totals = {"n_known": F.col("n_new"), "n_known_positive": F.col("n_new_positive")}
    sizes = GroupSizes(labeled)
    timeline = with_running_aggregate(
        timeline, LEVEL_KEYS, ["moment"], SUM, totals, sizes=sizes
    )
    stat = _smoothed_mean(
        F.col("n_known_positive") - F.col("n_new_positive"),
        F.col("n_known") - F.col("n_new"),
    )
    keys = [*LEVEL_KEYS, "moment"]
    statistics = LookupTable.store(timeline.select(*keys, stat.alias("stat")), keys)

    encoded = dated
    for name in features:
        join_keys = [F.lit(name), fill_missing_category(name), as_of]
        encoded = statistics.attach(
            encoded, join_keys, {f"{name}_stat": "stat"}, keys_as_in=dated
        )
    return encoded


def with_train_label_mean(df: DataFrame, train: DataFrame, feature: str) -> DataFrame:
    """Add ``<feature>_stat``: the category's smoothed mean label in ``train``, or 0.5 if unseen.

    Decision trees sort unordered categories by this mean before splitting, so the column lets
    them isolate and overfit individual categories just as the original feature would.
    """
    stat = _smoothed_mean(F.sum(LABEL), F.count("*")).alias("stat")
    means = LookupTable.store(train.groupBy(feature).agg(stat), [feature])
    stat_col = f"{feature}_stat"
    return means.attach(df, [feature], {stat_col: "stat"}).fillna({stat_col: 0.5})
