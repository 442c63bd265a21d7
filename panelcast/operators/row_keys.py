"""Surrogate keys for rows that have no id and may be exact duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.columns import CATEGORY_FEATURES
from panelcast.functions.expressions import as_column
from panelcast.operators.ranking import SUM, with_running_aggregate
from panelcast.operators.skew import GroupSizes, nulls_last, composite_sort_key
from panelcast.sources.scratch import materialize

ROW_KEY = "row_key"


def ensure_row_key(panel: DataFrame, row_id: str | None) -> tuple[DataFrame, str]:
    """Return the normalised panel and its tiebreak column for rows with the same stock and date.

    Without a ``row_id``, the panel is materialized with a ``ROW_KEY`` that orders such rows by
    close and then by volume, nulls last. Input order only breaks ties between rows that match on
    every column used to derive features.
    """
    if row_id is not None:
        return panel, row_id
    tiebreak_hash = F.xxhash64("turnover", *CATEGORY_FEATURES)
    key = composite_sort_key(
        [*nulls_last("close", "volume"), tiebreak_hash, F.monotonically_increasing_id()]
    )
    return materialize(panel.withColumn(ROW_KEY, key)), ROW_KEY


def with_content_key(df: DataFrame) -> DataFrame:
    """Add a unique, order-independent ``ROW_KEY``: a content hash and an occurrence number."""
    content_hash = F.xxhash64(*map(as_column, df.columns))
    hashed = df.withColumns(
        {"_content": content_hash, "_place": F.monotonically_increasing_id()}
    )
    numbered = with_running_aggregate(
        hashed,
        ["_content"],
        ["_place"],
        SUM,
        {"_copy": F.lit(1)},
        sizes=GroupSizes(hashed),
    )
    key = F.struct("_content", "_copy").alias(ROW_KEY)
    return numbered.select(*map(as_column, df.columns), key)
