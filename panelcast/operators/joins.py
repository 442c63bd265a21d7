"""Null-safe joins, which treat null keys as equal just as ``groupBy`` does."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.expressions import quoted, unique_column_name


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on identically named key columns using null-safe equality."""
    aliases = {
        name: unique_column_name(left, f"_table_key{index}")
        for index, name in enumerate(keys)
    }
    condition = " AND ".join(
        f"{quoted(name)} <=> {alias}" for name, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )
