"""Skew-aware joins against lookup tables with one row per key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.expressions import as_column, record, unique_column_name
from panelcast.operators.joins import null_safe_join
from panelcast.operators.skew import GroupSizes
from panelcast.sources.scratch import materialize_and_measure

# Session config key and default for the lookup table broadcast threshold, in bytes.
BROADCAST_BYTES_SETTING = "spark.panelcast.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024


@dataclass(frozen=True)
class LookupTable:
    """A materialised table with one row per key, and its size in bytes."""

    table: DataFrame
    keys: Sequence[str]
    n_bytes: int

    @classmethod
    def store(cls, table: DataFrame, keys: Sequence[str]) -> LookupTable:
        """Materialise the table and measure its size."""
        materialized, n_bytes = materialize_and_measure(table)
        return cls(materialized, keys, n_bytes)

    def attach(
        self,
        df: DataFrame,
        on: Sequence[Column | str],
        values: Mapping[str, str] | None = None,
        how: str = "left",
        *,
        keys_as_in: DataFrame | None = None,
    ) -> DataFrame:
        """Null-safe join ``df`` to the lookup table, matching the ``on`` expressions to its keys.

        ``values`` maps each output column name to its source column in the table. ``how`` is
        left, inner, left_semi or left_anti. The query plan scans ``df`` once.

        A table that is too large to broadcast uses a shuffle join, except for the hot keys, whose
        entries are few enough to broadcast. Hot keys are detected by sampling ``df``, or
        ``keys_as_in`` if provided: a DataFrame with the same keys that is cheaper to scan.
        """
        values = values or {}
        join_keys = {
            unique_column_name(df, f"_lookup{n}"): as_column(key)
            for n, key in enumerate(on)
        }
        lookup_df = self.table.select(*map(as_column, [*self.keys, *values.values()]))
        lookup_df = lookup_df.toDF(*join_keys, *values)
        keyed_df = df.withColumns(join_keys)
        if self.is_small:
            return null_safe_join(
                keyed_df, F.broadcast(lookup_df), list(join_keys), how
            ).drop(*join_keys)
        sample_source = (
            keyed_df if keys_as_in is None else keys_as_in.withColumns(join_keys)
        )
        hot_keys = GroupSizes(sample_source).large_groups(list(join_keys))
        if hot_keys is None:
            return null_safe_join(keyed_df, lookup_df, list(join_keys), how).drop(
                *join_keys
            )
        return _salted_join(keyed_df, lookup_df, hot_keys, how).drop(*join_keys)

    @property
    def is_small(self) -> bool:
        """Whether the table fits within the broadcast threshold."""
        conf = self.table.sparkSession.conf
        threshold = conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
        return self.n_bytes <= int(threshold)


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, hot_keys: DataFrame, how: str
) -> DataFrame:
    """Resolve hot keys with a broadcast join, then salt them to avoid skew in the shuffle join."""
    keys = hot_keys.columns
    value_columns = [name for name in lookup_df.columns if name not in keys]
    is_hot_col, salt_col, broadcast_col, shuffle_col = (
        unique_column_name(df, prefix)
        for prefix in ("_is_common", "_salt", "_early_entry", "_late_entry")
    )
    entry = record(
        {"_found": F.lit(True), **{name: as_column(name) for name in value_columns}}
    )
    hot_entries = null_safe_join(lookup_df, F.broadcast(hot_keys), keys, "left_semi")
    hot_lookup = null_safe_join(
        hot_keys, hot_entries.select(*keys, entry.alias(broadcast_col)), keys
    )
    flagged = null_safe_join(
        df, F.broadcast(hot_lookup.withColumn(is_hot_col, F.lit(True))), keys
    )

    # Hot-key salts match no lookup entry, and each covers only one input partition.
    # The explode stops the optimiser from rewriting the constant salt join key as a filter.
    salted = flagged.withColumn(
        salt_col, F.when(F.col(is_hot_col), F.spark_partition_id()).otherwise(-1)
    )
    shuffle_lookup = lookup_df.select(
        *keys, F.explode(F.array(F.lit(-1))).alias(salt_col), entry.alias(shuffle_col)
    )
    joined = null_safe_join(salted, shuffle_lookup, [*keys, salt_col])

    matched_entry = F.coalesce(broadcast_col, shuffle_col)
    if how != "left":
        joined = joined.filter(
            matched_entry.isNull() if how == "left_anti" else matched_entry.isNotNull()
        )
    result = joined.withColumns({name: matched_entry[name] for name in value_columns})
    return result.drop(is_hot_col, salt_col, broadcast_col, shuffle_col)
