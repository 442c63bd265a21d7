"""DataFrame reshaping helpers shared by reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.expressions import json_literal, record


def explode_entries(entries: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator expression with one row per entry. Values are columns or literals."""
    return F.inline(F.array(*map(record, entries)))


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Build a small DataFrame from literal rows without starting a Python worker."""
    entries = json_literal(list(rows), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(entries))


def fill_missing_keys(
    report: DataFrame,
    key: str,
    values: Iterable[object],
    defaults: Mapping[str, object],
) -> DataFrame:
    """Return a report row for each key in ``values``, filling missing values from ``defaults``."""
    schema = f"{key} {report.schema[key].dataType.simpleString()}"
    keys = literal_table(
        report.sparkSession, [{key: value} for value in values], schema
    )
    return keys.join(report, key, "left").fillna(dict(defaults))


def union_with_source(tables: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union tables by column name, recording each row's source table in ``source_col``."""
    tagged = [
        table.withColumn(source_col, F.lit(source)) for source, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, tagged)
