"""Helpers for building column expressions.

Most expressions are written as SQL strings. They are easier to read and need a single Py4J call,
whereas each Python operator on a Column needs about a dozen.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so it can contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that is not already in ``df`` (case-insensitive)."""
    existing_names = {name.lower() for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def double_sql(number: float) -> str:
    """Format a number as a SQL double without losing precision."""
    return f"double('{float(number)!r}')"


def as_column(value: Column | str) -> Column:
    """Convert an exact column name to a Column; return Column inputs unchanged."""
    return F.expr(quoted(value)) if isinstance(value, str) else value


def to_column_map(**exprs: str) -> dict[str, Column]:
    """Convert named SQL expressions to a mapping for ``withColumns``."""
    return {name: F.expr(sql) for name, sql in exprs.items()}


def with_sql_columns(df: DataFrame, *projections: Mapping[str, str]) -> DataFrame:
    """Append columns defined in SQL. Each projection can reference columns from earlier ones."""
    for exprs in projections:
        df = df.selectExpr(
            "*", *[f"{sql} AS {quoted(name)}" for name, sql in exprs.items()]
        )
    return df


def to_agg_columns(**exprs: str) -> list[Column]:
    """Convert named SQL expressions to aliased columns for ``agg``."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in exprs.items()]


def over(partition_by: Sequence[str], order_by: str, frame: str = "") -> str:
    """Build a SQL ``OVER`` clause from partition columns, an ordering and a window frame."""
    partition_sql = (
        f"PARTITION BY {', '.join(map(quoted, partition_by))}" if partition_by else ""
    )
    return f"OVER ({partition_sql} ORDER BY {order_by} {frame})"


def record(fields: Mapping[str, object]) -> Column:
    """Build a struct from named columns or literals."""
    return F.named_struct(*[F.lit(part) for field in fields.items() for part in field])


def json_literal(value: list | dict, spark_type: str) -> Column:
    """Build a nested literal, sent to the JVM as one JSON string and constant-folded there."""
    return F.from_json(F.lit(json.dumps(value)), spark_type)
