"""Normalisation of a raw price feed to canonical column names, types and default categories."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from panelcast.columns import DATE, STOCK, UNKNOWN_CATEGORY
from panelcast.functions.dates import from_epoch_nanos, is_blank, parse_date
from panelcast.functions.numbers import finite_or_null, parse_number

# Accepted source column names for each canonical column, in order of precedence.
DATE_NAMES = ("date", "datetime", "trade_date", "time")
STOCK_NAMES = ("stock_code", "instrument", "symbol", "code", "ticker")
TURNOVER_NAMES = ("turnover", "amount", "volume")

REQUIRED_COLUMNS = (DATE, STOCK, "close", "volume")

# The ``date_format`` for integer timestamps in nanoseconds since the Unix epoch.
EPOCH_NANOS = "epoch_nanos"


def normalize_panel(raw_df: DataFrame, *, date_format: str | None = None) -> DataFrame:
    """Project a feed onto the canonical panel schema without dropping or merging rows.

    Date parsing is strict: a non-blank, unparseable value fails the job that reads it (use
    ``has_unparseable_date`` to quarantine such rows first). Number parsing is lenient: unparseable
    or non-finite values become null. ``turnover`` falls back to another column only if it is
    missing from the schema, never row by row. Other columns pass through.
    """
    panel = normalize_column_names(raw_df)
    stock_code = F.col(STOCK).cast("string")
    unknown = F.lit(UNKNOWN_CATEGORY)
    typed_columns = {
        DATE: _parse_date_strict(panel, date_format),
        STOCK: stock_code,
        "close": _parse_number(panel, "close"),
        "volume": _parse_number(panel, "volume"),
        "turnover": _parse_number(panel, _first_present(TURNOVER_NAMES, panel.columns)),
    }
    category_defaults = {
        "market": F.coalesce(F.regexp_substr(stock_code, F.lit("^[A-Za-z]+")), unknown),
        "industry": unknown,
        "size_group": unknown,
    }
    missing_columns = {
        name: value
        for name, value in category_defaults.items()
        if name not in panel.columns
    }
    return panel.withColumns(typed_columns | missing_columns)


def normalize_column_names(raw_df: DataFrame) -> DataFrame:
    """Remove one leading ``$`` from each column name and rename the two key columns."""
    names = [name.removeprefix("$") for name in raw_df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"Several columns would be named: {duplicates}")
    key_renames = {
        _first_present(DATE_NAMES, names): DATE,
        _first_present(STOCK_NAMES, names): STOCK,
    }
    panel = raw_df.toDF(*[key_renames.get(name, name) for name in names])
    require_columns(panel, REQUIRED_COLUMNS)
    return panel


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` with a sorted list of any missing columns (case-sensitive)."""
    missing = sorted(set(names).difference(df.columns))
    if missing:
        raise ValueError(f"Required columns are missing: {missing}")


def has_unparseable_date(panel: DataFrame, date_format: str | None = None) -> Column:
    """Flag rows whose date would fail ``normalize_panel``. Requires canonical column names."""
    if _has_typed_dates(panel):
        return F.lit(False)
    return _parse_date_lenient(date_format).isNull() & ~is_blank(
        F.col(DATE).cast("string")
    )


def _first_present(candidates: Sequence[str], names: Sequence[str]) -> str | None:
    return next((name for name in candidates if name in names), None)


def _has_typed_dates(panel: DataFrame) -> bool:
    return isinstance(
        panel.schema[DATE].dataType, (DateType, TimestampType, TimestampNTZType)
    )


def _parse_date_lenient(date_format: str | None) -> Column:
    if date_format == EPOCH_NANOS:
        return from_epoch_nanos(F.col(DATE).try_cast("bigint"))
    return parse_date(F.col(DATE).cast("string"), date_format)


def _parse_date_strict(panel: DataFrame, date_format: str | None) -> Column:
    if _has_typed_dates(panel):
        return F.col(DATE).cast("timestamp_ntz")
    date_string = F.col(DATE).cast("string")
    parse_error = F.raise_error(F.format_string("Unreadable date: '%s'", date_string))
    return F.coalesce(
        _parse_date_lenient(date_format), F.when(~is_blank(date_string), parse_error)
    )


def _parse_number(panel: DataFrame, name: str) -> Column:
    if isinstance(panel.schema[name].dataType, StringType):
        return parse_number(name)
    return finite_or_null(name)
