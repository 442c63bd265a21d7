"""Helpers for timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.functions.expressions import as_column

_DATE_FORMATS_PATTERN = (
    r"\A(?!0000)\d{4}(?:\d{4}|/\d\d/\d\d|-\d\d-\d\d(?: \d\d:[0-5]\d:[0-5]\d)?)\z"
)
_DATE_PARTS_PATTERN = r"\A(\d{4})[-/]?(\d\d)[-/]?(\d\d)"

DateLike = str | dt.date | dt.datetime


def to_datetime(moment: DateLike) -> dt.datetime:
    """Convert an ISO string, date or datetime to a naive datetime; reject timezone-aware input."""
    parsed = dt.datetime.fromisoformat(
        moment if isinstance(moment, str) else moment.isoformat()
    )
    if parsed.tzinfo is not None:
        raise ValueError(f"Panel dates carry no time zone, but {moment} has one")
    return parsed


def timestamp_sql(moment: DateLike) -> str:
    """Return SQL for a ``timestamp_ntz`` literal, which is unaffected by the session time zone."""
    return f"TIMESTAMP_NTZ '{to_datetime(moment).isoformat(sep=' ')}'"


def timestamp_literal(moment: DateLike) -> Column:
    """Return a ``timestamp_ntz`` literal column."""
    return F.expr(timestamp_sql(moment))


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null, empty or all spaces."""
    text = as_column(text)
    return text.isNull() | (F.trim(text) == "")


def parse_date(text: Column | str, date_format: str | None = None) -> Column:
    """Parse a string column as ``timestamp_ntz``, returning null for invalid dates.

    Without a ``date_format`` (a Spark datetime pattern), the accepted formats are ``yyyy-MM-dd``,
    ``yyyy/MM/dd``, ``yyyyMMdd`` and ``yyyy-MM-dd HH:mm:ss``. Surrounding spaces are ignored.
    """
    text = F.trim(as_column(text))
    if date_format is not None:
        return _parse_with_pattern(text, date_format)
    iso_text = F.regexp_replace(text, _DATE_PARTS_PATTERN, "$1-$2-$3")
    return F.when(text.rlike(_DATE_FORMATS_PATTERN), iso_text.try_cast("timestamp_ntz"))


def _parse_with_pattern(text: Column, date_format: str) -> Column:
    # try_to_timestamp uses the session time zone, so it is affected by DST gaps. The JSON reader
    # is the only timestamp_ntz parser that accepts a pattern and tolerates invalid input.
    json_text = F.to_json(F.struct(text.alias("at")))
    return F.from_json(
        json_text, "at timestamp_ntz", {"timestampNTZFormat": date_format}
    )["at"]


def from_epoch_nanos(nanos: Column | str) -> Column:
    """Convert epoch nanoseconds (the pandas timestamp representation) to ``timestamp_ntz``."""
    nanos = as_column(nanos)
    micros = F.call_function("div", nanos, F.lit(1000)) - (nanos % 1000 < 0).cast(
        "long"
    )
    return F.timestamp_add("MICROSECOND", micros, timestamp_literal("1970-01-01"))


def period_start(date: Column | str, months: int) -> Column:
    """Truncate a date to the start of its calendar period, e.g. its half-year for ``months=6``."""
    if months < 1 or 12 % months:
        raise ValueError(f"A year does not divide into periods of {months} months")
    first_month = F.floor((F.month(date) - 1) / months).cast("int") * months + 1
    return F.make_date(F.year(date), first_month, F.lit(1)).cast("timestamp_ntz")
