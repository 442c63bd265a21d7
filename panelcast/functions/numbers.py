"""Arithmetic on named columns that represents all missing values as null.

Spark sorts NaN above every number and raises on division by zero in ANSI mode, so NaN,
infinities and undefined ratios are converted to null as early as possible.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.functions.expressions import as_column, quoted

_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def finite_sql(expr: str) -> str:
    """Return SQL that evaluates ``expr`` and replaces NaN or infinity with null.

    Modulo infinity leaves finite values unchanged and maps the rest to NaN. Unlike a conditional,
    it references the expression only once. Nested expressions would otherwise double in size at
    each level, and the JVM does not JIT-compile generated methods that are too large.
    """
    return f"nanvl(({expr}) % double('Infinity'), NULL)"


def number_sql(name: str) -> str:
    """Return SQL that casts a column to double, yielding null for invalid or non-finite values."""
    return finite_sql(f"try_cast({quoted(name)} AS double)")


def ratio_sql(numerator: str, denominator: str) -> str:
    """Return SQL that divides two expressions, yielding null if the result is undefined."""
    return finite_sql(f"try_divide({numerator}, {denominator})")


def simple_return_sql(new: str, old: str) -> str:
    """Return SQL for the simple return from ``old`` to ``new``, yielding null if undefined."""
    return f"({ratio_sql(new, old)} - 1)"


def finite_or_null(name: str) -> Column:
    """Cast a column to double, returning null for invalid or non-finite values."""
    return F.expr(number_sql(name))


def parse_number(text: str) -> Column:
    """Parse ASCII decimal strings as finite doubles, returning null for anything else.

    A sign, an exponent and surrounding spaces are allowed. A plain cast would also accept
    hexadecimal digits and type suffixes such as ``12d``.
    """
    return F.when(as_column(text).rlike(_DECIMAL_PATTERN), finite_or_null(text))


def round_to_bits(name: str, bits: int) -> Column:
    """Round to the nearest double with ``bits`` significant bits, using Veltkamp splitting.

    Rounding is monotonic with constant relative precision, so it can bin values of unknown range.
    """
    value = quoted(name)
    clamped = f"if(abs({value}) > 1e290, sign({value}) * 1e290, {value})"
    scaled = f"({clamped} * {2 ** (53 - bits) + 1})"
    return F.expr(f"{scaled} - ({scaled} - {clamped})")
