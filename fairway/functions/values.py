"""Scalar column expressions: finish-token parsing and missing-value tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finish token with a numeric place: digits, optionally after one upper-case tie
# marker "T" ("1", "T32", "007"). \z anchors at the very end, so a trailing line
# break does not match.
POSITION_TOKEN = r"^T?([0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finish_position(finish: Column | str = "finish") -> Column:
    """Numeric place of a finish token; NULL for status tokens (CUT, WD, DQ, ...).

    Leading zeros are allowed; a value that does not fit a 32-bit integer is NULL
    rather than an error.
    """
    digits = F.regexp_extract(_col(finish), POSITION_TOKEN, 1)
    return F.when(_col(finish).rlike(POSITION_TOKEN), digits.try_cast("int"))


def is_missing(c: Column | str, is_double: bool = True) -> Column:
    """True when the value is NULL or, for floating-point columns, NaN."""
    c = _col(c)
    return (c.isNull() | F.isnan(c)) if is_double else c.isNull()


def is_number(c: Column | str) -> Column:
    """True when a double value is present and not NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def try_divide(num: Column, den: Column) -> Column:
    """Division that gives NULL for a zero or NULL denominator."""
    return F.try_divide(num.cast("double"), den.cast("double"))
