"""Column expressions for parsing numeric strings and detecting missing or non-finite values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, when

# ASCII decimal or exponent form with an optional sign and d/f suffix, an infinity, or NaN.
_NUMBER_PATTERN = r"\A\s*+(?i:[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?[df]?|inf|infinity)|nan)\s*\z"
# Upstream systems encode missing values as a blank string or the literal "null".
_NULL_MARKER_PATTERN = r"\A\s*+(?i:null)?\s*\z"


def parse_number(col: Column) -> Column:
    """Parse a string column as a double, returning null for malformed values. Never raises.

    The regex rejects formats that a plain cast would accept, such as hexadecimal floats.
    """
    return when(col.rlike(_NUMBER_PATTERN), col.try_cast("double"))


def is_null_marker(col: Column) -> Column:
    """Return whether ``col`` is an explicit null marker, as opposed to a malformed number."""
    return col.rlike(_NULL_MARKER_PATTERN)


def is_finite(col: Column | str) -> Column:
    """Return whether ``col`` is neither NaN nor infinite, propagating nulls."""
    return F.abs(col) < math.inf


def is_infinite(col: Column | str) -> Column:
    """Return whether ``col`` is positive or negative infinity. Null yields false."""
    return F.abs(col).eqNullSafe(math.inf)


def finite_or_null(col: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(col), col)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without the precision loss of converting to double."""
    return call_function("div", dividend, lit(divisor))
