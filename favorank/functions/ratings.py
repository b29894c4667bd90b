"""Column expressions for rating values.

A rating is *valid* when it is non-null and finite; only valid ratings can
win a favourite.  Rating text from export lines is read as a plain decimal
number after trimming ASCII white space, then rounded to a 32-bit float.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from favorank.functions.columns import as_column

# ASCII white space stripped from both ends of rating text: space, tab, LF,
# vertical tab, form feed and CR.
ASCII_BLANKS = " \t\n\x0b\x0c\r"

# A plain decimal number: optional sign, digits, an optional point followed
# by fraction digits, optional exponent.
DECIMAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# The half-star scale: multiples of 0.5 from 0.5 to 5.0.
SCALE_MIN = 0.5
SCALE_MAX = 5.0
SCALE_STEP = 0.5

_INF = float("inf")


def is_finite(col) -> Column:
    """True for a finite value; false for null, NaN and infinities."""
    c = as_column(col)
    return F.coalesce(F.abs(c) < F.lit(_INF), F.lit(False))


def is_valid(col) -> Column:
    """A rating that may compete for a favourite: non-null and finite."""
    return is_finite(col)


def is_positive_valid(col) -> Column:
    """A rating that qualifies under the positive rule: valid and above 0."""
    c = as_column(col)
    return is_finite(c) & (c > 0)


def valid_or_null(col) -> Column:
    """The value when it is finite, else null."""
    c = as_column(col)
    return F.when(is_finite(c), c)


def parse_rating_text(col) -> Column:
    """Rating text to a finite 32-bit float, or null.

    The text is trimmed of ASCII white space; what remains must be a plain
    decimal number.  NaN, infinities and overflowing values become null.
    """
    trimmed = F.btrim(as_column(col), F.lit(ASCII_BLANKS))
    number = F.when(trimmed.rlike(DECIMAL_NUMBER), trimmed.try_cast("float"))
    return valid_or_null(number)


def is_on_scale(col) -> Column:
    """True for 0.5, 1.0, ..., 5.0; false otherwise (null included)."""
    c = as_column(col)
    doubled = c * F.lit(2.0)
    return F.coalesce(
        is_finite(c)
        & (c >= F.lit(SCALE_MIN)) & (c <= F.lit(SCALE_MAX))
        & (doubled == F.floor(doubled)),
        F.lit(False),
    )


def rating_class(col) -> Column:
    """'null', 'nan', 'infinite', 'on_scale' or 'off_scale'."""
    c = as_column(col)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(F.isnan(c), F.lit("nan"))
        .when(~is_finite(c), F.lit("infinite"))
        .when(is_on_scale(c), F.lit("on_scale"))
        .otherwise(F.lit("off_scale"))
    )


def invalid_reason(col) -> Column:
    """'null', 'nan' or 'infinite' for an invalid rating, else null."""
    c = as_column(col)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(F.isnan(c), F.lit("nan"))
        .when(~is_finite(c), F.lit("infinite"))
    )
