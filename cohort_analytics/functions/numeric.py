"""Guarded parsing of numbers held as text.

Survey cells hold counts and percentages as text with redactions ('R'),
blanks and malformed values.  Only text matching :data:`NUMBER_PATTERN` is a
number; anything else becomes 0.  Counts truncate toward zero.  The guard
keeps out inputs Spark's own casts would accept, such as '1d', '2F', 'NaN'
and hexadecimal floats.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional sign, fraction and exponent, blanks around.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Integer text with optional sign, blanks around; parsed exactly as a long.
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
# Credits that are whole numbers: optional sign, digits, optional point and zeros.
INTEGRAL_PATTERN = r"^\s*[+-]?[0-9]+(\.0*)?\s*$"


def parse_count(c: Column) -> Column:
    """Count from text: numbers truncate toward zero, anything else is 0."""
    exact = F.when(c.rlike(INTEGER_PATTERN), c.try_cast("long"))
    approx = F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double").try_cast("long"))
    return F.coalesce(exact, approx, F.lit(0).cast("long"))


def parse_rate(c: Column) -> Column:
    """Double from text keeping the fraction; anything else is 0.0."""
    return F.coalesce(
        F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double")), F.lit(0.0)
    )


def is_integral(c: Column) -> Column:
    """True when the text is a whole number ('12', '12.0', '-3', ' 15').

    NULL when ``c`` is NULL.
    """
    return c.rlike(INTEGRAL_PATTERN)


def integral_value(c: Column) -> Column:
    """The integer value of whole-number text, else NULL."""
    digits = F.regexp_extract(c, r"^\s*([+-]?[0-9]+)", 1)
    return F.when(is_integral(c), digits.try_cast("long"))
