"""Text helpers: blank trimming, normalisation, keyword rules, names, ZIPs.

All are native Spark expressions, so they run inside whole-stage codegen
rather than as per-row Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


# The white-space characters of a regular expression's \s class.
WHITESPACE = " \t\n\x0b\f\r"


def strip(c: Column) -> Column:
    """``c`` without leading and trailing white space (tabs and line breaks too)."""
    return F.btrim(c, F.lit(WHITESPACE))


def normalize_text(c: Column) -> Column:
    """Trimmed, inner white-space runs made one space, lower case."""
    return F.lower(strip(F.regexp_replace(c, r"\s+", " ")))


def normalize_key(c: Column) -> Column:
    """:func:`normalize_text`, with NULL for values that are NULL or ''."""
    n = normalize_text(c)
    return F.when(n != "", n)


# Discipline rules for program titles: lower-cased substring tests, first match wins.
DISCIPLINE_RULES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("nursing", "health", "bio", "chem"), "STEM & Health Professions"),
    (("business", "accounting", "marketing", "finance"), "Business & Finance"),
    (("social work", "psych", "sociology"), "Social Sciences"),
    (("non-degree",), "Non-Degree"),
)
DEFAULT_DISCIPLINE = "Arts, Humanities & Other"


def classify_keywords(
    c: Column,
    rules: Sequence[tuple[Sequence[str], str]] = DISCIPLINE_RULES,
    default: str = DEFAULT_DISCIPLINE,
) -> Column:
    """Label of the first rule with a keyword contained in lower-cased ``c``.

    NULL text matches no rule and gets ``default``.
    """
    lowered = F.lower(c)
    expr = None
    for keywords, label in rules:
        test = None
        for k in keywords:
            hit = lowered.contains(k)
            test = hit if test is None else (test | hit)
        expr = F.when(test, label) if expr is None else expr.when(test, label)
    if expr is None:
        return F.lit(default)
    return F.coalesce(expr, F.lit(default))


def concat_name(first: Column, last: Column) -> Column:
    """First and last name joined by a space; NULL if either is NULL."""
    return F.concat(first, F.lit(" "), last)


# Five decimal digits (any script) with no letter, digit or underscore beside them.
ZIP_PATTERN = r"(?<![\p{L}\p{Nd}_])\p{Nd}{5}(?![\p{L}\p{Nd}_])"
# Two capitals A-Z with no letter, digit or underscore beside them.
STATE_TOKEN_PATTERN = r"(?<![\p{L}\p{Nd}_])[A-Z]{2}(?![\p{L}\p{Nd}_])"


def extract_zip(address: Column) -> Column:
    """First standalone five-digit run in the address; '' when none or NULL."""
    return F.coalesce(F.regexp_extract(address, ZIP_PATTERN, 0), F.lit(""))


def extract_state_token(address: Column) -> Column:
    """First standalone pair of capitals A-Z; NULL when none or NULL input."""
    token = F.regexp_extract(address, STATE_TOKEN_PATTERN, 0)
    return F.when(token != "", token)


def zero_pad(c: Column, width: int = 5) -> Column:
    """Left-pad with zeros to ``width``; longer values are never cut."""
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def first_non_blank(preferred: Column, fallback: Column) -> Column:
    """``preferred`` unless it is NULL, '' or 'nan'; then ``fallback``."""
    return F.coalesce(F.when(~preferred.isin("", "nan"), preferred), fallback)
