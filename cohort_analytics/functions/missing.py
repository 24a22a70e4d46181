"""Missing-value markers in text extracts.

CSV extracts mark a missing value in many ways.  A reader that follows the
common CSV convention treats an empty field and each of the tokens below as
missing; these helpers turn them into real NULLs inside Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The default CSV missing-value tokens, matched exactly (no trimming, case kept).
MISSING_TOKENS: tuple[str, ...] = (
    "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN",
    "-1.#QNAN",
)

# Tokens plus the empty string: everything a text cell can hold for "missing".
MISSING_TEXT: tuple[str, ...] = ("",) + MISSING_TOKENS


def is_missing(c: Column) -> Column:
    """True when ``c`` is NULL, '' or a missing token (exact match)."""
    return c.isNull() | c.isin(*MISSING_TEXT)


def null_if_missing(c: Column) -> Column:
    """``c`` with '' and the missing tokens turned into NULL; idempotent."""
    return F.when(~c.isin(*MISSING_TEXT), c)


def normalize_missing(df, columns=None):
    """Apply :func:`null_if_missing` to ``columns`` (default: all string columns)."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    wanted = set(columns)
    return df.select(*[
        null_if_missing(F.col(name)).alias(name) if name in wanted else F.col(name)
        for name in df.columns
    ])


def fill_missing_text(df, sentinel: str = "NA"):
    """Every column as text, with missing values replaced by ``sentinel``.

    Non-string columns are cast to text first, so the schema never depends on
    which columns happen to hold NULLs.  Integral numbers print as plain
    digits; doubles use Spark's shortest round-trip form.
    """
    out = []
    for field in df.schema.fields:
        c = F.col(field.name).cast("string")
        if field.dataType.simpleString() == "string":
            c = null_if_missing(c)
        out.append(F.coalesce(c, F.lit(sentinel)).alias(field.name))
    return df.select(*out)
