"""Reading a folder of CSV files whose encodings differ file by file.

Some extracts arrive as UTF-8 and others as Windows-1252 (cp1252).  The
encoding is decided per file, never per row: a file whose bytes are valid
UTF-8 is read as UTF-8, any other file wholly as cp1252.

The check is one distributed text scan: Spark's text source keeps a line's
raw bytes, so ``is_valid_utf8`` per line, folded with ``bool_and`` per file,
tells which files are not UTF-8.  Only the file names reach the driver.

Spark only accepts a few charsets for CSV without a legacy switch, so cp1252
files are read as ISO-8859-1 (which maps every byte to the code point of the
same number) and the 27 characters where cp1252 differs are then translated.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_analytics.sources.csv import read_csv_text

# Bytes 0x80-0x9F that cp1252 defines, as the ISO-8859-1 code points they read as.
CP1252_LATIN1_SOURCE = (
    "\x80\x82\x83\x84\x85\x86\x87\x88\x89\x8a\x8b\x8c\x8e"
    "\x91\x92\x93\x94\x95\x96\x97\x98\x99\x9a\x9b\x9c\x9e\x9f"
)
# The cp1252 characters of those bytes, in the same order.
CP1252_LATIN1_TARGET = "€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ"


def fix_cp1252(c):
    """Turn text decoded as ISO-8859-1 into the cp1252 reading of its bytes."""
    return F.translate(c, CP1252_LATIN1_SOURCE, CP1252_LATIN1_TARGET)


def file_encodings(spark: SparkSession, path: str) -> DataFrame:
    """One row per file below ``path``: ``file_path`` and ``is_utf8``."""
    lines = spark.read.format("text").load(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.is_valid_utf8("value").alias("ok"),
    )
    return lines.groupBy("file_path").agg(F.bool_and("ok").alias("is_utf8"))


def _exact_path(uri: str) -> str:
    """A path that matches only the file of this URI: decoded, and with
    wildcard characters escaped."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", unquote(uri))


def read_csv_mixed_encoding(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read every CSV file below ``path`` as text, decoding each file whole.

    Columns are all strings with missing tokens as NULL, as in
    :func:`cohort_analytics.sources.csv.read_csv_text`.
    """
    verdicts = file_encodings(spark, path).collect()
    utf8 = sorted(_exact_path(r.file_path) for r in verdicts if r.is_utf8)
    legacy = sorted(_exact_path(r.file_path) for r in verdicts if not r.is_utf8)
    parts = []
    if utf8:
        parts.append(read_csv_text(spark, utf8, multi_line=multi_line))
    if legacy:
        raw = read_csv_text(spark, legacy, multi_line=multi_line, encoding="ISO-8859-1")
        fixed = raw.select(*[fix_cp1252(F.col(c)).alias(c) for c in raw.columns])
        fixed = fixed.toDF(*[fix_cp1252_name(c) for c in raw.columns])
        parts.append(fixed)
    if not parts:
        raise FileNotFoundError(f"no CSV files below {path}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def fix_cp1252_name(name: str) -> str:
    """A header read as ISO-8859-1, re-read as cp1252."""
    try:
        return name.encode("latin-1").decode("cp1252")
    except (UnicodeEncodeError, UnicodeDecodeError):
        return name
