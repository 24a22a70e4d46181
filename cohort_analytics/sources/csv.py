"""CSV exports and CSV reading with the usual missing-value conventions.

BI tools expect headered CSV with doubled quotes, blanks kept and both NULL
and '' written as an empty field.  Spark's defaults differ (backslash escape,
trimmed blanks, '' written as ``""``), so the options below are set
explicitly.  Exports are directories of part files, one per partition, so the
write stays parallel; ``single_file=True`` is an opt-in for small results.

Each export run writes a new version folder below the export path
(``version=<n>``, see :mod:`cohort_analytics.sources.versioned`); the latest
committed version is the current export, so readers switch from the old
export to the new one at once and nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType

from cohort_analytics.functions.missing import normalize_missing
from cohort_analytics.functions.numeric import INTEGER_PATTERN, NUMBER_PATTERN
from cohort_analytics.sources.versioned import latest_version, version_path, write_version

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``df`` as the new current CSV export at ``path``; return the
    folder holding its files."""
    out = df.coalesce(1) if single_file else df
    version = write_version(out, path, fmt="csv", options=WRITE_OPTIONS)
    return version_path(path, version)


def current_export(spark: SparkSession, path: str) -> str:
    """The folder of the current (latest committed) export at ``path``."""
    latest = latest_version(spark, path)
    if latest is None:
        raise FileNotFoundError(f"no export at {path}")
    return version_path(path, latest)


def export_once(df: DataFrame, export_path: str, single_file: bool = False) -> DataFrame:
    """Compute ``df`` once, export it as CSV, and return the computed rows.

    The rows are written as Parquet beside the export (``<export>_rows``)
    and the CSV is produced from that copy, so the plan runs a single time
    and later actions on the returned frame read the stored rows with their
    exact types instead of recomputing joins.
    """
    staged = export_path.rstrip("/") + "_rows"
    version = write_version(df, staged)
    rows = df.sparkSession.read.parquet(version_path(staged, version))
    write_csv(rows, export_path, single_file=single_file)
    return rows


def read_csv_text(
    spark: SparkSession,
    path: str,
    columns=None,
    multi_line: bool = False,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read headered CSV with every column as text and missing tokens as NULL.

    ``columns`` fixes the schema (all strings) instead of taking the header's
    names.  Many tasks share a large file, unless ``multi_line`` allows line breaks
    inside quoted fields: only for extracts that hold such texts, then.
    """
    reader = spark.read.options(**READ_OPTIONS).option("multiLine", str(multi_line).lower())
    reader = reader.option("encoding", encoding)
    if columns is not None:
        reader = reader.schema(StructType([StructField(c, StringType()) for c in columns]))
        reader = reader.option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", "false")
    return normalize_missing(reader.csv(path))


def infer_text_types(df: DataFrame) -> DataFrame:
    """Type text columns from their values, as a CSV reader would infer them.

    Missing values must already be NULL.  A column whose non-NULL values are
    all integers fitting a long becomes long; all numbers, double; else it
    stays text.  One distributed pass computes the verdicts; only one row of
    booleans reaches the driver.
    """
    checks = []
    for name in df.columns:
        c = F.col(name)
        checks.append(F.bool_and(c.isNull() | (c.rlike(INTEGER_PATTERN) & c.try_cast("long").isNotNull())).alias(f"i_{name}"))
        checks.append(F.bool_and(c.isNull() | c.rlike(NUMBER_PATTERN)).alias(f"d_{name}"))
    verdict = df.agg(*checks).first()
    out = []
    for name in df.columns:
        c = F.col(name)
        if verdict[f"i_{name}"] is not False:
            out.append(c.try_cast("long").alias(name))
        elif verdict[f"d_{name}"]:
            out.append(c.try_cast("double").alias(name))
        else:
            out.append(c)
    return df.select(*out)


def read_csv_inferred(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read headered CSV inferring column types after nulling missing tokens."""
    return infer_text_types(read_csv_text(spark, path, multi_line=multi_line))
