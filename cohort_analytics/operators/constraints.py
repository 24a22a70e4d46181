"""Table-level integrity checks: keys, required values, flag domains,
references and types.

Each check is a distributed query returning its violations rather than a
per-row test on insert.  Counting variants pre-aggregate by key before any
shuffle, so a key holding a large share of rows costs one partial count per
partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_analytics.functions import integral_value, is_integral, is_missing, normalize_missing
from cohort_analytics.session import shared_dir


def duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values (exact text, NULL never reported) held by two or more rows."""
    return (df.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)
            .select(F.lit(table).alias("table_name"), "key_value", "rows"))


def null_violations(df: DataFrame, table: str, key: str, required: list[str]) -> DataFrame:
    """One row per input row and required column that is missing."""
    norm = normalize_missing(df, [key] + required)
    hits = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    return (norm.select(F.col(key).alias("key_value"), F.explode(F.array_compact(hits)).alias("column_name"))
            .select(F.lit(table).alias("table_name"), "key_value", "column_name"))


def domain_violations(df: DataFrame, table: str, key: str, column: str,
                      allowed=("Y", "N")) -> DataFrame:
    """Rows whose ``column`` is non-missing and not exactly one of ``allowed``."""
    norm = normalize_missing(df.select(key, F.col(column).alias("_v")), ["_v"])
    return (norm.filter(F.col("_v").isNotNull() & ~F.col("_v").isin(*allowed))
            .select(F.lit(table).alias("table_name"), F.col(key).alias("key_value"),
                    F.lit(column).alias("column_name"), F.col("_v").alias("value")))


def orphan_rows(child: DataFrame, parent: DataFrame, table: str, key: str,
                ref: str, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL ``ref`` matches no ``parent_key`` exactly.

    The parent keys are saved first, so that the join can split a reference
    that very many child rows share.
    """
    shared_dir(child.sparkSession)
    parents = parent.select(F.col(parent_key).alias("_pk")).distinct().checkpoint()
    kids = child.filter(F.col(ref).isNotNull()).select(F.col(key).alias("key_value"),
                                                       F.col(ref).alias("_ref"))
    return (kids.join(parents, F.col("_ref") == F.col("_pk"), "left_anti")
            .select(F.lit(table).alias("table_name"), "key_value", F.col("_ref").alias(ref)))


def orphan_count(child: DataFrame, parent: DataFrame, ref: str, parent_key: str) -> DataFrame:
    """Number of child rows with a non-NULL reference to no parent, as one row.

    Children are counted per reference value first, so the join sees one row
    per distinct reference however skewed the child table is.
    """
    per_ref = child.filter(F.col(ref).isNotNull()).groupBy(F.col(ref).alias("_ref")).agg(
        F.count(F.lit(1)).alias("_n"))
    parents = parent.select(F.col(parent_key).alias("_pk")).distinct()
    return (per_ref.join(parents, F.col("_ref") == F.col("_pk"), "left_anti")
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations")))


def conform_integers(df: DataFrame, key: str, column: str,
                     text_name: str = "credits_text") -> DataFrame:
    """Text ``column`` as an integer, with ``conforms`` false for values that
    are present but not whole numbers ('12.5', 'TBD').  Missing text is NULL
    and conforms."""
    raw = F.col(column)
    present = ~is_missing(raw)
    return df.select(
        F.col(key), raw.alias(text_name),
        F.when(present, integral_value(raw)).alias(column),
        F.when(present, is_integral(raw)).otherwise(F.lit(True)).alias("conforms"),
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
