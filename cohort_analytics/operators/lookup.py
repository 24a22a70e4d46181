"""Dimension lookups: majority reduction and size-checked broadcast joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup broadcast to every executor (narrow key/value rows, tens of
# megabytes at most); beyond it the planner shuffles.
BROADCAST_MAX_ROWS = 1_000_000


def majority_lookup(weights: DataFrame, key: str = "zip", value: str = "state",
                    weight: str = "weight") -> DataFrame:
    """One row per ``key``: the ``value`` with the largest summed weight.

    Equal sums go to the alphabetically first value.  Also returns the
    winner's summed ``weight``, its ``share`` of the key's total and the
    number of distinct values (``states``).  Both steps are hash
    aggregations, so partial aggregation runs before each shuffle; the
    winner is picked with ``min`` over (-weight, value) rather than a sort.
    """
    summed = weights.groupBy(key, value).agg(F.sum(weight).alias("_w"))
    best = summed.groupBy(key).agg(
        F.min(F.struct((-F.col("_w")).alias("neg"), F.col(value).alias("v"))).alias("_best"),
        F.sum("_w").alias("_total"),
        F.count(F.lit(1)).alias("_n"),
    )
    return best.select(
        F.col(key),
        F.col("_best.v").alias(value),
        (-F.col("_best.neg")).alias(weight),
        (-F.col("_best.neg") / F.col("_total")).alias("share"),
        F.col("_n").cast("int").alias("states"),
    )


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when its row count is at most ``max_rows``.

    Counting is one small job; above the bound the hint is left off and the
    planner falls back to a shuffled join, so the broadcast never grows past
    a checked size.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def lookup_with_default(df: DataFrame, key: F.Column, lookup: DataFrame, lookup_key: str,
                        lookup_value: str, out: str, default=None,
                        max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Append ``out`` = ``lookup_value`` of the row whose ``lookup_key`` equals
    ``key``, else ``default``.  Lookup keys must be unique."""
    small = broadcast_if_small(
        lookup.select(F.col(lookup_key).alias("_lk"), F.col(lookup_value).alias("_lv")), max_rows)
    joined = df.withColumn("_k", key).join(small, F.col("_k") == F.col("_lk"), "left")
    value = F.col("_lv") if default is None else F.coalesce(F.col("_lv"), F.lit(default))
    return joined.withColumn(out, value).drop("_k", "_lk", "_lv")
