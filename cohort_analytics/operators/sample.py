"""Stratified sampling with a fixed number of rows per stratum."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stratified_sample(df: DataFrame, stratum: str, k: int, seed: int = 0) -> DataFrame:
    """Exactly ``min(k, n)`` rows of each stratum of ``n`` rows.

    Each row gets a pseudo-random priority hashed from the seed, its values
    and its number among equal rows, so the same seed gives the same sample whatever the partitioning,
    and every row of a stratum has the same chance.  Keeping the ``k``
    smallest priorities with ``row_number() <= k`` lets Spark run a partial
    per-partition limit before the shuffle by stratum, so a stratum holding a
    large share of rows ships only ``k`` candidates from each partition.
    """
    # Equal rows are numbered: with one priority they would stand or fall together.
    copies = Window.partitionBy(*df.columns).orderBy(F.lit(0))
    df = df.withColumn("_copy", F.row_number().over(copies))
    priority = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    w = Window.partitionBy(stratum).orderBy(F.col("_p"), *[F.col(c) for c in df.columns])
    return (df.withColumn("_p", priority)
            .withColumn("_r", F.row_number().over(w))
            .filter(F.col("_r") <= k)
            .drop("_p", "_r", "_copy"))
