"""Runs of consecutive positions (gaps and islands)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def consecutive_runs(df: DataFrame, entity: str, pos: str) -> DataFrame:
    """Maximal runs of consecutive integer ``pos`` values per ``entity``.

    Input rows must be distinct (entity, pos) pairs.  Within a run,
    ``pos - row_number()`` is constant, which names the run; one aggregation
    then gives each run's bounds.  Returns entity, run_no (1 = earliest),
    first, last and length.
    """
    w = Window.partitionBy(entity).orderBy(pos)
    tagged = df.withColumn("_run", F.col(pos) - F.row_number().over(w))
    runs = tagged.groupBy(entity, "_run").agg(
        F.min(pos).alias("first"), F.max(pos).alias("last"), F.count(F.lit(1)).alias("length"))
    w2 = Window.partitionBy(entity).orderBy("first")
    return runs.withColumn("run_no", F.row_number().over(w2)).drop("_run")
