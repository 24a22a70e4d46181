"""Intermediate tables shared by the operators of this subpackage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_analytics.session import shared_dir

#: Rows up to which the right side of ``join_bounded`` is sent to every executor.
BROADCAST_ROWS = 100_000


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def join_bounded(left: DataFrame, right: DataFrame, on: list[str], how: str = "left",
                 max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join a saved table of narrow rows: broadcast if it has few rows, else
    shuffled, where adaptive execution splits keys with many left rows."""
    few = right.limit(max_rows + 1).count() <= max_rows
    return left.join(F.broadcast(right) if few else right, on, how)
