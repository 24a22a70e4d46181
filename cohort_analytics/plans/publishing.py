"""Loss counts for publication, with small ones hidden for good."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_analytics.functions import is_missing, normalize_text
from cohort_analytics.operators.disclosure import hidden_places
from cohort_analytics.sources import read_table

#: Smallest count, other than 0, that may be shown.
LEAST_SHOWN = 10


def publishable_counts(roster: DataFrame, least: int = LEAST_SHOWN) -> DataFrame:
    """Losses of each term by program and class level, with all totals (NULL
    stands for all); ``losses`` is NULL where hidden.

    Rows are counted before a term's table is put together, so its size is that
    of its programs and class levels, not of the roster.
    """
    title, level = F.col("STP_PROGRAM_TITLE"), F.col("CLASS_LEVEL")
    counts = (roster.groupBy(F.col("TERM_LOST").alias("term_lost"), F.when(is_missing(title), "NA").otherwise(normalize_text(title)).alias("program"),
                             F.when(is_missing(level), "NA").otherwise(level).alias("class_level")).agg(F.count(F.lit(1)).alias("losses")))

    def table(term: pd.DataFrame) -> pd.DataFrame:
        cells = term.pivot(index="program", columns="class_level", values="losses").fillna(0).astype(int)
        numbers = {(r, c): int(n) for r, row in cells.iterrows() for c, n in row.items()}
        numbers |= {(r, None): int(n) for r, n in cells.sum(axis=1).items()} | {(None, c): int(n) for c, n in cells.sum().items()}
        numbers[None, None] = int(cells.to_numpy().sum())
        hidden = hidden_places(numbers, least)
        rows = [(r, c, None if (r, c) in hidden else n) for (r, c), n in numbers.items()]
        out = pd.DataFrame(rows, columns=["program", "class_level", "losses"]).astype({"losses": "Int64"})
        return out.assign(term_lost=term["term_lost"].iloc[0])[["term_lost", *out.columns]]

    return counts.groupBy("term_lost").applyInPandas(table, "term_lost string, program string, class_level string, losses long")


def publishable_loss_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Losses by program and class level, fit for publication."""
    return publishable_counts(read_table(spark, tables_dir, "loss_roster"))
