"""Keeping the latest version of each keyed record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: str, prefer: str | None = None) -> DataFrame:
    """One row per non-NULL ``key``: the row with the greatest ``order``.

    An aggregation of ``max(struct(order, ...))``.  Spark sorts by key for it on
    both sides of the shuffle; the first sort pays for partial maxima, so that a
    key with very many versions sends one row per partition, where a window
    would gather all its versions in one task.  Ties on ``order`` go to rows whose ``prefer`` column is larger
    (for example existing rows over incoming ones), then to the larger values
    of the remaining columns, so the result is deterministic and re-applying
    it changes nothing.
    """
    others = [c for c in df.columns if c not in (key, order, prefer)]
    head = [F.col(order).alias("_o")]
    if prefer is not None:
        head.append(F.col(prefer).alias("_pref"))
    packed = F.struct(*head, *[F.col(c).alias(c) for c in others])
    best = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.max(packed).alias("_b"))
    cols = []
    for c in df.columns:
        if c == key:
            cols.append(F.col(key))
        elif c == order:
            cols.append(F.col("_b._o").alias(order))
        elif c == prefer:
            continue
        else:
            cols.append(F.col(f"_b.{c}").alias(c))
    return best.select(*cols)
