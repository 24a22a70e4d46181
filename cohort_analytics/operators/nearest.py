"""Nearest neighbours of points in the plane, group by group.

The plane is divided into square cells, and a point is compared with those in
its own and the eight cells around it.  What it finds within one cell's width
is final, as no point outside is nearer; a point with too few such neighbours
tries again with cells twice as wide.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohort_analytics.session import shared_dir


def nearest_in_plane(points: DataFrame, group: str, key: str, x: str, y: str, k: int) -> DataFrame:
    """The ``k`` nearest other points of its group for each point (fewer if it has
    fewer): group, key, rank (from 1), peer and distance.

    A point is a distinct (group, key); a null group is a group of its own.
    Points without coordinates take no part.
    """
    shared_dir(points.sparkSession)
    points = (points.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
              .select(F.col(group).isNull().alias("_none"), F.coalesce(group, F.lit("")).alias("_group"), F.col(key).alias("_key"),
                      F.col(x).alias("_x"), F.col(y).alias("_y")).checkpoint())
    ends = points.agg(F.count(F.lit(1)), *[f(c) for c in ("_x", "_y") for f in (F.min, F.max)]).first()
    span = max(ends[2] - ends[1], ends[4] - ends[3], 1e-9) if ends[0] else 1.0
    # Cells of about k points, were all points one even group.
    width, left, found = span * math.sqrt(k / max(ends[0], k)), points, None
    while True:
        last = width > span
        cell = [F.floor(F.col(c) / width).alias(n) for c, n in (("_x", "_column"), ("_y", "_row"))]
        shifts = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
        asking = (left.select("*", *cell).withColumn("_shift", F.explode(shifts))
                  .select("_none", "_group", F.col("_key").alias("_own"), F.col("_x").alias("_own_x"), F.col("_y").alias("_own_y"),
                          (F.col("_column") + F.col("_shift.i")).alias("_column"), (F.col("_row") + F.col("_shift.j")).alias("_row")))
        distance = F.hypot(F.col("_x") - F.col("_own_x"), F.col("_y") - F.col("_own_y"))
        pairs = (asking.join(points.select("*", *cell), ["_none", "_group", "_column", "_row"]).filter("_own != _key")
                 .withColumn("distance", distance))
        own = Window.partitionBy("_none", "_group", "_own")
        ranked = pairs.withColumn("rank", F.row_number().over(own.orderBy("distance", "_key"))).filter(F.col("rank") <= k)
        if not last:
            ranked = ranked.withColumn("_sure", F.count_if(F.col("distance") <= width).over(own)).filter(F.col("_sure") == k)
        ranked = ranked.select("_none", "_group", "_own", "rank", F.col("_key").alias("peer"), "distance").checkpoint()
        found = ranked if found is None else found.union(ranked)
        done = ranked.filter("rank = 1").select("_none", "_group", F.col("_own").alias("_key"))
        left = left.join(done, ["_none", "_group", "_key"], "left_anti").checkpoint()
        if last or left.isEmpty():
            return found.select(F.when(~F.col("_none"), F.col("_group")).alias(group), F.col("_own").alias(key), "rank", "peer", "distance")
        width *= 2
