"""Connected components over an edge list, as iterated DataFrame joins.

Each node's label starts as the smallest id among itself and its
neighbours.  Every round then (1) jumps each label to its own label's label
(pointer jumping, which halves chain lengths) and (2) takes the smallest
label among neighbours.  Labels only decrease, and the loop stops when a
round changes none, leaving every node labelled with the smallest id of its
component.  Each round's labels are checkpointed to the shared checkpoint
folder, which cuts the lineage and lets a lost executor recompute from the
last round instead of from the start.

Group-shaped links should be given as star edges (each member to the
group's smallest id) rather than all pairs, so the edge list stays linear in
the number of members however large a group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_analytics.session import shared_dir


def star_edges(members: DataFrame, group: list[str], node: str) -> DataFrame:
    """Edges from each member of a group to the group's smallest node id.

    The per-group minimum is aggregated partially on each partition first and
    saved before it is joined back on the group key, so that the adaptive
    skew-join handling can split a very large group.
    """
    shared_dir(members.sparkSession)
    m = members.select(*group, node).filter(F.col(node).isNotNull())
    mins = m.groupBy(*group).agg(F.min(node).alias("_min")).checkpoint()
    return (m.join(mins, group, "inner").filter(F.col(node) != F.col("_min"))
            .select(F.col(node).alias("src"), F.col("_min").alias("dst")))


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, component) where component is the smallest node id of the
    node's component.  ``edges`` has columns src and dst (undirected)."""
    spark = edges.sparkSession
    shared_dir(spark)
    both = (edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            .filter(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
            .distinct().checkpoint())
    labels = (both.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("_m"))
              .select("node", F.least(F.col("node"), F.col("_m")).alias("label"))
              .checkpoint())
    for _ in range(max_rounds):
        parent = labels.select(F.col("node").alias("_p"), F.col("label").alias("_pl"))
        jumped = (labels.join(parent, F.col("label") == F.col("_p"), "left")
                  .select("node", F.col("label").alias("_old"),
                          F.least(F.col("label"), F.coalesce(F.col("_pl"), F.col("label"))).alias("label")))
        neigh = (both.join(jumped.select(F.col("node").alias("dst"), F.col("label").alias("_nl")), "dst")
                 .groupBy(F.col("src").alias("node")).agg(F.min("_nl").alias("_nl")))
        # The previous label rides along, so convergence is a filter on the
        # saved rows rather than another join.
        new = (jumped.join(neigh, "node", "left")
               .select("node", "_old",
                       F.least(F.col("label"), F.coalesce(F.col("_nl"), F.col("label"))).alias("label"))
               .checkpoint())
        changed = new.filter(F.col("label") != F.col("_old")).limit(1).count()
        labels = new.select("node", "label")
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
