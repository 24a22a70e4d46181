"""Student ids that probably denote one person.

Two ids are linked when their students rows share normalised first name,
last name and entry term, or their address rows share a normalised full
address.  Clusters are the connected components of these links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_analytics.functions import normalize_key
from cohort_analytics.operators.components import connected_components, star_edges
from cohort_analytics.sources import read_table


def clusters(students: DataFrame, addresses: DataFrame) -> DataFrame:
    by_name = students.select(
        normalize_key(F.col("first_name")).alias("k1"), normalize_key(F.col("last_name")).alias("k2"),
        normalize_key(F.col("entry_term")).alias("k3"), F.col("student_id").alias("id"),
    ).filter(F.col("k1").isNotNull() & F.col("k2").isNotNull() & F.col("k3").isNotNull())
    by_address = addresses.select(
        normalize_key(F.col("Full_Address")).alias("k1"), F.col("Student_ID").alias("id"),
    ).filter(F.col("k1").isNotNull())
    edges = star_edges(by_name, ["k1", "k2", "k3"], "id").unionByName(star_edges(by_address, ["k1"], "id"))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("student_id"), F.col("component").alias("cluster_id"), "cluster_size")


def duplicate_student_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clusters(read_table(spark, tables_dir, "students"),
                    read_table(spark, tables_dir, "student_addresses"))


def _norm(col: str) -> str:
    return (f"NULLIF(lower(regexp_replace(regexp_replace({col}, '\\s+', ' ', 'g'), "
            f"'^\\s+|\\s+$', '', 'g')), '')")


# Reference SQL (DuckDB dialect): reachability over links, smallest id per
# component.  It pairs every two members of a group, which is fine for the
# small linked sets it checks but is not how the job scales.
DUPLICATE_STUDENT_CLUSTERS_SQL = f"""
WITH RECURSIVE
k AS (SELECT student_id AS id, {_norm('first_name')} AS a, {_norm('last_name')} AS b, {_norm('entry_term')} AS c
      FROM students WHERE student_id IS NOT NULL),
ad AS (SELECT Student_ID AS id, {_norm('Full_Address')} AS a FROM student_addresses WHERE Student_ID IS NOT NULL),
e AS (SELECT x.id AS s, y.id AS d FROM k x JOIN k y ON x.a = y.a AND x.b = y.b AND x.c = y.c AND x.id <> y.id
      UNION SELECT x.id, y.id FROM ad x JOIN ad y ON x.a = y.a AND x.id <> y.id),
r(s, d) AS (SELECT s, d FROM e UNION SELECT r.s, e.d FROM r JOIN e ON r.d = e.s)
SELECT s AS student_id, least(min(d), s) AS cluster_id, CAST(count(DISTINCT d) AS BIGINT) AS cluster_size
FROM r GROUP BY s
"""
