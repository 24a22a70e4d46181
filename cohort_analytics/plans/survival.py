"""How long students stay before they first leave.

A stay is the unbroken run of regular terms from a student's entry term.  It
ends in a departure unless the records end or a degree was earned first; such
stays are censored, and count only for as long as they were observed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_analytics.functions import strip, term_seq
from cohort_analytics.operators.spells import consecutive_runs
from cohort_analytics.plans.progression import entry_positions, registered_terms
from cohort_analytics.plans.sqltext import counting_sql, regular_seq_sql, term_seq_sql
from cohort_analytics.sources import read_table


def stays(students: DataFrame, enrollments: DataFrame, degrees: DataFrame) -> DataFrame:
    """Distinct (student_id, terms, departed) of students registered in their
    entry term, the earliest one that parses, if it is a regular term."""
    entry = (entry_positions(students).filter("entry_seq % 3 != 1")
             .select("student_id", F.expr("entry_seq div 3 * 2 + entry_seq % 3 div 2").alias("entry")))
    terms = registered_terms(enrollments)
    runs = consecutive_runs(terms, "student_id", "seq").select("student_id", "first", "last")
    earned = (degrees.filter(F.col("student_id").isNotNull()).groupBy("student_id")
              .agg(F.min(term_seq(F.col("grad_term"))).alias("earned")))
    end = terms.agg(F.max("seq").alias("end"))  # one row
    found = (entry.join(runs, "student_id").filter(F.col("entry").between(F.col("first"), F.col("last")))
             .join(earned, "student_id", "left").crossJoin(F.broadcast(end)))
    # The first missed term, in the order that has summers.
    missed = F.expr("(last + 1) div 2 * 3 + (last + 1) % 2 * 2")
    finished = F.coalesce(F.col("earned") < missed, F.lit(False))
    return found.select("student_id", (F.col("last") - F.col("entry") + 1).cast("int").alias("terms"),
                        ((F.col("last") < F.col("end")) & ~finished).alias("departed"))


def life_table(stays: DataFrame, group: str) -> DataFrame:
    """At risk, departed, censored and the product-limit estimate of staying on,
    for each ``group`` and number of terms up to its longest stay."""
    counts = stays.groupBy(group, "terms").agg(F.count_if("departed").alias("departed"), F.count_if(~F.col("departed")).alias("censored"))
    # From here on there is a row per group and term of the calendar.
    every = counts.groupBy(group).agg(F.max("terms").alias("longest")).select(group, F.explode(F.sequence(F.lit(1), "longest")).alias("terms"))
    rows = every.join(counts, [group, "terms"], "left").fillna(0, ["departed", "censored"])
    order = Window.partitionBy(group).orderBy("terms")
    at_risk = F.sum(F.col("departed") + F.col("censored")).over(order.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("at_risk", at_risk)
    survival = F.product(1 - F.col("departed") / F.col("at_risk")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return rows.select(group, "terms", "at_risk", "departed", "censored", survival.alias("survival"))


def log_rank(table: DataFrame, group: str, one: str, two: str) -> DataFrame:
    """One row with the log-rank statistic of two groups of a life table."""
    def own(column: str, value: str) -> F.Column:
        return F.coalesce(F.max(F.when(F.col(group) == value, F.col(column))), F.lit(0)).cast("double")

    terms = table.groupBy("terms").agg(own("at_risk", one).alias("n1"), own("at_risk", two).alias("n2"),
                                       own("departed", one).alias("d1"), own("departed", two).alias("d2"))
    terms = terms.filter("n1 + n2 > 0").select("*", (F.col("n1") + F.col("n2")).alias("n"), (F.col("d1") + F.col("d2")).alias("d"))
    off = F.sum(F.expr("d1 - d * n1 / n"))
    variance = F.sum(F.expr("if(n > 1, n1 / n * n2 / n * d * (n - d) / (n - 1), 0)"))
    return terms.agg(F.when(variance > 0, off * off / variance).alias("logrank_chi2"))


def time_to_departure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Life table of stays by athlete flag, with a test of athletes against others."""
    students = read_table(spark, tables_dir, "students")
    flag = F.upper(strip(F.col("athlete_flag")))
    flags = students.select("student_id", F.when(flag.isin("Y", "N"), flag).otherwise("OTHER").alias("athlete")).distinct()
    found = stays(students, read_table(spark, tables_dir, "enrollments"), read_table(spark, tables_dir, "degrees"))
    table = life_table(found.join(flags, "student_id"), "athlete")
    return table.crossJoin(F.broadcast(log_rank(table, "athlete", "Y", "N")))


# Reference SQL (DuckDB dialect). ------------------------------------------

TIME_TO_DEPARTURE_SQL = f"""
WITH reg AS (SELECT DISTINCT student_id, {regular_seq_sql('term')} AS seq FROM enrollments
             WHERE {counting_sql('registered_flag')} AND {regular_seq_sql('term')} IS NOT NULL AND student_id IS NOT NULL),
first_term AS (SELECT student_id, min({term_seq_sql('entry_term')}) AS q FROM students GROUP BY student_id),
entry AS (SELECT student_id, q // 3 * 2 + CASE q % 3 WHEN 0 THEN 0 ELSE 1 END AS t0 FROM first_term WHERE q % 3 <> 1),
stay AS (SELECT e.student_id, t0, (SELECT min(m) FROM range(4000, 4400) r(m) WHERE m > t0
                AND NOT EXISTS (SELECT 1 FROM reg x WHERE x.student_id = e.student_id AND x.seq = m)) AS missed
         FROM entry e WHERE EXISTS (SELECT 1 FROM reg x WHERE x.student_id = e.student_id AND x.seq = t0)),
run AS (SELECT s.student_id, missed - t0 AS terms, missed <= (SELECT max(seq) FROM reg) AND NOT EXISTS (
               SELECT 1 FROM degrees d WHERE d.student_id = s.student_id
               AND {term_seq_sql('d.grad_term')} < missed // 2 * 3 + missed % 2 * 2) AS gone FROM stay s),
flag AS (SELECT DISTINCT student_id, CASE WHEN upper(regexp_replace(athlete_flag, '^\\s+|\\s+$', '', 'g')) IN ('Y', 'N')
                THEN upper(regexp_replace(athlete_flag, '^\\s+|\\s+$', '', 'g')) ELSE 'OTHER' END AS athlete FROM students),
r AS (SELECT athlete, terms, gone FROM run JOIN flag USING (student_id)),
t AS (SELECT a.athlete, k.terms, (SELECT count(*) FROM r WHERE r.athlete = a.athlete AND r.terms >= k.terms) AS at_risk,
             (SELECT count(*) FROM r WHERE r.athlete = a.athlete AND r.terms = k.terms AND gone) AS departed,
             (SELECT count(*) FROM r WHERE r.athlete = a.athlete AND r.terms = k.terms AND NOT gone) AS censored
      FROM (SELECT athlete, max(terms) AS longest FROM r GROUP BY athlete) a, range(1, 400) k(terms) WHERE k.terms <= a.longest),
b AS (SELECT terms, sum(at_risk) AS n, sum(departed) AS d, sum(CASE WHEN athlete = 'Y' THEN at_risk ELSE 0 END) AS n1,
             sum(CASE WHEN athlete = 'Y' THEN departed ELSE 0 END) AS d1 FROM t WHERE athlete IN ('Y', 'N') GROUP BY terms),
x AS (SELECT sum(d1 - d * n1 / n) AS off, sum(CASE WHEN n > 1 THEN n1 * (n - n1) * d * (n - d) / (n * n * (n - 1.0)) ELSE 0 END) AS v FROM b)
SELECT athlete, CAST(terms AS INT) AS terms, at_risk, departed, censored,
       product(1 - departed / at_risk) OVER (PARTITION BY athlete ORDER BY terms) AS survival,
       CASE WHEN v > 0 THEN off * off / v END AS logrank_chi2 FROM t, x
"""
