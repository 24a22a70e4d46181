"""Fall-to-spring losses as they were known on past dates.

Registrations are corrected and arrive late.  Each version of one holds from
when it was recorded until the next version, so the figures of a date come from
the versions that held then.  A row's dates are kept as the bits of a number,
which a student's rows combine by OR: every student costs one row per fall,
however many dates are reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_analytics.plans.programs import complete_falls, fall_term
from cohort_analytics.sources import read_table

#: Report dates of a fall: the first of each month from January after it.
REPORTS = 13


def _report_date(k) -> F.Column:
    return F.add_months(F.make_date(F.col("fall") + 1, F.lit(1), F.lit(1)), k)


def _month(time: F.Column) -> F.Column:
    """Months from the first report date of ``fall`` to the start of the month of ``time``."""
    return (F.year(time) - F.col("fall") - 1) * 12 + F.month(time) - 1


def known_on_reports(enrollments: DataFrame) -> DataFrame:
    """Distinct (student_id, fall) with a registration that was ever known for
    'Fall <fall>' or the spring after, and on which report dates each was known.

    Bit k of ``in_fall`` and ``in_spring`` stands for report date k, the last bit
    for what is known today.
    """
    # Rows that count nowhere still end earlier versions, so they only lose their texts.
    is_fall = F.col("term").startswith("Fall")
    counts = F.col("student_id").isNotNull() & (F.col("registered_flag") == "Y") & F.col("term").rlike(r"^(Fall|Spring) [0-9]{4}\z")
    year = F.substring("term", -4, 4).cast("int") - F.when(is_fall, 0).otherwise(1)
    versions = (enrollments.filter(F.col("enrollment_id").isNotNull())
                .select("enrollment_id", F.col("recorded_at").cast("timestamp_ntz").alias("known"),
                        F.when(counts, F.col("student_id")).alias("student_id"), F.when(counts, year).alias("fall"), is_fall.alias("is_fall")))
    # The first later time: rows tied for a time all hold until then.
    until = F.expr("""min(known) OVER (PARTITION BY enrollment_id ORDER BY known DESC
                      RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)""")
    held = versions.withColumn("until", until).filter(F.col("student_id").isNotNull())
    # A version holds on the report dates after its own month, up to the month in which it ends.
    first = F.greatest(F.coalesce(_month(F.col("known")) + 1, F.lit(REPORTS)), F.lit(0))
    end = F.greatest(F.least(F.coalesce(_month(F.col("until")) + 1, F.lit(REPORTS)), F.lit(REPORTS)), first)
    below_first, below_end = (F.call_function("shiftleft", F.lit(1), k) for k in (first, end))
    bits = (F.when(F.col("until").isNull(), F.lit(1 << REPORTS)).otherwise(0)
            + F.when(first < REPORTS, below_end - below_first).otherwise(0))
    return held.groupBy("student_id", "fall").agg(*[
        F.coalesce(F.bit_or(F.when(which, bits)), F.lit(0)).alias(name) for name, which in (("in_fall", F.col("is_fall")), ("in_spring", ~F.col("is_fall")))])


def losses_by_report(students: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Registered and lost fall entrants as each report date knew them, and how
    many of those lost still are by all records."""
    entrants = (students.filter(F.col("student_id").isNotNull() & F.col("entry_term").rlike(r"^Fall [0-9]{4}\z"))
                .select("student_id", F.substring("entry_term", -4, 4).cast("int").alias("fall")).distinct())
    seen = entrants.join(known_on_reports(enrollments), ["student_id", "fall"])

    def bit(name: str, k: int) -> F.Column:
        return F.col(name).bitwiseAND(1 << k) != 0

    def lost(k: int) -> F.Column:
        return bit("in_fall", k) & ~bit("in_spring", k)

    counts = F.array(*[F.struct(F.count_if(bit("in_fall", k)).alias("registered"), F.count_if(lost(k)).alias("lost"),
                                F.count_if(lost(k) & lost(REPORTS)).alias("still_lost")) for k in range(REPORTS)])
    # One row per fall.
    found = complete_falls(enrollments).join(seen.groupBy("fall").agg(counts.alias("reports")), "fall", "left")
    rows = (found.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(REPORTS - 1)))).withColumn("report", F.get("reports", F.col("k"))))
    registered, gone, still = (F.coalesce(F.col("report")[c], F.lit(0)) for c in ("registered", "lost", "still_lost"))
    return rows.select(fall_term().alias("fall_term"),
                       _report_date(F.col("k")).alias("report_date"), registered.alias("registered"), gone.alias("lost"),
                       F.when(registered > 0, gone / registered).alias("loss_rate"), still.alias("still_lost"))


def attrition_by_report_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss figures of every fall as reported month by month."""
    return losses_by_report(read_table(spark, tables_dir, "students"), read_table(spark, tables_dir, "enrollments"))


# Reference SQL (DuckDB dialect). ------------------------------------------

ATTRITION_BY_REPORT_DATE_SQL = """
WITH falls AS (SELECT DISTINCT term AS fall_term, CAST(right(term, 4) AS INT) AS y FROM enrollments a
               WHERE regexp_full_match(term, 'Fall [0-9]{4}')
                 AND EXISTS (SELECT 1 FROM enrollments b WHERE b.term = 'Spring ' || (CAST(right(a.term, 4) AS INT) + 1))),
dates AS (SELECT fall_term, y, CAST(make_date(y + 1, 1, 1) + to_months(k) AS DATE) AS report_date
          FROM falls, range(13) r(k) UNION ALL SELECT fall_term, y, NULL FROM falls),
e AS (SELECT * FROM enrollments WHERE enrollment_id IS NOT NULL),
latest AS (SELECT d.report_date, e.enrollment_id, max(e.recorded_at) AS recorded_at
           FROM (SELECT DISTINCT report_date FROM dates) d JOIN e ON d.report_date IS NULL OR e.recorded_at < d.report_date
           GROUP BY ALL),
known AS (SELECT DISTINCT l.report_date, e.student_id, e.term FROM latest l JOIN e USING (enrollment_id, recorded_at)
          WHERE e.registered_flag = 'Y'),
p AS (SELECT DISTINCT d.*, s.student_id,
             EXISTS (SELECT 1 FROM known k WHERE k.student_id = s.student_id AND k.term = 'Spring ' || (d.y + 1)
                     AND k.report_date IS NOT DISTINCT FROM d.report_date) AS back
      FROM dates d JOIN students s ON s.entry_term = d.fall_term JOIN known k ON k.student_id = s.student_id
       AND k.term = d.fall_term AND k.report_date IS NOT DISTINCT FROM d.report_date),
c AS (SELECT p.fall_term, p.report_date, count(*) AS registered, count(*) FILTER (WHERE NOT back) AS lost,
             count(*) FILTER (WHERE NOT back AND EXISTS (SELECT 1 FROM p q WHERE q.report_date IS NULL AND NOT q.back
               AND q.fall_term = p.fall_term AND q.student_id = p.student_id)) AS still_lost
      FROM p WHERE report_date IS NOT NULL GROUP BY ALL)
SELECT d.fall_term, d.report_date, COALESCE(registered, 0) AS registered, COALESCE(lost, 0) AS lost,
       lost / registered AS loss_rate, COALESCE(still_lost, 0) AS still_lost
FROM dates d LEFT JOIN c USING (fall_term, report_date) WHERE d.report_date IS NOT NULL
"""
