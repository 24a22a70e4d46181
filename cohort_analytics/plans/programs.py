"""Fall-to-spring losses by academic program, discipline, athlete flag and state.

The population comes from registrations: everyone registered in a fall whose
following spring also has records, lost when not registered in that spring.
Programs come from the latest declaration up to that fall.  Each input is
reduced to distinct rows per student before it is joined, so an id with very
many records costs a few rows.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_analytics.functions import classify_keywords, is_missing, normalize_text, strip, term_seq
from cohort_analytics.plans.roster import DISCIPLINE_SQL, NORM_TITLE_SQL
from cohort_analytics.plans.sqltext import MISSING_SQL_LIST, term_seq_sql
from cohort_analytics.sources import read_table

CUBE = ("discipline", "athlete", "state")


def complete_falls(enrollments: DataFrame) -> DataFrame:
    """Years (fall) with records of both 'Fall <fall>' and the spring after: at
    most one row per four-digit year."""
    is_fall = F.col("term").startswith("Fall")
    return (enrollments.filter(F.col("term").rlike(r"^(Fall|Spring) [0-9]{4}\z"))
            .groupBy((F.substring("term", -4, 4).cast("int") - F.when(is_fall, 0).otherwise(1)).alias("fall"))
            .agg(F.bool_or(is_fall).alias("f"), F.bool_or(~is_fall).alias("s")).filter("f and s").select("fall"))


def fall_registrants(enrollments: DataFrame) -> DataFrame:
    """Distinct (student_id, fall) registered in 'Fall <fall>', and whether they
    were lost: not registered in the spring after.

    Only falls with records of both terms count.  Terms and flags are compared
    exactly.
    """
    is_fall = F.col("term").startswith("Fall")
    rows = (enrollments.filter(F.col("term").rlike(r"^(Fall|Spring) [0-9]{4}\z"))
            .select("student_id", is_fall.alias("is_fall"), (F.col("registered_flag") == "Y").alias("registered"),
                    (F.substring("term", -4, 4).cast("int") - F.when(is_fall, 0).otherwise(1)).alias("fall")))
    seen = (rows.filter(F.col("registered") & F.col("student_id").isNotNull()).groupBy("student_id", "fall")
            .agg(F.bool_or("is_fall").alias("came"), F.bool_and("is_fall").alias("lost")))
    return seen.filter("came").join(F.broadcast(complete_falls(enrollments)), "fall").select("student_id", "fall", "lost")


def with_programs(registrants: DataFrame, declarations: DataFrame) -> DataFrame:
    """``registrants`` with their ``program``: the normalised title of the latest
    declaration up to that fall, NULL without one.

    A student who declared several titles in that term has a row for each.
    """
    title = F.when(~is_missing(F.col("program_title")), normalize_text(F.col("program_title")))
    declared = (declarations.select("student_id", term_seq(F.col("declared_term")).alias("declared"),
                                    title.alias("program"))
                .filter(F.col("student_id").isNotNull() & F.col("declared").isNotNull()).distinct())
    # A declaration holds until the student's next one.  Finding that term and
    # joining both go by student, so the rows are shuffled once for the two.
    later = Window.partitionBy("student_id").orderBy(F.desc("declared")).rangeBetween(Window.unboundedPreceding, -1)
    held = declared.withColumn("until", F.min("declared").over(later)).withColumnRenamed("student_id", "_declarer")
    end_of_fall = F.col("fall") * 3 + 2
    holds = (F.col("declared") <= end_of_fall) & (F.col("until").isNull() | (F.col("until") > end_of_fall))
    return (registrants.join(held, (F.col("student_id") == F.col("_declarer")) & holds, "left")
            .select(*registrants.columns, "program"))


def fall_term() -> Column:
    """The label of the column ``fall``."""
    return F.concat(F.lit("Fall "), F.lpad(F.col("fall").cast("string"), 4, "0"))


def program_rates(enrollments: DataFrame, declarations: DataFrame, roster: DataFrame) -> DataFrame:
    """Per fall and program: students, lost, and how many the roster lists."""
    listed = roster.select(F.col("STUDENT_ID").alias("student_id"), F.col("TERM_LOST").alias("fall_term"),
                           F.lit(True).alias("listed")).distinct()
    students = with_programs(fall_registrants(enrollments), declarations).withColumn("fall_term", fall_term())
    return (students.join(listed, ["student_id", "fall_term"], "left").groupBy("fall_term", "program")
            .agg(F.count(F.lit(1)).alias("students"), F.count_if("lost").alias("lost"),
                 (F.count_if("lost") / F.count(F.lit(1))).alias("loss_rate"),
                 F.count("listed").alias("listed"),
                 F.count_if(F.col("listed") & F.col("lost")).alias("listed_lost")))


def retention_cube(students: DataFrame, enrollments: DataFrame, declarations: DataFrame) -> DataFrame:
    """Enrolled, retained and lost students per fall for every combination of
    discipline, athlete flag and state and all their subtotals.

    NULL in one of the three stands for all its values.  Every row counts
    distinct students, so a student with several programs or records is
    counted once in each.
    """
    flag, home = F.upper(strip(F.col("athlete_flag"))), F.upper(strip(F.col("state_residence")))
    traits = students.filter(F.col("student_id").isNotNull()).select(
        "student_id", F.when(flag.isin("Y", "N"), flag).otherwise("OTHER").alias("athlete"),
        F.when(home != "", home).otherwise("NA").alias("state")).distinct()
    rows = (with_programs(fall_registrants(enrollments), declarations).join(traits, "student_id", "left")
            .select("student_id", "fall", "lost", classify_keywords(F.col("program")).alias("discipline"),
                    F.coalesce("athlete", F.lit("OTHER")).alias("athlete"),
                    F.coalesce("state", F.lit("NA")).alias("state")))
    # One row per student and fall holds all its combinations, so that the
    # subtotals of each are told apart within the row.
    combinations = rows.groupBy("student_id", "fall", "lost").agg(F.collect_set(F.struct(*CUBE)).alias("own"))
    groupings = F.array_distinct(F.flatten(F.transform("own", lambda row: F.array(*[
        F.struct(*[(row[c] if keep else F.lit(None).cast("string")).alias(c) for c, keep in zip(CUBE, kept)])
        for kept in product((True, False), repeat=len(CUBE))]))))
    cells = combinations.select("fall", "lost", F.explode(groupings).alias("g"))
    enrolled, lost = F.count(F.lit(1)), F.count_if("lost")
    return (cells.groupBy(fall_term().alias("fall_term"), *[F.col(f"g.{c}").alias(c) for c in CUBE])
            .agg(enrolled.alias("enrolled"), (enrolled - lost).alias("retained"), lost.alias("lost"),
                 (lost / enrolled).alias("loss_rate")))


# Jobs ---------------------------------------------------------------------

def program_attrition_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss rate per program from registrations, beside the roster's losses."""
    return program_rates(*[read_table(spark, tables_dir, t) for t in ("enrollments", "student_programs", "loss_roster")])


def fall_retention_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fall enrollment, retention and loss with all subtotals."""
    return retention_cube(*[read_table(spark, tables_dir, t) for t in ("students", "enrollments", "student_programs")])


# Reference SQL (DuckDB dialect). ------------------------------------------

_STUDENT_PROGRAMS_SQL = f"""
falls AS (SELECT DISTINCT term AS fall_term, CAST(right(term, 4) AS INT) AS y FROM enrollments a
          WHERE regexp_full_match(term, 'Fall [0-9]{{4}}')
            AND EXISTS (SELECT 1 FROM enrollments b WHERE b.term = 'Spring ' || (CAST(right(a.term, 4) AS INT) + 1))),
reg AS (SELECT DISTINCT f.fall_term, f.y, e.student_id, e.student_id NOT IN (
               SELECT s.student_id FROM enrollments s WHERE s.student_id IS NOT NULL AND s.registered_flag = 'Y'
                 AND s.term = 'Spring ' || (f.y + 1)) AS lost
        FROM enrollments e JOIN falls f ON e.term = f.fall_term
        WHERE e.registered_flag = 'Y' AND e.student_id IS NOT NULL),
dec AS (SELECT student_id, {term_seq_sql('declared_term')} AS seq,
               CASE WHEN program_title IN ({MISSING_SQL_LIST}) THEN NULL
                    ELSE {NORM_TITLE_SQL.format(t='program_title')} END AS program
        FROM student_programs WHERE {term_seq_sql('declared_term')} IS NOT NULL),
prog AS (SELECT DISTINCT r.*, d.program FROM reg r LEFT JOIN dec d ON d.student_id = r.student_id AND d.seq = (
           SELECT max(x.seq) FROM dec x WHERE x.student_id = r.student_id AND x.seq <= r.y * 3 + 2))"""

PROGRAM_ATTRITION_RATES_SQL = f"""
WITH {_STUDENT_PROGRAMS_SQL},
m AS (SELECT p.*, EXISTS (SELECT 1 FROM loss_roster l WHERE l.STUDENT_ID = p.student_id
                          AND l.TERM_LOST = p.fall_term) AS listed FROM prog p)
SELECT fall_term, program, count(*) AS students, count(*) FILTER (WHERE lost) AS lost,
       count(*) FILTER (WHERE lost) / count(*) AS loss_rate, count(*) FILTER (WHERE listed) AS listed,
       count(*) FILTER (WHERE listed AND lost) AS listed_lost
FROM m GROUP BY fall_term, program
"""

FALL_RETENTION_CUBE_SQL = f"""
WITH {_STUDENT_PROGRAMS_SQL},
s AS (SELECT student_id, upper(regexp_replace(athlete_flag, '^\\s+|\\s+$', '', 'g')) AS a,
             upper(regexp_replace(state_residence, '^\\s+|\\s+$', '', 'g')) AS h FROM students),
j AS (SELECT p.fall_term, p.student_id, p.lost, {DISCIPLINE_SQL.format(t='p.program')} AS discipline,
             CASE WHEN s.a IN ('Y', 'N') THEN s.a ELSE 'OTHER' END AS athlete,
             COALESCE(NULLIF(s.h, ''), 'NA') AS state
      FROM prog p LEFT JOIN s ON s.student_id = p.student_id),
c AS (SELECT fall_term, discipline, athlete, state, count(DISTINCT student_id) AS enrolled,
             count(DISTINCT CASE WHEN lost THEN student_id END) AS lost
      FROM j GROUP BY GROUPING SETS (
        (fall_term, discipline, athlete, state), (fall_term, discipline, athlete), (fall_term, discipline, state),
        (fall_term, athlete, state), (fall_term, discipline), (fall_term, athlete), (fall_term, state), (fall_term)))
SELECT fall_term, discipline, athlete, state, enrolled, enrolled - lost AS retained, lost, lost / enrolled AS loss_rate
FROM c
"""
