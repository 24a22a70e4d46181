"""Fall-to-spring attrition: who registered in their first fall but not the next spring.

The rule, over the raw student-record extracts (exact text comparisons):
a students row ``s`` and an enrollments row ``f`` pair up when ``s`` entered
in the fall term, ``f`` is that student's registration (flag 'Y') in the fall
term, and the student has no registration flagged 'Y' in the following
spring.  Repeats multiply on purpose: two qualifying fall rows or two copies
of a student give two rows.  A spring row flagged 'N' or NULL is no return.

Plan shape: an inner join of entrants to their fall registrations and a
``left_anti`` join against the distinct spring returners.  The returners are
reduced to distinct ids before the shuffle, which also collapses hot ids (a
placeholder student may hold a large share of all registrations); AQE splits
any skewed partition left in the inner join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_analytics.functions import concat_name, integral_value
from cohort_analytics.session import data_tag, job_dir, shared_dir
from cohort_analytics.sources import export_once, read_table
from cohort_analytics.sources.sql import sql_over_tables

FALL = "Fall 2025"
SPRING = "Spring 2026"

ATTRITION_COLUMNS = ["student_id", "full_name", "state_residence", "athlete_flag", "credits_enrolled"]


def _attrition_row() -> list:
    """Output columns over a join of students aliased ``s`` and registrations ``f``."""
    return [
        F.col("s.student_id").alias("student_id"),
        concat_name(F.col("s.first_name"), F.col("s.last_name")).alias("full_name"),
        F.col("s.state_residence").alias("state_residence"),
        F.col("s.athlete_flag").alias("athlete_flag"),
        integral_value(F.col("f.credits_enrolled")).alias("credits_enrolled"),
    ]


def attrition_list(students: DataFrame, enrollments: DataFrame,
                   fall: str = FALL, spring: str = SPRING) -> DataFrame:
    """Fall entrants registered in ``fall`` with no registration in ``spring``.

    Entrants who stayed away are saved before their registrations are joined:
    both sides of that join then come straight from a shuffle, so adaptive
    execution can split an id with very many registrations.
    """
    shared_dir(students.sparkSession)
    s = students.filter(F.col("entry_term") == F.lit(fall)).alias("s")
    f = enrollments.filter(
        (F.col("term") == F.lit(fall)) & (F.col("registered_flag") == "Y")
    ).select("student_id", "credits_enrolled").alias("f")
    returned = enrollments.filter(
        (F.col("term") == F.lit(spring)) & (F.col("registered_flag") == "Y")
    ).select("student_id").distinct()
    away = s.join(returned, "student_id", "left_anti").checkpoint().alias("s")
    joined = away.join(f, F.col("s.student_id") == F.col("f.student_id"), "inner")
    return joined.select(*_attrition_row())


def _year_of(c):
    return F.substring(c, -4, 4).cast("int")


def attrition_all_falls(students: DataFrame, enrollments: DataFrame) -> DataFrame:
    """:func:`attrition_list` for every fall 'Fall Y' whose spring 'Spring Y+1'
    has records, in one job, with a ``fall_term`` column."""
    shared_dir(students.sparkSession)
    fall_re = r"^Fall [0-9]{4}$"
    spring_re = r"^Spring [0-9]{4}$"
    # Fall years whose following spring occurs; at most one row per 4-digit year.
    springs = (enrollments.filter(F.col("term").rlike(spring_re))
               .select((_year_of(F.col("term")) - 1).alias("fall_year")).distinct())
    s = (students.filter(F.col("entry_term").rlike(fall_re))
         .withColumn("fall_year", _year_of(F.col("entry_term")))
         .join(F.broadcast(springs), "fall_year", "left_semi")
         .alias("s"))
    f = (enrollments.filter(F.col("term").rlike(fall_re) & (F.col("registered_flag") == "Y"))
         .select("student_id", "credits_enrolled", F.col("term").alias("fall_term"),
                 _year_of(F.col("term")).alias("fall_year")))
    returned = (enrollments.filter(F.col("term").rlike(spring_re) & (F.col("registered_flag") == "Y"))
                .select("student_id", (_year_of(F.col("term")) - 1).alias("fall_year"))
                .distinct())
    away = s.join(returned, ["student_id", "fall_year"], "left_anti").checkpoint().alias("s")
    joined = away.join(f.alias("f"), (F.col("s.student_id") == F.col("f.student_id"))
                    & (F.col("s.entry_term") == F.col("f.fall_term")), "inner")
    return joined.select(*_attrition_row(), F.col("f.fall_term").alias("fall_term"))


def exclude_graduates(attrition: DataFrame, degrees: DataFrame) -> DataFrame:
    """Drop attrition rows whose student holds any degree record."""
    graduates = degrees.filter(F.col("student_id").isNotNull()).select("student_id").distinct()
    return attrition.join(graduates, "student_id", "left_anti")


# Jobs ---------------------------------------------------------------------

def term_attrition(spark: SparkSession, tables_dir: str,
                   fall: str = FALL, spring: str = SPRING,
                   export_path: str | None = None) -> DataFrame:
    """Attrition list for one fall/spring pair, exported as headered CSV."""
    result = attrition_list(read_table(spark, tables_dir, "students"),
                            read_table(spark, tables_dir, "enrollments"), fall, spring)
    return export_once(result, export_path or job_dir(spark, "term_attrition", data_tag(tables_dir), "export"))


def term_attrition_all_falls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attrition lists of every fall cohort with a following spring, in one job."""
    return attrition_all_falls(read_table(spark, tables_dir, "students"),
                               read_table(spark, tables_dir, "enrollments"))


def attrition_excluding_graduates(spark: SparkSession, tables_dir: str,
                                  fall: str = FALL, spring: str = SPRING) -> DataFrame:
    """Attrition list without students holding a degree record."""
    base = attrition_list(read_table(spark, tables_dir, "students"),
                          read_table(spark, tables_dir, "enrollments"), fall, spring)
    return exclude_graduates(base, read_table(spark, tables_dir, "degrees"))


# The same attrition rule as SQL text with parameters, as a records database
# would run it.  Catalyst turns NOT EXISTS into a left anti join.  Backslashes
# are doubled because Spark SQL string literals process escapes.
AWAY_SPARK_SQL = """
SELECT * FROM {students} s
WHERE s.entry_term = :fall
  AND NOT EXISTS (SELECT 1 FROM {enrollments} r
                  WHERE r.student_id = s.student_id AND r.term = :spring
                    AND r.registered_flag = 'Y')
"""
ATTRITION_SPARK_SQL = r"""
SELECT s.student_id, concat(s.first_name, ' ', s.last_name) AS full_name,
       s.state_residence, s.athlete_flag,
       CASE WHEN f.credits_enrolled RLIKE '^\\s*[+-]?[0-9]+(\\.0*)?\\s*$'
            THEN CAST(regexp_extract(f.credits_enrolled, '^\\s*([+-]?[0-9]+)', 1) AS BIGINT)
       END AS credits_enrolled
FROM {away} s
JOIN {enrollments} f
  ON f.student_id = s.student_id AND f.term = :fall AND f.registered_flag = 'Y'
"""


def attrition_list_sql(students: DataFrame, enrollments: DataFrame, fall: str = FALL, spring: str = SPRING) -> DataFrame:
    """The attrition list from SQL text.

    As in :func:`attrition_list`, entrants who stayed away are saved first, so
    that an id with very many registrations can be split.
    """
    spark = students.sparkSession
    shared_dir(spark)
    away = sql_over_tables(spark, AWAY_SPARK_SQL, {"students": students, "enrollments": enrollments},
                           {"fall": fall, "spring": spring}).checkpoint()
    return sql_over_tables(spark, ATTRITION_SPARK_SQL, {"away": away, "enrollments": enrollments}, {"fall": fall})


def term_attrition_sql(spark: SparkSession, tables_dir: str,
                       fall: str = FALL, spring: str = SPRING) -> DataFrame:
    """The attrition list from SQL text over the extracts."""
    return attrition_list_sql(read_table(spark, tables_dir, "students"), read_table(spark, tables_dir, "enrollments"), fall, spring)


# Reference SQL (DuckDB dialect) stating what the jobs above return. ---------

_CREDITS_SQL = (
    "CASE WHEN regexp_matches(f.credits_enrolled, '^\\s*[+-]?[0-9]+(\\.0*)?\\s*$') "
    "THEN TRY_CAST(regexp_extract(f.credits_enrolled, '^\\s*([+-]?[0-9]+)', 1) AS BIGINT) END"
)

TERM_ATTRITION_SQL = f"""
SELECT s.student_id, s.first_name || ' ' || s.last_name AS full_name,
       s.state_residence, s.athlete_flag, {_CREDITS_SQL} AS credits_enrolled
FROM students s
JOIN enrollments f
  ON f.student_id = s.student_id AND f.term = 'Fall 2025' AND f.registered_flag = 'Y'
WHERE s.entry_term = 'Fall 2025'
  AND NOT EXISTS (SELECT 1 FROM enrollments r
                  WHERE r.student_id = s.student_id AND r.term = 'Spring 2026'
                    AND r.registered_flag = 'Y')
"""

TERM_ATTRITION_ALL_FALLS_SQL = f"""
SELECT s.student_id, s.first_name || ' ' || s.last_name AS full_name,
       s.state_residence, s.athlete_flag, {_CREDITS_SQL} AS credits_enrolled,
       f.term AS fall_term
FROM students s
JOIN enrollments f
  ON f.student_id = s.student_id AND f.term = s.entry_term AND f.registered_flag = 'Y'
WHERE regexp_matches(s.entry_term, '^Fall [0-9]{{4}}$')
  AND EXISTS (SELECT 1 FROM enrollments sp
              WHERE sp.term = 'Spring ' || CAST(CAST(right(s.entry_term, 4) AS INT) + 1 AS VARCHAR))
  AND NOT EXISTS (SELECT 1 FROM enrollments r
                  WHERE r.student_id = s.student_id AND r.registered_flag = 'Y'
                    AND r.term = 'Spring ' || CAST(CAST(right(s.entry_term, 4) AS INT) + 1 AS VARCHAR))
"""

ATTRITION_EXCLUDING_GRADUATES_SQL = f"""
SELECT * FROM ({TERM_ATTRITION_SQL}) a
WHERE NOT EXISTS (SELECT 1 FROM degrees d WHERE d.student_id = a.student_id)
"""
