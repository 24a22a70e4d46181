"""Student-record tables: validation, loading, quarantine and current state.

The three record extracts (students, enrollments, degrees) are checked
against declared keys, required columns, flag domains, references and the
integer type of credits.  A validated load writes all three tables as one
new version only when every check passes, so a bad extract never replaces
good tables and a load that stops part-way leaves the previous tables
readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_analytics.functions import (
    integral_value,
    is_integral,
    normalize_missing,
)
from cohort_analytics.operators.constraints import (
    conform_integers,
    domain_violations,
    duplicate_keys,
    null_violations,
    orphan_count,
    orphan_rows,
    union_all,
)
from cohort_analytics.operators.dedupe import latest_per_key
from cohort_analytics.plans.sqltext import INTEGRAL_RE, integral_sql, null_if_missing_sql
from cohort_analytics.session import data_tag, job_dir, shared_dir
from cohort_analytics.sources import read_table
from cohort_analytics.sources.versioned import (
    read_latest,
    read_table_set,
    write_table_set,
    write_version,
)

KEYS = {"students": "student_id", "enrollments": "enrollment_id", "degrees": "degree_id"}
REQUIRED = {
    "students": ["first_name", "last_name", "entry_term"],
    "enrollments": ["student_id", "term"],
    "degrees": ["student_id"],
}
FLAGS = {"students": "athlete_flag", "enrollments": "registered_flag"}
REFERENCING = ("enrollments", "degrees")
# Loaded enrollments are partitioned by term text, so term filters prune files.
PARTITIONS = {"enrollments": ["term"]}
ENROLLMENT_COLUMNS = ["enrollment_id", "student_id", "term", "credits_enrolled",
                      "registered_flag", "recorded_at"]


class ValidationFailed(RuntimeError):
    """Raised when a load finds violations; ``report`` holds the counts."""

    def __init__(self, report: list[tuple[str, str, int]]):
        self.report = report
        bad = ", ".join(f"{t}.{r}={n}" for t, r, n in report if n)
        super().__init__(f"validation failed: {bad}")


def read_records(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, tables_dir, t) for t in KEYS}


def violation_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rule, violations) for every rule of every table (11 rows).

    Text NULL, '' and missing tokens count as NULL.  Each table is scanned by
    one aggregation; references are checked on per-id counts.
    """
    norm = {t: normalize_missing(df) for t, df in tables.items()}
    parts = []
    for table, df in norm.items():
        key = F.col(KEYS[table])
        aggs = [
            (F.count(key) - F.count_distinct(key)).alias("primary_key"),
            F.count_if(F.array_contains(F.array(*[F.col(c).isNull() for c in REQUIRED[table]]),
                                        True)).alias("not_null"),
        ]
        rules = ["primary_key", "not_null"]
        if table in FLAGS:
            flag = F.col(FLAGS[table])
            aggs.append(F.count_if(flag.isNotNull() & ~flag.isin("Y", "N")).alias("domain"))
            rules.append("domain")
        if table == "enrollments":
            credits = F.col("credits_enrolled")
            aggs.append(F.count_if(credits.isNotNull() & ~is_integral(credits)).alias("integer_type"))
            rules.append("integer_type")
        wide = df.agg(*aggs)
        stacked = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("violations"))
                            for r in rules])
        parts.append(wide.select(F.explode(stacked).alias("x")).select(
            F.lit(table).alias("table_name"), "x.rule", "x.violations"))
    for table in REFERENCING:
        parts.append(orphan_count(norm[table], norm["students"], "student_id", "student_id").select(
            F.lit(table).alias("table_name"), F.lit("foreign_key").alias("rule"), "violations"))
    return union_all(parts)


def conformed(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Tables as stored after a load: missing text NULL, credits as long."""
    out = {t: normalize_missing(df) for t, df in tables.items()}
    out["enrollments"] = out["enrollments"].withColumn(
        "credits_enrolled", integral_value(F.col("credits_enrolled")))
    return out


def load_validated(tables: dict[str, DataFrame], root: str) -> list[tuple[str, str, int]]:
    """Validate all tables; write them as one new version only if all pass.

    Returns the report; raises :class:`ValidationFailed` (writing nothing)
    when any count is above 0.
    """
    report = [(r.table_name, r.rule, int(r.violations)) for r in violation_counts(tables).collect()]
    if any(n for _, _, n in report):
        raise ValidationFailed(report)
    write_table_set(conformed(tables), root, partition_by=PARTITIONS)
    return report


def quarantine(enrollments: DataFrame, students: DataFrame) -> DataFrame:
    """Every enrollment row with status 'clean' or 'quarantined' and the first
    rule it breaks."""
    # Saved, so that the join below can split an id with very many rows.
    shared_dir(students.sparkSession)
    known = (students.filter(F.col("student_id").isNotNull())
             .select(F.col("student_id").alias("_known")).distinct().checkpoint()
             .withColumn("_k", F.lit(True)))
    # Joined before the columns are normalised, so that rows are sorted without the
    # normalised copies.  A missing-value marker that is known is missing all the same.
    j = enrollments.select(*ENROLLMENT_COLUMNS).join(known, F.col("student_id") == F.col("_known"), "left")
    j = j.select(*ENROLLMENT_COLUMNS, "_k", *[F.col(c).alias(f"_{c}") for c in ENROLLMENT_COLUMNS])
    j = normalize_missing(j, [f"_{c}" for c in ENROLLMENT_COLUMNS if c != "recorded_at"])
    reason = (
        F.when(F.col("_enrollment_id").isNull(), "missing_id")
        .when(F.col("_student_id").isNull() | F.col("_term").isNull(), "missing_value")
        .when(F.col("_k").isNull(), "unknown_student")
        .when(F.col("_registered_flag").isNotNull() & ~F.col("_registered_flag").isin("Y", "N"), "bad_flag")
        .when(F.col("_credits_enrolled").isNotNull() & ~is_integral(F.col("_credits_enrolled")), "bad_credits")
    )
    return j.select(*ENROLLMENT_COLUMNS,
                    F.when(reason.isNull(), "clean").otherwise("quarantined").alias("status"),
                    reason.alias("reason"))


def upsert_latest(current: DataFrame | None, incoming: DataFrame, key: str, order: str) -> DataFrame:
    """Merge ``incoming`` into ``current``: new keys are inserted and a row is
    replaced only by one with a later ``order``."""
    inc = incoming.select(*incoming.columns, F.lit(0).alias("_from_current"))
    if current is not None:
        cur = current.select(*incoming.columns, F.lit(1).alias("_from_current"))
        inc = cur.unionByName(inc)
    return latest_per_key(inc, key, order, prefer="_from_current")


# Jobs ---------------------------------------------------------------------

def validated_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Violation counts per table and rule; the tables are loaded only when
    every count is 0 (the report is returned either way)."""
    target = root or job_dir(spark, "records", data_tag(tables_dir))
    try:
        report = load_validated(read_records(spark, tables_dir), target)
    except ValidationFailed as failed:
        report = failed.report
    return spark.createDataFrame(report, "table_name string, rule string, violations long")


def loaded_records(spark: SparkSession, root: str) -> dict[str, DataFrame] | None:
    """The latest validated load below ``root``."""
    return read_table_set(spark, root)


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_records(spark, tables_dir)
    return union_all([duplicate_keys(t[n], n, KEYS[n]) for n in KEYS])


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_records(spark, tables_dir)
    return union_all([null_violations(t[n], n, KEYS[n], REQUIRED[n]) for n in KEYS])


def check_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_records(spark, tables_dir)
    return union_all([domain_violations(t[n], n, KEYS[n], FLAGS[n]) for n in FLAGS])


def check_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_records(spark, tables_dir)
    return union_all([orphan_rows(t[n], t["students"], n, KEYS[n], "student_id", "student_id")
                      for n in REFERENCING])


def conform_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform_integers(read_table(spark, tables_dir, "enrollments"), "enrollment_id",
                            "credits_enrolled")


def enrollment_quarantine(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Classify every enrollment row and write two tables as one new version:
    ``clean`` with the columns of enrollments, and ``quarantined`` with the
    reason besides.  Returns the rows of both."""
    target = out or job_dir(spark, "quarantine", data_tag(tables_dir))
    rows = quarantine(read_table(spark, tables_dir, "enrollments"), read_table(spark, tables_dir, "students"))
    write_table_set({"clean": rows.filter("status = 'clean'").drop("status", "reason"),
                     "quarantined": rows.filter("status = 'quarantined'").drop("status")}, target)
    written = read_table_set(spark, target)
    return union_all([written["clean"].select("*", F.lit("clean").alias("status"), F.lit(None).cast("string").alias("reason")),
                      written["quarantined"].select(*ENROLLMENT_COLUMNS, F.lit("quarantined").alias("status"), "reason")])


def table_full_refresh(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Replace the stored students table with the extract; return it read back."""
    target = root or job_dir(spark, "students_table", data_tag(tables_dir))
    write_version(read_table(spark, tables_dir, "students"), target)
    return read_latest(spark, target)


def enrollments_current(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Upsert the enrollment extract into the current-state table and return it."""
    target = root or job_dir(spark, "enrollments_current", data_tag(tables_dir))
    current = read_latest(spark, target)
    merged = upsert_latest(current, read_table(spark, tables_dir, "enrollments"),
                           "enrollment_id", "recorded_at")
    write_version(merged.select(*ENROLLMENT_COLUMNS), target)
    return read_latest(spark, target)


def duplicate_enrollment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrollment ids with several rows: exact re-sends versus changed versions."""
    e = read_table(spark, tables_dir, "enrollments")
    versions = (e.filter(F.col("enrollment_id").isNotNull()).groupBy(*ENROLLMENT_COLUMNS)
                .agg(F.count(F.lit(1)).alias("_copies")))
    flag = F.col("registered_flag")
    g = versions.groupBy("enrollment_id").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.min("recorded_at").alias("first_recorded_at"),
        F.max("recorded_at").alias("last_recorded_at"),
        # Different flags, a missing one included.
        (F.coalesce(F.min(flag) != F.max(flag), F.lit(False))
         | (F.bool_or(flag.isNull()) & F.bool_or(flag.isNotNull()))).alias("flag_changed"),
    )
    return g.filter(F.col("rows") > 1).select(
        "enrollment_id", "rows", "versions", (F.col("rows") - F.col("versions")).alias("resends"),
        "first_recorded_at", "last_recorded_at", "flag_changed")


def graduates_without_enrollment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degree rows whose student never has a registration flagged 'Y'."""
    d = read_table(spark, tables_dir, "degrees")
    regs = (read_table(spark, tables_dir, "enrollments").filter(F.col("registered_flag") == "Y")
            .select(F.col("student_id").alias("_sid")).distinct())
    return d.join(regs, F.col("student_id") == F.col("_sid"), "left_anti")


# Reference SQL (DuckDB dialect). ------------------------------------------


CHECK_PRIMARY_KEY_SQL = """
SELECT 'students' AS table_name, student_id AS key_value, count(*) AS rows FROM students
WHERE student_id IS NOT NULL GROUP BY student_id HAVING count(*) > 1
UNION ALL SELECT 'enrollments', enrollment_id, count(*) FROM enrollments
WHERE enrollment_id IS NOT NULL GROUP BY enrollment_id HAVING count(*) > 1
UNION ALL SELECT 'degrees', degree_id, count(*) FROM degrees
WHERE degree_id IS NOT NULL GROUP BY degree_id HAVING count(*) > 1
"""

CHECK_NOT_NULL_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, {null_if_missing_sql(KEYS[t])} AS key_value, '{c}' AS column_name FROM {t} WHERE {null_if_missing_sql(c)} IS NULL"
    for t in KEYS for c in REQUIRED[t])

CHECK_DOMAIN_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, {KEYS[t]} AS key_value, '{f}' AS column_name, {f} AS value FROM {t} "
    f"WHERE {null_if_missing_sql(f)} IS NOT NULL AND {f} NOT IN ('Y', 'N')"
    for t, f in FLAGS.items())

CHECK_FOREIGN_KEY_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, {KEYS[t]} AS key_value, student_id FROM {t} c WHERE student_id IS NOT NULL "
    f"AND NOT EXISTS (SELECT 1 FROM students s WHERE s.student_id = c.student_id)"
    for t in REFERENCING)

CONFORM_CREDITS_SQL = f"""
SELECT enrollment_id, credits_enrolled AS credits_text,
       CASE WHEN {null_if_missing_sql('credits_enrolled')} IS NOT NULL THEN {integral_sql('credits_enrolled')} END AS credits_enrolled,
       CASE WHEN {null_if_missing_sql('credits_enrolled')} IS NULL THEN true
            ELSE regexp_matches(credits_enrolled, '{INTEGRAL_RE}') END AS conforms
FROM enrollments
"""

VALIDATED_LOAD_SQL = f"""
WITH s AS (SELECT {null_if_missing_sql('student_id')} AS student_id, {null_if_missing_sql('first_name')} AS first_name,
                  {null_if_missing_sql('last_name')} AS last_name, {null_if_missing_sql('entry_term')} AS entry_term,
                  {null_if_missing_sql('athlete_flag')} AS athlete_flag FROM students),
e AS (SELECT {null_if_missing_sql('enrollment_id')} AS enrollment_id, {null_if_missing_sql('student_id')} AS student_id, {null_if_missing_sql('term')} AS term,
             {null_if_missing_sql('registered_flag')} AS registered_flag, {null_if_missing_sql('credits_enrolled')} AS credits FROM enrollments),
d AS (SELECT {null_if_missing_sql('degree_id')} AS degree_id, {null_if_missing_sql('student_id')} AS student_id FROM degrees)
SELECT 'students' AS table_name, 'primary_key' AS rule, count(student_id) - count(DISTINCT student_id) AS violations FROM s
UNION ALL SELECT 'students', 'not_null', count(*) FILTER (WHERE first_name IS NULL OR last_name IS NULL OR entry_term IS NULL) FROM s
UNION ALL SELECT 'students', 'domain', count(*) FILTER (WHERE athlete_flag IS NOT NULL AND athlete_flag NOT IN ('Y', 'N')) FROM s
UNION ALL SELECT 'enrollments', 'primary_key', count(enrollment_id) - count(DISTINCT enrollment_id) FROM e
UNION ALL SELECT 'enrollments', 'not_null', count(*) FILTER (WHERE student_id IS NULL OR term IS NULL) FROM e
UNION ALL SELECT 'enrollments', 'domain', count(*) FILTER (WHERE registered_flag IS NOT NULL AND registered_flag NOT IN ('Y', 'N')) FROM e
UNION ALL SELECT 'enrollments', 'foreign_key', count(*) FILTER (WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM s WHERE student_id IS NOT NULL)) FROM e
UNION ALL SELECT 'enrollments', 'integer_type', count(*) FILTER (WHERE credits IS NOT NULL AND NOT regexp_matches(credits, '{INTEGRAL_RE}')) FROM e
UNION ALL SELECT 'degrees', 'primary_key', count(degree_id) - count(DISTINCT degree_id) FROM d
UNION ALL SELECT 'degrees', 'not_null', count(*) FILTER (WHERE student_id IS NULL) FROM d
UNION ALL SELECT 'degrees', 'foreign_key', count(*) FILTER (WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM s WHERE student_id IS NOT NULL)) FROM d
"""

_Q_REASON = f"""CASE
  WHEN {null_if_missing_sql('e.enrollment_id')} IS NULL THEN 'missing_id'
  WHEN {null_if_missing_sql('e.student_id')} IS NULL OR {null_if_missing_sql('e.term')} IS NULL THEN 'missing_value'
  WHEN NOT EXISTS (SELECT 1 FROM students s WHERE s.student_id = {null_if_missing_sql('e.student_id')}) THEN 'unknown_student'
  WHEN {null_if_missing_sql('e.registered_flag')} IS NOT NULL AND e.registered_flag NOT IN ('Y', 'N') THEN 'bad_flag'
  WHEN {null_if_missing_sql('e.credits_enrolled')} IS NOT NULL AND NOT regexp_matches(e.credits_enrolled, '{INTEGRAL_RE}') THEN 'bad_credits'
END"""

ENROLLMENT_QUARANTINE_SQL = f"""
SELECT e.*, CASE WHEN r IS NULL THEN 'clean' ELSE 'quarantined' END AS status, r AS reason
FROM (SELECT e.*, {_Q_REASON} AS r FROM enrollments e) e
""".replace("SELECT e.*, CASE", "SELECT e.enrollment_id, e.student_id, e.term, e.credits_enrolled, "
            "e.registered_flag, e.recorded_at, CASE")

TABLE_FULL_REFRESH_SQL = "SELECT * FROM students"

ENROLLMENTS_CURRENT_SQL = """
SELECT enrollment_id, student_id, term, credits_enrolled, registered_flag, recorded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY enrollment_id ORDER BY recorded_at DESC,
         student_id DESC NULLS LAST, term DESC NULLS LAST, credits_enrolled DESC NULLS LAST,
         registered_flag DESC NULLS LAST) AS rn
  FROM enrollments WHERE enrollment_id IS NOT NULL) WHERE rn = 1
"""

DUPLICATE_ENROLLMENT_REPORT_SQL = """
SELECT enrollment_id, count(*) AS rows,
       count(DISTINCT (student_id, term, credits_enrolled, registered_flag, recorded_at)) AS versions,
       count(*) - count(DISTINCT (student_id, term, credits_enrolled, registered_flag, recorded_at)) AS resends,
       min(recorded_at) AS first_recorded_at, max(recorded_at) AS last_recorded_at,
       count(DISTINCT COALESCE(registered_flag, '<null>')) > 1 AS flag_changed
FROM enrollments WHERE enrollment_id IS NOT NULL
GROUP BY enrollment_id HAVING count(*) > 1
"""

GRADUATES_WITHOUT_ENROLLMENT_SQL = """
SELECT * FROM degrees d
WHERE d.student_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM enrollments e WHERE e.student_id = d.student_id AND e.registered_flag = 'Y')
"""
