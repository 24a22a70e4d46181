"""Load the sound rows of dirty record extracts and set the others aside.

Where :func:`cohort_analytics.plans.records.load_validated` refuses an extract
with any violation, this load keeps what can be kept.  Every row gets one
outcome, the first that applies:

* ``repeat``: a further copy of an identical row,
* ``superseded``: an enrollment with a later version,
* ``missing_value``, ``bad_flag``, ``bad_credits``: breaks a rule by itself,
* ``conflict``: shares its key with another row that is still left,
* ``unknown_student``: refers to no loaded student,
* ``loaded``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_analytics.functions import integral_value, is_integral, normalize_missing
from cohort_analytics.operators.constraints import union_all
from cohort_analytics.plans.records import FLAGS, KEYS, PARTITIONS, REFERENCING, REQUIRED, read_records
from cohort_analytics.plans.sqltext import INTEGRAL_RE, null_if_missing_sql
from cohort_analytics.session import data_tag, job_dir, shared_dir
from cohort_analytics.sources.versioned import read_table_set, write_table_set


def outcomes(rows: DataFrame, table: str, students: DataFrame | None = None) -> DataFrame:
    """The distinct rows of a record table with their number of ``copies`` and
    the ``outcome`` of the first copy; the others are repeats.

    ``students``: outcomes of the students table, for tables that refer to it.

    Only rows that share their key, or lack one, are compared with each other.
    The keys looked up are saved first, so that a join can split a key with very
    many rows, and joined by hash, which spares sorting the rows.
    """
    shared_dir(rows.sparkSession)
    key, columns = KEYS[table], rows.columns
    shared = (rows.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("_shared")).agg(F.count(F.lit(1)).alias("_n"))
              .filter("_n > 1").select("_shared").checkpoint())
    rows = normalize_missing(rows).join(shared.hint("shuffle_hash"), F.col(key) == F.col("_shared"), "left")
    unknown = F.lit(False)
    if students is not None:
        known = students.filter("outcome = 'loaded' and student_id is not null").select(F.col("student_id").alias("_known"))
        rows = rows.join(known.hint("shuffle_hash"), F.col("student_id") == F.col("_known"), "left")
        unknown = F.col("_known").isNull()
    broken = F.when(F.greatest(*[F.col(c).isNull().cast("int") for c in REQUIRED[table]], F.lit(0)) == 1, "missing_value")
    if table in FLAGS:
        broken = broken.when(~F.col(FLAGS[table]).isin("Y", "N"), "bad_flag")
    if table == "enrollments":
        broken = broken.when(~is_integral(F.col("credits_enrolled")), "bad_credits")
    rows = rows.select(*columns, (F.col(key).isNull() | F.col("_shared").isNotNull()).alias("_compare"),
                       broken.alias("_broken"), unknown.alias("_unknown")).checkpoint()
    by_itself = F.coalesce("_broken", F.when(F.col("_unknown"), "unknown_student"), F.lit("loaded"))
    alone = rows.filter("not _compare").select(*columns, F.lit(1).cast("long").alias("copies"), by_itself.alias("outcome"))

    version = F.col("recorded_at") if table == "enrollments" else F.lit(0)
    rows = (rows.filter("_compare").groupBy(*columns, "_broken", "_unknown").agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("_version", version).checkpoint())
    # Of each key the last version, and how many sound rows that one has.
    last = (rows.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key"), "_version")
            .agg(F.count_if(F.col("_broken").isNull()).alias("_sound"))
            .groupBy("_key").agg(F.max(F.struct("_version", "_sound")).alias("_last")).checkpoint())
    outcome = (F.when(F.col("_version") < F.col("_last._version"), "superseded")
               .when(F.col("_broken").isNull() & (F.col("_last._sound") > 1), "conflict").otherwise(by_itself))
    compared = (rows.join(last.hint("shuffle_hash"), F.col(key) == F.col("_key"), "left")
                .select(*columns, "copies", outcome.alias("outcome")).checkpoint())
    return alone.unionByName(compared)


def load_sound(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write the loaded rows as ``students``, ``enrollments`` and ``degrees`` and
    the others as ``<table>_set_aside``, all six as one new version; return
    the number of rows per table and outcome, counted in the stored tables.

    A row set aside is stored once with its outcome and number of copies.  A
    loaded row with further copies is there too, as a repeat.
    """
    judged = {"students": outcomes(tables["students"], "students")}
    judged |= {t: outcomes(tables[t], t, judged["students"]) for t in REFERENCING}
    frames = {}
    for table, rows in judged.items():
        columns = tables[table].columns
        loaded = rows.filter("outcome = 'loaded'").select(*columns)
        if table == "enrollments":
            loaded = loaded.withColumn("credits_enrolled", integral_value(F.col("credits_enrolled")))
        frames[table] = loaded
        first = F.struct(F.lit(1).cast("long").alias("copies"), "outcome")
        others = F.struct((F.col("copies") - 1).alias("copies"), F.lit("repeat").alias("outcome"))
        aside = F.array_compact(F.array(F.when(F.col("outcome") != "loaded", first), F.when(F.col("copies") > 1, others)))
        frames[f"{table}_set_aside"] = (rows.filter("outcome <> 'loaded' or copies > 1")
                                        .select(*columns, F.inline(aside)))
    version = write_table_set(frames, root, partition_by=PARTITIONS)
    stored = read_table_set(tables["students"].sparkSession, root, version)
    counts = []
    for table in judged:
        counts += [stored[table].groupBy(F.lit(table).alias("table_name"), F.lit("loaded").alias("outcome"))
                   .agg(F.count(F.lit(1)).alias("rows")),
                   stored[f"{table}_set_aside"].groupBy(F.lit(table).alias("table_name"), "outcome")
                   .agg(F.sum("copies").alias("rows"))]
    return union_all(counts)


def records_clean_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load the sound rows of the record extracts; count rows per outcome."""
    return load_sound(read_records(spark, tables_dir), root or job_dir(spark, "clean_records", data_tag(tables_dir)))


# Reference SQL (DuckDB dialect). ------------------------------------------

_COLUMNS = {
    "students": ["student_id", "first_name", "last_name", "entry_term", "state_residence", "athlete_flag"],
    "enrollments": ["enrollment_id", "student_id", "term", "credits_enrolled", "registered_flag"],
    "degrees": ["degree_id", "student_id", "grad_term", "degree_awarded"],
}


def _outcomes_sql(table: str) -> str:
    """CTEs that give ``<table>_o``: every row with its outcome."""
    key, version = KEYS[table], "recorded_at" if table == "enrollments" else "0"
    columns = ", ".join(f"{null_if_missing_sql(c)} AS {c}" for c in _COLUMNS[table])
    rules = [f"WHEN {' OR '.join(f'{c} IS NULL' for c in REQUIRED[table])} THEN 'missing_value'"]
    if table in FLAGS:
        rules.append(f"WHEN {FLAGS[table]} NOT IN ('Y', 'N') THEN 'bad_flag'")
    if table == "enrollments":
        rules.append(f"WHEN NOT regexp_matches(credits_enrolled, '{INTEGRAL_RE}') THEN 'bad_credits'")
    unknown = ("" if table == "students" else
               "WHEN student_id NOT IN (SELECT student_id FROM students_o WHERE outcome = 'loaded' "
               "AND student_id IS NOT NULL) THEN 'unknown_student'")
    return f"""
{table}_n AS (SELECT * REPLACE ({columns}), {version} AS v_ FROM {table}),
{table}_r AS (SELECT *, row_number() OVER (PARTITION BY {table}_n) AS copy_ FROM {table}_n),
{table}_b AS (SELECT *, CASE WHEN copy_ > 1 THEN 'repeat'
                WHEN {key} IS NOT NULL AND v_ < max(v_) OVER (PARTITION BY {key}) THEN 'superseded'
                {' '.join(rules)} END AS first_ FROM {table}_r),
{table}_o AS (SELECT *, CASE WHEN first_ IS NOT NULL THEN first_
                WHEN {key} IS NOT NULL AND count(*) FILTER (WHERE first_ IS NULL) OVER (PARTITION BY {key}) > 1
                THEN 'conflict' {unknown} ELSE 'loaded' END AS outcome FROM {table}_b)"""


RECORDS_CLEAN_LOAD_SQL = (
    "WITH " + ",".join(_outcomes_sql(t) for t in KEYS) + "\n" + "\nUNION ALL ".join(
        f"SELECT '{t}' AS table_name, outcome, count(*) AS rows FROM {t}_o GROUP BY outcome" for t in KEYS))
