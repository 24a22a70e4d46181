"""Which losses stand out: programs beyond chance, athletes beside their peers,
and the words of advisors' notes."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_analytics.functions import classify_keywords, integral_value, is_missing, strip
from cohort_analytics.operators import binomial
from cohort_analytics.plans.programs import fall_registrants, fall_term, with_programs
from cohort_analytics.plans.roster import DISCIPLINE_SQL, enrich_roster
from cohort_analytics.plans.sqltext import MISSING_SQL_LIST
from cohort_analytics.session import data_tag, job_dir, shared_dir
from cohort_analytics.sources import read_table, write_csv

#: Share of false alarms among flagged programs that is accepted.
FALSE_ALARMS = 0.05
#: Words listed for each discipline.
TOP_WORDS = 20
#: What athletes and their peers have in common, pass by pass.
ALIKE = (("credits", "entry_term", "state", "discipline"), ("credits", "entry_term", "discipline"), ("credits", "entry_term", "state"),
         ("credits", "entry_term"), ("entry_term", "discipline"), ("entry_term",), ())


def unusual_programs(enrollments: DataFrame, declarations: DataFrame) -> DataFrame:
    """Each fall's programs with exact limits of their loss rate, and whether they
    lose more students than the fall's rate explains.

    Flags allow for the number of programs looked at (Benjamini-Hochberg).
    """
    students = fall_registrants(enrollments)
    overall = students.groupBy("fall").agg((F.count_if("lost") / F.count(F.lit(1))).alias("expected_rate"))  # a row per fall
    counts = (with_programs(students, declarations).filter("program is not null").groupBy("fall", "program")
              .agg(F.count(F.lit(1)).alias("students"), F.count_if("lost").alias("lost")).join(F.broadcast(overall), "fall")
              .select(fall_term().alias("fall_term"), "program", "students", "lost", "expected_rate"))

    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if len(f):
                low, high = binomial.limits(f["lost"].to_numpy(), f["students"].to_numpy())
                yield f.assign(rate_low=low, rate_high=high, p_value=binomial.tail(*(f[c].to_numpy() for c in ("lost", "students", "expected_rate"))))

    rows = counts.mapInPandas(judge, "fall_term string, program string, students long, lost long, expected_rate double, "
                                     "rate_low double, rate_high double, p_value double")
    # One row per program of a fall from here on.
    fall = Window.partitionBy("fall_term")
    rank = F.count(F.lit(1)).over(fall.orderBy("p_value").rangeBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("q", F.count(F.lit(1)).over(fall) * F.col("p_value") / rank)
    least = F.min("q").over(fall.orderBy("p_value").rangeBetween(0, Window.unboundedFollowing))
    return rows.withColumn("q_value", F.least(F.lit(1.0), least)).drop("q").withColumn("flagged", F.col("q_value") <= FALSE_ALARMS)


def distinctive_words(roster: DataFrame, top: int = TOP_WORDS) -> DataFrame:
    """For each discipline the words that its advisor notes use more often than
    others, by log-likelihood ratio.  A note counts once per word."""
    notes = enrich_roster(roster.distinct().filter(~is_missing(F.col("ADVISOR_NOTE")))).select("Academic_Discipline", "ADVISOR_NOTE")
    sizes = notes.groupBy("Academic_Discipline").agg(F.count(F.lit(1)).alias("size"))
    sizes = sizes.withColumn("other_size", F.sum("size").over(Window.partitionBy()) - F.col("size"))  # a row per discipline
    words = F.array_distinct(F.transform(F.regexp_extract_all("ADVISOR_NOTE", F.lit(r"(\p{L}+)")), F.lower))
    counts = notes.select("Academic_Discipline", F.explode(words).alias("word")).groupBy("Academic_Discipline", "word").agg(F.count(F.lit(1)).alias("notes"))
    rows = (counts.withColumn("other_notes", F.sum("notes").over(Window.partitionBy("word")) - F.col("notes"))
            .join(F.broadcast(sizes), "Academic_Discipline").filter("notes / size > try_divide(other_notes, other_size)"))
    a, b, m, n = (F.col(c).cast("double") for c in ("notes", "other_notes", "size", "other_size"))

    def part(seen: F.Column, group: F.Column, both: F.Column) -> F.Column:
        return F.when(seen > 0, seen * F.log(seen * (m + n) / (group * both))).otherwise(0.0)

    score = 2 * (part(a, m, a + b) + part(b, n, a + b) + part(m - a, m, m + n - a - b) + part(n - b, n, m + n - a - b))
    order = Window.partitionBy("Academic_Discipline").orderBy(F.desc("score"), "word")
    return (rows.withColumn("score", score).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("Academic_Discipline", "rank", "word", "notes", "other_notes", "score"))


def student_traits(students: DataFrame, enrollments: DataFrame, declarations: DataFrame) -> DataFrame:
    """Fall registrants whose records agree on the athlete flag, with the traits
    by which they are compared; of several values the first counts."""
    flag, home = F.upper(strip(F.col("athlete_flag"))), F.upper(strip(F.col("state_residence")))
    people = (students.filter(F.col("student_id").isNotNull()).groupBy("student_id")
              .agg(F.coalesce(F.bool_or(flag == "Y"), F.lit(False)).alias("athlete"), F.coalesce(F.bool_or(flag == "N"), F.lit(False)).alias("other"),
                   F.min("entry_term").alias("entry_term"), F.min(F.when(home != "", home).otherwise("NA")).alias("state"))
              .filter("athlete != other").drop("other"))
    is_fall = F.col("term").rlike(r"^Fall [0-9]{4}\z") & (F.col("registered_flag") == "Y")
    credits = (enrollments.filter(is_fall).groupBy("student_id", F.substring("term", -4, 4).cast("int").alias("fall"))
               .agg(F.coalesce(F.max(integral_value(F.col("credits_enrolled"))), F.lit(0)).alias("credits")))
    programs = with_programs(fall_registrants(enrollments), declarations).groupBy("student_id", "fall").agg(
        F.first("lost").alias("lost"), F.min(classify_keywords(F.col("program"))).alias("discipline"))
    return programs.join(people, "student_id").join(credits, ["student_id", "fall"])


def matched_pairs(traits: DataFrame) -> DataFrame:
    """Each athlete of a fall with a peer of that fall who is as similar as can
    be had; nobody is in two pairs of a fall.

    Within a group of equal traits athletes and peers are numbered in random
    order, and equal numbers pair up.  Those left over try again with fewer
    traits in common.
    """
    shared_dir(traits.sparkSession)
    left, found = traits.checkpoint(), None
    for alike in ALIKE:
        keys = ["fall", *alike]
        number = F.row_number().over(Window.partitionBy("athlete", *keys).orderBy(F.xxhash64("student_id"), "student_id"))
        rows = left.select("athlete", "student_id", "lost", *[F.coalesce(F.col(k).cast("string"), F.lit("")).alias(k) for k in keys])
        rows = rows.withColumn("number", number)
        one, two = (rows.filter(which).select(*keys, "number", F.col("student_id").alias(f"{name}_id"), F.col("lost").alias(f"{name}_lost"))
                    for name, which in (("athlete", "athlete"), ("peer", "not athlete")))
        pairs = one.join(two, [*keys, "number"]).select(F.col("fall").cast("int").alias("fall"), "athlete_id", "peer_id", "athlete_lost", "peer_lost").checkpoint()
        found = pairs if found is None else found.union(pairs)
        paired = pairs.select("fall", F.explode(F.array("athlete_id", "peer_id")).alias("student_id"))
        left = left.join(paired, ["fall", "student_id"], "left_anti").checkpoint()
    return found.select(fall_term().alias("fall_term"), "athlete_id", "peer_id", "athlete_lost", "peer_lost")


def loss_difference(pairs: DataFrame) -> DataFrame:
    """Loss rates of athletes and of their peers over all pairs, and the difference."""
    own, other = F.avg(F.col("athlete_lost").cast("int")), F.avg(F.col("peer_lost").cast("int"))
    return pairs.agg(F.count(F.lit(1)).alias("pairs"), own.alias("athlete_loss_rate"), other.alias("peer_loss_rate"), (own - other).alias("difference"))


# Jobs ---------------------------------------------------------------------

def unusual_program_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Programs that lose more students than chance explains."""
    return unusual_programs(read_table(spark, tables_dir, "enrollments"), read_table(spark, tables_dir, "student_programs"))


def departure_note_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that set the notes on each discipline's lost students apart."""
    return distinctive_words(read_table(spark, tables_dir, "loss_roster"))


def athlete_peer_comparison(spark: SparkSession, tables_dir: str, export_path: str | None = None) -> DataFrame:
    """Pairs of athletes and similar peers; their loss rates are exported as CSV."""
    pairs = matched_pairs(student_traits(*[read_table(spark, tables_dir, t) for t in ("students", "enrollments", "student_programs")]))
    write_csv(loss_difference(pairs), export_path or job_dir(spark, "athlete_peers", data_tag(tables_dir), "export"), single_file=True)
    return pairs


# Reference SQL (DuckDB dialect). ------------------------------------------

DEPARTURE_NOTE_TERMS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM loss_roster WHERE ADVISOR_NOTE NOT IN ({MISSING_SQL_LIST})),
t AS (SELECT row_number() OVER () AS id, CASE WHEN STP_PROGRAM_TITLE IN ({MISSING_SQL_LIST}) OR STP_PROGRAM_TITLE IS NULL
             THEN 'NA' ELSE STP_PROGRAM_TITLE END AS title, ADVISOR_NOTE AS note FROM d),
n AS (SELECT id, {DISCIPLINE_SQL.format(t='title')} AS g, note FROM t),
w AS (SELECT DISTINCT id, g, lower(unnest(regexp_extract_all(note, '\\p{{L}}+'))) AS word FROM n),
c AS (SELECT g, word, count(*) AS a, (SELECT count(*) FROM n WHERE n.g = w.g) AS m, (SELECT count(*) FROM n WHERE n.g <> w.g) AS k,
             (SELECT count(*) FROM w v WHERE v.word = w.word AND v.g <> w.g) AS b FROM w GROUP BY g, word),
x AS (SELECT *, 2 * (a * ln(a / (m * (a + b) / (m + k))) + CASE WHEN b > 0 THEN b * ln(b / (k * (a + b) / (m + k))) ELSE 0 END
        + CASE WHEN m > a THEN (m - a) * ln((m - a) / (m * (m + k - a - b) / (m + k))) ELSE 0 END
        + CASE WHEN k > b THEN (k - b) * ln((k - b) / (k * (m + k - a - b) / (m + k))) ELSE 0 END) AS score
      FROM c WHERE a / m > b / k)
SELECT g AS Academic_Discipline, CAST(row_number() OVER (PARTITION BY g ORDER BY score DESC, word) AS INT) AS rank, word,
       a AS notes, b AS other_notes, score FROM x QUALIFY rank <= {TOP_WORDS}
"""
