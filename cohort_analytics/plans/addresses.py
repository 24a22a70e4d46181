"""Address audit: which state is each address in, judged by its ZIP code.

The ZIP lookup reduces population weights to one majority state per ZIP
(ties to the alphabetically first state) and is broadcast after its size is
checked.  The audit prefers the recorded ZIP and falls back to the first
standalone five-digit run in the address text; the padded ZIP is used only
as the lookup key.  Everything else here summarises or compares that audit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_analytics.functions import (
    extract_state_token,
    extract_zip,
    normalize_missing,
    strip,
    zero_pad,
)
from cohort_analytics.operators.lookup import lookup_with_default, majority_lookup
from cohort_analytics.operators.sample import stratified_sample
from cohort_analytics.plans.sqltext import null_if_missing_sql
from cohort_analytics.session import data_tag, job_dir
from cohort_analytics.sources import export_once, read_table

ADDRESS_COLUMNS = ["Student_ID", "Full_Address", "ZIP_Code", "Recorded_State"]


def with_zips(addresses: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """The cleaned addresses with ZIP_From_Address and ZIP_Effective; columns
    named in ``also`` stay as they are."""
    addr = normalize_missing(addresses.select(*ADDRESS_COLUMNS, *also), ADDRESS_COLUMNS)
    addr = addr.withColumn("ZIP_From_Address", extract_zip(F.col("Full_Address")))
    return addr.withColumn("ZIP_Effective", F.coalesce(F.col("ZIP_Code"), F.col("ZIP_From_Address")))


def audit_addresses(addresses: DataFrame, weights: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Append ZIP_From_Address, ZIP_Effective and State_From_ZIP to each address."""
    addr = with_zips(addresses, also)
    lookup = majority_lookup(weights)
    return lookup_with_default(addr, zero_pad(F.col("ZIP_Effective")), lookup, "zip", "state",
                               "State_From_ZIP", default="NA")


def state_tokens(addresses: DataFrame) -> DataFrame:
    return addresses.select("Student_ID", "Full_Address",
                            extract_state_token(F.col("Full_Address")).alias("Regex_State"))


def classify_agreement(addresses: DataFrame, weights: DataFrame) -> DataFrame:
    """The state named in each address against the state of its ZIP.

    The named state is read from the address as stored, where 'NA' is a pair of
    capitals like any other, not from the cleaned one.
    """
    named = addresses.withColumn("Regex_State", extract_state_token(F.col("Full_Address")))
    audit = audit_addresses(named, weights, ("Regex_State",))
    regex = F.col("Regex_State")
    zip_known = F.col("State_From_ZIP") != "NA"
    agreement = (
        F.when(regex.isNotNull() & zip_known & (regex == F.col("State_From_ZIP")), "agree")
        .when(regex.isNotNull() & zip_known, "conflict")
        .when(zip_known, "zip_only")
        .when(regex.isNotNull(), "regex_only")
        .otherwise("neither")
    )
    return audit.select("Student_ID", "Full_Address", "Regex_State", "State_From_ZIP", agreement.alias("agreement"))


def tied_zips(weights: DataFrame, addresses: DataFrame) -> DataFrame:
    """ZIPs whose largest summed weight several states share, with the number
    of addresses whose state hangs on that tie."""
    summed = weights.groupBy("zip", "state").agg(F.sum("weight").cast("long").alias("weight"))
    top = summed.groupBy("zip").agg(F.max("weight").alias("weight"))
    # A ZIP has at most one row per state.
    ties = (summed.join(top, ["zip", "weight"]).groupBy("zip", "weight")
            .agg(F.array_sort(F.collect_list("state")).alias("tied_states")).filter(F.size("tied_states") > 1))
    used = (with_zips(addresses).groupBy(zero_pad(F.col("ZIP_Effective")).alias("zip"))
            .agg(F.count(F.lit(1)).alias("address_rows")))
    return ties.join(used, "zip", "left").select(
        "zip", "tied_states", F.col("tied_states")[0].alias("chosen_state"), "weight",
        F.coalesce("address_rows", F.lit(0)).cast("long").alias("address_rows"))


def _audit(spark, tables_dir):
    return audit_addresses(read_table(spark, tables_dir, "student_addresses"),
                           read_table(spark, tables_dir, "zip_state_weights"))


# Jobs ---------------------------------------------------------------------

def address_state_audit(spark: SparkSession, tables_dir: str,
                        export_path: str | None = None) -> DataFrame:
    """The audit, exported as headered CSV."""
    return export_once(_audit(spark, tables_dir),
                       export_path or job_dir(spark, "address_audit", data_tag(tables_dir), "export"))


def missing_token_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The address extract with every missing-value marker as a true NULL."""
    return normalize_missing(read_table(spark, tables_dir, "student_addresses").select(*ADDRESS_COLUMNS))


def extract_state_token_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_tokens(read_table(spark, tables_dir, "student_addresses"))


def state_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify_agreement(read_table(spark, tables_dir, "student_addresses"),
                              read_table(spark, tables_dir, "zip_state_weights"))


def majority_zip_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return majority_lookup(read_table(spark, tables_dir, "zip_state_weights"))


def zip_lookup_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ZIPs that the majority rule decides by the alphabet, for review."""
    return tied_zips(read_table(spark, tables_dir, "zip_state_weights"),
                     read_table(spark, tables_dir, "student_addresses"))


def reconcile_state_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row totals of the audit against the sum of its per-state counts."""
    audit = _audit(spark, tables_dir)
    per_state = audit.groupBy("State_From_ZIP").agg(F.count(F.lit(1)).alias("n"))
    out = per_state.agg(
        F.sum("n").alias("total_rows"),
        F.sum(F.when(F.col("State_From_ZIP") != "NA", F.col("n"))).alias("state_count_sum"),
    )
    total = F.coalesce(F.col("total_rows"), F.lit(0)).cast("long")
    with_state = F.coalesce(F.col("state_count_sum"), F.lit(0)).cast("long")
    return out.select(
        total.alias("total_rows"),
        with_state.alias("rows_with_state"),
        (total - with_state).alias("rows_without_state"),
        with_state.alias("state_count_sum"),
        (total - with_state).alias("difference"),
    )


def zip_audit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    audit = _audit(spark, tables_dir)
    return audit.groupBy("State_From_ZIP").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("Student_ID").alias("students"),
        F.count_if(F.col("ZIP_Code").isNull()).alias("from_address_rows"),
        F.count_if(F.col("ZIP_Effective") == "").alias("blank_zip_rows"),
    )


def residency_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students whose residence state differs from their address ZIP's state."""
    students = read_table(spark, tables_dir, "students").select(
        "student_id", F.upper(strip(F.col("state_residence"))).alias("residence"))
    audit = _audit(spark, tables_dir).filter(F.col("State_From_ZIP") != "NA").select(
        F.col("Student_ID").alias("_sid"), "State_From_ZIP", "Full_Address")
    kept = students.filter(F.col("residence").isNotNull() & (F.col("residence") != ""))
    joined = kept.join(audit, F.col("student_id") == F.col("_sid"), "inner")
    return joined.filter(F.col("residence") != F.col("State_From_ZIP")).select(
        "student_id", "residence", "State_From_ZIP", "Full_Address")


def address_audit_sample(spark: SparkSession, tables_dir: str, k: int = 25,
                         seed: int = 20240901) -> DataFrame:
    return stratified_sample(_audit(spark, tables_dir), "State_From_ZIP", k, seed)


def institution_zip_state_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each institution's reported state against the majority state of its ZIP."""
    hd = read_table(spark, tables_dir, "hd_survey").select("UNITID", "STABBR", "ZIP")
    lookup = majority_lookup(read_table(spark, tables_dir, "zip_state_weights"))
    out = lookup_with_default(hd, F.col("ZIP"), lookup, "zip", "state", "zip_state")
    return out.withColumn("matches", F.when(F.col("zip_state").isNotNull(),
                                            F.col("STABBR").eqNullSafe(F.col("zip_state"))))


# Reference SQL (DuckDB dialect).  DuckDB's regex engine has no lookbehind, so
# the ZIP and state-token rules are written with explicit boundary groups over
# ASCII classes; the test tables' boundaries are ASCII. -------------------

MAJORITY_ZIP_LOOKUP_SQL = """
WITH s AS (SELECT zip, state, sum(weight) AS w FROM zip_state_weights GROUP BY zip, state),
r AS (SELECT zip, state, w, sum(w) OVER (PARTITION BY zip) AS total, count(*) OVER (PARTITION BY zip) AS n,
             row_number() OVER (PARTITION BY zip ORDER BY w DESC, state ASC) AS rn FROM s)
SELECT zip, state, CAST(w AS BIGINT) AS weight, w / total AS share, CAST(n AS INTEGER) AS states
FROM r WHERE rn = 1
"""



_ZIP_RE = r"(^|[^\p{L}\p{Nd}_])(\p{Nd}{5})([^\p{L}\p{Nd}_]|$)"
_STATE_RE = r"(^|[^\p{L}\p{Nd}_])([A-Z]{2})([^\p{L}\p{Nd}_]|$)"

_AUDIT_WITH = f"""
WITH a AS (SELECT Full_Address AS Stored_Address, {null_if_missing_sql('Student_ID')} AS Student_ID, {null_if_missing_sql('Full_Address')} AS Full_Address,
                  {null_if_missing_sql('ZIP_Code')} AS ZIP_Code, {null_if_missing_sql('Recorded_State')} AS Recorded_State
           FROM student_addresses),
b AS (SELECT *, COALESCE(regexp_extract(Full_Address, '{_ZIP_RE}', 2), '') AS ZIP_From_Address FROM a),
c AS (SELECT *, COALESCE(ZIP_Code, ZIP_From_Address) AS ZIP_Effective FROM b),
l AS ({MAJORITY_ZIP_LOOKUP_SQL})
"""
_AUDIT_FROM = """
FROM c LEFT JOIN l
  ON l.zip = CASE WHEN length(c.ZIP_Effective) < 5 THEN lpad(c.ZIP_Effective, 5, '0') ELSE c.ZIP_Effective END
"""

ADDRESS_STATE_AUDIT_SQL = f"""{_AUDIT_WITH}
SELECT c.Student_ID, c.Full_Address, c.ZIP_Code, c.Recorded_State, c.ZIP_From_Address, c.ZIP_Effective,
       COALESCE(l.state, 'NA') AS State_From_ZIP
{_AUDIT_FROM}"""

ZIP_LOOKUP_CONFLICTS_SQL = f"""
WITH s AS (SELECT zip, state, CAST(sum(weight) AS BIGINT) AS weight FROM zip_state_weights GROUP BY zip, state),
t AS (SELECT zip, weight, list(state ORDER BY state) AS tied_states FROM s
      WHERE weight = (SELECT max(weight) FROM s m WHERE m.zip = s.zip) GROUP BY zip, weight HAVING count(*) > 1),
a AS ({ADDRESS_STATE_AUDIT_SQL})
SELECT zip, tied_states, tied_states[1] AS chosen_state, weight,
       (SELECT count(*) FROM a WHERE t.zip = CASE WHEN length(a.ZIP_Effective) < 5 THEN lpad(a.ZIP_Effective, 5, '0')
                                                  ELSE a.ZIP_Effective END) AS address_rows
FROM t
"""

MISSING_TOKEN_NORMALIZE_SQL = f"""
SELECT {null_if_missing_sql('Student_ID')} AS Student_ID, {null_if_missing_sql('Full_Address')} AS Full_Address,
       {null_if_missing_sql('ZIP_Code')} AS ZIP_Code, {null_if_missing_sql('Recorded_State')} AS Recorded_State
FROM student_addresses
"""

EXTRACT_STATE_TOKEN_SQL = f"""
SELECT Student_ID, Full_Address,
       NULLIF(regexp_extract(Full_Address, '{_STATE_RE}', 2), '') AS Regex_State
FROM student_addresses
"""

STATE_AGREEMENT_SQL = f"""{_AUDIT_WITH},
t AS (SELECT c.Student_ID, c.Full_Address, COALESCE(l.state, 'NA') AS State_From_ZIP,
             NULLIF(regexp_extract(c.Stored_Address, '{_STATE_RE}', 2), '') AS Regex_State {_AUDIT_FROM})
SELECT Student_ID, Full_Address, Regex_State, State_From_ZIP,
       CASE WHEN Regex_State IS NOT NULL AND State_From_ZIP <> 'NA' AND Regex_State = State_From_ZIP THEN 'agree'
            WHEN Regex_State IS NOT NULL AND State_From_ZIP <> 'NA' THEN 'conflict'
            WHEN State_From_ZIP <> 'NA' THEN 'zip_only'
            WHEN Regex_State IS NOT NULL THEN 'regex_only' ELSE 'neither' END AS agreement
FROM t
"""

RECONCILE_STATE_TOTALS_SQL = f"""
WITH a AS ({ADDRESS_STATE_AUDIT_SQL})
SELECT count(*) AS total_rows, count(*) FILTER (WHERE State_From_ZIP <> 'NA') AS rows_with_state,
       count(*) FILTER (WHERE State_From_ZIP = 'NA') AS rows_without_state,
       count(*) FILTER (WHERE State_From_ZIP <> 'NA') AS state_count_sum,
       count(*) - count(*) FILTER (WHERE State_From_ZIP <> 'NA') AS difference
FROM a
"""

ZIP_AUDIT_SUMMARY_SQL = f"""
WITH a AS ({ADDRESS_STATE_AUDIT_SQL})
SELECT State_From_ZIP, count(*) AS rows, count(DISTINCT Student_ID) AS students,
       count(*) FILTER (WHERE ZIP_Code IS NULL) AS from_address_rows,
       count(*) FILTER (WHERE ZIP_Effective = '') AS blank_zip_rows
FROM a GROUP BY State_From_ZIP
"""

RESIDENCY_MISMATCH_SQL = f"""
WITH a AS ({ADDRESS_STATE_AUDIT_SQL}),
s AS (SELECT student_id, upper(regexp_replace(state_residence, '^\\s+|\\s+$', '', 'g')) AS residence FROM students)
SELECT s.student_id, s.residence, a.State_From_ZIP, a.Full_Address
FROM s JOIN a ON a.Student_ID = s.student_id
WHERE s.residence IS NOT NULL AND s.residence <> '' AND a.State_From_ZIP <> 'NA'
  AND s.residence <> a.State_From_ZIP
"""

INSTITUTION_ZIP_STATE_CHECK_SQL = f"""
WITH l AS ({MAJORITY_ZIP_LOOKUP_SQL})
SELECT h.UNITID, h.STABBR, h.ZIP, l.state AS zip_state,
       CASE WHEN l.state IS NOT NULL THEN h.STABBR IS NOT DISTINCT FROM l.state END AS matches
FROM hd_survey h LEFT JOIN l ON l.zip = h.ZIP
"""
