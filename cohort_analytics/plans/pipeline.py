"""Run the four jobs in order, stopping at the first failure.

Jobs: loss profile (enriched roster and crosstab), survey merge (outcomes
table and manifest), address audit, and records load with attrition
(validated load, then the attrition list over the loaded tables).  Each job
replaces its outputs whole, so a rerun after a stop leaves no duplicates.
A job after a failed one does not run.  The extracts are Parquet tables, or
folders of CSV files as the source systems deliver them.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohort_analytics.plans import addresses, attrition, records, roster, surveys
from cohort_analytics.session import data_tag, job_dir
from cohort_analytics.sources import export_once, read_csv_mixed_encoding, read_table, write_csv

JOBS = ("loss_profile", "survey_merge", "address_audit", "records_attrition")


#: Gives the extract of that name.
Reader = Callable[[str], DataFrame]


def loss_profile(spark: SparkSession, read: Reader, out: str) -> int:
    enriched = export_once(roster.enrich_roster(read("loss_roster")),
                           f"{out}/loss_roster_enriched")
    write_csv(roster.crosstab(enriched), f"{out}/attrition_crosstab", single_file=True)
    return enriched.count()


def survey_merge(spark: SparkSession, read: Reader, out: str) -> int:
    return surveys.export_outcomes({name: read(name) for name in surveys.TAGS}, out).count()


def address_audit(spark: SparkSession, read: Reader, out: str) -> int:
    audit = addresses.audit_addresses(read("student_addresses"), read("zip_state_weights"))
    return export_once(audit, f"{out}/address_state_audit").count()


def records_attrition(spark: SparkSession, read: Reader, out: str) -> int:
    records.load_validated({name: read(name) for name in records.KEYS}, f"{out}/tables")
    loaded = records.loaded_records(spark, f"{out}/tables")
    result = attrition.attrition_list(loaded["students"], loaded["enrollments"])
    return export_once(result, f"{out}/term_attrition").count()


STEPS = {
    "loss_profile": loss_profile,
    "survey_merge": survey_merge,
    "address_audit": address_audit,
    "records_attrition": records_attrition,
}


def run_jobs(spark: SparkSession, read: Reader, out_root: str) -> DataFrame:
    """Run the jobs in order; report each one's status, rows written and error."""
    report = []
    failed = False
    for position, name in enumerate(JOBS, start=1):
        if failed:
            report.append((name, position, "not_run", None, None))
            continue
        try:
            rows = STEPS[name](spark, read, f"{out_root}/{name}")
            report.append((name, position, "succeeded", rows, None))
        except Exception as error:  # a failed job stops the run; its status says so
            logging.getLogger(__name__).exception("job %s failed", name)
            failed = True
            report.append((name, position, "failed", None, f"{name}: {type(error).__name__}: {error}"))
    return spark.createDataFrame(report, "job string, position int, status string, rows_written long, error string")


def run_all_jobs(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    root = out_root or job_dir(spark, "run_all", data_tag(tables_dir))
    return run_jobs(spark, lambda name: read_table(spark, tables_dir, name), root).drop("error")


def run_all_jobs_from_csv(spark: SparkSession, extracts_dir: str, out_root: str | None = None) -> DataFrame:
    """The four jobs over CSV extracts, one folder ``<extracts_dir>/<table>`` each.

    Every file is decoded as a whole, as UTF-8 or else Windows-1252, and every
    column read as text.  Only the loss roster holds texts with line breaks.  The ZIP weights are no extract and stay Parquet.
    """
    def read(name: str) -> DataFrame:
        if name == "zip_state_weights":
            return read_table(spark, extracts_dir, name)
        return read_csv_mixed_encoding(spark, f"{extracts_dir.rstrip('/')}/{name}", multi_line=name == "loss_roster")

    return run_jobs(spark, read, out_root or job_dir(spark, "run_all_csv", data_tag(extracts_dir)))


RUN_ALL_JOBS_SQL = f"""
WITH v AS (SELECT sum(violations) AS bad FROM ({records.VALIDATED_LOAD_SQL}))
SELECT 'loss_profile' AS job, 1 AS position, 'succeeded' AS status, (SELECT count(*) FROM loss_roster) AS rows_written
UNION ALL SELECT 'survey_merge', 2, 'succeeded', (SELECT count(*) FROM ({surveys.INSTITUTION_OUTCOMES_SQL}))
UNION ALL SELECT 'address_audit', 3, 'succeeded', (SELECT count(*) FROM student_addresses)
UNION ALL SELECT 'records_attrition', 4, CASE WHEN (SELECT bad FROM v) > 0 THEN 'failed' ELSE 'succeeded' END,
          CASE WHEN (SELECT bad FROM v) > 0 THEN NULL ELSE (SELECT count(*) FROM ({attrition.TERM_ATTRITION_SQL})) END
"""
