"""Run one job from the command line, for example with spark-submit:

    spark-submit --py-files cohort_analytics.zip \\
        --conf spark.checkpoint.dir=hdfs:///shared/cohort \\
        cohort_analytics/__main__.py term_attrition /data/extracts --out /results/term_attrition

Jobs about a fall and the spring after it take other terms with ``--fall`` and
``--spring``.  The result is written as a new Parquet version below ``--out`` (the latest
committed version is current); without ``--out`` its row count is printed.
The exit status is 1 if a load found violations or a job of a run failed; the
rows that say so go to standard error.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from cohort_analytics.jobs import JOBS
from cohort_analytics.sources.versioned import version_path, write_version


# Which rows of a job's report mean that it failed.
FAILURES = {"validated_load": "violations > 0", "run_all_jobs": "status = 'failed'",
            "run_all_jobs_from_csv": "status = 'failed'"}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="cohort_analytics", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir", help="folder holding one Parquet table per extract")
    parser.add_argument("--out", help="folder for the result's versions")
    parser.add_argument("--fall", help="fall term, for example 'Fall 2026'")
    parser.add_argument("--spring", help="the spring term that follows")
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    terms = {name: value for name in ("fall", "spring") if (value := getattr(args, name)) is not None}
    if unknown := terms.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} does not take --{', --'.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"cohort_analytics {args.job}").getOrCreate()
    result = job(spark, args.tables_dir, **terms)
    if args.out:
        version = write_version(result, args.out)
        print(version_path(args.out, version))
    else:
        print(result.count())
    if args.job in FAILURES:
        failed = result.filter(FAILURES[args.job]).collect()  # a report has a few rows
        for row in failed:
            print(*row.asDict().values(), sep="\t", file=sys.stderr)
        if failed:
            sys.exit(1)


if __name__ == "__main__":
    main()
