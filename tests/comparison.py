"""Comparing a job's rows with those of SQL that DuckDB runs over the same tables."""

import datetime

import duckdb

TABLES = ["students", "enrollments", "degrees", "loss_roster", "student_addresses",
          "zip_state_weights", "hd_survey", "om_survey", "gr_survey", "gr200_survey", "ef_survey",
          "student_programs", "om_survey_earlier"]


def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def _norm_value(v):
    import numbers

    import pandas as pd

    if v is None or v is pd.NA or v is pd.NaT:
        return None
    import numpy as np

    if isinstance(v, datetime.date):  # some frames hold dates as midnights
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (list, np.ndarray)):
        return [_norm_value(x) for x in v]
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, numbers.Number):
        f = float(v)
        return None if f != f else round(f, 6)
    return str(v)


def rows_of(pdf):
    return sorted((tuple(repr(_norm_value(x)) for x in r) for r in pdf.itertuples(index=False)))


def assert_same_rows(spark_df, con, sql):
    got = spark_df.toPandas()
    exp = con.execute(sql).df()
    assert list(got.columns) == list(exp.columns)
    assert rows_of(got) == rows_of(exp)
