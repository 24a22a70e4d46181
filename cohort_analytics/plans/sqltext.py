"""Fragments of DuckDB SQL shared by the reference queries beside each job.

The reference SQL states, independently of the DataFrame code, what a job
returns; tests run it on DuckDB over the same tables and compare.
"""

from __future__ import annotations

NUMBER_RE = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
INTEGER_RE = r"^\s*[+-]?[0-9]+\s*$"
INTEGRAL_RE = r"^\s*[+-]?[0-9]+(\.0*)?\s*$"
TERM_RE = r"^\s*(spring|summer|fall)\s*([0-9]{4})\s*$"
MISSING_SQL_LIST = (
    "'', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', "
    "'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'"
)


def count_sql(col: str) -> str:
    """A survey count cell parsed as a long, 0 when it is not a number."""
    return (
        f"COALESCE(CASE WHEN regexp_matches({col}, '{INTEGER_RE}') "
        f"THEN TRY_CAST(trim({col}) AS BIGINT) "
        f"WHEN regexp_matches({col}, '{NUMBER_RE}') "
        f"THEN CAST(trunc(TRY_CAST(trim({col}) AS DOUBLE)) AS BIGINT) END, 0)"
    )


def rate_sql(col: str) -> str:
    """A survey percentage cell parsed as a double, 0.0 when not a number."""
    return (
        f"COALESCE(CASE WHEN regexp_matches({col}, '{NUMBER_RE}') "
        f"THEN TRY_CAST(trim({col}) AS DOUBLE) END, 0.0)"
    )


def integral_sql(col: str) -> str:
    """Whole-number credit text as a long, else NULL."""
    return (
        f"CASE WHEN regexp_matches({col}, '{INTEGRAL_RE}') "
        f"THEN TRY_CAST(regexp_extract({col}, '^\\s*([+-]?[0-9]+)', 1) AS BIGINT) END"
    )


def null_if_missing_sql(col: str) -> str:
    return f"CASE WHEN {col} IN ({MISSING_SQL_LIST}) THEN NULL ELSE {col} END"


def term_label_sql(col: str) -> str:
    """Canonical 'Fall 2025' label of raw term text, NULL when it does not parse."""
    season = f"regexp_extract(lower({col}), '{TERM_RE}', 1)"
    year = f"regexp_extract(lower({col}), '{TERM_RE}', 2)"
    return (
        f"CASE WHEN regexp_matches(lower({col}), '{TERM_RE}') THEN "
        f"upper(substr({season}, 1, 1)) || substr({season}, 2) || ' ' || {year} END"
    )


def term_seq_sql(col: str) -> str:
    """Spring Y < Summer Y < Fall Y order of raw term text."""
    season = f"regexp_extract(lower({col}), '{TERM_RE}', 1)"
    year = f"regexp_extract(lower({col}), '{TERM_RE}', 2)"
    return (
        f"CASE WHEN regexp_matches(lower({col}), '{TERM_RE}') THEN "
        f"CAST({year} AS INT) * 3 + CASE {season} WHEN 'spring' THEN 0 "
        f"WHEN 'summer' THEN 1 ELSE 2 END END"
    )


def regular_seq_sql(col: str, summer_as_fall: bool = False) -> str:
    """Spring Y < Fall Y order of raw term text; Summer NULL or the next Fall."""
    season = f"regexp_extract(lower({col}), '{TERM_RE}', 1)"
    year = f"regexp_extract(lower({col}), '{TERM_RE}', 2)"
    summer = "1" if summer_as_fall else "NULL"
    return (
        f"CASE WHEN regexp_matches(lower({col}), '{TERM_RE}') THEN "
        f"CAST({year} AS INT) * 2 + CASE {season} WHEN 'spring' THEN 0 "
        f"WHEN 'summer' THEN {summer} ELSE 1 END END"
    )


def counting_sql(col: str) -> str:
    """A registration flag that counts: trimmed and upper-cased 'Y'."""
    return f"upper(regexp_replace({col}, '^\\s+|\\s+$', '', 'g')) = 'Y'"
