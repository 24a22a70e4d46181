"""Bounds for redacted cells of the outcome-measures survey.

Two rules tie the cells of a row: awards never fall from 4 to 6 to 8 years, and
students without an award are enrolled, transferred or unknown.  What the known
cells leave open for a redacted one is plain arithmetic within its row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_analytics.functions import strip
from cohort_analytics.functions.numeric import NUMBER_PATTERN, parse_count
from cohort_analytics.plans.sqltext import NUMBER_RE, count_sql
from cohort_analytics.sources import read_table

#: Awards within 4, 6 and 8 years; their sums never fall.
AWARDS = (("OMCERT4", "OMASSC4", "OMBACH4"), ("OMCERT6", "OMASSC6", "OMBACH6"), ("OMCERT8", "OMASSC8", "OMBACH8"))
#: Students without an award, and what became of them.
NO_AWARD, STATUSES = "OMNOAWD", ("OMENRYI", "OMENRAI", "OMENRUN")


def _add(columns: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, columns)


def redaction_bounds(survey: DataFrame) -> DataFrame:
    """For each redacted cell the least and greatest count that it may hold."""
    cells = [c for group in AWARDS for c in group] + [*STATUSES, NO_AWARD]
    value = {c: F.when(F.col(c).rlike(NUMBER_PATTERN) & (parse_count(F.col(c)) >= 0), parse_count(F.col(c))) for c in cells}
    rows = survey.select("UNITID", "OMCHRT", *[F.coalesce(strip(F.col(c)) == "R", F.lit(False)).alias(f"redacted_{c}") for c in cells],
                         *[value[c].alias(c) for c in cells])

    def known(group: tuple[str, ...]) -> Column:
        return _add([F.coalesce(F.col(c), F.lit(0)) for c in group])

    def unknown(group: tuple[str, ...]) -> Column:
        return _add([F.col(c).isNull().cast("int") for c in group])

    def full(group: tuple[str, ...]) -> Column:
        return F.when(unknown(group) == 0, known(group))

    none, zero = F.lit(None).cast("long"), F.lit(0).cast("long")
    # No sum may exceed a later one that is fully known.
    awards_fit = reduce(lambda a, b: a & b, [F.coalesce(known(AWARDS[i]) <= full(AWARDS[j]), F.lit(True)) for i, j in ((0, 1), (0, 2), (1, 2))])
    found = []
    for i, group in enumerate(AWARDS):
        before = F.greatest(zero, zero, *[known(g) for g in AWARDS[:i]])
        after = F.least(none, none, *[full(g) for g in AWARDS[i + 1:]])
        lower = F.when(unknown(group) == 1, F.greatest(zero, before - known(group))).otherwise(zero)
        found += [(c, lower, after - known(group), awards_fit) for c in group]
    rest = F.col(NO_AWARD) - known(STATUSES)
    lower = F.when(unknown(STATUSES) == 1, F.coalesce(rest, zero)).otherwise(zero)
    found += [(c, lower, rest, F.coalesce(rest >= 0, F.lit(True))) for c in STATUSES]
    found += [(NO_AWARD, known(STATUSES), full(STATUSES), F.lit(True))]
    cell = F.explode(F.array(*[
        F.when(F.col(f"redacted_{c}"), F.struct(F.lit(c).alias("column_name"), F.when(fits, lower).alias("lower"),
                                                F.when(fits, upper).alias("upper"), fits.alias("consistent")))
        for c, lower, upper, fits in found]))
    return rows.select("UNITID", "OMCHRT", cell.alias("cell")).filter("cell is not null").select("UNITID", "OMCHRT", "cell.*")


def survey_redaction_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounds for every redacted cell of the outcome-measures survey."""
    return redaction_bounds(read_table(spark, tables_dir, "om_survey"))


# Reference SQL (DuckDB dialect). ------------------------------------------

def _known_sql(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '{NUMBER_RE}') AND {count_sql(c)} >= 0 THEN {count_sql(c)} END"


def _cell_sql(c: str, own: str, others: list[str], floor: str, roof: str, fits: str) -> str:
    open_cells = " OR ".join(f"{o} IS NULL" for o in others)
    return (f"SELECT UNITID, OMCHRT, '{c}' AS column_name, {fits} AS consistent, "
            f"CASE WHEN {open_cells} THEN 0 ELSE greatest(0, {floor} - {own}) END AS lo, {roof} - {own} AS hi FROM v WHERE r_{c}")


def _bounds_sql() -> str:
    cells = [c for g in AWARDS for c in g] + [*STATUSES, NO_AWARD]
    base = ", ".join(f"{_known_sql(c)} AS {c}, COALESCE(regexp_full_match({c}, '\\s*R\\s*'), false) AS r_{c}" for c in cells)
    low = [" + ".join(f"COALESCE({c}, 0)" for c in g) for g in (*AWARDS, STATUSES)]
    sums = [" + ".join(g) for g in (*AWARDS, STATUSES)]
    extra = ", ".join(f"{a} AS k{i}, {b} AS s{i}" for i, (a, b) in enumerate(zip(low, sums)))
    fits = "COALESCE(k0 <= s1, true) AND COALESCE(k0 <= s2, true) AND COALESCE(k1 <= s2, true)"
    floors, roofs = ("0", "k0", "greatest(k0, k1)"), ("least(s1, s2)", "s2", "CAST(NULL AS BIGINT)")
    parts = [_cell_sql(c, f"k{i}", [o for o in g if o != c], floors[i], roofs[i], fits) for i, g in enumerate(AWARDS) for c in g]
    parts += [_cell_sql(c, "k3", [o for o in STATUSES if o != c], f"COALESCE({NO_AWARD}, 0)", NO_AWARD, f"COALESCE({NO_AWARD} >= k3, true)")
              for c in STATUSES]
    parts.append(f"SELECT UNITID, OMCHRT, '{NO_AWARD}', true, k3, s3 FROM v WHERE r_{NO_AWARD}")
    return (f"WITH u AS (SELECT UNITID, OMCHRT, {base} FROM om_survey), v AS (SELECT *, {extra} FROM u), b AS ({' UNION ALL '.join(parts)}) "
            "SELECT UNITID, OMCHRT, column_name, CASE WHEN consistent THEN lo END AS lower, "
            "CASE WHEN consistent THEN hi END AS upper, consistent FROM b")


SURVEY_REDACTION_BOUNDS_SQL = _bounds_sql()
