"""Eight-year completion compared: with peer institutions, and from year to year;
and the institutions most similar to each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_analytics.functions import NUMBER_PATTERN, parse_count
from cohort_analytics.operators.nearest import nearest_in_plane
from cohort_analytics.plans.sqltext import NUMBER_RE, count_sql
from cohort_analytics.plans.surveys import GRADUATION, KEY, completion_rate, keep_condition
from cohort_analytics.sources import read_table

COHORT = "10"
#: Survey year of the current outcome-measures extract.
CURRENT_YEAR = 2022
AWARDS = ("OMCERT8", "OMASSC8", "OMBACH8")
NO_AWARD = "OMNOAWD"
#: Similar institutions listed for each.
PEERS = 10
#: Completion rates are ranked slice by slice, so many tasks share one large peer group.
SLICES = 1000


def completions(om: DataFrame, cohort: str, *by: str) -> DataFrame:
    """Eight-year ``awards`` and ``no_award`` of one cohort summed per ``by``;
    ``complete`` tells whether all summed cells were numbers."""
    cells = (*AWARDS, NO_AWARD)
    parsed = [F.coalesce(F.col(c).rlike(NUMBER_PATTERN), F.lit(False)) for c in cells]
    return (om.filter((F.col("OMCHRT") == cohort) & F.col(KEY).isNotNull()).groupBy(*by)
            .agg(F.sum(sum((parse_count(F.col(c)) for c in AWARDS[1:]), parse_count(F.col(AWARDS[0])))).alias("awards"),
                 F.sum(parse_count(F.col(NO_AWARD))).alias("no_award"),
                 F.bool_and(parsed[0] & parsed[1] & parsed[2] & parsed[3]).alias("complete")))


def standings(rows: DataFrame, group: str, value: str) -> tuple[DataFrame, DataFrame]:
    """Rank and median of ``value`` (not NULL) within each ``group``.

    Returns (group, value, rank), one row per distinct value, where rank is 1
    plus the number of rows with a greater value, and (group, peers, median).
    Values are counted first and ranked within slices of their range, so no
    task sorts a whole group.
    """
    counts = (rows.groupBy(group, value).agg(F.count(F.lit(1)).alias("n"))
              .withColumn("slice", F.floor(F.col(value) * SLICES)))
    higher = Window.partitionBy(group).orderBy(F.desc("slice")).rowsBetween(Window.unboundedPreceding, -1)
    slices = (counts.groupBy(group, "slice").agg(F.sum("n").alias("n"))
              .select(group, "slice", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("before")))
    within = Window.partitionBy(group, "slice").orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (counts.withColumn("above", F.coalesce(F.sum("n").over(within), F.lit(0)))
              .join(slices, [group, "slice"])
              .select(group, value, "n", (F.col("before") + F.col("above")).alias("above")))
    totals = rows.groupBy(group).agg(F.count(F.lit(1)).alias("peers"))

    def covers(position: Column) -> Column:
        return F.when((F.col("above") < position) & (position <= F.col("above") + F.col("n")), F.col(value))

    middle = ranked.join(totals, group).groupBy(group).agg(
        F.first("peers").alias("peers"),
        ((F.max(covers(F.floor((F.col("peers") + 1) / 2))) + F.max(covers(F.floor(F.col("peers") / 2) + 1))) / 2)
        .alias("median"))
    return ranked.select(group, value, (F.col("above") + 1).alias("rank")), middle


def compare_with_peers(hd: DataFrame, om: DataFrame, cohort: str = COHORT) -> DataFrame:
    """Each institution's completion beside that of its peers: institutions of
    the same sector whose size lies in the same power of two."""
    size = F.col("awards") + F.col("no_award")
    rated = (completions(om, cohort, KEY).withColumn("size", size).filter("size >= 1")
             .withColumn("completion_rate", F.col("awards") / F.col("size")))
    sectors = hd.filter((F.col("DEGGRANT") == "1") & F.col(KEY).isNotNull()).select(
        KEY, F.col("SECTOR").alias("Sector_Code")).distinct()
    # A struct, so that institutions without a sector have peers too.
    peer = F.struct("Sector_Code", F.length(F.bin("size")).alias("band"))
    rows = sectors.join(rated, KEY).withColumn("peer_group", peer)
    ranks, groups = standings(rows, "peer_group", "completion_rate")
    return (rows.join(ranks, ["peer_group", "completion_rate"]).join(groups, "peer_group")
            .select(KEY, "Sector_Code", "size", "completion_rate", "complete", "peers",
                    F.col("median").alias("peer_median"), (F.col("completion_rate") - F.col("median")).alias("gap"),
                    F.col("rank").cast("long").alias("rank")))


def changes_by_year(current: DataFrame, earlier: DataFrame, cohort: str = COHORT,
                    current_year: int = CURRENT_YEAR) -> DataFrame:
    """Each institution's completion per survey year and its change from the
    calendar year before; missing years are not bridged."""
    cells = (KEY, "OMCHRT", *AWARDS, NO_AWARD)
    rows = current.select(*cells, F.lit(current_year).alias("survey_year")).unionByName(
        earlier.filter(F.col("SURVEY_YEAR").rlike(r"^[0-9]{4}\z"))
        .select(*cells, F.col("SURVEY_YEAR").cast("int").alias("survey_year")))
    rated = completions(rows, cohort, KEY, "survey_year").withColumn(
        "completion_rate", completion_rate(F.col("awards"), F.col("no_award")))
    # At most one row per institution and year.
    years = Window.partitionBy(KEY).orderBy("survey_year")
    last = F.lag(F.struct("survey_year", "completion_rate", "complete")).over(years)
    follows = F.col("last.survey_year") == F.col("survey_year") - 1
    return (rated.withColumn("last", last)
            .withColumn("previous_rate", F.when(follows, F.col("last.completion_rate")))
            .withColumn("change", F.col("completion_rate") - F.col("previous_rate"))
            .select(KEY, "survey_year", "completion_rate", "previous_rate", "change",
                    (F.col("change").isNotNull() & F.col("complete") & F.coalesce("last.complete", F.lit(False)))
                    .alias("comparable")))


def similar_institutions(hd: DataFrame, gr: DataFrame, peers: int = PEERS) -> DataFrame:
    """For each degree-granting institution the ``peers`` most similar ones of its
    sector, by size of the bachelor's cohort (as a logarithm) and share of women.

    Both count in standard deviations over all institutions.  An institution
    listed under several sectors has peers in each.
    """
    men, women = (F.sum(F.greatest(parse_count(F.col(c)), F.lit(0))) for c in ("GRTOTLM", "GRTOTLW"))
    cohorts = gr.filter(keep_condition(gr, GRADUATION)).groupBy(KEY).agg(men.alias("men"), women.alias("women")).filter("men + women >= 1")
    listed = hd.filter(F.col("DEGGRANT") == "1").select(KEY, F.col("SECTOR").alias("Sector_Code")).distinct()
    traits = (cohorts.join(listed.select(KEY).distinct(), KEY)
              .select(KEY, F.log(F.col("men") + F.col("women")).alias("size"), (F.col("women") / (F.col("men") + F.col("women"))).alias("share")))
    spread = traits.agg(F.stddev_pop("size").alias("size_spread"), F.stddev_pop("share").alias("share_spread"))  # one row
    scaled = [F.coalesce(F.try_divide(F.col(c), F.col(f"{c}_spread")), F.lit(0.0)).alias(c) for c in ("size", "share")]
    points = listed.join(traits.crossJoin(F.broadcast(spread)).select(KEY, *scaled), KEY)
    return (nearest_in_plane(points, "Sector_Code", KEY, "size", "share", peers)
            .select(KEY, "Sector_Code", "rank", F.col("peer").alias("peer_id"), "distance"))


# Jobs ---------------------------------------------------------------------

def peer_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completion of each institution against peers of its sector and size."""
    return compare_with_peers(read_table(spark, tables_dir, "hd_survey"), read_table(spark, tables_dir, "om_survey"))


def nearest_peer_institutions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most similar institutions of each, as its comparison group."""
    return similar_institutions(read_table(spark, tables_dir, "hd_survey"), read_table(spark, tables_dir, "gr_survey"))


def survey_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each institution's completion between survey years."""
    return changes_by_year(read_table(spark, tables_dir, "om_survey"),
                           read_table(spark, tables_dir, "om_survey_earlier"))


# Reference SQL (DuckDB dialect). ------------------------------------------

_SUMS_SQL = f"""sum({' + '.join(count_sql(c) for c in AWARDS)}) AS awards, sum({count_sql(NO_AWARD)}) AS no_award,
       bool_and({' AND '.join(f"COALESCE(regexp_matches({c}, '{NUMBER_RE}'), false)" for c in (*AWARDS, NO_AWARD))}) AS complete"""

PEER_BENCHMARK_SQL = f"""
WITH o AS (SELECT UNITID, {_SUMS_SQL} FROM om_survey WHERE OMCHRT = '10' GROUP BY UNITID),
r AS (SELECT DISTINCT o.UNITID, h.SECTOR AS Sector_Code, CAST(awards + no_award AS BIGINT) AS size,
             awards / (awards + no_award) AS completion_rate, complete,
             length(bin(CAST(awards + no_award AS BIGINT))) AS band
      FROM o JOIN hd_survey h ON h.UNITID = o.UNITID AND h.DEGGRANT = '1' WHERE awards + no_award >= 1),
g AS (SELECT *, count(*) OVER p AS peers, median(completion_rate) OVER p AS peer_median,
             rank() OVER (PARTITION BY Sector_Code, band ORDER BY completion_rate DESC) AS rank
      FROM r WINDOW p AS (PARTITION BY Sector_Code, band))
SELECT UNITID, Sector_Code, size, completion_rate, complete, peers, peer_median,
       completion_rate - peer_median AS gap, rank
FROM g
"""

SURVEY_YEAR_OVER_YEAR_SQL = f"""
WITH u AS (SELECT '{CURRENT_YEAR}' AS y, UNITID, OMCHRT, {', '.join((*AWARDS, NO_AWARD))} FROM om_survey
           UNION ALL SELECT SURVEY_YEAR, UNITID, OMCHRT, {', '.join((*AWARDS, NO_AWARD))} FROM om_survey_earlier),
s AS (SELECT UNITID, CAST(y AS INTEGER) AS survey_year, {_SUMS_SQL} FROM u
      WHERE OMCHRT = '10' AND UNITID IS NOT NULL AND regexp_full_match(y, '[0-9]{{4}}') GROUP BY 1, 2),
r AS (SELECT *, CASE WHEN awards + no_award <> 0 THEN awards / (awards + no_award) END AS rate FROM s)
SELECT a.UNITID, a.survey_year, a.rate AS completion_rate, b.rate AS previous_rate, a.rate - b.rate AS change,
       COALESCE(a.rate - b.rate IS NOT NULL AND a.complete AND b.complete, false) AS comparable
FROM r a LEFT JOIN r b ON b.UNITID = a.UNITID AND b.survey_year = a.survey_year - 1
"""

# Without peer_id, as equally near peers may be listed in any order.
NEAREST_PEER_DISTANCES_SQL = f"""
WITH g AS (SELECT UNITID, sum(greatest({count_sql('GRTOTLM')}, 0)) AS m, sum(greatest({count_sql('GRTOTLW')}, 0)) AS w
           FROM gr_survey WHERE GRTYPE = '2' AND CHRTSTAT = '12' GROUP BY UNITID),
t AS (SELECT UNITID, ln(m + w) AS a, w / (m + w) AS b FROM g
      WHERE m + w >= 1 AND UNITID IN (SELECT UNITID FROM hd_survey WHERE DEGGRANT = '1')),
s AS (SELECT DISTINCT h.UNITID, SECTOR, a / (SELECT stddev_pop(a) FROM t) AS x, b / (SELECT stddev_pop(b) FROM t) AS y
      FROM hd_survey h JOIN t USING (UNITID) WHERE DEGGRANT = '1')
SELECT o.UNITID, o.SECTOR AS Sector_Code, CAST(row_number() OVER (PARTITION BY o.UNITID, o.SECTOR ORDER BY d) AS INT) AS rank, d AS distance
FROM (SELECT o.UNITID, o.SECTOR, sqrt((o.x - p.x) ** 2 + (o.y - p.y) ** 2) AS d
      FROM s o JOIN s p ON o.SECTOR IS NOT DISTINCT FROM p.SECTOR AND o.UNITID <> p.UNITID) o QUALIFY rank <= {PEERS}
"""
