"""Institution survey integration: five extracts into one wide outcomes table.

Each survey extract is normalised by one declarative :class:`SurveySpec`
(row filter, measures to parse, renames, award totals) applied by one
function, then the four normalised results are left-joined to the
institution directory on ``UNITID``.  Every join uses the same key, so Spark
hash-partitions each input once and the growing left side keeps its
partitioning through all four joins: five exchanges and no reshuffle of
intermediate results.

Semantics kept on purpose: nothing is deduplicated before the joins, so
repeated keys multiply rows; a missing ``UNITID`` becomes the text 'nan' so
missing keys match one another; measures from a side with no match are 0.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_analytics.functions import NUMBER_PATTERN, parse_count, parse_rate, strip
from cohort_analytics.operators.skew import HOT_KEY_ROWS, left_join_salted
from cohort_analytics.session import data_tag, job_dir, shared_dir
from cohort_analytics.sources import export_once, read_csv_mixed_encoding, read_table, write_csv
from cohort_analytics.plans.sqltext import count_sql, rate_sql

KEY = "UNITID"


@dataclass(frozen=True)
class SurveySpec:
    """How one survey extract becomes a typed, renamed table keyed by UNITID."""

    name: str
    counts: dict = field(default_factory=dict)        # code -> output name, parsed as long
    rates: dict = field(default_factory=dict)         # code -> output name, parsed as double
    labels: dict = field(default_factory=dict)        # code -> output name, kept as text
    equals: dict = field(default_factory=dict)        # code -> required exact text
    totals: dict = field(default_factory=dict)        # total name -> codes summed
    optional: bool = False                            # measures may be absent


DIRECTORY = SurveySpec(
    name="hd_survey",
    labels={"INSTNM": "Institution_Name", "STABBR": "State", "SECTOR": "Sector_Code"},
)

OUTCOMES = SurveySpec(
    name="om_survey",
    labels={"OMCHRT": "Cohort_Type"},
    counts={
        "OMCERT4": "Award_4Year_Cert", "OMASSC4": "Award_4Year_Assoc", "OMBACH4": "Award_4Year_Bach",
        "OMCERT6": "Award_6Year_Cert", "OMASSC6": "Award_6Year_Assoc", "OMBACH6": "Award_6Year_Bach",
        "OMCERT8": "Award_8Year_Cert", "OMASSC8": "Award_8Year_Assoc", "OMBACH8": "Award_8Year_Bach",
        "OMENRYI": "Still_Enrolled_8Year", "OMENRAI": "Transfer_Out_8Year",
        "OMENRUN": "Attrition_Unknown_8Year", "OMNOAWD": "No_Award_8Year",
    },
    totals={
        "Award_4Year": ("OMCERT4", "OMASSC4", "OMBACH4"),
        "Award_6Year": ("OMCERT6", "OMASSC6", "OMBACH6"),
        "Award_8Year": ("OMCERT8", "OMASSC8", "OMBACH8"),
    },
    optional=True,
)

GRADUATION = SurveySpec(
    name="gr_survey",
    equals={"GRTYPE": "2", "CHRTSTAT": "12"},
    counts={"GRTOTLT": "GR_Cohort_Total", "GRTOTLM": "GR_Cohort_Male", "GRTOTLW": "GR_Cohort_Female"},
)

EXTENDED = SurveySpec(
    name="gr200_survey",
    counts={
        "BAREVCT": "BA_Cohort_200Pct", "BAEXCLU": "BA_200Pct_Exclusions",
        "BAAC200": "BA_Still_Enrolled_200Pct", "BANC200": "BA_Still_Enrolled_Count_200Pct",
        "BAGR200": "BA_200Pct_Completers", "BASTEND": "BA_Persistence_200Pct",
    },
)

RETENTION = SurveySpec(
    name="ef_survey",
    rates={"RET_PCF": "Retention_Rate_FullTime_Pct", "RET_PCP": "Retention_Rate_PartTime_Pct"},
)

SIDES = (OUTCOMES, GRADUATION, EXTENDED, RETENTION)
DEGREE_GRANTING_SECTORS = ("1", "2", "3", "4", "5", "6")


def key_text(c: Column) -> Column:
    """The join key as text; a missing key becomes 'nan' so such keys match."""
    return F.coalesce(c.cast("string"), F.lit("nan"))


def degree_granting(df: DataFrame) -> Column:
    """DEGGRANT exactly '1'; without that column, SECTOR exactly '1'..'6'."""
    if "DEGGRANT" in df.columns:
        return F.col("DEGGRANT") == "1"
    return F.col("SECTOR").isin(*DEGREE_GRANTING_SECTORS)


def keep_condition(df: DataFrame, spec: SurveySpec) -> Column:
    """The row filter of ``spec`` over ``df`` (always true when it has none)."""
    cond = degree_granting(df) if spec is DIRECTORY else F.lit(True)
    for code, value in spec.equals.items():
        cond = cond & (F.col(code) == F.lit(value))
    return F.coalesce(cond, F.lit(False))


def normalize_survey(df: DataFrame, spec: SurveySpec) -> DataFrame:
    """Filter, parse and rename one survey extract as ``spec`` says."""
    present = set(df.columns)
    if spec is DIRECTORY or spec.equals:
        df = df.filter(keep_condition(df, spec))
    cols = [key_text(F.col(KEY)).alias(KEY)]
    cols += [F.col(c).alias(n) for c, n in spec.labels.items()]

    def usable(code):
        if code in present:
            return True
        if spec.optional:
            return False
        raise KeyError(f"{spec.name} lacks column {code}")

    cols += [parse_count(F.col(c)).alias(n) for c, n in spec.counts.items() if usable(c)]
    cols += [parse_rate(F.col(c)).alias(n) for c, n in spec.rates.items() if usable(c)]
    for total, codes in spec.totals.items():
        have = [c for c in codes if c in present]
        if not have:
            continue
        if len(have) < len(codes):
            missing = [c for c in codes if c not in present]
            raise KeyError(f"{spec.name}: {total} needs {', '.join(missing)}")
        cols.append(reduce(lambda a, b: a + b, [parse_count(F.col(c)) for c in codes]).alias(total))
    return df.select(*cols)


def merge_surveys(directory: DataFrame, sides: list[DataFrame],
                  hot: list[DataFrame | None] | None = None) -> DataFrame:
    """Left-join each normalised side to the directory on UNITID, zero-filling.

    Measures of a side without a match are 0 (0.0 for rates); labels such as
    ``Cohort_Type`` stay NULL.  ``hot[i]`` holds keys with very many rows in
    ``sides[i]``; they are salted so they do not serialise on one task.
    """
    merged = directory
    for i, side in enumerate(sides):
        salted = hot[i] if hot else None
        merged = merged.join(side, KEY, "left") if salted is None else left_join_salted(merged, side, KEY, salted)
    fills = {}
    for f in merged.schema.fields:
        if f.name in directory.columns:
            continue
        t = f.dataType.simpleString()
        if t in ("bigint", "int"):
            fills[f.name] = 0
        elif t == "double":
            fills[f.name] = 0.0
    return merged.fillna(fills)


def normalized_surveys(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {spec.name: normalize_survey(frames[spec.name], spec)
            for spec in (DIRECTORY,) + SIDES}


def read_surveys(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {spec.name: read_table(spark, tables_dir, spec.name) for spec in (DIRECTORY,) + SIDES}


def read_survey_csvs(spark: SparkSession, csv_dir: str) -> dict[str, DataFrame]:
    """Survey extracts as CSV folders ``<csv_dir>/<name>/``, decoded per file."""
    return {spec.name: read_csv_mixed_encoding(spark, f"{csv_dir.rstrip('/')}/{spec.name}")
            for spec in (DIRECTORY,) + SIDES}


def outcomes_table(frames: dict[str, DataFrame], hot_rows: int = HOT_KEY_ROWS,
                   fan: DataFrame | None = None) -> DataFrame:
    """The merged outcomes table.

    Keys with at least ``hot_rows`` rows in a survey are found from the
    per-key counts ``fan`` (computed here when not given) and salted.
    """
    norm = normalized_surveys(frames)
    counts = ["om_rows", "gr_rows", "gr200_rows", "ef_rows"]
    fan = key_fanout(frames) if fan is None else fan.filter(F.col("hd_rows") > 0)
    shared_dir(fan.sparkSession)
    flagged = fan.filter(F.greatest(*counts) >= hot_rows).select(KEY, *counts).checkpoint()
    most = flagged.agg(*[F.max(c).alias(c) for c in counts]).first()
    hot = [flagged.filter(F.col(c) >= hot_rows) if (most[c] or 0) >= hot_rows else None for c in counts]
    return merge_surveys(norm[DIRECTORY.name], [norm[s.name] for s in SIDES], hot)


TAGS = {"hd_survey": "hd", "om_survey": "om", "gr_survey": "gr", "gr200_survey": "gr200", "ef_survey": "ef"}


def key_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """Per UNITID (as text, NULL as 'nan'): rows read and rows kept by each
    normalised result, and its row count in the merged table.

    One union of the five keys and one aggregation: the merged row count of
    a key is hd_rows times max(1, rows) of every other side.  Summed over
    keys the counts give the manifest; keys with hd_rows > 0 give the merge
    fan-out.
    """
    keys = reduce(DataFrame.unionByName, [
        frames[spec.name].select(key_text(F.col(KEY)).alias(KEY), F.lit(TAGS[spec.name]).alias("src"),
                                 keep_condition(frames[spec.name], spec).alias("kept"))
        for spec in (DIRECTORY,) + SIDES
    ])
    aggs = []
    for tag in TAGS.values():
        aggs.append(F.count_if(F.col("src") == tag).alias(f"{tag}_read"))
        aggs.append(F.count_if((F.col("src") == tag) & F.col("kept")).alias(f"{tag}_rows"))
    counts = keys.groupBy(KEY).agg(*aggs)
    merged = F.col("hd_rows")
    for tag in ("om", "gr", "gr200", "ef"):
        merged = merged * F.greatest(F.lit(1).cast("long"), F.col(f"{tag}_rows"))
    return counts.withColumn("merged_rows", merged)


def key_fanout(frames: dict[str, DataFrame]) -> DataFrame:
    """Rows per directory UNITID in each normalised result and in the merge."""
    return key_counts(frames).filter(F.col("hd_rows") > 0)


# Free-text description of each manifest row.
MANIFEST_NOTES = {
    "hd_survey": "Institution directory; kept rows with DEGGRANT exactly 1.",
    "om_survey": "Outcome measures; all rows kept, counts parsed, award totals added.",
    "gr_survey": "Graduation cohorts; kept rows with GRTYPE 2 and CHRTSTAT 12.",
    "gr200_survey": "Completion within 200% of normal time; all rows kept.",
    "ef_survey": "Retention percentages; all rows kept.",
    "institution_outcomes": "Directory left-joined to the four other surveys on UNITID; rows multiply "
                            "for repeated keys and unmatched measures are 0.",
}


def manifest(frames: dict[str, DataFrame], counts: DataFrame | None = None) -> DataFrame:
    """Rows read and kept per extract, and rows of the merged table, summed
    from the per-key counts (computed here when not given)."""
    counts = key_counts(frames) if counts is None else counts
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
            for tag in TAGS.values() for c in (f"{tag}_read", f"{tag}_rows")]
    sums.append(F.coalesce(F.sum("merged_rows"), F.lit(0)).cast("long").alias("merged_rows"))
    total = counts.agg(*sums)
    rows = [F.struct(F.lit(name).alias("source"), F.col(f"{tag}_read").alias("rows_read"),
                     F.col(f"{tag}_rows").alias("rows_kept"), F.lit(MANIFEST_NOTES[name]).alias("notes"))
            for name, tag in TAGS.items()]
    rows.append(F.struct(F.lit("institution_outcomes").alias("source"), F.col("merged_rows").alias("rows_read"),
                         F.col("merged_rows").alias("rows_kept"),
                         F.lit(MANIFEST_NOTES["institution_outcomes"]).alias("notes")))
    return total.select(F.explode(F.array(*rows)).alias("m")).select("m.*")


def completion_rate(awards: Column, no_award: Column) -> Column:
    den = awards + no_award
    return F.when(den != 0, awards / den)


def retention_vs_completion_rows(merged: DataFrame, cohort: str = "10") -> DataFrame:
    """Merged rows of one cohort with retention (0 read as unreported) and
    eight-year completion rate."""
    return merged.filter(F.col("Cohort_Type") == F.lit(cohort)).select(
        KEY, "Institution_Name", "State", "Sector_Code",
        F.when(F.col("Retention_Rate_FullTime_Pct") != 0.0,
               F.col("Retention_Rate_FullTime_Pct")).alias("Retention_Rate_FullTime_Pct"),
        completion_rate(F.col("Award_8Year"), F.col("No_Award_8Year")).alias("Completion_Rate_8Year"),
    )


def fit_line(points: DataFrame, x: Column, y: Column) -> DataFrame:
    """Ordinary least squares of y on x with r squared, as one aggregation.

    All three are NULL with fewer than two rows or when all x are equal.
    """
    varied = F.min(x) < F.max(x)
    return points.agg(
        F.count(F.lit(1)).alias("rows"),
        F.when(varied, F.regr_slope(y, x)).alias("slope"),
        F.when(varied, F.regr_intercept(y, x)).alias("intercept"),
        F.when(varied, F.regr_r2(y, x)).alias("r_squared"),
    )


def om_completion(om: DataFrame, cohort: str) -> DataFrame:
    """Per UNITID of one cohort: summed eight-year awards and no-award counts."""
    awards = parse_count(F.col("OMCERT8")) + parse_count(F.col("OMASSC8")) + parse_count(F.col("OMBACH8"))
    return (om.filter(F.col("OMCHRT") == F.lit(cohort))
            .groupBy(KEY)
            .agg(F.sum(awards).alias("awards"), F.sum(parse_count(F.col("OMNOAWD"))).alias("no_award")))


# Jobs ---------------------------------------------------------------------

def institution_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_survey(read_table(spark, tables_dir, "hd_survey"), DIRECTORY)


def outcome_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_survey(read_table(spark, tables_dir, "om_survey"), OUTCOMES)


def graduation_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_survey(read_table(spark, tables_dir, "gr_survey"), GRADUATION)


def extended_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_survey(read_table(spark, tables_dir, "gr200_survey"), EXTENDED)


def retention_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_survey(read_table(spark, tables_dir, "ef_survey"), RETENTION)


def export_outcomes(frames: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the merged table as CSV and its manifest beside it; return the merge.

    The per-key row counts serve both the hot-key check and the manifest, so
    they are computed once and checkpointed to the shared folder.
    """
    shared_dir(next(iter(frames.values())).sparkSession)
    counts = key_counts(frames).checkpoint()
    merged = export_once(outcomes_table(frames, fan=counts), f"{out_dir}/institution_outcomes")
    write_csv(manifest(frames, counts), f"{out_dir}/survey_manifest", single_file=True)
    return merged


def institution_outcomes(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """The merged outcomes table, exported as CSV with its manifest."""
    return export_outcomes(read_surveys(spark, tables_dir),
                           out_dir or job_dir(spark, "survey_merge", data_tag(tables_dir)))


def institution_outcomes_from_csv(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """The same merge over CSV extracts whose files may be UTF-8 or cp1252."""
    return export_outcomes(read_survey_csvs(spark, csv_dir), out_dir)


def survey_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifest(read_surveys(spark, tables_dir))


def retention_vs_completion(spark: SparkSession, tables_dir: str, cohort: str = "10") -> DataFrame:
    return retention_vs_completion_rows(outcomes_table(read_surveys(spark, tables_dir)), cohort)


def retention_completion_fit(spark: SparkSession, tables_dir: str, cohort: str = "10") -> DataFrame:
    rows = retention_vs_completion(spark, tables_dir, cohort).filter(
        F.col("Retention_Rate_FullTime_Pct").isNotNull() & F.col("Completion_Rate_8Year").isNotNull())
    return fit_line(rows, F.col("Retention_Rate_FullTime_Pct") / 100.0, F.col("Completion_Rate_8Year"))


def survey_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of the five surveys report each institution id."""
    frames = read_surveys(spark, tables_dir)
    tags = TAGS
    keyed = []
    for name, tag in tags.items():
        df = frames[name]
        grant = (F.col("DEGGRANT") == "1") if name == "hd_survey" else F.lit(False)
        keyed.append(df.filter(F.col(KEY).isNotNull()).select(
            F.col(KEY).alias(KEY), F.lit(tag).alias("src"), F.coalesce(grant, F.lit(False)).alias("grant")))
    union = reduce(DataFrame.unionByName, keyed)
    return union.groupBy(KEY).agg(
        *[F.bool_or(F.col("src") == tag).alias(f"in_{tag}") for tag in tags.values()],
        F.bool_or("grant").alias("degree_granting"),
        F.count_if(F.col("src") == "om").alias("om_rows"),
    )


def merge_fanout_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directory keys whose repeated rows multiply the merge, and by how much."""
    fan = key_fanout(read_surveys(spark, tables_dir))
    return fan.filter((F.col("hd_rows") > 1) | (F.col("gr_rows") > 1) | (F.col("gr200_rows") > 1)
                      | (F.col("ef_rows") > 1)).select(
        KEY, "hd_rows", "om_rows", "gr_rows", "gr200_rows", "ef_rows", "merged_rows")


def cell_quality(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Parsed / redacted / blank / malformed counts for each measure column."""
    aggs = [F.count(F.lit(1)).alias("cells")]
    for c in columns:
        v = F.col(c)
        parsed = v.rlike(NUMBER_PATTERN)
        redacted = ~parsed & (strip(v) == "R")
        blank = v.isNull() | v.rlike(r"^\s*$")
        aggs += [
            F.count_if(parsed).alias(f"{c}__parsed"),
            F.count_if(F.coalesce(redacted, F.lit(False))).alias(f"{c}__redacted"),
            F.count_if(blank).alias(f"{c}__blank"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__parsed").alias("parsed"),
                 F.col(f"{c}__redacted").alias("redacted"), F.col(f"{c}__blank").alias("blank"))
        for c in columns
    ])
    exploded = wide.select("cells", F.explode(rows).alias("r"))
    return exploded.select(
        F.lit(table).alias("table_name"), F.col("r.column_name").alias("column_name"),
        F.col("cells"), F.col("r.parsed").alias("parsed"), F.col("r.redacted").alias("redacted"),
        F.col("r.blank").alias("blank"),
        (F.col("cells") - F.col("r.parsed") - F.col("r.redacted") - F.col("r.blank")).alias("malformed"),
    )


def survey_cell_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    frames = read_surveys(spark, tables_dir)
    parts = [cell_quality(frames[spec.name], spec.name, list(spec.counts) + list(spec.rates))
             for spec in SIDES]
    return reduce(DataFrame.unionByName, parts)


def gr_cohort_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full bachelor's cohorts whose men plus women differ from the total."""
    gr = read_table(spark, tables_dir, "gr_survey")
    rows = gr.filter((F.col("GRTYPE") == "2") & (F.col("CHRTSTAT") == "12")).select(
        KEY, parse_count(F.col("GRTOTLT")).alias("total"),
        parse_count(F.col("GRTOTLM")).alias("men"), parse_count(F.col("GRTOTLW")).alias("women"))
    diff = F.col("total") - (F.col("men") + F.col("women"))
    return rows.withColumn("difference", diff).filter(F.col("difference") != 0)


def state_sector_outcomes(spark: SparkSession, tables_dir: str, cohort: str = "10") -> DataFrame:
    """Eight-year completion by state and sector, each outcome row counted once."""
    hd = read_table(spark, tables_dir, "hd_survey")
    pairs = hd.filter(F.col("DEGGRANT") == "1").select(
        KEY, F.col("STABBR").alias("State"), F.col("SECTOR").alias("Sector_Code")).distinct()
    per_inst = om_completion(read_table(spark, tables_dir, "om_survey"), cohort)
    joined = pairs.join(per_inst, KEY, "left")
    out = joined.groupBy("State", "Sector_Code").agg(
        F.count(F.lit(1)).alias("institutions"),
        F.coalesce(F.sum("awards"), F.lit(0)).cast("long").alias("awards_8yr"),
        F.coalesce(F.sum("no_award"), F.lit(0)).cast("long").alias("no_award_8yr"),
    )
    return out.withColumn("completion_rate", completion_rate(F.col("awards_8yr"), F.col("no_award_8yr")))


def top_completion_by_state(spark: SparkSession, tables_dir: str, cohort: str = "10",
                            k: int = 10) -> DataFrame:
    """Top ``k`` degree-granting institutions per state by completion rate.

    ``row_number() <= k`` lets Spark insert a partial per-partition limit
    before the shuffle by state, so even a state holding a large share of
    institutions sends only ``k`` candidates per partition.
    """
    from pyspark.sql import Window

    hd = read_table(spark, tables_dir, "hd_survey")
    states = hd.filter((F.col("DEGGRANT") == "1") & F.col("STABBR").isNotNull()).select(
        KEY, F.col("STABBR").alias("State")).distinct()
    per_inst = om_completion(read_table(spark, tables_dir, "om_survey"), cohort)
    rated = per_inst.filter((F.col("awards") + F.col("no_award")) != 0).select(
        KEY, (F.col("awards") / (F.col("awards") + F.col("no_award"))).alias("completion_rate"))
    joined = states.join(rated, KEY, "inner")
    w = Window.partitionBy("State").orderBy(F.col("completion_rate").desc(), F.col(KEY).asc())
    return (joined.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("State", "rank", KEY, "completion_rate"))


def retention_percentiles_by_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of full-time retention per sector."""
    hd = read_table(spark, tables_dir, "hd_survey")
    sectors = hd.filter(F.col("DEGGRANT") == "1").select(
        KEY, F.col("SECTOR").alias("Sector_Code")).distinct()
    ef = read_table(spark, tables_dir, "ef_survey")
    values = ef.select(KEY, F.when(F.col("RET_PCF").rlike(NUMBER_PATTERN),
                                   F.col("RET_PCF").try_cast("double")).alias("v")).filter(F.col("v") > 0)
    joined = values.join(sectors, KEY, "inner")
    return joined.groupBy("Sector_Code").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [0.5, 0.9], 10000).alias("p"),
    ).select("Sector_Code", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"))


# Reference SQL (DuckDB dialect) stating what the jobs above return. ---------

def _key_sql(col: str = "UNITID") -> str:
    return f"COALESCE(CAST({col} AS VARCHAR), 'nan')"


INSTITUTION_DIRECTORY_SQL = f"""
SELECT {_key_sql()} AS UNITID, INSTNM AS Institution_Name, STABBR AS State, SECTOR AS Sector_Code
FROM hd_survey WHERE DEGGRANT = '1'
"""

_OM_COLS = ", ".join(f"{count_sql(c)} AS {n}" for c, n in OUTCOMES.counts.items())
_OM_TOTALS = ", ".join(
    f"{' + '.join(count_sql(c) for c in codes)} AS {name}" for name, codes in OUTCOMES.totals.items())
OUTCOME_MEASURES_SQL = f"""
SELECT {_key_sql()} AS UNITID, OMCHRT AS Cohort_Type, {_OM_COLS}, {_OM_TOTALS}
FROM om_survey
"""

GRADUATION_COHORT_SQL = f"""
SELECT {_key_sql()} AS UNITID, {", ".join(f"{count_sql(c)} AS {n}" for c, n in GRADUATION.counts.items())}
FROM gr_survey WHERE GRTYPE = '2' AND CHRTSTAT = '12'
"""

EXTENDED_COMPLETION_SQL = f"""
SELECT {_key_sql()} AS UNITID, {", ".join(f"{count_sql(c)} AS {n}" for c, n in EXTENDED.counts.items())}
FROM gr200_survey
"""

RETENTION_RATES_SQL = f"""
SELECT {_key_sql()} AS UNITID, {", ".join(f"{rate_sql(c)} AS {n}" for c, n in RETENTION.rates.items())}
FROM ef_survey
"""

_MEASURES = (list(OUTCOMES.counts.values()) + list(OUTCOMES.totals)
             + list(GRADUATION.counts.values()) + list(EXTENDED.counts.values()))
_RATES = list(RETENTION.rates.values())
INSTITUTION_OUTCOMES_SQL = f"""
WITH hd AS ({INSTITUTION_DIRECTORY_SQL}), om AS ({OUTCOME_MEASURES_SQL}),
     gr AS ({GRADUATION_COHORT_SQL}), g2 AS ({EXTENDED_COMPLETION_SQL}), ef AS ({RETENTION_RATES_SQL})
SELECT hd.UNITID, hd.Institution_Name, hd.State, hd.Sector_Code, om.Cohort_Type,
       {", ".join(f"COALESCE({m}, 0) AS {m}" for m in _MEASURES)},
       {", ".join(f"COALESCE({m}, 0.0) AS {m}" for m in _RATES)}
FROM hd LEFT JOIN om USING (UNITID) LEFT JOIN gr USING (UNITID)
        LEFT JOIN g2 USING (UNITID) LEFT JOIN ef USING (UNITID)
"""

_N = {k: v.replace("'", "''") for k, v in MANIFEST_NOTES.items()}
SURVEY_MANIFEST_SQL = f"""
SELECT 'hd_survey' AS source, count(*) AS rows_read, count(*) FILTER (WHERE DEGGRANT = '1') AS rows_kept,
       '{_N["hd_survey"]}' AS notes FROM hd_survey
UNION ALL SELECT 'om_survey', count(*), count(*), '{_N["om_survey"]}' FROM om_survey
UNION ALL SELECT 'gr_survey', count(*), count(*) FILTER (WHERE GRTYPE = '2' AND CHRTSTAT = '12'),
       '{_N["gr_survey"]}' FROM gr_survey
UNION ALL SELECT 'gr200_survey', count(*), count(*), '{_N["gr200_survey"]}' FROM gr200_survey
UNION ALL SELECT 'ef_survey', count(*), count(*), '{_N["ef_survey"]}' FROM ef_survey
UNION ALL SELECT 'institution_outcomes', count(*), count(*), '{_N["institution_outcomes"]}'
FROM ({INSTITUTION_OUTCOMES_SQL})
"""

RETENTION_VS_COMPLETION_SQL = f"""
SELECT UNITID, Institution_Name, State, Sector_Code,
       CASE WHEN Retention_Rate_FullTime_Pct <> 0.0 THEN Retention_Rate_FullTime_Pct END AS Retention_Rate_FullTime_Pct,
       CASE WHEN Award_8Year + No_Award_8Year <> 0
            THEN Award_8Year / (Award_8Year + No_Award_8Year) END AS Completion_Rate_8Year
FROM ({INSTITUTION_OUTCOMES_SQL}) WHERE Cohort_Type = '10'
"""

RETENTION_COMPLETION_FIT_SQL = f"""
WITH p AS (SELECT Retention_Rate_FullTime_Pct / 100.0 AS x, Completion_Rate_8Year AS y
           FROM ({RETENTION_VS_COMPLETION_SQL})
           WHERE Retention_Rate_FullTime_Pct IS NOT NULL AND Completion_Rate_8Year IS NOT NULL)
SELECT count(*) AS rows, CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN min(x) < max(x) THEN regr_r2(y, x) END AS r_squared
FROM p
"""

SURVEY_COVERAGE_SQL = """
WITH u AS (
  SELECT UNITID, 'hd' AS src, DEGGRANT = '1' AS g FROM hd_survey
  UNION ALL SELECT UNITID, 'om', false FROM om_survey
  UNION ALL SELECT UNITID, 'gr', false FROM gr_survey
  UNION ALL SELECT UNITID, 'gr200', false FROM gr200_survey
  UNION ALL SELECT UNITID, 'ef', false FROM ef_survey)
SELECT UNITID, bool_or(src = 'hd') AS in_hd, bool_or(src = 'om') AS in_om, bool_or(src = 'gr') AS in_gr,
       bool_or(src = 'gr200') AS in_gr200, bool_or(src = 'ef') AS in_ef,
       bool_or(COALESCE(g, false)) AS degree_granting, count(*) FILTER (WHERE src = 'om') AS om_rows
FROM u WHERE UNITID IS NOT NULL GROUP BY UNITID
"""

MERGE_FANOUT_CHECK_SQL = f"""
WITH hd AS (SELECT UNITID, count(*) AS n FROM ({INSTITUTION_DIRECTORY_SQL}) GROUP BY 1),
om AS (SELECT UNITID, count(*) AS n FROM ({OUTCOME_MEASURES_SQL}) GROUP BY 1),
gr AS (SELECT UNITID, count(*) AS n FROM ({GRADUATION_COHORT_SQL}) GROUP BY 1),
g2 AS (SELECT UNITID, count(*) AS n FROM ({EXTENDED_COMPLETION_SQL}) GROUP BY 1),
ef AS (SELECT UNITID, count(*) AS n FROM ({RETENTION_RATES_SQL}) GROUP BY 1),
j AS (SELECT hd.UNITID, hd.n AS hd_rows, COALESCE(om.n, 0) AS om_rows, COALESCE(gr.n, 0) AS gr_rows,
             COALESCE(g2.n, 0) AS gr200_rows, COALESCE(ef.n, 0) AS ef_rows
      FROM hd LEFT JOIN om USING (UNITID) LEFT JOIN gr USING (UNITID)
              LEFT JOIN g2 USING (UNITID) LEFT JOIN ef USING (UNITID))
SELECT UNITID, hd_rows, om_rows, gr_rows, gr200_rows, ef_rows,
       CAST(hd_rows * greatest(1, om_rows) * greatest(1, gr_rows) * greatest(1, gr200_rows)
            * greatest(1, ef_rows) AS BIGINT) AS merged_rows
FROM j WHERE hd_rows > 1 OR gr_rows > 1 OR gr200_rows > 1 OR ef_rows > 1
"""


def _cell_quality_sql(table: str, columns: list[str]) -> str:
    parts = []
    for c in columns:
        parsed = f"regexp_matches({c}, '{NUMBER_PATTERN}')"
        redacted = f"(NOT {parsed} AND regexp_replace({c}, '^\\s+|\\s+$', '', 'g') = 'R')"
        blank = f"({c} IS NULL OR regexp_matches({c}, '^\\s*$'))"
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS cells, "
            f"count(*) FILTER (WHERE {parsed}) AS parsed, count(*) FILTER (WHERE {redacted}) AS redacted, "
            f"count(*) FILTER (WHERE {blank}) AS blank, "
            f"count(*) FILTER (WHERE NOT COALESCE({parsed}, false) AND NOT COALESCE({redacted}, false) "
            f"AND NOT {blank}) AS malformed FROM {table}")
    return "\nUNION ALL ".join(parts)


SURVEY_CELL_QUALITY_SQL = "\nUNION ALL ".join(
    _cell_quality_sql(spec.name, list(spec.counts) + list(spec.rates)) for spec in SIDES)

GR_COHORT_CONSISTENCY_SQL = f"""
SELECT * FROM (
  SELECT UNITID, {count_sql('GRTOTLT')} AS total, {count_sql('GRTOTLM')} AS men, {count_sql('GRTOTLW')} AS women,
         {count_sql('GRTOTLT')} - ({count_sql('GRTOTLM')} + {count_sql('GRTOTLW')}) AS difference
  FROM gr_survey WHERE GRTYPE = '2' AND CHRTSTAT = '12') WHERE difference <> 0
"""

_OM_INST_SQL = f"""
SELECT UNITID, sum({count_sql('OMCERT8')} + {count_sql('OMASSC8')} + {count_sql('OMBACH8')}) AS awards,
       sum({count_sql('OMNOAWD')}) AS no_award
FROM om_survey WHERE OMCHRT = '10' GROUP BY UNITID
"""

STATE_SECTOR_OUTCOMES_SQL = f"""
WITH pairs AS (SELECT DISTINCT UNITID, STABBR AS State, SECTOR AS Sector_Code FROM hd_survey WHERE DEGGRANT = '1'),
om AS ({_OM_INST_SQL}),
g AS (SELECT State, Sector_Code, count(*) AS institutions,
             CAST(COALESCE(sum(awards), 0) AS BIGINT) AS awards_8yr,
             CAST(COALESCE(sum(no_award), 0) AS BIGINT) AS no_award_8yr
      FROM pairs LEFT JOIN om USING (UNITID) GROUP BY State, Sector_Code)
SELECT *, CASE WHEN awards_8yr + no_award_8yr <> 0 THEN awards_8yr / (awards_8yr + no_award_8yr) END AS completion_rate
FROM g
"""

TOP_COMPLETION_BY_STATE_SQL = f"""
WITH st AS (SELECT DISTINCT UNITID, STABBR AS State FROM hd_survey WHERE DEGGRANT = '1' AND STABBR IS NOT NULL),
om AS ({_OM_INST_SQL}),
r AS (SELECT UNITID, awards / (awards + no_award) AS completion_rate FROM om WHERE awards + no_award <> 0),
k AS (SELECT State, UNITID, completion_rate,
             row_number() OVER (PARTITION BY State ORDER BY completion_rate DESC, UNITID ASC) AS rank
      FROM st JOIN r USING (UNITID))
SELECT State, CAST(rank AS INTEGER) AS rank, UNITID, completion_rate FROM k WHERE rank <= 10
"""
