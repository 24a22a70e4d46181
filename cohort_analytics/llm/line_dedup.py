"""Boilerplate lines: lines that too many pages of a site repeat.

For each site the pages that contain a line are divided by the site's pages;
lines above ``MAX_SHARE`` (menus, notices, footers) are dropped from all its
pages.  Pages with equal text count as one page, and so do near copies, so that
a page stored many times does not turn its own lines into boilerplate.

Near copies are told from pages that only share a menu by the words: a sketch of
each page keeps the smallest hashes of its runs of words, and a page is a near
copy if most of its sketch is common on the site.  The few words by which copies
differ hardly change their sketches, whichever lines they are in.

Only hashes of lines are shuffled, and at most a few lines per site can exceed
the share, so the texts themselves stay where they are while those few are
sent to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_analytics.llm.tables import join_bounded, saved
from cohort_analytics.sources.tables import read_table

#: Largest share of a site's pages that may contain a line, and the number of
#: pages below which a line stays whatever its share.
MAX_SHARE = 0.08
MIN_PAGES = 5

#: Words in a run, and runs in the sketch of a page.
RUN_WORDS = 3
SKETCH = 16
#: Share of a near copy's sketch that is common on its site.
COMMON = 0.8


def _lines(text: str) -> F.Column:
    return F.split(text, "\n", -1)


def _blank(line: F.Column) -> F.Column:
    """True for lines of white space only, as in texts with Windows line ends."""
    return ~line.rlike(r"\S")


def _line_hashes(text: str) -> F.Column:
    return F.array_distinct(F.transform(F.filter(_lines(text), lambda l: ~_blank(l)), lambda l: F.xxhash64(l)))


def _sketch(text: str) -> F.Column:
    """The smallest hashes of the runs of words in a text."""
    def runs(words: F.Column) -> F.Column:
        last = F.greatest(F.size(words) - RUN_WORDS + 1, F.lit(1))
        return F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(words, i, RUN_WORDS)))

    # Within a lambda the words are split only once.
    hashes = F.transform(F.array(F.split(F.trim(text), r"\s+")), runs)[0]
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, SKETCH)


def boilerplate(docs: DataFrame, site: str = "source", max_share: float = MAX_SHARE,
                min_pages: int = MIN_PAGES) -> DataFrame:
    """For each site the hashes of its boilerplate lines (site, lines)."""
    docs = (docs.filter(F.col(site).isNotNull() & F.col("text").isNotNull())
            .select(F.col(site).alias("site"), F.xxhash64("text").alias("page"), "text"))
    pages = saved(docs.select("site", "page", _line_hashes("text").alias("lines")).dropDuplicates(["site", "page"]))
    totals = saved(pages.groupBy("site").agg(F.count(F.lit(1)).alias("pages")))
    counts = (pages.select("site", F.explode("lines").alias("line")).groupBy("site", "line")
              .agg(F.count(F.lit(1)).alias("holding")).filter(F.col("holding") >= min_pages))
    frequent = saved(join_bounded(counts, totals, ["site"], "inner").filter(F.col("holding") > max_share * F.col("pages"))
                     .groupBy("site").agg(F.collect_list("line").alias("frequent")))

    # The same shares again, with near copies as one page.
    holders = saved(join_bounded(docs, frequent, ["site"], "inner")
                    .withColumn("held", F.array_intersect(_line_hashes("text"), "frequent")).filter(F.size("held") > 0)
                    .select("site", "page", "held", _sketch("text").alias("sketch")).dropDuplicates(["site", "page"]))
    runs = holders.select("site", F.explode("sketch").alias("run")).groupBy("site", "run").agg(F.count(F.lit(1)).alias("n"))
    # Copies that differ in a run still share it with most others.
    common = saved(join_bounded(runs.filter("n > 1"), totals, ["site"], "inner")
                   .filter(F.col("n") > max_share / 2 * F.col("pages"))
                   .groupBy("site").agg(F.collect_list("run").alias("common")))
    shared = F.size(F.array_intersect("sketch", F.coalesce("common", F.array().cast("array<bigint>"))))
    told = saved(join_bounded(holders, common, ["site"])
                 .select("site", "held", F.when(shared >= COMMON * F.size("sketch"), F.array_min("held"))
                         .otherwise(F.col("page")).alias("page")))
    merged = told.groupBy("site").agg((F.count(F.lit(1)) - F.count_distinct("page")).alias("copies"))
    totals = saved(join_bounded(totals, saved(merged), ["site"])
                   .select("site", (F.col("pages") - F.coalesce("copies", F.lit(0))).alias("pages")))
    counts = (told.select("site", "page", F.explode("held").alias("line")).distinct().groupBy("site", "line")
              .agg(F.count(F.lit(1)).alias("holding")).filter(F.col("holding") >= min_pages))
    return (join_bounded(counts, totals, ["site"], "inner").filter(F.col("holding") > max_share * F.col("pages"))
            .groupBy("site").agg(F.collect_list("line").alias("lines")))


def drop_boilerplate(docs: DataFrame, site: str = "source", max_share: float = MAX_SHARE,
                     min_pages: int = MIN_PAGES) -> DataFrame:
    """``docs`` with boilerplate lines removed from ``text``, and the number of
    lines removed in ``dropped_lines``.

    Blank lines stay.  An empty table stays empty.  A null text stays null, and pages without a site are
    left as they are.  All rows and other columns are kept.
    """
    found = saved(boilerplate(docs, site, max_share, min_pages)
                  .select(F.col("site").alias("_site"), F.col("lines").alias("_boilerplate")))
    rows = join_bounded(docs.withColumn("_site", F.col(site)), found, ["_site"])
    kept = F.filter(_lines("text"), lambda l: _blank(l) | ~F.array_contains("_boilerplate", F.xxhash64(l)))
    rows = rows.withColumn("_kept", F.when(F.col("_boilerplate").isNotNull(), kept))
    return (rows.withColumn("dropped_lines", F.coalesce(F.size(_lines("text")) - F.size("_kept"), F.lit(0)))
            .withColumn("text", F.coalesce(F.array_join("_kept", "\n"), "text"))
            .drop("_site", "_boilerplate", "_kept"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without their site's boilerplate lines."""
    docs = read_table(spark, tables_dir, "documents")
    return drop_boilerplate(docs.select("doc_id", "source", "text"))
