"""Web archives: one WARC record per page, and reading them from any split.

Archives are plain WARC files.  A page whose content equals that of an earlier
one (by page_id) is stored as a ``revisit`` that refers to it.

Reading does not trust the record magic: it also occurs inside payloads, for
example where a page quotes an archive.  Spark splits the files wherever it
likes, and every task emits the candidates it sees, each with its offset and
the offset at which its successor must start.  Only candidates that a chain
of successors reaches from the start of their file are records.  Candidates
that follow one another without a gap are joined into runs first, so that
pointer jumping (each round doubles the length of every jump) is left with
the runs between gaps, mostly one per file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_analytics.llm.tables import join_bounded, saved
from cohort_analytics.session import job_dir
from cohort_analytics.sources.tables import read_table

MAGIC = "WARC/1.0\r\n"
END = "\r\n\r\n"
#: Payloads from this size on are stored once.
REVISIT_BYTES = 100
PAGE_URN = "urn:page:"


def _field(head: F.Column, name: str) -> F.Column:
    """A header field, null if absent."""
    return F.nullif(F.regexp_extract(head, rf"(?im)^{name}: *([^\r\n]*)", 1), F.lit(""))


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) below ``path``.

    A null html is an empty payload.  Rows that repeat a page_id and its
    content are stored alike.  ``date`` stands in every record.
    """
    rows = (pages.select(F.col("page_id").cast("long"), F.coalesce("url", F.lit("")).alias("url"),
                         F.coalesce("html", F.lit("")).alias("html"))
            .withColumn("bytes", F.octet_length("html")).withColumn("digest", F.sha2(F.col("html").cast("binary"), 256)))
    stored = saved(rows.filter(F.col("bytes") >= REVISIT_BYTES).groupBy("digest")
                   .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    rows = join_bounded(rows, stored, ["digest"])
    again = F.coalesce(F.col("first") != F.col("page_id"), F.col("first").isNotNull())
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit(END))
    urn = lambda c: F.concat(F.lit(f"<{PAGE_URN}"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">\r\n"))
    record = F.concat(
        F.lit(MAGIC + "WARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), urn("page_id"),
        F.when(again, F.concat(
            F.lit("WARC-Refers-To: "), urn("first"),
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"))).otherwise(""),
        F.lit("WARC-Target-URI: <"), F.regexp_replace("url", r"[\r\n]", ""),
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
        (F.octet_length(http) + F.when(again, 0).otherwise(F.col("bytes"))).cast("string"), F.lit(END),
        http, F.when(again, "").otherwise(F.col("html")))
    rows.select(record.alias("value")).write.text(path, lineSep=END)


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """What follows each magic up to the next, in the order of the file."""
    return spark.read.text(path, lineSep=MAGIC).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), "value")


def _described(head: F.Column, content: F.Column) -> list[F.Column]:
    """Size and digest of the payload in a record's content."""
    http = _field(head, "Content-Type").startswith("application/http")
    skipped = F.when(http, F.octet_length(F.substring_index(content.cast("string"), END, 1)) + len(END)).otherwise(0)
    payload = F.substring(content, skipped + 1, F.lit(2**31 - 1))
    return [F.octet_length(payload).cast("long").alias("stored_bytes"), F.sha2(payload, 256).alias("stored_digest"),
            F.when(http, F.substring(content, F.lit(1), skipped)).cast("string").alias("http_head")]


def _content(value: F.Column, head: F.Column, length: F.Column) -> F.Column:
    return F.substring(value.cast("binary"), F.octet_length(head) + len(END) + 1, length.cast("int"))


def candidates(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Every place where a record may start: row number, file, offset and
    successor.  Beside it, for each row number, the header, and the payload's
    size and digest if no further magic interrupts it; these are wide, and only
    needed once the records are known."""
    head = F.substring_index("value", END, 1)
    length = F.regexp_extract(head, r"(?im)^Content-Length: *([0-9]{1,18})", 1)
    seen = (_segments(spark, path).withColumn("row", F.monotonically_increasing_id()).withColumn("head", head)
            .withColumn("length", F.try_to_number(length, F.lit("9" * 18)).cast("long")))
    seen = saved(seen.select("file", "split", "row", "head", "length", F.octet_length("value").alias("bytes"),
                             F.xxhash64("value").alias("hash"),
                             *_described(F.col("head"), _content(F.col("value"), F.col("head"), F.col("length")))))
    order = Window.partitionBy("file").orderBy("split", "row")
    end = F.sum(F.col("bytes") + len(MAGIC)).over(order)
    spots = (seen.select("file", "split", "row", "bytes", "hash", (F.octet_length("head") + F.col("length")).alias("size"))
             .withColumn("offset", end - F.col("bytes") - 2 * len(MAGIC))
             .filter(F.col("offset") >= 0)  # what precedes the first magic is no candidate
             .withColumn("next", F.col("offset") + len(MAGIC) + F.col("size") + 2 * len(END))
             .drop("split", "size"))
    return spots, seen.select("row", "head", "length", "http_head", "stored_bytes", "stored_digest")


def _reached(runs: DataFrame) -> DataFrame:
    """Runs (file, head) on the chain from offset 0, by pointer jumping."""
    reached = runs.filter("head = 0").select("file", "head")
    heads = runs.select("file", F.col("head").alias("next"))
    jumps = saved(runs.select("file", "head", "next").join(heads, ["file", "next"]))
    while jumps.limit(1).count():
        reached = saved(reached.unionByName(
            reached.join(jumps, ["file", "head"]).select("file", F.col("next").alias("head"))).distinct())
        further = jumps.select("file", F.col("head").alias("next"), F.col("next").alias("after"))
        jumps = saved(jumps.join(further, ["file", "next"]).select("file", "head", F.col("after").alias("next")))
    return reached


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives below ``path``: file, offset, next (where
    the record ends), head (its header lines), http_head, stored_bytes and
    stored_digest (size and SHA-256 of the payload as stored).

    Nothing is read from a file that does not start with a record, nor beyond
    a record without a length.
    """
    found, described = candidates(spark, path)
    order = Window.partitionBy("file").orderBy("offset")
    found = saved(found.withColumn("following", F.lead("offset").over(order)))
    gaps = F.coalesce(F.col("next") != F.col("following"), F.lit(True))
    targets = found.filter(gaps).select("file", F.col("next").alias("offset"), F.lit(True).alias("target")).distinct()
    starts = F.coalesce(F.col("target"), F.lit(False)) | F.coalesce(F.lag(gaps).over(order), F.lit(True))
    found = (found.join(targets, ["file", "offset"], "left")
             .withColumn("head_of_run", F.when(starts, F.col("offset")))
             .withColumn("head_of_run", F.last("head_of_run", ignorenulls=True).over(order)))
    found = saved(found.drop("target"))
    runs = saved(found.groupBy("file", F.col("head_of_run").alias("run"))
                 .agg(F.max_by("next", "offset").alias("next")).withColumnRenamed("run", "head"))
    real = _reached(runs).select("file", F.col("head").alias("head_of_run"), F.lit(True).alias("real"))
    found = (found.join(real, ["file", "head_of_run"], "left")
             .withColumn("record", F.last(F.when(F.col("real"), F.col("offset")), ignorenulls=True).over(order)))
    found = saved(found.withColumn("whole", F.coalesce(F.col("next") <= F.col("following"), F.lit(True)))
                  .drop("head_of_run", "following"))
    columns = ["file", "offset", "next", "head", "http_head", "stored_bytes", "stored_digest"]
    records = found.filter("real and next is not null").select("row", "file", "offset", "next", "whole")
    whole, others = records.filter("whole"), records.filter("not whole")
    return described.join(whole, "row").select(*columns).unionByName(
        _interrupted(spark, path, found, join_bounded(described, others, ["row"], "inner")).select(*columns))


def _interrupted(spark: SparkSession, path: str, found: DataFrame, records: DataFrame) -> DataFrame:
    """Records whose payload holds the magic, put together from their pieces."""
    records = records.select("file", F.col("offset").alias("record"), "next", "head", "length")
    pieces = saved(found.select("file", "record", "offset", "hash", "bytes")
                   .join(records.select("file", "record", F.col("next").alias("end")), ["file", "record"])
                   .filter("offset < end"))
    # Pieces are known by their hash: equal ones are interchangeable.
    wanted = saved(pieces.select("file", "hash", "bytes").distinct())
    texts = join_bounded(_segments(spark, path).withColumn("hash", F.xxhash64("value"))
                         .withColumn("bytes", F.octet_length("value")), wanted, ["file", "hash", "bytes"], "inner")
    texts = texts.groupBy("file", "hash", "bytes").agg(F.first("value").alias("value"))
    joined = (pieces.join(texts, ["file", "hash", "bytes"]).groupBy("file", "record")
              .agg(F.array_sort(F.collect_list(F.struct("offset", "value"))).alias("pieces"))
              .join(records, ["file", "record"])
              .withColumn("value", F.array_join("pieces.value", MAGIC)))
    return joined.select("file", F.col("record").alias("offset"), "next", "head",
                         *_described(F.col("head"), _content(F.col("value"), F.col("head"), F.col("length"))))


def archived_pages(spark: SparkSession, tables_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Archive all pages, and describe each from what the archives hold.

    The archives stay below ``archive_dir``, a new folder in the shared one by
    default.
    """
    path = archive_dir or job_dir(spark, "web_archives", uuid.uuid4().hex)
    write_archives(read_table(spark, tables_dir, "pages"), path)
    head = F.col("head")
    page = lambda name: F.regexp_extract(_field(head, name), rf"{PAGE_URN}(-?[0-9]+)", 1).try_cast("long")
    revisit = _field(head, "WARC-Type") == "revisit"
    return read_archives(spark, path).select(
        page("WARC-Record-ID").alias("page_id"),
        F.when(revisit, _field(F.col("http_head"), "Content-Length").try_cast("long"))
        .otherwise(F.col("stored_bytes")).alias("payload_bytes"),
        F.when(revisit, F.substring_index(_field(head, "WARC-Payload-Digest"), ":", -1))
        .otherwise(F.col("stored_digest")).alias("payload_digest"),
        _field(head, "WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"))
