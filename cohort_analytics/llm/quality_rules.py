"""Rule-based quality filter: fixed limits, then robust multivariate outliers.

Every text gets a few counts (words, symbols, repeated lines and passages).
A document fails the base rules when it has too few words or when repeated
passages make up too much of it.  The others are judged against documents of
their own kind: the counts become a short vector of bounded ratios, and for
each language and source a minimum-covariance-determinant estimate gives the
centre and spread of the bulk of the vectors.  Documents whose Mahalanobis
distance from that centre exceeds ``MAX_DISTANCE`` are rejected.

The estimates come from concentration steps over all documents: measure the
distance of every vector, keep the nearest ``BULK`` share of each group, and
take the mean and covariance of those as the next estimate.  Each step is a
pair of grouped aggregations with partial results, so a group with a third of
all documents still shuffles only a few rows per task, and only one row per
group leaves Spark's aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohort_analytics.llm import textbytes as tb
from cohort_analytics.llm.tables import join_bounded, saved
from cohort_analytics.sources.tables import read_table

#: Base rules: fewest words, and the largest percentage of words that may lie
#: in passages of ``PASSAGE_WORDS`` words found twice or more in the text.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
PASSAGE_WORDS = 8

#: Share of a group's documents whose spread is estimated: junk of one kind
#: stays outside as long as it makes up less than half of the group.
BULK = 0.5
#: Variance of normal vectors with as many features, relative to that of the half
#: nearest to their centre.
BULK_SCALE = 1.69
STEPS = 3
#: Groups with fewer documents use the estimate of their language, and
#: languages with fewer that of all documents.
MIN_GROUP = 50
#: Distances (in standard deviations) above this reject a document.
MAX_DISTANCE = 10.0
#: Words of a typical text added to every text before taking ratios, so that
#: the chance swings of a short text stay within the spread of long ones.
PRIOR_WORDS = 50

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
EXTRA = ("n_capitals", "n_marks", "n_stutters")
FEATURES = ("word_length", "symbols", "dup_lines", "repeats", "capitals", "marks", "stutters")
#: Least standard deviation of each feature, below which differences do not
#: matter; it also keeps the covariance of constant features invertible.
LEAST_SPREAD = (0.05, 0.02, 0.03, 0.05, 0.03, 0.03, 0.05)

_SYMBOL = np.zeros(256, bool)
_SYMBOL[np.frombuffer(b"#*$%&|<>", np.uint8)] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[ord("A"):ord("Z") + 1] = True
#: ASCII punctuation other than the full stop and comma of ordinary prose.
_MARK = np.zeros(256, bool)
_MARK[np.frombuffer(b"!\"#$%&'()*+-/:;<=>?@[\\]^_`{|}~", np.uint8)] = True


def count_chunk(chunk: tb.Chunk) -> dict[str, np.ndarray]:
    """The counts of each text of a chunk."""
    data, bounds = chunk.data, chunk.bounds
    starts, ends, first = tb.words(data, bounds)
    sums = tb.prefix_sums(data)
    hashes = tb.span_hashes(sums, starts, ends)
    # Code points: every byte but UTF-8's continuation bytes, outside spaces.
    out = {
        "n_words": np.diff(first),
        "word_chars": tb.per_text(((data & 0xC0) != 0x80) & ~tb.SPACE[data], bounds),
        "n_symbols": tb.per_text(_SYMBOL[data], bounds),
        "n_capitals": tb.per_text(_CAPITAL[data], bounds),
        "n_marks": tb.per_text(_MARK[data], bounds),
    }
    same = np.zeros(len(starts), bool)  # words that repeat the word before
    same[1:] = hashes[1:] == hashes[:-1]
    same[first[:-1][first[:-1] < len(same)]] = False
    out["n_stutters"] = tb.per_text(same, first)
    # Lines with a word that equal an earlier line of the same text.
    line_starts, line_ends = tb.spans(data != 0x0A, bounds)
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    line_first = np.searchsorted(line_starts, bounds)
    lines = _within_text(tb.span_hashes(sums, line_starts, line_ends), line_first)
    _, kept = np.unique(lines, return_index=True)
    again = np.ones(len(lines), bool)
    again[kept] = False
    out["n_dup_lines"] = tb.per_text(again, line_first)
    # Words within any passage that the text holds twice or more.
    passages, at = tb.windows(hashes, first, PASSAGE_WORDS)
    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    passages = tb.mix(passages + text_of[at].astype(np.uint64))
    _, group, size = np.unique(passages, return_inverse=True, return_counts=True)
    repeated = at[size[group] > 1]
    steps = np.zeros(len(starts) + 1, np.int64)
    steps[repeated] += 1
    np.subtract.at(steps, repeated + PASSAGE_WORDS, 1)
    out["n_repeat_words"] = tb.per_text(np.cumsum(steps)[:-1] > 0, first)
    return out


def _within_text(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hashes that also tell the texts of a chunk apart."""
    return tb.mix(hashes + np.repeat(np.arange(len(first) - 1), np.diff(first)).astype(np.uint64))


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a column for each count of its texts (null: no words).

    Columns of ``docs`` that share a count's name are replaced.
    """
    names = COUNTS + EXTRA
    docs = docs.drop(*names)
    schema = T.StructType([*docs.schema.fields, *(T.StructField(n, T.LongType()) for n in names)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in tb.chunks(batch.column(text)):
                rows, counts = batch.slice(chunk.first, chunk.last - chunk.first), count_chunk(chunk)
                added = [pa.array(counts[n].astype(np.int64)) for n in names]
                yield pa.RecordBatch.from_arrays([*rows.columns, *added], [*batch.schema.names, *names])

    return docs.mapInArrow(count, schema)


def base_failed() -> F.Column:
    """True for documents that fail the base rules."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def _features() -> list[F.Column]:
    """Ratios of the counts, on a scale where long and short texts compare."""
    words = F.col("n_words") + PRIOR_WORDS
    chars = F.col("word_chars") + 5.0 * PRIOR_WORDS
    return [F.log((F.col("word_chars") + 5.0 * PRIOR_WORDS) / words),
            F.sqrt(F.col("n_symbols") / chars),
            F.sqrt(F.col("n_dup_lines") / words),
            F.sqrt(F.col("n_repeat_words") / words),
            F.sqrt(F.col("n_capitals") / chars),
            F.sqrt(F.col("n_marks") / chars),
            F.sqrt(F.col("n_stutters") / words)]


def _keys() -> list[F.Column]:
    """Group keys of a document, from its own kind to all documents.  Nulls
    form a kind of their own."""
    return [F.concat(F.lit("source "), F.to_json(F.struct("lang", "source"))),
            F.concat(F.lit("language "), F.to_json(F.struct("lang"))),
            F.lit("all")]


def _pairs() -> list[tuple[int, int]]:
    p = len(FEATURES)
    return [(i, j) for i in range(p) for j in range(i, p)]


def _distance() -> F.Column:
    """Squared Mahalanobis distance, from the columns ``centre`` and ``inverse``."""
    off = [F.col(f) - F.col("centre")[i] for i, f in enumerate(FEATURES)]
    terms = [(1.0 if i == j else 2.0) * F.col("inverse")[k] * off[i] * off[j] for k, (i, j) in enumerate(_pairs())]
    return sum(terms[1:], terms[0])


def _invert(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and inverse covariance of each group from its sums."""
    p, pairs = len(FEATURES), _pairs()
    for f in frames:
        if not len(f):
            continue
        centre = np.stack(f["sums"].to_numpy()) / f["n"].to_numpy()[:, None]
        squares = np.stack(f["products"].to_numpy()) / f["n"].to_numpy()[:, None]
        cov = np.empty((len(f), p, p))
        for k, (i, j) in enumerate(pairs):
            cov[:, i, j] = cov[:, j, i] = squares[:, k] - centre[:, i] * centre[:, j]
        cov *= BULK_SCALE
        cov += np.diag(np.square(LEAST_SPREAD))
        inverse = np.linalg.inv(cov)
        yield pd.DataFrame({"key": f["key"], "total": f["total"], "centre": list(centre),
                            "inverse": [[m[i, j] for i, j in pairs] for m in inverse]})


def estimates(counts: DataFrame) -> DataFrame:
    """Centre and inverse covariance of the bulk of each group with at least
    ``MIN_GROUP`` documents, and of all documents together."""
    rows = counts.select(F.explode(F.array(*_keys())).alias("key"),
                         *[f.alias(n) for f, n in zip(_features(), FEATURES)])
    schema = "key string, total long, centre array<double>, inverse array<double>"
    # The first estimate: medians, with only the least spreads around them.
    start = rows.groupBy("key").agg(
        F.count(F.lit(1)).alias("total"),
        F.array(*[F.percentile_approx(f, 0.5, 1000) for f in FEATURES]).alias("centre"))
    flat = [1.0 / LEAST_SPREAD[i] ** 2 if i == j else 0.0 for i, j in _pairs()]
    fitted = saved(start.filter((F.col("total") >= MIN_GROUP) | (F.col("key") == "all"))
                   .withColumn("inverse", F.array(*map(F.lit, flat))))
    for _ in range(STEPS):
        near = join_bounded(rows, fitted, ["key"], "inner").withColumn("distance", _distance())
        limits = near.groupBy("key").agg(F.percentile_approx("distance", BULK, 1000).alias("limit"))
        bulk = join_bounded(near, saved(limits), ["key"], "inner").filter(F.col("distance") <= F.col("limit"))
        sums = bulk.groupBy("key").agg(
            F.count(F.lit(1)).alias("n"), F.first("total").alias("total"),
            F.array(*[F.sum(f) for f in FEATURES]).alias("sums"),
            F.array(*[F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])) for i, j in _pairs()]).alias("products"))
        fitted = saved(sums.mapInPandas(_invert, schema))
    return fitted


def judge(docs: DataFrame, fit_on: DataFrame | None = None) -> DataFrame:
    """``docs`` (with lang, source and text) with the counts of each text,
    ``base_failed``, ``distance`` and ``kept``.

    ``fit_on`` names the documents to estimate from, if not ``docs``.  Every
    row is judged on its own, repeated rows alike; a null or empty text has no
    words and fails the base rules.
    """
    fit_on = docs if fit_on is None else fit_on
    counts = saved(with_counts(fit_on.select("lang", "source", "text")).drop("text"))
    fitted = estimates(counts.filter(~base_failed()))
    kinds = counts.select("lang", "source").distinct()
    levels = fitted.select("key", "centre", "inverse")
    choice = kinds.select("lang", "source", F.posexplode(F.array(*_keys())).alias("level", "key")).join(levels, "key")
    best = saved(choice.groupBy(F.to_json(F.struct("lang", "source")).alias("_kind"))
                 .agg(F.min_by(F.struct("centre", "inverse"), "level").alias("_fit")))
    scored = (join_bounded(with_counts(docs).withColumn("_kind", F.to_json(F.struct("lang", "source"))), best, ["_kind"])
              .withColumns({n: f for n, f in zip(FEATURES, _features())})
              .withColumns({"centre": F.col("_fit.centre"), "inverse": F.col("_fit.inverse")})
              .withColumn("base_failed", base_failed())
              .withColumn("distance", F.sqrt(_distance())))
    return (scored.withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE))
            .drop("_kind", "_fit", "centre", "inverse", *FEATURES, *EXTRA))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "source", "text")
    return judge(docs).select("doc_id", *COUNTS, "base_failed", "kept", "distance")
