"""Nearest vectors by multi-index hashing of learned binary codes.

A rotation learned from a sample turns each vector into a code of up to 64
bits, such that near vectors get codes that differ in few bits.  Codes are cut
into substrings, and each substring has an index of its own.  If two codes
differ in at most r bits, then in at least one of m substrings they differ in
at most r / m bits; so looking up all such values in every index finds every
code within the radius.  Vectors found this way are ranked by their exact
inner product.

The radius is calibrated on the sample, so that nearly all true neighbours lie
within it.  Queries and vectors meet in blocks of bounded size, each with its
own indexes; no task holds more than a block of either.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_analytics.llm.tables import saved
from cohort_analytics.sources.tables import read_table

#: Vectors from which rotation and radius are learned.
SAMPLE = 8_000
ROTATION_STEPS = 30
#: Share of the sample's true neighbours that the radius must reach.
REACHED = 0.985
SUBSTRING_BITS = 8
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 4_096


@dataclass(frozen=True)
class Coder:
    """Turns vectors into packed codes; codes within ``radius`` are searched."""

    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """One byte per substring."""
        return np.packbits((vectors - self.mean) @ self.rotation > 0, axis=1)


def learn(sample: np.ndarray, total: int, k: int, seed: int = 3) -> Coder:
    """Principal axes, rotated until the signs lose as little as possible.

    ``total`` is the number of vectors that ``sample`` stands for: the k
    nearest among them correspond to fewer within the sample.
    """
    mean = sample.mean(axis=0)
    centred = sample - mean
    bits = min(64, sample.shape[1])
    axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :bits]
    flat = centred @ axes
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, bits)))[0]
    for _ in range(ROTATION_STEPS):
        left, _, right = np.linalg.svd(flat.T @ np.sign(flat @ turn))
        turn = left @ right
    coder = Coder(mean, axes @ turn, 0)
    codes = coder.codes(sample)
    near, distances = max(1, round(k * len(sample) / max(total, 1))), []
    for i in range(0, len(sample), max(1, len(sample) // 500)):
        score = sample @ sample[i]
        score[i] = -np.inf
        best = np.argsort(-score)[:min(near, len(sample) - 1)]
        distances.append(np.bitwise_count(codes[best] ^ codes[i]).sum(axis=1))
    reached = np.concatenate(distances)
    return Coder(mean, coder.rotation, int(np.quantile(reached, REACHED, method="higher")) if len(reached) else bits)


class Index:
    """An index for each substring of some vectors' codes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, coder: Coder) -> None:
        self.ids, self.vectors, self.coder = ids, vectors, coder
        self.codes = coder.codes(vectors)
        self.order = np.argsort(self.codes, axis=0, kind="stable")
        self.first = np.stack([np.searchsorted(self.codes[self.order[:, j], j], np.arange(257))
                               for j in range(self.codes.shape[1])])

    def within(self, code: np.ndarray) -> np.ndarray:
        """Rows whose code is within the radius of ``code``."""
        found = np.zeros(len(self.ids), bool)
        limit = self.coder.radius // len(code)
        for j, part in enumerate(code):
            probes = np.flatnonzero(np.bitwise_count(np.arange(256, dtype=np.uint8) ^ part) <= limit)
            for a, b in zip(self.first[j, probes].tolist(), self.first[j, probes + 1].tolist()):
                found[self.order[a:b, j]] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1) <= self.coder.radius]

    def nearest(self, query_id: int, query: np.ndarray, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows found, but for the query's own;
        of all rows if fewer than k are within the radius."""
        rows = self.within(code)
        rows = rows[self.ids[rows] != query_id]
        if len(rows) < k:
            rows = np.flatnonzero(self.ids != query_id)
        # Summed row by row, so that equal vectors get equal scores.
        score = (self.vectors[rows] * query).sum(axis=1)
        if len(rows) > k:
            enough = np.partition(score, len(score) - k)[len(score) - k]
            rows, score = rows[score >= enough], score[score >= enough]
        best = np.lexsort((self.ids[rows], -score))[:k]
        return self.ids[rows[best]], score[best]


def _matrix(table: pa.Table) -> np.ndarray:
    column = table.column("vector").combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(table), -1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """For each query the k rows of ``vectors`` with the largest inner product:
    query_id, rank (from 1), vec_id and score, ties to the smaller vec_id.

    Both tables hold vec_id and vector (array<double>).  A row with the query's
    own vec_id is no neighbour, and repeated rows count once.  Vectors that are
    null or zero, hold null or non-finite values or differ in length from most
    take no part, nor do rows without vec_id.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above infinity
    usable = F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    clean = lambda df: df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")).filter(usable).distinct()
    rows, asked = saved(clean(vectors)), saved(clean(queries))
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = "query_id long, vec_id long, score double"
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, total = lengths["n"], lengths["count"]
    rows, asked = rows.filter(F.size("vector") == size), asked.filter(F.size("vector") == size)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id", "vector").limit(SAMPLE).select("vector").toArrow()
    coder = learn(_matrix(sample), total, k)
    blocks = -(-total // BLOCK_VECTORS)
    parts = max(1, -(-asked.count() // BLOCK_QUERIES))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            index = Index(left.column("vec_id").to_numpy(), _matrix(left), coder)
            wanted = _matrix(right)
            for i, query, code in zip(right.column("vec_id").to_numpy(), wanted, coder.codes(wanted)):
                ids, scores = index.nearest(i, query, code, k)
                found.append((np.full(len(ids), i), ids, scores))
        columns = [np.concatenate(c) for c in zip(*found)] or [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                        ["query_id", "vec_id", "score"])

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = rows.select("vec_id", "vector", own(blocks).alias("block"), every(parts).alias("part"))
    right = asked.select("vec_id", "vector", own(parts).alias("part"), every(blocks).alias("block"))
    found = (left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(search, result))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth one."""
    rows = read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_neighbours(rows, rows.filter(F.col("vec_id") % 20 == 0))
