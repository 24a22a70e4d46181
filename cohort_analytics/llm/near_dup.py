"""Near-duplicate groups: an inverted join over bands of MinHash values, then an
exact check of full shingle sets.

1. Every text becomes its set of word shingles; texts with equal sets form a
   class, and only classes are compared from then on.
2. A class is posted under its bands, each a hash of several MinHash values at
   once.  Two sets of similarity s agree on a value with probability s, so a
   pair above the threshold shares a band but for one pair in a million, while
   texts that only share frequent passages or words agree on single values but
   hardly ever on a whole band.
3. Classes that share a band and have similar sizes form clusters.  Each is paired
   with the first of them only, so pairs grow with the classes however many share
   a band.  In a band held by very many classes sizes are left aside, which can add
   comparisons but never loses one.
4. The full sets of a cluster are compared in blocks of bounded size; only
   links that hold exactly count.
5. Links make components; each document gets the smallest id of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_analytics.llm import textbytes as tb
from cohort_analytics.llm.tables import join_bounded, saved
from cohort_analytics.operators.components import connected_components
from cohort_analytics.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 80
#: Bands, and MinHash values in each, at most.
BANDS, BAND_VALUES = 35, 6
#: Chance that a pair just at the threshold is not compared.
MISSED = 1e-6
#: Bands with more classes are paired up whatever the sizes.
PAIRED_LIST = 32
#: Classes and shingles of a block; a task compares two blocks at a time.
BLOCK_CLASSES = 1_000
BLOCK_SHINGLES = 600_000

#: Shingles that are hashed at a time, for all values of a signature.
_STEP = 256


def band_shape(percent: int) -> tuple[int, int]:
    """Number of bands and of values in each: the longest bands of which a pair of
    this similarity shares one almost surely."""
    def needed(values: int) -> int:
        return math.ceil(math.log(MISSED) / math.log1p(-min(percent / 100, 0.999) ** values))

    values = max([v for v in range(1, BAND_VALUES + 1) if needed(v) <= BANDS], default=1)
    return needed(values), values


def shingle_sets(chunk: tb.Chunk, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text, A-Z in lower case.

    A text with fewer words than a shingle has all of them as its one shingle;
    a text without words has none.
    """
    data = tb.LOWER[chunk.data]
    starts, ends, first = tb.words(data, chunk.bounds)
    hashes = tb.span_hashes(tb.prefix_sums(data), starts, ends)
    shingles, at = tb.windows(hashes, first, size)
    cut = np.searchsorted(at, first)
    out = []
    for a, b, lo, hi in zip(first[:-1], first[1:], cut[:-1], cut[1:]):
        if 0 < b - a < size:
            out.append(tb.windows(hashes[a:b], np.array([0, b - a]), b - a)[0])
        else:
            own = np.sort(shingles[lo:hi])
            out.append(own[np.append(True, own[1:] != own[:-1])] if len(own) else own)
    return out


def _digest(shingles: np.ndarray) -> bytes:
    """128 bits that tell sets apart."""
    return np.array([np.bitwise_xor.reduce(tb.mix(shingles)), shingles.sum(dtype=np.uint64)]).tobytes()


def band_hashes(shingles: np.ndarray, factors: np.ndarray, bands: int) -> np.ndarray:
    """The bands of a set; ``factors`` has two columns and a row for each MinHash value."""
    short = tb.mix(shingles).astype(np.uint32)
    lowest = np.full(len(factors), np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(short), _STEP):
        np.minimum(lowest, ((short[at:at + _STEP] ^ factors[:, :1]) * factors[:, 1:]).min(axis=1), out=lowest)
    out = np.arange(bands, dtype=np.uint64)
    for values in lowest.reshape(bands, -1).T:
        out = tb.mix(out * np.uint64(31) + values)
    return out


def sketches(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Number of shingles, digest and bands of each document's set."""
    bands, values = band_shape(percent)
    factors = np.random.default_rng(11).integers(1, 1 << 32, (bands * values, 2), dtype=np.uint32) | np.uint32(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, hashes = [], [], []
            for chunk in tb.chunks(batch.column("text")):
                for own in shingle_sets(chunk, size):
                    counts.append(len(own))
                    digests.append(_digest(own))
                    hashes.append(band_hashes(own, factors, bands))
            flat = pa.array(np.array(hashes, np.uint64).reshape(-1).view(np.int64))
            offsets = np.arange(len(counts) + 1, dtype=np.int32) * bands
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(offsets), flat)], ["doc_id", "n_shingles", "digest", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, digest binary, bands array<long>")


def candidates(classes: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes (src, dst) whose clusters hold every pair that shares a band and
    has sizes near enough to be linked; at most one for each band of a class."""
    posts = classes.select("id", "n_shingles", F.explode("bands").alias("band"))
    shared = saved(posts.groupBy("band").agg(F.count(F.lit(1)).alias("classes"), F.min("id").alias("first")).filter("classes > 1"))
    posted = saved(posts.join(shared, "band"))
    # In order of size, a run ends where the next class is too large for the one before it.
    by_size = Window.partitionBy("band").orderBy("n_shingles", "id")
    ends = 100 * F.lag("n_shingles").over(by_size) < percent * F.col("n_shingles")
    runs = (posted.filter(F.col("classes") <= PAIRED_LIST).withColumn("ends", ends.cast("int"))
            .withColumn("run", F.coalesce(F.sum("ends").over(by_size), F.lit(0)))
            .withColumn("first", F.min("id").over(Window.partitionBy("band", "run"))))
    return (runs.select("first", "id").unionByName(posted.filter(F.col("classes") > PAIRED_LIST).select("first", "id"))
            .filter(F.col("id") > F.col("first")).select(F.col("first").alias("src"), F.col("id").alias("dst")))


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of the first set of its component."""
    m = len(sets)
    sizes = np.array([len(s) for s in sets])
    _, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(m), sizes)
    common = np.zeros((m, m), np.float32)
    # Shingles that many of the sets hold: a matrix product over them.
    often = np.flatnonzero(count > max(1, m // 32))
    column = np.full(len(count), -1)
    column[often] = np.arange(len(often))
    for lo in range(0, len(often), 4096):
        at = np.flatnonzero((column[code] >= lo) & (column[code] < lo + 4096))
        held = np.zeros((m, min(4096, len(often) - lo)), np.float32)
        held[owner[at], column[code[at]] - lo] = 1
        common += held @ held.T
    # The others: each pair of their owners.
    rare = np.flatnonzero((count > 1)[code] & (column[code] < 0))
    rare = rare[np.argsort(code[rare], kind="stable")]
    for step in range(1, max(2, m // 32 + 1)):
        same = np.flatnonzero(code[rare[step:]] == code[rare[:-step]]) if len(rare) > step else rare[:0]
        if not len(same):
            break
        np.add.at(common, (owner[rare[same]], owner[rare[same + step]]), 1)
        np.add.at(common, (owner[rare[same + step]], owner[rare[same]]), 1)
    first = np.full(m, -1)
    for i in range(m):
        front = [i] if first[i] < 0 else []
        while len(front):
            first[front] = i
            near = np.zeros(m, bool)
            for j in front:
                near |= (100 + percent) * common[j].astype(np.float64) >= percent * (sizes[j] + sizes)
            front = np.flatnonzero(near & (first < 0))
    return first


def links(docs: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (src, dst) that connect the classes within each cluster exactly.

    ``members``: id, digest, cluster and the cluster's number of blocks.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in tb.chunks(batch.column("text")):
                rows = batch.slice(chunk.first, chunk.last - chunk.first)
                own = shingle_sets(chunk, size)
                keep = [i for i, d in enumerate(rows.column("digest").to_pylist()) if _digest(own[i]) == d]
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c).take(pa.array(keep, pa.int64())) for c in ("id", "cluster", "blocks")),
                     pa.array([own[i].tobytes() for i in keep], pa.binary())], ["id", "cluster", "blocks", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _cells(batches):
            ids = np.array([i for i, _ in rows])
            order = np.argsort(ids, kind="stable")
            first = linked([np.frombuffer(rows[i][1], np.uint64) for i in order], percent)
            ids = ids[order]
            far = ids != ids[first]
            if far.any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[far]), pa.array(ids[first][far])], ["src", "dst"])

    texts = join_bounded(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), members, ["id"], "inner")
    rows = texts.select("id", "digest", "cluster", "blocks", "text").mapInArrow(
        sets, "id long, cluster long, blocks int, shingles binary")
    # A cluster of several blocks has a cell for every two of them.
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    cells = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.expr("transform(filter(sequence(0, blocks - 1), b -> b != own), b -> least(b, own) * blocks + greatest(b, own))"))
    return (rows.withColumn("own", own).select("cluster", F.explode(cells).alias("cell"), "id", "shingles")
            .repartition("cluster", "cell").sortWithinPartitions("cluster", "cell")
            .mapInArrow(compare, "src long, dst long"))


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, bytes]]]:
    """Ids and sets of one cell after the other, from sorted rows."""
    key, rows = None, []
    for part in (batch.slice(at, 500) for batch in batches for at in range(0, len(batch), 500)):
        for cluster, cell, i, shingles in zip(*(c.to_pylist() for c in part.columns)):
            if (cluster, cell) != key:
                if len(rows) > 1:
                    yield rows
                key, rows = (cluster, cell), []
            rows.append((i, shingles))
    if len(rows) > 1:
        yield rows


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, n_shingles,
    component_id and kept.

    Documents are linked if their shingle sets share at least ``percent`` per
    cent of their union; component_id is the smallest doc_id reachable over
    links.  Repeated rows are repeated in the result.  Texts without words
    link with nothing, and a null doc_id takes no part; both are kept.
    """
    rows = saved(sketches(docs, size, percent))
    classes = saved(rows.filter("n_shingles > 0 and doc_id is not null").groupBy("digest", "n_shingles")
                    .agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")))
    clusters = connected_components(candidates(classes, percent)).withColumnRenamed("component", "cluster")
    members = saved(classes.select("id", "digest", "n_shingles").join(clusters.withColumnRenamed("node", "id"), "id"))
    blocks = members.groupBy("cluster").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / BLOCK_CLASSES, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    members = saved(members.drop("n_shingles").join(blocks, "cluster"))
    components = connected_components(links(docs, members, size, percent)).withColumnRenamed("node", "id")
    found = saved(classes.select("digest", "id").join(components, "id", "left")
                  .select("digest", F.coalesce("component", "id").alias("component_id")))
    own = F.coalesce("component_id", "doc_id")
    return (join_bounded(rows.drop("bands"), found, ["digest"])
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), own).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def without_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one
    with the smallest doc_id, once if its row is repeated."""
    groups = near_duplicates(docs, size, percent)
    dropped = saved(groups.filter("not kept").select("doc_id").distinct())
    repeated = saved(groups.filter("kept and doc_id is not null").groupBy("doc_id").count().filter("count > 1").select("doc_id"))
    once = join_bounded(docs, saved(dropped.union(repeated)), ["doc_id"], "left_anti")
    return once.union(join_bounded(docs, repeated, ["doc_id"], "left_semi").dropDuplicates(["doc_id"]))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, 85 per cent."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), size=3, percent=85)
