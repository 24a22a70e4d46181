"""Text quality classifier: averaged subword embeddings with a softmax output.

A text is the average of learned vectors of its words, word pairs and
character n-grams, each looked up by hash in one table; a linear layer with
softmax turns the average into class probabilities.  Table and layer are
trained together by stochastic gradient descent on a bounded sample of
labelled texts.

As the output layer is linear in the average, scoring needs only one number
per table row (its vector's contribution to the log-odds), so every n-gram of
every text is one lookup in a small table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohort_analytics.llm import textbytes as tb
from cohort_analytics.sources.tables import read_table

#: Rows of the embedding table (a power of two) and length of its vectors.
BUCKET_BITS = 18
DIMENSIONS = 8
CHAR_NGRAMS = (3, 4)

#: At most this many labelled texts are learned from, each of them whole.
TRAIN_ROWS = 2_000
EPOCHS = 6
LEARNING_RATE = 0.2
#: Added to every text's number of n-grams, so that few n-grams weigh little.
PRIOR_NGRAMS = 50

#: Labels of two thirds of the documents may be learned from; those whose
#: crc32(doc_id) leaves this remainder by 3 are held out for measuring.
HELD_OUT = 1


def held_out() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == HELD_OUT


def ngrams(chunk: tb.Chunk) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Table rows of one kind of n-gram after the other, ordered by text, with
    the index of each text's first (and the total at the end)."""
    shift = np.uint64(64 - BUCKET_BITS)
    data, bounds = chunk.data, chunk.bounds
    starts, ends, first = tb.words(data, bounds)
    sums = tb.prefix_sums(data)
    hashes = tb.span_hashes(sums, starts, ends)
    yield hashes >> shift, first
    pairs, at = tb.windows(hashes, first, 2)
    # A word said twice is one kind of pair, whatever the word.
    pairs[hashes[at] == hashes[at + 1]] = 0
    yield pairs >> shift, np.searchsorted(at, first)
    _, down = tb._Powers.upto(len(sums))
    for n in CHAR_NGRAMS:
        count = max(0, len(data) - n + 1)
        spans = tb.mix((sums[n:n + count] - sums[:count]) * down[:count] + np.uint64(n)) >> shift
        # N-grams that reach into the next text belong to neither.
        starts_at = np.minimum(bounds, count)
        inside = np.ones(count, bool)
        for k in range(1, n):
            at = bounds[1:-1] - k
            inside[at[(at >= 0) & (at < count)]] = False
        yield spans[inside], tb.per_text(inside, np.concatenate([[0], starts_at])).cumsum()


def _features(texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text its distinct table rows and their shares."""
    out = []
    for chunk in tb.chunks(pa.array(texts, pa.string())):
        kinds = list(ngrams(chunk))
        for i in range(chunk.last - chunk.first):
            rows = np.concatenate([r[f[i]:f[i + 1]] for r, f in kinds])
            ids, counts = np.unique(rows.astype(np.int64), return_counts=True)
            out.append((ids.astype(np.int32), (counts / (len(rows) + PRIOR_NGRAMS)).astype(np.float32)))
    return out


def train(texts: list[str | None], labels: list[int], seed: int = 1) -> tuple[np.ndarray, float]:
    """Contribution of each table row to the log-odds of label 1, and the bias.

    Without texts of both labels the result is a constant: the label seen, or
    even odds without any label.
    """
    y = np.asarray(labels, np.int64)
    if len(set(y.tolist())) < 2:
        return np.zeros(1 << BUCKET_BITS, np.float32), float((2 * y[0] - 1) * 4.0) if len(y) else 0.0
    rng = np.random.default_rng(seed)
    table = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    features = _features(texts)
    total = EPOCHS * len(y)
    for step, i in enumerate(np.concatenate([rng.permutation(len(y)) for _ in range(EPOCHS)])):
        ids, shares = features[i]
        rate = LEARNING_RATE * (1 - step / total)
        hidden = shares @ table[ids]
        logits = hidden @ output + bias
        p = np.exp(logits - logits.max())
        error = p / p.sum()
        error[y[i]] -= 1
        back = output @ error
        output -= rate * np.outer(hidden, error)
        bias -= rate * error
        # Shares are small; scaling each by the number of distinct rows gives
        # every n-gram of a text a step of ordinary size.
        table[ids] -= rate * len(ids) * shares[:, None] * back
    return table @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0])


def train_on(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Train on documents (doc_id, text) with a quality label.

    The sample is the same on every run: the labelled documents with the
    smallest hashes, held-out ones excluded.  Rows with a null id or label
    take no part.  A document with both labels is not good, and one with several
    texts is learned from the first in byte order.
    """
    marked = (labels.select("doc_id", F.col("quality").cast("int").alias("_label"))
              .filter(F.col("doc_id").isNotNull() & F.col("_label").isin(0, 1) & ~held_out())
              .groupBy("doc_id").agg(F.min("_label").alias("_label")))
    drawn = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_ROWS)
    sample = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
              .groupBy("doc_id").agg(F.min("text").alias("text"), F.first("_label").alias("_label"))
              .select("doc_id", "text", "_label").toArrow().sort_by("doc_id"))
    return train(sample["text"].to_pylist(), sample["_label"].to_pylist())


def score_chunk(chunk: tb.Chunk, weights: np.ndarray, bias: float) -> np.ndarray:
    """Probability of label 1 for each text."""
    total = np.zeros(chunk.last - chunk.first)
    count = np.zeros(chunk.last - chunk.first, np.int64)
    for rows, first in ngrams(chunk):
        sums = np.zeros(len(rows) + 1)
        np.cumsum(weights[rows], out=sums[1:])
        total += np.diff(sums[first])
        count += np.diff(first)
    return 1 / (1 + np.exp(-np.clip(total / (count + PRIOR_NGRAMS) + bias, -500, 500)))


def with_score(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """``docs`` with ``score``, the probability that its text is good.

    A null or empty text gets the model's bias.  Other columns stay; one named
    ``score`` is replaced.
    """
    docs = docs.drop("score")
    schema = T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())])
    model = docs.sparkSession.sparkContext.broadcast(model)  # 1 MB, whatever the input

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in tb.chunks(batch.column("text")):
                rows = batch.slice(chunk.first, chunk.last - chunk.first)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(score_chunk(chunk, *model.value))],
                                                 [*batch.schema.names, "score"])

    return docs.mapInArrow(score, schema)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether its label was held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_on(docs, read_table(spark, tables_dir, "labels"))
    return with_score(docs, model).select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                                          (F.col("score") >= 0.5).cast("int").alias("predicted"))
