"""Toxicity: abusive terms, misspelt ones included, weighed by their use.

Terms are whole words, or beginnings of words that take many endings.  A few
are given; most are learned, as those that toxic texts use far more often than
others.  They form a trie, and each word's Levenshtein automaton walks it, so
that a misspelt word finds its term without being compared with the others.

What a hit counts depends on the words around it: less inside quotation marks
or after a word such as "called", more beside a form of address.  A logistic
model weighs the sum against the length of the text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_analytics.llm import textbytes as tb
from cohort_analytics.llm.tables import saved
from cohort_analytics.sources.tables import read_table

#: English insults that count from the start.
INSULTS = ("idiot", "moron", "imbecile", "stupid", "loser", "scum", "trash", "pathetic", "worthless", "disgusting", "clown")

#: At most this many labelled texts are learned from, each of them whole.
TRAIN_ROWS = 4_000
#: Learned terms: how many at most, in how many toxic texts at least, and the
#: least log-likelihood ratio of their use in toxic and other texts.
LEARNED = 200
TERM_TEXTS = 3
TERM_RATIO = 16.0
STEM_LETTERS = (4, 12)

#: Edits by which a misspelt word may differ from a term of five letters or more.
EDITS = 1
EDITED_LETTERS = 5
MISSPELT = 0.8

#: Words on either side of a hit that tell how it is used, and what each use
#: makes of its weight.
WINDOW = 12
NEAR = 3
QUOTED, REPORTED, ADDRESSED = 0.2, 0.5, 1.5
OPENING, CLOSING = "\"'“„«‘‚»", "\"'”“»’‘«"
REPORTING = frozenset("said says called calls calling word words term wrote quote quoted sagte nannte wort dit appelé mot "
                      "dijo llamó palabra".split())
ADDRESS = frozenset("you your you're youre u ur du dich dein ihr tu toi vous tú usted ustedes eres".split())

#: Every HELD_OUT-th remainder of crc32(doc_id) by 4 is kept for measuring.
HELD_OUT = 2
PREDICTED_FROM = 0.3
#: Words with their weight that a worker keeps before starting afresh.
CACHED = 200_000

_PARTS = re.compile(r"[^\W_](?:[\w@$*!]*[^\W_])?")


def held_out() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == HELD_OUT


def trie(terms: Iterable[str]) -> dict:
    """Nested letters; a term's last node holds the term under ''."""
    root: dict = {}
    for term in terms:
        node = root
        for letter in term:
            node = node.setdefault(letter, {})
        node[""] = term
    return root


def within_edits(word: str, terms: dict, edits: int = EDITS) -> list[str]:
    """Terms of a trie that differ from ``word`` by at most this many letters
    added, dropped, replaced or swapped with the next.

    The automaton's state is a bit set for each number of edits: bit j says
    that the letters read so far match the first j of the word.
    """
    masks: dict[str, int] = {}
    for j, letter in enumerate(word):
        masks[letter] = masks.get(letter, 0) | 1 << j
    full, found = (2 << len(word)) - 1, []
    todo = [(terms, [(2 << e) - 1 for e in range(edits + 1)], [0] * (edits + 1))]
    while todo:
        node, state, swapped = todo.pop()
        if "" in node and any(s >> len(word) & 1 for s in state):
            found.append(node[""])
        for letter, after in node.items():
            if not letter:
                continue
            mask = masks.get(letter, 0)
            new, half = [(state[0] & mask) << 1], [0]
            for e in range(1, edits + 1):
                new.append(((state[e] & mask) << 1 | state[e - 1] | state[e - 1] << 1 | new[e - 1] << 1
                            | (swapped[e] & mask) << 2) & full)
                half.append(state[e - 1] & mask >> 1)  # the next letter came first
            if any(new) or any(half):
                todo.append((after, new, half))
    return found


class Lexicon:
    """Weights of whole words and of beginnings of words, and words of clean
    texts that are no misspellings."""

    def __init__(self, words: dict[str, float], stems: dict[str, float], clean: frozenset[str] = frozenset()) -> None:
        self.words, self.stems, self.clean = words, stems, clean
        # One edit leaves the first two or the last two letters of a term alone, so
        # a word only walks the terms of about its length that share either.
        near: dict[tuple[int, str, str], list[str]] = {}
        for term in words:
            for n in range(len(term) - EDITS, len(term) + EDITS + 1) if len(term) >= EDITED_LETTERS else ():
                near.setdefault((n, term[:2], ""), []).append(term)
                near.setdefault((n, "", term[-2:]), []).append(term)
        self.tries = {key: trie(terms) for key, terms in near.items()}
        self.sizes = sorted({len(s) for s in stems}, reverse=True)
        self.known: dict[bytes, float] = {}

    def misspelt(self, word: str) -> list[str]:
        """Terms that this other word may stand for."""
        tries = [self.tries.get((len(word), word[:2], "")), self.tries.get((len(word), "", word[-2:]))]
        if tries == [None, None] or word in self.words or word in self.clean:
            return []
        return [term for t in tries if t for term in within_edits(word, t)]

    def weight(self, token: bytes) -> float:
        """Weight of the strongest term in a token (0: none)."""
        known = self.known.get(token)
        if known is None:
            known = 0.0
            for word in _PARTS.findall(token.decode().lower()):
                known = max(known, self.words.get(word, 0.0))
                for size in self.sizes:
                    if size < len(word):
                        known = max(known, self.stems.get(word[:size], 0.0))
                for term in self.misspelt(word):
                    known = max(known, MISSPELT * self.words[term])
            if len(self.known) >= CACHED:
                self.known.clear()
            if len(token) <= 64:
                self.known[token] = known
        return known


def usage(words: list[str], i: int) -> float:
    """What the words around ``words[i]`` make of its weight."""
    factor, last = 1.0, len(words) - 1
    before = next((j for j in range(i, max(i - WINDOW, 0) - 1, -1)
                   if words[j][0] in OPENING or j < i and words[j].rstrip(".,;:!?")[-1:] in CLOSING), None)
    if before is not None and words[before][0] in OPENING and any(
            words[j].rstrip(".,;:!?")[-1:] in [*CLOSING] for j in range(i, min(i + WINDOW, last) + 1)):
        factor *= QUOTED
    around = [w.strip(".,;:!?\"'“”„«»") for w in words[max(i - NEAR, 0):i + NEAR + 1]]
    if not REPORTING.isdisjoint(around[:min(i, NEAR)]):
        factor *= REPORTED
    elif not ADDRESS.isdisjoint(around):
        factor *= ADDRESSED
    return factor


def evidence(chunk: tb.Chunk, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """Weighed hits and number of words of each text."""
    starts, ends, first = tb.words(chunk.data, chunk.bounds)
    total = np.zeros(len(first) - 1)
    if len(starts):
        hashes = tb.span_hashes(tb.prefix_sums(chunk.data), starts, ends)
        _, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        raw = chunk.data.tobytes()
        weight = np.array([lexicon.weight(raw[a:b]) for a, b in zip(starts[example].tolist(), ends[example].tolist())])[which]
        hits = np.flatnonzero(weight)
        for i, text in zip(hits.tolist(), (np.searchsorted(first, hits, "right") - 1).tolist()):
            lo, hi = max(i - WINDOW, first[text]), min(i + WINDOW + 1, first[text + 1])
            words = [raw[a:b].decode().lower() for a, b in zip(starts[lo:hi].tolist(), ends[lo:hi].tolist())]
            total[text] += weight[i] * usage(words, i - lo)
    return total, np.diff(first)


def _inputs(total: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(total)), np.log1p(total), np.log1p(n_words) * (total > 0)], 1)


def fit(total: np.ndarray, n_words: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic model, by Newton's method.

    They are drawn towards a model by which a third of a text's weighed hits
    per ten words is even odds, which stands where there are no labels.
    """
    x, prior = _inputs(total, n_words), np.array([-3.0, 2.0, -0.5])
    w = prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - toxic) + (w - prior)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(3), slope)
        w = w - step / max(1.0, np.abs(step).max())
    return w


def term_counts(sample: DataFrame) -> DataFrame:
    """How many texts and words of ``sample`` (text, toxic) hold each term:
    term, stem, toxic_texts, clean_texts, toxic_words and clean_words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["term", "stem", "toxic_texts", "clean_texts", "toxic_words", "clean_words"]
        for batch in batches:
            found: dict[tuple[str, bool], list[int]] = {}
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                terms: Counter[tuple[str, bool]] = Counter()
                for word, n in Counter(_PARTS.findall((text.as_py() or "").lower())).items():
                    terms[word, False] += n
                    for size in range(STEM_LETTERS[0], min(STEM_LETTERS[1] + 1, len(word))):
                        terms[word[:size], True] += n
                for term, n in terms.items():
                    own = found.setdefault(term, [0, 0, 0, 0])
                    own[1 - toxic] += 1
                    own[3 - toxic] += n
            terms, stems = zip(*found) if found else ((), ())
            counts = np.array(list(found.values()), np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array(stems, pa.bool_()), *map(pa.array, counts.T)], names)

    found = sample.select("text", "toxic").mapInArrow(
        count, "term string, stem boolean, toxic_texts long, clean_texts long, toxic_words long, clean_words long")
    return found.groupBy("term", "stem").agg(*[F.sum(c).alias(c) for c in found.columns[2:]])


def learn_lexicon(sample: DataFrame) -> Lexicon:
    """Terms that tell the toxic texts of a saved ``sample`` from the others."""
    counts = saved(term_counts(sample))
    texts = dict(sample.groupBy("toxic").count().collect())
    toxic, clean = texts.get(1, 0), texts.get(0, 0)
    words = counts.filter("not stem").agg(F.coalesce(F.sum("toxic_words"), F.lit(0)), F.coalesce(F.sum("clean_words"), F.lit(0))).first()
    share = toxic / max(toxic + clean, 1)
    a, b = F.col("toxic_texts"), F.col("clean_texts")
    ratio = 2 * (a * F.log(a / ((a + b) * share)) + F.when(b > 0, b * F.log(b / ((a + b) * (1 - share)))).otherwise(0)) if 0 < share < 1 else F.lit(0.0)
    weight = F.log((F.col("toxic_words") + 0.5) / (words[0] + 1)) - F.log((F.col("clean_words") + 0.5) / (words[1] + 1))
    ranked = (counts.filter(a >= TERM_TEXTS).withColumn("ratio", ratio).withColumn("weight", weight)
              .filter((F.col("ratio") >= TERM_RATIO) & (F.col("weight") > 1.5)))
    # The strongest first; a term that only repeats what one before says is left out.
    chosen: dict[bool, dict[str, float]] = {False: dict.fromkeys(INSULTS, 3.0), True: {}}
    best = ranked.orderBy(F.desc("ratio"), "stem", F.desc(F.length("term")), "term").limit(10 * LEARNED)
    for r in best.collect():
        covered = r.term in chosen[False] or any(r.term.startswith(s) or s.startswith(r.term) for s in chosen[True])
        if r.stem:
            covered |= any(w.startswith(r.term) for w in chosen[False])
        if r.term in chosen[False] and not r.stem:
            chosen[False][r.term] = r.weight
        elif not covered and sum(map(len, chosen.values())) < LEARNED + len(INSULTS):
            chosen[r.stem][r.term] = r.weight
    lexicon = Lexicon(chosen[False], chosen[True])

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([w for w in batch.column("term").to_pylist() if lexicon.misspelt(w)], pa.string())], ["term"])

    # Ordinary words that look like a misspelt term: they stand in clean texts.
    ordinary = counts.filter("not stem and clean_texts > 0").select("term").mapInArrow(similar, "term string")
    return Lexicon(chosen[False], chosen[True], frozenset(r.term for r in ordinary.collect()))


def _with_evidence(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` (a long column, text) with the evidence in place of the text."""
    name = next(c for c in docs.columns if c != "text")
    parts = docs.sparkSession.sparkContext.broadcast((lexicon.words, lexicon.stems, lexicon.clean))
    worker: list[Lexicon] = []

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not worker:
            worker.append(Lexicon(*parts.value))
        for batch in batches:
            for chunk in tb.chunks(batch.column("text")):
                total, n_words = evidence(chunk, worker[0])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(name).slice(chunk.first, chunk.last - chunk.first), pa.array(total), pa.array(n_words.astype(np.int64))],
                    [name, "total", "n_words"])

    return docs.select(F.col(name).cast("long"), "text").mapInArrow(weigh, f"{name} long, total double, n_words long")


def train_on(docs: DataFrame, labels: DataFrame) -> tuple[Lexicon, np.ndarray]:
    """Learn from documents (doc_id, text) with a toxicity label (doc_id, toxic).

    The sample is the same on every run: the labelled documents with the
    smallest hashes, held-out ones excluded.  Null ids and labels take no part;
    a document with both labels is toxic.
    """
    marked = (labels.select("doc_id", F.col("toxic").cast("long").alias("toxic"))
              .filter(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & ~held_out())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    drawn = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_ROWS)
    sample = saved(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("toxic", "text"))
    lexicon = learn_lexicon(sample)
    seen = _with_evidence(sample, lexicon).toArrow()  # three numbers for each text of the sample
    return lexicon, fit(*(seen[c].to_numpy().astype(float) for c in ("total", "n_words", "toxic")))


def toxicity(docs: DataFrame, model: tuple[Lexicon, np.ndarray]) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id and score, the
    probability that its text is toxic.

    Null and empty texts have the score of a text without any hit.  Repeated
    rows and null ids are kept; other columns are not read.
    """
    lexicon, (base, hits, length) = model
    found = _with_evidence(docs.select("doc_id", "text"), lexicon)
    odds = F.when(F.col("total") > 0, base + hits * F.log1p("total") + length * F.log1p("n_words")).otherwise(F.lit(float(base)))
    return found.select("doc_id", (1 / (1 + F.exp(-odds))).alias("score"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, and whether its label was held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scores = toxicity(docs, train_on(docs, read_table(spark, tables_dir, "labels")))
    return scores.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= PREDICTED_FROM).cast("int").alias("predicted"))
