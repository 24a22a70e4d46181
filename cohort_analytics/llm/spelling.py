"""Spelling variants: words one edit apart, and the usual form of each.

The vocabulary is taken as a minimised finite-state acceptor, composed with a
transducer that replaces, adds or drops one letter, and composed again with the
acceptor; the pairs that the result accepts are the words one edit apart.

Words of equal length c, and those one letter longer, are compared at a time.
Their letters are divided into regions, and the one that holds the first
difference tells what the two words share before and after it.  So a pair is
found among the words with the same beginning and ending: each such group is a
partition with its own initial state, small enough for one task, and
compositions run in all of them side by side.  A vocabulary with crowded groups
is divided into more and shorter regions.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_analytics.llm.tables import saved

#: Words have at least this many letters and occurrences.
MIN_LETTERS = 7
MIN_COUNT = 2
#: How many times as frequent as a word its form is at least.
FORM_RATIO = 10
#: Words of a group beyond which the regions are made shorter.
GROUP_WORDS = 50_000
#: Entries that a task collects before it passes them on.
HELD = 200_000

LETTERS = "A-Za-zÀ-ÿ"


def vocabulary(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Words of all texts and how often each occurs (word, n).

    A word is a longest run of Latin letters, with A-Z in lower case.
    """
    run = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                found.update(run.findall((text.as_py() or "").encode().lower().decode()))  # bytes: A-Z only
                if len(found) > HELD:
                    yield _batch(word=list(found), n=list(found.values()))
                    found.clear()
        yield _batch(word=list(found), n=list(found.values()))

    return (docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .filter(F.col("n") >= min_count))


def _batch(**columns: list) -> pa.RecordBatch:
    kinds = {"word": pa.string(), "form": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array(v, kinds.get(c, pa.int64())) for c, v in columns.items()], list(columns))


class Acceptors:
    """Minimised acceptors with common states; a state is its outgoing arcs.

    Each accepts words of one length, so the only final state is the one
    without arcs, state 0.
    """

    def __init__(self) -> None:
        self.arcs: list[dict[str, int]] = [{}]
        self.known: dict[tuple, int] = {(): 0}

    def add(self, words: list[str]) -> int:
        """The initial state of an acceptor of these distinct, sorted words."""
        path: list[dict[str, int]] = [{}]
        last = ""
        for word in [*words, ""]:
            shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
            while len(path) > shared + 1:  # no later word passes these states
                arcs = path.pop()
                path[-1][last[len(path) - 1]] = self._state(arcs)
            path += [{} for _ in word[shared:]]
            last = word
        return self._state(path[0])

    def _state(self, arcs: dict[str, int]) -> int:
        key = tuple(arcs.items())
        if key not in self.known:
            self.known[key] = len(self.arcs)
            self.arcs.append(arcs)
        return self.known[key]

    def common(self, one: int, two: int, but: str = "") -> Iterator[str]:
        """Words that both states accept, without those that begin with ``but``."""
        path: list[str] = []
        todo = [(one, two, 0, "")]
        while todo:
            one, two, depth, letter = todo.pop()
            path[max(depth - 1, 0):] = letter
            if one == two == 0:
                yield "".join(path)
            arcs, others = self.arcs[one], self.arcs[two]
            todo += [(arcs[x], others[x], depth + 1, x) for x in arcs.keys() & others.keys() if depth or x != but]

    def one_edit(self, short: int, long: int | None, at_end: bool) -> Iterator[tuple[str, str]]:
        """Pairs one edit apart: of words that ``short`` accepts, and of one of
        those with one of the words, a letter longer, that ``long`` accepts.

        Each pair comes once, with the edit where its words first differ;
        ``at_end`` tells whether a letter may be added after the last.
        """
        path: list[str] = []
        todo = [(short, long, 0, "")]
        while todo:
            short, long, depth, letter = todo.pop()
            path[max(depth - 1, 0):] = letter
            arcs = self.arcs[short]
            for (a, after_a), (b, after_b) in combinations(arcs.items(), 2):
                for rest in self.common(after_a, after_b):
                    start = "".join(path)
                    yield start + a + rest, start + b + rest
            others = self.arcs[long] if long is not None else {}
            if short or at_end:
                for b, after in others.items():
                    for rest in self.common(short, after, but=b):
                        start = "".join(path)
                        yield start + rest, start + b + rest
            todo += [(after, others.get(x), depth + 1, x) for x, after in arcs.items()]


def partitions(words: DataFrame, regions: int, min_letters: int) -> DataFrame:
    """``words`` (word, n) once for each group that may hold a near word:
    shorter (letters of the group's shorter words), region, head and tail (what
    its words share), middle (the rest of this one) and n."""
    found = words.withColumn("shorter", F.explode(F.expr("array(length(word), length(word) - 1)")))
    found = found.filter(F.col("shorter") >= min_letters).withColumn("region", F.explode(F.sequence(F.lit(0), F.lit(regions - 1))))
    return (found.withColumn("start", F.expr(f"region * shorter div {regions}"))
            .withColumn("after", F.expr(f"shorter - (region + 1) * shorter div {regions}"))
            .selectExpr("cast(shorter as long) shorter", "cast(region as long) region", "substring(word, 1, start) head",
                        "if(after = 0, '', right(word, after)) tail", "substring(word, start + 1, length(word) - start - after) middle", "n"))


def near_words(words: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """For each of the saved distinct ``words`` (word, n) with words one edit
    apart: how many (n_near) and the most frequent of them (form, form_n)."""
    keys, regions = ["shorter", "region", "head", "tail"], 2
    while regions < min_letters:
        if partitions(words, regions, min_letters).groupBy(*keys).count().filter(F.col("count") > GROUP_WORDS).isEmpty():
            break
        regions += 1

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near: dict[str, list] = {}
        for (shorter, region, head, tail), counts in _groups(batches):
            size = shorter * (region + 1) // regions - shorter * region // regions
            short = sorted(w for w in counts if len(w) == size)
            if not short or len(counts) < 2:
                continue
            acceptors = Acceptors()
            long = sorted(w for w in counts if len(w) > size)
            for pair in acceptors.one_edit(acceptors.add(short), acceptors.add(long) if long else None, region == regions - 1):
                for one, two in (pair, pair[::-1]):
                    own, n, form = near.setdefault(head + one + tail, [0, 0, ""]), counts[two], head + two + tail
                    own[0] += 1
                    if n > own[1] or n == own[1] and form < own[2]:
                        own[1:] = n, form
            if len(near) > HELD:
                yield _near_batch(near)
                near.clear()
        yield _near_batch(near)

    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return (partitions(words, regions, min_letters).repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(compose, "word string, n_near long, form_n long, form string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.n")).alias("form_n")))


def _near_batch(near: dict[str, list]) -> pa.RecordBatch:
    n_near, form_n, form = zip(*near.values()) if near else ((), (), ())
    return _batch(word=list(near), n_near=n_near, form_n=form_n, form=form)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, dict[str, int]]]:
    """The words (middle: n) of one group after the other, from sorted rows."""
    last, counts = None, {}
    for batch in batches:
        *keys, middles, numbers = (c.to_pylist() for c in batch.columns)
        for key, middle, n in zip(zip(*keys), middles, numbers):
            if key != last:
                if counts:
                    yield last, counts
                last, counts = key, {}
            counts[middle] = n
    if counts:
        yield last, counts


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      ratio: int = FORM_RATIO) -> DataFrame:
    """Each word of ``docs`` (text) with its usual spelling.

    Returns word, form (the most frequent word one edit apart, the first in
    code-point order of several, if it is at least ``ratio`` times as frequent;
    else null), root (the last form of the word's form, and so on; the word
    itself without one), n, n_near (words one edit apart) and form_n.

    Null and empty texts have no words, repeated rows count each time, and
    other columns are not read.  Without words the result is empty.
    """
    words = saved(vocabulary(docs, min_letters, min_count))
    rows = words.join(near_words(words, min_letters), "word", "left")
    usual = F.col("form_n") >= ratio * F.col("n")
    rows = saved(rows.select("word", F.when(usual, F.col("form")).alias("form"), "n",
                             F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("form_n")).alias("form_n")))
    # Frequency grows with every step, so chains are short; each round doubles the steps.
    roots, moved = saved(rows.filter("form is not null").select("word", F.col("form").alias("root"))), True
    while moved:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = saved(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"))
        moved, roots = not steps.filter("further is not null").isEmpty(), steps.select("word", "root")
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
