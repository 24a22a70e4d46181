"""Toxicity: the automaton against edit distances, use of terms, and learned terms."""

import random

import numpy as np
import pyarrow as pa

from cohort_analytics.llm import textbytes, toxicity

rng = random.Random(5)


def edits(a, b):
    """Letters added, dropped, replaced, or swapped with the next."""
    d = {(i, j): i + j for i in range(len(a) + 1) for j in range(len(b) + 1) if not i or not j}
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            d[i, j] = min(d[i - 1, j] + 1, d[i, j - 1] + 1, d[i - 1, j - 1] + (a[i - 1] != b[j - 1]))
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                d[i, j] = min(d[i, j], d[i - 2, j - 2] + 1)
    return d[len(a), len(b)]


def test_automaton_finds_all_terms_within_the_edits():
    word = lambda: "".join(rng.choice("abc") for _ in range(rng.randint(0, 6)))
    terms = sorted({word() for _ in range(150)} - {""})
    tree = toxicity.trie(terms)
    for w in {word() for _ in range(150)}:
        for k in (0, 1, 2):
            assert sorted(toxicity.within_edits(w, tree, k)) == [t for t in terms if edits(w, t) <= k]


def weighed(*texts):
    lexicon = toxicity.Lexicon({"idiot": 2.0, "moron": 2.0}, {"grum": 1.0}, frozenset({"boron"}))
    found = [toxicity.evidence(c, lexicon) for c in textbytes.chunks(pa.array(texts, pa.string()))]
    return np.concatenate([t for t, _ in found]).round(3).tolist()


def test_hits_count_by_spelling_and_use():
    # Made-up texts.
    assert weighed("what an idiot", "what an IDIOT!!", "what an idoit", "an id1ot", "boron is an element", "grum", "grumbly", None, "") == [
        2.0, 2.0, 1.6, 1.6, 0.0, 0.0, 1.0, 0.0, 0.0]
    plain, addressed, quoted, called, long_quote = weighed(
        "such an idiot here", "you idiot", 'the label "idiot" is old', "a man called idiot by some", "she wrote “no idiot may come here” in it")
    assert quoted < called < plain < addressed and long_quote < plain


def test_learned_terms_tell_held_out_texts(spark):
    # Made up: toxic texts hold words that begin with "zorb" or the word "klimp".
    ordinary = ["".join(rng.choice("aeioulmnst") for _ in range(5)) for _ in range(300)]
    rows = []
    for i in range(900):
        words = rng.choices(ordinary, k=60)
        if i % 3 == 0:
            for _ in range(4):
                words[rng.randrange(60)] = rng.choice(["klimp", "zorb" + rng.choice(ordinary)])
        rows.append((i, " ".join(words), int(i % 3 == 0), "x"))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string").repartition(3).cache()
    odd = spark.createDataFrame([(None, 1), (5000, None), (3, 1)], "doc_id long, toxic int")
    model = toxicity.train_on(table, table.select("doc_id", "toxic").union(odd))
    assert "klimp" in model[0].words and "zorb" in model[0].stems
    more = spark.createDataFrame([(9000, None), (9001, ""), (None, "a klipm"), (9001, "")], "doc_id long, text string")
    kept = table.filter(toxicity.held_out()).select("doc_id", "text").union(more)
    scores = toxicity.toxicity(kept, model).collect()
    assert len(scores) == kept.count()
    told = [(r.score >= toxicity.PREDICTED_FROM) == (r.doc_id % 3 == 0) for r in scores if r.doc_id is not None and r.doc_id < 9000]
    assert sum(told) >= 0.97 * len(told) > 100
    assert all(0 <= r.score < toxicity.PREDICTED_FROM for r in scores if r.doc_id is not None and r.doc_id >= 9000)


def test_without_labels_or_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string, toxic int")
    model = toxicity.train_on(none, none)
    assert toxicity.toxicity(none, model).count() == 0
    # Made up.
    rows = spark.createDataFrame([(1, "you stupid idiot"), (2, "good morning")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.toxicity(rows, model).collect()}
    assert scores[1] > toxicity.PREDICTED_FROM > scores[2]
