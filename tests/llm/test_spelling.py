"""Spelling variants against a comparison of every two words."""

import random
import re
from collections import Counter

import pytest

from cohort_analytics.llm import spelling

rng = random.Random(4)


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:]


def directly(texts, min_letters, min_count, ratio):
    runs = [w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    n = {w: k for w, k in Counter("".join(c.lower() if c < "\x80" else c for c in w) for w in runs).items()
         if len(w) >= min_letters and k >= min_count}
    form, near = {}, {}
    for w in n:
        others = [v for v in n if one_edit(w, v)]
        near[w] = len(others)
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None
    out = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n[w], near[w], n[form[w]] if form[w] else None)
    return out


#: Made up: words over few letters, so that many are one edit apart.
WORDS = ["".join(rng.choice("abÉé") for _ in range(rng.randint(3, 9))) for _ in range(400)]
TEXTS = [" ".join(rng.choices(WORDS, [1 / (i + 1) for i in range(len(WORDS))], k=150)) + "." for _ in range(60)]
TEXTS += [None, "", "123 !?", "Aaaaaaa aaaaaaa-AAAAAAA", "x" * 30_000 + " " + "x" * 30_001, "x" * 30_000 + "\n" + "x" * 30_001]


@pytest.mark.parametrize("group_words", [spelling.GROUP_WORDS, 5])
def test_variants_equal_a_direct_comparison(spark, monkeypatch, group_words):
    monkeypatch.setattr(spelling, "GROUP_WORDS", group_words)
    rows = spark.createDataFrame([(t, "x") for t in TEXTS], "text string, word string").repartition(3)
    got = spelling.spelling_variants(rows, min_letters=5, ratio=3)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    expected = directly(TEXTS, 5, 2, 3)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == expected
    assert sum(v[1] != v[0] for v in expected.values()) > 50


def test_variants_of_an_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
