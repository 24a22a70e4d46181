"""Near duplicates, neighbours and archives against brute force."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

from cohort_analytics.llm import near_dup, neighbours, warc

rng = random.Random(2)


def edited(words, times):
    words = list(words)
    for _ in range(times):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return words


def brute_force_groups(texts, size, percent):
    sets = []
    for _, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and group[i] != group[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    first = {}
    for (i, _), g in zip(texts, group):
        first[g] = min(first.get(g, i), i)
    return sorted((i, len(s), first[g], first[g] == i) for (i, _), s, g in zip(texts, sets, group))


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80)])
def test_groups_equal_brute_force(spark, monkeypatch, size, percent):
    # Small limits, so that long lists and clusters of several blocks occur.
    monkeypatch.setattr(near_dup, "PAIRED_LIST", 6)
    monkeypatch.setattr(near_dup, "BLOCK_CLASSES", 20)
    texts, quoted = [], [f"q{i}" for i in range(60)]
    for _ in range(12):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([30, 150, 400]))]
        texts += [" ".join(edited(base, rng.randint(0, 6))) for _ in range(rng.choice([1, 2, 5, 70]))]
        texts += [" ".join(quoted + base[:40])]
    texts += [texts[0].upper(), texts[0].replace(" ", "\n\t"), "one", "One", "one two", None, None, "", " \n"]
    texts = list(enumerate(texts, 5))
    rng.shuffle(texts)
    rows = spark.createDataFrame([(i, t, "clash") for i, t in texts], "doc_id long, text string, digest string")
    assert sorted(map(tuple, near_dup.near_duplicates(rows, size, percent).collect())) == brute_force_groups(texts, size, percent)


def test_a_frequent_passage_alone_brings_no_comparisons(spark, monkeypatch):
    compared, links = [], near_dup.links
    monkeypatch.setattr(near_dup, "links", lambda docs, members, *rest: compared.append(members.count()) or links(docs, members, *rest))
    quoted = [f"q{i}" for i in range(60)]
    texts = [(i, " ".join(quoted + [f"w{rng.random()}" for _ in range(200)])) for i in range(400)]
    texts += [(400, texts[0][1] + " end")]
    groups = near_dup.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), size=3, percent=85)
    assert [tuple(r) for r in groups.filter("not kept").collect()] == [(400, 259, 0, False)]
    assert compared[0] < 40


@pytest.mark.parametrize("longest", [32, 6])
def test_pairs_to_compare_grow_with_the_classes(spark, monkeypatch, longest):
    monkeypatch.setattr(near_dup, "PAIRED_LIST", longest)
    # Two runs of sizes; within each, neighbours are near enough but the ends are not.
    sizes = [100 + 3 * i for i in range(16)] + [300 + 9 * i for i in range(16)]
    rows = [(i, n, [1, 2]) for i, n in enumerate(sizes)]
    pairs = near_dup.candidates(spark.createDataFrame(rows, "id long, n_shingles long, bands array<long>"), 85).collect()
    assert len(pairs) <= 2 * len(rows)
    groups = {frozenset(p) for p in pairs}
    assert groups == {frozenset((0 if longest < 32 or i < 16 else 16, i)) for i in range(1, 32) if longest < 32 or i != 16}


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(3, text), (2, text), (2, text), (7, None), (8, None), (None, text), (9, text + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_dup.without_duplicates(docs).collect()
    assert sorted((r.doc_id or -1) for r in kept) == [-1, 2, 7, 8]
    assert near_dup.near_duplicates(docs.limit(0)).count() == 0


def test_neighbours_reach_the_true_ones(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 300)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 20)
    vectors = np.random.default_rng(5).normal(size=(1000, 16)).round(3)
    vectors[500:520] = vectors[500]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] + [1.0] * 15), (2060, [None] + [1.0] * 15), (2080, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd + rows[:1], "vec_id long, vector array<double>")
    got = {}
    for r in neighbours.nearest_neighbours(table, table.filter("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == set(range(0, 1000, 20))
    hits = 0
    for q, found in got.items():
        score = (vectors * vectors[q]).sum(axis=1)
        score[q] = -np.inf
        best = np.lexsort((np.arange(1000), -score))[:10]
        hits += len({i for i, _ in found} & set(best.tolist()))
        assert len(found) == 10 and found == sorted(found, key=lambda x: (-x[1], x[0]))
        assert all(abs(s - score[i]) < 1e-12 for i, s in found)
    assert hits >= 0.9 * 10 * len(got)
    few = neighbours.nearest_neighbours(table.filter("vec_id < 3"), table.filter("vec_id = 0"), 20)
    assert sorted(r.vec_id for r in few.collect()) == [1, 2]
    assert neighbours.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def record(length, body):
    return f"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: {length}\r\n\r\n{body}\r\n\r\n"


@pytest.mark.parametrize("split", ["128m", "700"])
def test_archives_hold_what_was_written(spark, scratch_dir, split):
    # Made-up pages, some of which quote whole or broken archive records.
    inner = record(5, "hello")
    pages = [(1, "u", "x" * 150), (2, "u", "x" * 150), (3, None, None), (4, "u", "é" * 60), (5, "u", inner * 3), (11, "u", inner * 3),
             (6, "u", "WWARC/1.0\r\n WARC/1.0\r\nContent-Length: 3\r\n\r\n"), (7, "u", "short"), (8, "u", "short"), (None, "u", "n" * 200),
             (9, "u\r\nWARC/1.0\r\n", "WARC/1.0\r\n" * 50), (10, "u", record(9999, "z")), (12, "u", "WARC/1.0\r\nContent-Length: 0")]
    pages += [(i, "u", f"page {i} " * (i % 40) + inner * (i % 7 == 0)) for i in range(20, 120)]
    first = {}
    for i, _, html in pages:
        if i is not None and len((html or "").encode()) >= 100:
            first[html] = min(first.get(html, i), i)
    expected = []
    for i, _, html in pages:
        raw, response = (html or "").encode(), first.get(html, i)
        again = response != i
        expected.append((i, len(raw), hashlib.sha256(raw).hexdigest(), "revisit" if again else "response", response if again else None))
    tables = os.path.join(scratch_dir, "tables")
    spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2).write.parquet(f"{tables}/pages.parquet")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        got = list(map(tuple, warc.archived_pages(spark, tables).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(got, key=str) == sorted(expected, key=str)
