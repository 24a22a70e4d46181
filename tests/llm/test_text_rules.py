"""Quality rules, classifier, line dedup and license notices on made-up texts."""

import random
import re

import pytest

from cohort_analytics.llm import licenses, line_dedup, quality_model, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
rng = random.Random(4)
VOCABULARY = ["river", "stone", "a", "the", "walks", "Über", "nación", "of", "lamp", "quiet", "morning,", "train."]


def prose(n):
    return " ".join(rng.choice(VOCABULARY) + rng.choice("abcdefgh") * rng.randint(0, 2) for _ in range(n))


def counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines, seen, repeated = (text or "").split("\n"), set(), 0
    for line in lines:
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered))


ODD = [None, "", " \n\t ", "a", "a a a a a a a a a", "x\u00a0y\x85z", "\n\n", "w " * 500, "same line\nsame line\n same line\n",
       "one two three four five six seven eight nine " * 3, "é" * 3000, "# | <b> & 5%\n# | <b> & 5%"]


def test_counts_match_a_direct_count(spark):
    texts = ODD + [prose(rng.randint(1, 120)) + rng.choice(["", "\n"]) * 2 + prose(9) for _ in range(60)]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    got = {r.doc_id: tuple(r[c] for c in quality_rules.COUNTS) for r in quality_rules.with_counts(rows).collect()}
    assert got == {i: counts(t) for i, t in enumerate(texts)}


def test_outliers_are_rejected_and_prose_is_kept(spark):
    good = [(i, "en" if i % 2 else None, f"s{i % 2}", prose(rng.randint(30, 300))) for i in range(240)]
    bad = [(1000 + i, "en", "s1", " ".join(w + "###" for w in prose(60).split())) for i in range(12)]
    odd = [(2000 + i, "xx", None, t) for i, t in enumerate(ODD[:4])]
    rows = spark.createDataFrame(good + bad + odd + good[:3], "doc_id long, lang string, source string, text string")
    got = quality_rules.judge(rows).collect()
    assert len(got) == len(good + bad + odd) + 3
    assert {r.doc_id for r in got if r.kept} == {g[0] for g in good}
    assert all(r.base_failed for r in got if r.doc_id >= 2000)


def test_junk_that_makes_up_much_of_a_source_is_rejected(spark):
    good = [(i, "en", "s1", prose(rng.randint(30, 300))) for i in range(180)]
    bad = [(1000 + i, "en", "s1", " ".join(w + "###" for w in prose(rng.randint(40, 90)).split())) for i in range(120)]
    rows = spark.createDataFrame(good + bad, "doc_id long, lang string, source string, text string")
    assert {r.doc_id for r in quality_rules.judge(rows).collect() if r.kept} == {g[0] for g in good}


def test_quality_rules_take_an_empty_table(spark):
    rows = spark.createDataFrame([], "doc_id long, lang string, source string, text string")
    assert quality_rules.judge(rows).count() == 0


def test_classifier_is_right_on_held_out_documents(spark):
    texts = [(i, prose(rng.randint(5, 80)) if i % 3 else " ".join(w.upper() + "!!" for w in prose(30).split())) for i in range(600)]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in texts] + [(9001, None, 0.5), (9002, "", 0.5)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i, _ in texts] + [(1, None), (None, 1)], "doc_id long, quality int")
    model = quality_model.train_on(docs, labels)
    scored = quality_model.with_score(docs, model).withColumn("held_out", quality_model.held_out()).collect()
    held = [r for r in scored if r.held_out and r.doc_id < 9000]
    assert len(held) > 150 and sum((r.score >= 0.5) == (r.doc_id % 3 > 0) for r in held) >= 0.97 * len(held)
    assert len(scored) == 602 and all(0 <= r.score <= 1 for r in scored)


@pytest.mark.parametrize("labels,expected", [([], 0.5), ([1, 1], 1.0), ([0], 0.0)])
def test_classifier_without_both_labels_is_constant(labels, expected):
    weights, bias = quality_model.train(["some text"] * len(labels), labels)
    assert not weights.any() and abs(1 / (1 + 2.718281828 ** -bias) - expected) < 0.02


def test_boilerplate_lines_are_dropped_per_site(spark):
    pages = [(i, "a.example", f"Menu | Home\nstory {i}\n\nfoot") for i in range(20)]
    pages += [(100 + i, "b.example", f"Menu | Home\nnews {i}" if i == 0 else f"news {i}") for i in range(20)]
    copies = [(200 + i, "b.example", "copied page\nwith two lines") for i in range(30)]
    odd = [(300, None, "Menu | Home\nno site"), (301, "a.example", None), (302, "a.example", "")]
    rows = spark.createDataFrame(pages + copies + odd, "doc_id long, source string, text string")
    got = {r.doc_id: (r.text, r.dropped_lines) for r in line_dedup.drop_boilerplate(rows).collect()}
    assert got[3] == ("story 3\n", 2)
    assert got[100] == ("Menu | Home\nnews 0", 0)  # rare on this site
    assert got[205] == ("copied page\nwith two lines", 0)  # one page, however often it is stored
    assert got[300] == ("Menu | Home\nno site", 0) and got[301] == (None, 0) and got[302] == ("", 0)
    assert len(got) == len(pages + copies + odd)


def test_near_copies_keep_their_text(spark):
    menu = "Menu | Home | News | About\nContact | Imprint | Terms of use"
    pages = [(i, "a.example", f"{menu}\n{prose(12)}\n{prose(12)}") for i in range(60)]
    lines = [prose(12) for _ in range(8)]
    copies = []
    for i in range(40):  # each differs in one word, in any of its lines
        words = [line.split() for line in lines]
        words[i % 8][rng.randrange(12)] = f"changed{i}"
        copies.append((100 + i, "a.example", "\n".join([menu, *map(" ".join, words)])))
    rows = spark.createDataFrame(pages + copies, "doc_id long, source string, text string")
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(rows).collect()}
    assert got == {i: text.removeprefix(menu + "\n") for i, _, text in pages + copies}


def test_license_notices_are_told_apart_by_wording(spark):
    mit = licenses.NOTICES["MIT"][2]
    wrapped = re.sub(r"((?:\S+ ){12})", r"\1\n", mit)
    texts = {1: "Intro text.\nReleased under the MIT License.\nmore", 2: "Licensed under CC BY-NC 4.0.", 3: "Licensed under CC BY 4.0.",
             4: f"Header\n\n{wrapped}\n\ncode", 5: "This work is licensed under the GNU General Public License, version 7.",
             6: "The licence of the driver was lost, with all permission.", 7: None, 8: "", 9: "x" * 5000 + " license"}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.find_notices(rows).collect()}
    assert {i: r.license for i, r in got.items()} == {1: "MIT", 2: "CC-BY-NC-4.0", 3: "CC-BY-4.0", 4: "MIT"}
    assert texts[1][got[1].start:got[1].end] == "Released under the MIT License."
    assert got[4].start == texts[4].index("Permission")


def found_licenses(text):
    return [n[2] for n in licenses.notices_in(text)]


def test_license_notices_are_found_within_long_lines():
    for name, texts in licenses.NOTICES.items():
        for text in texts:
            assert found_licenses(f"{prose(80)} {text} {prose(80)}") == [name], text
    dual = f"{prose(60)} Licensed under the MIT License. {prose(3)} Licensed under the Apache License, Version 2.0. {prose(60)}"
    assert found_licenses(dual) == ["MIT", "Apache-2.0"]


def test_size_reduction_ranks_the_notices(monkeypatch):
    # The full header begins with the words of a shorter notice, which must not win.
    short, _, full = licenses.NOTICES["Apache-2.0"]
    text = f"{prose(20)} {full} {prose(20)}"
    spans = lambda: [text[n[0]:n[1]] for n in licenses.notices_in(text)]
    assert spans() == [full]
    monkeypatch.setattr(licenses.Notice, "saved", lambda notice, block: 10_000)  # all alike
    monkeypatch.setattr(licenses, "_notices", lambda: [licenses.Notice("short", short), licenses.Notice("full", full)])
    assert spans() != [full]
    monkeypatch.setattr(licenses.Notice, "saved", lambda notice, block: 0)
    assert spans() == []


def test_notices_of_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "All rights reserved. All rights reserved.", "x")] * 2, "doc_id long, text string, license string")
    assert [(r.start, r.end) for r in licenses.find_notices(rows).orderBy("start").collect()] == [(0, 20), (0, 20), (21, 41), (21, 41)]
    assert licenses.find_notices(rows.limit(0)).count() == 0


MIT_TEXT = """MIT License

Copyright (c) 2020 A. Nobody

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
"""
MPL_HEADER = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */
"""
APACHE_HEADER = """   Copyright 2020 A. Nobody

   Licensed under the Apache License, Version 2.0 (the "License");
   you may not use this file except in compliance with the License.
   You may obtain a copy of the License at

       http://www.apache.org/licenses/LICENSE-2.0

   Unless required by applicable law or agreed to in writing, software
   distributed under the License is distributed on an "AS IS" BASIS,
   WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
   See the License for the specific language governing permissions and
   limitations under the License.
"""


@pytest.mark.parametrize("text,name,first,last", [
    (MIT_TEXT, "MIT", "Permission", "portions of the Software."),
    (MPL_HEADER, "MPL-2.0", "This Source", "MPL/2.0"),
    (APACHE_HEADER, "Apache-2.0", "Licensed", "express or implied.")])
def test_published_license_texts_are_found_across_lines(text, name, first, last):
    whole = f"{prose(30)}\n{text}\n{prose(30)}"
    (start, end, found, _, changed), = licenses.notices_in(whole)
    assert (found, changed) == (name, []) and whole[start:].startswith(first) and whole[:end].endswith(last)


GNU_HEADER = """    This program is free software{} you can redistribute it and/or modify
    it under the terms of the GNU {} as published by
    the Free Software Foundation{} either version {} of the License, or
    (at your option) any later version.
"""
BSD_TEXT = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

{} Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

{} Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
"""
THIRD = """
{} Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""


def test_similar_license_texts_are_told_apart():
    for title, version, name in [("General Public License", "2", "GPL-2.0"), ("General Public License", "3", "GPL-3.0"),
                                 ("Lesser General Public License", "2.1", "LGPL-2.1"), ("Lesser General Public License", "3", "LGPL-3.0"),
                                 ("Affero General Public License", "3", "AGPL-3.0")]:
        assert found_licenses(GNU_HEADER.format(";", title, ";", version)) == [name]
    assert found_licenses(GNU_HEADER.format(":", "General Public License", ",", "7")) == []
    for marks in ("1.", "2.", "3."), "***":
        assert found_licenses(BSD_TEXT.format(*marks[:2], "")) == ["BSD-2-Clause"]
        assert found_licenses(BSD_TEXT.format(*marks[:2], THIRD.format(marks[2]))) == ["BSD-3-Clause"]


def test_blank_lines_with_windows_line_ends_stay(spark):
    # Made up: pages of one site with a common footer.
    rows = [(i, "host", f"page {i} {'abcdefghij'[i % 10] * 9} says\r\n\r\nsomething {i * 7} else\r\nall rights reserved\r") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(docs).collect()}
    assert got == {i: text.rsplit("\n", 1)[0] for i, _, text in rows}
    assert line_dedup.drop_boilerplate(docs.limit(0)).count() == 0
