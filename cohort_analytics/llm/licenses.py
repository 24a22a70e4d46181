"""License notices in documents, found by conditional compression.

Around every word that hints at a licence, blocks of about each known notice's
length are compressed on their own and with the notice as a dictionary.  A block
that holds the notice saves a good part of the notice's own compressed size.
Notices and blocks are ranked by the bytes saved, and from the first on
their wording is compared with the block's: that confirms a winner and finds
its exact place, and tells apart notices that differ in a version number or a
single condition.  A passage belongs to the first notice confirmed on it.
"""

from __future__ import annotations

import difflib
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_analytics.sources.tables import read_table


def _gnu(name: str, version: str) -> str:
    """The header that the GNU licences ask for, without the program's name."""
    return ("is free software: you can redistribute it and/or modify it under the terms of the GNU "
            f"{name} as published by the Free Software Foundation, either version {version} of the License, or (at your "
            "option) any later version.")


def _bsd(third: str) -> list[str]:
    """The BSD conditions up to the disclaimer, as a numbered and a plain list."""
    text = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
            "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
            "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
            f"other materials provided with the distribution. {third}THIS SOFTWARE IS PROVIDED BY")
    return [text, re.sub(r"\b\d\. ", "", text)]


#: Known notices: short statements, and the texts usually put into files.
NOTICES: dict[str, list[str]] = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software."],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Apache License Version 2.0, January 2004",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software "
        "distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY "
        "KIND, either express or implied."],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "GNU General Public License Version 2, June 1991",
        "is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "version 2 as published by the Free Software Foundation.",
        _gnu("General Public License", "2")],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "GNU General Public License Version 3, 29 June 2007",
        _gnu("General Public License", "3")],
    "LGPL-2.0": ["GNU Library General Public License Version 2, June 1991", _gnu("Library General Public License", "2")],
    "LGPL-2.1": ["GNU Lesser General Public License Version 2.1, February 1999", _gnu("Lesser General Public License", "2.1")],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "GNU Lesser General Public License Version 3, 29 June 2007",
        _gnu("Lesser General Public License", "3")],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "GNU Affero General Public License Version 3, 19 November 2007",
        _gnu("Affero General Public License", "3")],
    "MPL-2.0": [
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
    # The name in the third condition varies, so it is left out.
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        *_bsd("3. Neither the name of nor the names of its contributors may be used to endorse or promote products derived "
              "from this software without specific prior written permission. ")],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", *_bsd("")],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0."],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0."],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related rights to this work."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "all rights reserved": ["All rights reserved."],
}

#: Every notice has one of these words.
CUES = r"(?i)licen[cs]|copyright|permission|public domain|free software|rights reserved|warrant"
#: Least share of its own compressed size that a notice must save on a block.
MIN_REDUCTION = 0.2
#: Share of a notice's words that may differ: none in short ones.
MAX_CHANGED = 0.05
#: Words that tell licences apart, which may not differ.
TELLING = frozenset("affero lesser library apache mozilla mit bsd isc by nc nd sa noncommercial non-commercial "
                    "noderivatives sharealike not".split())

#: Characters read on both sides of a cue: twice the longest notice, as comment
#: marks and indentation can stand between its words.
REACH = 2 * max(len(text) for texts in NOTICES.values() for text in texts)

_CUE = re.compile(CUES)
_WORD = re.compile(r"\w[\w.\-/]*\w|\w")
_CLOSING = re.compile(r"[.)\"'\u201d]*")


def _word(found: str) -> str:
    """A word as it is compared: links differ in their protocol only."""
    return "http" if (word := found.lower()) == "https" else word


class Notice:
    """A known notice, ready to be looked for."""

    def __init__(self, name: str, text: str) -> None:
        self.name, self.words = name, [_word(w) for w in _WORD.findall(text)]
        self.allowed = int(MAX_CHANGED * len(self.words))
        self.ids = {w: i for i, w in enumerate(dict.fromkeys(self.words))}
        raw = " ".join(self.words).encode()
        self.alone = zstandard.ZstdCompressor(level=3)
        self.primed = zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT))
        self.size = len(self.alone.compress(raw))

    def saved(self, block: list[str]) -> int:
        """Bytes that the notice saves when the block is compressed."""
        raw = " ".join(block).encode()
        return len(self.alone.compress(raw)) - len(self.primed.compress(raw))

    def places(self, block: list[str]) -> Iterator[tuple[int, int, int]]:
        """Number of changed words, start and end wherever the block holds the
        notice with few enough changes."""
        there = np.array([self.ids.get(w, -1) for w in block])
        # Fewest changes up to each word of the block, times ``unit``, less the
        # start: of equally good places the shortest wins.
        unit = len(block) + 1
        at = np.arange(unit)
        best = -at
        for word in self.words:
            new = best + unit
            new[1:] = np.minimum(new[1:], np.where(there == self.ids[word], best[:-1], new[1:]))
            best = np.minimum.accumulate(new - at * unit) + at * unit
        changes = -(-best // unit)
        for end in np.flatnonzero(changes <= self.allowed).tolist():
            yield int(changes[end]), int(changes[end] * unit - best[end]), end


def _changes(notice: list[str], words: list[str]) -> tuple[list[str], bool]:
    """Words by which a passage differs from a notice ("-" missing, "+" added),
    and whether one of them is a version number or tells licences apart."""
    out, telling = [], False
    for kind, a, b, c, d in difflib.SequenceMatcher(None, notice, words, autojunk=False).get_opcodes():
        if kind != "equal":
            for sign, side, first, last in (("-", notice, a, b), ("+", words, c, d)):
                for i in range(first, last):
                    out.append(sign + side[i])
                    version = side[i][0].isdigit() and ("." in side[i] or side[i - 1:i] in (["version"], ["v"]))
                    telling |= version or side[i] in TELLING
    return out, telling


def regions(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of the parts of a text that are near a cue."""
    start = end = None
    for cue in _CUE.finditer(text):
        if end is not None and cue.start() - REACH > end:
            yield start, end
            start = None
        start = max(0, cue.start() - REACH) if start is None else start
        end = min(len(text), cue.end() + REACH)
    if end is not None:
        yield start, end


def notices_in(text: str) -> Iterator[tuple[int, int, str, float, list[str]]]:
    """Start, end, license, size reduction and changed words of each notice."""
    for first, last in regions(text):
        found = list(_WORD.finditer(text, first, last))
        words = [_word(w.group()) for w in found]
        starts = [w.start() for w in found]
        cues = sorted({bisect_right(starts, c.start()) - 1 for c in _CUE.finditer(text, first, last)})
        ranked = []
        for i, notice in enumerate(_notices()):
            # Wherever the notice lies around a cue, one of the blocks holds all of it.
            n = len(notice.words) + notice.allowed
            step = max(1, n // 4)
            for low in sorted({at for cue in cues for at in range(max(0, cue - n) // step * step, cue + 1, step)}):
                block = words[low:low + n + step]
                # A block that lacks too many of the words cannot hold the notice.
                if len(notice.ids.keys() - set(block)) <= notice.allowed:
                    saved = notice.saved(block)
                    if saved >= MIN_REDUCTION * notice.size:
                        ranked.append((-saved, i, low, block))
        taken, out = np.zeros(len(words), bool), []
        for less, i, low, block in sorted(ranked):
            notice = _notices()[i]
            for _, a, b in sorted(notice.places(block)):
                a, b = low + a, low + b
                if taken[a:b].any():
                    continue
                changed, telling = _changes(notice.words, words[a:b])
                if not telling:
                    taken[a:b] = True
                    end = _CLOSING.match(text, found[b - 1].end()).end()
                    out.append((starts[a], end, notice.name, -less / notice.size, changed))
        yield from sorted(out)


@lru_cache(maxsize=1)
def _notices() -> list[Notice]:
    return [Notice(name, text) for name, texts in NOTICES.items() for text in texts]


def find_notices(docs: DataFrame) -> DataFrame:
    """License notices in ``docs`` (doc_id, text), one row for each: doc_id,
    start and end in the text, license, size_reduction and changed_words.

    Null and empty texts hold none; repeated rows are reported repeatedly.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                out += [(doc, *notice) for notice in notices_in(text.as_py())]
            if out:
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)],
                                                 ["doc_id", "start", "end", "license", "size_reduction", "changed_words"])

    return (docs.select(F.col("doc_id").cast("long"), "text").filter(F.col("text").rlike(CUES))
            .mapInArrow(find, "doc_id long, start long, end long, license string, size_reduction double, "
                              "changed_words array<string>"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all documents."""
    return find_notices(read_table(spark, tables_dir, "documents"))
