"""Packing tokenised documents into sequences of a fixed length.

Documents longer than a sequence are cut into whole sequences and one shorter
first piece.  Pieces above a third of a sequence fit at most two to a
sequence and are matched greedily, the largest with the largest partner that
fits; smaller pieces then fill the remaining gaps, largest first, each into
the smallest gap that holds it.

Only lengths matter for this, and there are no more lengths than tokens in a
sequence.  So the driver plans with the number of pieces of each length, in a
number of steps that does not grow with the documents, and the plan says for
each length where its first, second, ... piece goes.  The pieces are numbered
where they are.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_analytics.llm.tables import saved
from cohort_analytics.llm.textbytes import WHITE_SPACE
from cohort_analytics.sources.tables import read_table

SEQUENCE_TOKENS = 1024
#: Id put after each document.
END_ID = 2
#: Ids that a task holds before it passes them on.
HELD_TOKENS = 250_000
#: Pieces of one length that are numbered together.
NUMBERED = 100_000

#: How byte-level vocabularies split texts before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def load_tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer in a tokenizers JSON file."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model, split = spec["model"], spec["pre_tokenizer"]
    if model["type"] != "BPE" or split["type"] != "ByteLevel" or split["add_prefix_space"] or spec["normalizer"]:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    # Such files write a byte as a printable character: itself if it is one in
    # Latin-1, else the next character from 256 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in printable}
    byte |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(printable))}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


#: Texts from this length on are searched for very long runs of white space.
LONG_TEXT = 100_000
_BLANKS = "".join(map(chr, WHITE_SPACE))
_LONG_RUN = re.compile(f"(?<![{_BLANKS}])[{_BLANKS}]{{10000,}}")


def encode(encoding: tiktoken.Encoding, text: str, **special: Any) -> np.ndarray:
    """Ids of a text, however long its runs of white space.

    The library gives up on splitting a run of about a million characters.  Such
    a run is a pre-token by itself, but for its last character if a word follows.
    """
    parts, at = [], 0
    for run in _LONG_RUN.finditer(text) if len(text) >= LONG_TEXT else ():
        end = run.end() - (run.end() < len(text))
        parts += [encoding.encode_to_numpy(text[at:run.start()], **special),
                  encoding._encode_single_piece(text[run.start():end])]
        at = end
    rest = encoding.encode_to_numpy(text[at:], **special)
    return np.concatenate([*parts, rest]).astype(np.uint32) if parts else rest


def pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of each document (doc_id, text): doc_id, piece, start,
    length, ids_crc32 and ids (little-endian 32-bit integers).

    A null or empty text is one piece that holds only the end id.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    name, cache = os.path.basename(tokenizer_path), {}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not cache:
            cache[name] = load_tokenizer(SparkFiles.get(name))
        encoding = cache[name]
        for batch in batches:
            out, held = [], 0
            for doc, text in zip(batch.column("doc_id"), batch.column("text")):
                ids = np.append(encode(encoding, text.as_py() or "", allowed_special="all"), END_ID).astype("<u4")
                edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for k, (a, b) in enumerate(zip(edges, edges[1:])):
                    raw = ids[a:b].tobytes()
                    out.append((doc.as_py(), k, a, b - a, zlib.crc32(raw), raw))
                held += len(ids)
                if held > HELD_TOKENS:
                    yield _piece_batch(out)
                    out, held = [], 0
            if out:
                yield _piece_batch(out)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")


def _piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                      ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])


def plan(counts: Mapping[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, tuple[int, ...]]]:
    """How many sequences hold which lengths, for this many pieces of each."""
    left = {n: c for n, c in counts.items() if c}
    groups: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)  # by gap

    # Large pieces, in pairs.
    for n in sorted((n for n in left if 3 * n > capacity), reverse=True):
        while left.get(n):
            partner = next((m for m in range(min(n, capacity - n), capacity // 3, -1)
                            if left.get(m, 0) > (m == n)), None)
            if partner is None:
                groups[capacity - n].append((left.pop(n), (n,)))
                break
            many = left[n] // 2 if partner == n else min(left[n], left[partner])
            left[n] -= many
            left[partner] -= many
            groups[capacity - n - partner].append((many, (n, partner)))

    # Small pieces, into the smallest gap that holds them.
    for n in sorted((n for n in left if left[n]), reverse=True):
        while left[n]:
            gap = next((g for g in range(n, capacity) if groups.get(g)), None)
            each = (capacity if gap is None else gap) // n
            full, rest = divmod(left[n], each)
            if gap is None:
                parts = [(full, each), (1, rest)]
                held, gap, left[n] = (), capacity, 0
            else:
                many, held = groups[gap].pop()
                full = min(full, many)
                rest = rest if full < many else 0
                left[n] -= full * each + rest
                parts = [(full, each), (1 if rest else 0, rest), (many - full - (rest > 0), 0)]
            for sequences, times in parts:
                if sequences and (times or held):
                    groups[gap - n * times].append((sequences, held + (n,) * times))
    return [group for gap in sorted(groups) for group in groups[gap]]


def slots(groups: list[tuple[int, tuple[int, ...]]]) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: length, the numbers of the first
    and last piece, the sequence of the first, and the offset in each."""
    out, sequence, number = [], 0, defaultdict(int)
    for many, lengths in groups:
        offset = 0
        for n in lengths:
            out.append((n, number[n], number[n] + many - 1, sequence, offset))
            number[n] += many
            offset += n
        sequence += many
    return out


def pack(found: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``found`` (saved rows with a ``length`` up to ``capacity``) with the
    sequence_id and offset of each row."""
    spark = found.sparkSession
    counts = {r["length"]: r["count"] for r in found.groupBy("length").count().collect()}  # capacity rows at most
    where = spark.createDataFrame(slots(plan(counts, capacity)) or [(0, 0, -1, 0, 0)],
                                  "length long, first long, last long, sequence long, offset long")
    # Pieces of a length are numbered in parts, so that a common length does
    # not end up in one task; each part starts after those before it.
    parts = max([1, *(-(-c // NUMBERED) for c in counts.values())])
    keys = [c for c in found.columns if c != "ids"]
    rows = found.withColumn("part", F.pmod(F.xxhash64(*keys), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("length", "part").count()
              .select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")))
    number = F.row_number().over(Window.partitionBy("length", "part").orderBy(*keys)) - 1
    rows = rows.withColumn("number", number).join(saved(starts), ["length", "part"])
    rows = rows.withColumn("number", F.col("number") + F.col("before")).drop("part", "before")
    # The plan's size is bounded by the capacity, whatever the input.
    placed = rows.join(F.broadcast(where), (rows["length"] == where["length"]) & rows["number"].between(where["first"], where["last"]))
    return placed.select(*[rows[c] for c in found.columns],
                         (where["sequence"] + rows["number"] - where["first"]).alias("sequence_id"), where["offset"])


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of every document goes.  ``tokenizer_path`` defaults to
    the 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path)


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Places of the pieces of ``docs``: doc_id, piece, start, length,
    ids_crc32, sequence_id and offset; with ``keep_ids`` also their ids, which
    in order of offset make up each sequence.

    Repeated rows are packed once each, and an empty table gives no pieces.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = pieces(docs, tokenizer_path)
    return pack(saved(found if keep_ids else found.drop("ids")))
