"""Byte-level byte-pair encoding and decoding of whole texts.

Texts are split into pre-tokens (words with a leading blank, numbers, runs of
symbols, white space), and each pre-token's bytes are merged pair by pair,
lowest rank first.  Pending pairs wait in a ``RankQueue``: one bucket of
positions per rank, and a two-level bitmap of the ranks in use, in which the
next rank is the lowest set bit.  A merge pushes at most two new pairs and
leaves outdated entries to be skipped when they come up, so a pre-token of n
bytes takes about n steps however long it is.

Splitting, looking up and decoding work on a whole chunk of texts at a time;
only a pre-token that a worker has not met lately is merged in Python.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohort_analytics.llm import textbytes as tb
from cohort_analytics.sources.tables import read_table

#: Pre-tokens that a worker keeps with their ids before starting afresh, and
#: the length in bytes beyond which it keeps none.
CACHED = 400_000
CACHED_BYTES = 64

LETTER, NUMBER, BLANK, OTHER = 0, 1, 2, 3
#: Endings that form a pre-token with the apostrophe before them.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Ranks from a file with a base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class RankQueue:
    """Positions by rank: one heap per rank in use, found by a two-level bitmap."""

    def __init__(self) -> None:
        self.buckets: dict[int, list[int]] = {}
        self.groups = 0  # bit g: some rank from 256 g on is in use
        self.ranks: dict[int, int] = {}  # the bits of each group

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is not None:
            heapq.heappush(bucket, position)
            return
        self.buckets[rank] = [position]
        group = rank >> 8
        self.groups |= 1 << group
        self.ranks[group] = self.ranks.get(group, 0) | 1 << (rank & 255)

    def lowest(self) -> int:
        """The lowest rank in use, -1 if none."""
        groups = self.groups
        if not groups:
            return -1
        group = (groups & -groups).bit_length() - 1
        bits = self.ranks[group]
        return group << 8 | (bits & -bits).bit_length() - 1

    def close(self, rank: int) -> None:
        """Drop a rank whose positions have all been taken."""
        del self.buckets[rank]
        group = rank >> 8
        self.ranks[group] ^= 1 << (rank & 255)
        if not self.ranks[group]:
            self.groups ^= 1 << group


def merge(pieces: list[bytes], ranks: dict[bytes, int]) -> list[list[int]]:
    """Ids of each of some non-empty pre-tokens.

    All of them share one queue: merges in one never touch another, and each
    sees its own pairs come up by rank, then from left to right.
    """
    raw = b"".join(pieces)
    n = len(raw)
    edge = bytearray(n + 1)  # 1 where a pre-token starts
    at = 0
    for piece in pieces:
        edge[at] = 1
        at += len(piece)
    edge[n] = 1
    after = list(range(1, n + 2))  # where the symbol starting here ends
    before = list(range(-1, n))  # where the symbol before starts
    pending = [-1] * (n + 1)  # rank of the pair starting here, -1 if none
    queue, rank_of = RankQueue(), ranks.get
    buckets, push, pop = queue.buckets, queue.push, heapq.heappop
    for i in range(n - 1):
        if not edge[i + 1] and (rank := rank_of(raw[i:i + 2])) is not None:
            pending[i] = rank
            push(rank, i)
    while (rank := queue.lowest()) >= 0:
        bucket, lower = buckets[rank], False
        while bucket and not lower:
            i = pop(bucket)
            if pending[i] != rank:
                continue  # outdated: one of its symbols has been merged since
            middle = after[i]
            end = after[i] = after[middle]
            pending[middle] = pending[i] = -1
            if end < n:
                before[end] = i
                if not edge[end] and (new := rank_of(raw[i:after[end]])) is not None:
                    pending[i] = new
                    push(new, i)
                    lower = new < rank
            if not edge[i]:
                left = before[i]
                new = rank_of(raw[left:end])
                pending[left] = -1 if new is None else new
                if new is not None:
                    push(new, left)
                    lower |= new < rank
        if not bucket:
            queue.close(rank)
    out, i = [], 0
    while i < n:
        if edge[i]:
            ids = []
            out.append(ids)
        ids.append(ranks[raw[i:after[i]]])
        i = after[i]
    return out


def _kinds() -> np.ndarray:
    """Kind of every code point, by the tables of the library's own patterns."""
    kind = np.full(0x110000, OTHER, np.uint8)
    points = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for pattern, value in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER)):
        # Text between matches is skipped, so just these characters come back.
        library = tiktoken.Encoding("kind", pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        found = library.decode_bytes(library.encode_ordinary(points)).decode()
        kind[np.frombuffer(found.encode("utf-32-le"), "<u4")] = value
    kind[tb.WHITE_SPACE] = BLANK
    return kind


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of UTF-8 bytes, and where each starts."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    lead = data[at]
    points = lead.astype(np.uint32)
    for size, mask in ((2, 0x1F), (3, 0x0F), (4, 0x07)):
        which = np.flatnonzero((lead >= (0xC0, 0xE0, 0xF0)[size - 2]) & (lead < (0xE0, 0xF0, 0xF8)[size - 2]))
        value = (lead[which] & mask).astype(np.uint32)
        for k in range(1, size):
            value = value << 6 | (data[at[which] + k] & 0x3F)
        points[which] = value
    return points, at


class Encoder:
    """Encodes and decodes chunks of texts by a table of ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks, self.kinds = ranks, _kinds()
        self.known: dict[bytes, bytes] = {}  # packed ids of pre-tokens met lately
        size = max(ranks.values()) + 1
        self.length = np.zeros(size, np.int64)
        for token, i in ranks.items():
            self.length[i] = len(token)
        self.start = np.cumsum(self.length) - self.length
        self.bytes = np.zeros(int(self.length.sum()), np.uint8)
        for token, i in ranks.items():
            self.bytes[self.start[i]:self.start[i] + len(token)] = np.frombuffer(token, np.uint8)

    def split(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where each pre-token starts.

        A run of one kind of character is a pre-token, with one blank before
        it if there is one.  Other white space before a run stays apart from
        the white space before that; an apostrophe that starts a run of its
        own takes a contraction's letters.
        """
        if not len(data):
            return np.zeros(0, np.int64)
        points, at = code_points(data)
        n = len(points)
        kind = self.kinds[points]
        first = np.searchsorted(at, bounds)
        text_start = np.zeros(n + 1, bool)
        text_start[first] = True
        starts = np.ones(n, bool)
        starts[1:] = kind[1:] != kind[:-1]
        starts |= text_start[:-1]
        # The last white space character of a run that something follows.
        last = np.zeros(n, bool)
        last[:-1] = (kind[:-1] == BLANK) & starts[1:] & ~text_start[1:-1]
        starts |= last
        joined = np.flatnonzero(last & (points == 0x20)) + 1
        starts[joined] = False
        # Contractions: an apostrophe that begins a pre-token, then letters.
        quote = np.flatnonzero((points == 0x27) & starts)
        quote = quote[quote + 1 < n]
        quote = quote[(kind[quote + 1] == LETTER) & ~text_start[quote + 1]]
        for ending in CONTRACTIONS:
            size = len(ending)
            hit = quote[quote + size < n]
            for k, c in enumerate(ending, 1):
                hit = hit[(points[hit + k] == c) & ~text_start[hit + k]]
            starts[hit + 1] = False
            more = hit + size + 1
            more = more[more < n]
            starts[more] |= kind[more] == LETTER
        return at[starts]

    def encode(self, chunk: tb.Chunk) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a chunk's texts, and where each text's begin (and the end)."""
        data, bounds = chunk.data, chunk.bounds
        starts = self.split(data, bounds)
        if not len(starts):
            return np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
        ends = np.append(starts[1:], len(data))
        hashes = tb.span_hashes(tb.prefix_sums(data), starts, ends)
        _, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        raw, known = data.tobytes(), self.known
        if len(known) > CACHED:
            known.clear()
        pieces = [raw[s:e] for s, e in zip(starts[example].tolist(), ends[example].tolist())]
        new = [p for p in pieces if p not in known]
        long = {}
        for piece, ids in zip(new, merge(new, self.ranks)):
            (known if len(piece) <= CACHED_BYTES else long)[piece] = np.array(ids, np.uint32).tobytes()
        found = [known.get(p) or long[p] for p in pieces]
        size = np.array([len(x) // 4 for x in found], np.int64)
        ids = np.frombuffer(b"".join(found), np.uint32)
        begin = np.cumsum(size) - size
        total = np.concatenate([[0], np.cumsum(size[which])])
        return tb.gather(ids, begin[which], size[which]), total[np.searchsorted(starts, bounds)]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that ids stand for."""
        return tb.gather(self.bytes, self.start[ids], self.length[ids])


_encoders: dict[str, Encoder] = {}


def _encoder(name: str) -> Encoder:
    """The worker's encoder for a rank file sent with ``addFile``."""
    if name not in _encoders:
        with open(SparkFiles.get(name), "rb") as f:
            _encoders[name] = Encoder(read_ranks(f.read()))
    return _encoders[name]


def with_token_ids(docs: DataFrame, ranks_path: str, column: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of each text, as little-endian 32-bit integers.

    A null or empty text has no ids; repeated rows are repeated.  Other columns
    stay; one named as ``column`` is replaced.
    """
    name = _send(docs.sparkSession, ranks_path)
    docs = docs.drop(column)
    schema = T.StructType([*docs.schema.fields, T.StructField(column, T.BinaryType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        for batch in batches:
            for chunk in tb.chunks(batch.column("text"), 1 << 19):
                ids, first = encoder.encode(chunk)
                ids = ids.astype("<u4")
                packed = [ids[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
                rows = batch.slice(chunk.first, chunk.last - chunk.first)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(packed, pa.binary())],
                                                 [*batch.schema.names, column])

    return docs.mapInArrow(encode, schema)


def with_decoded(docs: DataFrame, ranks_path: str, ids: str = "token_ids", column: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the packed ids of each row stand for."""
    name = _send(docs.sparkSession, ranks_path)
    docs = docs.drop(column)
    schema = T.StructType([*docs.schema.fields, T.StructField(column, T.BinaryType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        for batch in batches:
            texts = [encoder.decode(np.frombuffer(x.as_buffer(), "<u4")).tobytes() if x.is_valid else b""
                     for x in batch.column(ids)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             [*batch.schema.names, column])

    return docs.mapInArrow(decode, schema)


def _send(spark: SparkSession, ranks_path: str) -> str:
    spark.sparkContext.addFile(ranks_path)
    return os.path.basename(ranks_path)


def token_digests(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text
    decoded from them.  ``ranks_path`` defaults to the 50k ranks in the folder
    that TOKENIZER_DIR names."""
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    tokens = with_decoded(with_token_ids(docs, ranks_path).drop("text"), ranks_path)
    return tokens.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                         F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
