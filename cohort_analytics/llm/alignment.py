"""Aligning two tokenizers: which of their tokens stand for the same bytes.

Both tokenizers cut a text into spans of bytes.  Where spans of both end
together, a group ends; a token of one is linked with every token of the
other whose bytes it shares.  How often two ids are linked in the whole corpus
tells how well they correspond.

The links of a block of documents are kept as an inverted index.  Each pair of
ids has a bitmap of documents for every binary digit of its number of links in
a document (a plane); of a bitmap only the 64-bit words with a set bit are
stored.  The planes OR-ed together and counted give the pair's documents; the
planes counted by their digit give its links.  Only these counts are shuffled,
one row per pair and block.  The postings stay where they are and hand the
corpus-wide counts back to the documents.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_analytics.llm import packing
from cohort_analytics.llm import textbytes as tb
from cohort_analytics.llm.tables import saved
from cohort_analytics.sources.tables import read_table

#: Bytes of text and number of documents that close a block.
BLOCK_BYTES = 1 << 22
BLOCK_DOCS = 1 << 12
#: Words of bitmaps that are expanded at a time.
EXPANDED = 1 << 16
#: Bits of a pair's number that hold the second id.
ID_BITS = 24
#: A word of a bitmap with a set bit: its number among the words of all pairs,
#: its plane and its bits.
WORD = np.dtype([("word", "<u4"), ("plane", "u1"), ("bits", "<u8")])


class Tokenizers:
    """The two tokenizers and the bytes that each of their ids stands for."""

    def __init__(self, a: tiktoken.Encoding, b: sentencepiece.SentencePieceProcessor) -> None:
        self.a, self.b = a, b
        tokens = [b""] * a.n_vocab
        for token, i in a._mergeable_ranks.items():
            tokens[i] = token
        self.a_bytes = _table(tokens)
        self.b_bytes = _table([bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                               else b"" if b.is_control(i) or b.is_unknown(i)
                               else b.id_to_piece(i).replace("▁", " ").encode() for i in range(b.get_piece_size())])
        # Each number three times, with the separators that may follow it.
        self.digits = _table([b"%d%c" % (i, end) for i in range(max(a.n_vocab, b.get_piece_size())) for end in b",|;"])

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of each text with a blank before it."""
        return ([packing.encode(self.a, " " + t, disallowed_special=()).astype(np.int64) for t in texts],
                [np.array(ids, np.int64) for ids in self.b.encode(texts, num_threads=1)])


def _table(tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Joined tokens, where each starts, and its length."""
    length = np.array([len(t) for t in tokens], np.int64)
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(length) - length, length


@dataclass
class Aligned:
    """Alignment of some texts; ``links`` holds the pair of each link and
    ``link_text`` the text it is in."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    sha256: list[str]
    links: np.ndarray
    link_text: np.ndarray


def align(texts: list[str], tokenizers: Tokenizers) -> Aligned:
    """Align the tokens of each text.  A text that is empty, or that either
    tokenizer does not give back byte by byte, has no tokens."""
    a, b = tokenizers.encode(texts)
    raw = [b" " + t.encode() for t in texts]
    none = np.zeros(0, np.int64)
    for i, t in enumerate(texts):
        if not t or _joined(tokenizers.a_bytes, a[i]) != raw[i] or _joined(tokenizers.b_bytes, b[i]) != raw[i]:
            a[i] = b[i] = none
    n_a, n_b = (np.array([len(ids) for ids in side], np.int64) for side in (a, b))
    a, b = np.concatenate([none, *a]), np.concatenate([none, *b])

    # Every end of a token of either side ends one link.
    a_end, b_end = np.cumsum(tokenizers.a_bytes[2][a]), np.cumsum(tokenizers.b_bytes[2][b])
    size = int(a_end[-1]) + 1 if len(a) else 0
    a_ends, b_ends = np.zeros(size, bool), np.zeros(size, bool)
    a_ends[a_end] = b_ends[b_end] = True
    at = np.flatnonzero(a_ends | b_ends)
    a_ends, b_ends = a_ends[at], b_ends[at]
    common = a_ends & b_ends
    links = a[np.cumsum(a_ends) - a_ends] << ID_BITS | b[np.cumsum(b_ends) - b_ends]
    group = np.cumsum(common) - common
    a_group, b_group = group[a_ends], group[b_ends]
    text_groups = np.diff(np.concatenate([[0], np.cumsum(common)])[_edges(at, a_end, n_a)])
    n_links = np.diff(_edges(at, a_end, n_a))

    # The groups as text: the ids of one side, then those of the other.
    groups = int(common.sum())
    a_first = np.concatenate([[0], np.cumsum(np.bincount(a_group, minlength=groups))])
    b_first = np.concatenate([[0], np.cumsum(np.bincount(b_group, minlength=groups))])
    written = np.zeros(len(a) + len(b), np.int64)
    # A side's last token in a group is the one before the next group's first.
    last_a, last_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    last_a[a_first[1:] - 1] = last_b[b_first[1:] - 1] = True
    written[np.arange(len(a)) + b_first[a_group]] = 3 * a + last_a
    written[np.arange(len(b)) + a_first[b_group + 1]] = 3 * b + 2 * last_b
    digits, start, length = tokenizers.digits
    line = tb.gather(digits, start[written], length[written]).tobytes()
    edges = np.concatenate([[0], np.cumsum(length[written])])[np.concatenate([[0], np.cumsum(n_a + n_b)])]
    sha = [hashlib.sha256(line[x:y - 1]).hexdigest() if y > x else "" for x, y in zip(edges[:-1].tolist(), edges[1:].tolist())]
    return Aligned(n_a, n_b, text_groups, n_links, sha, links, np.repeat(np.arange(len(texts)), n_links))


def _joined(table: tuple[np.ndarray, np.ndarray, np.ndarray], ids: np.ndarray) -> bytes:
    values, start, length = table
    return tb.gather(values, start[ids], length[ids]).tobytes()


def _edges(at: np.ndarray, a_end: np.ndarray, n_a: np.ndarray) -> np.ndarray:
    """For each text the number of its first link (and their total)."""
    return np.searchsorted(at, np.concatenate([[0], a_end])[np.concatenate([[0], np.cumsum(n_a)])], "right")


def postings(links: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The inverted index of a block's links: its pairs, the documents and
    links of each, and the stored words (``WORD``)."""
    both = np.sort(links * BLOCK_DOCS + doc)
    first = np.flatnonzero(np.diff(both, prepend=-1))
    many = np.diff(np.append(first, len(both)))
    pair, doc = both[first] // BLOCK_DOCS, both[first] % BLOCK_DOCS
    new = np.diff(pair, prepend=-1) != 0
    word = (np.cumsum(new) - 1) * (BLOCK_DOCS // 64) + doc // 64
    bit = np.uint64(1) << (doc % 64).astype(np.uint64)
    found = np.zeros(0, WORD)
    for plane in range(int(many.max(initial=0)).bit_length()):
        held = np.flatnonzero(many >> plane & 1)
        first = np.flatnonzero(np.diff(word[held], prepend=-1))
        part = np.zeros(len(first), WORD)
        part["word"], part["plane"], part["bits"] = word[held][first], plane, np.bitwise_or.reduceat(bit[held], first)
        found = np.concatenate([found, part])
    # Links: each plane's bits, counted by the digit it stands for.
    owner = found["word"] // (BLOCK_DOCS // 64)
    n_links = np.bincount(owner, np.bitwise_count(found["bits"]) * 2.0 ** found["plane"], int(new.sum()))
    # Documents: the planes of a pair OR-ed together.
    merged = found[np.argsort(found["word"], kind="stable")]
    first = np.flatnonzero(np.diff(merged["word"].astype(np.int64), prepend=-1))
    bits = np.bitwise_or.reduceat(merged["bits"], first) if len(first) else merged["bits"]
    n_docs = np.bincount(merged["word"][first] // (BLOCK_DOCS // 64), np.bitwise_count(bits), int(new.sum()))
    return pair[new], n_docs.astype(np.int64), n_links.astype(np.int64), found


def returned(words: np.ndarray, scores: list[np.ndarray]) -> list[np.ndarray]:
    """For each score of the pairs its sum over the links of each document."""
    sums = [np.zeros(BLOCK_DOCS, np.int64) for _ in scores]
    for lo in range(0, len(words), EXPANDED):
        part = words[lo:lo + EXPANDED]
        bits = np.unpackbits(np.ascontiguousarray(part["bits"]).view(np.uint8), bitorder="little")
        at, bit = np.divmod(np.flatnonzero(bits), 64)
        pair, word = np.divmod(part["word"][at].astype(np.int64), BLOCK_DOCS // 64)
        many = np.int64(1) << part["plane"][at].astype(np.int64)
        for total, score in zip(sums, scores):
            np.add.at(total, word * 64 + bit, many * score[pair])
    return sums


_tokenizers: dict[tuple[str, str], Tokenizers] = {}


def _load(names: tuple[str, str]) -> Tokenizers:
    """The worker's tokenizers, from files sent with ``addFile``."""
    if names not in _tokenizers:
        a, b = (SparkFiles.get(n) for n in names)
        _tokenizers[names] = Tokenizers(packing.load_tokenizer(a), sentencepiece.SentencePieceProcessor(model_file=b))
    return _tokenizers[names]


def _index(docs: DataFrame, names: tuple[str, str]) -> DataFrame:
    """A row per block of documents: its aligned documents, pairs and postings."""
    doc = "doc_id: long, n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string"

    def block(number: int, ids: list[pa.Array], parts: list[Aligned]) -> pa.RecordBatch:
        sizes = np.cumsum([0, *(len(p.sha256) for p in parts)])
        pair, documents, links, words = postings(np.concatenate([p.links for p in parts]),
                                                 np.concatenate([p.link_text + n for p, n in zip(parts, sizes)]))
        rows = pa.StructArray.from_arrays(
            [pa.concat_arrays(ids), *(pa.array(np.concatenate([getattr(p, c) for p in parts]))
                                      for c in ("n_a", "n_b", "n_groups", "n_links")),
             pa.array([x for p in parts for x in p.sha256], pa.string())],
            ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
        pairs = pa.StructArray.from_arrays([pa.array(pair), pa.array(documents), pa.array(links)], ["pair", "documents", "links"])
        one = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (rows, pairs)]
        return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), *one, pa.array([words.tobytes()], pa.binary())],
                                          ["block", "docs", "pairs", "words"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, number = _load(names), TaskContext.get().partitionId() << 32
        ids, parts, held, size = [], [], 0, 0
        for batch in batches:
            for chunk in tb.chunks(batch.column("text"), BLOCK_BYTES // 8):
                for first in range(chunk.first, chunk.last, BLOCK_DOCS // 8):
                    rows = batch.slice(first, min(BLOCK_DOCS // 8, chunk.last - first))
                    ids.append(rows.column("doc_id"))
                    parts.append(align([t or "" for t in rows.column("text").to_pylist()], tokenizers))
                    held += len(rows)
                    size += int(chunk.bounds[first - chunk.first + len(rows)] - chunk.bounds[first - chunk.first])
                    if size >= BLOCK_BYTES or held > BLOCK_DOCS - BLOCK_DOCS // 8:
                        yield block(number, ids, parts)
                        ids, parts, held, size, number = [], [], 0, 0, number + 1
        if parts:
            yield block(number, ids, parts)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        index, f"block long, docs array<struct<{doc}>>, pairs array<struct<pair: long, documents: long, links: long>>, words binary")


def pair_counts(blocks: DataFrame) -> DataFrame:
    """For each pair of linked ids (a_id, b_id) in saved ``blocks``: how many
    documents and links hold it, and whether no other pair of its b_id has more
    links."""
    pairs = blocks.select(F.explode("pairs").alias("p")).select("p.*").groupBy("pair").agg(
        F.sum("documents").alias("documents"), F.sum("links").alias("links"))
    b_id = F.col("pair").bitwiseAND((1 << ID_BITS) - 1)
    pairs = saved(pairs.select("pair", F.shiftright("pair", ID_BITS).alias("a_id"), b_id.alias("b_id"), "documents", "links"))
    most = pairs.groupBy("b_id").agg(F.max("links").alias("most"))
    return saved(pairs.join(most, "b_id").select("pair", "a_id", "b_id", "documents", "links", (F.col("links") == F.col("most")).alias("best")))


def align_documents(docs: DataFrame, a_path: str, b_path: str) -> tuple[DataFrame, DataFrame]:
    """Align two tokenizers over ``docs`` (doc_id, text).

    ``a_path`` is a byte-level BPE as tokenizers JSON, ``b_path`` a
    sentencepiece model.  Returns the counts of ``pair_counts``, and for each row
    of ``docs``: doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links
    whose pair is its b_id's best), count_sum (corpus-wide links of the pair,
    summed over the document's links) and groups_sha256.

    A null or empty text, and one that a tokenizer does not give back exactly,
    has zeros and an empty digest.  Repeated rows and null ids are kept, and
    count each time.  Other columns are not read.
    """
    spark = docs.sparkSession
    for path in (a_path, b_path):
        spark.sparkContext.addFile(path)
    blocks = saved(_index(docs, (os.path.basename(a_path), os.path.basename(b_path))))
    counts = pair_counts(blocks)
    # A pair has one row per block here, however many documents hold it.
    scores = (blocks.select("block", F.explode("pairs.pair").alias("pair")).join(counts.select("pair", "links", "best"), "pair")
              .groupBy("block").agg(F.array_sort(F.collect_list(F.struct("pair", "links", "best"))).alias("scores")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                words = np.frombuffer(batch.column("words")[i].as_buffer(), WORD)
                links, best = (batch.column(c)[i].values for c in ("links", "best"))
                sums = returned(words, [x.cast(pa.int64()).to_numpy() for x in (best, links)]) if len(words) else None
                rows = batch.column("docs")[i].values
                n_best, count_sum = (pa.array(x[:len(rows)]) for x in sums or np.zeros((2, len(rows)), np.int64))
                names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
                yield pa.RecordBatch.from_arrays([*(rows.field(c) for c in names[:-1]), n_best, count_sum, rows.field(names[-1])],
                                                 [*names[:-1], "n_best", "count_sum", names[-1]])

    found = (blocks.select("block", "docs", "words").join(scores, "block", "left")
             .select("docs", "words", "scores.links", "scores.best")
             .mapInArrow(score, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"))
    return counts, found


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizers_dir: str | None = None) -> DataFrame:
    """Alignment of a byte-level and a sentencepiece vocabulary over every
    document, with how common its links are in the corpus.  ``tokenizers_dir``
    defaults to the folder that TOKENIZER_DIR names."""
    folder = tokenizers_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables_dir, "documents")
    return align_documents(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))[1]
