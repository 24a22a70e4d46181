"""Tokenizer alignment against a direct comparison of all spans."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece

from cohort_analytics.llm import alignment, packing

TEXTS = ["", None, "a", " ", "  two  blanks ", "▁ is a mark of one of them", "中文 é\n\nfoo", "\x00", "id 12345", "<|endoftext|> is text </s>",
         "the same text", "the same text", "Überraschung, naïve café!" * 40, "the the the " * 30, "x" * 5000]


def spans(ids, token_bytes):
    at, out = 0, []
    for i in ids:
        out.append((at, at + len(token_bytes(i)), i))
        at = out[-1][1]
    return out


def directly(text, a, b):
    """Tokens, groups and links of a text, by comparing every two spans."""
    piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    one = spans(a.encode(" " + text, disallowed_special=()), a.decode_single_token_bytes)
    two = spans(b.encode(text), piece)
    if not text or any(b"".join(f(i) for *_, i in side) != (" " + text).encode() for side, f in ((one, a.decode_single_token_bytes), (two, piece))):
        return [], [], [], []
    links = [(x[2], y[2]) for x in one for y in two if x[0] < y[1] and y[0] < x[1]]
    groups, lo = [], 0
    for end in sorted({x[1] for x in one} & {y[1] for y in two}):
        groups.append("|".join(",".join(str(x[2]) for x in side if lo < x[1] <= end) for side in (one, two)))
        lo = end
    return one, two, groups, links


@pytest.mark.parametrize("small_blocks", [False, True])
def test_alignment_equals_a_direct_comparison(spark, monkeypatch, small_blocks):
    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    a, b = packing.load_tokenizer(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    if small_blocks:
        monkeypatch.setattr(alignment, "BLOCK_BYTES", 64)
    texts = TEXTS * (1 if small_blocks else 12)
    found = {i: directly(t or "", a, b) for i, t in enumerate(texts)}
    count = Counter(link for *_, links in found.values() for link in links)
    most = defaultdict(int)
    for (_, y), n in count.items():
        most[y] = max(most[y], n)
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_links string").repartition(3)
    pairs, docs = alignment.align_documents(rows, *paths)
    expected = {i: (len(one), len(two), len(groups), len(links), sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links),
                    hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
                for i, (one, two, groups, links) in found.items()}
    assert {r[0]: tuple(r[1:]) for r in docs.collect()} == expected
    holders = Counter(link for *_, links in found.values() for link in set(links))
    assert {(r.a_id, r.b_id): (r.documents, r.links) for r in pairs.collect()} == {x: (holders[x], n) for x, n in count.items()}


def test_alignment_of_an_empty_table(spark):
    folder = os.environ["TOKENIZER_DIR"]
    rows = spark.createDataFrame([], "doc_id long, text string")
    pairs, docs = alignment.align_documents(rows, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    assert pairs.count() == docs.count() == 0
