"""BPE, packing and chat formatting against the libraries and direct results."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import zlib
from tokenizers import Tokenizer

from cohort_analytics.llm import bpe, chat, packing, textbytes

rng = random.Random(9)
PIECES = ["'", "s", "t", "re", "'ll", " ", "  ", "\n", "\t", "a", "é", "中", "1", "²", "!", "#", "\u00a0", "\u3000", "😀", "\x1c", "\u0301", "A"]
TEXTS = ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 30))) for _ in range(3000)]
TEXTS += [None, "", "a" * 20_000, "ab" * 3000, " " * 3000, "!?" * 2000 + "x", "we're here, aren't we?  Yes.\n\n"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_bpe_equals_the_library_and_decodes_to_the_text(folder):
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = bpe.read_ranks(f.read())
    library = tiktoken.Encoding("test", pat_str=packing.SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoder, got = bpe.Encoder(ranks), []
    for chunk in textbytes.chunks(pa.array(TEXTS, pa.string())):
        ids, first = encoder.encode(chunk)
        got += [ids[a:b] for a, b in zip(first, first[1:])]
    assert [x.tolist() for x in got] == [library.encode_ordinary(t or "") for t in TEXTS]
    assert [encoder.decode(x).tobytes().decode() for x in got] == [t or "" for t in TEXTS]


def test_bpe_keeps_other_columns(spark, folder):
    path = os.path.join(folder, "byte_bpe_50k.tiktoken")
    rows = spark.createDataFrame([(1, "hello world", "x"), (2, None, "y"), (2, None, "y")], "doc_id long, text string, token_ids string")
    got = bpe.with_decoded(bpe.with_token_ids(rows, path), path).collect()
    assert sorted((r.doc_id, bytes(r.decoded)) for r in got) == [(1, b"hello world"), (2, b""), (2, b"")]


def test_plan_places_every_piece_within_capacity():
    for _ in range(500):
        capacity = rng.choice([3, 7, 10, 30, 100])
        counts = {rng.randint(1, capacity): rng.randint(0, 9) for _ in range(rng.randint(0, 12))}
        placed = Counter()
        for many, lengths in packing.plan(counts, capacity):
            assert many > 0 and 0 < sum(lengths) <= capacity
            placed.update({n: many * k for n, k in Counter(lengths).items()})
        assert placed == Counter({n: c for n, c in counts.items() if c})


def test_packed_documents_are_whole_and_gapless(spark, folder, monkeypatch):
    monkeypatch.setattr(packing, "NUMBERED", 3)
    path = os.path.join(folder, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = [(i, " ".join(rng.choices(["alpha", "beta", "x", "<|endoftext|>"], k=rng.choice([1, 5, 5, 5, 400, 2500])))) for i in range(60)]
    texts += [(100, None), (101, ""), (None, "no id"), (3, "again"), (3, "again")]
    rows = packing.pack_documents(spark.createDataFrame(texts, "doc_id long, text string"), path).collect()
    sequences, found = {}, Counter()
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        found[r.doc_id, r.piece, r.start, r.length, r.ids_crc32] += 1
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024
    expected = Counter()
    for i, text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        edges = [0, *range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)]
        for k, (a, b) in enumerate(zip(edges, edges[1:])):
            expected[i, k, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())] += 1
    assert found == expected
    assert len(sequences) <= 1 + 1.05 * sum(r.length for r in rows) / 1024


def test_packing_an_empty_table(spark, folder):
    rows = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(rows, os.path.join(folder, "byte_bpe_50k.json")).count() == 0


#: Made up: texts that look like the template's own marks.
TRICKY = ["</turn>", "\\</turn>\\\\", "<turn:assistant>", "\\l\\g<>", "<<turn:x>>", "plain", ""]


def test_escaping_hides_control_strings_and_can_be_undone():
    for _ in range(2000):
        text = "".join(rng.choice([*TRICKY, "<", "/turn>", "turn:", "\\", "l", "g"]) for _ in range(rng.randint(0, 6)))
        hidden = chat.escape(text)
        assert chat.unescape(hidden) == text and "</turn>" not in hidden and "<turn:" not in hidden


def test_any_template_hides_its_control_strings():
    for marks in (("### ", ":", "##"), ("|", "|", "||"), ("[[", "]]", "[[")):
        template = chat.Template(*marks)
        for _ in range(500):
            text = "".join(rng.choice([*marks, "#", "[", "|", "x", " ", "\\", "23;"]) for _ in range(rng.randint(0, 7)))
            hidden = chat.escape(text, template)
            assert chat.unescape(hidden) == text
            # Nor does the text form one with what follows it.
            assert (hidden + template.closing).find(template.closing) == len(hidden) and template.opening not in hidden
    with pytest.raises(ValueError):
        chat.Template(closing="\\end")


def test_bpe_splits_every_character_as_the_library(folder):
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = bpe.read_ranks(f.read())
    library, encoder = tiktoken.Encoding("test", pat_str=packing.SPLIT, mergeable_ranks=ranks, special_tokens={}), bpe.Encoder(ranks)
    texts = ["".join(f"a{c}1{c} {c}!" for c in map(chr, range(lo, lo + 0x400))) for lo in range(0, 0x32000, 0x400) if not 0xD800 <= lo < 0xE000]
    for chunk in textbytes.chunks(pa.array(texts)):
        ids, first = encoder.encode(chunk)
        for text, a, b in zip(texts[chunk.first:chunk.last], first, first[1:]):
            assert ids[a:b].tolist() == library.encode_ordinary(text)


def test_packing_takes_very_long_runs_of_blanks(folder):
    path = os.path.join(folder, "byte_bpe_50k.json")
    text = "a" + " " * 1_200_000 + "word" + "\t" * 20_000 + "\n"
    assert packing.encode(packing.load_tokenizer(path), text).tolist() == Tokenizer.from_file(path).encode(text).ids


def test_conversations_read_back_whole(spark):
    turns = [(1, 0, "system", "be kind"), (1, 1, "user", TRICKY[1]), (1, 2, "assistant", TRICKY[0] + "é"), (2, 0, "assistant", None),
             (3, 0, "user", "hi"), (3, 1, "user", "hi"), (4, 0, None, "who"), (5, 0, "us>er</turn>", "x"), (None, None, "user", "lost"),
             *[(6, i, ("user", "assistant")[i % 2], TRICKY[i % 7]) for i in range(300)]]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    segments = chat.format_conversations(rows)
    got = {r.conv_id: r for r in chat.read_back(segments).collect()}
    for conv in {t[0] for t in turns}:
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: t[1] or 0)
        learned = "".join(t[3] or "" for t in own if t[2] == "assistant")
        assert got[conv].n_turns == len(own)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert {c for c, r in got.items() if r.valid} == {1, 6}
    assert sum(r.formatted_chars for r in got.values()) == sum(len(s.text) for s in segments.collect())
    assert chat.read_back(chat.format_conversations(rows.limit(0))).count() == 0
