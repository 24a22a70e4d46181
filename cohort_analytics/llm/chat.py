"""Conversations as training text, with a loss mask.

A declarative template says how a turn is marked, which roles are learned
from, and which role may follow which.  A finite-state machine over the roles
walks each conversation and emits it as text segments, each flagged as
learned from (the assistant's words) or not (everything else).

Texts and roles are escaped so that the template's control strings occur in
the output only where the template puts them, and escaping can be undone.

Rows of a conversation are sorted, then streamed: memory does not grow with
the length of a conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START = ""


@dataclass(frozen=True)
class Template:
    """How conversations are written.

    ``follows`` maps a role (``START`` before the first turn) to the roles
    that may come next; a conversation may end after a role in ``ends``.
    """

    opening: str = "<turn:"
    opened: str = ">"
    closing: str = "</turn>"
    learned: frozenset[str] = frozenset({"assistant"})
    follows: Mapping[str, frozenset[str]] = field(default_factory=lambda: {
        START: frozenset({"system", "user"}),
        "system": frozenset({"user"}),
        "user": frozenset({"assistant"}),
        "assistant": frozenset({"user"}),
    })
    ends: frozenset[str] = frozenset({"assistant"})

    def __post_init__(self) -> None:
        for control in (self.opening, self.opened, self.closing):
            # Escaped texts hold backslashes, codes and semicolons.
            if not control or "\\" in control or control[0] in "0123456789abcdef;":
                raise ValueError(f"{control!r} cannot mark turns: it could not be told from escaped text")


@cache
def _controls(*controls: str) -> re.Pattern:
    """Characters that begin one of these control strings, or that might begin
    one together with what follows the text."""
    starts = sorted({re.escape(c[:k]) + ("" if k == len(c) else r"\Z") for c in controls for k in range(1, len(c) + 1)})
    return re.compile(f"(?={'|'.join(starts)}).", re.S)


def escape(text: str, template: Template = Template(), *more: str) -> str:
    """``text`` without any of the template's control strings (or ``more``).

    Each one's first character is written as its code; backslashes are doubled.
    """
    found = _controls(template.opening, template.closing, *more)
    return found.sub(lambda m: f"\\{ord(m[0]):x};", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(?:(\\)|([0-9a-f]+);)", lambda m: m[1] or chr(int(m[2], 16)), text) if "\\" in text else text


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Segments of each conversation in ``turns`` (conv_id, turn, role, text).

    Returns conv_id, segment (from 0), text, loss and in_order (false from the
    first turn on that may not follow the one before).  The text of a
    conversation is that of its segments, joined.  Conversations out of order
    are formatted all the same.  Turns are ordered by ``turn``, nulls first,
    then by role and text; repeated rows are turns of their own.  A null role
    or text is empty; rows without conv_id make up one conversation.

    The result is partitioned by conv_id and sorted by conv_id and segment.
    """
    ordered = (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                            F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn"))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, position, state, in_order = (), 0, START, True
        for batch in batches:
            out = []
            for conv, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if (conv,) != current:
                    current, position, state, in_order = (conv,), 0, START, True
                in_order = in_order and role in template.follows.get(state, ())
                state = role
                name = escape(role, template, template.opened)
                for part, loss in ((template.opening + name + template.opened, False),
                                   (escape(text, template), role in template.learned), (template.closing, False)):
                    out.append((conv, position, part, loss, in_order))
                    position += 1
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.bool_()))],
                    ["conv_id", "segment", "text", "loss", "in_order"])

    return ordered.mapInArrow(segments, "conv_id long, segment long, text string, loss boolean, in_order boolean")


class _Reader:
    """Reads one conversation back from its segments."""

    def __init__(self, conv: int | None, template: Template) -> None:
        self.conv, self.template = conv, template
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0
        self.role, self.in_order = START, True
        self.control = re.compile(f"{re.escape(template.opening)}(.*?){re.escape(template.opened)}"
                                  f"|{re.escape(template.closing)}", re.S)

    def add(self, text: str, loss: bool, in_order: bool) -> None:
        self.chars += len(text)
        self.in_order = in_order
        if loss:
            learned = unescape(text)
            self.loss_chars += len(learned)
            self.loss.update(learned.encode())
        at = 0
        for mark in self.control.finditer(text):
            self.turns.update(unescape(text[at:mark.start()]).encode())
            at = mark.end()
            if mark[1] is None:
                self.turns.update(b"\n")
                self.n_turns += 1
            else:
                self.role = unescape(mark[1])
                self.turns.update(f"{self.role}\n".encode())
        self.turns.update(unescape(text[at:]).encode())

    def result(self) -> tuple:
        return (self.conv, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars,
                self.in_order and self.role in self.template.ends)


def read_back(segments: DataFrame, template: Template = Template()) -> DataFrame:
    """What the segments from ``format_conversations`` hold, by conversation.

    The turns' digest covers role, line feed, text and line feed of each; that
    of the loss covers the unescaped text learned from.  ``valid`` tells
    whether all turns are in order and the conversation may end as it does.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = None
        for batch in batches:
            done = []
            for conv, text, loss, in_order in zip(*(c.to_pylist() for c in batch.columns)):
                if reader is None or reader.conv != conv:
                    if reader is not None:
                        done.append(reader.result())
                    reader = _Reader(conv, template)
                reader.add(text, loss, in_order)
            if done:
                yield _batch(done)
        if reader is not None:
            yield _batch([reader.result()])

    return segments.select("conv_id", "text", "loss", "in_order").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long, valid boolean")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    long, text = pa.int64(), pa.string()
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows), (long, long, text, long, text, long, pa.bool_()))],
        ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid"])
