"""Texts of an Arrow batch as one byte array, and their words and hashes.

Working on the UTF-8 bytes of many texts at once keeps the per-character work
inside numpy.  ``chunks`` cuts a batch into runs of whole texts of about
``CHUNK_BYTES``, which bounds the memory of the arrays made from them (a
single longer text forms a chunk of its own).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18

#: The white space that separates words: blank, tab, line feed, vertical tab,
#: form feed and carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Code points with Unicode's White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F,
               0x3000]

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


@dataclass
class Chunk:
    """Texts ``first`` to ``last`` (exclusive) of a batch.

    ``bounds[i]`` and ``bounds[i + 1]`` delimit text i within ``data``.
    """

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


def chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The texts of a string column in order; null texts are empty."""
    ends = np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(column):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        texts = column.slice(first, last - first).cast(pa.large_string()).fill_null("")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        yield Chunk(first, last, data[bounds[0]:bounds[-1]], bounds - bounds[0])
        first = last


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            if n > 4 * CHUNK_BYTES:  # a very long text: not worth keeping
                return cls._make(_BASE, n), cls._make(_BASE_INVERSE, n)
            cls.up, cls.down = cls._make(_BASE, 2 * n), cls._make(_BASE_INVERSE, 2 * n)
        return cls.up, cls.down

    @staticmethod
    def _make(base: np.uint64, n: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` gets the hash of any span of ``data``."""
    up, _ = _Powers.upto(len(data) + 1)
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[:len(data)], out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; equal spans have equal hashes anywhere."""
    _, down = _Powers.upto(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def spans(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True bytes, none crossing a text's end."""
    n = len(inside)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    begins = np.ones(n, bool)
    begins[1:] = ~inside[:-1]
    begins[bounds[:-1][bounds[:-1] < n]] = True
    ends = np.ones(n, bool)
    ends[:-1] = ~inside[1:]
    ends[bounds[1:][bounds[1:] > 0] - 1] = True
    return np.flatnonzero(inside & begins), np.flatnonzero(inside & ends) + 1


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and for each text the index of its first
    word (with the number of words at the end)."""
    starts, ends = spans(~SPACE[data], bounds)
    return starts, ends, np.searchsorted(starts, bounds)


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each window of ``size`` consecutive words within a text, and
    the index of the window's first word.  ``first`` is as from ``words``."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * _BASE + hashes[k:k + n]
    text_end = np.repeat(first[1:], np.diff(first))[:n]
    at = np.flatnonzero(np.arange(n) + size <= text_end)
    return mix(out[at]), at


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive indices in ``first``."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[first])


def gather(values: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``values[begin:begin + size]`` of each pair, joined."""
    shift = begin - (np.cumsum(size) - size)
    return values[np.repeat(shift, size) + np.arange(int(size.sum()))]
