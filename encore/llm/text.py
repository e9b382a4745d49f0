"""Whole-column text arithmetic: words, lines and n-grams of an Arrow batch as numpy arrays.

A batch's UTF-8 bytes are treated as one array. Every word or line gets a 64-bit hash from
prefix sums of a polynomial, so the cost per byte is a few vector operations and no Python
object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20  # texts are handled in runs of about this size; a longer text is one run

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def _byte_table(fold_case: bool) -> np.ndarray:
    """One odd random number per byte value; A-Z share those of a-z if ``fold_case``."""
    table = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2)
    table += np.uint64(1)
    if fold_case:
        table[65:91] = table[97:123]
    return table


BYTES_AS_WRITTEN = _byte_table(False)
BYTES_FOLDED = _byte_table(True)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


class _Powers:
    """Powers of the polynomial's base and of its inverse modulo 2**64, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, CHUNK_BYTES + 1)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up[:n], cls.down[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Chunk(NamedTuple):
    """Texts ``first`` .. of a batch: their bytes and where each begins and ends."""

    first: int
    offsets: np.ndarray
    data: np.ndarray

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum of a per-byte array (flags count as 1) within each text."""
        kind = np.float64 if values.dtype.kind == "f" else np.int64
        total = np.concatenate([[0], np.cumsum(values, dtype=kind)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def chunks(column: pa.Array | pa.ChunkedArray) -> Iterator[Chunk]:
    """The texts of a string column in runs of about CHUNK_BYTES; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1
        last = min(len(column), max(last, first + 1))
        yield Chunk(first, offsets[first:last + 1] - offsets[first],
                    data[offsets[first]:offsets[last]])
        first = last


class Spans(NamedTuple):
    """Words or lines of a chunk: byte ranges, hashes and each text's first span."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first_of_text: np.ndarray  # one more entry than texts

    def text_index(self) -> np.ndarray:
        """The text (within the chunk) of every span."""
        return np.repeat(np.arange(len(self.first_of_text) - 1), np.diff(self.first_of_text))


def _hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                 table: np.ndarray) -> np.ndarray:
    up, down = _Powers.of(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * up[:-1], out=total[1:])
    length = (ends - starts).astype(np.uint64)
    return mix((total[ends] - total[starts]) * down[starts] + length)


def words(chunk: Chunk, fold_case: bool = False, between: np.ndarray = IS_SPACE) -> Spans:
    """Maximal runs of bytes within each text that are not ``between`` words (by default
    ASCII white space)."""
    inside = np.zeros(len(chunk.data) + 1, bool)
    inside[:-1] = ~between[chunk.data]
    edge = np.zeros(len(chunk.data) + 1, bool)
    edge[chunk.offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    starts = np.flatnonzero(inside & (~before | edge))
    ends = np.flatnonzero(before & (~inside | edge))
    hashes = _hash_ranges(chunk.data, starts, ends, BYTES_FOLDED if fold_case else BYTES_AS_WRITTEN)
    return Spans(starts, ends, hashes, np.searchsorted(starts, chunk.offsets))


def lines(chunk: Chunk) -> Spans:
    r"""The pieces of each text between ``\n``; an empty text has one empty line."""
    breaks = np.flatnonzero(chunk.data == 0x0A)
    begin, end = chunk.offsets[:-1], chunk.offsets[1:]
    # A line starts at its text's start or after a break; sorting puts them in reading order.
    starts = np.concatenate([begin, breaks + 1])
    ends = np.concatenate([end, breaks])
    text = np.concatenate([np.arange(len(begin)), np.searchsorted(end, breaks, "right")])
    order = np.lexsort((starts, text))
    starts = starts[order]
    ends = ends[np.lexsort((ends, text))]
    hashes = _hash_ranges(chunk.data, starts, ends, BYTES_AS_WRITTEN)
    per_text = np.bincount(text, minlength=len(begin))
    return Spans(starts, ends, hashes, np.concatenate([[0], np.cumsum(per_text)]))


def hash_runs(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of hashes[i:ends[i]] for every i."""
    up, down = _Powers.of(len(hashes) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[:-1], dtype=np.uint64)])
    starts = np.arange(len(hashes))
    return mix((total[ends] - total[starts]) * down[:-1] + (ends - starts).astype(np.uint64))


def ngrams(spans: Spans, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, index of the first span) of every run of ``n`` spans within one text."""
    count = len(spans.hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    text = spans.text_index()
    at = np.flatnonzero(text[:count] == text[n - 1:])
    h = np.zeros(len(at), np.uint64)
    for k in range(n):
        h = (h + spans.hashes[at + k]) * np.uint64(_BASE)
    return mix(h), at
