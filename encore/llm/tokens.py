"""Token ids of whole text columns from a byte-level BPE tokenizer file.

Byte-level BPE first cuts a text into pieces, and a cut always falls before a single white
space character between two other characters. Pieces between such cuts repeat a lot, so
a task tokenizes each distinct piece once and copies its ids to every place it occurs. The ids
equal those of tokenizing each text by itself.
"""

from __future__ import annotations

import os
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from encore.llm.text import BYTES_AS_WRITTEN, IS_SPACE, Chunk, _hash_ranges

_JOIN = 500  # distinct pieces handed to the tokenizer as one text
_AT_ONCE = 16  # texts given to the tokenizer at a time; its results take far more room than ids
_KNOWN = 500_000  # pieces a task remembers (about 30 MB); then it starts again

# Neighbours that may belong to a white space character outside ASCII (or are control
# characters); no cut is made next to them, which is always safe.
_WIDE_SPACE_LEAD = np.zeros(256, bool)
_WIDE_SPACE_LEAD[[*range(0x00, 0x20), 0xC2, 0xE1, 0xE2, 0xE3]] = True


class TokenRuns(NamedTuple):
    ids: np.ndarray      # uint32, all texts one after the other
    offsets: np.ndarray  # where each text's ids begin, and the end


class KnownPieces:
    """Ids of the pieces a task has met, found by the pieces' hashes."""

    def __init__(self):
        self.hashes = np.zeros(0, np.uint64)  # ascending
        self.first = self.count = np.zeros(0, np.int64)  # where a piece's ids lie in ``ids``
        self.ids = np.zeros(0, np.uint32)

    def unknown(self, hashes: np.ndarray) -> np.ndarray:
        """Which of some ascending hashes are new."""
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != hashes[inside]
        return new

    def add(self, hashes: np.ndarray, first: np.ndarray, count: np.ndarray, ids: np.ndarray) -> None:
        """Remember new pieces, in ascending order of hash, with their runs of ``ids``."""
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.first = np.insert(self.first, at, first + len(self.ids))
        self.count = np.insert(self.count, at, count)
        self.ids = np.concatenate([self.ids, ids])


@lru_cache(maxsize=2)
def load(path: str, plain: bool = False):
    """(tokenizer, bytes per token id) of a byte-level BPE file, per worker. With ``plain``, the
    strings of special tokens are ordinary text."""
    from tokenizers import Tokenizer
    # A task has one core; the tokenizer's own threads would each keep memory in the worker.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = plain
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    for token, number in vocabulary.items():
        widths[number] = len(token)  # byte-level tokens spell each byte as one character
    return tokenizer, widths


def _cuts(chunk: Chunk) -> np.ndarray:
    data = chunk.data
    if len(data) < 3:
        return np.zeros(0, np.int64)
    plain = ~IS_SPACE[data]
    wide = _WIDE_SPACE_LEAD[data]
    ok = ~plain[1:-1] & plain[:-2] & plain[2:] & ~wide[2:] & ~wide[:-2]
    ok[1:] &= ~wide[:-3]
    ok[2:] &= ~wide[:-4]
    at = np.flatnonzero(ok) + 1
    # Both neighbours must belong to the same text.
    edge = np.zeros(len(data) + 1, bool)
    edge[chunk.offsets] = True
    return at[~edge[at] & ~edge[at + 1]]


def _gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs flat[start:start+length] one after the other."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return flat[:0]
    shift = np.repeat(starts - (ends - lengths), lengths)
    return flat[np.arange(ends[-1]) + shift]


def encode(chunk: Chunk, path: str, known: KnownPieces, plain: bool = False) -> TokenRuns:
    """Ids of every text of the chunk, without special tokens (``plain``: as in ``load``). New
    pieces go to ``known``."""
    tokenizer, widths = load(path, plain)
    if not len(chunk.data):
        return TokenRuns(np.zeros(0, np.uint32), np.zeros(len(chunk.offsets), np.int64))
    edge = np.zeros(len(chunk.data) + 1, bool)
    edge[chunk.offsets] = True
    begins = edge.copy()
    begins[_cuts(chunk)] = True
    starts = np.flatnonzero(begins[:-1])
    ends = np.append(starts[1:], len(chunk.data))
    # A text's first and last piece may begin or end with anything: tokenized on their own.
    alone = edge[starts] | edge[ends]
    hashes = _hash_ranges(chunk.data, starts, ends, BYTES_AS_WRITTEN) ^ alone.astype(np.uint64)
    distinct, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
    if len(known.hashes) > _KNOWN:
        known.__init__()
    new = np.flatnonzero(known.unknown(distinct))
    sample = sample[new]
    raw = chunk.data.tobytes()
    inner = np.flatnonzero(~alone[sample])
    outer = np.flatnonzero(alone[sample])
    piece = lambda k: raw[starts[sample[k]]:ends[sample[k]]]
    texts = [b"".join(map(piece, inner[i:i + _JOIN])).decode() for i in range(0, len(inner), _JOIN)]
    texts += [piece(k).decode() for k in outer]
    found = [np.array(e.ids, np.uint32) for i in range(0, len(texts), _AT_ONCE) for e in
             tokenizer.encode_batch_fast(texts[i:i + _AT_ONCE], add_special_tokens=False)]
    flat = np.concatenate([*found, np.zeros(0, np.uint32)])
    # Token widths add up to the pieces' byte lengths, which gives each piece's first token.
    order = np.concatenate([inner, outer])
    size = (ends - starts)[sample[order]]
    piece_ends = np.searchsorted(np.cumsum(widths[flat]), np.cumsum(size)) + 1
    first, count = np.empty((2, len(order)), np.int64)
    first[order] = np.concatenate([[0], piece_ends])[:-1]
    count[order] = np.diff(piece_ends, prepend=0)
    known.add(distinct[new], first, count, flat)
    at = np.searchsorted(known.hashes, distinct)[which]
    lengths = known.count[at]
    total = np.concatenate([[0], np.cumsum(lengths)])
    return TokenRuns(_gather(known.ids, known.first[at], lengths),
                     total[np.searchsorted(starts, chunk.offsets)])
