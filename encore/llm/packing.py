"""Packing tokenized documents into fixed-length training sequences.

Sum-of-squares packing: each task keeps, per fill level, the number of partly filled
windows, and puts the next document where the sum of the squared counts grows least. That
keeps many different levels open, so later documents find exact fits. Documents are
tokenized and packed in one pass over the input, without a shuffle.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm import tokens
from encore.llm.text import chunks

WINDOW = 2048
END_OF_TEXT = 1
MAX_OPEN = 4096  # open windows a task holds (16 KB each at most); beyond it documents are cut

_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                     ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                     ("sequence_id", pa.int64()), ("offset", pa.int64())])


class Packer:
    """The windows of one task. A piece is (doc_id, start, ids as bytes, doc_tokens)."""

    def __init__(self, window: int = WINDOW, max_open: int = MAX_OPEN):
        self.window, self.max_open = window, max_open
        self.levels = np.zeros(window + 1, np.int64)  # open windows at each fill level
        self.open: dict[int, list[list[tuple]]] = {}
        self.done: list[list[tuple]] = []

    def _take(self, level: int) -> list[tuple]:
        if not level:
            return []
        self.levels[level] -= 1
        return self.open[level].pop()

    def _put(self, pieces: list[tuple], level: int) -> None:
        if level == self.window:
            self.done.append(pieces)
        else:
            self.levels[level] += 1
            self.open.setdefault(level, []).append(pieces)

    def _best_level(self, size: int) -> int:
        """The open level (0: a new window) that raises the sum of squares least."""
        last = self.window - size
        # Moving a window from level h to h + size changes the sum by 2 (N[h+size] - N[h]) + 2;
        # a new window does not lower any count, and a full one is no longer counted.
        grows = 2 * (self.levels[size:] - self.levels[:last + 1]) + 2
        grows[self.levels[:last + 1] == 0] = np.iinfo(np.int64).max
        grows[0] = 2 * self.levels[size] + 1
        if last and self.levels[last]:
            grows[last] = 1 - 2 * self.levels[last]
        return last - int(np.argmin(grows[::-1]))  # the fullest of equals

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Place one document: whole windows first, then the rest where it fits best."""
        total, at = len(ids), 0
        while total - at >= self.window:
            self.done.append([(doc_id, at, ids[at:at + self.window].tobytes(), total)])
            at += self.window
        while at < total:
            size = total - at
            if self.levels.sum() >= self.max_open:
                level = int(np.argmax(self.levels))
                size = min(size, self.window - level)
            else:
                level = self._best_level(size)
            piece = (doc_id, at, ids[at:at + size].tobytes(), total)
            self._put([*self._take(level), piece], level + size)
            at += size

    def finish(self) -> None:
        """Pour the emptiest open windows into the gaps of the fullest. What is left at last is
        cut into sequences whose lengths are powers of two, so nothing needs padding."""
        left = [w for level in sorted(self.open, reverse=True) for w in self.open[level]]
        pieces = [p for w in left for p in w]
        self.open, self.levels[:] = {}, 0
        rest = sum(len(p[2]) // 4 for p in pieces)
        window, room = [], 0
        for doc_id, start, ids, total in pieces:
            while ids:
                if not room:
                    room = self.window if rest >= self.window else 1 << (rest.bit_length() - 1)
                n = min(room, len(ids) // 4)
                window.append((doc_id, start, ids[:4 * n], total))
                start, ids, room, rest = start + n, ids[4 * n:], room - n, rest - n
                if not room:
                    self.done.append(window)
                    window = []

    def drain(self, first_id: int) -> tuple[pa.RecordBatch, int]:
        """The finished sequences as rows, numbered from ``first_id``; the next free number."""
        rows = []
        for number, window in enumerate(self.done, first_id):
            offset = 0
            for doc_id, start, ids, total in window:
                rows.append((doc_id, start, len(ids) // 4, ids, total, number, offset))
                offset += len(ids) // 4
        next_id = first_id + len(self.done)
        self.done = []
        columns = zip(*rows) if rows else [[]] * len(_SCHEMA)
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _SCHEMA)],
                               schema=_SCHEMA), next_id


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, window: int = WINDOW,
                   end_id: int = END_OF_TEXT, max_open: int = MAX_OPEN) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``window`` tokens.

    One row per piece of a document: ``start`` is its place in the document's ids, ``ids``
    holds little-endian 32-bit token ids, ``offset`` its place in sequence ``sequence_id``.
    Every document's ids, followed by ``end_id``, lie in exactly one place. Null or empty
    texts have only ``end_id``; a null doc_id stays null; repeated rows are packed each time;
    an empty table gives no rows; other columns are ignored. ``tokenizer_path`` is a
    byte-level BPE file every executor can read (default: byte_bpe_50k.json in TOKENIZER_DIR).
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        packer, next_id = Packer(window, max_open), TaskContext.get().partitionId() << 36
        known = tokens.KnownPieces()
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for chunk in chunks(batch.column(1)):
                runs = tokens.encode(chunk, path, known)
                for k in range(len(chunk.offsets) - 1):
                    ids = runs.ids[runs.offsets[k]:runs.offsets[k + 1]]
                    packer.add(doc_ids[chunk.first + k], np.append(ids, np.uint32(end_id)))
                rows, next_id = packer.drain(next_id)
                yield rows
        packer.finish()
        yield packer.drain(next_id)[0]

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pack, "doc_id long, start long, length long, ids binary, doc_tokens long, "
              "sequence_id long, offset long")
