"""Packing tokenized documents into as few fixed-length sequences as possible.

How documents combine depends on their lengths alone, and a window has few lengths. So Spark
counts the pieces of each length, one plan is made from those counts, and every piece looks up
its place by its length and its rank among the pieces of that length.

The plan fills the gap beside the longest piece left with one, two or three pieces whose
lengths add up to it exactly. An index holds which sums single lengths, pairs and triples can
make. A combination is used as often as its lengths are available, so the work of planning
does not depend on the number of documents. A gap without an exact complement takes the
combination that leaves least of it, and what is left is tried again.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm import tokens
from encore.llm.text import chunks
from encore.session import new_work_dir

WINDOW = 2048
END_OF_TEXT = 0

_PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                     ("length", pa.int32()), ("ids", pa.binary()), ("part", pa.int32()),
                     ("rank", pa.int64())])


class Sums:
    """How many ordered combinations of one, two and three lengths make each sum."""

    def __init__(self, present: np.ndarray):
        size = len(present)
        one = present.astype(np.int64)
        two = np.convolve(one, one)[:size]
        self.ways = [one, two, np.convolve(two, one)[:size]]

    def remove(self, length: int) -> None:
        """Forget a length of which nothing is left."""
        one, two, three = self.ways
        shifted = lambda a, by: np.concatenate([np.zeros(min(by, len(a)), np.int64), a[:max(len(a) - by, 0)]])
        unit = np.zeros_like(one)
        unit[length] = 1
        # (P - u)^2 and (P - u)^3 as polynomials, where P has a term for every length.
        three += -3 * shifted(two, length) + 3 * shifted(one, 2 * length) - shifted(unit, 2 * length)
        two += -2 * shifted(one, length) + shifted(unit, length)
        one -= unit

    def fill(self, gap: int, free: np.ndarray) -> list[int]:
        """One to three of the ``free`` pieces that fill ``gap``, or as much of it as any can. At
        least one must fit."""
        for total in np.flatnonzero(sum(self.ways)[:gap + 1])[::-1]:
            for n, ways in enumerate(self.ways, 1):
                if ways[total] and (found := self._of(n, int(total), free)):
                    return found

    def _of(self, n: int, gap: int, free: np.ndarray) -> list[int] | None:
        if n == 1:
            return [gap] if free[gap] > 0 else None
        lengths = np.arange(gap - 1, -(-gap // n) - 1, -1)
        for length in lengths[(free[lengths] > 0) & (self.ways[n - 2][gap - lengths] > 0)]:
            free[length] -= 1
            rest = self._of(n - 1, gap - length, free)
            free[length] += 1
            if rest:
                return [int(length), *rest]
        return None


def combine(counts: np.ndarray) -> list[tuple[int, dict[int, int]]]:
    """(number of windows, pieces of each length in them) that use up ``counts[length]``
    pieces, where the longest length is the window."""
    left = counts.astype(np.int64)
    window, sums, found = len(left) - 1, Sums(left > 0), []
    while (lengths := np.flatnonzero(left)).size:
        free, content, gap = left.copy(), Counter(), window
        while gap and (fits := np.flatnonzero(free[:gap + 1])).size:
            chosen = [int(fits[-1])]
            if content and gap <= 3 * chosen[0]:  # else three pieces could not fill it
                chosen = sums.fill(gap, free)
            content.update(chosen)
            np.subtract.at(free, chosen, 1)
            gap -= sum(chosen)
        times = min(int(left[length]) // n for length, n in content.items())
        found.append((times, dict(content)))
        for length, n in content.items():
            left[length] -= times * n
            if not left[length]:
                sums.remove(length)
    return found


class Places(NamedTuple):
    """For runs of equally long pieces, by length and rank: where they go."""

    length: np.ndarray
    first_rank: np.ndarray
    per_window: np.ndarray
    sequence: np.ndarray  # the first window of the run
    offset: np.ndarray    # where its pieces begin there


def plan(counts: np.ndarray) -> Places:
    """The places of all pieces, ``counts[length]`` of each length. At most a few rows for each
    pair of lengths, whatever the counts."""
    used, rows, sequence = np.zeros(len(counts), np.int64), [], 0
    for times, content in combine(counts):
        offset = 0
        for length, n in sorted(content.items(), reverse=True):
            rows.append((length, used[length], n, sequence, offset))
            used[length] += times * n
            offset += length * n
        sequence += times
    rows.sort()
    return Places(*np.array(rows, np.int64).reshape(-1, 5).T)


def locate(places: Places, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of pieces by their length and rank among those of that length."""
    key = np.rec.fromarrays([places.length, places.first_rank])
    at = np.searchsorted(key, np.rec.fromarrays([length, rank], dtype=key.dtype), "right") - 1
    window, slot = np.divmod(rank - places.first_rank[at], places.per_window[at])
    return places.sequence[at] + window, places.offset[at] + slot * length


def cut_documents(docs: DataFrame, path: str, window: int, end_id: int) -> DataFrame:
    """Token pieces of at most ``window`` ids, ranked by length within each task (``part``)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen, part = tokens.KnownPieces(), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for chunk in chunks(batch.column(1)):
                runs, rows = tokens.encode(chunk, path, known), []
                for k in range(len(chunk.offsets) - 1):
                    ids = np.append(runs.ids[runs.offsets[k]:runs.offsets[k + 1]], np.uint32(end_id))
                    # The first piece takes what whole windows leave over.
                    edges = [0, *range(len(ids) % window or window, len(ids) + 1, window)]
                    for piece, (start, end) in enumerate(zip(edges, edges[1:])):
                        rows.append((doc_ids[chunk.first + k], piece, start, end - start,
                                     ids[start:end].tobytes(), part, seen[end - start]))
                        seen[end - start] += 1
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECES)],
                                      schema=_PIECES)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length int, ids binary, part int, rank long")


def pack_closely(docs: DataFrame, tokenizer_path: str | None = None, window: int = WINDOW,
                 end_id: int = END_OF_TEXT) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into as few sequences of at most ``window`` tokens as the
    plan finds.

    One row per piece: doc_id, piece (from 0), start (its document's ids before it), length,
    ids (little-endian 32-bit token ids), sequence_id and offset (its place there). A document
    is its ids followed by ``end_id``. Only documents longer than a window are cut: into whole
    windows after a first piece with the rest. Null and empty texts have only ``end_id``; a
    null doc_id stays null; repeated rows are packed each time; an empty table gives no rows;
    other columns are ignored. A very long text is tokenized by one task as a whole.

    Token pieces are written to the shared work folder once and read from there.
    ``tokenizer_path`` is a byte-level BPE file every executor can read (default:
    byte_bpe_50k.json in TOKENIZER_DIR).
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    spark = docs.sparkSession
    folder = new_work_dir(spark, "pieces")
    cut_documents(docs, path, window, end_id).write.option("compression", "zstd").parquet(folder)
    pieces = spark.read.parquet(folder)
    sizes = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    counts = np.zeros(window + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most ``window`` rows
        counts[row.length] = row.n
    places = plan(counts)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = locate(places, length.to_numpy(np.int64), rank.to_numpy(np.int64))
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (pieces.join(before, ["part", "length"])
            .withColumn("place", place("length", F.col("rank") + F.col("before")))
            .select("doc_id", "piece", "start", F.col("length").cast("long"), "ids", "place.*"))
