"""Removing passages that a document shares with an earlier one.

Each line is joined with the next ones until the run has MIN_WORDS words. Two documents that
share such a run are aligned by patience diff: runs found once in both are matched in order,
matches grow over equal neighbouring lines, and the blocks found are deleted from the later
document. A run leads only to the first document that has it, so a passage in a million
documents costs a million alignments and not their square.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm import text as T
from encore.session import checkpoint

MIN_WORDS = 50
ORDERED_PASSES = 8  # what is still shared after these passes is deleted wherever it stands


def outline(chunk: T.Chunk, min_words: int) -> tuple[np.ndarray, ...]:
    """Of all lines with words: (lines per text, line hash, run hash, last line of the run,
    line number). Lines are counted from 0 within their text, the last but one without the
    wordless lines; where no run of ``min_words`` begins, its last line is -1."""
    found, lines = T.words(chunk), T.lines(chunk)
    count = np.searchsorted(found.starts, lines.ends) - np.searchsorted(found.starts, lines.starts)
    owner = lines.text_index()
    number = np.arange(len(owner)) - lines.first_of_text[owner]
    filled = count > 0
    hashes, owner, number = lines.hashes[filled], owner[filled], number[filled]
    total = np.concatenate([[0], np.cumsum(count[filled])])
    per_text = np.bincount(owner, minlength=len(chunk.offsets) - 1)
    first = np.concatenate([[0], np.cumsum(per_text)])
    last = np.searchsorted(total[1:], total[:-1] + min_words)
    runs = T.hash_runs(hashes, np.minimum(last, len(hashes) - 1) + 1)
    last = np.where(last < first[owner + 1], last - first[owner], -1)
    return per_text, hashes, runs, last, number


def _in_order(anchors: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest chain of (later, earlier) places that rises in both, by patience sorting."""
    tops, piles, below = [], [], {}
    for j, i in anchors:
        at = bisect_left(tops, i)
        below[j] = piles[at - 1] if at else None
        tops[at:at + 1] = [i]
        piles[at:at + 1] = [(j, i)]
    chain, pair = [], piles[-1] if piles else None
    while pair:
        chain.append(pair)
        pair = below[pair[0]]
    return chain


def common_lines(earlier: dict, later: dict) -> set[int]:
    """Places of the later document's lines in blocks it shares with the earlier one. Each
    document has lists ``lines`` (hashes), ``runs`` (hashes) and ``last`` (run ends)."""
    a, b = earlier["lines"], later["lines"]
    times = Counter(r for r, e in zip(earlier["runs"], earlier["last"]) if e >= 0)
    place = {}
    for i, (r, e) in enumerate(zip(earlier["runs"], earlier["last"])):
        if e >= 0:
            place.setdefault(r, i)
    gone: set[int] = set()
    left = [j for j, (r, e) in enumerate(zip(later["runs"], later["last"])) if e >= 0 and r in place]
    passes = 0
    while left:
        once = Counter(later["runs"][j] for j in left)
        anchors = [(j, place[later["runs"][j]]) for j in left]
        unique = [(j, i) for j, i in anchors if once[b_run := later["runs"][j]] == 1 and times[b_run] == 1]
        for j, i in (_in_order(unique or anchors) if passes < ORDERED_PASSES else anchors):
            if j in gone:
                continue
            low, shift = j, i - j
            while low > 0 and low + shift > 0 and b[low - 1] == a[low - 1 + shift]:
                low -= 1
            high = later["last"][j]
            while high + 1 < len(b) and high + 1 + shift < len(a) and b[high + 1] == a[high + 1 + shift]:
                high += 1
            gone.update(range(low, high + 1))
        left = [j for j in left if j not in gone]
        passes += 1
    return gone


def _outlines(docs: DataFrame, min_words: int) -> DataFrame:
    """One row per text with a run: its key, place in the order of documents, and outline."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in T.chunks(batch.column(2)):
                per_text, *columns = outline(chunk, min_words)
                rows = batch.slice(chunk.first, len(per_text))
                ends = pa.array(np.concatenate([[0], np.cumsum(per_text)]), pa.int32())
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(c.view(np.int64) if c.dtype == np.uint64 else c).cast(k))
                         for c, k in zip(columns, kinds)]
                yield pa.record_batch([rows.column(0), rows.column(1), *lists],
                                      names=["key", "doc_id", "lines", "runs", "last", "number"])

    return docs.select(_key(), "doc_id", "text").mapInArrow(
        build, f"key long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, lines array<long>, "
               "runs array<long>, last array<int>, number array<int>").where("exists(last, e -> e >= 0)")


def _key():
    """Names a document by id and text, so that both passes over the table agree."""
    return F.xxhash64("doc_id", "text").alias("key")


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, removed = [], []
        for row in batch.to_pylist():
            gone = common_lines(row["earlier"], row["later"])
            keys.append(row["key"])
            removed.append([row["later"]["number"][j] for j in sorted(gone)])
        yield pa.record_batch([pa.array(keys, pa.int64()), pa.array(removed, pa.list_(pa.int32()))],
                              names=["key", "removed"])


def shared_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(key, removed): the line numbers, from 0, that each document shares with earlier ones."""
    outlines = checkpoint(_outlines(docs, min_words).dropDuplicates(["key"]))
    runs = (outlines.select(F.struct("doc_id", "key").alias("doc"), F.arrays_zip("runs", "last").alias("r"))
            .select("doc", F.explode("r").alias("r")).where("r.last >= 0").select("doc", F.col("r.runs").alias("run")))
    owners = (runs.groupBy("run").agg(F.min("doc").alias("owner"), F.max("doc").alias("other"))
              .where("owner.key != other.key").select("run", "owner"))
    pairs = (runs.join(owners, "run").where("doc.key != owner.key")
             .select(F.col("doc.key").alias("key"), F.col("owner.key").alias("owner")).distinct())
    side = lambda name, key: outlines.select(F.col("key").alias(key), F.struct("lines", "runs", "last", "number").alias(name))
    aligned = (pairs.join(side("earlier", "owner"), "owner").join(side("later", "key"), "key")
               .select("key", "earlier", "later").mapInArrow(_align, "key long, removed array<int>"))
    return aligned.groupBy("key").agg(F.array_distinct(F.flatten(F.collect_list("removed"))).alias("removed"))


def drop_shared_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    r"""``docs`` without the lines in blocks of ``min_words`` words or more that an earlier
    document (by doc_id) has too, and with ``removed_lines``, their number.

    Every removed line is still in the first document that had it. Lines are what ``\n``
    separates and count as equal only if all characters are. Null and empty texts stay as they
    are; a null doc_id comes first; rows equal in doc_id and text are one document and do not
    shorten each other. A column named removed_lines is replaced.
    """
    kept = [c for c in docs.columns if c != "removed_lines"]
    removed = shared_lines(docs, min_words).withColumnRenamed("key", "_key")
    # Numbers are subtracted as sets. The outer array binds the split text, so that it is split once.
    rest = F.transform(F.array(F.split("text", "\n")), lambda every: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(every) - 1), "removed"), lambda i: every[i]), "\n"))[0]
    text = F.when(F.col("removed").isNull(), F.col("text")).otherwise(rest)
    rows = docs.select(*kept, _key().alias("_key")).join(removed, "_key", "left")
    return rows.select(*[text.alias(c) if c == "text" else F.col(c) for c in kept],
                       F.coalesce(F.size("removed"), F.lit(0)).alias("removed_lines"))
