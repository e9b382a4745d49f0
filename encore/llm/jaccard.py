"""Joining documents whose sets of word n-grams are nearly equal.

Documents are similar when their Jaccard similarity reaches a threshold, so two similar sets
differ in few n-grams. If the n-grams of all sets are put in one order, the sets must share
some among the first ones (the prefix), and one more for each place the prefix is extended.

* A first prefix, ordered by hash, is the only part whose n-grams are counted over the corpus.
* A second prefix of it starts with the rarest. N-grams of a single document match nothing,
  and most documents end here.
* Rare n-grams are indexed alone. Frequent ones are indexed as pairs, since a prefix extended
  by one place guarantees two in common.

All documents of an index entry meet its first one, and those that meet the same document form
a candidate group. The first prefixes rule out most members of a group. The others are verified
exactly, from their texts, in blocks, with matrix products that count common n-grams; only links
that hold a component together leave a block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm import text as T
from encore.llm.components import block_roots, components
from encore.session import checkpoint

FREQUENT = 50        # documents from which on an n-gram is frequent
LONGEST_PAIRED = 600  # n-grams of a set; longer ones would form too many pairs
BLOCK = 1000         # documents compared with each other in one task
WIDTH = 1024         # n-grams multiplied at a time
SENT_KEYS = 1_000_000  # keys of rows that are sent to all tasks instead of moving the texts
_PLACE = ["root", "band", "low", "high", "key", "set"]


def ngram_sets(chunk: T.Chunk, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first of each text): the distinct word n-grams of every text, ascending. A
    text with fewer words counts as one n-gram; a text without words has none."""
    found = T.words(chunk, fold_case=True)
    text, count = found.text_index(), np.diff(found.first_of_text)
    hashes, at = T.ngrams(found, n)
    owner = text[at]
    short = np.flatnonzero((count > 0) & (count < n))
    if len(short):
        ends = np.arange(len(text)) + 1
        first = found.first_of_text[short]
        ends[first] = found.first_of_text[short + 1]
        hashes = np.concatenate([hashes, T.hash_runs(found.hashes, ends)[first]])
        owner = np.concatenate([owner, short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[:len(hashes)]
    return hashes[new], np.searchsorted(owner[new], np.arange(len(count) + 1))


class Threshold:
    """Prefix lengths for a similarity of ``percent`` / 100, in whole numbers."""

    def __init__(self, percent: int):
        self.percent = percent

    def overlap(self, size):
        """Fewest common n-grams of a set with any similar one; also the smallest size of those."""
        return -(-size * self.percent // 100)

    def extension(self, size):
        """Places by which the first prefix is extended, so that so many are in common."""
        return np.maximum(1, size * (100 - self.percent) // 200)

    def first_prefix(self, size):
        return np.minimum(size, size - self.overlap(size) + self.extension(size))

    def second_prefix(self, size):
        """Rarest n-grams of the first prefix that hold two in common with any similar set's
        (one if the sets are so small that the first prefixes hold no more)."""
        common = self.extension(self.overlap(size))
        return self.first_prefix(size) - common + np.minimum(common, 2)


def _key() -> Column:
    """Names a row by id and text, so that two passes over the table agree."""
    return F.xxhash64("doc_id", "text").alias("key")


def _outlines(docs: DataFrame, n: int, limit: Threshold) -> DataFrame:
    """Per row: key, doc_id, set (a hash that names its set; null if empty), size, the first
    prefix, and how many more n-grams it has than are indexed (excess)."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in T.chunks(batch.column(2)):
                hashes, first = ngram_sets(chunk, n)
                size = np.diff(first)
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(T.mix(hashes), dtype=np.uint64)])
                name = T.mix(total[first[1:]] - total[first[:-1]] + size.astype(np.uint64)).view(np.int64)
                prefix = np.where(size > 0, limit.first_prefix(size), 0)
                place = np.arange(len(hashes)) - np.repeat(first[:-1], size)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(prefix)]), pa.int32()),
                    pa.array(hashes[place < np.repeat(prefix, size)].view(np.int64)))
                rows = batch.slice(chunk.first, len(size))
                yield pa.record_batch(
                    [rows.column(0), rows.column(1), pa.array(name, mask=size == 0), pa.array(size, pa.int64()),
                     pa.array(prefix - limit.second_prefix(np.maximum(size, 1)), pa.int64()), lists],
                    names=["key", "doc_id", "set", "size", "excess", "prefix"])

    return docs.select(_key(), "doc_id", "text").mapInArrow(
        build, f"key long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, set long, size long, "
               "excess long, prefix array<long>")


def _meetings(sets: DataFrame, limit: Threshold) -> DataFrame:
    """Pairs (a, b) of sets that share an entry of the index, where b is the smallest of it."""
    # Counting and joining read the same shuffle.
    tokens = sets.select("set", F.explode("prefix").alias("token")).repartition("token")
    repeated = (tokens.groupBy("token").agg(F.count(F.lit(1)).alias("df"), F.min("set").alias("a"), F.max("set").alias("b"))
                .where("a < b").select("token", "df"))
    rarest = F.array_sort(F.collect_list(F.struct("df", "token")))
    found = tokens.join(repeated, "token").groupBy("set").agg(rarest.alias("shared"))
    # N-grams of one document come first in the order; they use up places without matching.
    room = F.size("shared") - F.col("excess")
    known = (found.join(sets, "set").where(room > 0)
             .select("set", "size", F.slice("shared", F.lit(1), room.cast("int")).alias("shared")))
    smallest = F.ceil(F.col("size") * limit.percent / 100)
    # Any set similar to one of this size shares two n-grams of the first prefixes with it.
    paired_from = (math.ceil(2 * 200 / (100 - limit.percent) * 100 / limit.percent) + 1
                   if limit.percent < 100 else math.inf)
    # Similar sets differ in size: each is indexed in every way that a partner may be.
    alone = (smallest < paired_from) | (F.col("size") > LONGEST_PAIRED)
    paired = (F.col("size") >= paired_from) & (smallest <= LONGEST_PAIRED)
    often = F.filter("shared", lambda t: t["df"] > FREQUENT)["token"]
    single = F.filter("shared", lambda t: (t["df"] <= FREQUENT) | F.col("alone"))["token"]
    pairs = F.flatten(F.transform("often", lambda a: F.transform(
        F.filter("often", lambda b: b > a), lambda b: F.xxhash64(a, b))))
    entries = (known.withColumn("alone", alone).withColumn("often", often)
               .select("set", F.explode(F.concat(single, F.when(paired, pairs).otherwise(
                   F.array().cast("array<long>")))).alias("entry")))
    leaders = (entries.groupBy("entry").agg(F.min("set").alias("b"), F.max("set").alias("other"))
               .where("b < other").select("entry", "b"))
    return entries.join(leaders, "entry").select(F.col("set").alias("a"), "b").where("a != b").distinct()


def common_counts(hashes: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """How many hashes each two of ``count`` sets, given as (hash, set) entries, have in common:
    a symmetric matrix. Besides it, one more of its size is held."""
    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], owner[order]
    first = np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)]
    column = np.cumsum(first) - 1
    shared = np.bincount(column)[column] > 1 if len(column) else column > 0
    owner, column = owner[shared], column[shared]
    column = np.cumsum(np.append(True, np.diff(column) > 0)[:len(column)]) - 1
    common = np.zeros((count, count), np.float32)
    product = np.empty_like(common)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, WIDTH):
        a, b = np.searchsorted(column, [low, low + WIDTH])
        part = np.zeros((count, min(WIDTH, int(column[b - 1]) - low + 1)), np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        common += np.matmul(part, part.T, out=product)
    return common


def similar_pairs(hashes: np.ndarray, owner: np.ndarray, size: np.ndarray, percent: int) -> np.ndarray:
    """Which of the sets of ``size`` n-grams, given as (hash, set) entries, are similar: a
    symmetric matrix of flags."""
    common = common_counts(hashes, owner, len(size))
    similar = np.empty(common.shape, bool)
    for row, counts in enumerate(common):
        counts = counts.astype(np.int64)
        similar[row] = 100 * counts >= percent * (size[row] + size - counts)
    return similar


def may_be_similar(marks: np.ndarray, owner: np.ndarray, size: np.ndarray, percent: int) -> np.ndarray:
    """Which sets may have a similar one among the others, judged by their first n-grams.

    ``marks`` are the leading bits of each set's lowest hashes, ascending by ``owner``. Of two
    sets, the one whose marks end first shows all n-grams up to there that the other lacks. If
    those are too many, the sets can't be similar, whatever the rest holds.
    """
    new = np.append(True, (marks[1:] != marks[:-1]) | (owner[1:] != owner[:-1]))[:len(marks)]
    marks, owner = marks[new], owner[new]
    count = np.bincount(owner, minlength=len(size))
    last = marks[np.cumsum(count) - 1].astype(np.int64)
    common = common_counts(marks, owner, len(size))
    found = np.zeros(len(size), bool)
    for row, counts in enumerate(common):
        # Hashes with the same leading bits may lie on either side of the end.
        lacking = count[row] - counts.astype(np.int64) - (last == last[row])
        most = np.minimum(size[row] - np.maximum(lacking, 0), size)
        possible = (last >= last[row]) & ((100 + percent) * most >= percent * (size[row] + size))
        possible[row] = False
        found |= possible
        found[row] |= possible.any()
    return found


def _select(percent: int):
    """The rows of one block whose sets may have a similar one in it."""
    def select(block: pa.Table) -> pa.Table:
        marks = block["marks"].combine_chunks()
        owner = np.repeat(np.arange(len(marks)), marks.value_lengths().to_numpy())
        found = may_be_similar(marks.flatten().to_numpy().view(np.uint32), owner, block["size"].to_numpy(), percent)
        return block.select(_PLACE).filter(pa.array(found))

    return select


def _verify(n: int, percent: int):
    """Links between similar sets of one block: each to the first set of its component."""
    def links(block: pa.Table) -> pa.Table:
        hashes, owner, base = [], [], 0
        for chunk in T.chunks(block["text"]):
            found, first = ngram_sets(chunk, n)
            hashes.append(found)
            owner.append(np.repeat(np.arange(len(first) - 1) + base, np.diff(first)))
            base += len(first) - 1
        hashes, owner = np.concatenate(hashes), np.concatenate(owner)
        root = block_roots(similar_pairs(hashes, owner, np.bincount(owner, minlength=base), percent))
        name = block["set"].to_numpy()
        joined = root != np.arange(base)
        return pa.table({"a": name[joined], "b": name[root[joined]]})

    return links


def similar_sets(docs: DataFrame, outlines: DataFrame, sets: DataFrame, n: int, limit: Threshold) -> DataFrame:
    """(node, root) of all sets that have a similar one."""
    # Sets that share an entry all meet its smallest set, so they meet in the group of that set.
    meetings = checkpoint(_meetings(sets, limit))
    groups = meetings.toDF("node", "root").unionByName(
        meetings.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
    crowded = groups.groupBy("root").agg((F.count(F.lit(1)) > BLOCK).alias("crowded"))
    # Similar sets lie in the same or in neighbouring bands of size. In a group of more than one
    # block, each band meets only the next.
    width = -math.log(limit.percent / 100) * 1.0001 if limit.percent < 100 else 1.0
    band = F.floor(F.log("size") / F.lit(width)).cast("int")
    banded = (groups.join(crowded, "root").join(sets.select(F.col("set").alias("node"), "size", "first.key"), "node")
              .withColumn("band", F.explode(F.when(F.col("crowded"), F.array(band - 1, band)).otherwise(
                  F.array(F.lit(0))))))
    blocks = banded.groupBy("root", "band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = blocks.select("root", "band", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    # A large band is cut into blocks, and every two blocks meet in one task.
    placed = checkpoint(
        banded.join(blocks, ["root", "band"]).withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("root", "band", "key", F.col("node").alias("set"), F.least("mine", "other").alias("low"),
                F.greatest("mine", "other").alias("high")))
    # Most sets of a group only share a few n-grams. Their first ones show it, so few texts move.
    # Repeated rows share a key; one of them is enough.
    marks = outlines.where("set is not null").select(
        "key", "size", F.transform("prefix", lambda x: F.shiftright(x, 32).cast("int")).alias("marks")).dropDuplicates(["key"])
    chosen = checkpoint(placed.join(marks, "key").groupBy("root", "band", "low", "high").applyInArrow(
        _select(limit.percent), "root long, band int, low int, high int, key long, set long"))
    keys = chosen.select("key").distinct()
    if chosen.count() <= SENT_KEYS:
        keys = F.broadcast(keys)
    texts = docs.select(_key(), "text").join(keys, "key", "left_semi").dropDuplicates(["key"])
    found = (chosen.join(texts, "key").groupBy("root", "band", "low", "high")
             .applyInArrow(_verify(n, limit.percent), "a long, b long"))
    return components(found)


def _rooted(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """One row per row of ``docs``: key, doc_id, size and root, which names the group of similar
    rows (null for texts without words)."""
    limit = Threshold(percent)
    outlines = checkpoint(_outlines(docs, n, limit))
    sets = outlines.where("set is not null").groupBy("set").agg(
        F.first("size").alias("size"), F.first("excess").alias("excess"), F.first("prefix").alias("prefix"),
        F.min(F.struct("doc_id", "key")).alias("first"))
    roots = similar_sets(docs, outlines, sets, n, limit)
    return (outlines.select("key", "doc_id", "set", "size").join(roots, F.col("set") == F.col("node"), "left")
            .select("key", "doc_id", "size", F.coalesce("root", "set").alias("root")))


def link_similar(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, key, n_shingles and component_id.

    Documents are linked when their sets of ``n``-word n-grams (A-Z in lower case) have a
    Jaccard similarity of ``percent`` / 100 or more. ``component_id`` is the smallest doc_id
    reachable by links, itself included. A text with fewer words is one n-gram. Null texts and
    texts without words have no n-grams and link with nothing. Repeated rows link with each
    other; a null doc_id takes part, but is never the smallest unless all are null.
    """
    rows = _rooted(docs, n, percent)
    least = rows.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return (rows.join(least, "root", "left")
            .select("doc_id", "key", F.col("size").alias("n_shingles"),
                    F.coalesce("least", "doc_id").alias("component_id")))


def drop_similar(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group that ``link_similar`` finds: the one with the lowest
    doc_id. A row without an id stays only if its whole group has none. Of several rows with that
    id, repeated or not, one stays. Texts without words all stay."""
    rows = _rooted(docs, n, percent).where("root is not null")
    best = rows.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("best"))
    found = checkpoint(rows.join(best, "root").groupBy(F.col("key").alias("_key")).agg(
        F.max(F.col("key") != F.col("best.key")).alias("other"), F.count(F.lit(1)).alias("n")).where("other or n > 1"))
    keyed = docs.withColumn("_key", _key())
    single = keyed.join(found.select("_key"), "_key", "left_anti")
    repeated = found.where("not other").select("_key")
    if not repeated.isEmpty():
        single = single.unionByName(keyed.join(repeated, "_key", "left_semi").dropDuplicates(["_key"]))
    return single.drop("_key")
