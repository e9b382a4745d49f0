"""Ranking all documents for every text of a query set by the terms they share.

Only terms that occur in a query matter, so each document shrinks to a bag: the query terms
it holds, with their counts. Documents with equal bags and equal length factors score alike
for every query. They form a class, found by hash and told apart by the bags themselves. Each
class is scored once; only the best classes are expanded again into their first documents.

Scores are whole numbers, so ties are exact and no order of summation changes them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm import text as T
from encore.session import new_work_dir
from encore.sources.store import materialize

TOP = 20
QUERY_BYTES = 16 << 20  # query text that travels to the tasks at a time; more takes more passes
ROWS, TERMS, QUERIES = 1024, 1024, 512  # classes, terms and queries multiplied at a time

# Terms are runs of ASCII letters and digits and of anything outside ASCII.
BETWEEN_TERMS = np.ones(256, bool)
BETWEEN_TERMS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

_ENTRY = np.dtype([("term", "<u4"), ("count", "<u4")])  # of a bag, by ascending term


class Queries(NamedTuple):
    """The terms of a query set: their hashes, and how often each query holds each of them."""

    hashes: np.ndarray  # ascending; a term's number is its place here
    query: np.ndarray
    term: np.ndarray    # ascending
    count: np.ndarray


def read_queries(texts: list[str]) -> Queries:
    hashes, owner = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for chunk in T.chunks(pa.array(texts, pa.large_string())):
        found = T.words(chunk, fold_case=True, between=BETWEEN_TERMS)
        hashes.append(found.hashes)
        owner.append(found.text_index() + chunk.first)
    distinct, term = np.unique(np.concatenate(hashes), return_inverse=True)
    pairs, count = np.unique(term * len(texts) + np.concatenate(owner), return_counts=True)
    term, query = np.divmod(pairs, max(1, len(texts)))
    return Queries(distinct, query, term, count)


def bags(docs: DataFrame, hashes: np.ndarray) -> DataFrame:
    """(doc_id, n, bag): the number of terms of every text and its counts of those in ``hashes``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in T.chunks(batch.column(1)):
                found = T.words(chunk, fold_case=True, between=BETWEEN_TERMS)
                at = np.searchsorted(hashes, found.hashes)
                known = np.append(hashes, 0)[at] == found.hashes
                known &= at < len(hashes)
                size = len(hashes) + 1
                pairs, count = np.unique(found.text_index()[known] * size + at[known], return_counts=True)
                entries = np.empty(len(pairs), _ENTRY)
                entries["term"], entries["count"] = pairs % size, count
                edges = np.searchsorted(pairs, np.arange(len(chunk.offsets)) * size)
                own = [entries[a:b].tobytes() for a, b in zip(edges, edges[1:])]
                yield pa.record_batch([batch.column(0).slice(chunk.first, len(own)),
                                       pa.array(np.diff(found.first_of_text)), pa.array(own, pa.binary())],
                                      ["doc_id", "n", "bag"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, "doc_id long, n long, bag binary")


def _entries(own: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(all entries of some bags, the bag of each)."""
    return (np.frombuffer(b"".join(own), _ENTRY),
            np.repeat(np.arange(len(own)), [len(bag) // _ENTRY.itemsize for bag in own]))


def _term_documents(table: DataFrame) -> DataFrame:
    """(term, df): the number of documents that hold each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            own = np.bincount(_entries(batch.column(0).to_pylist())[0]["term"], minlength=len(total))
            own[:len(total)] += total
            total = own
        term = np.flatnonzero(total)
        yield pa.record_batch([pa.array(term), pa.array(total[term])], ["term", "df"])

    return (table.select("bag").mapInArrow(count, "term long, df long")
            .groupBy("term").agg(F.sum("df").alias("df")))


def score_classes(entries: np.ndarray, row: np.ndarray, m: np.ndarray, queries: Queries,
                  weight: np.ndarray, first: int, last: int) -> np.ndarray:
    """Scores of the queries ``first`` to ``last`` for every class, as 64-bit integers."""
    tf = entries["count"].astype(np.int64)
    gain = 1_000_000_000 * tf // (1000 * tf + 12 * m[row])
    total = np.zeros((len(m), last - first), np.int64)
    inside = (queries.query >= first) & (queries.query < last)
    query, term = queries.query[inside] - first, queries.term[inside]
    value = weight[term] * queries.count[inside]
    # A float holds every sum exactly while it stays below 2^53; a gain is below 2^20.
    kind = np.float64 if np.bincount(query, value, 1).max() < 1 << 33 else np.int64
    by_term = np.argsort(entries["term"], kind="stable")
    ordered = entries["term"][by_term]
    for low in range(0, len(weight), TERMS):
        mine = by_term[slice(*np.searchsorted(ordered, [low, low + TERMS]))]
        asked = slice(*np.searchsorted(term, [low, low + TERMS]))
        gains, values = np.zeros((len(m), TERMS), kind), np.zeros((TERMS, last - first), kind)
        gains[row[mine], entries["term"][mine] - low] = gain[mine]
        values[term[asked] - low, query[asked]] = value[asked]
        total += (gains @ values).astype(np.int64)
    return total


def best_classes(classes: DataFrame, queries: Queries, weight: np.ndarray, count: int, top: int) -> DataFrame:
    """(query, score, first, class, m, bag): each task's best classes of every query; of equal
    scores those with the smallest ``first`` document."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, kind) for kind in [np.int64] * 5 + [object]]
        least = np.ones(count, np.int64)  # the score that a class needs to enter a query's list
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                first, hashed, m = (part.column(k).to_numpy() for k in range(3))
                bag = np.array(part.column(3).to_pylist(), object)
                entries, row = _entries(bag)
                for low in range(0, count, QUERIES):
                    high = min(low + QUERIES, count)
                    scores = score_classes(entries, row, m, queries, weight, low, high)
                    r, q = np.nonzero(scores >= least[low:high])
                    new = (q + low, scores[r, q], first[r], hashed[r], m[r], bag[r])
                    best = [np.concatenate(pair) for pair in zip(best, new)]
                order = np.lexsort((best[2], -best[1], best[0]))
                query, score = best[0][order], best[1][order]
                place = np.arange(len(query)) - np.searchsorted(query, query)
                least[query[place == top - 1]] = score[place == top - 1]
                best = [column[order[place < top]] for column in best]
        kinds = [pa.int64()] * 5 + [pa.binary()]
        yield pa.record_batch([pa.array(column, kind) for column, kind in zip(best, kinds)],
                              ["query", "score", "first", "class", "m", "bag"])

    return classes.select("first", "class", "m", "bag").mapInArrow(
        search, "query long, score long, first long, class long, m long, bag binary")


def _ranked(rows: DataFrame, by: list[str], order: list, top: int) -> DataFrame:
    """The first ``top`` rows of each group with their rank; tasks drop the rest before the shuffle."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= top)


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents (doc_id, text) with the highest scores for every one of ``items``
    (item_id, text): item_id, rank from 1, doc_id, score. Equal scores go by ascending doc_id.

    Terms are runs of ASCII letters, digits and characters outside ASCII; only A-Z are
    lower-cased. With N documents that have terms, L terms in all of them, df documents with a
    term, n terms in a document and tf of them equal, a document scores the sum over the item's
    terms, repeats included, of w * (10^9 tf div (1000 tf + 12 m)) with
    w = floor(1000 ln((2 N + 2) / (2 df + 1))) and m = 75 + 25 n N div L.

    Whole texts count. Null and empty texts have no terms and match nothing. Rows without a
    doc_id count for the statistics but are never listed; a repeated row is listed each time.
    Different texts of one item_id count as one item with the terms of all; items without
    shared terms have no rows, and an empty table gives none. Other columns are ignored.
    """
    items = items.where("text IS NOT NULL").select("item_id", "text").distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = -(-size // QUERY_BYTES) or 1
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = [_search_block(docs, items.where(block == k), top) for k in range(blocks)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def _search_block(docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    spark = docs.sparkSession
    asked = items.groupBy("item_id").agg(F.concat_ws("\n", F.array_sort(F.collect_list("text"))).alias("text")).collect()
    queries = read_queries([row.text for row in asked])
    table = materialize(bags(docs, queries.hashes), new_work_dir(spark, "bags"))
    documents, terms = table.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weight = np.zeros(len(queries.hashes), np.int64)
    for row in _term_documents(table).collect():  # one row per term of the items
        weight[row.term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * row.df + 1)))
    # Decimals, since 25 n N may pass 64 bits.
    factor = F.expr(f"cast(75 + cast(25 * n as decimal(28, 0)) * {documents}BD div {max(1, terms)}BD as long)")
    listed = (table.where("doc_id IS NOT NULL AND length(bag) > 0").withColumn("m", factor)
              .select("doc_id", "m", "bag", F.xxhash64("m", "bag").alias("class")))
    classes = listed.groupBy("class", "m", "bag").agg(F.min("doc_id").alias("first"))
    best = _ranked(best_classes(classes, queries, weight, len(asked), top), ["query"],
                   [F.desc("score"), "first"], top).drop("rank", "first")
    best = materialize(best, new_work_dir(spark, "best"))
    # At most ``top`` hashes per item.
    members = listed.join(F.broadcast(best.select("class").distinct()), "class")
    members = _ranked(members, ["class", "m", "bag"], ["doc_id"], top).drop("rank")
    names = spark.createDataFrame([(k, row.item_id) for k, row in enumerate(asked)],
                                  items.select(F.lit(0).cast("long").alias("query"), "item_id").schema)
    return (_ranked(members.join(best, ["class", "m", "bag"]), ["query"], [F.desc("score"), "doc_id"], top)
            .join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
