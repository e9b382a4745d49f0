"""The most similar vectors of every vector, from an index of cells instead of all pairs.

Unit vectors are grouped into cells around centres, and a vector is compared with the cells
nearest to it. How many cells that takes depends on the data, so it is measured: for a sample
of vectors the true neighbours are found among all rows, and as many cells are searched as
hold the wanted share of those neighbours.

* Centres come from a bounded sample, so crowded regions get more of them and cells stay of
  similar size. Every row is indexed.
* Equal vectors are searched once and share a list, so thousands of them cost no more than one.
* Nothing but the sample, the centres and one count per cell reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators.factors import best_first, pack
from encore.operators.ranking import dense_key_ids
from encore.session import checkpoint

CELL_ROWS = 256          # rows per cell to aim for
MAX_CELLS = 8192         # centres that travel to every task
SAMPLE_PER_CELL = 8      # rows that the centres are fitted to
MEASURED = 400           # vectors whose true neighbours decide how many cells are searched
SHARE_FOUND = 0.985      # of the true neighbours of those
BLOCK_ROWS = 262144      # rows whose neighbours one task finds
_CHUNK = 1 << 22         # products held at a time


class Index(NamedTuple):
    """Unit centres, the rows in each cell, and how many cells a vector is compared with."""

    centres: np.ndarray
    rows: np.ndarray
    searched: int

    def cells_of(self, vectors: np.ndarray, at_least: int) -> list[np.ndarray]:
        """The cells to search for each unit vector, nearest first; more if they hold fewer than
        ``at_least`` rows."""
        order = np.argsort(-(vectors @ self.centres.T), axis=1, kind="stable")
        enough = (np.cumsum(self.rows[order], axis=1) < at_least).sum(axis=1) + 1
        return [cells[:max(self.searched, n)] for cells, n in zip(order, enough)]

    def asked(self, vectors: np.ndarray, at_least: int) -> Callable[[int], np.ndarray]:
        """For a cell, which of the unit vectors search it."""
        cells, searching = [], []
        for start in range(0, len(vectors), size := max(1, _CHUNK // len(self.centres))):
            own = self.cells_of(vectors[start:start + size], at_least)
            cells.append(np.concatenate(own).astype(np.int16))
            searching.append(np.repeat(np.arange(start, start + len(own), dtype=np.int32), [len(c) for c in own]))
        cells, searching = np.concatenate(cells), np.concatenate(searching)
        searching = searching[np.argsort(cells, kind="stable")]
        ends = np.cumsum(np.bincount(cells, minlength=len(self.centres)))
        return lambda cell: searching[ends[cell - 1] if cell else 0:ends[cell]]


def _units(features: pd.Series) -> np.ndarray:
    return _unit_rows(np.array(features.tolist(), np.float64))


def _unit_rows(vectors: np.ndarray) -> np.ndarray:
    # Scaling by the largest component first keeps squares of extreme values in range.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def fit_centres(sample: np.ndarray, cells: int, steps: int = 4) -> np.ndarray:
    """Unit centres of ``sample``, started at its first rows and moved to their members' mean."""
    centres = sample[:cells].copy()
    size = max(1, _CHUNK // cells)
    for _ in range(steps):
        nearest = np.concatenate([np.argmax(sample[i:i + size] @ centres.T, axis=1)
                                  for i in range(0, len(sample), size)])
        moved = np.zeros_like(centres)
        np.add.at(moved, nearest, sample)
        length = np.linalg.norm(moved, axis=1)
        centres[length > 0] = moved[length > 0] / length[length > 0, None]
    return centres


def best_of(queries: np.ndarray, rows: np.ndarray, names: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, row, cosine) of each query's ``k`` nearest rows; equal cosines by ascending name."""
    found = []
    place = np.empty(len(names), np.int64)
    place[np.argsort(names, kind="stable")] = np.arange(len(names))
    k = min(k, len(rows))
    for start in range(0, len(queries), size := max(1, _CHUNK // len(rows))):
        part = queries[start:start + size]
        near = part @ rows.T
        least = np.partition(near, len(rows) - k, axis=1)[:, len(rows) - k]
        q, r = np.nonzero(near >= least[:, None] - 1e-12)
        # A fixed order of summation makes equal vectors score equally.
        cosine = np.zeros(len(q))
        for j in range(rows.shape[1]):
            cosine += part[q, j] * rows[r, j]
        order = np.lexsort((place[r], -cosine, q))
        q, r, cosine = q[order], r[order], cosine[order]
        keep = np.arange(len(q)) - np.searchsorted(q, q) < k
        found.append((q[keep] + start, r[keep], cosine[keep]))
    return tuple(np.concatenate(column) for column in zip(*found))


def _with_cells(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(cell=np.argmax(_units(batch["features"]) @ centres.T, axis=1))
    return vectors.select("name", "features").mapInPandas(assign, "name long, features array<double>, cell int")


def _cells_needed(rows: DataFrame, queries: np.ndarray, names: np.ndarray, centres: np.ndarray, k: int) -> int:
    """How many of the nearest cells hold the wanted share of the queries' true neighbours."""
    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                q, r, cosine = best_of(queries, _units(batch["features"]), batch["name"].to_numpy(), k + 1)
                own = batch["name"].to_numpy()[r] == names[q]
                yield pd.DataFrame({"query": q, "cell": batch["cell"].to_numpy()[r], "cosine": cosine})[~own]
    best = Window.partitionBy("query").orderBy(F.desc("cosine"), "cell")
    true = (rows.mapInPandas(nearest, "query long, cell int, cosine double")
            .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)
            .select("query", "cell").toPandas())  # ``k`` rows per measured vector
    if true.empty:
        return 1
    order = np.argsort(-(queries @ centres.T), axis=1, kind="stable")
    rank = np.argsort(order, axis=1)[true["query"], true["cell"]]
    return int(np.sort(rank)[math.ceil(SHARE_FOUND * len(rank)) - 1]) + 1


def build_index(vectors: DataFrame, k: int) -> tuple[DataFrame, Index]:
    """(``vectors`` with their cells, the index) for rows (name, features, mix) of one length;
    ``mix`` is a hash that orders them at random."""
    n = vectors.count()
    cells = min(MAX_CELLS, -(-n // CELL_ROWS))
    # Rows in the order of their hashes: a sample that any run draws again.
    sample = (vectors.orderBy("mix", "name").limit(max(cells * SAMPLE_PER_CELL, MEASURED)).toPandas())
    units = _units(sample["features"])
    centres = fit_centres(units, cells)
    rows = checkpoint(_with_cells(vectors, centres))
    count = np.zeros(cells, np.int64)
    for row in rows.groupBy("cell").count().collect():
        count[row["cell"]] = row["count"]
    needed = _cells_needed(rows, units[-MEASURED:], sample["name"].to_numpy()[-MEASURED:], centres, k) if cells > 1 else 1
    return rows, Index(centres, count, needed)


def _search(index: Index, k: int, value: np.dtype):
    """The nearest rows of a block's queries from packs of queries, then packs of all cells."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, queries, names, asked, found, least = None, [], None, None, [], None

        def lists() -> Iterator[pa.RecordBatch]:
            if found:
                query, other, similarity = best_first(found, k + 1)
                for at in range(0, len(query), 100_000):
                    part = slice(at, at + 100_000)
                    yield pa.record_batch({"name": names[query[part]], "other": other[part], "similarity": similarity[part]})

        for batch in batches:
            for row in range(batch.num_rows):
                block, cell, size, raw, is_query = (batch.column(name)[row].as_py() for name in ("block", "cell", "size", "vectors", "is_query"))
                numbers = batch.column("ids")[row].values.to_numpy()
                vectors = _unit_rows(np.frombuffer(raw, value).reshape(-1, size).astype(np.float64))
                if block != current:
                    yield from lists()
                    current, queries, names, asked, found = block, [], None, None, []
                if is_query:
                    queries.append((numbers, vectors))
                    continue
                if not queries:
                    continue
                if names is None:
                    names, known = (np.concatenate(column) for column in zip(*queries))
                    asked, least, pending = index.asked(known, k + 1), np.full(len(names), -np.inf), 0
                own = asked(cell)
                if not len(own):
                    continue
                q, r, cosine = best_of(known[own], vectors, numbers, k + 1)
                near = cosine >= least[own[q]]
                found.append((own[q[near]], numbers[r[near]], cosine[near]))
                pending += near.sum()
                if pending > (k + 1) * len(names):
                    found, pending = [best_first(found, k + 1)], 0
                    count = np.bincount(found[0][0], minlength=len(names))
                    full = count == k + 1
                    least[full] = found[0][2][np.cumsum(count)[full] - 1]
        yield from lists()
    return run


def _neighbours(rows: DataFrame, index: Index, k: int, value: np.dtype) -> DataFrame:
    """(name, other, similarity): the nearest distinct vectors of each, itself among them.

    A task has the queries of some cells. Packs of all cells pass by, and the task compares each
    with the queries that search it, so neither queries nor lists are copied for every cell.
    """
    n = int(index.rows.sum())
    blocks = max(-(-n // BLOCK_ROWS), min(rows.sparkSession.sparkContext.defaultParallelism, -(-n // CELL_ROWS)))
    packs = (rows.repartition("cell").sortWithinPartitions("cell").select("cell", "name", "features")
             .mapInArrow(pack(pa.int64(), value, 16384), "block int, size int, longest double, ids array<bigint>, vectors binary")
             .drop("longest").withColumnRenamed("block", "cell"))
    own = packs.select("*", F.pmod(F.xxhash64("cell"), F.lit(blocks)).cast("int").alias("block"), F.lit(True).alias("is_query"))
    every = packs.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(False).alias("is_query"))
    return (own.unionByName(every).repartitionById(blocks, "block").sortWithinPartitions("block", F.desc("is_query"), "cell")
            .mapInArrow(_search(index, k, value), "name long, other long, similarity double"))


def most_similar(vectors: DataFrame, k: int = 10, name: str = "track_id", features: str = "features") -> DataFrame:
    """The ``k`` rows most similar to each by cosine: name, rank, similar_<name>, similarity.

    Equal similarities go by ascending name. Similarities shown are exact; a neighbour can be
    missed, as few as ``SHARE_FOUND`` allows. Every row has ``k`` neighbours unless fewer compare
    with it. Vectors of different lengths are not compared; those that are null, empty, all zero
    or hold a null or non-finite component are left out. Names must be unique and not null.
    """
    kind = vectors.schema[name].dataType.simpleString()
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    valid = vectors.select(F.col(name).alias("name"), F.col(features).cast("array<double>").alias("features")).where(
        F.col("name").isNotNull() & F.forall("features", sound) & F.exists("features", lambda x: x != 0))
    # One row per distinct vector, named after its first owner.
    distinct = checkpoint(valid.groupBy("features").agg(F.min("name").alias("first")))
    # Numbers in the order of the names take their place: they are short and compare the same way.
    distinct = checkpoint(distinct.join(dense_key_ids(distinct, "first", "name"), "first")
                          .select(F.col("name").cast("long"), "features", F.xxhash64("first").alias("mix")))
    lengths = [row[0] for row in distinct.select(F.size("features")).distinct().collect()]
    single = vectors.schema[features].dataType.elementType == T.FloatType()
    near, value = None, np.dtype("f4" if single else "f8")
    for length in lengths:
        rows, index = build_index(distinct.where(F.size("features") == length), k)
        part = _neighbours(rows, index, k, value)
        near = part if near is None else near.unionByName(part)
    if near is None:
        return vectors.sparkSession.createDataFrame([], f"{name} {kind}, rank int, similar_{name} {kind}, similarity double")
    owners = valid.join(distinct.withColumnRenamed("name", "first"), "features").select("name", "first")
    # No list needs more than ``k + 1`` owners of one vector.
    by_name = Window.partitionBy("first").orderBy("name")
    shown = owners.withColumn("n", F.row_number().over(by_name)).where(F.col("n") <= k + 1)
    ranked = Window.partitionBy("vector").orderBy(F.desc("similarity"), "name")
    lists = (near.select(F.col("name").alias("vector"), F.col("other").alias("first"), "similarity").join(shown, "first")
             .withColumn("n", F.row_number().over(ranked)).where(F.col("n") <= k + 1)
             .groupBy("vector").agg(F.array_sort(F.collect_list(F.struct("n", "name", "similarity"))).alias("list")))
    others = F.slice(F.filter("list", lambda x: x["name"] != F.col("own")), 1, k)
    return (owners.select(F.col("name").alias("own"), F.col("first").alias("vector")).join(lists, "vector")
            .select("own", F.posexplode(others).alias("rank", "x"))
            .select(F.col("own").alias(name), (F.col("rank") + 1).alias("rank"),
                    F.col("x.name").alias(f"similar_{name}"), "x.similarity"))
