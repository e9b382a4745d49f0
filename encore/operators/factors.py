"""Scoring with saved factor models: top-k per user and scores of given pairs.

Top-k over all items is the one place where work is users times items. Users are dealt into
blocks, one task each. Items are packed into arrays, longest vectors first, and every task reads
all of them one pack after the other, keeping only its users' best k so far. So a task's memory
does not grow with the items, and no list is merged after the tasks.

* numpy multiplies unit vectors in single precision. Pairs that may belong to a list, with the
  rounding error allowed for, are scored again exactly (a left-to-right double sum, the same as
  ``dot_product``), so ties and near-ties order the same way as in SQL.
* A score is at most the product of both lengths, so short items are skipped once they cannot
  reach a user's k-th best score.
* Items are packed by cells of near vectors. No item of a pack scores more than the pack's centre
  plus the user's length times the pack's radius, so a user skips packs that cannot reach their
  k-th best score. A spread of items comes first and gives every user a first k-th best score.
* Of equal item vectors only the k first ids can be in any list, so the others are never scored.
  Models of implicit feedback give most items the zero vector.

The number of user blocks sets how often the items are copied.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from encore.functions import dot_product
from encore.operators.ranking import dense_key_ids
from encore.session import checkpoint, default_parallelism

_USERS_AT_ONCE = 512     # a product of so many users and a slice of items fits a core's cache
_GROUP_USERS = 4096      # users whose lists are merged together
_BLOCK_USERS = 131072    # users of a task; lists of 100 take 2 to 4 KB a user
_PAIRS_AT_ONCE = 1024    # pairs whose products fit a core's cache
_CELL_ITEMS = 1024       # items per cell to aim for
_MAX_CELLS = 4096        # centres that travel to every task
_SAMPLE_PER_CELL = 8     # items that the centres are fitted to
_FIRST_ITEMS = 16384     # items that every user is scored with first


def _falling(user: np.ndarray, score: np.ndarray) -> np.ndarray:
    """One unsigned number per pair that sorts by user, then by falling single-precision score."""
    bits = (score + np.float32(0)).view(np.int32)  # adding 0 makes -0 and 0 equal
    rising = np.where(bits < 0, ~bits, bits ^ np.int32(-2**31)).view(np.uint32)
    return (user.astype(np.uint64) << np.uint64(32)) | ~rising


def _kth_best(user: np.ndarray, score: np.ndarray, n_users: int, k: int) -> np.ndarray:
    """Each user's k-th highest single-precision score, -inf if there are fewer."""
    kth = np.full(n_users, -np.inf)
    count = np.bincount(user, minlength=n_users)
    full = count >= k
    if full.any():
        rising = ~np.sort(_falling(user, score))[(np.cumsum(count) - count + k - 1)[full]].astype(np.uint32)
        kth[full] = np.where(rising >> np.uint32(31), rising ^ np.uint32(2**31), ~rising).view(np.float32)
    return kth


def candidates(users: np.ndarray, items: np.ndarray, lengths: np.ndarray, k: int,
               slice_rows: int = 1024, at_least: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, int]:
    """(user, item) pairs among which are each user's ``k`` best items, and the number of
    products computed.

    ``items`` come by descending vector ``lengths``. A score is at most the product of both
    lengths, so a user is done once that bound falls below the user's k-th best score. Scores
    below ``at_least``, one value per user, are not wanted.
    """
    reach = np.sqrt(np.square(users, dtype=np.float64).sum(axis=1))
    longest = max(float(lengths[0]), np.finfo(np.float64).tiny)
    unit = (users / np.where(reach > 0, reach, 1)[:, None]).astype(np.float32)
    scaled = (items / longest).astype(np.float32)
    # Scores of unit users and scaled items are at most 1 and off by less than ``slack``.
    slack = (users.shape[1] + 8) * float(np.finfo(np.float32).eps)
    least = np.full(len(users), -np.inf)
    if at_least is not None:
        least = np.where(reach > 0, at_least / np.where(reach > 0, reach * longest, 1), np.minimum(at_least, 0)) - slack
    reachable = lengths / longest + slack
    found, products = [(np.empty(0, np.int64), np.empty(0, np.int64))], 0
    for first in range(0, len(users), _USERS_AT_ONCE):
        cut = least[first:first + _USERS_AT_ONCE].copy()
        part = unit[first:first + _USERS_AT_ONCE]
        active, kept, pending = np.arange(len(part)), [], 0
        for start in range(0, len(items), slice_rows):
            active = active[cut[active] <= reachable[start]]
            if not len(active):
                break
            score = part[active] @ scaled[start:start + slice_rows].T
            products += score.size
            width = score.shape[1]
            if width > k and (new := np.isneginf(cut[active])).any():
                cut[active[new]] = np.partition(score[new], width - k, axis=1)[:, width - k] - 2 * slack
            at = np.flatnonzero(score >= cut[active].astype(np.float32)[:, None])
            kept.append((active[at // width], at % width + start, score.ravel()[at]))
            pending += len(at)
            if pending > 2 * k * len(part):
                user, item, score = (np.concatenate(column) for column in zip(*kept))
                cut = np.maximum(cut, _kth_best(user, score, len(part), k) - 2 * slack)
                keep = score >= cut[user].astype(np.float32)
                kept, pending = [(user[keep], item[keep], score[keep])], 0
        if kept:
            user, item, score = (np.concatenate(column) for column in zip(*kept))
            keep = score >= np.maximum(cut, _kth_best(user, score, len(part), k) - 2 * slack)[user].astype(np.float32)
            found.append((user[keep] + first, item[keep]))
    user, item = (np.concatenate(column) for column in zip(*found))
    return user, item, products


def pair_scores(users: np.ndarray, user: np.ndarray, items: np.ndarray, item: np.ndarray) -> np.ndarray:
    """Dot products of the given pairs of rows, as double sums from left to right."""
    scores = np.empty(len(user))
    for at in range(0, len(user), _PAIRS_AT_ONCE):
        part = slice(at, at + _PAIRS_AT_ONCE)
        # Summed over the first axis, so numpy adds one component after the other.
        products = np.multiply(users[user[part]].T, items[item[part]].T, dtype=np.float64, order="C")
        if products.shape[1] == 1:  # numpy would sum a single column in another order
            products = np.repeat(products, 2, axis=1)
        scores[part] = np.add.reduce(products, axis=0, initial=0.0)[:len(scores[part])]
    return scores


def best_first(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each user's ``k`` best of (user, item, score), by user, falling score and item."""
    user, item, score = (np.concatenate(column) for column in zip(*found))
    order = np.lexsort((item, -score, user))
    user, item, score = user[order], item[order], score[order]
    keep = np.arange(len(user)) - np.searchsorted(user, user) < k
    return user[keep], item[keep], score[keep]


class _Lists:
    """The best ``k`` items so far of some users; equal scores by ascending item number."""

    def __init__(self, vectors: np.ndarray, k: int):
        # Users with equal vectors share a list.
        self.vectors, self.list_of = np.unique(vectors, axis=0, return_inverse=True)
        self.list_of, self.k = self.list_of.reshape(-1), k
        self.lengths = np.sqrt(np.square(self.vectors, dtype=np.float64).sum(axis=1))
        self.at_least = np.full(len(self.vectors), -np.inf)
        # The lists so far, then what was found since.
        self.found = [(np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0))]

    def offer(self, numbers: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> None:
        asked = self.reached(vectors)
        if not len(asked):
            return
        user, item, _ = candidates(self.vectors[asked], vectors, lengths, self.k, at_least=self.at_least[asked])
        user = asked[user]
        self.found.append((user.astype(np.int32), numbers[item], pair_scores(self.vectors, user, vectors, item)))
        # Sorting costs more than a few needless candidates.
        if sum(len(part[0]) for part in self.found[1:]) > self.k * len(self.vectors) // 2:
            self._merge()

    def reached(self, vectors: np.ndarray) -> np.ndarray:
        """The lists that one of the vectors may enter."""
        centre = vectors.mean(axis=0, dtype=np.float64)
        radius = np.sqrt(np.square(vectors - centre).sum(axis=1).max())
        rounding = 4 * (len(centre) + 8) * np.finfo(np.float64).eps * (np.sqrt(np.square(centre).sum()) + radius)
        most = self.vectors @ centre + self.lengths * (radius + rounding)
        # A bound that overflowed excludes nothing.
        return np.flatnonzero(~(most < self.at_least))

    def _merge(self) -> None:
        """Drop what cannot be in a list any more. Scores are compared in single precision, which
        is several times faster than putting the lists in order."""
        user, item, score = (np.concatenate(column) for column in zip(*self.found))
        with np.errstate(over="ignore"):
            rounded = score.astype(np.float32)
        kth = _kth_best(user, rounded, len(self.vectors), self.k).astype(np.float32)
        keep = rounded >= kth[user]
        self.found = [(user[keep], item[keep], score[keep])]
        self.at_least = np.maximum(self.at_least, np.nextafter(kth, np.float32(-np.inf)))
        if len(self.found[0][0]) > 2 * self.k * len(self.vectors):  # many scores are nearly equal
            self.found = [best_first(self.found, self.k)]

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(user, rank, item number, score) of all lists."""
        self._merge()
        self.found = [best_first(self.found, self.k)]
        _, items, scores = self.found[0]
        count = np.bincount(self.found[0][0], minlength=len(self.vectors))
        first = np.cumsum(count) - count
        each = count[self.list_of]
        user = np.repeat(np.arange(len(self.list_of)), each)
        rank = np.arange(len(user)) - np.repeat(np.cumsum(each) - each, each)
        at = first[self.list_of[user]] + rank
        return user, rank + 1, items[at], scores[at]


def _by_length(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, matrix) of the vectors of each length in a column of arrays."""
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        values = column.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False)
        yield at, values.reshape(len(at), size)


def pack(kind: pa.DataType, value: np.dtype, pack_rows: int):
    """Rows (block, id, features) as packs of one block and vector length with the ids and the
    vectors' bytes; vectors that are not finite are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column(0).to_numpy()
            for rows, vectors in _by_length(batch.column(2)):
                length = np.sqrt(np.square(vectors, dtype=np.float64).sum(axis=1))
                for block in np.unique(blocks[rows]):
                    own = np.flatnonzero((blocks[rows] == block) & np.isfinite(length))
                    own = own[np.argsort(-length[own], kind="stable")]
                    for start in range(0, len(own), pack_rows):
                        at = own[start:start + pack_rows]
                        ids = batch.column(1).take(pa.array(rows[at])).cast(kind)
                        yield pa.record_batch({
                            "block": pa.array([block], pa.int32()), "size": pa.array([vectors.shape[1]], pa.int32()),
                            "longest": pa.array([length[at[0]]], pa.float64()),
                            "ids": pa.ListArray.from_arrays(pa.array([0, len(at)], pa.int32()), ids),
                            "vectors": pa.array([vectors[at].astype(value).tobytes()], pa.binary())})
    return run


def _best_lists(k: int, value: np.dtype):
    """Lists of a block's users from packs of users, then packs of items."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, lists = {}, {}

        def close() -> Iterator[pa.RecordBatch]:
            for groups in lists.values():
                while groups:
                    ids, group = groups.pop()
                    user, rank, item, score = group.rows()
                    yield pa.record_batch({"user": ids.take(pa.array(user)), "rank": pa.array(rank, pa.int32()),
                                           "number": pa.array(item, pa.int64()), "score": pa.array(score, pa.float64())})

        current = None
        for batch in batches:
            for row in range(batch.num_rows):
                block, size, raw = (batch.column(name)[row].as_py() for name in ("block", "size", "vectors"))
                users, numbers = (batch.column(name)[row].values for name in ("users", "numbers"))
                if block != current:
                    yield from close()
                    current, waiting, lists = block, {}, {}
                count = len(users) if users is not None else len(numbers)
                vectors = np.frombuffer(raw, value).reshape(count, size)
                if users is not None:
                    waiting.setdefault(size, []).append((users, vectors))
                    continue
                if size in waiting:
                    parts = waiting.pop(size)
                    ids = pa.concat_arrays([part[0] for part in parts])
                    known = np.concatenate([part[1] for part in parts])
                    lists[size] = [(ids[at:at + _GROUP_USERS], _Lists(known[at:at + _GROUP_USERS], k))
                                   for at in range(0, len(ids), _GROUP_USERS)]
                lengths = np.sqrt(np.square(vectors, dtype=np.float64).sum(axis=1))
                for _, group in lists.get(size, ()):
                    group.offer(numbers.to_numpy(), vectors, lengths)
        yield from close()
    return run


def fit_cells(sample: np.ndarray, cells: int, steps: int = 4) -> np.ndarray:
    """Centres of up to ``cells`` groups of near vectors, started at spread rows of ``sample``."""
    centres = sample[::max(1, math.ceil(len(sample) / cells))].astype(np.float64)
    for _ in range(steps):
        nearest = nearest_cells(sample, centres)
        count, moved = np.bincount(nearest, minlength=len(centres)), np.zeros_like(centres)
        np.add.at(moved, nearest, sample)
        centres[count > 0] = moved[count > 0] / count[count > 0, None]
    return centres


def nearest_cells(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The number of the centre nearest to each vector."""
    centres = centres.astype(np.float32)
    half, across = np.square(centres).sum(axis=1) / 2, centres.T
    return np.concatenate([np.empty(0, np.int64), *[np.argmax(vectors[at:at + 128].astype(np.float32) @ across - half, axis=1)
                                                    for at in range(0, len(vectors), 128)]])


def _with_cells(centres: np.ndarray):
    """Rows (cell, number, features, length) with the cell of each vector as long as the centres."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch.column(0).to_numpy().copy()
            for rows, vectors in _by_length(batch.column(2)):
                if vectors.shape[1] == centres.shape[1]:
                    near = nearest_cells(vectors, centres)
                    cells[rows] = np.where(cells[rows] < 0, cells[rows], near)
            yield batch.set_column(0, "cell", pa.array(cells, pa.int32()))
    return run


def by_cells(items: DataFrame, sampled: DataFrame, n_items: int) -> DataFrame:
    """``items`` (number, features, length) with a ``cell``, dealt so that a cell's rows follow
    each other; about _FIRST_ITEMS items spread over all are in cell -1.

    Centres are fitted to a bounded sample of ``sampled``. They only decide what is packed
    together, so lists do not depend on them.
    """
    cells = min(_MAX_CELLS, n_items // _CELL_ITEMS)
    share = lambda rows: F.pmod(F.xxhash64("number", F.lit(rows)), F.lit(max(1, n_items // rows))) == 0
    placed = items.select(F.when(share(_FIRST_ITEMS), -1).otherwise(0).cast("int").alias("cell"), "number", "features", "length")
    if cells < 2:
        return placed
    size = cells * _SAMPLE_PER_CELL
    rows = sampled.where(share(size)).select("features").limit(2 * size).toArrow().column(0).combine_chunks()
    usual = max(_by_length(rows), key=lambda part: len(part[0]), default=(None, np.empty((0, 0))))[1]
    usual = np.unique(usual[np.isfinite(np.square(usual, dtype=np.float64).sum(axis=1))], axis=0)
    if len(usual) < 2 * _SAMPLE_PER_CELL:
        return placed
    usual = usual[np.random.default_rng(0).permutation(len(usual))]
    centres = fit_cells(usual, min(cells, len(usual) // _SAMPLE_PER_CELL))
    return placed.mapInArrow(_with_cells(centres), placed.schema).repartition("cell")


def first_of_equal(items: DataFrame, k: int) -> DataFrame:
    """Of rows (number, features, ...) with equal features, the ``k`` with the lowest numbers."""
    equal = Window.partitionBy("features").orderBy("number")
    return items.withColumn("_n", F.row_number().over(equal)).where(F.col("_n") <= k).drop("_n")


def user_blocks(n_users: int, cores: int, most: int, least: int) -> int:
    """Blocks of at most about ``most`` users that occupy every core, but never so small that
    items are copied for a handful of users each."""
    return max(1, math.ceil(n_users / most), min(cores, math.ceil(n_users / least)))


def top_k_by_dot(users: DataFrame, items: DataFrame, k: int = 100, user_col: str = "user_id",
                 item_col: str = "track_id", features: str = "features",
                 user_block_rows: int = _BLOCK_USERS, item_block_rows: int = 16384,
                 min_user_block: int = 256) -> DataFrame:
    """Each user's k best items by dot product: user_col, rank, item_col, score (double).

    Order: score descending, then item id ascending. Rows with NULL features are skipped
    and vectors of different lengths are never scored together. User ids must be unique.
    """
    spark = users.sparkSession
    u = users.where(F.col(features).isNotNull()).select(
        F.col(user_col).alias("user"), F.col(features).alias("features"))
    i = items.where(F.col(features).isNotNull() & F.col(item_col).isNotNull()).select(
        F.col(item_col).alias("item"), F.col(features).alias("features"))
    whole = isinstance(i.schema["item"].dataType, (T.LongType, T.IntegerType))
    if whole:
        i = i.withColumn("number", F.col("item").cast("long"))
    else:
        i = checkpoint(i)
        names = checkpoint(dense_key_ids(i, "item", "number").withColumn("number", F.col("number").cast("long")))
        i = i.join(names, "item")
    # A fixed number of partitions keeps every core busy with the cells, however small the items are.
    tasks = max(default_parallelism(spark), spark.sparkContext.defaultParallelism)
    every, i = i, first_of_equal(i.repartition(tasks, "features"), k)

    blocks = user_blocks(u.count(), spark.sparkContext.defaultParallelism, user_block_rows, min_user_block)
    single = all(side.schema["features"].dataType.elementType == T.FloatType() for side in (u, i))
    value, vector = (np.dtype("f4"), "array<float>") if single else (np.dtype("f8"), "array<double>")
    user_type = u.schema["user"].dataType
    packs = "block int, size int, longest double, ids array<{}>, vectors binary"
    user_packs = (u.select(F.pmod(F.xxhash64("user"), F.lit(blocks)).cast("int").alias("block"), "user",
                           F.col("features").cast(vector))
                  .mapInArrow(pack(to_arrow_type(user_type), value, user_block_rows), packs.format(user_type.simpleString()))
                  .withColumnRenamed("ids", "users").withColumn("longest", F.lit(None).cast("double")))
    # Packs of one cell cover falling ranges of lengths.
    length = F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    placed = by_cells(i.select("number", F.col("features").cast(vector), length.alias("length")),
                      every.select("number", F.col("features").cast(vector)), every.count())
    item_packs = (placed.sortWithinPartitions("cell", F.desc("length")).drop("length")
                  .mapInArrow(pack(pa.int64(), value, item_block_rows), packs.format("bigint")).withColumnRenamed("ids", "numbers")
                  .withColumn("longest", F.when(F.col("block") < 0, F.lit(math.inf)).otherwise(F.col("longest")))
                  .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    best = (user_packs.unionByName(item_packs, allowMissingColumns=True)
            .repartitionById(blocks, "block").sortWithinPartitions("block", F.desc_nulls_first("longest"))
            .mapInArrow(_best_lists(k, value),
                        f"user {user_type.simpleString()}, rank int, number long, score double"))
    if whole:
        best = best.withColumn("item", F.col("number").cast(items.schema[item_col].dataType))
    else:
        best = best.join(names, "number")
    return best.select(F.col("user").alias(user_col), "rank", F.col("item").alias(item_col), "score")


def score_pairs(pairs: DataFrame, users: DataFrame, items: DataFrame, user_col: str = "user_id",
                item_col: str = "track_id", features: str = "features") -> DataFrame:
    """``pairs`` plus ``score``: the double-precision dot product of the pair's factors.

    NULL when either side has no factor row, NULL features, or a different length.
    """
    uf = users.select(F.col(user_col), F.col(features).alias("_uf"))
    itf = items.select(F.col(item_col), F.col(features).alias("_if"))
    return (pairs.join(uf, user_col, "left").join(itf, item_col, "left")
            .withColumn("score", dot_product("_uf", "_if"))
            .drop("_uf", "_if"))
