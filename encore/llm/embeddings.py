"""Linking near-equal embeddings through randomly rotated binary codes.

A vector is rotated at random and its signs are stored as a packed binary code, with a
correction factor: how well the code points in the vector's own direction. Dividing by that
factor makes the inner product of a code with another vector an unbiased estimate of the
cosine, whose error is known in distribution. The other vector is stored rotated too, in one
byte per part, so an estimate needs no full vector.

Codes meet in buckets of equal code bits. The number of bits follows the number of vectors
and the number of tables follows from the recall wanted, so buckets stay small at any size.
Pairs that the estimate rules out with confidence are skipped. Full vectors are fetched only
for the rest, once per pair, and decide exactly. Equal vectors are one vector with a count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.components import block_roots, components
from encore.session import checkpoint

MISSED = 1e-3     # share of pairs right at the threshold that no table brings together
CONFIDENCE = 4.0  # standard errors by which an estimate may be too low
BUCKET = 64       # unrelated vectors expected in a bucket
BLOCK = 1000      # vectors compared with each other in one task


@lru_cache(maxsize=4)
def rotations(bits: int, dimension: int, seed: int = 7) -> np.ndarray:
    """At least ``bits`` rows of random rotation matrices."""
    random = np.random.default_rng(seed)
    parts = [np.linalg.qr(random.normal(size=(dimension, dimension)))[0]
             for _ in range(max(1, -(-bits // dimension)))]
    return np.concatenate(parts)


def table_plan(vectors: int, cosine: float) -> tuple[int, int]:
    """(bits per key, tables) for groups of up to ``vectors`` vectors."""
    bits = max(4, math.ceil(math.log2(max(vectors, 1) / BUCKET + 1)))
    equal = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - equal))


def encode(units: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per unit vector: ``bits`` signs, packed; the vector after the first rotation in signed
    bytes; the size of one step of those; the correction factor of the first rotation's signs."""
    width = units.shape[1]
    rotated = units @ rotations(bits, width)[:bits].T
    first = rotated[:, :width]
    step = np.abs(first).max(1) / 127
    return (np.packbits(rotated >= 0, axis=1), np.rint(first / step[:, None]).astype(np.int8), step,
            np.abs(first).sum(1) / math.sqrt(width))


def pairs_in_doubt(signs: np.ndarray, levels: np.ndarray, step: np.ndarray, factor: np.ndarray,
                   cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows i < j whose cosine may reach the threshold, judged by stored codes alone."""
    width = levels.shape[1]
    codes = np.where(signs[:, :width], 1.0, -1.0).astype(np.float32)
    guess = codes @ (levels.astype(np.float32) * step[:, None].astype(np.float32)).T
    guess /= (factor * math.sqrt(width)).astype(np.float32)[:, None]
    # The part of a vector outside the code's own direction causes the error. It shrinks as
    # the cosine grows, so its size at the threshold bounds all pairs above. Rounding to
    # bytes adds half a step per part at most.
    error = CONFIDENCE * np.sqrt((1 - np.minimum(factor, 1) ** 2) * (1 - cosine ** 2) / max(1, width - 1))
    error += math.sqrt(width) * step.max() / 2
    return np.nonzero(np.triu(guess >= (cosine - error / factor - 1e-5)[:, None], 1))


def _units(column: pd.Series) -> np.ndarray:
    vectors = np.stack(column.to_numpy()).astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)  # squares of very large or small parts stay finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _bytes(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """A binary column of equally long values as one row of ``kind`` per value."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def link_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding, label): vec_id, n_links,
    component_id and kept.

    Only vectors of equal label are linked. ``component_id`` is the smallest vec_id reachable
    by links, itself included, and ``kept`` marks that vector. Null labels, ids or embeddings,
    zero vectors and ones with null or non-finite parts link with nothing. Embeddings of
    different lengths have no cosine; each length is linked by itself. vec_id should be unique:
    rows that repeat one are linked like any others, and share its component. Other columns
    are ignored; an empty table gives no rows.
    """
    sound = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0)
             & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    # Two hashes name a vector: 128 bits, so that different ones never share a name in practice.
    name = F.struct(*[F.xxhash64(F.lit(k), "label", "embedding").alias(f"h{k}") for k in (0, 1)])
    usable = vectors.where(sound)
    distinct = checkpoint(usable.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
        .select(name.alias("name"), "vec_id", "copies", "label", "embedding", F.size("embedding").alias("width")))
    sizes = distinct.groupBy("label", "width").agg(F.count(F.lit(1)).alias("n"))
    plans = {width: table_plan(most, cosine) for width, most in sizes.groupBy("width").agg(F.max("n")).collect()}

    def keys_of(signs: np.ndarray, width: int) -> np.ndarray:
        bits, tables = plans[width]
        return signs[:, :bits * tables].reshape(len(signs), tables, bits) @ (1 << np.arange(bits, dtype=np.int64))

    def add_codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, part in batch.groupby("width"):
                packed, levels, step, factor = encode(_units(part["embedding"]), max(width, math.prod(plans[width])))
                yield part.drop(columns="embedding").assign(
                    signs=[row.tobytes() for row in packed], levels=[row.tobytes() for row in levels], step=step,
                    factor=factor, keys=list(keys_of(np.unpackbits(packed, axis=1), width)))

    label = vectors.schema["label"].dataType.simpleString()
    coded = checkpoint(distinct.select("name", "label", "width", "embedding").mapInPandas(
        add_codes, f"name struct<h0: long, h1: long>, label {label}, width int, signs binary, levels binary, "
                   "step double, factor double, keys array<long>"))
    bucket = ["label", "width", "table", "bucket"]
    placed = coded.select("label", "width", F.posexplode("keys").alias("table", "bucket"))
    blocks = (placed.groupBy(*bucket).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
              .select(*bucket, F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    # A large bucket is cut into blocks, and every two blocks meet in one task.
    block = [*bucket, "low", "high"]
    met = (coded.select("*", F.posexplode("keys").alias("table", "bucket")).drop("keys").join(blocks, bucket)
           .withColumn("mine", F.pmod("name.h0", F.col("blocks")).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select("name", "signs", "levels", "step", "factor", "mine", *bucket,
                   F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high")))

    def new_here(place: dict, mine: np.ndarray, signs: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether no earlier table and no other block brings a pair together."""
        new = np.ones(len(left), bool)
        if place["low"] != place["high"]:
            new = mine[left] != mine[right]
        if len(left) and place["table"]:
            keys = keys_of(signs, place["width"])
            for table in range(place["table"]):
                new &= keys[left, table] != keys[right, table]
        return new

    def doubt(rows: pa.Table) -> pa.Table:
        place = rows.select(block).slice(0, 1).to_pylist()[0]
        signs = np.unpackbits(_bytes(rows["signs"], np.uint8), axis=1)
        left, right = pairs_in_doubt(signs, _bytes(rows["levels"], np.int8), rows["step"].to_numpy(),
                                     rows["factor"].to_numpy(), cosine)
        new = new_here(place, rows["mine"].to_numpy(), signs, left, right)
        found = np.union1d(left[new], right[new])
        kept = rows.select(["name", "signs", "mine", *block])
        return kept.take(found) if len(found) else kept.slice(0, 0)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        units, count = _units(rows["embedding"]), len(rows)
        left, right = np.nonzero(np.triu(units @ units.T >= cosine, 1))
        signs = np.unpackbits(np.frombuffer(b"".join(rows["signs"]), np.uint8).reshape(count, -1), axis=1)
        new = new_here(rows[block].iloc[0].to_dict(), rows["mine"].to_numpy(), signs, left, right)
        linked = np.zeros((count, count), bool)
        linked[left[new], right[new]] = linked[right[new], left[new]] = True
        ids, links = rows["vec_id"].to_numpy(), linked @ rows["copies"].to_numpy()
        return pd.DataFrame({"name": rows["name"], "a": ids, "b": ids[block_roots(linked)], "links": links})[links > 0]

    doubtful = met.groupBy(*block).applyInArrow(
        doubt, f"name struct<h0: long, h1: long>, signs binary, mine int, label {label}, width int, table int, "
               "bucket long, low int, high int")
    found = checkpoint(doubtful.join(distinct.select("name", "vec_id", "copies", "embedding"), "name")
                       .groupBy(*block).applyInPandas(
                           compare, "name struct<h0: long, h1: long>, a long, b long, links long"))
    totals = found.groupBy("name").agg(F.sum("links").alias("links"))
    # Rows that repeat a vec_id with another vector join the components of both.
    roots = components(found.select("a", "b")).toDF("vec_id", "root")
    groups = (distinct.select("name", "vec_id", "copies").join(totals, "name", "left").join(roots, "vec_id", "left")
              .select("name", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                      F.coalesce("root", F.col("vec_id").cast("long")).alias("component_id")))
    return (vectors.select("vec_id", F.when(sound, name).alias("name")).join(groups, "name", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", F.col("vec_id").cast("long")).alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
