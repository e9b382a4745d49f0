"""Mixing sources to target weights by Poisson replication.

A source's target share divided by its present share is the mean number of times each of
its documents should appear. Each document draws its own count from a Poisson distribution
with that mean, seeded by its id, so the draw needs no coordination and can be repeated.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import checkpoint

TEMPERATURE = 0.5  # target share of a source: its present share to this power, scaled to 1
SENT_BYTES = 16 << 20  # rates up to this size are sent to every executor; larger ones are joined by shuffle


def poisson_inverse(u: np.ndarray, mean: float) -> np.ndarray:
    """The smallest counts whose cumulative Poisson probability reaches ``u`` (0 to 1)."""
    if not mean > 0:
        return np.zeros(len(u), np.int64)
    spread = 12 * math.sqrt(mean) + 40  # beyond it lies less than 2**-53 of the distribution
    low, high = max(0, math.floor(mean - spread)), math.ceil(mean + spread)
    log_factorial = math.lgamma(low + 1) + np.concatenate(
        [[0.0], np.cumsum(np.log(np.arange(low + 1, high + 1)))])
    k = np.arange(low, high + 1)
    cumulative = np.cumsum(np.exp(k * math.log(mean) - mean - log_factorial))
    return low + np.minimum(np.searchsorted(cumulative, u), len(k) - 1)


def draw_counts(u: pd.Series, mean: pd.Series) -> pd.Series:
    """Poisson counts for uniform numbers, each with its own mean."""
    counts = np.zeros(len(u), np.int64)
    for value, at in mean.groupby(mean).indices.items():
        counts[at] = poisson_inverse(u.to_numpy()[at], value)
    return pd.Series(counts)


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None,
                     size: float = 1.0) -> DataFrame:
    """(source, mean count) so that ``size`` times the present rows come out, shared by
    weight. Without ``weights`` large sources are damped by TEMPERATURE. Sources that
    ``weights`` leaves out get 0; a null source is one of its own and has the key None."""
    rows = docs.groupBy("source").agg(F.count(F.lit(1)).alias("rows"))
    if weights is None:
        weight = F.pow("rows", F.lit(TEMPERATURE))
    else:
        named = [k for k in weights if k is not None]
        weight = F.lit(float(weights.get(None, 0.0)))
        if named:
            table = F.create_map(*[F.lit(x) for k in named for x in (k, float(weights[k]))])
            weight = F.when(F.col("source").isNull(), weight).otherwise(
                F.coalesce(F.try_element_at(table, "source"), F.lit(0.0)))
    weighed = rows.withColumn("weight", weight)
    total = weighed.agg(F.sum("weight").alias("all_weight"), F.sum("rows").alias("all_rows"))
    return (weighed.join(F.broadcast(total))  # one row
            .select(F.col("source").alias("of_source"),
                    F.when(F.col("all_weight") > 0,
                           F.col("weight") / F.col("all_weight") * F.col("all_rows") * size
                           / F.col("rows")).otherwise(0.0).alias("mean")))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, size: float = 1.0,
                seed: int = 0) -> DataFrame:
    """Repeat or drop documents so that sources reach their target shares, in random order.

    Returns the columns of ``docs`` and ``copy`` (from 1; replaced if ``docs`` has it). Rows
    with equal doc_id draw the same count. Null ids, texts and sources are values like any
    other; an empty table gives no rows.
    """
    rates = checkpoint(repetition_rates(docs, weights, size))
    sent = rates.agg(F.sum(F.coalesce(F.octet_length("of_source"), F.lit(0)) + 16)).first()[0] or 0
    kept = [c for c in docs.columns if c != "copy"]
    uniform = ((F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row.doc_id"), 11) + F.lit(0.5))
               / F.lit(float(1 << 53)))
    copies = (docs.select(F.struct(*kept).alias("row"))
              .join(F.broadcast(rates) if sent <= SENT_BYTES else rates,
                    F.col("row.source").eqNullSafe(F.col("of_source")))
              .withColumn("count", F.pandas_udf(draw_counts, "long")(uniform, F.col("mean")))
              .where("count > 0")
              .select("row", F.explode(F.sequence(F.lit(1), F.col("count").cast("int"))).alias("copy"))
              .withColumn("place", F.xxhash64(F.lit(seed + 1), "row.doc_id", "copy")))
    return (copies.repartition("place").sortWithinPartitions("place").select("row.*", "copy"))
