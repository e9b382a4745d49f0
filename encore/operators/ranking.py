"""Global rank and dense numbering without a single-partition window.

``rank() OVER (ORDER BY key)`` with no partitioning makes Spark move the whole table to one
task. Here the distinct keys (with their multiplicities) are range-partitioned, each
partition's total is summed, and a key's rank is one plus the rows in earlier partitions
plus the rows with smaller keys in its own partition. Only one row per range partition
ever meets in a single task.

The range-partitioned key table is checkpointed to the shared work folder: range
boundaries come from a sample, and both branches of the plan (the partition totals and the
per-row positions) must see the same boundaries even if a task is recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.session import checkpoint


def positions(keys: DataFrame, key: str, weight: str, partitions: int | None = None) -> DataFrame:
    """Add ``_before``: total weight of all keys strictly smaller than each key."""
    # Without an explicit count, adaptive execution sizes the range partitions; it only
    # merges adjacent ones, so partition order still follows key order.
    spread = (keys.repartitionByRange(partitions, F.col(key)) if partitions
              else keys.repartitionByRange(F.col(key)))
    ranged = checkpoint(spread.withColumn("_pid", F.spark_partition_id()))
    totals = ranged.groupBy("_pid").agg(F.sum(weight).alias("_part_weight"))
    # One row per range partition, so this window's single partition stays tiny.
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(F.sum("_part_weight").over(
            Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    within = Window.partitionBy("_pid").orderBy(F.col(key)).rowsBetween(
        Window.unboundedPreceding, -1)
    return (ranged.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
            .withColumn("_before",
                        F.col("_offset") + F.coalesce(F.sum(weight).over(within), F.lit(0)))
            .drop("_pid", "_offset"))


def key_ranks(df: DataFrame, key: str, out: str = "rank", partitions: int | None = None) -> DataFrame:
    """One row per distinct non-null ``key`` with its ``rank()`` over all rows of ``df``.

    Rank starts at 1; equal keys share a rank and leave a gap after them. Strings compare
    by their UTF-8 bytes, as everywhere in Spark.
    """
    keys = (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("_weight")))
    return (positions(keys, key, "_weight", partitions)
            .select(F.col(key), (F.col("_before") + 1).cast("int").alias(out)))


def dense_key_ids(df: DataFrame, key: str, out: str = "dense_id",
                  partitions: int | None = None) -> DataFrame:
    """One row per distinct non-null ``key`` numbered 0..n-1 in ascending key order."""
    keys = df.where(F.col(key).isNotNull()).select(key).distinct().withColumn("_weight", F.lit(1))
    return (positions(keys, key, "_weight", partitions)
            .select(F.col(key), F.col("_before").cast("int").alias(out)))


def attach_rank(df: DataFrame, key: str, out: str, partitions: int | None = None) -> DataFrame:
    """``df`` with ``out`` = rank() over ``key`` (see ``key_ranks``) on every row."""
    return df.join(key_ranks(df, key, out, partitions), key, "left")
