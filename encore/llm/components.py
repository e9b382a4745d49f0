"""Connected components of links between integer nodes, by alternating stars.

Every round links each node's larger neighbours to its smallest one, then the same for its
smaller neighbours, until only stars around the smallest nodes are left. The number of links
never grows, and rounds grow with the logarithm of the longest chain.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import checkpoint


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node with a link to another: the smallest node it can reach.

    ``edges`` has two integer columns. Links of a node to itself, repeated links and links
    with a null do nothing; nodes without links are not returned.
    """
    first, second = edges.columns
    now = checkpoint(edges.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"),
                                  F.col(first).isNotNull() & F.col(second).isNotNull() & (F.col(first) != F.col(second)))
                     .toDF("a", "b", "real").where("real").select("a", "b").distinct())
    state = None
    while True:
        marks = now.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if marks == state or not marks[0]:
            return now.toDF("node", "root")
        state = marks
        now = checkpoint(_small_star(_large_star(now)))


def block_roots(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links within a block: each row's smallest reachable row."""
    root = np.arange(len(linked))
    while True:
        least = np.array([min(root[i], root[row].min(initial=len(linked))) for i, row in enumerate(linked)], int)
        least = least[least]
        if (least == root).all():
            return root
        root = least
