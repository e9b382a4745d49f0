"""Spreading rows over shards with a consistent-hash ring and bounded loads.

Every shard owns many points (virtual nodes) on a ring of slots. A row starts at the slot
its key hashes to and belongs to the next point clockwise. A shard takes no more rows than
its bound; the rest continue clockwise to the next shard with room. So loads never exceed
the bound, and when a shard is added most rows stay where they are.

How many rows continue from where follows from one count per ring point, a table whose size
depends only on the number of shards and virtual nodes. That table is settled on the Spark
driver; the rows themselves only join the settled ranges.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.session import checkpoint

LEAST_SLOTS = 1 << 16
SLOTS_PER_POINT = 32      # few points share a slot
BROADCAST_SLOTS = 1 << 20  # slots whose table (about 16 MB) is sent to every task; more are joined


def ring_slots(points: int) -> int:
    return max(LEAST_SLOTS, 1 << (SLOTS_PER_POINT * points - 1).bit_length())


def ring_points(df: DataFrame, shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """(slot, shard) of every virtual node in clockwise order. Of several in a slot, rows start at
    the one with the lowest shard; the others take what continues from there."""
    shard, copy = F.col("id") % shards, F.floor(F.col("id") / shards)
    nodes = (df.sparkSession.range(shards * virtual_nodes)
             .select(shard.alias("shard"), F.pmod(F.xxhash64(F.lit("node"), shard, copy),
                                                  F.lit(ring_slots(shards * virtual_nodes))).alias("slot")))
    return sorted((r.slot, r.shard) for r in nodes.collect())


def settle(counts: list[int], owners: list[int], bounds: dict[int, int]) -> list[dict]:
    """Ranges of each point's rows with the shard that takes them.

    ``counts[p]`` rows start at point ``p``, which ``owners[p]`` owns. All rows first try
    their own point; what a full shard leaves over tries the next point, and so on.
    """
    taken = dict.fromkeys(bounds, 0)
    ranges = []
    waiting = [(point, 0, n) for point, n in enumerate(counts) if n]
    hop = 0
    while waiting:
        left = []
        for point, low, high in waiting:
            shard = owners[(point + hop) % len(owners)]
            n = min(high - low, bounds[shard] - taken[shard])
            if n:
                ranges.append({"point": point, "low": low, "high": low + n, "shard": shard,
                               "base": taken[shard]})
                taken[shard] += n
            if low + n < high:
                left.append((point, low + n, high))
        waiting, hop = left, hop + 1
        if hop > 2 * len(owners):
            raise ValueError("the shards' bounds leave no room for all rows")
    return ranges


def load_bounds(rows: int, shards: list[int], slack: float) -> dict[int, int]:
    """Most rows per shard. Without slack the bounds add up to all rows exactly, so that
    any two shards differ by one row at most."""
    if slack > 0:
        return dict.fromkeys(shards, math.ceil((1 + slack) * rows / len(shards)))
    return {s: rows // len(shards) + (i < rows % len(shards)) for i, s in enumerate(shards)}


def _literal_table(df: DataFrame, rows: list, schema: str) -> DataFrame:
    """A small table from values in the plan itself."""
    return (df.sparkSession.range(1)
            .select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>"))))


def assign_shards(df: DataFrame, key: str, shards: int, slack: float = 0.0,
                  virtual_nodes: int = 64) -> DataFrame:
    """``df`` with ``shard`` (0 to shards-1) and ``slot`` (its place there, gapless from 0).

    With ``slack`` 0 the shards' row counts differ by one at most; with more, a shard may
    hold that share above the mean and fewer rows leave their first shard. Null keys hash
    like any other value, repeated rows are placed each on its own, and an empty table gives
    none. Columns of ``df`` named shard or slot are replaced.
    """
    kept = [c for c in df.columns if c not in ("shard", "slot")]
    points = ring_points(df, shards, virtual_nodes)
    owners = [shard for _, shard in points]
    slots = ring_slots(len(points))
    # Each point is the start of the slots after the point before it; the first one also of the last slots.
    begins = [0, *(slot + 1 for slot, _ in points)]
    reach = [{"a": a, "b": b, "p": p % len(points)} for p, (a, b) in
             enumerate(zip(begins, [*(slot for slot, _ in points), slots - 1])) if a <= b]
    homes = _literal_table(df, reach, "a int, b int, p int").select(F.explode(F.sequence("a", "b")).alias("s"), "p")
    homes = F.broadcast(homes) if slots <= BROADCAST_SLOTS else homes
    # Rows are numbered per ring point and task, so a key that many rows share is never
    # gathered in one task. The checkpoint fixes the numbering for all later reads.
    placed = checkpoint(
        df.select(F.struct(*kept).alias("row"),
                  F.pmod(F.xxhash64(F.lit("row"), key), F.lit(slots)).cast("int").alias("s"))
        .join(homes, "s")
        .select("row", F.col("p").alias("point"), F.spark_partition_id().alias("task"),
                F.monotonically_increasing_id().alias("nth")))
    cells = placed.groupBy("point", "task").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("point").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    cells = checkpoint(cells.withColumn("ahead", F.coalesce(F.sum("n").over(before), F.lit(0))))
    counts = [0] * len(owners)
    for r in cells.groupBy("point").agg(F.sum("n").alias("n")).collect():
        counts[r.point] = r.n
    bounds = load_bounds(sum(counts), sorted(set(owners)), slack)
    ranges = _literal_table(df, settle(counts, owners, bounds),
                            "point int, low long, high long, shard int, base long")
    numbered = placed.withColumn("rank", F.row_number().over(
        Window.partitionBy("point", "task").orderBy("nth")) - 1)
    located = (numbered.join(cells, ["point", "task"])
               .withColumn("rank", F.col("rank") + F.col("ahead"))
               .join(F.broadcast(ranges), "point")
               .where((F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))))
    return located.select("row.*", "shard", (F.col("base") + F.col("rank") - F.col("low")).alias("slot"))
