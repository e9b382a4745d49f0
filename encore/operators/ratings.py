"""Ratings from repeat listens.

A user's listens of one track are counted, divided by the user's number of distinct
tracks, and min-max scaled within the user. Listens are aggregated to (user, msid) counts
before the catalogue join, so replays of favourite tracks collapse on the map side and
the join moves counts instead of raw listens. Per-user statistics are computed over
(user, track) pairs, never over raw listens, so a heavy listener's group holds one row per
distinct track rather than one per listen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import raw_rating

USER = "user_id"
MSID = "recording_msid"
ITEM = "reindex_int"


def msid_counts(listens: DataFrame, extra: tuple = ()) -> DataFrame:
    """(user_id, msid, *extra, _n): listens per user and msid (non-null keys), the compact
    form every rating and label computation starts from."""
    return (listens.where(F.col(USER).isNotNull() & F.col(MSID).isNotNull())
            .groupBy(USER, MSID, *extra).agg(F.count(F.lit(1)).alias("_n")))


def resolve_counts(per_msid: DataFrame, index: DataFrame, item: str = ITEM) -> DataFrame:
    """(user_id, item, num_listens) from ``msid_counts`` rows resolved by the index."""
    resolved = per_msid.join(index.select(MSID, item), MSID, "inner")
    return resolved.groupBy(USER, item).agg(F.sum("_n").cast("long").alias("num_listens"))


def resolved_pair_counts(listens: DataFrame, index: DataFrame, item: str = ITEM) -> DataFrame:
    """(user_id, item, num_listens) over listens with a non-null user resolved by the index.

    Equivalent to joining every listen to the index and counting rows per pair: a
    repeated catalogue key counts the listen once per catalogue row.
    """
    return resolve_counts(msid_counts(listens), index, item)


def _with_user_stats(pairs: DataFrame) -> DataFrame:
    """Add each user's distinct-track count and min / max listen counts to every pair.

    One window over the user's pairs (all three functions share it), so the pair table is
    computed and shuffled once; a self-join would make Spark compute the pairs, and scan
    the log, a second time. A user's window holds one row per distinct track the user
    played, which the catalogue bounds however many times the user played them.
    """
    w = Window.partitionBy(USER)
    return (pairs.withColumn("total_listens", F.count(F.lit(1)).over(w))
            .withColumn("_lo_n", F.min("num_listens").over(w))
            .withColumn("_hi_n", F.max("num_listens").over(w)))


def user_item_counts(pairs: DataFrame, item: str = ITEM) -> DataFrame:
    """Pair counts plus the user's distinct-track total and the raw ratio (kept unfiltered)."""
    return (_with_user_stats(pairs)
            .select(USER, item, "num_listens", "total_listens",
                    raw_rating("num_listens", "total_listens").alias("rating")))


def _scaled(counts: DataFrame, item: str) -> DataFrame:
    """Min-max scale ratings given per-user ``_lo_n`` / ``_hi_n`` counts.

    min(rating) = min(num_listens) / total_listens exactly, because division by the same
    positive total preserves order and rounds correctly.
    """
    lo = raw_rating("_lo_n", "total_listens")
    hi = raw_rating("_hi_n", "total_listens")
    scaled = counts.withColumn("scaled_rating", F.try_divide(F.col("rating") - lo, hi - lo))
    return (drop_zero_ratings(scaled)
            .select(USER, item, "num_listens", "total_listens", "rating", "scaled_rating"))


def scale_per_user(counts: DataFrame, item: str = ITEM) -> DataFrame:
    """Min-max scale each user's ratings and drop rows that scale to NULL or 0.

    ``counts`` has (user, item, num_listens, total_listens, rating). A user whose counts
    are all equal divides 0 by 0 and vanishes; everyone else loses their least-played
    tracks, and every kept user keeps a row at 1.0.
    """
    bounds = counts.groupBy(USER).agg(F.min("num_listens").alias("_lo_n"),
                                      F.max("num_listens").alias("_hi_n"))
    return _scaled(counts.join(bounds, USER, "inner"), item)


def ratings_from_pairs(pairs: DataFrame, item: str = ITEM) -> DataFrame:
    """Scaled ratings from (user, item, num_listens) with a single per-user aggregate."""
    counts = _with_user_stats(pairs).withColumn(
        "rating", raw_rating("num_listens", "total_listens"))
    return _scaled(counts, item)


def build_ratings(listens: DataFrame, index: DataFrame) -> DataFrame:
    """Per-user scaled ratings of indexed tracks, in (0, 1]."""
    return ratings_from_pairs(resolved_pair_counts(listens, index))


def drop_zero_ratings(ratings: DataFrame, col: str = "scaled_rating") -> DataFrame:
    """Keep rows whose rating is non-zero (NULL ratings go too)."""
    return ratings.where(F.col(col) != 0)


def ground_truth_lists(listens: DataFrame, index: DataFrame) -> DataFrame:
    """Per user: every resolved track index, duplicates kept, sorted descending."""
    pairs = resolved_pair_counts(listens, index)
    return (pairs.groupBy(USER)
            .agg(F.sort_array(F.flatten(F.collect_list(
                F.array_repeat(F.col(ITEM), F.col("num_listens").cast("int")))), asc=False)
                 .alias("listened_tracks")))
