"""How fast a popularity list ages: one list per month, each scored on every later month.

Building every month's list from scratch would read the log once per month. Here one aggregate
gives each (user, track) pair its count as of the start of every month, in one column each. A
user's smallest and largest count, a pair's scaled rating and a track's totals are then columns
as well, so all lists come from a single pass of the same width of shuffles as one list.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import damped_popularity, raw_rating, utc_date
from encore.operators.metrics import precision_sum
from encore.operators.popularity import popularity_order
from encore.operators.ratings import ITEM, MSID, USER, msid_counts
from encore.session import checkpoint

MONTHS_AT_ONCE = 24  # columns of each kind in one plan; a longer log takes a few plans


def months_between(first: dt.date, last: dt.date) -> list[dt.date]:
    """First days of all calendar months from that of ``first`` to that of ``last``."""
    numbers = range(12 * first.year + first.month - 1, 12 * last.year + last.month)
    return [dt.date(n // 12, n % 12 + 1, 1) for n in numbers]


def ratings_until(pairs: DataFrame, cutoffs: list[dt.date]) -> DataFrame:
    """Per track: its total scaled rating ``s<i>`` and raters ``r<i>`` from the listens before
    ``cutoffs[i]``. ``pairs`` has the listens of a user, track and month."""
    each = range(len(cutoffs))
    counts = pairs.groupBy(USER, ITEM).agg(
        *[F.sum(F.when(F.col("month") < F.lit(day), F.col("num_listens"))).alias(f"n{i}") for i, day in enumerate(cutoffs)])
    own = Window.partitionBy(USER)  # a user's distinct tracks, as in the ratings
    counts = counts.select(USER, ITEM, *[F.struct(
        F.col(f"n{i}").alias("n"), F.count(f"n{i}").over(own).alias("all"), F.min(f"n{i}").over(own).alias("low"),
        F.max(f"n{i}").over(own).alias("high")).alias(f"c{i}") for i in each])

    def scaled(i: int):
        rating, low, high = (raw_rating(F.col(f"c{i}.{name}"), F.col(f"c{i}.all")) for name in ("n", "low", "high"))
        return F.nullif(F.try_divide(rating - low, high - low), F.lit(0.0))
    scores = counts.select(ITEM, *[scaled(i).alias(f"s{i}") for i in each])
    return scores.groupBy(ITEM).agg(*[F.sum(f"s{i}").alias(f"s{i}") for i in each],
                                    *[F.count(f"s{i}").alias(f"r{i}") for i in each])


def monthly_lists(pairs: DataFrame, cutoffs: list[dt.date], beta: float, k: int) -> DataFrame:
    """(trained_until, rank, track): the ``k`` most popular tracks as of each of ``cutoffs``."""
    parts = []
    for start in range(0, len(cutoffs), MONTHS_AT_ONCE):
        block = cutoffs[start:start + MONTHS_AT_ONCE]
        rows = F.explode(F.array(*[F.struct(F.lit(day).alias("trained_until"), F.col(f"s{i}").alias("sum_rating"),
                                            F.col(f"r{i}").alias("num_raters")) for i, day in enumerate(block)]))
        scores = (ratings_until(pairs, block).select(ITEM, rows.alias("x")).select(ITEM, "x.*").where("num_raters > 0")
                  .withColumn("popularity", damped_popularity("sum_rating", "num_raters", beta)))
        best = Window.partitionBy("trained_until").orderBy(*popularity_order("popularity", ITEM))
        parts.append(scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
                     .select("trained_until", "rank", ITEM))
    return reduce(DataFrame.unionByName, parts)


def popularity_aging(log: DataFrame, index: DataFrame, beta: float = 60000.0, k: int = 100) -> DataFrame:
    """MAP and precision at ``k`` of every month's popularity list on that and each later month.

    Listens belong to the UTC month of ``submitted_at``. A list is trained on all listens before
    the first day of a month, from the log's second month on. One row per (trained_until,
    test_month) whose test month has listens of known tracks; a log of one month gives none.
    """
    first, last = log.agg(F.min(utc_date("submitted_at")), F.max(utc_date("submitted_at"))).first()
    cutoffs = months_between(first, last)[1:] if first else []
    if not cutoffs:
        return log.sparkSession.createDataFrame(
            [], "trained_until date, test_month date, map double, precision_at_k double, n_users long")
    per_month = msid_counts(log.withColumn("month", F.trunc(utc_date("submitted_at"), "month")), ("month",))
    pairs = checkpoint(per_month.join(index.select(MSID, ITEM), MSID)
                       .groupBy(USER, ITEM, "month").agg(F.sum("_n").alias("num_listens")))
    # At most ``k`` rows per month.
    lists = F.broadcast(monthly_lists(pairs, cutoffs, beta, k))
    labels = pairs.where(F.col("month") >= F.lit(cutoffs[0])).select(USER, ITEM, F.col("month").alias("test_month"))
    users = labels.groupBy("test_month", USER).agg(F.count("*").alias("n_labels"))
    hits = (labels.join(lists, [ITEM]).where(F.col("trained_until") <= F.col("test_month"))
            .groupBy("trained_until", "test_month", USER).agg(F.array_sort(F.collect_list("rank")).alias("ranks")))
    sums = (hits.join(users, ["test_month", USER]).groupBy("trained_until", "test_month")
            .agg(F.sum(precision_sum(F.col("ranks")) / F.col("n_labels")).alias("precisions"),
                 F.sum(F.size("ranks")).alias("hits")))
    tested = (users.groupBy("test_month").agg(F.count("*").alias("n_users"))
              .withColumn("trained_until", F.explode(F.array(*map(F.lit, cutoffs))))
              .where(F.col("trained_until") <= F.col("test_month")))
    share = lambda total: F.coalesce(total / F.col("n_users"), F.lit(0.0))
    return tested.join(sums, ["trained_until", "test_month"], "left").select(
        "trained_until", "test_month", share(F.col("precisions")).alias("map"),
        share(F.col("hits") / F.lit(float(k))).alias("precision_at_k"), "n_users")
