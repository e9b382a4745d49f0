"""Ranking metrics as joins and aggregates.

Definitions, for a user with label set T (distinct held-out items) and ranked list P with
unique items:

* average precision = (sum over ranks i with P[i] in T of hits within 1..i / i) / |T|.
  The divisor is |T| even when |T| exceeds k, and a user with no hit scores 0.
* precision at k = hits in P[1..k] / k, even when P is shorter than k.

Lists are rows (user, item, rank). Label pairs are left-joined to the list rows, each
user's hit ranks (at most k) are collected and folded into the precision sum, and the mean
is an aggregate over users. A shared list (one list for every user) is never expanded per
user: label pairs are joined to the broadcast list, which holds at most k rows per grid
value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

USER = "user_id"


def label_pairs(labels: DataFrame, item: str, user: str = USER) -> DataFrame:
    """Distinct (user, item) label pairs with non-null keys."""
    return (labels.where(F.col(user).isNotNull() & F.col(item).isNotNull())
            .select(user, item).distinct())


def pair_with_truth(recs: DataFrame, truth: DataFrame, user: str = USER) -> DataFrame:
    """Personal lists next to held-out lists; users missing on either side are dropped."""
    return truth.join(recs, user, "inner")


def precision_sum(hit_ranks: Column) -> Column:
    """Sum over an ascending array of hit ranks of (hits so far) / rank."""
    return F.aggregate(
        F.zip_with(hit_ranks, F.sequence(F.lit(1), F.greatest(F.size(hit_ranks), F.lit(1))),
                   lambda r, i: i.cast("double") / r.cast("double")),
        F.lit(0.0).cast("double"), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))


def _group_literal(group_cols, groups):
    structs = [F.struct(*[F.lit(v).alias(c) for c, v in zip(group_cols, values)])
               for values in groups]
    return F.explode(F.array(*structs)).alias("_grp")


def per_user_metrics(recs: DataFrame, pairs: DataFrame, population: DataFrame | None, k: int,
                     item: str, user: str = USER, group_cols: tuple = (),
                     groups: list | None = None, shared_list: bool = False) -> DataFrame:
    """Per (group, user): n_labels, n_hits, average_precision, precision.

    ``pairs`` are distinct (user, item) labels. ``recs`` has (group_cols..., [user,] item,
    rank); with ``shared_list`` it has no user column and every user gets the same list
    per group (joined as a broadcast: it holds at most k rows per group). ``groups`` lists
    the group values, so a group with no hit at all still scores every user.
    ``population``, when given, restricts the users (a semi join on the user column).

    One pass: label pairs are left-joined to the lists, and per user the ranks of the hits
    (at most k of them) are collected, sorted and folded into the precision sum.
    """
    group_cols = list(group_cols)
    base = pairs.select(user, item)
    if population is not None:
        base = base.join(population.select(user), user, "left_semi")
    if group_cols:
        base = base.select("*", _group_literal(group_cols, groups)).select(
            user, item, *[F.col(f"_grp.{c}").alias(c) for c in group_cols])
    lists = recs.where(F.col("rank") <= k)
    if shared_list:
        joined = base.join(F.broadcast(lists.select(*group_cols, item, "rank")),
                           [*group_cols, item], "left")
    else:
        joined = base.join(lists.select(*group_cols, user, item, "rank"),
                           [*group_cols, user, item], "left")
    per_user = joined.groupBy(*group_cols, user).agg(
        F.count(F.lit(1)).alias("n_labels"),
        F.array_sort(F.collect_list("rank")).alias("_hit_ranks"))
    hit_ranks = F.col("_hit_ranks")
    return per_user.select(
        *group_cols, user, "n_labels",
        F.size(hit_ranks).cast("long").alias("n_hits"),
        (precision_sum(hit_ranks) / F.col("n_labels")).alias("average_precision"),
        (F.size(hit_ranks).cast("double") / F.lit(float(k))).alias("precision"))


def summarize_metrics(per_user: DataFrame, group_cols: tuple = ()) -> DataFrame:
    """Per group: map (mean average precision), precision_at_k and n_users."""
    aggs = [F.avg("average_precision").alias("map"), F.avg("precision").alias("precision_at_k"),
            F.count(F.lit(1)).alias("n_users")]
    if group_cols:
        return per_user.groupBy(*group_cols).agg(*aggs)
    return per_user.agg(*aggs)


def ranking_metrics(recs: DataFrame, labels: DataFrame, k: int, item: str,
                    user: str = USER, cold_users: str = "zero",
                    shared_list: bool = False) -> DataFrame:
    """One row: map, precision_at_k, n_users for personal or shared lists."""
    pairs = label_pairs(labels, item, user)
    population = None
    if not shared_list and cold_users == "drop":
        population = recs.select(user).distinct()
    elif cold_users not in ("zero", "drop"):
        raise ValueError("cold_users must be 'zero' or 'drop'")
    per_user = per_user_metrics(recs, pairs, population, k, item, user, shared_list=shared_list)
    return summarize_metrics(per_user)


def pick_best(results: DataFrame, metric: str = "map", position: str = "grid_position",
              flag: str = "is_best") -> DataFrame:
    """Mark the row with the highest ``metric``; the earliest ``position`` wins ties.

    Metrics are compared rounded to 12 decimals, so values that differ only by the order
    of floating-point additions count as a tie. ``results`` has one row per grid value,
    so the ordering window is tiny.
    """
    w = Window.orderBy(F.round(F.col(metric), 12).desc_nulls_last(), F.col(position).asc())
    return results.withColumn(flag, F.row_number().over(w) == 1)


def compare_lists(lists: dict[str, DataFrame], pairs: DataFrame, k: int, item: str,
                  user: str = USER) -> DataFrame:
    """One row per model: map, precision_at_k and n_users over every user of ``pairs``.

    ``lists`` has each model's ranked rows (user, item, rank), or (item, rank) for a list that
    all users share. Users without a list score 0, so ``n_users`` is equal on all rows.
    """
    rows = [summarize_metrics(per_user_metrics(recs, pairs, None, k, item, user, shared_list=user not in recs.columns))
            .select(F.lit(model).alias("model"), "*") for model, recs in lists.items()]
    return reduce(DataFrame.unionByName, rows)
