"""Global recommenders: damped popularity of ratings and damped listens per listener.

Both give every user the same top-k list. Scores for a whole grid of damping values are
computed in one plan: the per-item statistics are aggregated once and each item row is
repeated once per grid value with ``explode`` of a literal array (no join), and the top k
per grid value is a ``row_number`` filter that Spark prunes inside each task before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import damped_popularity, listen_ratio
from encore.operators.profile import item_listener_stats, ranked_top

ITEM = "reindex_int"
MSID = "recording_msid"
# Popularity sums depend on addition order; rounding before ranking keeps near-ties stable.
POPULARITY_RANK_DECIMALS = 12


def item_rating_totals(ratings: DataFrame, item: str = ITEM) -> DataFrame:
    """Per item: total scaled rating and number of rating rows (each a distinct user)."""
    return ratings.groupBy(item).agg(F.sum("scaled_rating").alias("sum_rating"),
                                     F.count(F.lit(1)).alias("num_raters"))


def damped_popularity_scores(ratings: DataFrame, beta: float = 60000.0,
                             item: str = ITEM) -> DataFrame:
    """Per item: sum_rating, num_raters and popularity = sum_rating / (num_raters + beta)."""
    return item_rating_totals(ratings, item).withColumn(
        "popularity", damped_popularity("sum_rating", "num_raters", beta))


def popularity_order(score: str = "popularity", item: str = ITEM) -> list:
    return [F.round(F.col(score), POPULARITY_RANK_DECIMALS).desc_nulls_last(), F.col(item).asc()]


def top_by_popularity(ratings: DataFrame, beta: float = 60000.0, k: int = 100,
                      item: str = ITEM) -> DataFrame:
    """rank, item, popularity of the k most popular rated items."""
    scores = damped_popularity_scores(ratings, beta, item)
    return ranked_top(scores, popularity_order("popularity", item), k,
                      [F.col(item), F.col("popularity")])


def listen_ratio_scores(listens: DataFrame, beta: float = 10.0) -> DataFrame:
    """Per msid (NULL its own row): listens, listeners and the damped listen ratio."""
    return item_listener_stats(listens).withColumn(
        "listen_user_ratio", listen_ratio("num_listens", "num_unique_users", beta))


def top_by_listen_ratio(listens: DataFrame, beta: float = 10.0, k: int = 100) -> DataFrame:
    """rank, msid, listen_user_ratio of the k best non-null msids (NULL scores last)."""
    scores = listen_ratio_scores(listens.where(F.col(MSID).isNotNull()), beta)
    order = [F.col("listen_user_ratio").desc_nulls_last(), F.col(MSID).asc()]
    return ranked_top(scores, order, k, [F.col(MSID), F.col("listen_user_ratio")])


def grid_literal(grid) -> F.Column:
    """An array of (beta, grid_position) structs for ``explode``."""
    return F.array(*[F.struct(F.lit(float(b)).alias("beta"), F.lit(i).alias("grid_position"))
                     for i, b in enumerate(grid)])


def top_k_per_grid(stats: DataFrame, grid, score_fn, order_fn, k: int, columns: list) -> DataFrame:
    """Top ``k`` rows of ``stats`` for every beta of ``grid``.

    ``score_fn(beta_column)`` gives the score column; ``order_fn(score_name)`` the sort
    order. Output: beta, grid_position, rank, *columns, score.
    """
    scored = (stats.select(*columns, F.explode(grid_literal(grid)).alias("_g"))
              .select(*columns, "_g.beta", "_g.grid_position")
              .withColumn("score", score_fn(F.col("beta"))))
    w = Window.partitionBy("grid_position").orderBy(*order_fn("score"))
    return (scored.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("beta", "grid_position", "rank", *columns, "score"))


def popularity_top_k_grid(ratings: DataFrame, grid, k: int = 100, item: str = ITEM) -> DataFrame:
    """Damped-popularity top k for each beta of ``grid``: beta, grid_position, rank, item, score."""
    totals = item_rating_totals(ratings, item)
    return top_k_per_grid(
        totals, grid, lambda b: damped_popularity("sum_rating", "num_raters", b),
        lambda s: popularity_order(s, item), k, [item, "sum_rating", "num_raters"]
    ).select("beta", "grid_position", "rank", item, "score")


def listen_ratio_top_k_grid(listens: DataFrame, grid, k: int = 100) -> DataFrame:
    """Listen-ratio top k for each beta of ``grid``: beta, grid_position, rank, msid, score."""
    stats = item_listener_stats(listens.where(F.col(MSID).isNotNull()))
    return top_k_per_grid(
        stats, grid, lambda b: listen_ratio("num_listens", "num_unique_users", b),
        lambda s: [F.col(s).desc_nulls_last(), F.col(MSID).asc()], k,
        [MSID, "num_listens", "num_unique_users"]
    ).select("beta", "grid_position", "rank", MSID, "score")


def recommend_to_users(users: DataFrame, top: DataFrame, columns: list, k: int = 100) -> DataFrame:
    """Give every user the same ranked list, as one row per (user, list entry).

    ``top`` holds at most ``k`` rows (a top-k list), so it is read once on the driver and
    attached to every user as a literal array, which ships with the tasks like any other
    broadcast value; the output is users times k rows by definition.
    """
    entries = top.select(*columns).limit(k + 1).collect()
    if len(entries) > k:
        raise ValueError(f"a shared list must hold at most {k} rows")
    fields = top.select(*columns).schema.fields
    literal = F.array(*[F.struct(*[F.lit(row[f.name]).cast(f.dataType).alias(f.name)
                                   for f in fields]) for row in entries])
    if not entries:
        return users.select(*users.columns, *[F.lit(None).cast(f.dataType).alias(f.name)
                                              for f in fields]).where(F.lit(False))
    return users.select(*users.columns, F.inline(literal))
