"""Cheap estimates for very large listen logs.

* distinct listeners per msid: a mergeable HyperLogLog sketch per msid
  (``hll_sketch_agg``), combined across tasks like any partial aggregate;
* distinct users and msids of a log: the same HyperLogLog sketches, one per column;
* quantiles of per-msid counts: ``percentile_approx`` (a mergeable quantile summary);
* heavy hitters: a frequency sketch (``approx_top_k``) over all listens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.profile import ranked_top

USER = "user_id"
MSID = "recording_msid"


def approx_item_listeners(listens: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Per non-null msid: exact num_listens and estimated distinct listeners.

    With lg_config_k = 16 the sketch's relative standard error is about 0.4%, and
    small sets are held as exact coupon lists, whose estimate rounds to the exact count.
    """
    est = F.hll_sketch_estimate(F.hll_sketch_agg(F.col(USER), lg_config_k)).cast("double")
    return (listens.where(F.col(MSID).isNotNull()).groupBy(MSID)
            .agg(F.count(USER).alias("num_listens"), est.alias("_est"))
            .select(MSID, "num_listens",
                    F.round("_est", 0).alias("approx_listeners")))


def approx_listen_profile(listens: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Exact rows and HyperLogLog sketch estimates of distinct users and msids.

    lg_config_k = 16 gives a relative standard error of about 0.4%, so the 2% bound is
    five standard errors away; the sketches merge across tasks like partial aggregates.
    """
    def est(c):
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_config_k)).cast("double")
    return listens.agg(F.count(F.lit(1)).alias("n_rows"),
                       est(USER).alias("approx_users"), est(MSID).alias("approx_msids"))


def approx_item_count_quantiles(listens: DataFrame, quantiles=(0.5, 0.9, 0.99, 0.999),
                                accuracy: int = 10000) -> DataFrame:
    """Quantiles of listens per non-null msid (rank error at most n_items / accuracy)."""
    counts = (listens.where(F.col(MSID).isNotNull()).groupBy(MSID)
              .agg(F.count(USER).alias("n")))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    values = counts.agg(F.percentile_approx("n", qs, accuracy).alias("_values"))
    return values.select(F.inline(F.arrays_zip(qs.alias("quantile"), F.col("_values").alias("value")))
                         ).select(F.col("quantile").cast("double"), F.col("value").cast("long"))


def approx_top_items(listens: DataFrame, k: int = 100, eps: float = 0.001) -> DataFrame:
    """rank, msid, est_listens of the k most-played msids, estimated by a frequency sketch.

    The sketch reads every listen and merges across tasks. It tracks enough msids to keep
    each estimate within eps*N of the true count. More than k are asked for, so that equal
    estimates are ranked by msid.
    """
    tracked = min(1_000_000, max(20 * k, int(10 / eps)))
    keyed = listens.where(F.col(USER).isNotNull() & F.col(MSID).isNotNull())
    top = keyed.agg(F.expr(f"approx_top_k({MSID}, {10 * k}, {tracked})").alias("top"))
    counts = top.select(F.inline("top")).select(
        F.col("item").alias(MSID), F.col("count").cast("double").alias("est_listens"))
    return ranked_top(counts, [F.col("est_listens").desc(), F.col(MSID).asc()], k,
                      [F.col(MSID), F.col("est_listens")])
