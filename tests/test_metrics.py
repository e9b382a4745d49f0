import random

import pytest
from pyspark.sql import functions as F

from encore.operators import metrics as met
from encore.operators import popularity as pop


def _recs(spark, lists):
    rows = [(u, item, rank) for u, items in lists.items() for rank, item in enumerate(items, 1)]
    return spark.createDataFrame(rows, "user_id long, item long, rank int")


def _labels(spark, labels):
    return spark.createDataFrame([(u, i) for u, items in labels.items() for i in items],
                                 "user_id long, item long")


@pytest.mark.parametrize("pred, labels, ap, p2", [
    ([1, 2, 3], [1, 3], 0.833333, 0.5),
    ([1, 2, 3], [3, 3, 1, 1], 0.833333, 0.5),
    ([1, 2], [1, 2, 3, 4], 0.5, 1.0),
    ([1], [1], 1.0, 0.5),
])
def test_metric_edge_cases(spark, pred, labels, ap, p2):
    m = met.ranking_metrics(_recs(spark, {7: pred}), _labels(spark, {7: labels}), 100, "item").first()
    assert m.map == pytest.approx(ap, abs=1e-6)
    m2 = met.ranking_metrics(_recs(spark, {7: pred}), _labels(spark, {7: labels}), 2, "item").first()
    assert m2.precision_at_k == pytest.approx(p2)


def test_matches_mllib_ranking_metrics(spark):
    from pyspark.mllib.evaluation import RankingMetrics
    rng = random.Random(3)
    lists, labels = {}, {}
    for u in range(60):
        lists[u] = rng.sample(range(40), rng.randint(1, 15))
        labels[u] = [rng.randrange(40) for _ in range(rng.randint(1, 12))]
    ours = met.ranking_metrics(_recs(spark, lists), _labels(spark, labels), 10, "item").first()
    rdd = spark.sparkContext.parallelize([(lists[u], labels[u]) for u in range(60)])
    ref = RankingMetrics(rdd)
    # MLlib's MAP scores the whole list; ours cuts at k, so compare on lists no longer than k.
    short = {u: items[:10] for u, items in lists.items()}
    ours_full = met.ranking_metrics(_recs(spark, short), _labels(spark, labels), 10, "item").first()
    ref_short = RankingMetrics(spark.sparkContext.parallelize(
        [(short[u], labels[u]) for u in range(60)]))
    assert ours_full.map == pytest.approx(ref_short.meanAveragePrecision, abs=1e-12)
    assert ours.precision_at_k == pytest.approx(ref.precisionAt(10), abs=1e-12)


def test_cold_user_policies(spark):
    recs = _recs(spark, {1: [1, 2]})
    labels = _labels(spark, {1: [1], 2: [2]})
    zero = met.ranking_metrics(recs, labels, 10, "item", cold_users="zero").first()
    drop = met.ranking_metrics(recs, labels, 10, "item", cold_users="drop").first()
    assert (zero.map, zero.n_users) == (0.5, 2)
    assert (drop.map, drop.n_users) == (1.0, 1)


def _golden_ratings(spark):
    return spark.createDataFrame(
        [(1, 1, 1.0), (1, 4, 0.5), (2, 3, 1 / 3), (2, 4, 1.0)],
        "user_id long, reindex_int int, scaled_rating double")


@pytest.mark.parametrize("beta, order, map_value, p3", [
    (0, [1, 4, 3], 0.388889, 0.444444),
    (1, [1, 4, 3], 0.388889, 0.444444),
    (10, [4, 1, 3], 0.555556, 0.444444),
])
def test_popularity_golden(spark, beta, order, map_value, p3):
    ratings = _golden_ratings(spark)
    top = pop.top_by_popularity(ratings, beta, 3).orderBy("rank").collect()
    assert [r.reindex_int for r in top] == order
    labels = spark.createDataFrame([(1, 4), (1, 4), (1, 3), (2, 5), (2, 4), (5, 3)],
                                   "user_id long, reindex_int int")
    lists = pop.popularity_top_k_grid(ratings, [beta], 3)
    pairs = met.label_pairs(labels, "reindex_int")
    rows = met.per_user_metrics(lists, pairs, None, 3, "reindex_int",
                                group_cols=("beta", "grid_position"),
                                groups=[(float(beta), 0)], shared_list=True)
    m = met.summarize_metrics(rows).first()
    assert m.map == pytest.approx(map_value, abs=1e-6)
    assert m.precision_at_k == pytest.approx(p3, abs=1e-6)


def test_pick_best_earliest_wins_ties(spark):
    res = spark.createDataFrame([(10.0, 0, 0.5), (1.0, 1, 0.7), (0.0, 2, 0.7)],
                                "beta double, grid_position int, map double")
    best = met.pick_best(res).where(F.col("is_best")).collect()
    assert [r.beta for r in best] == [1.0]


def test_recommended_ids_and_pairing(spark):
    from encore.functions import recommended_ids
    recs = spark.createDataFrame([(1, [(7, 0.9), (3, 0.5)])],
                                 "user_id long, recommendations array<struct<item:int,score:float>>")
    assert recs.select(recommended_ids("recommendations")).first()[0] == [7, 3]
    truth = spark.createDataFrame([(1, [3]), (2, [9])], "user_id long, listened_tracks array<int>")
    assert met.pair_with_truth(recs, truth).count() == 1
