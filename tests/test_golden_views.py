"""End-to-end golden figures on listen-like views derived from the shared events and part
tables (hand-computed values; the views and the split are fixed SQL, the rest is encore)."""

import os

import pytest

from encore.operators import metrics as met
from encore.operators.catalogue import index_catalogue
from encore.operators.popularity import popularity_top_k_grid
from encore.operators.profile import filter_min_support
from encore.operators.ratings import build_ratings, resolved_pair_counts

INTERACTIONS = """
SELECT event_id, user_id,
       'msid-' || lpad(CAST(CAST(
           CASE WHEN event_id % 10 < 6 THEN floor(value / 4) * 5 + user_id % 5
                ELSE floor(value) END AS BIGINT) AS STRING), 6, '0') AS recording_msid
FROM events
"""

TRACKS = """
SELECT 'msid-' || lpad(CAST(p_partkey AS STRING), 6, '0') AS recording_msid,
       p_brand AS artist_name, p_name AS track_name,
       CASE WHEN p_partkey % 10 IN (0, 5)
            THEN 'mbid-' || lpad(CAST(p_partkey - p_partkey % 10 AS STRING), 6, '0')
       END AS recording_mbid
FROM part
"""

SPLIT = """
SELECT *,
       row_number() OVER (PARTITION BY user_id
                          ORDER BY md5('42:' || CAST(event_id AS STRING)), event_id)
           <= round(count(*) OVER (PARTITION BY user_id) * 0.8) AS is_train
FROM interactions
"""

EXPECTED = {
    # scale: (catalogue rows, distinct indexes, support items, support rows, train rows,
    #         held-out rows, training pairs, ratings, rated items, MAP, precision@100)
    "sf0.001": (200, 180, 96, 835, 801, 199, 515, 148, 81, 0.152608, 0.084667),
    "sf0.01": (2000, 1800, 224, 9820, 7997, 2003, 5122, 1588, 146, 0.183671, 0.098000),
}


@pytest.mark.parametrize("scale", sorted(EXPECTED))
def test_popularity_slice_matches_golden_figures(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    spark.read.parquet(f"{folder}/events.parquet").createOrReplaceTempView("events")
    spark.read.parquet(f"{folder}/part.parquet").createOrReplaceTempView("part")
    interactions = spark.sql(INTERACTIONS)
    interactions.createOrReplaceTempView("interactions")
    tracks = spark.sql(TRACKS)
    (n_cat, n_idx, n_sup_items, n_sup_rows, n_train, n_held, n_pairs, n_ratings, n_rated,
     map_value, p100) = EXPECTED[scale]

    index = index_catalogue(tracks)
    assert index.count() == n_cat
    assert index.select("reindex_int").distinct().count() == n_idx
    supported = filter_min_support(interactions, 3)
    assert supported.count() == n_sup_rows
    assert supported.select("recording_msid").distinct().count() == n_sup_items

    split = spark.sql(SPLIT)
    train = split.where("is_train").drop("is_train")
    held = split.where("NOT is_train").drop("is_train")
    assert (train.count(), held.count()) == (n_train, n_held)
    assert resolved_pair_counts(train, index).count() == n_pairs
    ratings = build_ratings(train, index)
    assert ratings.count() == n_ratings
    assert ratings.select("reindex_int").distinct().count() == n_rated

    lists = popularity_top_k_grid(ratings, [10], 100)
    pairs = met.label_pairs(resolved_pair_counts(held, index), "reindex_int")
    rows = met.per_user_metrics(lists, pairs, None, 100, "reindex_int",
                                group_cols=("beta", "grid_position"), groups=[(10.0, 0)],
                                shared_list=True)
    result = met.summarize_metrics(rows).first()
    assert result.map == pytest.approx(map_value, abs=5e-7)
    assert result.precision_at_k == pytest.approx(p100, abs=5e-7)


def test_sweeps_match_golden_figures(spark, data_root):
    from pyspark.sql import functions as F

    from encore.operators.profile import item_listener_stats
    folder = os.path.join(data_root, "sf0.01")
    spark.read.parquet(f"{folder}/events.parquet").createOrReplaceTempView("events")
    spark.read.parquet(f"{folder}/part.parquet").createOrReplaceTempView("part")
    spark.sql(INTERACTIONS).createOrReplaceTempView("interactions")
    index = index_catalogue(spark.sql(TRACKS))
    split = spark.sql(SPLIT)
    train = split.where("is_train").drop("is_train")
    held = split.where("NOT is_train").drop("is_train")
    grid = [0, 10, 100, 20000, 60000]
    lists = popularity_top_k_grid(build_ratings(train, index), grid, 100)
    pairs = met.label_pairs(resolved_pair_counts(held, index), "reindex_int")
    rows = met.per_user_metrics(lists, pairs, None, 100, "reindex_int",
                                group_cols=("beta", "grid_position"),
                                groups=[(float(b), i) for i, b in enumerate(grid)], shared_list=True)
    maps = {r.beta: r.map for r in met.summarize_metrics(rows, ("beta", "grid_position")).collect()}
    expected = {0: 0.137118, 10: 0.183671, 100: 0.191431, 20000: 0.192629, 60000: 0.192629}
    for beta, value in expected.items():
        assert maps[float(beta)] == pytest.approx(value, abs=5e-7)
    stats = item_listener_stats(train)
    zero = [stats.where(F.col("num_unique_users") + beta == 0).count() for beta in (-5, -10, -20)]
    assert zero == [7, 7, 5]
