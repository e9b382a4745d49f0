import pytest

from encore.operators.catalogue import index_catalogue
from encore.operators.ratings import build_ratings, ground_truth_lists, resolved_pair_counts
from tests.fixtures import listens_df, tracks_df


def test_build_ratings_golden(spark):
    index = index_catalogue(tracks_df(spark))
    got = {(r.user_id, r.reindex_int): r for r in build_ratings(listens_df(spark), index).collect()}
    assert set(got) == {(1, 1), (1, 4), (2, 3), (2, 4)}
    expect = {(1, 1): (5, 3, 5 / 3, 1.0), (1, 4): (3, 3, 1.0, 0.5),
              (2, 3): (2, 3, 2 / 3, 1 / 3), (2, 4): (4, 3, 4 / 3, 1.0)}
    for key, (n, total, rating, scaled) in expect.items():
        r = got[key]
        assert (r.num_listens, r.total_listens) == (n, total)
        assert r.rating == pytest.approx(rating) and r.scaled_rating == pytest.approx(scaled)


def test_resolved_pairs_merge_msids(spark):
    index = index_catalogue(tracks_df(spark))
    pairs = resolved_pair_counts(listens_df(spark), index)
    assert pairs.count() == 9
    assert {r.num_listens for r in pairs.where("user_id = 1 AND reindex_int = 1").collect()} == {5}


def test_ratings_laws_on_real_tables(spark, small_dir):
    from encore.plans.ratings import build_ratings as job
    rows = job(spark, small_dir).collect()
    assert rows and all(0 < r.scaled_rating <= 1 for r in rows)
    # Each kept user has a row at 1.0; several when tracks tie for the user's top count.
    best = {}
    for r in rows:
        best[r.user_id] = max(best.get(r.user_id, 0), r.num_listens)
    at_one = {(r.user_id, r.num_listens) for r in rows if r.scaled_rating == 1.0}
    assert {u for u, _ in at_one} == set(best)
    assert all(n == best[u] for u, n in at_one)


def test_ground_truth_keeps_duplicates_sorted_descending(spark):
    index = index_catalogue(tracks_df(spark))
    lists = {r.user_id: r.listened_tracks for r in ground_truth_lists(listens_df(spark), index).collect()}
    assert lists[1] == [4, 4, 4, 3, 1, 1, 1, 1, 1]
