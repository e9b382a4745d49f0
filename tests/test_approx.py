import duckdb

from encore.operators import approx
from encore.sources import read_listens, table_path


def test_approx_listeners_within_bounds(spark, small_dir):
    listens = read_listens(spark, table_path(small_dir, "listens"))
    got = {r.recording_msid: (r.num_listens, r.approx_listeners)
           for r in approx.approx_item_listeners(listens).collect()}
    exact = dict(((m, (n, u)) for m, n, u in duckdb.sql(
        f"SELECT recording_msid, count(user_id), count(DISTINCT user_id) FROM "
        f"read_parquet('{table_path(small_dir, 'listens')}') WHERE recording_msid IS NOT NULL "
        f"GROUP BY 1").fetchall()))
    assert set(got) == set(exact)
    for m, (n, u) in exact.items():
        assert got[m][0] == n
        assert got[m][1] == u if u < 100 else abs(got[m][1] - u) <= 0.05 * u


def test_heavy_hitters_and_quantiles(spark, small_dir):
    listens = read_listens(spark, table_path(small_dir, "listens"))
    top = approx.approx_top_items(listens, 10, 0.001).collect()
    assert [r.rank for r in top] == list(range(1, 11))
    assert all(a.est_listens >= b.est_listens for a, b in zip(top, top[1:]))
    q = approx.approx_item_count_quantiles(listens).collect()
    assert [r.quantile for r in q] == [0.5, 0.9, 0.99, 0.999]
    assert all(a.value <= b.value for a, b in zip(q, q[1:]))


def test_approx_profile(spark, small_dir):
    listens = read_listens(spark, table_path(small_dir, "listens"))
    p = approx.approx_listen_profile(listens).first()
    users, msids = duckdb.sql(
        f"SELECT count(DISTINCT user_id), count(DISTINCT recording_msid) FROM "
        f"read_parquet('{table_path(small_dir, 'listens')}')").fetchall()[0]
    assert abs(p.approx_users - users) <= 0.02 * users
    assert abs(p.approx_msids - msids) <= 0.02 * msids


def test_many_identical_rows_keep_the_error_bound(spark):
    """20 msids with 5,000 equal rows each, among many rare ones."""
    rows = spark.range(120_000).selectExpr(
        "1L AS user_id", "CASE WHEN id < 100000 THEN concat('hit', id % 20) ELSE concat('rare', id) END "
        "AS recording_msid", "timestamp'2019-01-01' AS listened_at", "timestamp'2019-01-01' AS submitted_at")
    top = approx.approx_top_items(rows, 20, 0.001).collect()
    assert {r.recording_msid for r in top} == {f"hit{i}" for i in range(20)}
    assert all(abs(r.est_listens - 5000) <= 120 for r in top)
