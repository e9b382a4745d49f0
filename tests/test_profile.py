import datetime as dt

from encore.operators import profile as prof
from encore.sources import LISTENS_SCHEMA
from tests.fixtures import listens_df, tracks_df

T = dt.datetime(2019, 5, 1, tzinfo=dt.timezone.utc)
GOOD = "0f8fad5b-d9cb-469f-a165-70867728950e"


def test_item_listener_stats_golden(spark):
    got = {r.recording_msid: (r.num_listens, r.num_unique_users)
           for r in prof.item_listener_stats(listens_df(spark)).collect()}
    assert got == {"m1": (5, 2), "m2": (2, 1), "m3": (7, 2), "m4": (4, 3), "m5": (3, 2), "m9": (1, 1)}


def test_min_support_counts_rows_not_users(spark):
    out = prof.filter_min_support(listens_df(spark), 3)
    assert {r.recording_msid for r in out.collect()} == {"m1", "m3", "m4"}
    assert out.count() == 16


def test_clean_listens_reasons_and_repeats(spark):
    # Made-up listens: a valid one sent three times, an upper-cased msid, a padded msid.
    rows = [(1, GOOD, T, T)] * 3 + [(1, GOOD, T, T + dt.timedelta(days=1)),
                                    (2, GOOD.upper(), T, T), (3, " " + GOOD, T, T),
                                    (4, GOOD + "\n", T, T), (None, GOOD, T, T), (5, None, T, T)]
    out = prof.clean_listens(spark.createDataFrame(rows, LISTENS_SCHEMA)).collect()
    reasons = sorted((r.user_id or 0, r.reason or "") for r in out if r.reason)
    assert reasons == [(0, "null_user"), (2, "malformed_msid"), (3, "malformed_msid"),
                       (4, "malformed_msid"), (5, "null_msid")]
    accepted = [r for r in out if r.reason is None]
    assert len(accepted) == 4 and sum(not r.is_repeat for r in accepted) == 2


def test_listen_profile_counts(spark):
    p = prof.listen_profile(listens_df(spark), tracks_df(spark)).first()
    assert (p.n_rows, p.n_null_user, p.n_users, p.n_msids, p.n_unknown_msid) == (23, 1, 4, 6, 1)
    assert p.n_repeat_rows == 0


def test_cold_start_users(spark):
    train = listens_df(spark)
    held = spark.createDataFrame([(1, "m1", T, T), (9, "m1", T, T), (9, "m2", T, T)], LISTENS_SCHEMA)
    got = {r.user_id: (r.n_heldout, r.n_train, r.is_cold)
           for r in prof.cold_start_users(train, held).collect()}
    assert got == {1: (1, 9, False), 9: (2, 0, True)}
