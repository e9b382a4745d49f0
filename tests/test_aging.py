"""Monthly popularity lists on a made-up log, with plans of few and of many months."""

import datetime as dt

from encore.operators import aging
from encore.operators.catalogue import index_catalogue
from encore.sources import LISTENS_SCHEMA
from tests.fixtures import tracks_df


def _log(spark, rows):
    at = lambda month, day=3: dt.datetime(2019 + month // 12, month % 12 + 1, day, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(user, msid, at(0), at(month)) for user, msid, month, n in rows for _ in range(n)],
                                 LISTENS_SCHEMA)


def test_lists_age_month_by_month(spark, monkeypatch):
    log = _log(spark, [(1, "m3", 0, 2), (1, "m4", 0, 1), (1, "m4", 1, 5), (2, "m3", 2, 1), (2, "m5", 2, 1),
                       (3, "m9", 3, 1), (None, "m3", 3, 1), (1, "m4", 13, 1)])
    index = index_catalogue(tracks_df(spark))
    rows = aging.popularity_aging(log, index, beta=10.0, k=1).orderBy("trained_until", "test_month").collect()
    got = {(str(r.trained_until)[:7], str(r.test_month)[:7]): (r.map, r.precision_at_k, r.n_users) for r in rows}
    # Until February the user's top track is m3; from March on it is m4.
    assert got["2019-02", "2019-02"] == (0, 0, 1)
    assert got["2019-02", "2019-03"] == (0.5, 1, 1)
    assert got["2019-03", "2019-03"] == (0, 0, 1)
    assert got["2020-02", "2020-02"] == (1, 1, 1)
    # April to January have no listens of known tracks, so they are no test months.
    assert {test for _, test in got} == {"2019-02", "2019-03", "2020-02"}
    assert len(got) == 1 + 2 + 13
    monkeypatch.setattr(aging, "MONTHS_AT_ONCE", 5)
    again = aging.popularity_aging(log, index, beta=10.0, k=1).orderBy("trained_until", "test_month").collect()
    assert again == rows


def test_logs_without_a_second_month_have_no_rows(spark):
    index = index_catalogue(tracks_df(spark))
    assert aging.popularity_aging(_log(spark, [(1, "m1", 0, 2)]), index).count() == 0
    assert aging.popularity_aging(_log(spark, []), index).count() == 0
