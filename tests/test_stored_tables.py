"""Daily listener summaries and versioned tables. All listens are made up."""

import datetime as dt
import os

import pytest

from encore.operators import trailing
from encore.operators.catalogue import index_catalogue, refresh_index
from encore.sources import LISTENS_SCHEMA, TRACKS_SCHEMA, VersionedTable
from tests.fixtures import tracks_df


def _listens(spark, days):
    at = lambda day: dt.datetime(2019, 5, 1, 23, 59, tzinfo=dt.timezone.utc) + dt.timedelta(day)
    return spark.createDataFrame([(user, msid, at(0), at(day)) for day, rows in days.items() for user, msid in rows], LISTENS_SCHEMA)


def test_ranges_are_answered_from_stored_days(spark, scratch):
    root = os.path.join(scratch, "days")
    days = {0: [(u, "hit") for u in range(3000)], 3: [(u, "hit") for u in range(1500, 5000)] + [(1, "m"), (1, "m"), (None, "m"), (2, None)],
            9: [(1, "m"), (2, "m")] + [(u, "hit") for u in range(50)]}
    trailing.add_days(_listens(spark, {k: days[k] for k in (0, 3)}), root)
    before = {name for _, _, names in os.walk(root) for name in names if name.endswith(".parquet")}
    early = sorted(map(tuple, trailing.trailing_listeners(trailing.read_summaries(spark, root)).collect()))
    for _ in range(2):  # the second time there is nothing to add
        trailing.add_days(_listens(spark, days), root)
    stored = trailing.read_summaries(spark, root)
    assert before < {name for _, _, names in os.walk(root) for name in names}
    assert stored.select("day").distinct().count() == 3
    rows = {(r.days, r.recording_msid): r for r in trailing.trailing_listeners(stored).collect()}
    assert (rows[7, "m"].num_listens, rows[7, "m"].approx_listeners) == (4, 2)
    assert (rows[7, "hit"].num_listens, rows[30, "hit"].num_listens) == (3550, 6550)
    assert rows[7, "hit"].approx_listeners == pytest.approx(3550, rel=0.05)
    assert rows[30, "hit"].approx_listeners == pytest.approx(5000, rel=0.05)
    # Later days leave the answer for an earlier range alone.
    assert sorted(map(tuple, trailing.trailing_listeners(stored, until=dt.date(2019, 5, 4)).collect())) == early
    assert trailing.trailing_listeners(trailing.read_summaries(spark, os.path.join(scratch, "none"))).count() == 0


def test_versions_replace_and_keep_a_table(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "table"))
    assert table.current() is None
    with pytest.raises(FileNotFoundError):
        table.read()
    first = table.publish(spark.range(3))
    second = table.publish(table.read().union(spark.range(4)))  # made from the version it replaces
    assert (table.read().count(), table.read(first).count(), table.versions()) == (7, 3, [first, second])
    table.point_to(first)
    assert table.current() == first and table.read().count() == 3 and table.versions() == [first, second]
    os.makedirs(os.path.join(scratch, "table/versions/partial"))
    with pytest.raises(FileNotFoundError):
        table.point_to("partial")


def test_refreshing_again_adds_nothing(spark):
    snapshot = spark.createDataFrame([("m1", "x", "y", "b9"), ("n1", "x", "y", "b1"), ("n2", "x", "y", "z2"), ("n3", "x", "y", "a0"),
                                      ("n3", "x", "y", None), ("n3", "x", "y", None)], TRACKS_SCHEMA)
    index = index_catalogue(tracks_df(spark))
    once = refresh_index(index, snapshot)
    got = {(r.recording_msid, r.track_id): (r.reindex_int, r.is_new) for r in once.collect()}
    last = max(r.reindex_int for r in index.collect())
    assert got["n1", "b1"] == (got["m1", "b1"][0], True)  # a known track keeps its number
    assert [got[key][0] - last for key in (("n3", "a0"), ("n3", "n3"), ("n2", "z2"))] == [1, 2, 3]
    assert ("m1", "b9") not in got and len(got) == 5 + 4
    assert sorted(refresh_index(once, snapshot).collect()) == sorted(once.collect())
