"""Hand-worked fixtures. All ids, names and listens here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from encore.sources import LISTENS_SCHEMA, TRACKS_SCHEMA

T0 = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)

# Five catalogue rows: m1 and m2 share mbid b1.
TRACK_ROWS = [
    ("m1", "artist a", "song one", "b1"),
    ("m2", "artist a", "song one (live)", "b1"),
    ("m3", "artist b", "song three", None),
    ("m4", "artist c", "song four", "b2"),
    ("m5", "artist d", "song five", None),
]

# (user, msid, number of listens): 23 listens in all.
LISTEN_PLAN = [
    (1, "m1", 3), (1, "m2", 2), (1, "m3", 3), (1, "m4", 1),
    (2, "m3", 4), (2, "m4", 2), (2, "m5", 1), (2, "m9", 1),
    (3, "m1", 2), (3, "m5", 2),
    (4, "m4", 1),
    (None, "m5", 1),
]


def listen_rows():
    rows, n = [], 0
    for user, msid, count in LISTEN_PLAN:
        for _ in range(count):
            n += 1
            at = T0 + dt.timedelta(minutes=n)
            rows.append((user, msid, at, at + dt.timedelta(seconds=30)))
    return rows


def tracks_df(spark):
    return spark.createDataFrame(TRACK_ROWS, TRACKS_SCHEMA)


def listens_df(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else listen_rows(), LISTENS_SCHEMA)
