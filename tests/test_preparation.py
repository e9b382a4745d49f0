"""The preparation of model data, by hand-worked counts and against plain joins."""

import logging

from encore.plans import preparation
from encore.sources import LISTENS_SCHEMA, TRACKS_SCHEMA
from tests.fixtures import listens_df, tracks_df


def test_counts_of_a_small_log_and_a_second_run(spark, scratch, caplog):
    # m1 5, m3 7, m4 4 and m5 3 listens with a user; m5, m2 and m9 are rare. m1 is listed twice.
    tracks = tracks_df(spark).union(tracks_df(spark).where("recording_msid = 'm1'"))
    with caplog.at_level(logging.INFO):
        first = {r.side: r for r in preparation.prepare(listens_df(spark), tracks, scratch).collect()}
    assert "before the filter: 23, after: 16" in caplog.text
    # Users 1 to 4 keep 7, 6, 2 and 1 listens, of which 6, 5, 2 and 1 train.
    assert (first["train"].n_listens, first["train"].n_users) == (14, 4)
    assert (first["validation"].n_listens, first["validation"].n_users) == (2, 2)
    read = lambda stage: spark.read.parquet(f"{scratch}/{stage}/attempt-0")
    assert sum(r.n_indexed_listens for r in first.values()) == 16 + 5
    assert first["validation"].n_indexed_listens == read("validation_listens").count()
    assert first["train"].n_ratings == read("train_ratings").count() > 0
    assert first["validation"].n_ratings is None
    again = preparation.prepare(listens_df(spark), tracks, scratch).collect()
    assert {r.side: r for r in again} == first


def test_empty_tables_prepare_to_zeros(spark, scratch):
    rows = preparation.prepare(spark.createDataFrame([], LISTENS_SCHEMA), spark.createDataFrame([], TRACKS_SCHEMA), scratch)
    assert sorted(map(tuple, rows.collect())) == [("train", 0, 0, 0, 0), ("validation", 0, 0, 0, None)]
