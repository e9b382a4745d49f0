from pyspark.sql import Window
from pyspark.sql import functions as F

from encore.operators import catalogue as cat
from encore.operators.ranking import dense_key_ids, key_ranks
from tests.fixtures import tracks_df


def test_index_catalogue_golden(spark):
    out = {r.recording_msid: (r.track_id, r.reindex_int)
           for r in cat.index_catalogue(tracks_df(spark)).collect()}
    assert out == {"m1": ("b1", 1), "m2": ("b1", 1), "m3": ("m3", 4),
                   "m4": ("b2", 3), "m5": ("m5", 5)}


def test_key_ranks_equal_plain_rank(spark):
    # Skewed keys, empty strings, accents and case: ranks must equal rank() over bytes.
    values = [f"k{i % 37:03d}" for i in range(2000)] + ["", "", "Z", "é", "e", "E "] * 5
    df = spark.createDataFrame([(v,) for v in values], "key string").repartition(7)
    got = {r.key: r.rank for r in key_ranks(df, "key", "rank", partitions=5).collect()}
    expected = {r.key: r.rank for r in df.select(
        "key", F.rank().over(Window.orderBy("key")).alias("rank")).distinct().collect()}
    assert got == expected


def test_dense_ids_are_a_bijection(spark):
    df = spark.createDataFrame([(i * 7 % 101,) for i in range(500)], "k long")
    ids = dense_key_ids(df, "k", "id", partitions=4).collect()
    keys = sorted(r.k for r in ids)
    assert sorted(r.id for r in ids) == list(range(len(keys)))
    assert all(r.id == keys.index(r.k) for r in ids)


def test_reindex_and_coverage(spark):
    index = cat.index_catalogue(tracks_df(spark))
    snapshot = spark.createDataFrame(
        [("m1", "a", "t", "b1"), ("m3", "a", "t", "b9"), ("m7", "a", "t", None), ("m7", "a", "t", "")],
        "recording_msid string, artist_name string, track_name string, recording_mbid string")
    reindexed = {(r.recording_msid, r.track_id, r.reindex_int)
                 for r in cat.reindex_catalogue(snapshot, index).collect()}
    assert reindexed == {("m1", "b1", 1), ("m3", "m3", 4)}
    cov = {r.recording_msid: r for r in cat.catalogue_coverage(snapshot, index).collect()}
    assert cov["m1"].status == "known" and cov["m1"].use_id == "b1"
    assert cov["m3"].status == "changed" and cov["m3"].use_id == "b9"
    assert cov["m7"].status == "new" and cov["m7"].new_track_id == "" and cov["m7"].reindex_int is None


def test_duplicate_keys_and_shared_ids(spark):
    tracks = tracks_df(spark).unionByName(spark.createDataFrame(
        [("m3", "artist b", "song three", None), ("m3", "artist b ", "song three", None)],
        "recording_msid string, artist_name string, track_name string, recording_mbid string"))
    dups = {r.recording_msid: (r.n_rows, r.n_variants, r.n_track_ids)
            for r in cat.duplicate_catalogue_keys(tracks).collect()}
    assert dups == {"m3": (3, 2, 1)}
    shared = cat.shared_track_ids(cat.index_catalogue(tracks_df(spark))).collect()
    assert [(r.track_id, r.n_msids, r.msids) for r in shared] == [("b1", 2, ["m1", "m2"])]


def test_attach_index_drops_unknown_and_repeats_duplicates(spark):
    from tests.fixtures import listens_df
    index = cat.index_catalogue(tracks_df(spark))
    joined = cat.attach_index(listens_df(spark), index)
    assert joined.count() == 22
