import os

import pytest
from collections import Counter

from pyspark.sql import functions as F

from encore.operators.catalogue import index_catalogue
from encore.operators.profile import clean_listens, item_listener_stats, top_by_listens
from encore.operators.ratings import build_ratings
from encore.sources import read_listens, read_tracks, table_path
from encore.streaming import listens as st
from tests.fixtures import listen_rows, listens_df, tracks_df


def _write_batches(spark, data_dir, folder, parts=4):
    """Write the listens as ``parts`` files in submitted_at order, like arriving files."""
    df = read_listens(spark, table_path(data_dir, "listens"))
    bounds = df.selectExpr(f"percentile_approx(submitted_at, array({','.join(str((i + 1) / parts) for i in range(parts - 1))}))").first()[0]
    edges = [None] + list(bounds) + [None]
    paths = []
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.where(F.col("submitted_at") > F.lit(edges[i]))
        if edges[i + 1] is not None:
            part = part.where(F.col("submitted_at") <= F.lit(edges[i + 1]))
        path = os.path.join(folder, f"staging-{i}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _publish(paths, upto, target):
    os.makedirs(target, exist_ok=True)
    for i in range(upto):
        for name in os.listdir(paths[i]):
            if name.endswith(".parquet") and not os.path.exists(os.path.join(target, f"b{i}-{name}")):
                os.link(os.path.join(paths[i], name), os.path.join(target, f"b{i}-{name}"))


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_ingest_batches_and_resume(spark, small_dir, scratch):
    paths = _write_batches(spark, small_dir, scratch)
    source, out = os.path.join(scratch, "incoming"), os.path.join(scratch, "ingest")
    _publish(paths, 2, source)
    st.ingest_listens(spark, source, out, max_files_per_trigger=1)
    _publish(paths, 4, source)
    st.ingest_listens(spark, source, out, max_files_per_trigger=1)  # resumes from its checkpoint
    labelled = clean_listens(read_listens(spark, table_path(small_dir, "listens")))
    expected = labelled.where(F.col("reason").isNull() & ~F.col("is_repeat")).select(
        "user_id", "recording_msid", "listened_at", "submitted_at")
    assert _rows(st.read_ingested(spark, out)) == _rows(expected)
    rejected = st.read_ingested(spark, out, "quarantine").count()
    assert rejected == labelled.where(F.col("reason").isNotNull()).count()
    # Reading the quarantine leaves the schema of other reads alone.
    assert len(read_listens(spark, table_path(small_dir, "listens")).columns) == 4


def test_item_stats_and_top_tracks_streams(spark, small_dir, scratch):
    paths = _write_batches(spark, small_dir, scratch, parts=3)
    source = os.path.join(scratch, "incoming")
    _publish(paths, 3, source)
    out = os.path.join(scratch, "stats")
    st.item_listener_stats_stream(spark, source, out, max_files_per_trigger=1, compact_every=2)
    listens = read_listens(spark, table_path(small_dir, "listens"))
    assert _rows(st.read_item_listener_stats(spark, out)) == _rows(item_listener_stats(listens))
    top_out = os.path.join(scratch, "top")
    st.top_tracks_stream(spark, source, top_out, max_files_per_trigger=1)
    assert _rows(st.read_top_tracks(spark, top_out)) == _rows(top_by_listens(listens, 100))


@pytest.mark.parametrize("compact_every", [0, 2])
def test_ratings_refresh_matches_batch(spark, small_dir, scratch, compact_every):
    paths = _write_batches(spark, small_dir, scratch, parts=5)
    source = os.path.join(scratch, "incoming")
    _publish(paths, 2, source)
    out = os.path.join(scratch, "ratings")
    tracks = table_path(small_dir, "tracks")
    st.ratings_refresh_stream(spark, source, tracks, out, max_files_per_trigger=1,
                              user_buckets=8, compact_every=compact_every)
    _publish(paths, 5, source)
    st.ratings_refresh_stream(spark, source, tracks, out, max_files_per_trigger=1,
                              user_buckets=8, compact_every=compact_every)
    batch = build_ratings(read_listens(spark, table_path(small_dir, "listens")),
                          index_catalogue(read_tracks(spark, tracks)))
    got = {(r.user_id, r.reindex_int): round(r.scaled_rating, 12)
           for r in st.read_refreshed_ratings(spark, out).collect()}
    want = {(r.user_id, r.reindex_int): round(r.scaled_rating, 12) for r in batch.collect()}
    assert got == want


def test_ratings_refresh_survives_batches_without_known_tracks(spark, scratch):
    rows = listen_rows()
    unknown = [(user, "m-unknown", *times) for user, _, *times in rows[:3]]
    paths = [os.path.join(scratch, f"staging-{i}") for i in range(4)]
    for path, part in zip(paths, (unknown, rows[:12], unknown, rows[12:])):
        listens_df(spark, part).coalesce(1).write.parquet(path)
    tracks, source, out = (os.path.join(scratch, name) for name in ("tracks", "incoming", "ratings"))
    tracks_df(spark).write.parquet(tracks)
    for upto in (1, 3, 4):
        _publish(paths, upto, source)
        st.ratings_refresh_stream(spark, source, tracks, out, max_files_per_trigger=1, user_buckets=4, compact_every=1)
    want = build_ratings(listens_df(spark, rows), index_catalogue(read_tracks(spark, tracks)))
    assert _rows(st.read_refreshed_ratings(spark, out)) == _rows(want.select(*st.read_refreshed_ratings(spark, out).columns))


def test_late_and_resent_rows_are_kept_once(spark, scratch):
    rows = [(user, "0" * 8 + "-0000-0000-0000-" + f"{k:012}", *times) for k, (user, _, *times) in enumerate(listen_rows()[:9])]
    old = [(7, rows[0][1], rows[0][2], rows[0][3].replace(year=2012)), (7, rows[0][1], rows[0][2], None)]
    source, out = os.path.join(scratch, "incoming"), os.path.join(scratch, "ingest")
    assert st.read_ingested(spark, out).count() == 0
    paths = [os.path.join(scratch, f"staging-{i}") for i in range(3)]
    # The second batch comes years late and repeats earlier rows; the third repeats all.
    for upto, part in enumerate((rows, old + rows[:4] + old, rows + old), 1):
        listens_df(spark, part).coalesce(1).write.parquet(paths[upto - 1])
        _publish(paths, upto, source)
        st.ingest_listens(spark, source, out, max_files_per_trigger=1)
        assert _rows(st.read_ingested(spark, out)) == Counter(tuple(r) for r in listens_df(spark, rows + old * (upto > 1)).collect())


def test_refreshed_ratings_read_a_bounded_number_of_tables(spark, scratch):
    rows, paths = listen_rows(), []
    tracks, source, out = (os.path.join(scratch, name) for name in ("tracks", "incoming", "ratings"))
    tracks_df(spark).write.parquet(tracks)
    for i in range(7):
        paths.append(os.path.join(scratch, f"staging-{i}"))
        listens_df(spark, rows[3 * i:3 * i + 3]).coalesce(1).write.parquet(paths[-1])
    _publish(paths, 7, source)
    st.ratings_refresh_stream(spark, source, tracks, out, max_files_per_trigger=1, user_buckets=2, compact_every=3)
    current = st.read_refreshed_ratings(spark, out)
    assert len({name.rsplit("/attempt", 1)[0] for name in current.inputFiles()}) <= 1 + 2
    want = build_ratings(listens_df(spark, rows[:21]), index_catalogue(read_tracks(spark, tracks)))
    assert _rows(current) == _rows(want.select(*current.columns))
