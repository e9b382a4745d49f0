"""Catalogue jobs: the training index, later snapshots and identity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import catalogue as cat
from encore.plans import inputs
from encore.session import new_work_dir
from encore.sources import VersionedTable

INDEXED_CATALOGUE_SQL = """
WITH t AS (SELECT *, coalesce(recording_mbid, recording_msid) AS track_id FROM tracks)
SELECT recording_msid, artist_name, track_name, recording_mbid, track_id,
       CAST(rank() OVER (ORDER BY track_id) AS INTEGER) AS reindex_int
FROM t
"""

REINDEXED_SNAPSHOT_SQL = f"""
WITH idx AS ({INDEXED_CATALOGUE_SQL})
SELECT s.recording_msid, i.track_id, i.reindex_int
FROM tracks_test s JOIN idx i ON s.recording_msid = i.recording_msid
"""

REFRESHED_INDEX_SQL = f"""
WITH idx AS (SELECT DISTINCT recording_msid, track_id, reindex_int FROM ({INDEXED_CATALOGUE_SQL})),
added AS (SELECT DISTINCT recording_msid, coalesce(recording_mbid, recording_msid) AS track_id FROM tracks_test
          WHERE recording_msid NOT IN (SELECT recording_msid FROM idx)),
fresh AS (SELECT track_id, (SELECT coalesce(max(reindex_int), 0) FROM idx) + row_number() OVER (ORDER BY track_id) AS n
          FROM (SELECT DISTINCT track_id FROM added WHERE track_id NOT IN (SELECT track_id FROM idx)))
SELECT *, false AS is_new FROM idx
UNION ALL
SELECT recording_msid, track_id, CAST(coalesce(n, (SELECT min(reindex_int) FROM idx WHERE idx.track_id = added.track_id)) AS INTEGER), true
FROM added LEFT JOIN fresh USING (track_id)
"""

CATALOGUE_COVERAGE_SQL = f"""
WITH idx AS ({INDEXED_CATALOGUE_SQL}),
new AS (SELECT recording_msid, min(coalesce(recording_mbid, recording_msid)) AS new_track_id
        FROM tracks_test GROUP BY recording_msid),
old AS (SELECT recording_msid, min(track_id) AS train_track_id, max(track_id) AS max_id,
               min(reindex_int) AS reindex_int
        FROM idx GROUP BY recording_msid),
j AS (SELECT n.recording_msid, n.new_track_id, o.train_track_id, o.max_id, o.reindex_int,
             CASE WHEN o.train_track_id IS NULL THEN 'new'
                  WHEN o.train_track_id = n.new_track_id AND o.max_id = n.new_track_id THEN 'known'
                  ELSE 'changed' END AS status
      FROM new n LEFT JOIN old o ON n.recording_msid = o.recording_msid)
SELECT recording_msid, status, new_track_id, train_track_id, reindex_int,
       CASE WHEN status = 'known' THEN train_track_id ELSE new_track_id END AS use_id
FROM j
"""

DUPLICATE_CATALOGUE_KEYS_SQL = """
SELECT recording_msid, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (artist_name, track_name, recording_mbid)) AS BIGINT) AS n_variants,
       CAST(count(DISTINCT coalesce(recording_mbid, recording_msid)) AS BIGINT) AS n_track_ids
FROM tracks GROUP BY recording_msid HAVING count(*) >= 2
"""

SHARED_TRACK_IDS_SQL = f"""
WITH idx AS ({INDEXED_CATALOGUE_SQL}),
p AS (SELECT DISTINCT track_id, reindex_int, recording_msid FROM idx)
SELECT track_id, min(reindex_int) AS reindex_int, CAST(count(*) AS BIGINT) AS n_msids,
       list_sort(list(recording_msid)) AS msids
FROM p GROUP BY track_id HAVING count(*) >= 2
"""

UNKNOWN_TRACK_LISTENS_SQL = """
SELECT recording_msid, CAST(count(*) AS BIGINT) AS n_listens,
       CAST(count(DISTINCT user_id) AS BIGINT) AS n_users
FROM listens l
WHERE NOT EXISTS (SELECT 1 FROM tracks t WHERE t.recording_msid = l.recording_msid)
GROUP BY recording_msid
"""

INDEXED_HELDOUT_LISTENS_SQL = f"""
WITH idx AS ({INDEXED_CATALOGUE_SQL})
SELECT l.user_id, l.recording_msid, l.listened_at, l.submitted_at,
       i.artist_name, i.track_name, i.recording_mbid, i.track_id, i.reindex_int
FROM listens_test l JOIN idx i ON l.recording_msid = i.recording_msid
"""


def index_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training catalogue row with its canonical track_id and global reindex_int."""
    return inputs.training_index(spark, data_dir)


def reindex_test_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The later catalogue snapshot mapped onto the training index (known msids only)."""
    return cat.reindex_catalogue(inputs.tracks_test(spark, data_dir),
                                 inputs.training_index(spark, data_dir))


def catalogue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each later-snapshot msid classified as known, changed or new, with the id to use."""
    return cat.catalogue_coverage(inputs.tracks_test(spark, data_dir),
                                  inputs.training_index(spark, data_dir))


def duplicate_catalogue_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue msids on several rows: each extra row multiplies that msid's listens."""
    return cat.duplicate_catalogue_keys(inputs.tracks(spark, data_dir))


def shared_track_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track ids that merge several msids into one index."""
    return cat.shared_track_ids(inputs.training_index(spark, data_dir))


def unknown_track_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training listens whose msid has no catalogue row, per msid."""
    return cat.unknown_track_listens(inputs.listens(spark, data_dir),
                                     inputs.tracks(spark, data_dir))


def index_heldout_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out listens with the training catalogue's columns and index attached."""
    return cat.attach_index(inputs.listens_test(spark, data_dir),
                            inputs.training_index(spark, data_dir))


def refresh_catalogue_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training index with the later snapshot's new tracks, published as a new version of the
    table that first held the training index alone."""
    table = VersionedTable(spark, new_work_dir(spark, "catalogue-index"))
    table.publish(cat.index_columns(inputs.training_index(spark, data_dir)))
    table.publish(cat.refresh_index(table.read(), inputs.tracks_test(spark, data_dir)))
    return table.read()
