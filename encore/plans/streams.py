"""Streaming jobs run over a listen table until they have caught up with it.

Each job keeps its tables and its place in the stream in the folder ``out``. Given the same
folder again, it goes on where it stopped; without one it starts in a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.session import new_work_dir
from encore.sources import table_path
from encore.streaming import listens as st

CLEAN_LISTENS_TABLE_SQL = """
SELECT DISTINCT user_id, recording_msid, listened_at, submitted_at FROM listens
WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL
  AND regexp_full_match(recording_msid,
      '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
"""


def stream_ingest_listens(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Stream the listens through validation and deduplication; return the clean table."""
    out = out or new_work_dir(spark, "ingest")
    st.ingest_listens(spark, table_path(data_dir, "listens"), out)
    return st.read_ingested(spark, out, "clean")


def stream_item_listener_stats(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Stream the listens and return the per-msid statistics once caught up."""
    out = out or new_work_dir(spark, "item-stats")
    st.item_listener_stats_stream(spark, table_path(data_dir, "listens"), out)
    return st.read_item_listener_stats(spark, out)


def stream_top_tracks(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Stream the listens and return the published top 100 once caught up."""
    out = out or new_work_dir(spark, "top-tracks")
    st.top_tracks_stream(spark, table_path(data_dir, "listens"), out)
    return st.read_top_tracks(spark, out)


def stream_ratings_refresh(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Stream the listens into incrementally refreshed ratings; return the current table."""
    out = out or new_work_dir(spark, "ratings")
    st.ratings_refresh_stream(spark, table_path(data_dir, "listens"),
                              table_path(data_dir, "tracks"), out)
    return st.read_refreshed_ratings(spark, out)
