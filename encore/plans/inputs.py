"""Loading the project's tables from a data folder and shared derived inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.catalogue import attach_index, index_catalogue
from encore.sources import (read_listens, read_track_factors, read_tracks,
                            read_user_factors, table_path)


def listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training listen log."""
    return read_listens(spark, table_path(data_dir, "listens"))


def listens_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """The held-out listen log (a later period)."""
    return read_listens(spark, table_path(data_dir, "listens_test"))


def tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training catalogue snapshot."""
    return read_tracks(spark, table_path(data_dir, "tracks"))


def tracks_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """The later catalogue snapshot."""
    return read_tracks(spark, table_path(data_dir, "tracks_test"))


def user_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved user factors of a recommendation model."""
    return read_user_factors(spark, table_path(data_dir, "user_factors"))


def track_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved track factors of the same model, keyed by canonical track id."""
    return read_track_factors(spark, table_path(data_dir, "track_factors"))


def training_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The indexed training catalogue (track_id and reindex_int on every tracks row)."""
    return index_catalogue(tracks(spark, data_dir))


def resolved_rows(events: DataFrame, index: DataFrame) -> DataFrame:
    """Listens with a non-null user joined to the index: one row per (listen, catalogue row)."""
    return attach_index(events.where(F.col("user_id").isNotNull()), index, with_names=False)
