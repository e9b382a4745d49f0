"""Rating jobs: pair counts, scaled ratings, labels and per-track totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import ratings as rat
from encore.operators.popularity import damped_popularity_scores as _scores
from encore.operators.popularity import item_rating_totals as _totals
from encore.plans import inputs
from encore.plans.catalogue import INDEXED_CATALOGUE_SQL


def resolved_pairs_sql(table: str) -> str:
    """SQL for (user_id, reindex_int, num_listens) of a listen table resolved by the index."""
    return f"""
    SELECT l.user_id, i.reindex_int, count(*) AS num_listens
    FROM {table} l JOIN ({INDEXED_CATALOGUE_SQL}) i ON l.recording_msid = i.recording_msid
    WHERE l.user_id IS NOT NULL GROUP BY l.user_id, i.reindex_int"""


def user_item_counts_sql(table: str) -> str:
    return f"""
    WITH p AS ({resolved_pairs_sql(table)})
    SELECT user_id, reindex_int, CAST(num_listens AS BIGINT) AS num_listens,
           CAST(count(*) OVER (PARTITION BY user_id) AS BIGINT) AS total_listens,
           CAST(num_listens AS DOUBLE) / count(*) OVER (PARTITION BY user_id) AS rating
    FROM p"""


def ratings_sql(table: str) -> str:
    return f"""
    WITH c AS ({user_item_counts_sql(table)}),
    s AS (SELECT *, (rating - min(rating) OVER (PARTITION BY user_id)) /
                    nullif(max(rating) OVER (PARTITION BY user_id)
                           - min(rating) OVER (PARTITION BY user_id), 0) AS scaled_rating
          FROM c)
    SELECT user_id, reindex_int, num_listens, total_listens, rating, scaled_rating
    FROM s WHERE scaled_rating IS NOT NULL AND scaled_rating <> 0"""


USER_ITEM_COUNTS_SQL = user_item_counts_sql("listens")
RATINGS_SQL = ratings_sql("listens")
HELDOUT_RATINGS_SQL = ratings_sql("listens_test")

GROUND_TRUTH_LISTS_SQL = f"""
WITH idx AS ({INDEXED_CATALOGUE_SQL})
SELECT l.user_id, list_sort(list(i.reindex_int), 'DESC') AS listened_tracks
FROM listens_test l JOIN idx i ON l.recording_msid = i.recording_msid
WHERE l.user_id IS NOT NULL GROUP BY l.user_id
"""

ITEM_RATING_TOTALS_SQL = f"""
SELECT reindex_int, sum(scaled_rating) AS sum_rating, CAST(count(*) AS BIGINT) AS num_raters
FROM ({RATINGS_SQL}) GROUP BY reindex_int
"""

DAMPED_POPULARITY_SQL = f"""
SELECT reindex_int, sum_rating, num_raters, sum_rating / nullif(num_raters + 60000.0, 0) AS popularity
FROM ({ITEM_RATING_TOTALS_SQL})
"""


def training_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rat.build_ratings(inputs.listens(spark, data_dir), inputs.training_index(spark, data_dir))


def build_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user scaled ratings of indexed tracks from the training listens."""
    return training_ratings(spark, data_dir)


def user_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listens per (user, track index) with the user's distinct-track total and raw ratio."""
    pairs = rat.resolved_pair_counts(inputs.listens(spark, data_dir),
                                     inputs.training_index(spark, data_dir))
    return rat.user_item_counts(pairs)


def build_heldout_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled ratings of the held-out listens, resolved by the training index."""
    return rat.build_ratings(inputs.listens_test(spark, data_dir),
                             inputs.training_index(spark, data_dir))


def ground_truth_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each held-out user's resolved track indexes, duplicates kept, sorted descending."""
    return rat.ground_truth_lists(inputs.listens_test(spark, data_dir),
                                  inputs.training_index(spark, data_dir))


def item_rating_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per track index: total scaled rating and number of raters."""
    return _totals(training_ratings(spark, data_dir))


def damped_popularity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rated track: damped popularity with beta 60000."""
    return _scores(training_ratings(spark, data_dir), 60000.0)


def write_ratings(spark: SparkSession, listens_path: str, tracks_path: str, out_path: str,
                  mode: str = "errorifexists") -> int:
    """Build ratings from a listen log and catalogue, write them and return the row count."""
    from encore.operators.catalogue import index_catalogue
    from encore.sources import read_listens, read_table, read_tracks, write_table
    index = index_catalogue(read_tracks(spark, tracks_path))
    write_table(rat.build_ratings(read_listens(spark, listens_path), index), out_path, mode)
    return read_table(spark, out_path).count()

