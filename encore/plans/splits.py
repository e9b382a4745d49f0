"""Split jobs over the training listens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import splits as spl
from encore.operators.ratings import resolved_pair_counts
from encore.plans import inputs
from encore.plans.catalogue import INDEXED_CATALOGUE_SQL
from encore.sources import read_listens, write_table
from encore.session import checkpoint

SPLIT_SEED = 42

SPLIT_SUMMARY_SQL = """
WITH s AS (SELECT user_id, count(*) AS n, CAST(round(0.8 * count(*)) AS BIGINT) AS t
           FROM listens WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT 'train' AS side, CAST(coalesce(sum(t), 0) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE t > 0) AS BIGINT) AS n_users FROM s
UNION ALL
SELECT 'validation', CAST(coalesce(sum(n - t), 0) AS BIGINT),
       CAST(count(*) FILTER (WHERE n - t > 0) AS BIGINT) FROM s
"""

HELDOUT_REPEAT_OVERLAP_SQL = f"""
WITH idx AS ({INDEXED_CATALOGUE_SQL}),
tr AS (SELECT DISTINCT l.user_id, i.reindex_int FROM listens l JOIN idx i
       ON l.recording_msid = i.recording_msid WHERE l.user_id IS NOT NULL),
ho AS (SELECT l.user_id, i.reindex_int, count(*) AS n FROM listens_test l JOIN idx i
       ON l.recording_msid = i.recording_msid WHERE l.user_id IS NOT NULL
       GROUP BY l.user_id, i.reindex_int),
j AS (SELECT ho.*, tr.user_id IS NOT NULL AS in_train FROM ho LEFT JOIN tr
      ON ho.user_id = tr.user_id AND ho.reindex_int = tr.reindex_int)
SELECT CAST(count(*) AS BIGINT) AS n_heldout_pairs,
       CAST(count(*) FILTER (WHERE in_train) AS BIGINT) AS n_pairs_in_train,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS n_heldout_rows,
       CAST(coalesce(sum(n) FILTER (WHERE in_train), 0) AS BIGINT) AS n_rows_in_train
FROM j
"""


COLD_START_TRACKS_SQL = f"""
WITH idx AS ({INDEXED_CATALOGUE_SQL}),
tr AS (SELECT DISTINCT i.reindex_int FROM listens l JOIN idx i ON l.recording_msid = i.recording_msid
       WHERE l.user_id IS NOT NULL),
ho AS (SELECT i.reindex_int, count(*) AS n, count(DISTINCT l.user_id) AS u FROM listens_test l
       JOIN idx i ON l.recording_msid = i.recording_msid WHERE l.user_id IS NOT NULL
       GROUP BY i.reindex_int)
SELECT ho.reindex_int, CAST(ho.n AS BIGINT) AS n_heldout_listens, CAST(ho.u AS BIGINT) AS n_users
FROM ho WHERE ho.reindex_int NOT IN (SELECT reindex_int FROM tr)
"""


def cold_start_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out tracks with no resolved training listen: no recommender trained on the
    training log can place them, so their listens bound every model's recall."""
    index = inputs.training_index(spark, data_dir)
    train_items = resolved_pair_counts(inputs.listens(spark, data_dir), index).select("reindex_int")
    held = resolved_pair_counts(inputs.listens_test(spark, data_dir), index)
    per_item = held.groupBy("reindex_int").agg(
        F.sum("num_listens").cast("long").alias("n_heldout_listens"),
        F.count(F.lit(1)).alias("n_users"))
    return per_item.join(train_items.distinct(), "reindex_int", "left_anti")


def split_listens_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listen with is_train drawn independently with probability 0.8 (seed 42)."""
    return spl.split_random(inputs.listens(spark, data_dir), 0.8, SPLIT_SEED)


def split_listens_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's listens split exactly 80/20 at random, repeatably (seed 42)."""
    return spl.split_per_user(inputs.listens(spark, data_dir), 0.8, SPLIT_SEED)


def sample_split_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """80% of each user's rows sampled by row id as training, the exact complement as validation."""
    return spl.sample_per_user(inputs.listens(spark, data_dir), 0.8, SPLIT_SEED)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and users on each side of the per-user split."""
    return spl.split_summary(inputs.listens(spark, data_dir), 0.8)


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listen with a unique 64-bit row_id."""
    return spl.assign_row_ids(inputs.listens(spark, data_dir))


def heldout_repeat_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many held-out pairs and rows repeat a (user, track) pair seen in training."""
    index = inputs.training_index(spark, data_dir)
    train = resolved_pair_counts(inputs.listens(spark, data_dir), index).select(
        "user_id", "reindex_int", F.lit(True).alias("_in_train"))
    held = resolved_pair_counts(inputs.listens_test(spark, data_dir), index)
    j = held.join(train, ["user_id", "reindex_int"], "left")
    in_train = F.coalesce(F.col("_in_train"), F.lit(False))
    return j.agg(
        F.count(F.lit(1)).alias("n_heldout_pairs"),
        F.count_if(in_train).alias("n_pairs_in_train"),
        F.coalesce(F.sum("num_listens"), F.lit(0)).cast("long").alias("n_heldout_rows"),
        F.coalesce(F.sum(F.when(in_train, F.col("num_listens"))), F.lit(0)).cast("long")
        .alias("n_rows_in_train"))


def write_split(spark: SparkSession, listens_path: str, train_path: str, validation_path: str,
                fraction: float = 0.8, seed: int = SPLIT_SEED, per_user: bool = True,
                mode: str = "errorifexists") -> DataFrame:
    """Split a listen log and write both sides; returns rows per side.

    The labelled table is checkpointed once, so both writes and the counts read the same
    assignment without recomputing it.
    """
    raw = read_listens(spark, listens_path)
    labelled = checkpoint(spl.split_per_user(raw, fraction, seed) if per_user
                          else spl.split_random(raw, fraction, seed))
    cols = [c for c in labelled.columns if c != "is_train"]
    write_table(labelled.where(F.col("is_train")).select(*cols), train_path, mode)
    write_table(labelled.where(~F.col("is_train")).select(*cols), validation_path, mode)
    return labelled.groupBy("is_train").agg(F.count(F.lit(1)).alias("n_rows"))
