"""From raw listens and a catalogue to the tables that every model job reads."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.catalogue import attach_index, index_catalogue
from encore.operators.profile import filter_min_support
from encore.operators.ratings import MSID, USER, build_ratings
from encore.operators.splits import split_per_user
from encore.plans import inputs
from encore.session import new_work_dir
from encore.sources.store import StageStore

log = logging.getLogger(__name__)


def prepare(listens: DataFrame, tracks: DataFrame, folder: str, more_than: int = 3,
            fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """Filter rare tracks, split each user's listens, index both sides and rate the training
    side. Returns one row per side with its row counts.

    Written below ``folder``, each in a stage of its own: ``row_counts`` (before and after the
    filter), ``catalogue_index``, ``split``, ``train_ratings`` and ``validation_listens``. A run
    that stopped goes on with the first unfinished stage, and a finished one is read again, so
    use a new folder for new input. Empty tables give two rows of zeros.
    """
    store = StageStore(listens.sparkSession, folder)
    frequent = filter_min_support(listens, more_than).select(*listens.columns)
    total = F.count(F.lit(1))
    counts = store.stage("row_counts", lambda: listens.agg(total.alias("n_before")).join(
        frequent.agg(total.alias("n_after")))).first()
    log.info("listens before the filter: %d, after: %d", counts.n_before, counts.n_after)
    index = store.stage("catalogue_index", lambda: index_catalogue(tracks))
    split = store.stage("split", lambda: split_per_user(frequent, fraction, seed))
    side = lambda train: split.where(F.col("is_train") == train).drop("is_train")
    ratings = store.stage("train_ratings", lambda: build_ratings(side(True), index))
    store.stage("validation_listens", lambda: attach_index(side(False), index))

    # Counted from (side, user) and (side, msid) totals: the joined rows need not exist again.
    users = split.groupBy("is_train", USER).agg(total.alias("n")).groupBy("is_train").agg(
        F.sum("n").alias("n_listens"), total.alias("n_users"))
    indexed = (split.groupBy("is_train", MSID).agg(total.alias("n"))
               .join(index.groupBy(MSID).agg(total.alias("copies")), MSID)
               .groupBy("is_train").agg(F.sum(F.col("n") * F.col("copies")).alias("n_indexed_listens")))
    rated = ratings.agg(total.alias("n_ratings")).withColumn("is_train", F.lit(True))
    sides = listens.sparkSession.range(2).select(
        (F.col("id") == 0).alias("is_train"), F.when(F.col("id") == 0, "train").otherwise("validation").alias("side"))
    known = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return (sides.join(users, "is_train", "left").join(indexed, "is_train", "left").join(rated, "is_train", "left")
            .select("side", known("n_listens"), known("n_users"), known("n_indexed_listens"), "n_ratings"))


def prepare_model_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole preparation of the training log, with the row counts of both sides."""
    return prepare(inputs.listens(spark, data_dir), inputs.tracks(spark, data_dir), new_work_dir(spark, "model-data"))
