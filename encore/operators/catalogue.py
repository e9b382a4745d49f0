"""Track identity: canonical ids, the global track index and catalogue checks.

A catalogue row is keyed by the submitted ``recording_msid``. When a curated
``recording_mbid`` exists it wins, so several msids can resolve to one ``track_id``; the
track index ``reindex_int`` ranks the track ids, so they share one index too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import canonical_track_id
from encore.operators.ranking import dense_key_ids, key_ranks
from encore.session import checkpoint

MSID = "recording_msid"
MBID = "recording_mbid"


def index_catalogue(tracks: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every catalogue row plus ``track_id`` and ``reindex_int``.

    ``track_id`` = mbid if not null, else msid. ``reindex_int`` = 1 + the number of rows
    whose track_id sorts strictly before this row's (byte order): equal ids share an index
    and the index has gaps. Repeated rows are kept.
    """
    with_id = tracks.withColumn("track_id", canonical_track_id(MBID, MSID))
    ranks = key_ranks(with_id, "track_id", "reindex_int", partitions)
    return (with_id.join(ranks, "track_id", "inner")
            .select(*tracks.columns, "track_id", "reindex_int"))


def index_columns(index: DataFrame) -> DataFrame:
    """The three columns later joins need from the training index."""
    return index.select(MSID, "track_id", "reindex_int")


def reindex_catalogue(snapshot: DataFrame, index: DataFrame) -> DataFrame:
    """Map a later catalogue snapshot onto the training index.

    Inner join on exact msid: unseen msids vanish, and a snapshot row whose msid has k
    training rows gives k rows. The snapshot's names and mbid are not carried, so an mbid
    that changed later does not change the index.
    """
    return snapshot.select(MSID).join(index_columns(index), MSID, "inner")


def refresh_index(index: DataFrame, snapshot: DataFrame) -> DataFrame:
    """``index`` with the new msids of a later snapshot, and no number changed.

    One row per distinct (recording_msid, track_id) with reindex_int and is_new. Known msids keep
    their rows whatever the snapshot says of them. A track_id that the index lacks gets the next
    free number, in byte order. Refreshing the result with the same snapshot adds nothing.
    """
    marked = index if "is_new" in index.columns else index.withColumn("is_new", F.lit(False))
    known = checkpoint(marked.select(MSID, "track_id", "reindex_int", "is_new").distinct())
    added = checkpoint(snapshot.select(MSID, canonical_track_id(MBID, MSID).alias("track_id")).distinct()
                       .join(known, MSID, "left_anti"))
    numbers = known.select("track_id", "reindex_int").distinct()
    last = known.agg(F.coalesce(F.max("reindex_int"), F.lit(0))).first()[0]
    fresh = dense_key_ids(added.join(numbers, "track_id", "left_anti"), "track_id", "reindex_int")
    numbers = numbers.unionByName(fresh.withColumn("reindex_int", F.col("reindex_int") + F.lit(last + 1)))
    return known.unionByName(added.join(numbers, "track_id").withColumn("is_new", F.lit(True)))


def catalogue_coverage(snapshot: DataFrame, index: DataFrame) -> DataFrame:
    """Classify each snapshot msid as 'known', 'changed' or 'new' against the index.

    new_track_id is the snapshot's own canonical id (smallest if the msid repeats);
    'known' means every training row of the msid has that same track id. use_id is the
    training id for known msids and the snapshot's id otherwise.
    """
    new = (snapshot.groupBy(MSID)
           .agg(F.min(canonical_track_id(MBID, MSID)).alias("new_track_id")))
    old = (index.groupBy(MSID)
           .agg(F.min("track_id").alias("train_track_id"),
                F.max("track_id").alias("_max_train_id"),
                F.min("reindex_int").alias("reindex_int")))
    joined = new.join(old, MSID, "left")
    status = (F.when(F.col("train_track_id").isNull(), F.lit("new"))
              .when((F.col("train_track_id") == F.col("new_track_id"))
                    & (F.col("_max_train_id") == F.col("new_track_id")), F.lit("known"))
              .otherwise(F.lit("changed")))
    return joined.select(
        MSID, status.alias("status"), "new_track_id", "train_track_id", "reindex_int",
        F.when(status == "known", F.col("train_track_id"))
        .otherwise(F.col("new_track_id")).alias("use_id"))


def duplicate_catalogue_keys(tracks: DataFrame) -> DataFrame:
    """msids on two or more catalogue rows, with their row, variant and track-id counts.

    Variants compare (artist_name, track_name, recording_mbid) exactly, null equal to null.
    """
    variants = (tracks.groupBy(MSID, "artist_name", "track_name", MBID)
                .agg(F.count(F.lit(1)).alias("_rows")))
    return (variants.groupBy(MSID)
            .agg(F.sum("_rows").cast("long").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_variants"),
                 F.count_distinct(canonical_track_id(MBID, MSID)).alias("n_track_ids"))
            .where(F.col("n_rows") >= 2))


def shared_track_ids(index: DataFrame) -> DataFrame:
    """Track ids that merge two or more distinct msids, with the sorted msid list."""
    pairs = index.select("track_id", "reindex_int", MSID).distinct()
    return (pairs.groupBy("track_id")
            .agg(F.min("reindex_int").alias("reindex_int"),
                 F.count(F.lit(1)).alias("n_msids"),
                 F.sort_array(F.collect_list(MSID)).alias("msids"))
            .where(F.col("n_msids") >= 2))


def attach_index(listens: DataFrame, index: DataFrame, with_names: bool = True) -> DataFrame:
    """Attach catalogue columns and the track index to each listen.

    Inner join on exact msid: unknown or NULL msids vanish, and a repeated catalogue key
    repeats the listen once per catalogue row.
    """
    right = index if with_names else index_columns(index)
    return listens.join(right, MSID, "inner").select(
        *listens.columns, *[c for c in right.columns if c != MSID])


def unknown_track_listens(listens: DataFrame, tracks: DataFrame) -> DataFrame:
    """Listen counts of msids that no catalogue row holds (NULL msid included).

    Listens are first aggregated per msid, so the catalogue check is a join of distinct
    msids rather than of every listen.
    """
    per_msid = (listens.groupBy(MSID)
                .agg(F.count(F.lit(1)).alias("n_listens"),
                     F.count_distinct("user_id").alias("n_users")))
    known = tracks.select(MSID).distinct()
    return per_msid.join(known, MSID, "left_anti")
