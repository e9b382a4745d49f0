"""Incremental jobs over a listen log that arrives as files.

Sources are Parquet file streams with a declared schema; each job keeps its Structured
Streaming checkpoint under its output folder, so a restart resumes from the last
committed batch. Outputs are either file sinks (exactly-once through the sink's commit
log) or versioned tables written by ``foreachBatch`` through ``StageStore``: a batch
whose version was already committed is skipped on replay, so nothing is lost or written
twice.

Running state stays in Spark's distributed state store (counts per msid, first-seen
(msid, user) pairs); no key's state is gathered in one place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions import utc_date
from encore.operators.catalogue import index_catalogue
from encore.operators.profile import LISTEN_COLUMNS, ranked_top, rejection_reason
from encore.operators.ratings import ratings_from_pairs
from encore.sources import LISTENS_SCHEMA, StageStore, read_tracks
from encore.sources.store import _fs_and_path, path_exists
from encore.session import checkpoint

MSID = "recording_msid"
USER = "user_id"
ITEM = "reindex_int"
# Declared, because a batch without resolvable listens commits a table without files.
PAIRS_SCHEMA = f"{USER} bigint, {ITEM} int, num_listens bigint, _ub int"


def listen_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of listens from a folder of Parquet files (or one file)."""
    reader = spark.readStream.schema(LISTENS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    fs, hpath = _fs_and_path(spark, source)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        reader = reader.option("pathGlobFilter", hpath.getName())
        source = hpath.getParent().toString()
    return reader.parquet(source)


def _run(writer, available_now: bool):
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def _append_new(spark: SparkSession, path: str):
    """foreachBatch body: append the rows of a batch that the table at ``path`` does not hold yet.

    Exact repeats share submitted_at, so a batch is compared with the stored rows of its own days
    only. However late a row arrives, it is kept. A batch that is repeated after a failure finds
    what it had written and adds the rest.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        day = F.coalesce(utc_date("submitted_at"), F.lit("1970-01-01").cast("date"))
        new = checkpoint(batch.select(*LISTEN_COLUMNS).dropDuplicates().withColumn("day", day))
        if path_exists(spark, path):
            days = [row["day"] for row in new.select("day").distinct().collect()]  # calendar days
            stored = _read_clean(spark, path).where(F.col("day").isin(days)).alias("stored")
            same = [F.col(f"new.{name}").eqNullSafe(F.col(f"stored.{name}")) for name in ["day", *LISTEN_COLUMNS]]
            new = new.alias("new").join(stored, same, "left_anti")
        new.write.mode("append").partitionBy("day").parquet(path)
    return handle


def _read_clean(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(T.StructType([*LISTENS_SCHEMA.fields, T.StructField("day", T.DateType())])).parquet(path)


def ingest_listens(spark: SparkSession, source: str, out_root: str,
                   max_files_per_trigger: int | None = None, available_now: bool = True):
    """Validate arriving listens, quarantine rejects and append each distinct clean row once.

    Returns the two streaming queries (clean, quarantine); outputs are ``<out_root>/clean``, by
    day of submission, and ``<out_root>/quarantine``.
    """
    stream = listen_stream(spark, source, max_files_per_trigger).withColumn("reason", rejection_reason())
    q_clean = _run(stream.where(F.col("reason").isNull()).writeStream
                   .option("checkpointLocation", f"{out_root}/_checkpoints/clean")
                   .foreachBatch(_append_new(spark, f"{out_root}/clean")), available_now)
    q_rejected = _run(stream.where(F.col("reason").isNotNull()).writeStream.format("parquet").outputMode("append")
                      .option("checkpointLocation", f"{out_root}/_checkpoints/quarantine")
                      .option("path", f"{out_root}/quarantine"), available_now)
    return q_clean, q_rejected


def read_ingested(spark: SparkSession, out_root: str, side: str = "clean") -> DataFrame:
    """The clean table (or quarantine) written by ``ingest_listens``."""
    if side == "clean":
        if not path_exists(spark, f"{out_root}/clean"):  # nothing has arrived yet
            return spark.createDataFrame([], LISTENS_SCHEMA)
        return _read_clean(spark, f"{out_root}/clean").select(*LISTEN_COLUMNS)
    schema = T.StructType([*LISTENS_SCHEMA.fields, T.StructField("reason", T.StringType())])
    return spark.read.schema(schema).parquet(f"{out_root}/{side}")


def _publish_versions(spark: SparkSession, root: str, transform):
    """foreachBatch body: write ``transform(batch, batch_id)`` as committed version ``batch_id``."""
    store = StageStore(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.stage(f"version-{batch_id:012d}", lambda: transform(batch, batch_id))
    return handle


def latest_version(spark: SparkSession, root: str) -> str | None:
    return StageStore(spark, root).latest("version-")


def _monotone_deltas(spark: SparkSession, root: str, key: str, value: str,
                     compact_every: int):
    """foreachBatch body for update-mode counts that only grow.

    Each batch commits the rows whose count changed. Every ``compact_every`` batches the
    latest value per key is committed as a compaction, so readers combine one compaction
    with at most ``compact_every`` deltas.
    """
    store = StageStore(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = f"{batch_id:012d}"
        store.stage(f"delta-{tag}", lambda: batch.select(key, value))
        if compact_every and (batch_id + 1) % compact_every == 0:
            store.stage(f"compact-{tag}", lambda: _latest_counts(spark, root, key, value, tag))
    return handle


def _latest_counts(spark: SparkSession, root: str, key: str, value: str,
                   upto: str = "~") -> DataFrame | None:
    """Current value per key: the largest committed value (counts only grow)."""
    store = StageStore(spark, root)
    compactions = [(n[len("compact-"):], p) for n, p in store.committed_stages("compact-")
                   if n[len("compact-"):] <= upto]
    base = compactions[-1][0] if compactions else ""
    paths = [p for _, p in compactions[-1:]]
    paths += [p for n, p in store.committed_stages("delta-") if base < n[len("delta-"):] <= upto]
    if not paths:
        return None
    return spark.read.parquet(*paths).groupBy(key).agg(F.max(value).alias(value))


def item_listener_stats_stream(spark: SparkSession, source: str, out_root: str,
                               max_files_per_trigger: int | None = None,
                               available_now: bool = True, compact_every: int = 16):
    """Keep per-msid listens and exact distinct listeners current as listens arrive.

    Two stateful queries share the source: one counts listens per msid, the other keeps
    first-seen (msid, user) pairs in the state store and counts them per msid. Both run in
    update mode, so a batch publishes only the msids whose counts changed; since counts
    only grow, the current table is the largest committed value per msid
    (``read_item_listener_stats``).
    """
    stream = listen_stream(spark, source, max_files_per_trigger)
    listens = stream.groupBy(MSID).agg(F.count(USER).alias("num_listens"))
    listeners = (stream.where(F.col(USER).isNotNull()).dropDuplicates([MSID, USER])
                 .groupBy(MSID).agg(F.count(F.lit(1)).alias("num_unique_users")))
    queries = []
    for name, frame, value in (("listens", listens, "num_listens"),
                               ("listeners", listeners, "num_unique_users")):
        writer = (frame.writeStream.outputMode("update")
                  .option("checkpointLocation", f"{out_root}/_checkpoints/{name}")
                  .foreachBatch(_monotone_deltas(spark, f"{out_root}/{name}", MSID, value,
                                                 compact_every)))
        queries.append(_run(writer, available_now))
    return queries


def read_item_listener_stats(spark: SparkSession, out_root: str) -> DataFrame:
    """Current per-msid listens and distinct listeners."""
    listens = _latest_counts(spark, f"{out_root}/listens", MSID, "num_listens")
    listeners = _latest_counts(spark, f"{out_root}/listeners", MSID, "num_unique_users")
    if listeners is None:
        return listens.select(MSID, "num_listens", F.lit(0).cast("long").alias("num_unique_users"))
    joined = listens.join(listeners, listens[MSID].eqNullSafe(listeners[MSID]), "left")
    return joined.select(listens[MSID], "num_listens",
                         F.coalesce(F.col("num_unique_users"), F.lit(0)).cast("long")
                         .alias("num_unique_users"))


def top_tracks_stream(spark: SparkSession, source: str, out_root: str, k: int = 100,
                      max_files_per_trigger: int | None = None, available_now: bool = True):
    """Maintain the k most-played msids as listens arrive.

    Running counts live in the state store and each batch receives only the msids whose
    count changed (update mode). Counts only grow, so an msid that did not change cannot
    overtake the previous list: the new list is the top k of the previous list and the
    changed msids, and each batch costs the changed msids plus k rows.
    """
    stream = listen_stream(spark, source, max_files_per_trigger)
    counts = (stream.where(F.col(MSID).isNotNull())
              .groupBy(MSID).agg(F.count(USER).alias("num_listens")))
    root = f"{out_root}/top"

    def top(batch: DataFrame, batch_id: int) -> DataFrame:
        candidates = batch.select(MSID, "num_listens")
        previous = [p for n, p in StageStore(spark, root).committed_stages("version-")
                    if n < f"version-{batch_id:012d}"]
        if previous:
            candidates = candidates.unionByName(
                spark.read.parquet(previous[-1]).select(MSID, "num_listens"))
        merged = candidates.groupBy(MSID).agg(F.max("num_listens").alias("num_listens"))
        return ranked_top(merged, [F.col("num_listens").desc(), F.col(MSID).asc()], k,
                          [F.col(MSID), F.col("num_listens")]).coalesce(1)
    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", f"{out_root}/_checkpoints/top")
              .foreachBatch(_publish_versions(spark, root, top)))
    return _run(writer, available_now)


def read_top_tracks(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(latest_version(spark, f"{out_root}/top"))


def ratings_refresh_stream(spark: SparkSession, source: str, tracks_path: str, out_root: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True,
                           user_buckets: int = 64, compact_every: int = 16):
    """Keep the ratings table current, recomputing only users with new resolved listens.

    For each batch: resolve listens through the (static) training index and commit the
    batch's (user, item) counts, partitioned by a hash bucket of the user; gather the
    touched users' counts from the latest compaction and later deltas, reading only the
    touched buckets (partition pruning); recompute those users' ratings and commit them
    with the list of touched users. Every ``compact_every`` batches the deltas are merged
    into a new compaction and the current ratings into a snapshot, so the files that a batch or
    a reader opens stay bounded. A user's current
    ratings are those of the latest batch that touched the user, so rows that stop
    qualifying disappear.
    """
    index = index_catalogue(read_tracks(spark, tracks_path)).select(MSID, ITEM)
    index = checkpoint(index)
    store = StageStore(spark, out_root)
    bucket = F.pmod(F.xxhash64(F.col(USER)), F.lit(user_buckets)).cast("int")

    def read_pairs(path: str) -> DataFrame:
        return spark.read.schema(PAIRS_SCHEMA).option("basePath", path).parquet(path)

    def counts_since(upto: str, buckets=None) -> DataFrame | None:
        """Committed pair counts up to batch tag ``upto``: latest compaction plus later deltas."""
        compactions = [(n[len("compact-"):], p) for n, p in store.committed_stages("compact-")
                       if n[len("compact-"):] <= upto]
        base_tag = compactions[-1][0] if compactions else ""
        paths = [p for _, p in compactions[-1:]]
        paths += [p for n, p in store.committed_stages("pairs-")
                  if base_tag < n[len("pairs-"):] <= upto]
        if not paths:
            return None
        frame = read_pairs(paths[0])
        for path in paths[1:]:
            frame = frame.unionByName(read_pairs(path))
        if buckets is not None:
            frame = frame.where(F.col("_ub").isin(buckets))
        return frame

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = f"{batch_id:012d}"

        def delta_pairs() -> DataFrame:
            return (batch.where(F.col(USER).isNotNull() & F.col(MSID).isNotNull())
                    .groupBy(USER, MSID).agg(F.count(F.lit(1)).alias("_n"))
                    .join(index, MSID, "inner")
                    .groupBy(USER, ITEM).agg(F.sum("_n").cast("long").alias("num_listens"))
                    .withColumn("_ub", bucket).repartition("_ub"))
        store.stage_partitioned(f"pairs-{tag}", delta_pairs, ["_ub"])
        touched = store.stage(f"touched-{tag}", lambda: read_pairs(
            store.committed_path(f"pairs-{tag}")).select(USER).distinct())
        # At most ``user_buckets`` values: read on the driver to prune partitions.
        buckets = [r["_ub"] for r in touched.select(bucket.alias("_ub")).distinct().collect()]

        def recompute() -> DataFrame:
            history = counts_since(tag, buckets).join(touched, USER, "left_semi")
            pairs = history.groupBy(USER, ITEM).agg(F.sum("num_listens").cast("long")
                                                    .alias("num_listens"))
            return ratings_from_pairs(pairs)
        store.stage(f"ratings-{tag}", recompute)
        if compact_every and (batch_id + 1) % compact_every == 0:
            store.stage_partitioned(f"compact-{tag}", lambda: (
                counts_since(tag).groupBy(USER, ITEM, "_ub")
                .agg(F.sum("num_listens").cast("long").alias("num_listens"))
                .repartition("_ub")), ["_ub"])
            store.stage(f"snapshot-{tag}", lambda: _current_ratings(spark, store, tag))

    writer = (listen_stream(spark, source, max_files_per_trigger).writeStream
              .option("checkpointLocation", f"{out_root}/_checkpoints/ratings")
              .foreachBatch(handle))
    return _run(writer, available_now)


def _current_ratings(spark: SparkSession, store: StageStore, upto: str = "~") -> DataFrame:
    """For each user, the rows of the latest batch up to ``upto`` that touched the user: the last
    snapshot, but for users of later batches."""
    snapshots = [(n[len("snapshot-"):], p) for n, p in store.committed_stages("snapshot-") if n[len("snapshot-"):] <= upto]
    since, current = snapshots[-1][0] if snapshots else "", None
    if snapshots:
        current = spark.read.parquet(snapshots[-1][1])

    def later(prefix: str) -> DataFrame | None:
        parts = [spark.read.parquet(path).withColumn("_batch", F.lit(name[len(prefix):]))
                 for name, path in store.committed_stages(prefix) if since < name[len(prefix):] <= upto]
        return reduce(DataFrame.unionByName, parts) if parts else None
    touched, rated = later("touched-"), later("ratings-")
    if touched is not None and rated is not None:
        latest = touched.groupBy(USER).agg(F.max("_batch").alias("_batch"))
        rows = rated.join(latest, [USER, "_batch"]).drop("_batch")
        current = rows if current is None else current.join(latest, USER, "left_anti").unionByName(rows)
    if current is None:
        current = spark.createDataFrame([], "user_id bigint, reindex_int int, num_listens bigint, "
                                            "total_listens bigint, rating double, scaled_rating double")
    return current.select(USER, ITEM, "num_listens", "total_listens", "rating", "scaled_rating")


def read_refreshed_ratings(spark: SparkSession, out_root: str) -> DataFrame:
    """Current ratings of ``ratings_refresh_stream``; reads one snapshot and the batches since."""
    return _current_ratings(spark, StageStore(spark, out_root))
