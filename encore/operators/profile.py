"""Listen-log profiling, validation and support filters.

Aggregates are written so Spark can combine partial results before any shuffle: a hit
track or a heavy listener then costs one partial row per task, not one task's worth of
rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import is_wellformed_msid

MSID = "recording_msid"
USER = "user_id"
LISTEN_COLUMNS = ["user_id", "recording_msid", "listened_at", "submitted_at"]


def merge_single_rows(frames: list[DataFrame]) -> DataFrame:
    """Combine one-row aggregates with disjoint columns into one row, without a join."""
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    columns = []
    for frame in frames:
        columns.extend(frame.columns)
    return stacked.agg(*[F.max(c).alias(c) for c in columns])


def row_count(df: DataFrame) -> DataFrame:
    """Exactly one row with ``n_rows``, every row counted (nulls and repeats too)."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def item_listen_counts(listens: DataFrame) -> DataFrame:
    """Per msid (NULL msid its own group): listens with a non-null user."""
    return listens.groupBy(MSID).agg(F.count(USER).alias("num_listens"))


def item_listener_stats(listens: DataFrame) -> DataFrame:
    """Per msid: listens with a non-null user and exact distinct non-null listeners.

    Spark plans the distinct count by first grouping on (msid, user), so a hit track's
    listeners are spread over many tasks before the per-msid step.
    """
    return (listens.groupBy(MSID)
            .agg(F.count(USER).alias("num_listens"),
                 F.count_distinct(USER).alias("num_unique_users")))


def item_count_summary(listens: DataFrame) -> DataFrame:
    """Mean, minimum and maximum listens per non-null msid, plus the number of msids."""
    counts = item_listen_counts(listens.where(F.col(MSID).isNotNull()))
    return counts.agg(F.count(F.lit(1)).alias("n_items"),
                      F.avg("num_listens").alias("mean_listens"),
                      F.min("num_listens").alias("min_listens"),
                      F.max("num_listens").alias("max_listens"))


def top_by_listens(listens: DataFrame, k: int = 100) -> DataFrame:
    """The k most-played non-null msids: rank, msid, num_listens (ties by msid)."""
    counts = item_listen_counts(listens.where(F.col(MSID).isNotNull()))
    return ranked_top(counts, [F.col("num_listens").desc(), F.col(MSID).asc()], k,
                      [F.col(MSID), F.col("num_listens")])


def ranked_top(df: DataFrame, order: list, k: int, columns: list) -> DataFrame:
    """First ``k`` rows of ``df`` in ``order`` with ``rank`` 1..k.

    ``orderBy().limit()`` runs as a per-task top-k followed by a merge of at most
    k rows per task; the rank is then numbered over those k rows only.
    """
    from pyspark.sql import Window
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *columns)


def filter_min_support(listens: DataFrame, more_than: int = 3) -> DataFrame:
    """Listens of msids with more than ``more_than`` listens (non-null users counted).

    Adds ``num_interactions``. The counts are aggregated first and joined back on msid;
    adaptive execution splits the hit track's partition if it is skewed.
    """
    counts = (listens.where(F.col(MSID).isNotNull()).groupBy(MSID)
              .agg(F.count(USER).alias("num_interactions"))
              .where(F.col("num_interactions") > more_than))
    return listens.join(counts, MSID, "inner").select(*listens.columns, "num_interactions")


def user_activity_stats(listens: DataFrame) -> DataFrame:
    """Per non-null user: listens, distinct msids, first and last listen time."""
    return (listens.where(F.col(USER).isNotNull()).groupBy(USER)
            .agg(F.count(F.lit(1)).alias("n_listens"),
                 F.count_distinct(MSID).alias("n_msids"),
                 F.min("listened_at").alias("first_listened_at"),
                 F.max("listened_at").alias("last_listened_at")))


def cold_start_users(train: DataFrame, heldout: DataFrame) -> DataFrame:
    """Per held-out user: held-out rows, training rows and whether the user is cold."""
    held = (heldout.where(F.col(USER).isNotNull()).groupBy(USER)
            .agg(F.count(F.lit(1)).alias("n_heldout")))
    seen = (train.where(F.col(USER).isNotNull()).groupBy(USER)
            .agg(F.count(F.lit(1)).alias("n_train")))
    return (held.join(seen, USER, "left")
            .select(USER, "n_heldout",
                    F.coalesce(F.col("n_train"), F.lit(0)).cast("long").alias("n_train"))
            .withColumn("is_cold", F.col("n_train") == 0))


def listen_profile(listens: DataFrame, tracks: DataFrame) -> DataFrame:
    """One row of volume, missing keys, repeats, distinct counts, misses and time range.

    Each distinct count is its own aggregation, so Spark does not have to expand every
    row once per distinct column. The per-msid aggregate also carries the row, null and
    time-range totals, and the catalogue check runs on its distinct msids.
    """
    per_msid = (listens.groupBy(MSID)
                .agg(F.count(F.lit(1)).alias("_rows"),
                     F.count_if(F.col(USER).isNull()).alias("_null_user"),
                     F.min("listened_at").alias("_min_at"),
                     F.max("listened_at").alias("_max_at")))
    basics = per_msid.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum("_null_user"), F.lit(0)).cast("long").alias("n_null_user"),
        F.coalesce(F.sum(F.when(F.col(MSID).isNull(), F.col("_rows"))), F.lit(0)).cast("long")
        .alias("n_null_msid"),
        F.count(MSID).alias("n_msids"),
        F.min("_min_at").alias("min_listened_at"),
        F.max("_max_at").alias("max_listened_at"))
    users = (listens.where(F.col(USER).isNotNull()).select(USER).distinct()
             .agg(F.count(F.lit(1)).alias("n_users")))
    unknown = (per_msid.where(F.col(MSID).isNotNull())
               .join(tracks.select(MSID).distinct(), MSID, "left_anti")
               .agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("n_unknown_msid")))
    distinct_rows = (listens.select(*LISTEN_COLUMNS).distinct()
                     .agg(F.count(F.lit(1)).alias("_distinct_rows")))
    merged = merge_single_rows([basics, users, unknown, distinct_rows])
    return merged.select(
        "n_rows", "n_null_user", "n_null_msid", "n_users", "n_msids",
        (F.col("n_rows") - F.col("_distinct_rows")).alias("n_repeat_rows"),
        "n_unknown_msid", "min_listened_at", "max_listened_at")


def rejection_reason(user=USER, msid=MSID):
    """Why a raw listen is rejected, or NULL when it is accepted."""
    return (F.when(F.col(user).isNull(), F.lit("null_user"))
            .when(F.col(msid).isNull(), F.lit("null_msid"))
            .when(~is_wellformed_msid(msid), F.lit("malformed_msid")))


def clean_listens(listens: DataFrame) -> DataFrame:
    """Every raw listen with ``reason`` (NULL if accepted) and ``is_repeat``.

    Among accepted rows equal in all four columns exactly one has is_repeat false.
    Rather than a window over each group of identical rows (one task would hold a listen
    resubmitted a billion times), each row gets a unique id at the scan, the smallest id
    per group is found by a partially-combined aggregate, and only repeated groups are
    joined back; adaptive execution splits a skewed join partition.
    """
    tagged = (listens.select(*LISTEN_COLUMNS)
              .withColumn("reason", rejection_reason())
              .withColumn("_row", F.monotonically_increasing_id()))
    repeated = (tagged.where(F.col("reason").isNull()).groupBy(*LISTEN_COLUMNS)
                .agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_copies"))
                .where(F.col("_copies") > 1).drop("_copies"))
    # The reason depends only on the four columns, so a rejected row never matches a group
    # of accepted rows; one left join marks every row.
    a, r = tagged.alias("a"), repeated.alias("r")
    same_row = reduce(lambda x, y: x & y,
                      [F.col(f"a.{c}").eqNullSafe(F.col(f"r.{c}")) for c in LISTEN_COLUMNS])
    marked = a.join(r, same_row, "left").select(
        *[F.col(f"a.{c}") for c in LISTEN_COLUMNS], F.col("a.reason"),
        F.when(F.col("a.reason").isNull(),
               F.col("r._first").isNotNull() & (F.col("a._row") != F.col("r._first")))
        .alias("is_repeat"))
    return marked


def reason_counts(cleaned: DataFrame) -> DataFrame:
    """Rows per outcome of ``clean_listens``: each rejection reason, 'repeat' and 'clean'."""
    outcome = (F.when(F.col("reason").isNotNull(), F.col("reason"))
               .when(F.col("is_repeat"), F.lit("repeat")).otherwise(F.lit("clean")))
    return cleaned.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n_rows"))


def arrival_delay_class(listened="listened_at", submitted="submitted_at", late_after_days: int = 1,
                        reset_before: str = "2000-01-01"):
    """'clock_reset' when the client clock reported a time before ``reset_before``,
    'late' when the listen reached the service ``late_after_days`` or more after it was
    played, 'early' when it claims to be played after submission, else 'on_time'."""
    delay = F.unix_micros(F.col(submitted)) - F.unix_micros(F.col(listened))
    return (F.when(F.col(listened) < F.lit(reset_before).cast("timestamp"), F.lit("clock_reset"))
            .when(delay >= late_after_days * 86_400_000_000, F.lit("late"))
            .when(delay < 0, F.lit("early"))
            .otherwise(F.lit("on_time")))


def late_listen_profile(listens: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Rows, users and delay range per arrival class (see ``arrival_delay_class``).

    Late rows change which period a listen counts in when logs are cut by submission
    time, and reset clocks poison any listened_at ordering; both are worth watching.
    """
    delay_days = ((F.unix_micros("submitted_at") - F.unix_micros("listened_at"))
                  / F.lit(86_400_000_000.0))
    return (listens.withColumn("arrival", arrival_delay_class(late_after_days=late_after_days))
            .groupBy("arrival")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(USER).alias("n_users"),
                 F.min(delay_days).alias("min_delay_days"),
                 F.max(delay_days).alias("max_delay_days")))


def resubmitted_listens(listens: DataFrame) -> DataFrame:
    """Listens (user, msid, listened_at) that reached the service more than once with
    different submission times: the copies a client re-sent later.

    Exact repeats (same submitted_at) are counted in ``n_rows`` but are not separate
    submissions. Rows with a NULL user or msid are ignored.
    """
    keyed = listens.where(F.col(USER).isNotNull() & F.col(MSID).isNotNull())
    return (keyed.groupBy(USER, MSID, "listened_at")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("submitted_at").alias("n_submissions"),
                 F.min("submitted_at").alias("first_submitted_at"),
                 F.max("submitted_at").alias("last_submitted_at"))
            .where(F.col("n_submissions") > 1))


def project_columns(df: DataFrame, keep: list[str] | None = None,
                    drop: list[str] | None = None) -> DataFrame:
    """Keep only ``keep`` (in that order) and/or drop ``drop``; names are checked first."""
    missing = [c for c in (keep or []) + (drop or []) if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    out = df.select(*keep) if keep else df
    return out.drop(*drop) if drop else out


def drop_null_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows whose given columns are all non-null (NaN is not tested)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def listen_concentration(listens: DataFrame, fractions=(0.01, 0.05, 0.1, 0.2, 0.5)) -> DataFrame:
    """Share of listens held by the most-played ``fraction`` of msids, per fraction.

    Per non-null msid n = listens with a non-null user; the top ceil(fraction * n_items)
    msids by n hold ``listen_share`` of all such listens. The share depends only on the
    multiset of counts, so it is read off a histogram of counts (how many msids were
    played exactly n times): its rows are distinct count values, at most about
    sqrt(2 * listens) of them, so its cumulative window stays small at any scale.
    """
    counts = (listens.where(F.col(MSID).isNotNull()).groupBy(MSID)
              .agg(F.count(USER).alias("n")))
    hist = counts.groupBy("n").agg(F.count(F.lit(1)).alias("items"))
    from pyspark.sql import Window
    down = Window.orderBy(F.col("n").desc()).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    hist = (hist.withColumn("_cum_items", F.sum("items").over(down))
            .withColumn("_cum_listens", F.sum(F.col("n") * F.col("items")).over(down))
            .withColumn("_n_items", F.sum("items").over(everything))
            .withColumn("_total", F.sum(F.col("n") * F.col("items")).over(everything)))
    grid = F.explode(F.array(*[F.lit(float(f)) for f in fractions])).alias("top_fraction")
    top = F.ceil(F.col("top_fraction") * F.col("_n_items")).cast("long")
    before_items = F.col("_cum_items") - F.col("items")
    before_listens = F.col("_cum_listens") - F.col("n") * F.col("items")
    return (hist.select("*", grid).withColumn("n_top_items", top)
            .where((before_items < F.col("n_top_items")) & (F.col("n_top_items") <= F.col("_cum_items")))
            .select("top_fraction", "n_top_items",
                    F.try_divide((before_listens + (F.col("n_top_items") - before_items) * F.col("n"))
                                 .cast("double"), F.col("_total").cast("double")).alias("listen_share")))
