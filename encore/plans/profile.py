"""Profiling and preparation jobs over the raw listen logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import profile as prof
from encore.plans import inputs
from encore.session import checkpoint

LISTEN_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS n_rows FROM listens"

LISTEN_PROFILE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS n_null_user,
       CAST(count(*) FILTER (WHERE recording_msid IS NULL) AS BIGINT) AS n_null_msid,
       CAST(count(DISTINCT user_id) AS BIGINT) AS n_users,
       CAST(count(DISTINCT recording_msid) AS BIGINT) AS n_msids,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, recording_msid,
            listened_at, submitted_at FROM listens)) AS BIGINT) AS n_repeat_rows,
       CAST(count(*) FILTER (WHERE recording_msid IS NOT NULL AND recording_msid NOT IN
            (SELECT recording_msid FROM tracks)) AS BIGINT) AS n_unknown_msid,
       min(listened_at) AS min_listened_at, max(listened_at) AS max_listened_at
FROM listens
"""

FILTERED_LISTENS_SQL = """
WITH c AS (SELECT recording_msid, count(user_id) AS num_interactions FROM listens
           WHERE recording_msid IS NOT NULL GROUP BY recording_msid)
SELECT l.user_id, l.recording_msid, l.listened_at, l.submitted_at,
       CAST(c.num_interactions AS BIGINT) AS num_interactions
FROM listens l JOIN c ON l.recording_msid = c.recording_msid
WHERE c.num_interactions > 3
"""

ITEM_LISTENER_STATS_SQL = """
SELECT recording_msid, CAST(count(user_id) AS BIGINT) AS num_listens,
       CAST(count(DISTINCT user_id) AS BIGINT) AS num_unique_users
FROM listens GROUP BY recording_msid
"""

ITEM_COUNT_SUMMARY_SQL = """
WITH c AS (SELECT recording_msid, count(user_id) AS n FROM listens
           WHERE recording_msid IS NOT NULL GROUP BY recording_msid)
SELECT CAST(count(*) AS BIGINT) AS n_items, avg(n) AS mean_listens,
       CAST(min(n) AS BIGINT) AS min_listens, CAST(max(n) AS BIGINT) AS max_listens FROM c
"""

TOP_TRACKS_BY_PLAYS_SQL = """
WITH c AS (SELECT recording_msid, count(user_id) AS num_listens FROM listens
           WHERE recording_msid IS NOT NULL GROUP BY recording_msid)
SELECT CAST(row_number() OVER (ORDER BY num_listens DESC, recording_msid) AS INTEGER) AS rank,
       recording_msid, CAST(num_listens AS BIGINT) AS num_listens
FROM c ORDER BY num_listens DESC, recording_msid LIMIT 100
"""

USER_ACTIVITY_STATS_SQL = """
SELECT user_id, CAST(count(*) AS BIGINT) AS n_listens,
       CAST(count(DISTINCT recording_msid) AS BIGINT) AS n_msids,
       min(listened_at) AS first_listened_at, max(listened_at) AS last_listened_at
FROM listens WHERE user_id IS NOT NULL GROUP BY user_id
"""

COLD_START_USERS_SQL = """
WITH h AS (SELECT user_id, count(*) AS n FROM listens_test WHERE user_id IS NOT NULL GROUP BY user_id),
t AS (SELECT user_id, count(*) AS n FROM listens WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT h.user_id, CAST(h.n AS BIGINT) AS n_heldout, CAST(coalesce(t.n, 0) AS BIGINT) AS n_train,
       coalesce(t.n, 0) = 0 AS is_cold
FROM h LEFT JOIN t ON h.user_id = t.user_id
"""

CLEANED_LISTENS_SQL = """
WITH r AS (
  SELECT user_id, recording_msid, listened_at, submitted_at,
         CASE WHEN user_id IS NULL THEN 'null_user'
              WHEN recording_msid IS NULL THEN 'null_msid'
              WHEN NOT regexp_full_match(recording_msid,
                   '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
                   THEN 'malformed_msid' END AS reason
  FROM listens)
SELECT user_id, recording_msid, listened_at, submitted_at, reason,
       CASE WHEN reason IS NULL THEN row_number() OVER (
            PARTITION BY user_id, recording_msid, listened_at, submitted_at, reason IS NULL) > 1
       END AS is_repeat
FROM r
"""


LATE_LISTEN_PROFILE_SQL = """
WITH c AS (
  SELECT user_id, epoch_us(submitted_at) - epoch_us(listened_at) AS d,
         CASE WHEN listened_at < TIMESTAMPTZ '2000-01-01 00:00:00+00' THEN 'clock_reset'
              WHEN epoch_us(submitted_at) - epoch_us(listened_at) >= 86400000000 THEN 'late'
              WHEN epoch_us(submitted_at) - epoch_us(listened_at) < 0 THEN 'early'
              ELSE 'on_time' END AS arrival
  FROM listens)
SELECT arrival, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT user_id) AS BIGINT) AS n_users,
       min(d) / 86400000000.0 AS min_delay_days, max(d) / 86400000000.0 AS max_delay_days
FROM c GROUP BY arrival
"""

RESUBMITTED_LISTENS_SQL = """
SELECT user_id, recording_msid, listened_at, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT submitted_at) AS BIGINT) AS n_submissions,
       min(submitted_at) AS first_submitted_at, max(submitted_at) AS last_submitted_at
FROM listens WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL
GROUP BY user_id, recording_msid, listened_at HAVING count(DISTINCT submitted_at) > 1
"""


def late_listen_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training listens by arrival class: on time, late, early or with a reset clock."""
    return prof.late_listen_profile(inputs.listens(spark, data_dir))


def resubmitted_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training listens that a client submitted more than once at different times."""
    return prof.resubmitted_listens(inputs.listens(spark, data_dir))


LISTEN_CONCENTRATION_SQL = """
WITH c AS (SELECT recording_msid, count(user_id) AS n FROM listens
           WHERE recording_msid IS NOT NULL GROUP BY recording_msid),
r AS (SELECT n, row_number() OVER (ORDER BY n DESC, recording_msid) AS pos,
             count(*) OVER () AS n_items, sum(n) OVER () AS total FROM c),
g AS (SELECT unnest([0.01, 0.05, 0.1, 0.2, 0.5]) AS top_fraction)
SELECT CAST(g.top_fraction AS DOUBLE) AS top_fraction,
       CAST(ceil(g.top_fraction * max(r.n_items)) AS BIGINT) AS n_top_items,
       CAST(sum(r.n) FILTER (WHERE r.pos <= ceil(g.top_fraction * r.n_items)) AS DOUBLE)
           / max(r.total) AS listen_share
FROM g, r GROUP BY g.top_fraction
"""


def listen_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How concentrated listening is: the listen share of the top 1-50% of msids."""
    return prof.listen_concentration(inputs.listens(spark, data_dir))


def count_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the listen table exactly as read."""
    return prof.row_count(inputs.listens(spark, data_dir))


def listen_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, missing keys, repeats, distinct users and msids, misses and time range."""
    return prof.listen_profile(inputs.listens(spark, data_dir), inputs.tracks(spark, data_dir))


def clean_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw listen with its rejection reason and repeat mark."""
    return prof.clean_listens(inputs.listens(spark, data_dir))


def write_clean_listens(spark: SparkSession, listens_path: str, clean_path: str,
                        quarantine_path: str, mode: str = "errorifexists") -> DataFrame:
    """Validate a raw listen log and write the clean table and the quarantine.

    The labelled log is checkpointed once so both outputs and the returned per-outcome
    counts come from one evaluation.
    """
    from encore.sources import read_listens, write_table
    labelled = checkpoint(prof.clean_listens(read_listens(spark, listens_path)))
    clean = labelled.where(F.col("reason").isNull() & ~F.col("is_repeat"))
    write_table(clean.select(*prof.LISTEN_COLUMNS), clean_path, mode)
    write_table(labelled.where(F.col("reason").isNotNull())
                .select(*prof.LISTEN_COLUMNS, "reason"), quarantine_path, mode)
    return prof.reason_counts(labelled)


def filter_rare_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listens of msids with more than three listens, with num_interactions."""
    return prof.filter_min_support(inputs.listens(spark, data_dir), 3)


def item_listener_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listens and exact distinct listeners per msid."""
    return prof.item_listener_stats(inputs.listens(spark, data_dir))


def item_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, minimum and maximum listens per msid."""
    return prof.item_count_summary(inputs.listens(spark, data_dir))


def top_tracks_by_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most-played msids with play counts."""
    return prof.top_by_listens(inputs.listens(spark, data_dir), 100)


def user_activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: listens, distinct msids, first and last listen."""
    return prof.user_activity_stats(inputs.listens(spark, data_dir))


def cold_start_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out users with their training and held-out row counts and a cold flag."""
    return prof.cold_start_users(inputs.listens(spark, data_dir),
                                 inputs.listens_test(spark, data_dir))


USER_ACTIVITY_BUCKETS_SQL = """
SELECT CAST(length(bin(n)) - 1 AS INTEGER) AS bucket, count(*) AS n_users, CAST(sum(n) AS BIGINT) AS n_listens,
       min(n) AS min_listens, max(n) AS max_listens
FROM (SELECT count(*) AS n FROM listens WHERE user_id IS NOT NULL GROUP BY user_id) GROUP BY bucket
"""


def user_activity_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and their listens by activity; bucket b holds users with 2^b to 2^(b+1) - 1 listens."""
    per_user = (inputs.listens(spark, data_dir).where("user_id IS NOT NULL").groupBy("user_id")
                .agg(F.count("*").alias("n")))
    # The number of binary digits is exact where a logarithm could round.
    return per_user.groupBy((F.length(F.bin("n")) - 1).alias("bucket")).agg(
        F.count("*").alias("n_users"), F.sum("n").alias("n_listens"), F.min("n").alias("min_listens"),
        F.max("n").alias("max_listens"))
