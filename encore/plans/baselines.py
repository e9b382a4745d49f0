"""Global-list baselines: damped popularity and damped listen ratio, with their metrics.

Every user gets the same top-k list, so evaluation joins held-out label pairs to the
(broadcast, k-bounded) list instead of expanding the list per user. Sweeps over damping
values run as one plan with the grid as a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import aging
from encore.operators import metrics as met
from encore.operators import popularity as pop
from encore.operators.catalogue import index_catalogue
from encore.operators.ratings import build_ratings, resolved_pair_counts
from encore.plans import inputs
from encore.plans.catalogue import INDEXED_CATALOGUE_SQL
from encore.plans.ratings import RATINGS_SQL, USER_ITEM_COUNTS_SQL
from encore.session import checkpoint, new_work_dir
from encore.sources import StageStore, read_listens, read_tracks

USER = "user_id"
ITEM = "reindex_int"
MSID = "recording_msid"
POPULARITY_GRID = (20000, 30000, 40000, 50000, 60000)
LISTEN_RATIO_GRID = (-400, -600, -800)

# ---------------------------------------------------------------- reference SQL

_HELDOUT_PAIRS_SQL = f"""
SELECT DISTINCT l.user_id, i.reindex_int
FROM listens_test l JOIN ({INDEXED_CATALOGUE_SQL}) i ON l.recording_msid = i.recording_msid
WHERE l.user_id IS NOT NULL"""


def _popularity_top_sql(beta: float, k: int = 100) -> str:
    return f"""
    SELECT reindex_int, popularity,
           row_number() OVER (ORDER BY round(popularity, 12) DESC NULLS LAST, reindex_int) AS rank
    FROM (SELECT reindex_int, sum(scaled_rating) / nullif(count(*) + {float(beta)}, 0) AS popularity
          FROM ({RATINGS_SQL}) GROUP BY reindex_int)
    QUALIFY rank <= {k}"""


def _shared_list_metrics_sql(list_sql: str, pairs_sql: str, item: str, k: int = 100) -> str:
    """Per-user AP and precision of one shared list (list_sql: item, rank)."""
    return f"""
    WITH lst AS ({list_sql}), lab AS ({pairs_sql}),
    pop AS (SELECT user_id, count(*) AS n_labels FROM lab GROUP BY user_id),
    hits AS (SELECT lab.user_id, lst.rank,
                    row_number() OVER (PARTITION BY lab.user_id ORDER BY lst.rank) AS hit_no
             FROM lab JOIN lst ON lab.{item} = lst.{item} WHERE lst.rank <= {k}),
    per AS (SELECT user_id, sum(hit_no / rank) AS ps, count(*) AS n_hits FROM hits GROUP BY user_id)
    SELECT pop.user_id, CAST(pop.n_labels AS BIGINT) AS n_labels,
           CAST(coalesce(per.n_hits, 0) AS BIGINT) AS n_hits,
           coalesce(per.ps, 0) / pop.n_labels AS average_precision,
           coalesce(per.n_hits, 0) / {float(k)} AS precision
    FROM pop LEFT JOIN per ON pop.user_id = per.user_id"""


TOP_BY_POPULARITY_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, reindex_int, popularity FROM ({_popularity_top_sql(60000)})
"""

RECOMMEND_POPULAR_TO_USERS_SQL = f"""
SELECT u.user_id, CAST(t.rank AS INTEGER) AS rank, t.reindex_int, t.popularity AS score
FROM (SELECT DISTINCT user_id FROM ({_HELDOUT_PAIRS_SQL})) u, ({_popularity_top_sql(60000)}) t
"""

PER_USER_AVERAGE_PRECISION_SQL = f"""
SELECT user_id, n_labels, n_hits, average_precision
FROM ({_shared_list_metrics_sql(_popularity_top_sql(60000), _HELDOUT_PAIRS_SQL, ITEM)})
"""

EVALUATE_POPULARITY_SQL = f"""
SELECT CAST(60000.0 AS DOUBLE) AS beta, avg(average_precision) AS map, avg(precision) AS precision_at_k,
       CAST(count(*) AS BIGINT) AS n_users
FROM ({_shared_list_metrics_sql(_popularity_top_sql(60000), _HELDOUT_PAIRS_SQL, ITEM)})
"""

TUNE_POPULARITY_SQL = " UNION ALL ".join(
    f"""SELECT CAST({float(b)} AS DOUBLE) AS beta, CAST({i} AS INTEGER) AS grid_position,
    avg(average_precision) AS map
    FROM ({_shared_list_metrics_sql(_popularity_top_sql(b), _HELDOUT_PAIRS_SQL, ITEM)})"""
    for i, b in enumerate(POPULARITY_GRID))

_LISTEN_RATIO_STATS_SQL = """
SELECT recording_msid, count(user_id) AS num_listens, count(DISTINCT user_id) AS num_unique_users
FROM listens GROUP BY recording_msid"""


def _listen_ratio_top_sql(beta: float, k: int = 100) -> str:
    return f"""
    SELECT recording_msid, listen_user_ratio,
           row_number() OVER (ORDER BY listen_user_ratio DESC NULLS LAST, recording_msid) AS rank
    FROM (SELECT recording_msid,
                 num_listens / nullif(num_unique_users + {float(beta)}, 0) AS listen_user_ratio
          FROM ({_LISTEN_RATIO_STATS_SQL}) WHERE recording_msid IS NOT NULL)
    QUALIFY rank <= {k}"""


_HELDOUT_MSID_PAIRS_SQL = """
SELECT DISTINCT user_id, recording_msid FROM listens_test
WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL"""

LISTEN_RATIO_SCORES_SQL = f"""
SELECT recording_msid, CAST(num_listens AS BIGINT) AS num_listens,
       CAST(num_unique_users AS BIGINT) AS num_unique_users,
       num_listens / nullif(num_unique_users + 10.0, 0) AS listen_user_ratio
FROM ({_LISTEN_RATIO_STATS_SQL})
"""

TOP_BY_LISTEN_RATIO_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, recording_msid, listen_user_ratio
FROM ({_listen_ratio_top_sql(10)})
"""

EVALUATE_LISTEN_RATIO_SQL = f"""
SELECT CAST(-500.0 AS DOUBLE) AS beta, avg(average_precision) AS map, CAST(count(*) AS BIGINT) AS n_users
FROM ({_shared_list_metrics_sql(_listen_ratio_top_sql(-500), _HELDOUT_MSID_PAIRS_SQL, MSID)})
"""

TUNE_LISTEN_RATIO_SQL = f"""
WITH r AS ({" UNION ALL ".join(
    f'''SELECT {float(b)} AS beta, {i} AS grid_position, avg(average_precision) AS map
    FROM ({_shared_list_metrics_sql(_listen_ratio_top_sql(b), _HELDOUT_MSID_PAIRS_SQL, MSID)})'''
    for i, b in enumerate(LISTEN_RATIO_GRID))})
SELECT CAST(beta AS DOUBLE) AS beta, CAST(grid_position AS INTEGER) AS grid_position, map,
       row_number() OVER (ORDER BY round(map, 12) DESC NULLS LAST, grid_position) = 1 AS is_best
FROM r
"""


def _standin_metrics_sql(k: int = 100) -> str:
    return f"""
    WITH lst AS (SELECT user_id, reindex_int,
                        row_number() OVER (PARTITION BY user_id
                                           ORDER BY num_listens DESC, reindex_int) AS rank
                 FROM ({USER_ITEM_COUNTS_SQL}) QUALIFY rank <= {k}),
    lab AS ({_HELDOUT_PAIRS_SQL}),
    pop AS (SELECT user_id, count(*) AS n_labels FROM lab GROUP BY user_id),
    hits AS (SELECT lab.user_id, lst.rank,
                    row_number() OVER (PARTITION BY lab.user_id ORDER BY lst.rank) AS hit_no
             FROM lab JOIN lst ON lab.user_id = lst.user_id AND lab.reindex_int = lst.reindex_int),
    per AS (SELECT user_id, sum(hit_no / rank) AS ps, count(*) AS n_hits FROM hits GROUP BY user_id)
    SELECT pop.user_id, coalesce(per.ps, 0) / pop.n_labels AS ap,
           coalesce(per.n_hits, 0) / {float(k)} AS prec
    FROM pop LEFT JOIN per ON pop.user_id = per.user_id"""


MEAN_AVERAGE_PRECISION_SQL = f"""
SELECT avg(ap) AS map, CAST(count(*) AS BIGINT) AS n_users FROM ({_standin_metrics_sql()})
"""

PRECISION_AT_K_SQL = f"""
SELECT avg(prec) AS precision_at_k, 100 AS k, CAST(count(*) AS BIGINT) AS n_users
FROM ({_standin_metrics_sql()})
"""

# Every month's list is built from the whole log before that month.
POPULARITY_AGING_SQL = f"""
WITH log AS (
  SELECT user_id, recording_msid, CAST(date_trunc('month', submitted_at) AS DATE) AS m
  FROM (SELECT * FROM listens UNION ALL SELECT * FROM listens_test)),
months AS (SELECT CAST(unnest(generate_series(min(m) + INTERVAL 1 MONTH, max(m), INTERVAL 1 MONTH)) AS DATE) AS t FROM log),
p AS (SELECT l.user_id, i.reindex_int, l.m, count(*) AS n
      FROM log l JOIN ({INDEXED_CATALOGUE_SQL}) i ON l.recording_msid = i.recording_msid
      WHERE l.user_id IS NOT NULL GROUP BY ALL),
c AS (SELECT t, user_id, reindex_int, sum(n) AS n FROM p JOIN months ON m < t GROUP BY ALL),
r AS (SELECT *, CAST(n AS DOUBLE) / count(*) OVER (PARTITION BY t, user_id) AS rating FROM c),
s AS (SELECT *, (rating - min(rating) OVER w) / nullif(max(rating) OVER w - min(rating) OVER w, 0) AS scaled
      FROM r WINDOW w AS (PARTITION BY t, user_id)),
lst AS (SELECT t, reindex_int, row_number() OVER (PARTITION BY t ORDER BY round(popularity, 12) DESC, reindex_int) AS rank
        FROM (SELECT t, reindex_int, sum(scaled) / (count(*) + 60000.0) AS popularity
              FROM s WHERE scaled IS NOT NULL AND scaled <> 0 GROUP BY t, reindex_int)
        QUALIFY rank <= 100),
labels AS (SELECT m, user_id, count(*) AS n_labels FROM p GROUP BY m, user_id),
hits AS (SELECT t, m, user_id, rank, row_number() OVER (PARTITION BY t, m, user_id ORDER BY rank) AS hit_no
         FROM p JOIN lst ON p.reindex_int = lst.reindex_int AND t <= m),
per AS (SELECT t, m, user_id, sum(hit_no / rank) AS precisions, count(*) AS n_hits FROM hits GROUP BY t, m, user_id)
SELECT months.t AS trained_until, labels.m AS test_month, avg(coalesce(precisions, 0) / n_labels) AS map,
       avg(coalesce(n_hits, 0) / 100.0) AS precision_at_k, CAST(count(*) AS BIGINT) AS n_users
FROM labels JOIN months ON months.t <= labels.m
LEFT JOIN per ON per.t = months.t AND per.m = labels.m AND per.user_id = labels.user_id
GROUP BY months.t, labels.m
"""

# ---------------------------------------------------------------- library functions


def heldout_label_pairs(heldout: DataFrame, index: DataFrame) -> DataFrame:
    """Distinct (user_id, reindex_int) of held-out listens resolved by the training index."""
    return resolved_pair_counts(heldout, index).select(USER, ITEM)


def popularity_grid_metrics(ratings: DataFrame, pairs: DataFrame, grid, k: int = 100,
                            per_user: bool = False) -> DataFrame:
    """MAP and precision at k of the damped-popularity list for every beta of ``grid``."""
    lists = pop.popularity_top_k_grid(ratings, grid, k)
    groups = [(float(b), i) for i, b in enumerate(grid)]
    rows = met.per_user_metrics(lists, pairs, None, k, ITEM,
                                group_cols=("beta", "grid_position"), groups=groups,
                                shared_list=True)
    if per_user:
        return rows
    return met.summarize_metrics(rows, ("beta", "grid_position"))


def listen_ratio_grid_metrics(train: DataFrame, heldout: DataFrame, grid, k: int = 100) -> DataFrame:
    """MAP of the listen-ratio list for every beta of ``grid``, keyed by msid."""
    lists = pop.listen_ratio_top_k_grid(train, grid, k)
    pairs = met.label_pairs(heldout, MSID)
    groups = [(float(b), i) for i, b in enumerate(grid)]
    rows = met.per_user_metrics(lists, pairs, None, k, MSID,
                                group_cols=("beta", "grid_position"), groups=groups,
                                shared_list=True)
    return met.summarize_metrics(rows, ("beta", "grid_position"))


def _ratings_and_pairs(spark: SparkSession, data_dir: str):
    index = inputs.training_index(spark, data_dir)
    ratings = build_ratings(inputs.listens(spark, data_dir), index)
    pairs = heldout_label_pairs(inputs.listens_test(spark, data_dir), index)
    return ratings, pairs


# ---------------------------------------------------------------- jobs


def top_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most popular rated tracks (beta 60000)."""
    ratings, _ = _ratings_and_pairs(spark, data_dir)
    return pop.top_by_popularity(ratings, 60000.0, 100)


def recommend_popular_to_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every held-out user with the same popularity top 100, one row per entry."""
    ratings, pairs = _ratings_and_pairs(spark, data_dir)
    top = pop.top_by_popularity(ratings, 60000.0, 100)
    users = pairs.select(USER).distinct()
    return pop.recommend_to_users(users, top, ["rank", ITEM, F.col("popularity").alias("score")])


def evaluate_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out MAP and precision at 100 of the popularity list (beta 60000)."""
    ratings, pairs = _ratings_and_pairs(spark, data_dir)
    return popularity_grid_metrics(ratings, pairs, [60000], 100).select(
        "beta", "map", "precision_at_k", "n_users")


def per_user_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """The popularity baseline's average precision per held-out user."""
    ratings, pairs = _ratings_and_pairs(spark, data_dir)
    return popularity_grid_metrics(ratings, pairs, [60000], 100, per_user=True).select(
        USER, "n_labels", "n_hits", "average_precision")


def tune_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out MAP of the popularity list for each beta of the grid."""
    ratings, pairs = _ratings_and_pairs(spark, data_dir)
    return popularity_grid_metrics(ratings, pairs, POPULARITY_GRID, 100).select(
        "beta", "grid_position", "map")


def popularity_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month's popularity list (beta 60000) scored on that month and each later one."""
    log = inputs.listens(spark, data_dir).unionByName(inputs.listens_test(spark, data_dir))
    return aging.popularity_aging(log, inputs.training_index(spark, data_dir))


def listen_ratio_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every msid scored by damped listens per listener (beta 10)."""
    return pop.listen_ratio_scores(inputs.listens(spark, data_dir), 10.0)


def top_by_listen_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 msids with the best damped listen ratio (beta 10)."""
    return pop.top_by_listen_ratio(inputs.listens(spark, data_dir), 10.0, 100)


def evaluate_listen_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out MAP of the listen-ratio list (beta -500), keyed by msid."""
    res = listen_ratio_grid_metrics(inputs.listens(spark, data_dir),
                                    inputs.listens_test(spark, data_dir), [-500], 100)
    return res.select("beta", "map", "n_users")


def tune_listen_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out MAP of the listen-ratio list per beta, with the best beta marked."""
    res = listen_ratio_grid_metrics(inputs.listens(spark, data_dir),
                                    inputs.listens_test(spark, data_dir), LISTEN_RATIO_GRID, 100)
    return met.pick_best(res.select("beta", "grid_position", "map"))


def most_played_lists(counts: DataFrame, k: int) -> DataFrame:
    from pyspark.sql import Window
    w = Window.partitionBy(USER).orderBy(F.col("num_listens").desc(), F.col(ITEM).asc())
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k).select(USER, ITEM, "rank"))


def _standin_per_user(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Per-user metrics of each training user's own most-played tracks as the list."""
    index = inputs.training_index(spark, data_dir)
    counts = resolved_pair_counts(inputs.listens(spark, data_dir), index)
    lists = most_played_lists(counts, k)
    pairs = heldout_label_pairs(inputs.listens_test(spark, data_dir), index)
    return met.per_user_metrics(lists, pairs, None, k, ITEM)


def mean_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAP of personal lists (each user's 100 most-played tracks) on held-out listens."""
    return met.summarize_metrics(_standin_per_user(spark, data_dir)).select("map", "n_users")


def precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision at 100 of the same personal lists on held-out listens."""
    return met.summarize_metrics(_standin_per_user(spark, data_dir)).select(
        "precision_at_k", F.lit(100).alias("k"), "n_users")


def tune_then_test_popularity(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Pick beta on a per-user validation split of the training listens, then test it.

    val_map comes from ratings of the split's training side scored on its validation
    side; test_map is the full train-to-test MAP, kept only on the chosen beta's row. Both
    sweeps run over the whole grid in one plan.
    """
    from encore.operators.ratings import msid_counts, ratings_from_pairs, resolve_counts
    from encore.operators.splits import split_per_user
    index = inputs.training_index(spark, data_dir)
    train_log = inputs.listens(spark, data_dir)
    # Both sides are only ever used as (user, msid) counts: aggregate the split once by
    # side and keep that compact table, not the split rows.
    sides = checkpoint(msid_counts(split_per_user(train_log, 0.8, seed), ("is_train",)))
    fit_side = resolve_counts(sides.where(F.col("is_train")), index)
    val_side = resolve_counts(sides.where(~F.col("is_train")), index)
    val = popularity_grid_metrics(ratings_from_pairs(fit_side), val_side.select(USER, ITEM),
                                  POPULARITY_GRID)
    test = popularity_grid_metrics(build_ratings(train_log, index),
                                   heldout_label_pairs(inputs.listens_test(spark, data_dir), index),
                                   POPULARITY_GRID)
    chosen = met.pick_best(val.select("beta", "grid_position", F.col("map").alias("val_map")),
                           "val_map")
    return (chosen.join(test.select("grid_position", F.col("map").alias("_test_map")),
                        "grid_position", "inner")
            .select("beta", "val_map", "is_best",
                    F.when(F.col("is_best"), F.col("_test_map")).alias("test_map")))


def run_popularity_pipeline(spark: SparkSession, listens_path: str, heldout_path: str,
                            tracks_path: str, out_root: str, beta: float = 60000.0,
                            k: int = 100) -> DataFrame:
    """The documented baseline end to end, written stage by stage under ``out_root``.

    Stages: indexed catalogue, ratings, popularity list, metrics row. Each stage is read
    back from its committed table, so a rerun after a stop resumes from the last finished
    stage and never writes a stage twice.
    """
    store = StageStore(spark, out_root)
    index = store.stage("indexed_catalogue",
                        lambda: index_catalogue(read_tracks(spark, tracks_path)))
    ratings = store.stage("ratings",
                          lambda: build_ratings(read_listens(spark, listens_path), index))
    top = store.stage("popularity_list", lambda: pop.top_by_popularity(ratings, beta, k))

    def metrics() -> DataFrame:
        pairs = heldout_label_pairs(read_listens(spark, heldout_path), index)
        lists = top.select(F.lit(float(beta)).alias("beta"), F.lit(0).alias("grid_position"),
                           "rank", ITEM)
        rows = met.per_user_metrics(lists, pairs, None, k, ITEM,
                                    group_cols=("beta", "grid_position"),
                                    groups=[(float(beta), 0)], shared_list=True)
        return (met.summarize_metrics(rows, ("beta", "grid_position"))
                .select("beta", "map", "precision_at_k", "n_users").coalesce(1))

    return store.stage("metrics", metrics)


def popularity_train_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the popularity baseline end to end into a fresh folder and return its metrics."""
    from encore.sources import table_path
    return run_popularity_pipeline(
        spark, table_path(data_dir, "listens"), table_path(data_dir, "listens_test"),
        table_path(data_dir, "tracks"), new_work_dir(spark, "popularity"))

