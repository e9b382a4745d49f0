import os

from encore.plans.baselines import run_popularity_pipeline
from encore.sources import StageStore, table_path


def test_popularity_pipeline_resumes_without_duplicates(spark, small_dir, scratch):
    root = os.path.join(scratch, "pipeline")
    args = (table_path(small_dir, "listens"), table_path(small_dir, "listens_test"),
            table_path(small_dir, "tracks"), root)
    first = run_popularity_pipeline(spark, *args).collect()
    # A stop in the middle of a later stage leaves an unfinished attempt behind.
    os.makedirs(os.path.join(root, "metrics", "attempt-7"))
    again = run_popularity_pipeline(spark, *args).collect()
    assert first == again and len(first) == 1
    store = StageStore(spark, root)
    for stage in ("indexed_catalogue", "ratings", "popularity_list", "metrics"):
        assert store.committed_path(stage).endswith("attempt-0")
    assert spark.read.parquet(store.committed_path("popularity_list")).count() == 100


def test_unfinished_attempt_is_not_reused(spark, scratch):
    store = StageStore(spark, os.path.join(scratch, "store"))
    os.makedirs(os.path.join(store.root, "s", "attempt-0"))  # no _SUCCESS marker
    out = store.stage("s", lambda: spark.range(3))
    assert out.count() == 3 and store.committed_path("s").endswith("attempt-1")
