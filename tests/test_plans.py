"""Physical-plan checks: scale hazards that correct results would not reveal."""

from encore.plans import baselines, catalogue, profile, ratings


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_catalogue_rank_has_no_global_window(spark, small_dir):
    text = _formatted(catalogue.index_catalogue(spark, small_dir))
    assert "rank(" not in text
    # The only single-partition exchange carries one row per range partition.
    assert text.count("SinglePartition") <= 1


def test_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    text = _formatted(profile.item_count_summary(spark, small_dir))
    assert "PushedFilters: [IsNotNull(recording_msid)]" in text
    assert "ReadSchema: struct<user_id:bigint,recording_msid:string>" in text


def test_relational_jobs_stay_in_the_jvm(spark, small_dir):
    for df in (ratings.build_ratings(spark, small_dir), baselines.evaluate_popularity(spark, small_dir),
               baselines.tune_listen_ratio(spark, small_dir)):
        text = _formatted(df)
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                            "FlatMapCoGroupsInPandas", "MapInPandas"):
            assert python_node not in text


def test_shared_list_is_broadcast_not_expanded(spark, small_dir):
    text = _formatted(baselines.evaluate_popularity(spark, small_dir))
    assert "BroadcastExchange" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_per_user_split_ranks_only_within_buckets(spark, small_dir):
    from encore.plans import splits
    text = _formatted(splits.split_listens_per_user(spark, small_dir))
    windows = [line for line in text.splitlines() if "row_number()" in line and "windowspecdefinition" in line]
    assert windows and all("windowspecdefinition(user_id#" in w and "_b#" in w for w in windows)


def test_hot_listener_list_is_the_only_split_broadcast(spark, small_dir):
    from encore.plans import splits
    text = _formatted(splits.split_listens_per_user(spark, small_dir))
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def _listen_scans(text: str) -> int:
    return sum(1 for line in text.splitlines()
               if line.startswith("Location:") and line.rstrip().endswith("/listens.parquet]"))


def test_ratings_read_the_log_once(spark, small_dir):
    assert _listen_scans(_formatted(ratings.build_ratings(spark, small_dir))) == 1
    assert _listen_scans(_formatted(ratings.user_item_counts(spark, small_dir))) == 1


def test_sweeps_prune_top_k_inside_tasks(spark, small_dir):
    text = _formatted(baselines.tune_popularity(spark, small_dir))
    assert "WindowGroupLimit" in text
