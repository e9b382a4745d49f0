"""Names of the runnable jobs, for the command-line runner."""

from __future__ import annotations

from encore.plans import (approximate, baselines, catalogue, comparisons, factors, matrix, models, preparation,
                          profile, ratings, splits, streams, warp)

JOBS = {
    "index_catalogue": catalogue.index_catalogue,
    "reindex_test_catalogue": catalogue.reindex_test_catalogue,
    "catalogue_coverage": catalogue.catalogue_coverage,
    "duplicate_catalogue_keys": catalogue.duplicate_catalogue_keys,
    "shared_track_ids": catalogue.shared_track_ids,
    "unknown_track_listens": catalogue.unknown_track_listens,
    "index_heldout_listens": catalogue.index_heldout_listens,
    "count_listens": profile.count_listens,
    "listen_profile": profile.listen_profile,
    "late_listen_profile": profile.late_listen_profile,
    "resubmitted_listens": profile.resubmitted_listens,
    "listen_concentration": profile.listen_concentration,
    "cold_start_tracks": splits.cold_start_tracks,
    "clean_listens": profile.clean_listens,
    "filter_rare_tracks": profile.filter_rare_tracks,
    "item_listener_stats": profile.item_listener_stats,
    "item_count_summary": profile.item_count_summary,
    "top_tracks_by_plays": profile.top_tracks_by_plays,
    "user_activity_stats": profile.user_activity_stats,
    "cold_start_users": profile.cold_start_users,
    "build_ratings": ratings.build_ratings,
    "user_item_counts": ratings.user_item_counts,
    "build_heldout_ratings": ratings.build_heldout_ratings,
    "ground_truth_lists": ratings.ground_truth_lists,
    "item_rating_totals": ratings.item_rating_totals,
    "damped_popularity_scores": ratings.damped_popularity_scores,
    "top_by_popularity": baselines.top_by_popularity,
    "recommend_popular_to_users": baselines.recommend_popular_to_users,
    "evaluate_popularity": baselines.evaluate_popularity,
    "per_user_average_precision": baselines.per_user_average_precision,
    "tune_popularity": baselines.tune_popularity,
    "tune_then_test_popularity": baselines.tune_then_test_popularity,
    "popularity_train_and_test": baselines.popularity_train_and_test,
    "listen_ratio_scores": baselines.listen_ratio_scores,
    "top_by_listen_ratio": baselines.top_by_listen_ratio,
    "evaluate_listen_ratio": baselines.evaluate_listen_ratio,
    "tune_listen_ratio": baselines.tune_listen_ratio,
    "mean_average_precision": baselines.mean_average_precision,
    "precision_at_k": baselines.precision_at_k,
    "split_listens_random": splits.split_listens_random,
    "split_listens_per_user": splits.split_listens_per_user,
    "sample_split_per_user": splits.sample_split_per_user,
    "split_summary": splits.split_summary,
    "assign_row_ids": splits.assign_row_ids,
    "heldout_repeat_overlap": splits.heldout_repeat_overlap,
    "dense_ids": matrix.dense_ids,
    "interaction_matrix": matrix.interaction_matrix,
    "pairs_not_in": matrix.pairs_not_in,
    "mask_matrix": matrix.mask_matrix,
    "recommend_from_factors": factors.recommend_from_factors,
    "score_heldout_pairs": factors.score_heldout_pairs,
    "evaluate_factor_recs": factors.evaluate_factor_recs,
    "compare_models": factors.compare_models,
    "refresh_catalogue_index": catalogue.refresh_catalogue_index,
    "trailing_listeners": approximate.trailing_listeners,
    "similar_tracks": factors.similar_tracks,
    "popularity_aging": baselines.popularity_aging,
    "compare_all_models": comparisons.compare_all_models,
    "evaluate_ratings_heldout": comparisons.evaluate_ratings_heldout,
    "model_difference_intervals": comparisons.model_difference_intervals,
    "publish_recommendations": comparisons.publish_recommendations,
    "user_activity_buckets": profile.user_activity_buckets,
    "implicit_feedback": models.implicit_feedback,
    "fit_als_explicit": models.fit_als_explicit,
    "fit_als_implicit": models.fit_als_implicit,
    "recommend_als": models.recommend_als,
    "evaluate_als_explicit": models.evaluate_als_explicit,
    "evaluate_als_implicit": models.evaluate_als_implicit,
    "tune_als_grid": models.tune_als_grid,
    "tune_then_test_als": models.tune_then_test_als,
    "prepare_model_data": preparation.prepare_model_data,
    "fit_warp": warp.fit_warp,
    "evaluate_warp": warp.evaluate_warp,
    "evaluate_warp_ratings": warp.evaluate_warp_ratings,
    "approx_item_listeners": approximate.approx_item_listeners,
    "approx_top_tracks": approximate.approx_top_tracks,
    "approx_item_count_quantiles": approximate.approx_item_count_quantiles,
    "approx_listen_profile": approximate.approx_listen_profile,
    "stream_ingest_listens": streams.stream_ingest_listens,
    "stream_item_listener_stats": streams.stream_item_listener_stats,
    "stream_top_tracks": streams.stream_top_tracks,
    "stream_ratings_refresh": streams.stream_ratings_refresh,
}

# Jobs whose output is a table with one side per value of a flag column.
SPLIT_OUTPUTS = {
    "split_listens_random": "is_train",
    "split_listens_per_user": "is_train",
    "sample_split_per_user": "is_train",
}
