"""Approximate profiling jobs for very large logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import approx, trailing
from encore.plans import inputs
from encore.session import new_work_dir


def approx_item_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per msid: exact listens and sketched distinct listeners."""
    return approx.approx_item_listeners(inputs.listens(spark, data_dir))


def approx_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most-played msids estimated within 0.1% of the listens."""
    return approx.approx_top_items(inputs.listens(spark, data_dir), 100, 0.001)


def approx_item_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles 0.5, 0.9, 0.99 and 0.999 of listens per msid."""
    return approx.approx_item_count_quantiles(inputs.listens(spark, data_dir))


def approx_listen_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows with estimated distinct users and msids."""
    return approx.approx_listen_profile(inputs.listens(spark, data_dir))


def trailing_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listens and estimated listeners per msid over the last 7, 30, 90 and 365 days, answered
    from stored daily summaries."""
    root = f"{new_work_dir(spark, 'daily-listeners')}/summaries"
    trailing.add_days(inputs.listens(spark, data_dir), root)
    return trailing.trailing_listeners(trailing.read_summaries(spark, root))
