"""Listeners per msid over any range of days, from summaries stored once a day.

Distinct listeners of several days do not add up, so each (day, msid) keeps a sketch of its
listeners next to its exact number of listens. Sketches merge without loss of accuracy, and
one of few listeners is exact and takes a few bytes each. A new day adds a partition; earlier
ones are neither read nor written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import utc_date
from encore.operators.ratings import MSID, USER
from encore.sources import path_exists

SKETCH_BITS = 14  # 2^14 registers: a standard error of 0.8%
SCHEMA = f"{MSID} string, num_listens long, listeners binary, day date"


def daily_summaries(listens: DataFrame) -> DataFrame:
    """Per UTC day of submission and msid: listens and a sketch of their users."""
    return (listens.where(F.col(USER).isNotNull() & F.col(MSID).isNotNull())
            .groupBy(utc_date("submitted_at").alias("day"), MSID)
            .agg(F.count("*").alias("num_listens"), F.hll_sketch_agg(USER, SKETCH_BITS).alias("listeners")))


def read_summaries(spark: SparkSession, root: str) -> DataFrame:
    """All stored days; none if nothing was stored yet."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], SCHEMA)
    return spark.read.schema(SCHEMA).parquet(root)


def add_days(listens: DataFrame, root: str) -> None:
    """Store the summaries of all days in ``listens`` that are later than the stored ones.

    A day must be complete when it is added. Run again with the same listens, this adds nothing.
    """
    last = read_summaries(listens.sparkSession, root).agg(F.max("day")).first()[0]
    new = listens if last is None else listens.where(utc_date("submitted_at") > F.lit(last))
    # Sorted ranges give a day few files, and a very busy day several.
    daily_summaries(new).repartitionByRange("day", MSID).write.mode("append").partitionBy("day").parquet(root)


def trailing_listeners(summaries: DataFrame, ranges=(7, 30, 90, 365), until: dt.date | None = None) -> DataFrame:
    """(days, recording_msid, num_listens, approx_listeners) for ranges of so many days that end
    with ``until`` (default: the last stored day). Msids without listens in a range are absent."""
    until = until or summaries.agg(F.max("day")).first()[0] or dt.date(1970, 1, 1)
    age = F.datediff(F.lit(until), "day")
    holds = F.filter(F.array(*map(F.lit, ranges)), lambda days: age < days)
    return (summaries.where((F.col("day") <= F.lit(until)) & (F.col("day") > F.lit(until - dt.timedelta(max(ranges)))))
            .select(F.explode(holds).alias("days"), MSID, "num_listens", "listeners").groupBy("days", MSID)
            .agg(F.sum("num_listens").alias("num_listens"),
                 F.hll_sketch_estimate(F.hll_union_agg("listeners")).cast("double").alias("approx_listeners")))
