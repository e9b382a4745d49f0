"""Parquet sources and sinks with declared schemas.

Listen logs are the large fact table; catalogues and factor tables are dimensions.
Reading with a declared schema avoids a schema-inference pass over the files and makes a
missing or mistyped column fail at read time instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LISTENS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType(), True),
    T.StructField("recording_msid", T.StringType(), True),
    T.StructField("listened_at", T.TimestampType(), True),
    T.StructField("submitted_at", T.TimestampType(), True),
])

TRACKS_SCHEMA = T.StructType([
    T.StructField("recording_msid", T.StringType(), True),
    T.StructField("artist_name", T.StringType(), True),
    T.StructField("track_name", T.StringType(), True),
    T.StructField("recording_mbid", T.StringType(), True),
])

USER_FACTORS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType(), True),
    T.StructField("features", T.ArrayType(T.FloatType(), True), True),
])

TRACK_FACTORS_SCHEMA = T.StructType([
    T.StructField("track_id", T.StringType(), True),
    T.StructField("features", T.ArrayType(T.FloatType(), True), True),
])


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet file or folder, with a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_listens(spark: SparkSession, path: str) -> DataFrame:
    """A listen log: user_id, recording_msid, listened_at, submitted_at."""
    return read_table(spark, path, LISTENS_SCHEMA)


def read_tracks(spark: SparkSession, path: str) -> DataFrame:
    """A track catalogue: recording_msid, artist_name, track_name, recording_mbid."""
    return read_table(spark, path, TRACKS_SCHEMA)


def read_user_factors(spark: SparkSession, path: str) -> DataFrame:
    """Saved user factors: user_id, features."""
    return read_table(spark, path, USER_FACTORS_SCHEMA)


def read_track_factors(spark: SparkSession, path: str) -> DataFrame:
    """Saved track factors: track_id, features."""
    return read_table(spark, path, TRACK_FACTORS_SCHEMA)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet, refusing to touch an existing output.

    ``mode`` is "errorifexists" (the default) or "append". Replacing an output would
    delete files this job did not make, so it is refused: write to a new path instead.
    """
    if mode not in ("errorifexists", "error", "append"):
        raise ValueError(f"write mode {mode!r} is not allowed: existing outputs are never "
                         "replaced or deleted; write to a new path instead")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
