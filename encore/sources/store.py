"""A stage store that lets multi-stage jobs resume after a stop.

Each stage's table is written to ``<root>/<stage>/attempt-<n>``. A finished write leaves
Spark's ``_SUCCESS`` marker, and a rerun reuses the first finished attempt instead of
computing the stage again. An attempt that was cut short is left in place and ignored, so
a rerun never duplicates rows and never deletes anything it did not make.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def _child_names(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


class StageStore:
    """Committed, resumable stage outputs under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _attempts(self, stage: str) -> list[int]:
        numbers = []
        for name in _child_names(self.spark, f"{self.root}/{stage}"):
            if name.startswith("attempt-") and name[len("attempt-"):].isdigit():
                numbers.append(int(name[len("attempt-"):]))
        return sorted(numbers)

    def committed_path(self, stage: str) -> str | None:
        """Path of the first finished attempt of ``stage``, if any."""
        for number in self._attempts(stage):
            path = f"{self.root}/{stage}/attempt-{number}"
            if path_exists(self.spark, f"{path}/_SUCCESS"):
                return path
        return None

    def stage(self, stage: str, build) -> DataFrame:
        """Return the stage's table, computing and writing it only if no attempt finished.

        ``build`` is a zero-argument callable returning the DataFrame to write.
        """
        done = self.committed_path(stage)
        if done is None:
            attempts = self._attempts(stage)
            number = (attempts[-1] + 1) if attempts else 0
            done = f"{self.root}/{stage}/attempt-{number}"
            build().write.mode("errorifexists").parquet(done)
        return self.spark.read.parquet(done)

    def stage_partitioned(self, stage: str, build, partition_by: list[str]) -> str:
        """Like ``stage`` for a table written with ``partitionBy``; returns its path."""
        done = self.committed_path(stage)
        if done is None:
            attempts = self._attempts(stage)
            number = (attempts[-1] + 1) if attempts else 0
            done = f"{self.root}/{stage}/attempt-{number}"
            build().write.mode("errorifexists").partitionBy(*partition_by).parquet(done)
        return done

    def committed_stages(self, prefix: str) -> list[tuple[str, str]]:
        """(stage name, committed path) of every finished stage whose name starts with
        ``prefix``, in name order."""
        found = []
        for name in _child_names(self.spark, self.root):
            if name.startswith(prefix):
                path = self.committed_path(name)
                if path is not None:
                    found.append((name, path))
        return found

    def latest(self, prefix: str) -> str | None:
        """Committed path of the last (by name) finished stage starting with ``prefix``."""
        stages = self.committed_stages(prefix)
        return stages[-1][1] if stages else None


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (a new folder) and read it back.

    Used inside iterative jobs: besides cutting the lineage like ``checkpoint()``, the
    re-read table carries statistics from its files, whereas a checkpointed plan keeps the
    size estimate of the plan it came from, and join estimates compound across rounds.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_own_output(spark: SparkSession, path: str) -> None:
    """Delete a folder this run wrote itself (an intermediate table that is superseded).

    Only for paths the caller created in the same run; never for inputs or outputs named
    by arguments or settings.
    """
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
