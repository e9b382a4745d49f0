"""Tables that are replaced without deleting anything.

Each version of a table has its own folder, and a numbered entry in the manifest names the one
that readers see. Readers take the highest entry, so a new version appears at once and whole,
earlier ones stay readable, and pointing back is one more entry.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from encore.sources.store import _child_names, _fs_and_path, path_exists


class VersionedTable:
    """The versions under one root folder. Several writers may publish; each entry is theirs alone."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def versions(self) -> list[str]:
        """Names of the complete versions in the order in which they first became current."""
        return list(dict.fromkeys(name for _, name in self._entries()))

    def current(self) -> str | None:
        """The version that readers see, if any."""
        entries = self._entries()
        return entries[-1][1] if entries else None

    def read(self, version: str | None = None) -> DataFrame:
        """The current version, or an earlier one by name."""
        version = version or self.current()
        if version not in self.versions():
            raise FileNotFoundError(f"{self.root} has no version {version!r}" if version else f"{self.root} has no version yet")
        return self.spark.read.parquet(f"{self.root}/versions/{version}")

    def publish(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new version, then point readers to it. It may be made from the
        current one."""
        version = uuid.uuid4().hex[:12]
        writer = df.write.mode("errorifexists")
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(f"{self.root}/versions/{version}")
        self.point_to(version)
        return version

    def point_to(self, version: str) -> None:
        """Make a complete version the one that readers see."""
        if not path_exists(self.spark, f"{self.root}/versions/{version}/_SUCCESS"):
            raise FileNotFoundError(f"{self.root} has no complete version {version!r}")
        entries = self._entries()
        number = entries[-1][0] + 1 if entries else 0
        fs, entry = _fs_and_path(self.spark, f"{self.root}/manifest/{number:09d}-{version}")
        fs.create(entry, False).close()

    def _entries(self) -> list[tuple[int, str]]:
        found = (name.split("-", 1) for name in _child_names(self.spark, f"{self.root}/manifest") if "-" in name)
        return sorted((int(number), version) for number, version in found)
