"""Session helpers: a tuned builder for local runs and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins and splits skewed
# partitions at run time; ANSI mode stays on so arithmetic errors are loud.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Remove checkpoint files of this application once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "encore",
                  extra_conf: dict | None = None, driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster the session usually exists already; this builder is for local runs
    and tests. ``checkpoint_dir`` is only applied when given; it must name a folder
    every executor can reach.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = driver_memory
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``). On a cluster there is no fallback: executors on
    other hosts could not read a machine-local folder. Only a ``local[...]`` session, whose
    executors all run on this machine, gets a fresh local folder when none is set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "No shared work folder: set spark.checkpoint.dir (or call "
                "SparkContext.setCheckpointDir) to a folder all executors can reach.")
        root = tempfile.mkdtemp(prefix="encore-work-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def checkpoint(df):
    """Eagerly checkpoint ``df`` to the shared work folder (reliable, survives executor loss)."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/checkpoints")
    return df.checkpoint(eager=True)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the work root for one run of a job."""
    return f"{work_root(spark)}/encore-{name}-{uuid.uuid4().hex[:12]}"


def default_parallelism(spark: SparkSession) -> int:
    """Number of partitions to aim for when an operator chooses its own layout."""
    try:
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    except (TypeError, ValueError):
        return 200


def cluster_conf(input_bytes: int, total_cores: int,
                 target_partition_bytes: int = 256 * 1024 * 1024,
                 shuffle_partition_bytes: int = 1024 * 1024 * 1024) -> dict:
    """Settings for a large cluster, sized from the bytes of the largest input table.

    * ``spark.sql.files.maxPartitionBytes``: scan splits of ``target_partition_bytes``.
    * ``spark.sql.shuffle.partitions``: enough that a shuffle of the whole input gives
      partitions of about ``shuffle_partition_bytes`` (at least three per core, at most
      100,000 so map-by-reduce shuffle blocks stay manageable); adaptive execution
      coalesces them after partial aggregation has shrunk the data.
    * skew-join splitting on, so a hit track's or heavy listener's join partition is cut
      into pieces at run time.
    * the broadcast threshold stays small: only tables bounded by construction (top-k
      lists, parameter grids, heavy-user lists) are broadcast explicitly.
    """
    partitions = max(3 * total_cores, -(-input_bytes // shuffle_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(min(partitions, 100_000)),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
    }
