"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


# Settings for a large cluster. Shuffles start wide and adaptive execution
# merges small partitions at run time towards the advisory size, splits
# skewed join partitions and turns joins with a small measured side into
# broadcasts. Streaming state (every fact key seen by the monthly stream)
# lives in RocksDB on executor disk instead of the JVM heap.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "salesmart",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with adaptive execution on and the web UI off.

    On a cluster, leave ``master`` as ``None`` and let spark-submit decide;
    the session then takes ``CLUSTER_SETTINGS`` for anything spark-submit did
    not set. A local master keeps Spark's defaults, with ``shuffle_partitions``
    if given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if not spark.sparkContext.master.startswith("local"):
        given = spark.sparkContext.getConf()
        for key, value in CLUSTER_SETTINGS.items():
            if not given.contains(key) and not (key == "spark.sql.shuffle.partitions"
                                                and shuffle_partitions):
                spark.conf.set(key, value)
    return spark


def shared_work_dir(spark: SparkSession) -> str:
    """The folder that jobs use for checkpoints and intermediate tables.

    It is the session's checkpoint folder (``spark.checkpoint.dir``), which on a
    cluster must be shared storage that every executor can reach. Only a
    local-mode session without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared work folder for one run of ``job``."""
    return f"{shared_work_dir(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"
