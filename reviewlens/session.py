"""Session settings the library relies on, and where it keeps its tables.

The library never creates a session inside an operator. Callers pass their
own ``SparkSession``; :func:`build_session` exists for the command line only.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Optional setting naming the shared folder that holds the stored tables.
STORE_CONF = "spark.reviewlens.store"

# Settings the jobs are tuned for: adaptive execution re-plans joins from
# runtime sizes, splits skewed join partitions and coalesces small shuffles.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Scan splits of about this size keep each task's input well inside executor memory.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    # Checkpointed positions are deleted once no plan refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state that outgrows memory stays on local disk, not the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "reviewlens", conf: dict | None = None) -> SparkSession:
    """Start (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stored tables.

    Taken from ``spark.reviewlens.store`` when set, else a folder under the
    cluster's ``spark.checkpoint.dir``, else under the SQL warehouse folder.
    """
    root = _conf(spark, STORE_CONF)
    if root:
        return root.rstrip("/")
    checkpoint = _conf(spark, "spark.checkpoint.dir")
    if checkpoint:
        return checkpoint.rstrip("/") + "/reviewlens"
    return _conf(spark, "spark.sql.warehouse.dir").rstrip("/") + "/reviewlens"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure reliable checkpoints have a shared folder.

    An existing checkpoint folder is kept; one is set only where the session
    has none, below the shared store folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = shared_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()
