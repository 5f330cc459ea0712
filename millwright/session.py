"""Session helpers: a builder for stand-alone runs and the shared work folder.

Jobs never assume a machine-local temporary folder.  Anything they must
materialise (cut lineage, stage exports, stream checkpoints) goes under the
folder that the cluster names in ``spark.checkpoint.dir``; only when a session
has none (a laptop or a test) is one derived from the warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Settings for large clusters: start with many shuffle partitions and let
# adaptive execution coalesce them to ~256 MB, split skewed partitions of joins,
# read ~256 MB file splits, and keep streaming state in RocksDB (off-heap, spills
# to local disk) so unbounded keyed state does not live on the JVM heap.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "millwright", master: str | None = None,
                  conf: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for;
    ``cluster=True`` adds :data:`CLUSTER_CONF`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(CLUSTER_CONF if cluster else {}), **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged files.

    Reads ``spark.checkpoint.dir`` (or the directory already set on the
    context).  When neither exists, a folder under the warehouse location is
    registered as the checkpoint directory, so every later job agrees on it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context = _context(spark)
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_millwright_checkpoints"
        if context is not None:
            context.setCheckpointDir(root)
            root = context.getCheckpointDir() or root
    return root.rstrip("/")


def _context(spark: SparkSession):
    """The SparkContext behind a session, or None where a session has no local
    handle to it (remote sessions)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def work_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def fresh_database(spark: SparkSession, label: str) -> str:
    """Create a catalog database of its own for one run, stored under the work root."""
    name = f"{label}_{uuid.uuid4().hex[:10]}"
    location = f"{checkpoint_root(spark)}/databases/{name}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name
