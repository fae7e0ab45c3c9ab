"""Session settings and shared working folders.

Every job in this package works on UTC instants and keeps its streaming
checkpoints and intermediate tables under the cluster's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster is shared storage that
survives the loss of any executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: UTC time, adaptive execution with skew
# splitting, and Arrow for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # File streams list thousands of small landed files per batch; a few
    # listing tasks, each handling many folders, beat one task per folder.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "128",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "streamtables", extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings (used by the CLI and tests)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Read from ``SparkContext.getCheckpointDir()`` or ``spark.checkpoint.dir``,
    else the session's default streaming checkpoint location, else a folder
    in the SQL warehouse (the cluster's shared table storage). Jobs never
    invent a machine-local temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    for key in ("spark.checkpoint.dir",):
        configured = sc.getConf().get(key, None)
        if configured:
            return configured.rstrip("/")
    streaming = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    if streaming:
        return streaming.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
    if warehouse:
        return warehouse.rstrip("/") + "/_streamtables_checkpoints"
    raise RuntimeError(
        "no checkpoint folder: set spark.checkpoint.dir or call "
        "spark.sparkContext.setCheckpointDir(<shared path>) first")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Set ``fallback`` as the checkpoint folder only where none is set."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir() and not sc.getConf().get("spark.checkpoint.dir", None):
        sc.setCheckpointDir(fallback)
    return checkpoint_root(spark)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root.

    Each run gets its own folder so that a rerun never resumes, or
    overwrites, the state of another run.
    """
    return f"{checkpoint_root(spark)}/streamtables/{job}/{uuid.uuid4().hex}"
