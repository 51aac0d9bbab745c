"""Spark session settings and shared scratch storage.

``configure`` applies the settings every job relies on (adaptive execution
with partition coalescing and skew-join splitting, UTC session time, a
RocksDB state store for streams, no web UI) to a builder; ``scratch_dir``
returns a fresh folder below the cluster's shared checkpoint directory for
jobs that write intermediate tables.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (one row per fed order) lives in RocksDB on local
    # disk with checkpointed changes, not on the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(builder: SparkSession.Builder,
              shuffle_partitions: int | None = None) -> SparkSession.Builder:
    for key, value in SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder


def local_session(cores: int = 8, app_name: str = "orderlens",
                  shuffle_partitions: int | None = None,
                  memory: str = "8g") -> SparkSession:
    """A single-machine session for development and tests. In local mode
    every task runs in the driver's JVM, so ``memory`` is its heap."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.driver.memory", memory))
    return configure(builder, shuffle_partitions or cores).getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When a local session names none (a development machine), a private folder
    is created and registered so that later calls agree. On a cluster the
    machines would not see each other's files, so there it must be set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    if not root:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="orderlens-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def materialise(df):
    """Write ``df`` to the shared checkpoint folder and continue from there.

    Iterative jobs use it so that each pass reads the written rows instead
    of recomputing the whole lineage, and so that a lost executor costs a
    re-read rather than a recomputation from the source tables.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
