"""Session helpers: a local session for scripts and tests, and the shared work folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8,
                  app_name: str = "quartercast") -> SparkSession:
    """A local session with adaptive execution on, UTC time and no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def cluster_settings(total_cores: int) -> dict[str, str]:
    """Session settings for large runs, sized by the cluster's total executor cores.

    Shuffles start at three partitions per core and adaptive execution merges
    them towards 256 MB, splits skewed partitions and turns joins with a small
    measured side into broadcasts. Scans split files into 256 MB pieces, so
    a task's input fits comfortably in executor memory.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(max(3 * int(total_cores), 200)),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # The streamed refresh keeps one running total per (company, day) as state.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def apply_cluster_settings(spark: SparkSession, total_cores: int) -> None:
    """Set ``cluster_settings`` on a running session (before any stream starts)."""
    for key, value in cluster_settings(total_cores).items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from the session; jobs that write intermediate tables put them under it
    so that a lost executor never loses them.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "No checkpoint folder is set: configure spark.checkpoint.dir or call "
            "spark.sparkContext.setCheckpointDir() with a shared folder")
    return root.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used path under the checkpoint folder for one run's table."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def resumable_path(spark: SparkSession, name: str, source: str) -> str:
    """The path of ``name`` for the tables in ``source``: the same one on every call.

    It lies in the folder that ``spark.checkpoint.dir`` names, which outlives the
    session, so a job started again finds what an earlier start has stored.
    """
    root = (spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)).rstrip("/")
    return f"{root}/{name}-{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage for the readers that follow.

    Checkpoints to the session's shared checkpoint folder; a session without one
    is an error.
    """
    session = df.sparkSession
    folder = checkpoint_root(session)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(folder)
    return df.checkpoint(eager=True)
