"""Session helpers: a tuned local session for tests and tools, UTC pinning and
the shared working folder under ``spark.checkpoint.dir``."""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def build_session(app: str = "adpulse", master: str | None = None, shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way every job here expects."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> SparkSession:
    """All times in the topics are UTC; pin the session so text and timestamps agree."""
    spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).
    Only a local-mode session without one gets a fresh scratch folder, so that
    tests and single-machine runs work; a cluster session must name a shared one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="adpulse-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def _local_path(path: str) -> str:
    """The local-file form of ``path`` when ``checkpoint_root`` returned a file URI."""
    return path[len("file:"):] if path.startswith("file:") else path


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for one run of one job below the shared checkpoint root."""
    path = f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(_local_path(path), exist_ok=True)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used for small intermediate tables (one row per window or per distinct value)
    that several branches of a plan read, so the large input behind them is
    scanned once, and a lost executor re-reads the checkpoint instead of
    recomputing from the source.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once, written below the shared checkpoint folder and read back.

    Its lineage ends there, and Spark knows the table's true size from its files, so a small
    one is broadcast in joins.
    """
    path = f"{run_folder(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def conf_override(spark: SparkSession, settings: dict):
    """Apply session settings for the enclosed calls only (e.g. around a stream's
    ``start()``, which snapshots the session configuration)."""
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, str(v))
    try:
        yield spark
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def state_partitions(spark: SparkSession) -> int:
    """Partitions for a new stream's state: one per core available to the session.

    The count is fixed in the checkpoint at the first start, so it is chosen from
    the cluster's parallelism rather than from a batch-oriented shuffle setting.
    """
    return max(1, spark.sparkContext.defaultParallelism)
