"""Spark session defaults and the shared folder for checkpoints and outputs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Session settings every job relies on: UTC instants, adaptive execution with
# skew-join splitting, and no web UI.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Let Spark delete the checkpoint files of datasets that are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str = "local[*]", app: str = "tidemark",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  rocksdb_state: bool = False) -> SparkSession:
    """Create (or reuse) a session with the defaults above.

    ``checkpoint_dir`` is only applied when the cluster has not named one in
    ``spark.checkpoint.dir``.  ``rocksdb_state`` keeps streaming state
    (deduplication, running aggregates) in RocksDB instead of the JVM heap,
    for streams with many keys; choose it before a stream's first start, as
    a checkpoint keeps its state store format.
    """
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in DEFAULTS.items():
        builder = builder.config(k, v)
    if rocksdb_state:
        builder = builder.config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir and not _conf(spark, "spark.checkpoint.dir"):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if not value:
        try:
            value = spark.sparkContext.getConf().get(key, None)
        except Exception:
            value = None
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named in ``spark.checkpoint.dir``.

    Stream checkpoints, sink tables and lineage cuts live under it, so they
    survive the loss of any executor.  Raises when the setting is missing:
    a machine-local temporary folder is never a safe default on a cluster.
    """
    value = _conf(spark, "spark.checkpoint.dir")
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint()`` at the shared folder the session names.

    A folder given only as a runtime setting is not seen by the Spark
    context; this hands it over.  Nothing is created when neither is set.
    """
    folder = shared_dir(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/tidemark/{job}/{uuid.uuid4().hex}"


def join_path(base: str, *parts: str) -> str:
    return os.path.join(base, *parts) if "://" not in base else "/".join([base.rstrip("/"), *parts])
