"""Spark session and shared-storage helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit every job in the package: adaptive execution for
# runtime re-planning (partition coalescing, skew-join splitting, size-checked
# broadcast of small join sides) and UTC so that hour windows are stable.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoints that are no longer used are removed from the shared folder.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state lives in RocksDB on local disk with checkpointed changes,
    # so keyed state larger than memory is fine.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "paddock",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a remote (Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """Folder on shared storage for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting (a laptop or a test) gets a fresh private folder,
    which is then registered as the checkpoint directory as well.
    """
    sc = _context(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and sc is not None:
        configured = sc.getCheckpointDir()
    if configured:
        if sc is not None and sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc is None or not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on shared storage; "
            "jobs write checkpoints and intermediate tables there")
    local = tempfile.mkdtemp(prefix="paddock-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared folder for one run of one job."""
    base = shared_dir(spark)
    return os.path.join(base, "paddock", f"{name}-{uuid.uuid4().hex}") if "://" not in base \
        else f"{base}/paddock/{name}-{uuid.uuid4().hex}"


def checkpoint(df):
    """Materialise ``df`` into the shared checkpoint folder and drop its lineage.

    Used between rounds of iterative jobs and for results read more than once,
    so a lost executor recomputes from the last checkpoint, never from the
    start.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
