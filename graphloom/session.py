"""Session and shared-storage helpers.

Intermediate tables that cut lineage (staged dictionaries, checkpoints, scratch outputs of
the self-checking jobs) live under the shared folder the cluster names in
``spark.checkpoint.dir``.  The setting is read from the session; only when it is unset
(a laptop or a unit test) does :func:`shared_dir` choose a local folder and say so.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def build_session(app_name: str = "graphloom", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins from runtime sizes (size-checked broadcast with a
    sort-merge fallback), splits skewed join partitions and coalesces small shuffles.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if value:
        return value
    return None


def shared_dir(spark: SparkSession) -> str:
    """Folder on shared storage for staged tables and checkpoints.

    Uses ``spark.checkpoint.dir``.  If the session has none and runs in local mode, a
    fresh local folder is made and registered as the checkpoint folder; on a cluster a
    missing setting is an error, since a machine-local folder is invisible to executors.
    """
    configured = _configured_checkpoint_dir(spark)
    sc = spark.sparkContext
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage; "
                           "staged tables must be visible to every executor")
    local = tempfile.mkdtemp(prefix="graphloom-")
    log.warning("spark.checkpoint.dir is unset; using local folder %s (local mode only)", local)
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/graphloom/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    shared_dir(spark)
