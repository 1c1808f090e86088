"""Session helpers: building a session and locating the shared working folder."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

SHARED_DIR_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "fairway",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on and the web UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        # Side tables are checkpointed before broadcasting; drop their files once the
        # DataFrames that use them are gone.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Stream state (one row per key) lives in RocksDB, off the JVM heap.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """Return a folder under the cluster's shared checkpoint folder.

    Checkpoints, published tables and streaming state live under the folder that the
    session names in ``spark.checkpoint.dir``. When the setting is missing, the folder
    given to ``setCheckpointDir`` is used; failing both, a local session (tests, a
    laptop) gets a fresh temporary folder, while a cluster session must set it, because
    a machine-local folder is invisible to the other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_DIR_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_DIR_CONF} to a folder that every executor can reach")
        root = tempfile.mkdtemp(prefix="fairway-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    root = root.rstrip("/")
    return "/".join([root, *parts]) if parts else root


def source_dir(spark: SparkSession, root: str, *parts: str) -> str:
    """A folder under the shared folder kept per source data folder ``root``.

    Jobs that append or keep state between runs (feeds, streams) must not mix inputs, so
    their folders are named by a short digest of the source folder.
    """
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return shared_dir(spark, "fairway", *parts, digest)
