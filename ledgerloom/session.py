"""Session settings and shared working folders.

Jobs that write (loads, stores, streams) need a folder every executor can
reach.  They take it from ``spark.checkpoint.dir``, which a cluster points at
shared storage.  Only a local-mode session without that setting gets a
private temporary folder, so tests and laptops work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution (runtime coalescing,
# skew-join splitting, broadcast conversion on measured sizes), UTC time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "ledgerloom", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _context(spark: SparkSession):
    """The SparkContext, or None for sessions without one (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def work_dir(spark: SparkSession) -> str:
    """Shared folder for job outputs: ``spark.checkpoint.dir`` of the session.

    When the setting is absent, a local-mode session gets a fresh temporary
    folder (also registered as its checkpoint folder); any other session
    raises, because a machine-local folder is not visible to executors.
    """
    sc = _context(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc is not None and not sc.getCheckpointDir():
            # Set on a running session: register it so checkpoint() can use it.
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    configured = sc.getCheckpointDir() if sc is not None else None
    if configured:
        return configured.rstrip("/")
    if sc is None or not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    folder = tempfile.mkdtemp(prefix="ledgerloom-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared work folder."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
