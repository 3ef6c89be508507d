"""Session helpers: a tuned builder and the shared work folder.

Jobs never assume session settings for correctness (dates are taken from
zone-less timestamps, rounding is explicit), but the builder below sets what a
cluster run wants: adaptive execution with skew-join splitting and partition
coalescing, and no web UI.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def build_session(app_name: str = "shelfwise", master: str | None = None, **conf) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder).  Only a local-mode session without one gets a fresh
    folder of its own, since on one machine a local folder is shared by all
    executors; a cluster session without the setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="shelfwise-checkpoints-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the raw, staging, audit and export layers.

    ``shelfwise.warehouse`` in the session configuration wins; otherwise the
    layers live in a ``shelfwise-layers`` folder beside the checkpoints.
    """
    configured = spark.conf.get("shelfwise.warehouse", None)
    if configured:
        return configured.rstrip("/")
    base = checkpoint_dir(spark).rstrip("/")
    parent = base.rsplit("/", 1)[0] if "/" in base else base
    return f"{parent}/shelfwise-layers"


def path_join(*parts: str) -> str:
    """Join path parts with '/', keeping URI schemes such as file: or s3a: intact."""
    head, *rest = parts
    out = head.rstrip("/")
    for part in rest:
        out = f"{out}/{part.strip('/')}"
    return out


__all__ = ["build_session", "checkpoint_dir", "warehouse_root", "path_join"]
