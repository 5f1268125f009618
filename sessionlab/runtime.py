"""Where jobs keep their intermediate and output tables.

Jobs that must survive the loss of an executor write intermediate tables to a
folder every node can read, never to a machine-local path.  That folder is the
cluster's ``spark.checkpoint.dir``.  Only when a session has none (a laptop or
a unit test) do we create a fresh local one and register it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, creating a local one if unset."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    context = _context(spark)
    if configured:
        if context is not None and not context.getCheckpointDir():
            context.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = context.getCheckpointDir() if context is not None else None
    if current:
        return current.rstrip("/")
    if context is None or not context.master.startswith("local") or context.master.startswith("local-cluster"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that every node can read")
    local = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.conf.set(CHECKPOINT_CONF, local)
    if context is not None:
        context.setCheckpointDir(local)
    return local


def _context(spark: SparkSession):
    """The SparkContext, or None for sessions that do not expose one (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/sessionlab/{job}-{uuid.uuid4().hex[:12]}"


def table_path(folder: str, name: str) -> str:
    """Path of a stored Parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"
