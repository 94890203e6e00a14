"""Session helpers: where jobs may write, and unique names for their outputs.

Jobs that cut lineage or stage data write under the folder named by the
session's ``spark.checkpoint.dir``, which on a cluster must be shared storage
every executor can reach.  Only a local session without that setting gets a
fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_DIRS: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for staged data and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session, then the context's
    checkpoint folder.  A local session with neither gets a new temporary
    folder; any other session must name one, because a machine-local folder
    is not visible to executors on other hosts.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:  # a Spark Connect session has no local context
        sc = None
    if configured:
        if sc is not None:
            _ensure_context_checkpoint(spark, configured)
        return configured.rstrip("/")
    if sc is None:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "that every executor can reach"
        )
    key = id(sc)
    if key not in _LOCAL_DIRS:
        folder = tempfile.mkdtemp(prefix="tidemark-")
        sc.setCheckpointDir(folder)
        _LOCAL_DIRS[key] = sc.getCheckpointDir() or folder
    return _LOCAL_DIRS[key].rstrip("/")


def _ensure_context_checkpoint(spark: SparkSession, folder: str) -> None:
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)


def unique_name(prefix: str) -> str:
    """A table or folder name that no earlier run has used."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new, not yet existing path under the shared folder."""
    return f"{shared_dir(spark)}/tidemark/{unique_name(prefix)}"

