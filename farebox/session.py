"""Session-level helpers: where jobs keep their work files.

Jobs that write tables (landing, loads, streaming checkpoints) need a shared
folder that every executor can reach.  The cluster names it in
``spark.checkpoint.dir``; farebox reads that setting and never invents a
machine-local folder on a real cluster.  Only a ``local`` master without the
setting gets a fresh temporary folder, which is what tests run with.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    except Exception:
        return None
    if jdir is not None and jdir.isDefined():
        return str(jdir.get())
    return None


def workspace(spark: SparkSession) -> str:
    """Return the shared work folder of this session.

    Order of preference: the checkpoint folder already set on the context,
    then the ``spark.checkpoint.dir`` setting.  With neither, a ``local``
    master gets a new temporary folder; any other master is an error,
    because a machine-local folder would be invisible to other executors.
    """
    current = _context_checkpoint_dir(spark)
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; set it to a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="farebox-")
    spark.sparkContext.setCheckpointDir(configured)
    return (_context_checkpoint_dir(spark) or configured).rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the workspace for one run of a job."""
    return f"{workspace(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
