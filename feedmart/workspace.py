"""Where a job keeps the tables it publishes.

Published tables, exports and streaming checkpoints live under a shared
folder that every executor can reach.  On a cluster that folder is the one
named by ``spark.checkpoint.dir``; the same folder backs
``DataFrame.checkpoint()`` so long lineages can be cut.  Only a local-mode
session without that setting gets a fresh temporary folder, so tests run
anywhere.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Local-mode fallback folders, one per SparkContext, made by this process.
_LOCAL_ROOTS: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder of this session, creating one only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or _LOCAL_ROOTS.get(id(sc))
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_KEY} to a folder shared by all executors before running feedmart jobs"
            )
        root = _LOCAL_ROOTS[id(sc)] = tempfile.mkdtemp(prefix="feedmart-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root.rstrip("/") + "/lineage")
    return root.rstrip("/")


def new_run_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/feedmart-runs/{job}-{uuid.uuid4().hex[:12]}"
