"""Shared folders for job state, outputs and lineage cuts.

Every folder a job writes on its own lives under the cluster's shared
checkpoint folder, ``spark.checkpoint.dir``, so that it survives the loss of
any executor and is visible to all of them.  The setting is read from the
session.  On a cluster a job refuses to run without it rather than fall
back to a machine-local folder; a local-mode session (one machine, as in
tests) without it gets a fresh temporary folder.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

LOG = logging.getLogger(__name__)


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor shares")
        root = tempfile.mkdtemp(prefix="gridtally-")
        LOG.warning("spark.checkpoint.dir is not set; using %s on this machine", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/gridtally/{job}-{uuid.uuid4().hex[:12]}"
