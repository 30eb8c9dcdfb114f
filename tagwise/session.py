"""Where jobs keep checkpoints, stream progress and intermediate tables.

On a cluster the session names a shared folder in ``spark.checkpoint.dir``;
every executor and a restarted driver can reach it. Only a local-mode session
without that setting gets a fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for ``Dataset.checkpoint``.

    Raises on a cluster session without ``spark.checkpoint.dir``; a local
    session without it gets a new private folder, which its context remembers.
    """
    sc = spark.sparkContext
    base = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="tagwise-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of ``name``."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def reliable(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used for inputs that iterative training scans many times: a lost executor
    then costs a re-read of the checkpoint files, not a recomputation of the
    whole plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
