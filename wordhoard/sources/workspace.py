"""Where jobs write their tables.

Jobs that persist intermediate or final tables (the dictionary store, quarantine
tables, index snapshots, stream checkpoints) write under the shared folder the
cluster names in ``spark.checkpoint.dir``. Each run takes a fresh sub-folder, so a
rerun never reads or clobbers another run's files, and nothing is ever deleted.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster it must be configured (``spark.checkpoint.dir``): a folder on one
    machine is not shared. A local-mode session runs every task in one process, so
    when it names no folder a new temporary one is made and set as its checkpoint
    folder."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wordhoard-"))
        found = sc.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder every executor can reach."
        )
    return found.rstrip("/")


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder path under the shared folder for one run of `job`."""
    return f"{shared_dir(spark)}/wordhoard/{job}-{uuid.uuid4().hex}"


def checkpointed(df):
    """`df` checkpointed (eagerly, reliably) to the shared checkpoint folder: its
    rows are written once and later reads start from them, so the lineage is cut
    and a lost executor costs a re-read, not a recomputation."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
