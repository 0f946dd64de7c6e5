"""Where jobs put intermediate and output folders when the caller names none.

Jobs that must write (an extract's CSV, a model, a text export) take their
output path as an argument. When a caller passes none, the job takes a fresh folder under the session's checkpoint directory, which on
a cluster is a shared file system every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``).

    A session in local mode with no such folder gets a private one, since its
    executors share the driver's disk; any other session must name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="postsift-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a location every executor can read and write."
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/postsift/{name}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Path of a Parquet table ``name`` kept in the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"
