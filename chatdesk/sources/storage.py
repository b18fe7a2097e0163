"""Where jobs keep what they write: folders under `spark.checkpoint.dir`.

On a cluster that setting names a shared folder every executor can reach.
It is read from the session.  Only a local session without the setting gets
a folder of its own, so that tests and single-machine runs work too.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for local runs only."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="chatdesk-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder for one run's output, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/chatdesk/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """A new folder that is removed again at the end of the block."""
    folder = fresh_folder(spark, purpose)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
