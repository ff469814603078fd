"""Where jobs put what they write when the caller gives no folder.

On a cluster that is the shared folder named by ``spark.checkpoint.dir``,
never a machine-local one.  A local session without the setting gets a fresh
folder of its own (and records it in the setting), which is how tests run.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="tieout-")
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of ``name``."""
    return os.path.join(shared_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def remove_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`fresh_dir` named earlier in the same run."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The context's checkpoint folder, placed under the shared root if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = os.path.join(shared_root(spark), "checkpoints")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path
