"""Where jobs keep what they write: the cluster's shared checkpoint folder.

Jobs that store intermediate or result tables, or cut long lineage, write
under the folder the session names in ``spark.checkpoint.dir``.  On a
cluster that folder is shared storage visible to every executor, so the
written data survives the loss of any executor.  Each call to
:func:`new_location` returns a fresh folder, so a job never writes over its
inputs or over another run's output.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

SUBFOLDER = "meterseries"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; also registers it for ``DataFrame.checkpoint``."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if not root:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def path_kind(spark: SparkSession, path: str) -> str | None:
    """``file`` or ``folder`` as the file system behind ``path`` has it, or None if nothing is there."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not system.exists(where):
        return None
    return "folder" if system.getFileStatus(where).isDirectory() else "file"


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders whose path matches a glob ``pattern``."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    system = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [found.getPath().toString() for found in system.globStatus(where) or []]


def new_location(spark: SparkSession, kind: str) -> str:
    """A new, unique folder under the checkpoint root for data of ``kind``."""
    return posixpath.join(checkpoint_root(spark), SUBFOLDER, kind, uuid.uuid4().hex)
