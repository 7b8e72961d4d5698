"""Where jobs keep stored tables and stream progress.

On a cluster this is the shared folder named by ``spark.checkpoint.dir``: every
executor and a restarted driver can reach it, and it survives lost executors.
A machine-local temporary folder is used only when Spark runs in local mode and
no checkpoint folder is configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def configured_checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's shared checkpoint folder, if one is configured."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def shared_root(spark: SparkSession) -> str:
    """The shared storage root, setting a local one only for local-mode sessions."""
    found = configured_checkpoint_dir(spark)
    if found:
        return found.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="tripforge-")
    spark.sparkContext.setCheckpointDir(local)
    return configured_checkpoint_dir(spark).rstrip("/")


def unique_token() -> str:
    """A short token that names one run's schemas and folders."""
    return uuid.uuid4().hex[:12]


def _shared_folder(spark: SparkSession, path: str):
    """Hadoop's file system of a path, which may lie in any store that Spark reads, and the path in it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), folder


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder lies at a path."""
    store, folder = _shared_folder(spark, path)
    return store.exists(folder)


class RunFolders:
    """Folders that this process has made. Only these can be removed."""

    def __init__(self):
        self._made: set[str] = set()

    def note(self, path: str) -> str:
        self._made.add(path)
        return path

    def remove(self, spark: SparkSession, path: str) -> bool:
        """Remove a noted folder with all it holds; any other path stays as it is."""
        if path not in self._made:
            return False
        store, folder = _shared_folder(spark, path)
        store.delete(folder, True)
        self._made.remove(path)
        return True
