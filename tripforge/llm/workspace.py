"""Intermediate tables in the cluster's shared folder.

Multi-step jobs store what later steps read, so that a lost executor repeats one
step and not the whole lineage.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.sources.storage import shared_root, unique_token


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Rows go to Python functions 4 MB at a time, unless the session has a limit of its own.

    An executor holds each batch several times, partly outside its heap. With Spark's 64 MB
    that adds up to hundreds of megabytes when texts are long.
    """
    if spark.conf.get(BATCH_BYTES, None) is not None:
        yield
        return
    spark.conf.set(BATCH_BYTES, "4m")
    try:
        yield
    finally:
        spark.conf.unset(BATCH_BYTES)


class Workspace:
    """A fresh folder for one run under the session's ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = f"{shared_root(spark)}/{purpose}-{unique_token()}"
        self._count = 0

    def path(self, name: str) -> str:
        self._count += 1
        return f"{self.root}/{self._count:03d}-{name}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write a DataFrame once and return the stored table."""
        path = self.path(name)
        with small_batches(self.spark):
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def send_if_small(stored: DataFrame, most_rows: int = 500_000) -> DataFrame:
    """Have a stored table of a few numbers per row sent to all executors, if it is short.

    Longer ones are joined by a shuffle.
    """
    return F.broadcast(stored) if stored.count() <= most_rows else stored
