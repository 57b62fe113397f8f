"""Intermediate tables in the folder that all executors share.

A job that scans its own intermediate results more than once, or that loops,
stores them as parquet in a fresh folder below ``spark.checkpoint.dir``.  The
stored rows survive lost executors, and the folder goes when the job ends.
"""

from __future__ import annotations

import uuid
from types import TracebackType

from pyspark.sql import DataFrame, SparkSession

from navspark.sources.sinks import work_dir

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH = 1 << 22


class Scratch:
    """A fresh folder of one job run; use as a context manager.

    ``keep`` stores what the job returns: it stays when the folder goes.  With
    ``batch_bytes``, Python functions get rows in batches of about so many bytes
    meanwhile: whole texts in batches of Spark's usual size take much memory.
    """

    def __init__(self, spark: SparkSession, purpose: str, batch_bytes: int | None = None) -> None:
        self.spark = spark
        self.batch_bytes = batch_bytes
        self.folder = f"{work_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
        self._count = 0

    def __enter__(self) -> Scratch:
        if self.batch_bytes:
            self._bytes_before = self.spark.conf.get(BATCH_BYTES_CONF, None)
            self.spark.conf.set(BATCH_BYTES_CONF, str(self.batch_bytes))
        return self

    def __exit__(self, kind: type | None, error: BaseException | None, trace: TracebackType | None) -> None:
        if self.batch_bytes and self._bytes_before is None:
            self.spark.conf.unset(BATCH_BYTES_CONF)
        elif self.batch_bytes:
            self.spark.conf.set(BATCH_BYTES_CONF, self._bytes_before)
        self.remove(f"{self.folder}/steps")

    def path(self, name: str) -> str:
        """A path in the folder that nothing has used yet."""
        self._count += 1
        return f"{self.folder}/steps/{self._count:03d}-{name}"

    def store(self, df: DataFrame, name: str = "table") -> DataFrame:
        """Write ``df`` and return the stored rows."""
        path = self.path(name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep(self, df: DataFrame) -> DataFrame:
        """Write the job's result, which outlives the folder of its steps."""
        path = f"{self.folder}/result"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self, path: str) -> None:
        """Delete a path that this object has written."""
        jvm = self.spark.sparkContext._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
