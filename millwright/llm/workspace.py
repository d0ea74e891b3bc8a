"""Intermediate tables in the cluster's shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright.sources.tables import scratch_dir


class Workspace:
    """A new folder for the intermediate tables of one run.

    Saved tables cut the lineage and survive lost executors.  ``drop``
    removes a table that this workspace wrote, once no result needs it.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = scratch_dir(spark, purpose)
        self._written: set[str] = set()

    def save(self, frame: DataFrame, name: str) -> DataFrame:
        """Write ``frame`` as a Parquet table and return it as read back."""
        if name in self._written:
            raise ValueError(f"{name!r} was already written in this run")
        path = f"{self.folder}/{name}"
        frame.write.parquet(path)
        self._written.add(name)
        return self.spark.read.schema(frame.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in names:
            self._written.remove(name)
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
