"""Intermediate tables of one run, written to the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labweave.session import new_run_dir


class Scratch:
    """Named tables under a new folder of ``spark.checkpoint.dir``.

    A written table cuts the lineage: a lost executor costs the tasks it ran, not the stages before. ``drop`` removes a
    table that this object wrote, once nothing reads it any more.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.folder = new_run_dir(spark, job)
        self._written: set[str] = set()

    def keep(self, table: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        table.write.parquet(path)
        self._written.add(name)
        return self.spark.read.schema(table.schema).parquet(path)

    def drop(self, *names: str) -> None:
        jvm = self.spark.sparkContext._jvm
        for name in names:
            if name not in self._written:
                raise ValueError(f"this run wrote no table {name}")
            path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self._written.remove(name)
