"""Intermediate tables in the cluster's shared folder.

Iterative operators cut their lineage by writing a table and reading it back:
lost executors then cost a re-read, not a recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.session import fresh_output_dir


class Workspace:
    """The tables that one call of an operator writes.

    ``drop`` removes a table of this workspace once nothing reads it any
    more; tables that the returned DataFrame reads stay.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = fresh_output_dir(spark, purpose)
        self.paths: dict[int, str] = {}
        self.made = 0

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame that reads it."""
        path = f"{self.folder}/t{self.made}"
        self.made += 1
        df.write.parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(saved)] = path
        return saved

    def drop(self, saved: DataFrame) -> None:
        """Remove a table that ``save`` of this workspace returned."""
        path = self.paths.pop(id(saved))
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
