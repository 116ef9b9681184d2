"""Tables that a job writes between its steps, in the folder shared by all executors.

A written table survives lost executors and cuts the lineage, so later steps
never repeat earlier ones.  It also takes less disk than a checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.session import new_run_folder


class Staging:
    """A fresh folder for one run's tables; only tables written here are ever removed."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self.spark = spark
        self.folder = new_run_folder(spark, label)
        self.written: dict[str, str] = {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` under ``name`` and return the written table."""
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        self.written[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables of this run that no later step reads."""
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.written.pop(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
