"""Intermediate tables of one job, stored where all machines can read them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from playtrail.session import checkpoint_dir


class Workspace:
    """A folder of its own below the shared checkpoint folder.

    Tables kept here are compressed Parquet, so a lost executor costs only the
    tasks it was running, and a table can be removed once nothing reads it any
    more.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.folder = f"{checkpoint_dir(spark)}/work-{uuid.uuid4().hex}"
        self.kept: list[tuple[DataFrame, str]] = []

    def keep(self, df: DataFrame) -> DataFrame:
        """The same rows, written and read back, with their lineage cut."""
        path = f"{self.folder}/{len(self.kept)}"
        df.write.option("compression", "zstd").parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.kept.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that this workspace wrote, after their last use."""
        for table, place in self.kept:
            if any(table is other for other in tables):
                path = self.spark._jvm.org.apache.hadoop.fs.Path(place)
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
