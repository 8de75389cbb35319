"""Tables that a job rewrites step by step, keeping only the newest version."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dealscope.session import fresh_folder


class Versions:
    """A table that is rewritten as a whole; each new version replaces the one this object wrote before."""

    def __init__(self, name: str):
        self.name, self.folder = name, None

    def replace(self, rows: DataFrame) -> DataFrame:
        spark, before = rows.sparkSession, self.folder
        self.folder = fresh_folder(spark, self.name)
        rows.write.option("compression", "zstd").parquet(self.folder)
        if before:
            path = spark._jvm.org.apache.hadoop.fs.Path(before)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        return spark.read.schema(rows.schema).parquet(self.folder)
