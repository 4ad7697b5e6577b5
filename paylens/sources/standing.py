"""A Parquet table that changes as a whole: each change is a new version, seen only once it is complete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class StandingTable:
    """Versions of one table in a folder, numbered from 1.

    A version counts once Spark has marked its write as finished, so readers and
    a writer that starts again after a failure go on from the last whole one.
    Earlier versions stay, for readers that still use them and for going back.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType) -> None:
        self.spark, self.folder, self.schema = spark, folder.rstrip("/"), schema

    def _numbers(self) -> tuple[int, int]:
        """The newest complete version, and the newest of all, or 0."""
        root = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        files = root.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not files.exists(root):
            return 0, 0
        found = {int(entry.getPath().getName().partition("=")[2]): entry.getPath() for entry in files.listStatus(root)
                 if entry.getPath().getName().startswith("version=")}
        finished = [n for n, path in found.items() if files.exists(self.spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"))]
        return max(finished, default=0), max(found, default=0)

    def current(self) -> DataFrame:
        """The rows of the newest complete version; none before the first."""
        version, _ = self._numbers()
        if not version:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/version={version:06d}")

    def replace(self, rows: DataFrame) -> int:
        """Store rows as the next version, which may be computed from the current one; returns its number."""
        number = self._numbers()[1] + 1
        rows.select(*self.schema.fieldNames()).write.parquet(f"{self.folder}/version={number:06d}")
        return number
