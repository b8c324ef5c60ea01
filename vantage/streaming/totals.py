"""A word-totals table updated in place by numbered batches, each applied once.

The table is a series of snapshots ``<root>/version=<n>/batch=<id>``: version n
came about by adding batch ``id`` to version n - 1, in whatever order batches
arrive.  A snapshot counts only once Spark has marked its write as completed;
what a crash leaves behind is ignored.  Applying a batch again changes
nothing, so a restarted job can replay its batches.  One job writes at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.sources.tables import folder_names, path_exists


class TotalsTable:
    def __init__(self, spark: SparkSession, root: str, key: str = "word", value: str = "total"):
        self.spark = spark
        self.root = root
        self.key = key
        self.value = value

    def snapshots(self) -> list[tuple[int, int]]:
        """Version and batch id of every completed snapshot, oldest first."""
        found = []
        for version in folder_names(self.spark, self.root):
            for batch in folder_names(self.spark, f"{self.root}/{version}"):
                if path_exists(self.spark, f"{self.root}/{version}/{batch}/_SUCCESS"):
                    found.append((int(version.split("=")[1]), int(batch.split("=")[1])))
        return sorted(found)

    def _load(self, version: int, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/version={version}/batch={batch_id}")

    def apply(self, batch_id: int, counts: DataFrame, count_col: str = "count") -> bool:
        """Add ``counts`` (key, count) as batch ``batch_id``; False if already applied."""
        done = self.snapshots()
        if batch_id in {b for _, b in done}:
            return False
        new = counts.select(F.col(self.key), F.col(count_col).cast("long").alias(self.value))
        if done:
            new = self._load(*done[-1]).select(self.key, self.value).unionByName(new)
        merged = new.groupBy(self.key).agg(F.sum(self.value).alias(self.value))
        version = done[-1][0] + 1 if done else 1
        merged.write.mode("overwrite").parquet(f"{self.root}/version={version}/batch={batch_id}")
        return True

    def read(self) -> DataFrame:
        """The latest snapshot."""
        done = self.snapshots()
        if not done:
            return self.spark.createDataFrame([], f"{self.key} string, {self.value} long")
        return self._load(*done[-1]).select(self.key, self.value)
