"""A table written from micro-batches so that a restarted stream never loses or repeats rows.

``BatchTable`` keeps one committed attempt per batch id: a batch replayed
after a restart finds its committed attempt and writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termsift.sources import storage


class BatchTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _batch(self, batch_id: int) -> str:
        return f"{self.root}/batch={batch_id:012d}"

    def append(self, rows: DataFrame, batch_id: int) -> None:
        folder = self._batch(batch_id)
        if storage.completed_attempt(self.spark, folder) is None:
            rows.write.parquet(storage.new_attempt(folder))

    def paths(self) -> list[str]:
        found = []
        for name in storage.children(self.spark, self.root):
            if name.startswith("batch="):
                done = storage.completed_attempt(self.spark, f"{self.root}/{name}")
                if done:
                    found.append(done)
        return found

    def read(self, schema: str) -> DataFrame:
        paths = self.paths()
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
