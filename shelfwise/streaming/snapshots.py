"""A table of running totals per key, kept current by a stream.

Each micro-batch adds its rows to the previous snapshot and writes the result as
a new snapshot named after the batch id; a one-row entry is then appended to the
table's log.  Readers take the newest logged snapshot.  A batch that is replayed
after a failure rewrites its own snapshot from the same previous one, so replays
are idempotent.  Each snapshot is a full copy, sized by the number of keys
(products), not by the number of events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class SnapshotTable:
    def __init__(self, root: str, keys: Sequence[str]):
        self.root = root.rstrip("/")
        self.keys = list(keys)

    def _log(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.parquet(f"{self.root}/log")
        except AnalysisException:
            return None

    def latest_batch(self, spark: SparkSession, before: int | None = None) -> int | None:
        log = self._log(spark)
        if log is None:
            return None
        if before is not None:
            log = log.filter(F.col("batch_id") < before)
        row = log.agg(F.max("batch_id").alias("b")).first()
        return None if row is None or row["b"] is None else int(row["b"])

    def snapshot_path(self, batch_id: int) -> str:
        return f"{self.root}/snapshots/batch={batch_id:012d}"

    def read(self, spark: SparkSession) -> DataFrame | None:
        latest = self.latest_batch(spark)
        return None if latest is None else spark.read.parquet(self.snapshot_path(latest))

    def add(self, rows: DataFrame, batch_id: int, totals: Sequence[Column]) -> None:
        """Total ``rows`` with the previous snapshot, per key.

        ``totals`` are aggregates over the columns of ``rows``, which the
        snapshot has too, so that they can be applied to both at once.
        """
        spark = rows.sparkSession
        previous = self.latest_batch(spark, before=batch_id)
        if previous is not None:
            old = spark.read.parquet(self.snapshot_path(previous))
            rows = old.select(*rows.columns).unionByName(rows)
        rows.groupBy(*self.keys).agg(*totals).write.mode("overwrite").parquet(self.snapshot_path(batch_id))
        spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("append").parquet(f"{self.root}/log")
