"""Processing each row of a stream once, however often and late copies of it arrive.

The digests of all processed rows are kept in a table of their own, in folders
by batch and by the 30-day period of a row's time stamp.  Copies are equal in every
column, so a batch is only compared with the periods that it holds itself.  There
is no time limit after which a row would be forgotten or come too late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.hashing import row_fingerprint

PERIOD_SECONDS = 30 * 86400
SEEN_SCHEMA = "h1 long, h2 long, batch_id long, period long"
DIGEST = ["period", "h1", "h2"]


def unseen_rows(batch: DataFrame, batch_id: int, root: str, time_col: str, columns: list[str]) -> DataFrame:
    """``columns`` and the digest of each distinct row that no earlier batch had."""
    period = F.coalesce(F.floor(F.unix_seconds(time_col) / PERIOD_SECONDS), F.lit(-1)).cast("long")
    rows = (
        batch.withColumn("_digest", row_fingerprint(batch))
        .select(*columns, period.alias("period"), "_digest.h1", "_digest.h2")
        .dropDuplicates(DIGEST)
    )
    try:
        seen = batch.sparkSession.read.schema(SEEN_SCHEMA).parquet(root)
    except AnalysisException:  # the first batch
        return rows
    periods = [row["period"] for row in batch.select(period.alias("period")).distinct().collect()]
    seen = seen.filter((F.col("batch_id") < batch_id) & F.col("period").isin(periods))
    return rows.join(seen.select(*DIGEST), DIGEST, "left_anti")


def each_row_once(
    process: Callable[[DataFrame, int], None], root: str, time_col: str, columns: list[str]
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that hands only new rows to ``process``.

    A batch that is replayed after a failure gets the same rows again, so
    ``process`` should replace what it wrote for that batch id.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen_rows(batch, batch_id, root, time_col, columns).persist()
        try:
            process(fresh.select(*columns), batch_id)
            digests = fresh.select(*DIGEST).hint("rebalance", "period")
            digests.write.mode("overwrite").partitionBy("period").parquet(f"{root}/batch_id={batch_id}")
        finally:
            fresh.unpersist()

    return run
