"""Intermediate tables and checked broadcasts shared by the text jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.workspace import new_run_dir

# A table of ids or digests is sent to every task only up to this many rows.
BROADCAST_ROWS = 1_000_000
# A key is common from this many rows on, or this share of all rows if that is more.
# So there are 100,000 common keys at most.
COMMON_ROWS, COMMON_SHARE = 1000, 1e-5


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps then start from files that every executor sees, so a lost
    executor costs the tasks it ran and not the steps before them.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_or_shuffled(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if a count shows that it is small, else as
    it is, for a shuffle join.  ``df`` should be stored, as it is read twice."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def join_repeated(rows: DataFrame, table: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` to a ``table`` that has one row for each key ``on``.

    Keys may have any share of all rows.  What ``table`` says of common keys is
    sent to every task, so their rows stay where they are; the others are joined
    by a shuffle.  Both sides should be stored, as they are read several times.
    """
    if table.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(table), on, how)
    least = max(COMMON_ROWS, rows.count() * COMMON_SHARE)
    common = rows.groupBy(on).agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > least)
    common = stored(common.select(on), "common_keys")
    rare_rows, common_rows = (rows.join(F.broadcast(common), on, side) for side in ("left_anti", "left_semi"))
    known = stored(table.join(F.broadcast(common), on, "left_semi"), "common_rows")
    return rare_rows.join(table, on, how).unionByName(common_rows.join(F.broadcast(known), on, how))
