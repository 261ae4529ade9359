"""Dense integer ids for new keys, numbered without a single-partition step.

A global ``row_number()`` without ``partitionBy`` would pull every new key
into one task.  Instead keys are range-partitioned and sorted, the layout is
materialised with a reliable checkpoint (so both passes below see the same
partitions even after an executor is lost), each partition is counted, and
every row adds its partition's offset to its position inside the partition.
Only one count per partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT_LIMIT = 2**31


def max_id(dictionary: DataFrame, column: str = "num") -> int:
    """The largest id in use, or -1 for an empty dictionary."""
    row = dictionary.agg(F.max(column).alias("m")).first()
    return -1 if row is None or row["m"] is None else int(row["m"])


def assign_consecutive_ids(
    keys: DataFrame,
    order: Sequence[Column],
    start: int,
    id_col: str = "num",
    partitions: int | None = None,
    limit: int | None = INT_LIMIT,
) -> DataFrame:
    """Give the rows of ``keys`` the ids ``start, start+1, ...`` in ``order``.

    ``order`` must be total over the rows for the numbering to be
    reproducible.  Raises when the ids would reach ``limit``.
    """
    spark = keys.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = keys.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    positioned = laid_out.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33)
    )
    counts = sorted((r["_pid"], r["count"]) for r in positioned.groupBy("_pid").count().collect())
    offsets, running = [], 0
    for pid, c in counts:
        offsets.append((pid, running))
        running += c
    if limit is not None and start + running > limit:
        raise ValueError(f"new ids would reach {start + running - 1}, past the id limit {limit - 1}")
    if not offsets:
        return positioned.drop("_pid", "_pos").withColumn(id_col, F.lit(None).cast("long"))
    offset_df = spark.createDataFrame(offsets, "_pid int, _offset long")
    # One row per partition: bounded by the partition count.
    numbered = positioned.join(F.broadcast(offset_df), "_pid")
    return numbered.withColumn(
        id_col, (F.lit(start) + F.col("_offset") + F.col("_pos")).cast("long")
    ).drop("_pid", "_pos", "_offset")


def new_keys(candidates: DataFrame, column: str, dictionary: DataFrame, key: str) -> DataFrame:
    """Distinct non-null, non-empty values of ``column`` that are not keys of
    ``dictionary``, compared as exact text; returned in a column ``key``."""
    values = (
        candidates.select(F.col(column).alias(key))
        .filter(F.col(key).isNotNull() & (F.col(key) != ""))
        .distinct()
    )
    return values.join(dictionary.select(key), key, "left_anti")


def extend_dictionary(
    dictionary: DataFrame, candidates: DataFrame, column: str, key: str
) -> DataFrame:
    """New entries ``(key, num)`` for unseen keys, numbered after the largest id."""
    fresh = new_keys(candidates, column, dictionary, key)
    return assign_consecutive_ids(fresh, [F.col(key)], max_id(dictionary) + 1).select(key, "num")
