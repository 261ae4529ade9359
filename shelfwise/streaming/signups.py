"""Registering signup names from the request stream, each number issued once.

Every micro-batch numbers the names that are new against the dictionary as
of the previous batch, in order of each name's first request, continuing
after the largest number issued so far.  A batch writes its entries to its
own folder, keyed by batch id and replaced if the batch is replayed, so a
restart neither reissues nor skips numbers.  The users dictionary is the
base table plus every committed batch folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions.text import non_empty
from shelfwise.operators.ids import assign_consecutive_ids
from shelfwise.sources.schemas import APP_REQUESTS
from shelfwise.streaming.sources import AVAILABLE_NOW, file_stream, run_to_end

REGISTRY_SCHEMA = "user_id string, num bigint, first_request_id bigint, batch_id bigint"


def registered_before(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    try:
        reg = spark.read.schema(REGISTRY_SCHEMA).parquet(f"{root}/registered")
    except AnalysisException:
        return spark.createDataFrame([], REGISTRY_SCHEMA)
    return reg if batch_id is None else reg.filter(F.col("batch_id") < batch_id)


def merged_users(users: DataFrame, root: str) -> DataFrame:
    """The users dictionary with every registered name merged in."""
    added = registered_before(users.sparkSession, root).select("user_id", "num")
    return users.select("user_id", "num").unionByName(added)


def register_batch(batch: DataFrame, batch_id: int, users: DataFrame, root: str) -> None:
    spark = batch.sparkSession
    earlier = registered_before(spark, root, batch_id)
    names = batch.filter((F.col("kind") == "signup") & non_empty(F.col("value")))
    first = names.groupBy(F.col("value").alias("user_id")).agg(
        F.min(F.struct("requested_at", "request_id")).alias("_first")
    )
    known = users.select("user_id").unionByName(earlier.select("user_id"))
    fresh = first.join(known, "user_id", "left_anti")
    top = users.agg(F.max("num").alias("m")).first()["m"]
    top_reg = earlier.agg(F.max("num").alias("m")).first()["m"]
    start = max(-1 if top is None else int(top), -1 if top_reg is None else int(top_reg)) + 1
    numbered = assign_consecutive_ids(
        fresh, [F.col("_first.requested_at"), F.col("_first.request_id"), F.col("user_id")], start
    )
    out = numbered.select("user_id", "num", F.col("_first.request_id").alias("first_request_id"))
    out.write.mode("overwrite").parquet(f"{root}/registered/batch_id={batch_id}")


def start_signup_registration(
    spark: SparkSession,
    source: str,
    users: DataFrame,
    root: str,
    checkpoint: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start registering signup names from the request stream."""
    stream = file_stream(spark, source, APP_REQUESTS, file_pattern, max_files_per_trigger)
    signups = stream.filter(F.col("kind") == "signup")
    return (
        signups.writeStream.foreachBatch(lambda df, bid: register_batch(df, bid, users, root))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def signup_registration(spark: SparkSession, source: str, users: DataFrame, root: str, checkpoint: str,
                        **options) -> DataFrame:
    """Process the available signup requests; return every registered name."""
    run_to_end(start_signup_registration(spark, source, users, root, checkpoint, **options))
    return registered_before(spark, root).select("user_id", "num", "first_request_id")
