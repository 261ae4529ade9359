"""Streaming jobs over the review log.

Re-sent copies are equal in every column and count once, whichever batch they
come in.  Every micro-batch is compared with the digests of the rows processed
before it, which are kept beside the stream's checkpoint, so results depend
neither on the order of arrival nor on batching or restarts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators.interactions import build_interactions
from shelfwise.sources.schemas import REVIEWS
from shelfwise.streaming.seen import each_row_once
from shelfwise.streaming.snapshots import SnapshotTable
from shelfwise.streaming.sources import AVAILABLE_NOW, file_stream, run_to_end

# Reviews that arrive later than this after being written are left out of the weekly table.
LATENESS = "30 days"
WEEK = "7 days"
# Epoch day 0 was a Thursday; shifting by 4 days starts weeks on Monday.
WEEK_START_OFFSET = "4 days"


def _start_once(
    stream: DataFrame, process, columns: list[str], checkpoint: str, trigger: dict | None
) -> StreamingQuery:
    """Start handing ``columns`` of every review that isn't a copy to ``process``."""
    return (
        stream.writeStream.foreachBatch(each_row_once(process, f"{checkpoint}/seen_rows", "loaded_at", columns))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def valid_ratings(stream: DataFrame) -> DataFrame:
    return stream.filter(F.col("parent_asin").isNotNull() & F.col("rating").between(1.0, 5.0))


def start_reviews_to_interactions(
    spark: SparkSession,
    source: str,
    users: DataFrame,
    products: DataFrame,
    out_path: str,
    checkpoint: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start appending ``num_id, num_product, rating, reviewed_at, loaded_at``
    for every new, matching, rated review.  Each batch replaces its own folder
    under ``out_path``, so restarts neither lose nor repeat rows.  ``trigger`` is
    passed to ``DataStreamWriter.trigger`` (default: process what is available)."""
    stream = file_stream(spark, source, REVIEWS, file_pattern, max_files_per_trigger)

    def append(fresh: DataFrame, batch_id: int) -> None:
        triples = build_interactions(fresh, users, products, extra_columns=("reviewed_at", "loaded_at"))
        triples.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    columns = ["user_id", "parent_asin", "rating", "reviewed_at", "loaded_at"]
    return _start_once(stream, append, columns, checkpoint, trigger)


def reviews_to_interactions(spark: SparkSession, source: str, users: DataFrame, products: DataFrame,
                            out_path: str, checkpoint: str, **options) -> DataFrame:
    """Process the available reviews and return the interactions table."""
    run_to_end(start_reviews_to_interactions(spark, source, users, products, out_path, checkpoint, **options))
    return spark.read.parquet(out_path).drop("batch_id")


TOTALS_SCHEMA = "parent_asin string, review_count bigint, rating_sum double, mean_rating double, last_loaded_at timestamp"
WEEKLY_KEYS = ["parent_asin", "week_start", "week_end"]
WEEKLY_SCHEMA = (
    "parent_asin string, week_start timestamp, week_end timestamp, review_count bigint, "
    "rating_sum double, mean_rating double"
)



def star_totals() -> list[Column]:
    """Aggregates that turn rows with counts and sums of stars into totals."""
    n, stars = F.sum("review_count"), F.sum("rating_sum")
    return [n.alias("review_count"), stars.alias("rating_sum"), (stars / n).alias("mean_rating")]


def start_product_rating_totals(
    spark: SparkSession,
    source: str,
    out_root: str,
    checkpoint: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start maintaining review count, star sum, mean and latest arrival per
    product in the snapshot table at ``out_root``."""
    stream = file_stream(spark, source, REVIEWS, file_pattern, max_files_per_trigger)
    table = SnapshotTable(out_root, ["parent_asin"])
    totals = [*star_totals(), F.max("last_loaded_at").alias("last_loaded_at")]

    def add(fresh: DataFrame, batch_id: int) -> None:
        stars = fresh.select(
            "parent_asin",
            F.lit(1).cast("long").alias("review_count"),
            F.col("rating").alias("rating_sum"),
            F.col("loaded_at").alias("last_loaded_at"),
        )
        table.add(stars, batch_id, totals)

    return _start_once(valid_ratings(stream), add, ["parent_asin", "rating", "loaded_at"], checkpoint, trigger)


def product_rating_totals(spark: SparkSession, source: str, out_root: str, checkpoint: str, **options) -> DataFrame:
    """Process the available reviews and return the current totals."""
    run_to_end(start_product_rating_totals(spark, source, out_root, checkpoint, **options))
    return read_snapshot(spark, SnapshotTable(out_root, ["parent_asin"]), TOTALS_SCHEMA)


def start_weekly_product_ratings(
    spark: SparkSession,
    source: str,
    out_root: str,
    checkpoint: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    lateness: str = LATENESS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start maintaining stars per product and week of writing.

    A review is late when it arrived (``loaded_at``) more than ``lateness``
    after it was written (``reviewed_at``); late reviews are dropped by an
    explicit filter, so the result does not depend on how the stream is cut
    into batches.
    """
    stream = file_stream(spark, source, REVIEWS, file_pattern, max_files_per_trigger)
    on_time = F.col("loaded_at") <= F.col("reviewed_at") + F.expr(f"INTERVAL {lateness}")
    table = SnapshotTable(out_root, WEEKLY_KEYS)

    def add(fresh: DataFrame, batch_id: int) -> None:
        week = F.window("reviewed_at", WEEK, WEEK, WEEK_START_OFFSET)
        stars = fresh.withColumn("week", week).select(
            "parent_asin",
            F.col("week.start").alias("week_start"),
            F.col("week.end").alias("week_end"),
            F.lit(1).cast("long").alias("review_count"),
            F.col("rating").alias("rating_sum"),
        )
        table.add(stars, batch_id, star_totals())

    columns = ["parent_asin", "rating", "reviewed_at"]
    return _start_once(valid_ratings(stream).filter(on_time), add, columns, checkpoint, trigger)


def weekly_product_ratings(spark: SparkSession, source: str, out_root: str, checkpoint: str, **options) -> DataFrame:
    """Process the available reviews and return the current weekly table."""
    run_to_end(start_weekly_product_ratings(spark, source, out_root, checkpoint, **options))
    return read_snapshot(spark, SnapshotTable(out_root, WEEKLY_KEYS), WEEKLY_SCHEMA)


def read_snapshot(spark: SparkSession, table: SnapshotTable, schema: str) -> DataFrame:
    current = table.read(spark)
    return current if current is not None else spark.createDataFrame([], schema)
