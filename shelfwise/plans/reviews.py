"""Review-log reports: per-product summaries, repeat reviews and catalog drift.

Each aggregation pre-aggregates on a finer key before grouping by product, so
a product holding a large share of all reviews is reduced map-side and never
ships its raw rows to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.hashing import row_fingerprint
from shelfwise.functions.text import non_empty
from shelfwise.operators.dedup import catalog_records
from shelfwise.sources.tables import Tables

# Bits of sketch precision for distinct-reviewer estimates: 2^12 buckets,
# about 1.6% relative standard error, exact for small counts.
HLL_LG_K = 12


def valid_rating(c: Column | None = None) -> Column:
    r = F.col("rating") if c is None else c
    return r.between(1.0, 5.0)


def product_review_summary(reviews: DataFrame) -> DataFrame:
    """Rows, distinct reviewers, valid ratings, mean stars and review-time span per product."""
    ok = valid_rating()
    per_reviewer = (
        reviews.filter(F.col("parent_asin").isNotNull())
        .groupBy("parent_asin", "user_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(ok).alias("rated"),
            F.sum(F.when(ok, F.col("rating"))).alias("rating_sum"),
            F.min("reviewed_at").alias("first_review"),
            F.max("reviewed_at").alias("last_review"),
        )
    )
    return per_reviewer.groupBy("parent_asin").agg(
        F.sum("rows").alias("review_rows"),
        F.count("user_id").alias("reviewers"),
        F.sum("rated").alias("rated_rows"),
        F.try_divide(F.sum("rating_sum"), F.sum("rated")).alias("mean_rating"),
        F.min("first_review").alias("first_review"),
        F.max("last_review").alias("last_review"),
    )


def approx_reviewers_per_product(reviews: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct reviewers per product from mergeable HLL sketches.

    Each task keeps one small sketch per product, so memory and shuffle stay
    bounded by the number of products, not by the number of reviewers.  The
    sketch ignores empty strings, so keys are counted with a letter before them.
    """
    return (
        reviews.filter(F.col("parent_asin").isNotNull())
        .groupBy("parent_asin")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("k"), "user_id"), lg_k)).alias("reviewers"))
    )


def distinct_valid_ratings(reviews: DataFrame) -> DataFrame:
    """(parent_asin, rating) of valid reviews, re-sent copies counted once.

    Copies are found by a 128-bit digest of the whole row, so the long text
    columns are hashed where they are read and never shuffled.
    """
    valid = reviews.filter(F.col("parent_asin").isNotNull() & valid_rating())
    digested = valid.select("parent_asin", "rating", row_fingerprint(reviews).alias("_fp"))
    return digested.dropDuplicates(["parent_asin", "_fp"]).select("parent_asin", "rating")


def stored_vs_review_ratings(meta: DataFrame, reviews: DataFrame) -> DataFrame:
    """Stored catalog average next to the mean of the product's distinct valid reviews."""
    stats = (
        distinct_valid_ratings(reviews)
        .groupBy("parent_asin")
        .agg(F.count(F.lit(1)).alias("review_count"), F.avg("rating").alias("review_mean"))
    )
    records = catalog_records(meta.select("parent_asin", "average_rating", "rating_number"))
    joined = records.join(stats, "parent_asin", "left")
    return joined.select(
        "parent_asin",
        "average_rating",
        "rating_number",
        F.coalesce(F.col("review_count"), F.lit(0)).cast("long").alias("review_count"),
        "review_mean",
        (F.col("average_rating") - F.col("review_mean")).alias("gap"),
    )


def product_rating_drift(meta: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per product and month with reviews, the running mean of all its stars so
    far next to the stored catalog average.

    Months are UTC.  Reviews without a time belong to no month.  Only monthly
    sums reach the running window, so a hot product costs it a row per month.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("reviewed_at") / F.lit(86_400_000_000)).cast("int"))
    valid = reviews.filter(F.col("parent_asin").isNotNull() & valid_rating() & F.col("reviewed_at").isNotNull())
    monthly = (
        valid.select("parent_asin", "rating", F.trunc(day, "month").alias("month"), row_fingerprint(reviews).alias("_fp"))
        .dropDuplicates(["parent_asin", "month", "_fp"])
        .groupBy("parent_asin", "month")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars"))
    )
    so_far = Window.partitionBy("parent_asin").orderBy("month")
    running = monthly.select(
        "parent_asin",
        "month",
        F.sum("n").over(so_far).alias("review_count"),
        (F.sum("stars").over(so_far) / F.sum("n").over(so_far)).alias("running_mean"),
    )
    records = catalog_records(meta.select("parent_asin", "average_rating"))
    return running.join(records, "parent_asin").withColumn("gap", F.col("average_rating") - F.col("running_mean"))


def repeat_reviews(reviews: DataFrame) -> DataFrame:
    """User and product pairs with more than one review row.

    ``distinct_rows`` tells re-sent copies (equal in every column) apart from
    genuine repeat reviews; ``distinct_ratings`` shows whether the user
    changed their mind.
    """
    keyed = reviews.filter(non_empty(F.col("user_id")) & F.col("parent_asin").isNotNull())
    per_copy = (
        keyed.withColumn("_fp", row_fingerprint(reviews))
        .groupBy("user_id", "parent_asin", "_fp")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("rating").alias("rating"),
            F.min("reviewed_at").alias("reviewed_at"),
        )
    )
    pairs = per_copy.groupBy("user_id", "parent_asin").agg(
        F.sum("copies").alias("review_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("rating").alias("distinct_ratings"),
        F.min("reviewed_at").alias("first_review"),
        F.max("reviewed_at").alias("last_review"),
    )
    return pairs.filter(F.col("review_rows") > 1)


def product_review_summary_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_review_summary(Tables(spark, tables_dir).reviews())


def approx_reviewers_per_product_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_reviewers_per_product(Tables(spark, tables_dir).reviews())


def stored_vs_review_ratings_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stored_vs_review_ratings(t.product_meta(), t.reviews())


def repeat_reviews_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeat_reviews(Tables(spark, tables_dir).reviews())


def product_rating_drift_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return product_rating_drift(t.product_meta(), t.reviews())
