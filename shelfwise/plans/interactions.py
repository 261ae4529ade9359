"""The ratings matrix, its stable train/test split and the baselines a model must beat."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.interactions import build_interactions, with_split_side
from shelfwise.sources.tables import Tables


def review_interactions(reviews: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """(num_id, num_product, rating) per review matched on ``parent_asin``."""
    return build_interactions(reviews, users, products)


def variant_interactions(reviews: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """As ``review_interactions``, but matching the review's variant code ``asin``."""
    return build_interactions(reviews, users, products, item_key="asin")


def ratings_split(interactions: DataFrame, seed: int = 42) -> DataFrame:
    return with_split_side(interactions, seed)


def baseline_rmse(sided: DataFrame) -> DataFrame:
    """Holdout RMSE of predicting the global and the per-item training mean.

    Computed from per-product sums in two aggregations and no join: for a
    product with training mean m, sum over its test rows of (r - m)^2 is
    sumsq - 2*m*sum + n*m^2; products without training rows use the global
    mean, which is applied once the global sums are known.
    """
    train = F.col("side") == "train"
    test = ~train
    r = F.col("rating")
    per_item = sided.groupBy("num_product").agg(
        F.count_if(train).alias("n_tr"),
        F.sum(F.when(train, r)).alias("s_tr"),
        F.count_if(test).alias("n_te"),
        F.sum(F.when(test, r)).alias("s_te"),
        F.sum(F.when(test, r * r)).alias("q_te"),
    )
    mean_tr = F.col("s_tr") / F.col("n_tr")
    seen = F.col("n_tr") > 0
    sse_seen = F.col("q_te") - 2 * mean_tr * F.col("s_te") + F.col("n_te") * mean_tr * mean_tr
    totals = per_item.agg(
        F.sum("n_tr").alias("train_rows"),
        F.sum("s_tr").alias("s_tr"),
        F.sum("n_te").alias("test_rows"),
        F.sum("s_te").alias("s_te"),
        F.sum("q_te").alias("q_te"),
        F.sum(F.when(seen & (F.col("n_te") > 0), sse_seen)).alias("sse_seen"),
        F.sum(F.when(~seen, F.col("q_te"))).alias("q_unseen"),
        F.sum(F.when(~seen, F.col("s_te"))).alias("s_unseen"),
        F.sum(F.when(~seen, F.col("n_te"))).alias("n_unseen"),
    )
    g = F.try_divide(F.col("s_tr"), F.col("train_rows"))
    n = F.col("test_rows")
    global_sse = F.col("q_te") - 2 * g * F.col("s_te") + n * g * g
    unseen_sse = F.coalesce(
        F.col("q_unseen") - 2 * g * F.col("s_unseen") + F.col("n_unseen") * g * g, F.lit(0.0)
    )
    item_sse = F.coalesce(F.col("sse_seen"), F.lit(0.0)) + unseen_sse
    usable = (F.col("train_rows") > 0) & (n > 0)

    def root_mean(sse):
        return F.when(usable, F.sqrt(F.greatest(sse, F.lit(0.0)) / n))

    return totals.select(
        F.coalesce(F.col("train_rows"), F.lit(0)).cast("long").alias("train_rows"),
        F.coalesce(F.col("test_rows"), F.lit(0)).cast("long").alias("test_rows"),
        root_mean(global_sse).alias("global_mean_rmse"),
        root_mean(item_sse).alias("item_mean_rmse"),
    )


def interactions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return review_interactions(t.reviews(), t.users(), t.products())


def review_interactions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interactions_from_tables(spark, tables_dir)


def variant_interactions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return variant_interactions(t.reviews(), t.users(), t.products())


def ratings_split_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings_split(interactions_from_tables(spark, tables_dir))


def baseline_rmse_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baseline_rmse(ratings_split(interactions_from_tables(spark, tables_dir)))
