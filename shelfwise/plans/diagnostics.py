"""Data-quality reports: the references the jobs silently drop, and why."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import non_empty
from shelfwise.functions.vectors import is_zero_vector
from shelfwise.operators.joins import skew_aware_join
from shelfwise.sources.tables import Tables


def _unmatched_rows(facts: DataFrame, key: str, dictionary: DataFrame, has_key: Column) -> DataFrame:
    """How many rows are ``without_key``, and whose key is ``unknown`` to the
    dictionary.  Rows are counted per key first, so hot keys cost one row each."""
    counted = facts.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    joined = counted.join(dictionary.withColumn("_known", F.lit(True)), key, "left")

    def rows(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    return joined.agg(
        rows(~has_key).alias("without_key"), rows(has_key & F.col("_known").isNull()).alias("unknown")
    )


def _missing_count(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """Distinct non-null ``left_key`` values with no match in ``right``."""
    keys = left.select(F.col(left_key).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    other = right.select(F.col(right_key).alias("_k"))
    return keys.join(other, "_k", "left_anti").agg(F.count(F.lit(1)).alias("n"))


def dangling_references(
    reviews: DataFrame,
    users: DataFrame,
    products: DataFrame,
    meta: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
) -> DataFrame:
    """Eleven checks, one row each: ``check_name`` and the count ``n``."""
    unknown_user = _unmatched_rows(reviews, "user_id", users.select("user_id"), non_empty(F.col("user_id")))
    unknown_product, unknown_variant = (
        _unmatched_rows(reviews, key, products.select(F.col("parent_asin").alias(key)), F.col(key).isNotNull())
        for key in ("parent_asin", "asin")
    )
    review_rows = [
        ("reviews_null_user", unknown_user, "without_key"),
        ("reviews_unknown_user", unknown_user, "unknown"),
        ("reviews_null_product", unknown_product, "without_key"),
        ("reviews_unknown_product", unknown_product, "unknown"),
        ("reviews_unknown_variant", unknown_variant, "unknown"),
    ]
    key_checks = [
        ("products_without_meta", products, "parent_asin", meta, "parent_asin"),
        ("meta_without_product", meta, "parent_asin", products, "parent_asin"),
        ("users_without_vector", users, "num", user_factors, "id"),
        ("products_without_vector", products, "num", item_factors, "id"),
        ("user_vectors_without_user", user_factors, "id", users, "num"),
        ("item_vectors_without_product", item_factors, "id", products, "num"),
    ]
    counts = [(name, df.select(F.col(column).alias("n"))) for name, df, column in review_rows]
    counts += [(name, _missing_count(*sides)) for name, *sides in key_checks]
    return reduce(
        DataFrame.unionByName, [df.select(F.lit(name).alias("check_name"), F.col("n").cast("long")) for name, df in counts]
    )


def cold_start_users(users: DataFrame, user_factors: DataFrame, reviews: DataFrame) -> DataFrame:
    """Registered users without a factor vector, with their review row counts."""
    cold = users.join(user_factors.select(F.col("id").alias("num")), "num", "left_anti")
    counts = (
        skew_aware_join(reviews.select("user_id"), cold.select("user_id"), "user_id", "left_semi")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("review_rows"))
    )
    return cold.join(counts, "user_id", "left").select(
        "user_id", "num", F.coalesce(F.col("review_rows"), F.lit(0)).cast("long").alias("review_rows")
    )


def products_without_neighbours(products: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Products that get no similar-products list: no vector, or an all-zero one."""
    vectors = item_factors.select(F.col("id").alias("num"), is_zero_vector(F.col("features")).alias("_zero"))
    joined = products.join(vectors, "num", "left")
    reason = F.when(F.col("_zero").isNull(), "no_vector").when(F.col("_zero"), "zero_vector")
    return joined.select("parent_asin", "num", reason.alias("reason")).filter(F.col("reason").isNotNull())


def variant_join_loss(reviews: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Per product, reviews matched by ``parent_asin`` against those matched by ``asin``."""
    rated = reviews.filter(F.col("rating").isNotNull()).select("user_id", "parent_asin", "asin")
    known = skew_aware_join(rated, users.select("user_id"), "user_id", "left_semi")
    by_parent = known.groupBy(F.col("parent_asin")).agg(F.count(F.lit(1)).alias("by_parent"))
    by_variant = known.groupBy(F.col("asin").alias("parent_asin")).agg(
        F.count(F.lit(1)).alias("by_variant")
    )
    joined = (
        products.select("parent_asin")
        .join(by_parent, "parent_asin", "left")
        .join(by_variant, "parent_asin", "left")
    )
    bp = F.coalesce(F.col("by_parent"), F.lit(0)).cast("long")
    bv = F.coalesce(F.col("by_variant"), F.lit(0)).cast("long")
    return joined.select(
        "parent_asin", bp.alias("by_parent"), bv.alias("by_variant"), (bp - bv).alias("lost")
    ).filter((F.col("by_parent") > 0) | (F.col("by_variant") > 0))


def dangling_references_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return dangling_references(
        t.reviews(), t.users(), t.products(), t.product_meta(), t.user_factors(), t.item_factors()
    )


def cold_start_users_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cold_start_users(t.users(), t.user_factors(), t.reviews())


def products_without_neighbours_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return products_without_neighbours(t.products(), t.item_factors())


def variant_join_loss_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return variant_join_loss(t.reviews(), t.users(), t.products())
