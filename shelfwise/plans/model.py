"""Jobs over a saved factor model: scoring, personal top-10 lists and similar products.

A saved model is two tables, ``user_factors`` and ``item_factors``, each
``(id bigint, features array<float>)`` keyed by the dictionaries' ``num``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.vectors import dot, is_zero_vector, vector_length
from shelfwise.operators.interactions import build_interactions
from shelfwise.operators.joins import DERIVED_SALT_BUCKETS, skew_aware_join
from shelfwise.operators.metrics import rmse
from shelfwise.operators.ranking import nest_ranked
from shelfwise.operators.topk import top_k_scores
from shelfwise.operators.vector_tiles import DECIMALS, stack_vectors
from shelfwise.sources.schemas import FACTORS, PRODUCTS, USERS
from shelfwise.sources.tables import Tables, read_table, write_table
from shelfwise.workspace import new_run_dir

TOP_K = 10


def load_saved_model(spark: SparkSession, user_path: str, item_path: str) -> tuple[DataFrame, DataFrame]:
    """Read a saved model's user and item factor tables with their declared schema."""
    return (
        read_table(spark, user_path, schema=FACTORS),
        read_table(spark, item_path, schema=FACTORS),
    )


def user_top_k(
    user_factors: DataFrame, item_factors: DataFrame, k: int = TOP_K, decimals: int | None = DECIMALS
) -> DataFrame:
    """The ``k`` highest dot-product items per user vector, rated items included.
    Scores that are equal after rounding to ``decimals`` rank by item id."""
    return top_k_scores(user_factors, item_factors, k=k, decimals=decimals).select(
        F.col("query_id").alias("num_id"),
        "rank",
        F.col("candidate_id").alias("num_product"),
        F.col("score").alias("rating"),
    )


def user_top_k_unrated(
    user_factors: DataFrame,
    item_factors: DataFrame,
    reviewed: DataFrame,
    k: int = TOP_K,
    decimals: int | None = DECIMALS,
) -> DataFrame:
    """As ``user_top_k`` without the products each user reviewed, given as
    ``(num_id, num_product)``; lists stay full however many those are."""
    pairs = reviewed.select(F.col("num_id").alias("id"), F.col("num_product").alias("candidate_id"))
    return top_k_scores(user_factors, item_factors, k=k, excluded=pairs, decimals=decimals).select(
        F.col("query_id").alias("num_id"),
        "rank",
        F.col("candidate_id").alias("num_product"),
        F.col("score").alias("rating"),
    )


def fold_in_users(ratings: DataFrame, item_factors: DataFrame, reg_param: float = 0.1) -> DataFrame:
    """Vectors ``(id, features)`` for users unknown to a model, from their ratings.

    Each minimises the squared error over the user's rated items plus
    ``reg_param`` times their number times its squared length, with the item
    vectors as they are.  Users without a rated item that has a vector get none.
    Every task sums up its own ratings first, so a user with very many of them
    doesn't gather in one task.
    """
    items = item_factors.select(F.col("id").alias("num_product"), "features")
    rated = skew_aware_join(
        ratings.filter(F.col("rating").isNotNull()), items, "num_product", salt_buckets=DERIVED_SALT_BUCKETS
    )

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for user, own in pdf.groupby("num_id"):
                v = stack_vectors(own["features"])
                system = np.vstack([v.T @ v, own["rating"].to_numpy(dtype=np.float64) @ v])
                yield pd.DataFrame({"id": [user], "n": [len(own)], "system": [system.ravel()]})

    def solve(parts: pd.DataFrame) -> pd.DataFrame:
        total = np.sum(list(parts["system"]), axis=0)
        dim = math.isqrt(len(total))  # dim * dim sums of products and dim of ratings
        total = total.reshape(dim + 1, dim)
        vector = np.linalg.solve(total[:dim] + reg_param * parts["n"].sum() * np.eye(dim), total[dim])
        return pd.DataFrame({"id": parts["id"].head(1), "features": [vector]})

    partial = rated.select("num_id", "rating", "features").mapInPandas(sums, "id long, n long, system array<double>")
    return partial.groupBy("id").applyInPandas(solve, "id long, features array<double>")


def new_user_recommendations(
    users: DataFrame, user_factors: DataFrame, item_factors: DataFrame, interactions: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Ten products for every registered user who has rated some but has no vector yet."""
    new = users.join(user_factors.select(F.col("id").alias("num")), "num", "left_anti").select(
        F.col("num").alias("num_id"), "user_id"
    )
    vectors = fold_in_users(interactions.join(new, "num_id", "left_semi"), item_factors)
    return user_top_k(vectors, item_factors, k).join(new, "num_id").select(
        "num_id", "rank", "num_product", "rating", "user_id"
    )


def add_new_user_recommendations(
    spark: SparkSession, tables_dir: str, recommendations_path: str
) -> DataFrame:
    """Append the lists of new users to the table of flat recommendations, whose
    other rows stay as they are.  Users already in it are left out, so the job
    can run again.  Returns the rows that it added."""
    t = Tables(spark, tables_dir)
    known = spark.read.parquet(recommendations_path).select(F.col("num_id").alias("num")).distinct()
    users = t.users().join(known, "num", "left_anti")
    added = new_run_dir(spark, "new_user_recommendations")
    new_user_recommendations(users, t.user_factors(), t.item_factors(), _interactions(t)).write.parquet(f"{added}/rows")
    rows = spark.read.parquet(f"{added}/rows")
    rows.write.mode("append").parquet(recommendations_path)
    return rows


def registered_user_vectors(user_factors: DataFrame, users: DataFrame) -> DataFrame:
    """User vectors whose id is a registered user's ``num``."""
    return user_factors.join(users.select(F.col("num").alias("id")), "id", "left_semi")


def user_recommendation_lists(
    user_factors: DataFrame, item_factors: DataFrame, users: DataFrame, k: int = TOP_K
) -> DataFrame:
    """One nested row per registered user with a vector, the shape the app reads."""
    top = user_top_k(registered_user_vectors(user_factors, users), item_factors, k)
    nested = nest_ranked(top, "num_id", "rank", ["num_product", "rating"], "recommendations")
    keys = users.select(F.col("num").alias("num_id"), "user_id")
    return nested.join(keys, "num_id").select(
        "num_id", "recommendations", "user_id", F.col("num_id").alias("user_num")
    )


def similar_neighbours(item_factors: DataFrame, k: int = TOP_K, sources: DataFrame | None = None) -> DataFrame:
    """Long form: ``product1, position, product2, similarity`` by cosine, self excluded.

    ``sources`` (a table with an ``id`` column) limits which items get a list;
    every item remains a candidate neighbour.
    """
    queries = item_factors if sources is None else item_factors.join(sources.select("id"), "id", "left_semi")
    return top_k_scores(queries, item_factors, k=k, cosine=True, exclude_self=True).select(
        F.col("query_id").alias("product1"),
        F.col("rank").alias("position"),
        F.col("candidate_id").alias("product2"),
        F.col("score").alias("similarity"),
    )


def similar_products(item_factors: DataFrame, k: int = TOP_K) -> DataFrame:
    """One row per non-zero item vector with its neighbour ids in order."""
    nested = nest_ranked(similar_neighbours(item_factors, k), "product1", "position", ["product2"], "recommendations")
    sources = item_factors.filter(~is_zero_vector(F.col("features"))).select(F.col("id").alias("product1"))
    return sources.join(nested, "product1", "left").select(
        "product1", F.coalesce(F.col("recommendations"), F.array().cast("array<bigint>")).alias("recommendations")
    )


def score_pairs(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Add ``prediction``, the unclipped dot product as float; cold ids drop out."""
    u = user_factors.select(F.col("id").alias("num_id"), F.col("features").alias("_u"))
    v = item_factors.select(F.col("id").alias("num_product"), F.col("features").alias("_v"))
    salt = DERIVED_SALT_BUCKETS
    dim = vector_length(item_factors)
    width = 16 + 4 * (dim or 0)
    joined = skew_aware_join(
        skew_aware_join(pairs, u, "num_id", salt_buckets=salt, row_bytes=width),
        v,
        "num_product",
        salt_buckets=salt,
        row_bytes=width,
    )
    return joined.select(
        *pairs.columns, dot(F.col("_u"), F.col("_v"), dim).cast("float").alias("prediction")
    )


def score_interactions(interactions: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    return score_pairs(interactions, user_factors, item_factors).select(
        "num_id", "num_product", "rating", "prediction"
    )


def prediction_rmse(scored: DataFrame) -> DataFrame:
    return rmse(scored)


def recommended_already_rated(
    user_factors: DataFrame, item_factors: DataFrame, interactions: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Per user vector: list length and how many listed items the user reviewed."""
    top = user_top_k(user_factors, item_factors, k)
    rated = interactions.select("num_id", "num_product").distinct().withColumn("_rated", F.lit(True))
    joined = top.join(rated, ["num_id", "num_product"], "left")
    return joined.groupBy("num_id").agg(
        F.count(F.lit(1)).cast("int").alias("recommended"),
        F.count("_rated").cast("int").alias("already_rated"),
    )


# Entry points over the raw tables.


def _interactions(t: Tables) -> DataFrame:
    return build_interactions(t.reviews(), t.users(), t.products())


def user_top10_from_factors_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return user_top_k(t.user_factors(), t.item_factors())


def user_recommendation_lists_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the user recommendations table and return it."""
    t = Tables(spark, tables_dir)
    out = new_run_dir(spark, "user_recommendation_lists") + "/user_recommendations"
    write_table(user_recommendation_lists(t.user_factors(), t.item_factors(), t.users()), out)
    return spark.read.parquet(out)


def similar_products_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the product recommendations table and return it."""
    t = Tables(spark, tables_dir)
    out = new_run_dir(spark, "similar_products") + "/product_recommendations"
    write_table(similar_products(t.item_factors()), out)
    return spark.read.parquet(out)


def score_interactions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return score_interactions(_interactions(t), t.user_factors(), t.item_factors())


def prediction_rmse_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prediction_rmse(score_interactions_from_tables(spark, tables_dir))


def recommended_already_rated_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return recommended_already_rated(t.user_factors(), t.item_factors(), _interactions(t))


def score_reviews_with_saved_model(
    spark: SparkSession,
    reviews: DataFrame,
    users_path: str,
    products_path: str,
    user_factors_path: str,
    item_factors_path: str,
    out_path: str,
) -> DataFrame:
    """The scoring job: match reviews by variant code, score, replace the predictions table.

    Dictionaries and factor tables are read with declared types; null
    ratings stay, so every matched review of a warm user and item is scored.
    """
    users = read_table(spark, users_path, schema=USERS)
    products = read_table(spark, products_path, schema=PRODUCTS)
    user_factors, item_factors = load_saved_model(spark, user_factors_path, item_factors_path)
    pairs = build_interactions(reviews, users, products, item_key="asin", drop_null_ratings=False)
    write_table(score_pairs(pairs, user_factors, item_factors), out_path)
    return spark.read.parquet(out_path)


def score_reviews_with_saved_model_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = new_run_dir(spark, "score_reviews") + "/predictions"
    return score_reviews_with_saved_model(
        spark,
        t.reviews(),
        t.path("users"),
        t.path("products"),
        t.path("user_factors"),
        t.path("item_factors"),
        out,
    )


def approx_user_top_k(user_factors: DataFrame, item_factors: DataFrame, k: int = TOP_K, **index_options) -> DataFrame:
    """As ``user_top_k`` through an IVF index: fast on large catalogs, with
    lists that may miss a few of the exact best items."""
    from shelfwise.operators.ann import approx_top_k_scores

    return approx_top_k_scores(user_factors, item_factors, k=k, **index_options).select(
        F.col("query_id").alias("num_id"),
        "rank",
        F.col("candidate_id").alias("num_product"),
        F.col("score").alias("rating"),
    )


def approx_similar_neighbours(item_factors: DataFrame, k: int = TOP_K, **index_options) -> DataFrame:
    """As ``similar_neighbours`` through an IVF index."""
    from shelfwise.operators.ann import approx_top_k_scores

    return approx_top_k_scores(
        item_factors, item_factors, k=k, cosine=True, exclude_self=True, **index_options
    ).select(
        F.col("query_id").alias("product1"),
        F.col("rank").alias("position"),
        F.col("candidate_id").alias("product2"),
        F.col("score").alias("similarity"),
    )


def approx_user_top10_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return approx_user_top_k(t.user_factors(), t.item_factors())


def approx_similar_products_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return approx_similar_neighbours(t.item_factors())


def user_top10_unrated_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    reviewed = build_interactions(t.reviews(), t.users(), t.products(), drop_null_ratings=False)
    return user_top_k_unrated(t.user_factors(), t.item_factors(), reviewed)


def recommend_to_new_users_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the saved model's lists, then add those of the new users."""
    t = Tables(spark, tables_dir)
    path = new_run_dir(spark, "recommend_to_new_users") + "/user_recommendations"
    top = user_top_k(registered_user_vectors(t.user_factors(), t.users()), t.item_factors())
    keys = t.users().select(F.col("num").alias("num_id"), "user_id")
    write_table(top.join(keys, "num_id"), path)
    return add_new_user_recommendations(spark, tables_dir, path)
