"""Why a product is recommended: the liked product that is most similar to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.vectors import dot, is_zero_vector, norm, vector_length
from shelfwise.operators.interactions import build_interactions
from shelfwise.operators.joins import DEFAULT_HOT_ROWS, DERIVED_SALT_BUCKETS, hot_keys, salted_join, skew_aware_join
from shelfwise.operators.vector_tiles import DECIMALS
from shelfwise.plans.model import user_top_k
from shelfwise.sources.tables import Tables

LIKED_STARS = 4


def explain_recommendations(
    recommendations: DataFrame,
    interactions: DataFrame,
    item_factors: DataFrame,
    liked_stars: float = LIKED_STARS,
    decimals: int = DECIMALS,
) -> DataFrame:
    """Each recommendation with the product its user liked that is most similar to it.

    ``recommendations`` holds ``(num_id, rank, num_product)`` and is read twice.
    Liked products are those that the user ever gave ``liked_stars`` or more.
    Similarity is the cosine of the item vectors; those equal after rounding to
    ``decimals`` go by the smaller id.  Returns ``(num_id, rank, num_product,
    reason, similarity)``, the last two null where no other liked product has a
    vector that can be compared.

    A user's short list goes to that user's liked products, so someone with very
    many of them is spread over several tasks, and each task keeps its best only.
    The lists carry vectors and are never broadcast.
    """
    dim = vector_length(item_factors)
    vectors = item_factors.filter(~is_zero_vector(F.col("features"))).select(
        F.col("id").alias("num_product"), "features", norm(F.col("features")).alias("norm")
    )
    width = 64 + 4 * (dim or 0)

    def with_vectors(rows: DataFrame) -> DataFrame:
        return skew_aware_join(rows, vectors, "num_product", salt_buckets=DERIVED_SALT_BUCKETS, row_bytes=width)

    listed = with_vectors(recommendations.select("num_id", "rank", "num_product"))
    lists = listed.groupBy("num_id").agg(
        F.collect_list(F.struct("rank", "num_product", "features", "norm")).alias("listed")
    )
    liked = interactions.filter(F.col("rating") >= liked_stars).select("num_id", "num_product").distinct().checkpoint()
    hot = hot_keys(liked, "num_id", DEFAULT_HOT_ROWS)
    pairs = salted_join(with_vectors(liked), lists, "num_id", "inner", DERIVED_SALT_BUCKETS, hot).select(
        "num_id", F.col("num_product").alias("reason"), "features", "norm", F.explode("listed").alias("to")
    )
    cosine = dot(F.col("features"), F.col("to.features"), dim) / (F.col("norm") * F.col("to.norm"))
    scored = pairs.filter("reason <> to.num_product").select("num_id", "to.rank", "reason", cosine.alias("similarity"))
    closeness = F.struct(F.round("similarity", decimals), -F.col("reason"))
    best = scored.groupBy("num_id", "rank").agg(F.max_by(F.struct("reason", "similarity"), closeness).alias("best"))
    return recommendations.join(best, ["num_id", "rank"], "left").select(
        "num_id", "rank", "num_product", "best.reason", "best.similarity"
    )


def explain_recommendations_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reasons for the saved model's ten products per user."""
    t = Tables(spark, tables_dir)
    top = user_top_k(t.user_factors(), t.item_factors()).drop("rating").checkpoint()
    return explain_recommendations(top, build_interactions(t.reviews(), t.users(), t.products()), t.item_factors())
