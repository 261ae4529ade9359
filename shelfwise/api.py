"""The public operations in one namespace.

Every name here is a plain function over DataFrames (or a job over table
paths); see each function's own documentation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import parse_integer
from shelfwise.functions.vectors import with_cosine
from shelfwise.operators.als import (
    fit_als,
    fit_baseline_als,
    holdout_rmse,
    load_baseline_als,
    load_model,
    model_factors,
    predict,
    predict_baseline_als,
    save_baseline_als,
    save_model,
    tune_als,
)
from shelfwise.operators.ann import approx_top_k_scores
from shelfwise.operators.dedup import catalog_records, distinct_rows
from shelfwise.operators.ids import assign_consecutive_ids, extend_dictionary, max_id
from shelfwise.operators.interactions import build_interactions, split_ratings, with_split_side
from shelfwise.operators.joins import join_dictionaries, lookup, salted_join, skew_aware_join
from shelfwise.operators.metrics import rmse
from shelfwise.operators.ranking import nest_ranked, top_k, top_k_per_group
from shelfwise.operators.topk import top_k_scores
from shelfwise.plans.catalog import (
    coerce_numeric,
    pack_metadata,
    product_cards,
    product_details,
    stringify,
    top_product_cards,
    top_rated_products,
    with_min_ratings,
)
from shelfwise.plans.enrichment import attach_metadata, nested_by_product
from shelfwise.plans.feeds import resolve_product_requests, similar_product_feed, user_feed
from shelfwise.plans.model import score_pairs, similar_neighbours, similar_products, user_top_k
from shelfwise.plans.refresh import refresh
from shelfwise.sources.files import read_dictionary_csv, read_reviews_json
from shelfwise.sources.tables import read_table, write_table

recommend_for_users = user_top_k
similar_items = similar_neighbours
top_products = top_rated_products
resolve_products = resolve_product_requests
group_recommendations = nested_by_product
evaluate = holdout_rmse
refit = fit_baseline_als


def item_factors(model) -> DataFrame:
    """A fitted model's item vectors as ``(id bigint, features array<float>)``."""
    return model_factors(model)[1]


def attach_users(recs: DataFrame, users: DataFrame) -> DataFrame:
    """Add the user's text key to recommendation rows keyed by ``num_id``."""
    return skew_aware_join(recs, users.select(F.col("num").alias("num_id"), "user_id"), "num_id")


def known_users(requests: DataFrame, users: DataFrame, value: str = "value") -> DataFrame:
    """Requests whose typed value parses to a registered user's ``num``."""
    parsed = requests.withColumn("num", parse_integer(F.col(value)))
    return parsed.join(users.select("num"), "num", "left_semi")


def new_users(requests: DataFrame, users: DataFrame, value: str = "value") -> DataFrame:
    """Requested names that are not yet a ``user_id`` (exact text)."""
    return requests.join(users.select(F.col("user_id").alias(value)), value, "left_anti")


__all__ = [
    "approx_top_k_scores",
    "assign_consecutive_ids",
    "attach_metadata",
    "attach_users",
    "build_interactions",
    "catalog_records",
    "coerce_numeric",
    "distinct_rows",
    "evaluate",
    "extend_dictionary",
    "fit_als",
    "item_factors",
    "fit_baseline_als",
    "group_recommendations",
    "join_dictionaries",
    "known_users",
    "load_baseline_als",
    "load_model",
    "lookup",
    "max_id",
    "model_factors",
    "nest_ranked",
    "new_users",
    "pack_metadata",
    "predict",
    "predict_baseline_als",
    "product_cards",
    "product_details",
    "read_dictionary_csv",
    "read_reviews_json",
    "read_table",
    "recommend_for_users",
    "refit",
    "refresh",
    "resolve_product_requests",
    "resolve_products",
    "rmse",
    "save_baseline_als",
    "salted_join",
    "save_model",
    "score_pairs",
    "similar_items",
    "similar_product_feed",
    "similar_products",
    "skew_aware_join",
    "split_ratings",
    "stringify",
    "top_k",
    "top_k_per_group",
    "top_k_scores",
    "top_product_cards",
    "top_products",
    "top_rated_products",
    "tune_als",
    "user_feed",
    "user_top_k",
    "with_cosine",
    "with_min_ratings",
    "with_split_side",
    "write_table",
]
