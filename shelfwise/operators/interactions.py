"""The ratings matrix: reviews encoded as integer (user, product, rating) triples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.hashing import hash_split_is_train
from shelfwise.operators.joins import DEFAULT_HOT_ROWS, join_dictionaries


def build_interactions(
    reviews: DataFrame,
    users: DataFrame,
    products: DataFrame,
    item_key: str = "parent_asin",
    drop_null_ratings: bool = True,
    extra_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Encode reviews through the two id dictionaries.

    A review keeps its row when its ``user_id`` is a ``users`` key and its
    ``item_key`` column (``parent_asin``, or ``asin`` to match variant codes
    the way the scoring job does) is a ``products`` key, both as exact text.
    Repeat reviews and re-sent copies each give a row.  Null keys never match.

    The dictionaries are joined with ``skew_aware_join``: broadcast while
    small, and otherwise with hot keys (a product or reviewer holding a large
    share of all reviews) split off to a broadcast join of their own.
    """
    r = reviews.select("user_id", F.col(item_key).alias("_item"), "rating", *extra_columns)
    if drop_null_ratings:
        r = r.filter(F.col("rating").isNotNull())
    u = users.select("user_id", F.col("num").alias("num_id"))
    p = products.select(F.col("parent_asin").alias("_item"), F.col("num").alias("num_product"))
    if r.isStreaming:
        joined = r.join(u, "user_id").join(p, "_item")
    else:
        joined = join_dictionaries(
            r, [(u, "user_id", "inner"), (p, "_item", "inner")], hot_rows=DEFAULT_HOT_ROWS
        )
    return joined.select("num_id", "num_product", "rating", *extra_columns)


def with_split_side(interactions: DataFrame, seed: int = 42) -> DataFrame:
    """Add ``side`` = 'train' or 'test' by the stable md5 rule of the pair."""
    train = hash_split_is_train(F.col("num_id"), F.col("num_product"), seed)
    return interactions.withColumn("side", F.when(train, "train").otherwise("test"))


def split_ratings(
    interactions: DataFrame, seed: int = 42, method: str = "hash", train_fraction: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """(train, test), about 80/20.

    ``method="hash"`` (the default) uses the stable md5 rule of the pair: the
    same on every run and partitioning, with repeat ratings of a pair on one
    side.  ``method="random"`` is Spark's seeded ``randomSplit``, whose rows
    depend on the input's partitioning.
    """
    if method == "random":
        train, test = interactions.randomSplit([train_fraction, 1.0 - train_fraction], seed=seed)
        return train, test
    if method != "hash":
        raise ValueError(f"unknown split method {method!r}")
    sided = with_split_side(interactions, seed)
    cols = interactions.columns
    return (
        sided.filter(F.col("side") == "train").select(*cols),
        sided.filter(F.col("side") == "test").select(*cols),
    )
