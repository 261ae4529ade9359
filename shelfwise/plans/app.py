"""The web app's request log answered in bulk: login and signup checks and
product page lookups, each resolved as a join over all requests at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import parse_integer
from shelfwise.operators.dedup import catalog_records
from shelfwise.operators.joins import join_derived_dictionary, skew_aware_join
from shelfwise.sources.tables import Tables


def requests_of(requests: DataFrame, kind: str) -> DataFrame:
    return requests.filter(F.col("kind") == kind)


def login_checks(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Whether each typed login number is a registered user's ``num``.

    The number is compared with ``num`` only, never with ``user_id``.
    """
    logins = requests_of(requests, "login").select("request_id", parse_integer(F.col("value")).alias("num"))
    known = users.select("num", F.lit(True).alias("_known")).dropDuplicates(["num"])
    return skew_aware_join(logins, known, "num", "left").select(
        "request_id", "num", F.coalesce(F.col("_known"), F.lit(False)).alias("ok")
    )


def signup_checks(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Whether each chosen signup name is already a ``user_id`` (exact text)."""
    signups = requests_of(requests, "signup").select("request_id", "value")
    # user_id is the dictionary's unique key, so the lookup cannot multiply rows.
    taken = users.select(F.col("user_id").alias("value"), F.lit(True).alias("_taken"))
    return skew_aware_join(signups, taken, "value", "left").select(
        "request_id",
        "value",
        F.when(F.col("value").isNotNull(), F.coalesce(F.col("_taken"), F.lit(False))).alias("taken"),
    )


def requested_product_records(requests: DataFrame, meta: DataFrame) -> DataFrame:
    """Catalog fields for every product page request whose key is a record."""
    pages = requests_of(requests, "product").select("request_id", F.col("value").alias("parent_asin"))
    fields = ["parent_asin", "title", "average_rating", "rating_number", "price"]
    records = catalog_records(meta).select(*fields)
    return join_derived_dictionary(pages, records, meta.select(*fields), "parent_asin").select("request_id", *fields)


def login_checks_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return login_checks(t.app_requests(), t.users())


def signup_checks_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return signup_checks(t.app_requests(), t.users())


def requested_product_records_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return requested_product_records(t.app_requests(), t.product_meta())
