"""Declared schemas of the raw tables.

Reading with a declared schema instead of inference keeps types stable from
run to run, lets Spark skip the inference pass, and makes a source that drifts
fail loudly instead of silently producing strings.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    FloatType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

REVIEWS = StructType(
    [
        StructField("user_id", StringType()),
        StructField("parent_asin", StringType()),
        StructField("asin", StringType()),
        StructField("rating", DoubleType()),
        StructField("title", StringType()),
        StructField("text", StringType()),
        StructField("images", ArrayType(StringType())),
        StructField("helpful_vote", LongType()),
        StructField("verified_purchase", BooleanType()),
        StructField("reviewed_at", TimestampType()),
        StructField("loaded_at", TimestampType()),
    ]
)

IMAGE = StructType(
    [
        StructField("thumb", StringType()),
        StructField("large", StringType()),
        StructField("variant", StringType()),
        StructField("hi_res", StringType()),
    ]
)

PRODUCT_META = StructType(
    [
        StructField("parent_asin", StringType()),
        StructField("main_category", StringType()),
        StructField("title", StringType()),
        StructField("average_rating", DoubleType()),
        StructField("rating_number", LongType()),
        StructField("features", ArrayType(StringType())),
        StructField("description", ArrayType(StringType())),
        StructField("price", StringType()),
        StructField("images", ArrayType(IMAGE)),
        StructField("categories", ArrayType(StringType())),
        StructField("details", MapType(StringType(), StringType())),
        StructField("store", StringType()),
    ]
)


def dictionary_schema(key: str) -> StructType:
    """Schema of an id dictionary: a text key and its integer id ``num``."""
    return StructType([StructField(key, StringType()), StructField("num", LongType())])


USERS = dictionary_schema("user_id")
PRODUCTS = dictionary_schema("parent_asin")
DICTIONARY = {"users": USERS, "products": PRODUCTS}

FACTORS = StructType(
    [StructField("id", LongType()), StructField("features", ArrayType(FloatType()))]
)

APP_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("kind", StringType()),
        StructField("value", StringType()),
        StructField("session_user", LongType()),
        StructField("requested_at", TimestampType()),
    ]
)

RAW_SCHEMAS = {
    "reviews": REVIEWS,
    "product_meta": PRODUCT_META,
    "users": USERS,
    "products": PRODUCTS,
    "user_factors": FACTORS,
    "item_factors": FACTORS,
    "app_requests": APP_REQUESTS,
}
