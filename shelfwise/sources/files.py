"""Flat-file inputs: id dictionaries as headered CSV and reviews as JSON lines.

Both are read with declared schemas, never inferred.  A dictionary row whose
id is not an integer is dropped rather than failing the job; review
timestamps are read with microsecond precision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfwise.sources.schemas import REVIEWS

# Timestamp text format of review files: ISO 8601 with microseconds and offset.
REVIEW_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Keys keep their spaces, quotes and line breaks, and an empty key isn't null.
EXACT_TEXT = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "nullValue": "\\N",
    "emptyValue": "",
}


def read_dictionary_csv(spark: SparkSession, path: str, key: str) -> DataFrame:
    """``(key string, num bigint)`` from a headered CSV; bad ids drop out.

    The id column is read as text and cast with ``try_cast``, so 'x' or
    '1.5' give null and the row is dropped, instead of failing the read.
    """
    raw_schema = StructType([StructField(key, StringType()), StructField("num", StringType())])
    raw = spark.read.schema(raw_schema).options(**EXACT_TEXT, multiLine="true").csv(path)
    typed = raw.select(F.col(key), F.col("num").try_cast("bigint").alias("num"))
    return typed.filter(F.col("num").isNotNull())


def write_dictionary_csv(dictionary: DataFrame, path: str) -> None:
    dictionary.write.mode("overwrite").options(**EXACT_TEXT, quoteAll="true").csv(path)


def read_reviews_json(spark: SparkSession, path: str) -> DataFrame:
    """Line-delimited JSON reviews with the declared review schema."""
    return spark.read.schema(REVIEWS).option("timestampFormat", REVIEW_TIMESTAMP_FORMAT).json(path)


def write_reviews_json(reviews: DataFrame, path: str) -> None:
    reviews.write.mode("overwrite").option("timestampFormat", REVIEW_TIMESTAMP_FORMAT).json(path)
