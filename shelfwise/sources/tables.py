"""Reading and writing whole tables.

``read_table`` and ``write_table`` pass the format and its options straight to
Spark, so Parquet, ORC, JSON, CSV and any connector on the classpath (for
example a document-store connector) work the same way.  ``Tables`` reads the
raw inputs of the recommender from one folder of Parquet files, each with its
declared schema; selecting columns on the result is enough for Catalyst to
prune the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfwise.sources.schemas import RAW_SCHEMAS


def read_table(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    schema: StructType | None = None,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Scan a table by path, or by connector options when ``path`` is None.

    ``columns`` projects at the source; for columnar formats only those
    columns are read.
    """
    reader = spark.read.format(fmt).options(**dict(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path) if path is not None else reader.load()
    if columns is not None:
        df = df.select(*columns)
    return df


def write_table(
    df: DataFrame,
    path: str | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    partition_by: Iterable[str] | None = None,
) -> None:
    """Replace a whole table (nested columns included) with ``df``."""
    writer = df.write.format(fmt).mode("overwrite").options(**dict(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path is not None:
        writer.save(path)
    else:
        writer.save()


class Tables:
    """The recommender's raw tables, stored as ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(RAW_SCHEMAS[name]).parquet(self.path(name))

    def reviews(self) -> DataFrame:
        return self.read("reviews")

    def product_meta(self) -> DataFrame:
        return self.read("product_meta")

    def users(self) -> DataFrame:
        return self.read("users")

    def products(self) -> DataFrame:
        return self.read("products")

    def user_factors(self) -> DataFrame:
        return self.read("user_factors")

    def item_factors(self) -> DataFrame:
        return self.read("item_factors")

    def app_requests(self) -> DataFrame:
        return self.read("app_requests")
