"""Catalog views: cards, detail fields, prices and the top-rated leaderboard.

The catalog's ``average_rating`` and ``rating_number`` are stored attributes
of each record; none of these jobs recompute them from reviews.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfwise.functions import catalog as cf
from shelfwise.operators.dedup import catalog_records
from shelfwise.operators.joins import bounded_broadcast
from shelfwise.operators.ranking import top_k, top_k_per_group
from shelfwise.sources.tables import Tables, write_table
from shelfwise.workspace import new_run_dir

MIN_RATINGS = 50
LEADERBOARD_SIZE = 10


def leaderboard_order() -> list[Column]:
    """Best rated first, more ratings next, key last so ties are stable."""
    return [
        F.col("average_rating").desc_nulls_last(),
        F.col("rating_number").desc_nulls_last(),
        F.col("parent_asin").asc(),
    ]


def product_cards(meta: DataFrame) -> DataFrame:
    """Key, title, average rating and main image URL of every record."""
    return catalog_records(
        meta.select("parent_asin", "title", "average_rating", cf.first_image_url().alias("image"))
    )


def product_details(meta: DataFrame) -> DataFrame:
    """The detail fields of the product page for every record."""
    return catalog_records(meta.select(
        "parent_asin",
        cf.first_image_url().alias("image"),
        cf.joined_categories().alias("categories"),
        cf.detail(cf.ITEM_WEIGHT).alias("item_weight"),
        cf.detail(cf.DIMENSIONS).alias("dimensions"),
        cf.detail(cf.FIRST_AVAILABLE).alias("first_available"),
        cf.color().alias("color"),
        "average_rating",
        "rating_number",
        cf.display_price().alias("price"),
    ))


def numeric_prices(meta: DataFrame) -> DataFrame:
    """Price text next to its numeric value (null when not a plain number)."""
    return catalog_records(
        meta.select("parent_asin", F.col("price").alias("price_text"), cf.numeric_price().alias("price"))
    )


def with_min_ratings(meta: DataFrame, n: int = MIN_RATINGS) -> DataFrame:
    """Records with at least ``n`` stored ratings; a null count drops out."""
    return meta.filter(F.col("rating_number") >= F.lit(n))


def products_with_min_ratings(meta: DataFrame, n: int = MIN_RATINGS) -> DataFrame:
    """Copies of a record are identical, so the threshold is applied before
    removing them: it reaches the scan and shrinks the deduplicating shuffle."""
    eligible = with_min_ratings(meta.select("parent_asin", "average_rating", "rating_number"), n)
    return catalog_records(eligible)


def top_rated_products(
    meta: DataFrame, min_ratings: int = MIN_RATINGS, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """The leaderboard: the ``k`` best-rated records with enough ratings.

    Projects the three needed columns first so the scan reads only them.
    """
    ranked = top_k(products_with_min_ratings(meta, min_ratings), leaderboard_order(), k)
    return ranked.select(
        F.col("rank").cast("int"), "parent_asin", "average_rating", "rating_number"
    )


def top_product_cards(
    meta: DataFrame, min_ratings: int = MIN_RATINGS, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """The leaderboard resolved to cards, in rank order.

    The leaderboard has at most ``k`` rows, so it is broadcast to the card
    projection without a size check.
    """
    board = bounded_broadcast(top_rated_products(meta, min_ratings, k).select("rank", "parent_asin"))
    cards = product_cards(meta)
    return cards.join(board, "parent_asin").select(
        "rank", "parent_asin", "title", "average_rating", "image"
    )


def category_top_products(
    meta: DataFrame, min_ratings: int = MIN_RATINGS, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """The leaderboard computed within each main category."""
    columns = meta.select("parent_asin", "main_category", "average_rating", "rating_number")
    eligible = catalog_records(
        with_min_ratings(columns, min_ratings).filter(F.col("main_category").isNotNull())
    )
    ranked = top_k_per_group(eligible, "main_category", leaderboard_order(), k)
    return ranked.select(
        "main_category",
        F.col("rank").cast("int"),
        "parent_asin",
        "average_rating",
        "rating_number",
    )


def stringify(df: DataFrame, columns: list[str] | None = None, suffix: str = "_str") -> DataFrame:
    """Add a text copy ``<c>_str`` of every non-text column (or of ``columns``).

    Nested values render as Spark prints them (``{a, b}``, ``[x, y]``), not JSON.
    """
    names = columns or [
        f.name for f in df.schema.fields if not isinstance(f.dataType, StringType)
    ]
    return df.select("*", *[F.col(c).cast("string").alias(f"{c}{suffix}") for c in names])


def stringify_metadata(meta: DataFrame) -> DataFrame:
    """The catalog with text copies of its non-text columns, as packed
    metadata carries them for consumers that only read text."""
    return stringify(catalog_records(meta))


def coerce_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace each text column in ``columns`` by its value as a double;
    text that is not a plain decimal number becomes null."""
    return df.select(
        *[cf.numeric_price(c).alias(c) if c in columns else F.col(c) for c in df.columns]
    )


def pack_metadata(
    meta: DataFrame, key: str = "parent_asin", numeric: tuple[str, ...] = ("price",), text_copies: bool = False
) -> DataFrame:
    """Pack every non-key column into one ``metadata`` struct.

    ``numeric`` columns are coerced from text to double (non-numbers become
    null); other columns, text included, keep their type.  With ``text_copies``
    the struct also holds a text copy ``<c>_str`` of every non-text column.
    """
    if text_copies:
        meta = stringify(meta)
    fields = []
    for f in meta.schema.fields:
        if f.name == key:
            continue
        c = cf.numeric_price(f.name) if f.name in numeric else F.col(f.name)
        fields.append(c.alias(f.name))
    return meta.select(key, F.struct(*fields).alias("metadata"))


# Entry points over the raw tables.


def product_cards_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_cards(Tables(spark, tables_dir).product_meta())


def product_details_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_details(Tables(spark, tables_dir).product_meta())


def numeric_prices_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return numeric_prices(Tables(spark, tables_dir).product_meta())


def products_with_min_ratings_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products_with_min_ratings(Tables(spark, tables_dir).product_meta())


def category_top_products_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_top_products(Tables(spark, tables_dir).product_meta())


def top_product_cards_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_product_cards(Tables(spark, tables_dir).product_meta())


def stringify_metadata_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stringify_metadata(Tables(spark, tables_dir).product_meta())


def publish_leaderboard(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Replace the leaderboard table at ``out_path`` and return it."""
    meta = Tables(spark, tables_dir).product_meta()
    write_table(top_rated_products(meta).coalesce(1), out_path)
    return spark.read.parquet(out_path)


def top_rated_products_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "top_rated_products") + "/top_products"
    return publish_leaderboard(spark, tables_dir, out)
