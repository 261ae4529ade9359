from pyspark.sql import Row
from pyspark.sql import functions as F

from shelfwise.plans import catalog
from shelfwise.sources.schemas import PRODUCT_META

def meta_rows(spark, rows):
    base = {f.name: None for f in PRODUCT_META.fields}
    base.update(features=[], description=[], images=[])
    return spark.createDataFrame([Row(**{**base, **r}) for r in rows], PRODUCT_META)


def test_min_ratings_threshold_and_nulls(spark):
    meta = meta_rows(
        spark,
        [
            {"parent_asin": "A", "rating_number": 49, "average_rating": 5.0},
            {"parent_asin": "B", "rating_number": 50, "average_rating": None},
            {"parent_asin": "C", "rating_number": None, "average_rating": 4.0},
            {"parent_asin": "B", "rating_number": 50, "average_rating": None},
        ],
    )
    got = catalog.products_with_min_ratings(meta).collect()
    assert [(r.parent_asin, r.average_rating) for r in got] == [("B", None)]


def test_leaderboard_sorts_null_rating_last_and_breaks_ties_by_key(spark):
    meta = meta_rows(
        spark,
        [
            {"parent_asin": "Z", "rating_number": 60, "average_rating": None},
            {"parent_asin": "B", "rating_number": 60, "average_rating": 4.0},
            {"parent_asin": "A", "rating_number": 60, "average_rating": 4.0},
            {"parent_asin": "C", "rating_number": 70, "average_rating": 4.0},
        ],
    )
    got = catalog.top_rated_products(meta, k=10).orderBy("rank").collect()
    assert [r.parent_asin for r in got] == ["C", "A", "B", "Z"]
    assert [r.rank for r in got] == [1, 2, 3, 4]


def test_prices_and_missing_fields(spark):
    meta = meta_rows(
        spark,
        [
            {"parent_asin": "A", "price": "12.5", "title": "Kept title"},
            {"parent_asin": "B", "price": "n/a"},
            {"parent_asin": "C", "price": None, "details": {"color": "", "Color": "Red"}},
            {"parent_asin": "D", "price": " 0.00 ", "categories": []},
            {"parent_asin": "E", "price": "$1,234.00", "details": {"color": "Blue"}},
            {"parent_asin": "F", "price": "5.00 - 10.00", "images": [Row(thumb=None, large=None, variant=None, hi_res=None)]},
        ],
    )
    prices = {r.parent_asin: r.price for r in catalog.numeric_prices(meta).collect()}
    assert prices == {"A": 12.5, "B": None, "C": None, "D": 0.0, "E": None, "F": None}
    details = {r.parent_asin: r for r in catalog.product_details(meta).collect()}
    assert details["A"].price == "12.5" and details["D"].price is None
    assert details["E"].price == "$1,234.00" and details["E"].color == "Blue"
    assert details["C"].color == "Red" and details["A"].color is None
    assert details["D"].categories == "" and details["A"].categories is None
    assert details["F"].image is None and details["A"].item_weight is None
    cards = {r.parent_asin: r for r in catalog.product_cards(meta).collect()}
    assert cards["A"].title == "Kept title" and cards["A"].image is None


def test_leaderboard_plans_as_take_ordered(spark, tables_dir):
    df = catalog.top_rated_products(spark.read.parquet(tables_dir("sf0.001") + "/product_meta.parquet"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_stringify_adds_text_copies(spark, tables_dir):
    df = catalog.stringify_metadata_from_tables(spark, tables_dir("sf0.001"))
    assert "rating_number_str" in df.columns and "details_str" in df.columns
    assert "title_str" not in df.columns
    row = df.filter(F.col("rating_number").isNotNull()).first()
    assert row.rating_number_str == str(row.rating_number)
