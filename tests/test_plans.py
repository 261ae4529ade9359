"""Physical plan shapes the jobs rely on at scale."""

from shelfwise.plans import catalog, interactions, reviews


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_category_top_k_limits_before_the_shuffle(spark, tables_dir):
    plan = executed(catalog.category_top_products_from_tables(spark, tables_dir("sf0.01")))
    assert "WindowGroupLimit" in plan


def test_threshold_reaches_the_catalog_scan(spark, tables_dir):
    plan = executed(catalog.products_with_min_ratings_from_tables(spark, tables_dir("sf0.01")))
    assert "GreaterThanOrEqual(rating_number,50)" in plan


def test_interactions_read_only_needed_review_columns(spark, tables_dir):
    plan = executed(interactions.review_interactions_from_tables(spark, tables_dir("sf0.01")))
    assert "ReadSchema: struct<user_id:string,parent_asin:string,rating:double>" in plan
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan


def test_summary_pre_aggregates_without_expand(spark, tables_dir):
    plan = executed(reviews.product_review_summary_from_tables(spark, tables_dir("sf0.01")))
    assert "Expand" not in plan and plan.count("HashAggregate") >= 4
