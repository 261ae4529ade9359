import duckdb
import pytest
from pyspark.sql import functions as F

from shelfwise.operators.ids import assign_consecutive_ids
from shelfwise.plans import reviews
from shelfwise.sources.schemas import APP_REQUESTS, USERS


def users_df(spark, rows):
    return spark.createDataFrame(rows, USERS)


def signups(spark, names):
    rows = [(i, "signup", n, None, None) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, APP_REQUESTS)


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_ids_do_not_depend_on_partitioning(spark, partitions):
    keys = spark.range(0, 500).select(F.format_string("k%05d", F.col("id")).alias("key"))
    got = assign_consecutive_ids(keys.repartition(7), [F.col("key")], 100, partitions=partitions)
    rows = sorted((r.key, r.num) for r in got.collect())
    assert rows == [(f"k{i:05d}", 100 + i) for i in range(500)]


def test_ids_past_int_range_fail(spark):
    keys = spark.createDataFrame([("a",), ("b",)], "key string")
    with pytest.raises(ValueError):
        assign_consecutive_ids(keys, [F.col("key")], 2**31 - 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_reviewers_within_error_bound(spark, tables_dir, scale):
    r = spark.read.parquet(tables_dir(scale) + "/reviews.parquet")
    approx = reviews.approx_reviewers_per_product(r)
    exact = r.filter(F.col("parent_asin").isNotNull()).groupBy("parent_asin").agg(
        F.count_distinct("user_id").alias("exact")
    )
    rows = exact.join(approx, "parent_asin", "full").collect()
    assert all(x.exact is not None and x.reviewers is not None for x in rows)
    errs = [abs(x.reviewers - x.exact) / x.exact if x.exact else float(x.reviewers) for x in rows]
    assert max(errs) <= 0.10
    assert sum(errs) / len(errs) <= 0.03
