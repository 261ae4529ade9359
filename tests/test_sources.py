"""Sources and sinks: exact round trips and tolerant dictionary reads."""

import math

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.vectors import with_cosine
from shelfwise.operators.dedup import distinct_rows
from shelfwise.operators.interactions import split_ratings
from shelfwise.operators.joins import lookup
from shelfwise.plans.catalog import coerce_numeric
from shelfwise.sources import files
from shelfwise.sources.tables import Tables, read_table, write_table


def same_multiset(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_reviews_json_round_trip_is_exact(spark, tables_dir, tmp_path):
    reviews = Tables(spark, tables_dir("odd")).reviews()
    path = str(tmp_path / "reviews_json")
    files.write_reviews_json(reviews, path)
    same_multiset(files.read_reviews_json(spark, path), reviews)


def test_dictionary_csv_drops_bad_ids(spark, tmp_path):
    path = tmp_path / "users.csv"
    # Made-up dictionary rows, one with a non-integer id.
    path.write_text("user_id,num\nA,0\nB,x\nC,1.5\nD,7\n")
    got = sorted(tuple(r) for r in files.read_dictionary_csv(spark, str(path), "user_id").collect())
    assert got == [("A", 0), ("D", 7)]


def test_dictionary_csv_round_trip(spark, tables_dir, tmp_path):
    users = Tables(spark, tables_dir("sf0.01")).users()
    path = str(tmp_path / "users_csv")
    files.write_dictionary_csv(users, path)
    same_multiset(files.read_dictionary_csv(spark, path, "user_id"), users)


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json"])
def test_catalog_round_trip_keeps_nested_columns(spark, tables_dir, tmp_path, fmt):
    t = Tables(spark, tables_dir("sf0.001"))
    meta = t.product_meta()
    path = str(tmp_path / f"meta_{fmt}")
    write_table(meta, path, fmt=fmt)
    back = read_table(spark, path, fmt=fmt, schema=meta.schema)
    same_multiset(canonical(distinct_rows(back)), canonical(distinct_rows(meta)))


def canonical(df):
    """Rows as JSON text with map entries in key order, since formats may reorder maps."""
    cols = [F.array_sort(F.map_entries(c)).alias(c) if c == "details" else F.col(c) for c in df.columns]
    return df.select(F.to_json(F.struct(*cols)).alias("j"))


def test_projected_read_prunes_columns(spark, tables_dir):
    t = Tables(spark, tables_dir("sf0.001"))
    df = read_table(spark, t.path("product_meta"), columns=["parent_asin", "average_rating", "rating_number"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<parent_asin:string,average_rating:double,rating_number:bigint>" in plan


def test_lookup_fetches_only_requested_keys(spark):
    table = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, v int")
    keys = spark.createDataFrame([("b",), ("z",), ("b",)], "k string")
    assert [tuple(r) for r in lookup(table, keys, "k", ["k", "v"]).collect()] == [("b", 2)]


def test_coerce_numeric_keeps_other_columns(spark):
    df = spark.createDataFrame([("t", "12.5"), ("u", "n/a"), ("v", None)], "title string, price string")
    assert [tuple(r) for r in coerce_numeric(df, ["price"]).orderBy("title").collect()] == [
        ("t", 12.5),
        ("u", None),
        ("v", None),
    ]


def test_with_cosine_handles_zero_and_identical_vectors(spark):
    pairs = spark.createDataFrame(
        [([1.0, 2.0], [1.0, 2.0]), ([0.0, 0.0], [1.0, 0.0]), ([1.0, 0.0], [0.0, 3.0])],
        "a array<float>, b array<float>",
    )
    got = [r.similarity for r in with_cosine(pairs, "a", "b").collect()]
    assert math.isclose(got[0], 1.0) and got[1] is None and got[2] == 0.0


def test_random_and_hash_splits_cover_every_row(spark, tables_dir):
    from shelfwise.plans.interactions import interactions_from_tables

    ratings = interactions_from_tables(spark, tables_dir("sf0.001"))
    for method in ("hash", "random"):
        train, test = split_ratings(ratings, method=method)
        same_multiset(train.unionByName(test), ratings)


def test_skew_aware_join_splits_hot_keys_without_changing_rows(spark):
    from shelfwise.operators.joins import skew_aware_join

    rows = [("hot", i) for i in range(300)] + [(f"k{i % 40}", i) for i in range(200)] + [(None, 1), ("gone", 2)]
    facts = spark.createDataFrame(rows, "key string, v int")
    dictionary = spark.createDataFrame([("hot", 1)] + [(f"k{i}", i + 2) for i in range(40)], "key string, num long")
    plain = facts.join(dictionary, "key")
    split = skew_aware_join(facts, dictionary, "key", max_broadcast_rows=5, hot_rows=100)
    assert "Union" in split._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(split.collect()) == sorted(plain.collect())
    left = skew_aware_join(facts, dictionary, "key", how="left", max_broadcast_rows=5, hot_rows=100)
    assert sorted(left.collect(), key=str) == sorted(facts.join(dictionary, "key", "left").collect(), key=str)


def test_api_exports_resolve(spark):
    import shelfwise.api as api

    missing = [n for n in api.__all__ if not hasattr(api, n)]
    assert not missing
    users = spark.createDataFrame([("Ana", 0), ("Bo", 3)], "user_id string, num long")
    # Made-up login values for the test.
    reqs = spark.createDataFrame([(1, " 0"), (2, "3.0"), (3, "Ana"), (4, "4")], "request_id long, value string")
    assert [r.request_id for r in api.known_users(reqs, users).collect()] == [1]
    assert sorted(r.request_id for r in api.new_users(reqs, users).collect()) == [1, 2, 4]


def test_command_line_writes_a_report(spark, tables_dir, tmp_path):
    from shelfwise.__main__ import REPORTS, main, report_function

    for names in REPORTS.values():
        for name in names:
            assert callable(report_function(name))
    out = str(tmp_path / "cards")
    main(["report", "top_product_cards", "--tables", tables_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() == 10


def test_salted_join_equals_plain_join(spark):
    from shelfwise.operators.joins import skew_aware_join

    facts = spark.createDataFrame([("hot", i) for i in range(100)] + [("a", 1), (None, 2), ("gone", 3)], "key string, v int")
    dictionary = spark.createDataFrame([("hot", 10), ("a", 11)], "key string, num long")
    for how in ("inner", "left"):
        got = skew_aware_join(facts, dictionary, "key", how, max_broadcast_rows=1, salt_buckets=4)
        want = facts.join(dictionary, "key", how)
        assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_interactions_with_large_dictionaries_split_hot_keys(spark, monkeypatch):
    from shelfwise.operators import interactions, joins

    # Made-up reviews: one hot product and one hot reviewer.
    rows = [("U0", "P0", 5.0)] * 50 + [(f"U{i % 7}", f"P{i % 5}", 3.0) for i in range(60)] + [("Ux", "P0", 1.0)]
    reviews = spark.createDataFrame(rows, "user_id string, parent_asin string, rating double")
    users = spark.createDataFrame([(f"U{i}", i) for i in range(7)], "user_id string, num long")
    products = spark.createDataFrame([(f"P{i}", 100 + i) for i in range(5)], "parent_asin string, num long")
    plain = sorted(interactions.build_interactions(reviews, users, products).collect())
    monkeypatch.setattr(interactions, "DEFAULT_HOT_ROWS", 20)
    monkeypatch.setattr(joins, "DEFAULT_BROADCAST_ROWS", 2)
    real = joins.broadcast_if_small
    monkeypatch.setattr(joins, "broadcast_if_small", lambda df, *args, **kwargs: real(df, 2))
    split = interactions.build_interactions(reviews, users, products)
    assert "Union" in split._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(split.collect()) == plain


def test_derived_dictionary_join_matches_plain_join(spark, monkeypatch):
    from shelfwise.operators import joins

    facts = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "key string, v int")
    source = spark.createDataFrame([("a", 10), ("a", 10), ("b", 11)], "key string, num long")
    dictionary = source.dropDuplicates(["key"])
    for how in ("inner", "left"):
        want = sorted(facts.join(dictionary, "key", how).collect(), key=str)
        assert sorted(joins.join_derived_dictionary(facts, dictionary, source, "key", how).collect(), key=str) == want
        real = joins.broadcast_if_small
        monkeypatch.setattr(joins, "broadcast_if_small", lambda df, *a, **k: real(df, 1))
        assert sorted(joins.join_derived_dictionary(facts, dictionary, source, "key", how).collect(), key=str) == want
        monkeypatch.undo()


def test_left_join_keeps_rows_without_a_key(spark):
    from shelfwise.operators.joins import left_join

    facts = spark.createDataFrame([("a", 1), ("b", 2)] + [(None, i) for i in range(20)], "key string, v int")
    other = spark.createDataFrame([("a", 1.5), (None, 2.5)], "key string, w double")
    want = sorted(facts.join(other, "key", "left").collect(), key=str)
    assert sorted(left_join(facts, other, "key").collect(), key=str) == want


def test_only_hot_records_are_copied_and_no_task_gets_a_hot_key_whole(spark, monkeypatch):
    """Made-up requests: half ask for one product, a quarter for none, the rest for unknown ones."""
    from shelfwise.operators import joins

    keys = ["hot"] * 2000 + [None] * 1000 + [f"missing{i}" for i in range(900)] + [f"k{i}" for i in range(100)]
    facts = spark.createDataFrame(list(enumerate(keys)), "n long, key string").repartition(4)
    dictionary = spark.createDataFrame([("hot", 0)] + [(f"k{i}", i) for i in range(300)], "key string, v long")
    want = sorted(facts.join(dictionary, "key", "left").collect(), key=str)
    monkeypatch.setattr(joins, "DEFAULT_BROADCAST_BYTES", 0)
    shuffled = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "40"}
    before = {name: spark.conf.get(name) for name in shuffled}
    for name, value in shuffled.items():
        spark.conf.set(name, value)
    try:
        joined = joins.join_derived_dictionary(facts, dictionary, dictionary, "key", "left", hot_rows=500)
        assert sorted(joined.collect(), key=str) == want
        tasks = joined.groupBy(F.spark_partition_id()).count().collect()
        assert max(r["count"] for r in tasks) < 1000
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
