"""Reasons for recommendations, on small rows made up for the test."""

from shelfwise.plans.explanations import explain_recommendations


def test_reasons_with_odd_rows(spark):
    vectors = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [2.0, 0.2]), (4, [0.0, 0.0]), (5, [-1.0, 0.0])]
    items = spark.createDataFrame(vectors, "id long, features array<float>")
    top = spark.createDataFrame(
        [(7, 1, 1), (7, 2, 2), (7, 3, 4), (8, 1, 1), (9, 1, 1), (10, 1, 1)], "num_id long, rank int, num_product long"
    )
    ratings = [(7, 3, 5.0), (7, 2, 4.0), (7, 2, 4.0), (7, 2, 1.0), (7, 4, 5.0), (7, 99, 5.0)]
    ratings += [(8, 1, 5.0), (8, 2, 3.0), (8, 3, None), (9, 5, 5.0), (11, 1, 5.0)]
    rated = spark.createDataFrame(ratings, "num_id long, num_product long, rating double")
    rows = explain_recommendations(top, rated, items).collect()
    # Products 2 and 3 point the same way, so the smaller id is named, but never the product itself.
    assert {(r.num_id, r.rank): r.reason for r in rows} == {
        (7, 1): 2, (7, 2): 3, (7, 3): None, (8, 1): None, (9, 1): 5, (10, 1): None
    }
    assert {r.num_id: r.similarity for r in rows if r.num_id > 7} == {8: None, 9: -1.0, 10: None}
    assert explain_recommendations(top.limit(0), rated, items).count() == 0


def test_only_vectors_are_broadcast(spark):
    """Users' lists hold ten vectors each, so a broadcast of them would fill the driver."""
    items = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.1])], "id long, features array<float>")
    top = spark.createDataFrame([(7, 1, 1)], "num_id long, rank int, num_product long")
    rated = spark.createDataFrame([(7, 2, 5.0)], "num_id long, num_product long, rating double")
    explained = explain_recommendations(top, rated, items)
    assert explained._jdf.queryExecution().analyzed().toString().count("strategy=broadcast") == 2
    assert [tuple(r)[:4] for r in explained.collect()] == [(7, 1, 1, 2)]
