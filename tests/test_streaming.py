"""Streaming jobs on small files built by the test, including restarts."""

import datetime as dt

from pyspark.sql import Row
from pyspark.sql import functions as F

from shelfwise.sources.schemas import APP_REQUESTS, PRODUCTS, REVIEWS, USERS
from shelfwise.streaming import reviews as review_streams
from shelfwise.streaming import signups


def review(user, product, rating, day, text="t"):
    """A made-up review row for the tests."""
    base = {f.name: None for f in REVIEWS.fields}
    base.update(
        user_id=user,
        parent_asin=product,
        asin=product,
        rating=rating,
        text=text,
        images=[],
        helpful_vote=0,
        reviewed_at=dt.datetime(2021, 1, day),
        loaded_at=dt.datetime(2021, 1, day, 6),
    )
    return Row(**base)


def land(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")


def test_interactions_survive_restart_and_skip_copies(spark, tmp_path):
    landing = str(tmp_path / "landing")
    users = spark.createDataFrame([("U1", 0), ("U2", 5)], USERS)
    products = spark.createDataFrame([("P1", 0), ("P2", 1)], PRODUCTS)
    first = [review("U1", "P1", 5.0, 1), review("U1", "P1", 5.0, 1), review("U9", "P1", 4.0, 1)]
    land(spark, landing, "a", first, REVIEWS)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    got = review_streams.reviews_to_interactions(spark, landing + "/*/", users, products, out, ckpt)
    assert got.count() == 1
    # Second delivery: a re-sent copy of the first row, a repeat review and a null rating.
    second = [review("U1", "P1", 5.0, 1), review("U1", "P1", 3.0, 2, "again"), review("U2", "P2", None, 2)]
    land(spark, landing, "b", second, REVIEWS)
    got = review_streams.reviews_to_interactions(spark, landing + "/*/", users, products, out, ckpt)
    rows = sorted((r.num_id, r.num_product, r.rating) for r in got.collect())
    assert rows == [(0, 0, 3.0), (0, 0, 5.0)]


def test_rating_totals_merge_batches(spark, tmp_path):
    landing = str(tmp_path / "landing")
    land(spark, landing, "a", [review("U1", "P1", 5.0, 1), review("U2", "P1", 3.0, 1)], REVIEWS)
    root, ckpt = str(tmp_path / "totals"), str(tmp_path / "ckpt")
    review_streams.product_rating_totals(spark, landing + "/*/", root, ckpt)
    land(spark, landing, "b", [review("U3", "P1", 4.0, 3), review("U3", "P2", 9.0, 3), review("U2", "P1", 3.0, 1)], REVIEWS)
    got = {r.parent_asin: r for r in review_streams.product_rating_totals(spark, landing + "/*/", root, ckpt).collect()}
    assert set(got) == {"P1"}
    assert got["P1"].review_count == 3 and got["P1"].rating_sum == 12.0 and got["P1"].mean_rating == 4.0


def test_signups_numbered_once_across_batches(spark, tmp_path):
    landing = str(tmp_path / "landing")
    users = spark.createDataFrame([("Ana", 4)], USERS)
    t0 = dt.datetime(2022, 5, 1)

    def req(i, name, minutes):
        return (i, "signup", name, None, t0 + dt.timedelta(minutes=minutes))

    # Made-up signup names for the test.
    land(spark, landing, "a", [req(1, "Zed", 1), req(2, "Ana", 2), req(3, "Bea", 3), req(4, "", 4)], APP_REQUESTS)
    root, ckpt = str(tmp_path / "reg"), str(tmp_path / "ckpt")
    signups.signup_registration(spark, landing + "/*/", users, root, ckpt)
    land(spark, landing, "b", [req(5, "Bea", 5), req(6, "cy", 6), req(7, None, 7)], APP_REQUESTS)
    got = signups.signup_registration(spark, landing + "/*/", users, root, ckpt)
    assert sorted((r.user_id, r.num, r.first_request_id) for r in got.collect()) == [
        ("Bea", 6, 3),
        ("Zed", 5, 1),
        ("cy", 7, 6),
    ]
    merged = signups.merged_users(users, root)
    assert merged.count() == 4 and merged.select("num").distinct().count() == 4


def test_weekly_ratings_drop_rows_past_the_watermark(spark, tmp_path):
    landing = str(tmp_path / "landing")
    land(spark, landing, "a", [review("U1", "P1", 5.0, 1), review("U1", "P1", 4.0, 30)], REVIEWS)
    root, ckpt = str(tmp_path / "weekly"), str(tmp_path / "ckpt")
    review_streams.weekly_product_ratings(spark, landing + "/*/", root, ckpt, lateness="2 days")
    # Written on 2 January but loaded a month later, after the stream moved on.
    late = review("U2", "P1", 1.0, 2).asDict()
    late["loaded_at"] = dt.datetime(2021, 2, 2)
    on_time = review("U3", "P1", 2.0, 30)
    land(spark, landing, "b", [Row(**late), on_time], REVIEWS)
    got = review_streams.weekly_product_ratings(spark, landing + "/*/", root, ckpt, lateness="2 days")
    assert got.agg(F.sum("review_count")).first()[0] == 3


def test_continuous_totals_pick_up_new_files(spark, tmp_path):
    from shelfwise.streaming.snapshots import SnapshotTable

    landing = str(tmp_path / "landing")
    land(spark, landing, "a", [review("U1", "P1", 5.0, 1)], REVIEWS)
    root, ckpt = str(tmp_path / "totals"), str(tmp_path / "ckpt")
    query = review_streams.start_product_rating_totals(
        spark, landing + "/*/", root, ckpt, trigger={"processingTime": "1 second"}
    )
    try:
        query.processAllAvailable()
        land(spark, landing, "b", [review("U2", "P1", 3.0, 2)], REVIEWS)
        query.processAllAvailable()
    finally:
        query.stop()
    got = SnapshotTable(root, ["parent_asin"]).read(spark).collect()
    assert [(r.parent_asin, r.review_count, r.mean_rating) for r in got] == [("P1", 2, 4.0)]


def test_old_reviews_and_copies_count_once_in_any_batch(spark, tmp_path):
    landing = str(tmp_path / "landing")
    new, old = review("U1", "P1", 5.0, 28), review("U2", "P1", 2.0, 3)
    land(spark, landing, "a", [new, new], REVIEWS)
    jobs = {
        "totals": review_streams.product_rating_totals,
        "weekly": review_streams.weekly_product_ratings,
    }
    counted = {}
    # The second delivery is 25 days older than the first, the third repeats both.
    for name, rows in (("a", None), ("b", [old, new]), ("c", [old, new, old])):
        if rows:
            land(spark, landing, name, rows, REVIEWS)
        for job, run in jobs.items():
            got = run(spark, landing + "/*/", str(tmp_path / job), str(tmp_path / f"{job}-progress"))
            counted[name, job] = tuple(got.agg(F.sum("review_count"), F.sum("rating_sum")).first())
    assert counted == {(name, job): (1, 5.0) if name == "a" else (2, 7.0) for name in "abc" for job in jobs}
