"""App request checks on literal rows covering every rule."""

from pyspark.sql import Row

from shelfwise.plans import app
from shelfwise.sources.schemas import APP_REQUESTS, PRODUCT_META, USERS


def requests(spark, kind, values):
    return spark.createDataFrame([(i, kind, v, None, None) for i, v in enumerate(values)], APP_REQUESTS)


def test_login_numbers_parse_strictly(spark):
    users = spark.createDataFrame([("a", 0), ("b", 12), ("c", 5)], USERS)
    # Made-up typed login values.
    values = [" 12", "12.0", "guest", "", None, "+5", "-0", "99999999999999999999", "7", "0"]
    got = {r.request_id: (r.num, r.ok) for r in app.login_checks(requests(spark, "login", values), users).collect()}
    assert got == {
        0: (12, True),
        1: (None, False),
        2: (None, False),
        3: (None, False),
        4: (None, False),
        5: (5, True),
        6: (0, True),
        7: (None, False),
        8: (7, False),
        9: (0, True),
    }


def test_signup_names_compare_exactly(spark):
    users = spark.createDataFrame([("Ana", 0)], USERS)
    # Made-up signup names.
    got = {r.request_id: r.taken for r in app.signup_checks(requests(spark, "signup", ["Ana", "ana", "Ana ", "", None]), users).collect()}
    assert got == {0: True, 1: False, 2: False, 3: False, 4: None}


def meta(spark, keys):
    base = {f.name: None for f in PRODUCT_META.fields}
    base.update(features=[], description=[], images=[])
    return spark.createDataFrame([Row(**{**base, "parent_asin": k}) for k in keys], PRODUCT_META)
