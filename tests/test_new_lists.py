"""Lists for users and pages that are built from a saved model's vectors."""

import numpy as np

from shelfwise.plans import  model


def test_new_users_get_ridge_vectors_and_lists(spark, tables_dir):
    folder = tables_dir("sf0.01")
    tables = {n: spark.read.parquet(f"{folder}/{n}.parquet") for n in ("users", "products", "reviews", "user_factors", "item_factors")}
    rows = model.recommend_to_new_users_from_tables(spark, folder).collect()
    items = {r.id: np.array(r.features, dtype=float) for r in tables["item_factors"].collect()}
    known = {r.id for r in tables["user_factors"].collect()}
    nums = {r.user_id: r.num for r in tables["users"].collect()}
    keys = {r.parent_asin: r.num for r in tables["products"].collect()}
    rated = {}
    for r in tables["reviews"].filter("rating IS NOT NULL").select("user_id", "parent_asin", "rating").collect():
        user, item = nums.get(r.user_id), keys.get(r.parent_asin)
        if user is not None and user not in known and item in items:
            rated.setdefault(user, []).append((items[item], r.rating))
    assert {r.num_id for r in rows} == rated.keys() and rated
    ids = sorted(items)
    matrix = np.stack([items[i] for i in ids])
    for user, own in rated.items():
        v, stars = np.stack([v for v, _ in own]), np.array([s for _, s in own])
        vector = np.linalg.solve(v.T @ v + 0.1 * len(own) * np.eye(v.shape[1]), v.T @ stars)
        best = sorted(zip(-np.round(matrix @ vector, 6), ids))[:10]
        found = sorted((r.rank, r.num_product, r.rating) for r in rows if r.num_id == user)
        assert [rank for rank, _, _ in found] == list(range(1, 11))
        assert np.allclose([-score for score, _ in best], [score for _, _, score in found], atol=2e-6)
