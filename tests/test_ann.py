"""Approximate top-k: recall against the exact operator, exact scores, no repeats."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import ann
from shelfwise.plans import model


def recall(approx, exact, qcol, ccol, scol):
    a, e = {}, {}
    for r in approx.collect():
        a.setdefault(r[qcol], []).append((r[ccol], r[scol]))
    for r in exact.collect():
        e.setdefault(r[qcol], []).append((r[ccol], r[scol]))
    assert set(a) == set(e)
    total = 0.0
    for q, lst in e.items():
        want = {c for c, _ in lst}
        tenth = min(s for _, s in lst)
        got = a[q]
        assert len({c for c, _ in got}) == len(got)
        assert all(x[1] >= y[1] - 1e-9 for x, y in zip(got, got[1:]))
        hits = sum(1 for c, s in got if c in want or abs(s - tenth) <= 1e-6)
        total += min(hits, len(lst)) / len(lst)
    return total / len(e)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_user_top10_recall(spark, tables_dir, scale):
    folder = tables_dir(scale)
    users = spark.read.parquet(folder + "/user_factors.parquet")
    items = spark.read.parquet(folder + "/item_factors.parquet")
    approx = model.approx_user_top_k(users, items)
    exact = model.user_top10_from_factors_from_tables(spark, folder)
    assert recall(approx, exact, "num_id", "num_product", "rating") >= 0.9
    joined = approx.join(exact.select("num_id", "num_product", F.col("rating").alias("x")), ["num_id", "num_product"])
    assert all(math.isclose(r.rating, r.x, rel_tol=1e-9, abs_tol=1e-9) for r in joined.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_similar_products_recall(spark, tables_dir, scale):
    folder = tables_dir(scale)
    items = spark.read.parquet(folder + "/item_factors.parquet")
    approx = model.approx_similar_neighbours(items)
    exact = model.similar_neighbours(items)
    assert recall(approx, exact, "product1", "product2", "similarity") >= 0.9
    assert approx.filter(F.col("product1") == F.col("product2")).count() == 0


def index_of(items, **options):
    return ann.vector_index(items, items, 10, True, True, **options)


def test_few_lists_are_probed_on_clustered_vectors(spark):
    """Made-up vectors in 20 tight groups: a fraction of the lists holds nearly all neighbours."""
    rng = np.random.default_rng(3)
    points = np.repeat(rng.normal(size=(20, 8)), 20, axis=0) + rng.normal(scale=0.01, size=(400, 8))
    items = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(points)], "id long, features array<double>")
    assert index_of(items, recall=0.9).n_probe <= 5


def test_second_call_loads_the_index(spark, monkeypatch):
    rng = np.random.default_rng(int.from_bytes(os.urandom(4)))
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(200, 4)))]
    items = spark.createDataFrame(rows, "id long, features array<double>")
    first = index_of(items)
    answers = model.approx_similar_neighbours(items).collect()
    monkeypatch.setattr(ann, "clustered", None)
    again = index_of(items)
    assert (again.n_probe, sorted(again.tiles.files)) == (first.n_probe, sorted(first.tiles.files))
    assert sorted(model.approx_similar_neighbours(items).collect()) == sorted(answers)
    with pytest.raises(TypeError):  # other vectors have an index of their own
        index_of(items.filter("id > 0"))


def test_lists_are_full_even_if_few_lists_are_probed(spark, tables_dir):
    items = spark.read.parquet(tables_dir("sf0.01") + "/item_factors.parquet")
    counts = model.approx_similar_neighbours(items, n_probe=1).groupBy("product1").count()
    assert counts.filter("count != 10").count() == 0
