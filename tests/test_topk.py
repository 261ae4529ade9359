"""The exact top-k operator: every execution form agrees with brute force."""

import math
import random

import numpy as np
import pytest

from shelfwise.operators import vector_tiles
from shelfwise.operators.topk import top_k_scores


def vectors(spark, n, dim, seed, zeros=(), copies=()):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        v = [float(round(rnd.uniform(-1, 1), 3)) for _ in range(dim)]
        if i in zeros:
            v = [0.0] * dim
        rows.append((i * 3, v))
    for a, b in copies:
        rows[b] = (rows[b][0], rows[a][1])
    return spark.createDataFrame(rows, "id long, features array<float>")


def brute(queries, candidates, k, cosine, exclude_self):
    out = {}
    for qid, qv in queries:
        qv = np.asarray(qv, dtype=np.float64)
        scored = []
        for cid, cv in candidates:
            cv = np.asarray(cv, dtype=np.float64)
            if exclude_self and cid == qid:
                continue
            if cosine:
                nq, nc = np.linalg.norm(qv), np.linalg.norm(cv)
                if nq == 0 or nc == 0:
                    continue
                s = float(qv @ cv) / (nq * nc)
            else:
                s = float(qv @ cv)
            scored.append((-round(s, 6), cid, s))
        scored.sort()
        out[qid] = [(cid, s) for _, cid, s in scored[:k]]
    if cosine:
        out = {q: v for q, v in out.items() if np.linalg.norm(dict(queries)[q]) > 0}
    return out


def as_lists(df):
    got = {}
    for r in df.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.candidate_id, r.score))
    return got


def same(got, want):
    assert sorted(got) == sorted(want)
    for q in want:
        assert [c for c, _ in got[q]] == [c for c, _ in want[q]], q
        for (_, a), (_, b) in zip(got[q], want[q]):
            assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize(
    "form",
    [
        {},
        {"tile_rows": 15},
        {"tile_rows": 7},
        {"tile_rows": 1},
    ],
    ids=["one_tile", "three_tiles", "many_tiles", "more_tiles_than_are_cached"],
)
@pytest.mark.parametrize("cosine", [False, True])
def test_forms_agree_with_brute_force(spark, form, cosine):
    items = vectors(spark, 40, 5, 1, zeros={3, 11}, copies=[(5, 6), (5, 20)])
    users = vectors(spark, 25, 5, 2, zeros={4})
    queries = items if cosine else users
    got = as_lists(top_k_scores(queries, items, k=6, cosine=cosine, exclude_self=cosine, **form))
    q_rows = [(r.id, r.features) for r in queries.collect()]
    c_rows = [(r.id, r.features) for r in items.collect()]
    same(got, brute(q_rows, c_rows, 6, cosine, cosine))


def test_identical_vectors_have_similarity_one_and_zero_vectors_are_excluded(spark):
    rows = [(0, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [0.0, 0.0]), (3, [-1.0, 0.5])]
    items = spark.createDataFrame(rows, "id long, features array<float>")
    got = as_lists(top_k_scores(items, items, k=10, cosine=True, exclude_self=True))
    assert 2 not in got
    assert got[0][0][0] == 1 and math.isclose(got[0][0][1], 1.0)
    assert all(c != 2 for lst in got.values() for c, _ in lst)


def test_fewer_candidates_than_k(spark):
    items = spark.createDataFrame([(5, [1.0]), (6, [2.0])], "id long, features array<float>")
    users = spark.createDataFrame([(1, [1.0])], "id long, features array<float>")
    got = top_k_scores(users, items, k=10).collect()
    assert [(r.rank, r.candidate_id) for r in sorted(got, key=lambda r: r.rank)] == [(1, 6), (2, 5)]


def test_no_python_udf_in_scoring_joins(spark, tables_dir):
    from shelfwise.plans.model import score_interactions_from_tables

    plan = score_interactions_from_tables(spark, tables_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_explicit_dot_equals_general_form_and_handles_other_lengths(spark):
    from pyspark.sql import functions as F

    from shelfwise.functions.vectors import dot

    df = spark.createDataFrame(
        [([1.0, 2.0, 3.0], [4.0, 5.0, 6.0]), ([1.0, 2.0], [3.0, 4.0]), ([], [])],
        "a array<float>, b array<float>",
    )
    got = [r[0] for r in df.select(dot(F.col("a"), F.col("b"), 3)).collect()]
    assert got == [32.0, 11.0, 0.0]


def test_large_batches_are_scored_in_bounded_slices(monkeypatch):
    rnd = np.random.default_rng(7)
    tile = np.arange(0, 300, 3, dtype=np.int64), np.round(rnd.uniform(-1, 1, (100, 4)), 2)
    q_ids = np.arange(50, dtype=np.int64)
    q_mat = np.round(rnd.uniform(-1, 1, (50, 4)), 2)
    whole = vector_tiles.best_in_tile(q_ids, q_mat, tile, 7, 6)
    monkeypatch.setattr(vector_tiles, "MAX_SCORE_CELLS", 250)
    sliced = vector_tiles.best_in_tile(q_ids, q_mat, tile, 7, 6)
    assert np.array_equal(whole[0], sliced[0]) and np.allclose(whole[1], sliced[1])


@pytest.mark.parametrize("cosine", [False, True])
def test_most_tiles_are_never_read(spark, tmp_path, cosine):
    """Made-up vectors in 30 tight groups; the later a group, the longer its vectors."""
    rnd = np.random.default_rng(3)
    centres = rnd.normal(size=(30, 6))
    centres *= np.linspace(1, 30, 30)[:, None] / np.linalg.norm(centres, axis=1, keepdims=True)
    points = np.repeat(centres, 20, axis=0) + rnd.normal(scale=0.01, size=(600, 6))
    items = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(points)], "id long, features array<double>")
    vectors = vector_tiles.clustered(items, 600, 30, cosine) if cosine else items
    tiles = vector_tiles.write_tiles(vectors, 600, str(tmp_path), cosine, tile_rows=20)
    assert len(tiles.files) >= 25
    read, seen = tiles.reader(), set()

    def counted(tile):
        seen.add(tile)
        return read(tile)

    query = points[100:105]
    if cosine:
        query, points = vector_tiles.normalise_rows(query), vector_tiles.normalise_rows(points)
    ids, scores = vector_tiles.best_in_tiles(np.arange(100, 105), query, tiles, counted, 10, 6)
    wanted = np.argsort(-np.round(query @ points.T, 6), axis=1, kind="stable")[:, :10]
    assert np.array_equal(ids, wanted) and np.allclose(scores, np.take_along_axis(query @ points.T, wanted, axis=1))
    assert len(seen) <= len(tiles.files) // 2


def test_excluded_pairs_leave_full_lists(spark):
    items = vectors(spark, 40, 5, 1)
    users = vectors(spark, 6, 5, 2)
    pairs = [(r.id, c) for r in users.collect() for c in range(0, 60, 3) if r.id] + [(3, 999), (3, 0)]
    excluded = spark.createDataFrame(pairs, "id long, candidate_id long")
    for tile_rows in (100, 7):
        got = as_lists(top_k_scores(users, items, k=10, excluded=excluded, tile_rows=tile_rows))
        everything = brute([(r.id, r.features) for r in users.collect()], [(r.id, r.features) for r in items.collect()], 40, False, False)
        same(got, {q: [(c, s) for c, s in own if (q, c) not in set(pairs)][:10] for q, own in everything.items()})


def test_unrounded_scores_never_rise_with_the_rank(spark):
    """Scores 3e-7 apart are equal after rounding, and would rank by id."""
    items = spark.createDataFrame([(1, [1.0]), (2, [1.0000003]), (3, [1.0000001])], "id long, features array<double>")
    user = spark.createDataFrame([(1, [1.0])], "id long, features array<double>")
    assert [c for c, _ in as_lists(top_k_scores(user, items))[1]] == [1, 2, 3]
    assert [c for c, _ in as_lists(top_k_scores(user, items, decimals=None))[1]] == [2, 3, 1]


def test_clusters_stay_few_enough_to_compare_on_the_driver():
    assert [vector_tiles.clusters_for(n) for n in (1, 2500, 720_000)] == [1, 50, 128]
