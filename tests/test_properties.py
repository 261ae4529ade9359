"""Property tests: random inputs, checked against brute force."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.operators.ids import assign_consecutive_ids
from shelfwise.operators.topk import top_k_scores
from tests.test_topk import as_lists, brute, same

# Small integer coordinates make exact ties and zero vectors common.
coords = st.integers(min_value=-2, max_value=2).map(float)
vector_sets = st.lists(st.lists(coords, min_size=3, max_size=3), min_size=1, max_size=12)

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(items=vector_sets, users=vector_sets, k=st.integers(1, 5), cosine=st.booleans(), block=st.sampled_from([2, 5, 50]))
def test_top_k_matches_brute_force(spark, items, users, k, cosine, block):
    item_rows = [(i * 2, v) for i, v in enumerate(items)]
    user_rows = [(i * 2 + 1, v) for i, v in enumerate(users)]
    queries = item_rows if cosine else user_rows
    item_df = spark.createDataFrame(item_rows, "id long, features array<float>")
    query_df = spark.createDataFrame(queries, "id long, features array<float>")
    got = as_lists(top_k_scores(query_df, item_df, k=k, cosine=cosine, exclude_self=cosine, tile_rows=block))
    want = {q: lst for q, lst in brute(queries, item_rows, k, cosine, cosine).items() if lst}
    same(got, want)


@SLOW
@given(keys=st.sets(st.text(alphabet="abcXYZ é", min_size=0, max_size=4), max_size=40),
       start=st.integers(0, 1000), parts=st.integers(1, 6))
def test_dense_ids_cover_the_range_exactly(spark, keys, start, parts):
    df = spark.createDataFrame([(k,) for k in sorted(keys)], "key string")
    got = assign_consecutive_ids(df, [F.col("key")], start, partitions=parts).collect()
    assert sorted(r.num for r in got) == list(range(start, start + len(keys)))
    assert sorted(r.key for r in got) == sorted(keys)
    again = {r.key: r.num for r in assign_consecutive_ids(df, [F.col("key")], start, partitions=parts).collect()}
    assert again == {r.key: r.num for r in got}
