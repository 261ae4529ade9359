"""Exact top-k scoring of query vectors against candidate vectors.

Used for the saved model's personal recommendations (dot product of a user
vector with every item vector) and for similar products (cosine of an item
vector with every other item vector).  The candidates go into tiles on the
shared folder, which bound their scores, and every task reads only the tiles
that can hold an entry of its queries' lists (see ``vector_tiles``).

Ordering is the score rounded to ``decimals`` places, descending, then the
candidate id ascending, so equal scores rank the same on every engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.vectors import is_zero_vector
from shelfwise.operators.vector_tiles import (
    DECIMALS,
    RESULT_SCHEMA,
    TILE_ROWS,
    clustered,
    clusters_for,
    search_tiles,
    write_tiles,
)
from shelfwise.workspace import new_run_dir


def vectors_to_score(df: DataFrame, id_col: str, features_col: str, cosine: bool) -> DataFrame:
    out = df.select(F.col(id_col).cast("long").alias("id"), F.col(features_col).alias("features"))
    if cosine:
        out = out.filter(~is_zero_vector(F.col("features")))
    return out


def top_k_scores(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    cosine: bool = False,
    exclude_self: bool = False,
    excluded: DataFrame | None = None,
    id_col: str = "id",
    features_col: str = "features",
    tile_rows: int = TILE_ROWS,
    decimals: int | None = DECIMALS,
) -> DataFrame:
    """For every query vector, its ``k`` best candidates.

    Returns ``query_id, rank, candidate_id, score`` with ``score`` the exact
    (unrounded) dot product or cosine in double.  With ``cosine`` all-zero
    vectors are dropped from both sides; with ``exclude_self`` a candidate is
    never its own query's result.  ``excluded`` lists further pairs ``(id,
    candidate_id)`` that are left out; repeats are fine.  Candidate ids must be
    unique.  With ``decimals=None`` the unrounded scores decide the ranks.

    Tiles of a large cosine search hold clusters of vectors; those of other
    searches hold vectors of similar length, the longest first.
    """
    q = vectors_to_score(queries, id_col, features_col, cosine)
    c = vectors_to_score(candidates, id_col, features_col, cosine)
    if excluded is not None:
        q = q.join(excluded.groupBy("id").agg(F.collect_set("candidate_id").alias("excluded")), "id", "left")
    n = c.count()
    if not n:
        return queries.sparkSession.createDataFrame([], RESULT_SCHEMA)
    if cosine and n > tile_rows:
        c = clustered(c, n, clusters_for(n), cosine)
    tiles = write_tiles(c, n, new_run_dir(queries.sparkSession, "vector_tiles"), cosine, tile_rows)
    return search_tiles(q, tiles, k, exclude_self, decimals)
