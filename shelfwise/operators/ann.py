"""Approximate top-k by an index that is built once and loaded afterwards.

Item vectors (unit-normalised for cosine search) are clustered with Spark ML's
``KMeans`` into about sqrt(n) lists, 128 at most, which become tiles on the shared folder (see
``vector_tiles``).  A query reads only the tiles with the highest bounds of its
scores; how many is measured when the index is built, on sampled queries whose
exact best items are found too.  Returned scores are exact for the pairs
returned; only the candidate set is approximate.

An index lies under the checkpoint folder by a digest of its vectors and
options, so the next call with the same vectors finds it, and one with other
vectors doesn't.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.topk import vectors_to_score
from shelfwise.operators.vector_tiles import (
    RESULT_SCHEMA,
    SEED,
    TILE_SCHEMA,
    Tiles,
    best_in_tiles,
    clustered,
    clusters_for,
    query_vectors,
    search_tiles,
    tiles_from,
    write_tiles,
)
from shelfwise.workspace import checkpoint_root, new_run_dir

# Share of the sampled queries' exact best items that the probed lists must hold.
DEFAULT_RECALL = 0.97
# Queries whose exact best items are found to choose how many lists to probe.
SAMPLED_QUERIES = 500


@dataclass(frozen=True)
class VectorIndex:
    tiles: Tiles
    n_probe: int


def _fewest_probes(queries: DataFrame, tiles: Tiles, k: int, exclude_self: bool, recall: float) -> int:
    """The fewest tiles, in powers of two, whose lists hold a share ``recall`` of
    the exact lists' entries or of entries as good."""
    steps = [2**i for i in range(math.ceil(math.log2(len(tiles.files))))]

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read = tiles.reader()
        for pdf in batches:
            if len(pdf):
                ids, vectors = query_vectors(pdf, tiles.cosine)
                _, exact = best_in_tiles(ids, vectors, tiles, read, k, None, exclude_self)
                for n_probe in steps:
                    _, found = best_in_tiles(ids, vectors, tiles, read, k, None, exclude_self, n_probe=n_probe)
                    hits = (np.isfinite(found) & (found >= exact.min(axis=1, keepdims=True) - 1e-9)).sum()
                    yield pd.DataFrame({"n_probe": [n_probe], "hits": [hits], "of": [np.isfinite(exact).sum()]})

    measured = queries.mapInPandas(measure, "n_probe int, hits long, of long").groupBy("n_probe").agg(F.sum("hits"), F.sum("of"))
    enough = [n_probe for n_probe, hits, of in measured.collect() if hits >= recall * of]
    return min(enough, default=len(tiles.files))


def vector_index(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    cosine: bool,
    exclude_self: bool,
    n_lists: int | None = None,
    recall: float = DEFAULT_RECALL,
    seed: int = SEED,
) -> VectorIndex | None:
    """The index of ``candidates`` (id, features): loaded, or else built and saved.

    ``queries`` are what it will be searched with; a sample of them sets how many
    lists are probed.  Returns None without candidates.
    """
    spark = candidates.sparkSession
    digest = F.sum(F.xxhash64("id", "features").cast("decimal(38,0)"))
    n, content = candidates.agg(F.count(F.lit(1)), digest).first()
    if not n:
        return None
    name = sha256(repr((n, content, k, cosine, exclude_self, n_lists, recall, seed)).encode()).hexdigest()
    saved = f"{checkpoint_root(spark)}/shelfwise/vector_index/{name}"
    schema = f"folder string, n_probe int, {TILE_SCHEMA}"
    try:
        rows = spark.read.schema(schema).parquet(f"{saved}/tiles")
        about = rows.select("folder", "n_probe").first()
        if about:
            return VectorIndex(tiles_from(rows.drop("folder", "n_probe"), about.folder, cosine), about.n_probe)
    except AnalysisException:
        pass  # not built yet
    lists = clustered(candidates, n, min(n, n_lists or clusters_for(n)), cosine, seed)
    tiles = write_tiles(lists, n, f"{saved}/{new_run_dir(spark, 'files').rpartition('/')[2]}", cosine)
    sample = queries.orderBy(F.xxhash64("id", F.lit(seed))).limit(SAMPLED_QUERIES)
    n_probe = _fewest_probes(sample, tiles, k, exclude_self, recall)
    rows = [
        (tiles.folder, n_probe, file, centre.tolist(), float(radius), float(longest))
        for file, centre, radius, longest in zip(tiles.files, tiles.centres, tiles.radii, tiles.longest, strict=True)
    ]
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("ignore").parquet(f"{saved}/tiles")
    return VectorIndex(tiles, n_probe)


def approx_top_k_scores(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    cosine: bool = False,
    exclude_self: bool = False,
    n_lists: int | None = None,
    n_probe: int | None = None,
    recall: float = DEFAULT_RECALL,
    seed: int = SEED,
) -> DataFrame:
    """Approximate ``top_k_scores``: same output columns, ranked by the score itself.

    Each query probes ``n_probe`` lists, or else as many as held a share
    ``recall`` of the exact results of ``SAMPLED_QUERIES`` queries.
    """
    q = vectors_to_score(queries, "id", "features", cosine)
    c = vectors_to_score(candidates, "id", "features", cosine)
    index = vector_index(c, q, k, cosine, exclude_self, n_lists, recall, seed)
    if index is None:
        return queries.sparkSession.createDataFrame([], RESULT_SCHEMA)
    return search_tiles(q, index.tiles, k, exclude_self, None, n_probe or index.n_probe)
