"""Item vectors in tiles on the shared folder, searched by tasks that read only
the tiles they need.

Scoring every query vector with every item vector is an all-pairs problem.  Most
pairs can be ruled out unseen, because a tile of similar vectors bounds the score
of each of them: with centre c, radius r and longest vector l, no x in it has
q . x above q . c + |q| r or |q| l.  A query visits the tiles from the highest
bound on and stops when none can reach the last place of its list.

Tasks write the tiles and tasks read them.  The driver holds one centre, radius,
length and file name for each tile.  A search keeps its pairs in NumPy and
returns ``k`` rows for each query.
"""

from __future__ import annotations

import io
import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.workspace import shared_files

# Vectors in a tile at most.
TILE_ROWS = 16_384
# Tiles that a task keeps after reading them.
CACHED_TILES = 16
# Cluster centres are fitted to a sample of about this many vectors; all are assigned.
FITTED_VECTORS = 1_000_000
KMEANS_ITER = 20
# Clusters at most.  KMeans compares all centres in each iteration; for more of them
# it does so in tasks, whose results the driver gathers.
MOST_CLUSTERS = 128
SEED = 42
# Most bounds (queries x tiles) a task has at once: 8M doubles, 64 MB.
MAX_SCORE_CELLS = 8_000_000
# Pairs that are scored at once, and candidates in the first block of a tile.
BLOCK_QUERIES = 256
BLOCK_CANDIDATES = 2048
FIRST_CANDIDATES = 256
# Scores are compared after rounding to so many places, so that equal vectors tie.
DECIMALS = 6

RESULT_SCHEMA = "query_id long, rank int, candidate_id long, score double"
TILE_SCHEMA = "file string, centre array<double>, radius double, longest double"


def stack_vectors(features: pd.Series) -> np.ndarray:
    if len(features) == 0:
        return np.zeros((0, 0))
    return np.stack([np.asarray(v, dtype=np.float64) for v in features])


def normalise_rows(m: np.ndarray) -> np.ndarray:
    if m.size == 0:
        return m
    norms = np.linalg.norm(m, axis=1, keepdims=True)
    return m / norms


def comparable(scores: np.ndarray, decimals: int | None) -> np.ndarray:
    return scores if decimals is None else np.round(scores, decimals)


@dataclass(frozen=True)
class Tiles:
    """Where the tiles of a set of vectors are, and what bounds their scores."""

    folder: str
    cosine: bool
    files: list[str]
    centres: np.ndarray
    radii: np.ndarray
    longest: np.ndarray

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest score that each query can have in each tile."""
        lengths = np.linalg.norm(queries, axis=1)[:, None]
        return np.minimum(queries @ self.centres.T + lengths * self.radii, lengths * self.longest)

    def reader(self) -> Callable[[int], tuple[np.ndarray, np.ndarray]]:
        """A function that gives a tile's ascending ids and its vectors."""
        files, root = shared_files(self.folder)

        def read(tile: int) -> tuple[np.ndarray, np.ndarray]:
            with files.open_input_stream(f"{root}/{self.files[tile]}") as stored:
                arrays = np.load(io.BytesIO(stored.read()))
            ids, vectors = arrays["ids"], arrays["vectors"].astype(np.float64)
            usable = np.isfinite(vectors).all(axis=1)  # others have no scores
            ids, vectors = ids[usable], vectors[usable]
            return ids, normalise_rows(vectors) if self.cosine else vectors

        return lru_cache(CACHED_TILES)(read)


def clusters_for(n: int) -> int:
    """How many clusters ``n`` vectors are divided into."""
    return min(MOST_CLUSTERS, max(1, round(math.sqrt(n))))


def clustered(vectors: DataFrame, n: int, clusters: int, cosine: bool, seed: int = SEED) -> DataFrame:
    """``vectors`` (id, features) with the ``cluster`` whose centre is nearest."""
    # Imported here, as tasks import this module too and don't need them.
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import Normalizer
    from pyspark.ml.functions import array_to_vector

    points = vectors.withColumn("v", array_to_vector(F.col("features").cast("array<double>")))
    if cosine:
        points = Normalizer(inputCol="v", outputCol="unit").transform(points).drop("v").withColumnRenamed("unit", "v")
    means = KMeans(k=clusters, maxIter=KMEANS_ITER, seed=seed, featuresCol="v", predictionCol="cluster")
    model = means.fit(points.sample(FITTED_VECTORS / n, seed=seed) if n > FITTED_VECTORS else points)
    return model.transform(points).select("id", "features", "cluster")


def write_tiles(vectors: DataFrame, n: int, folder: str, cosine: bool, tile_rows: int = TILE_ROWS) -> Tiles:
    """Write ``vectors`` (id, features and maybe cluster) as tiles into ``folder``.

    Tiles hold vectors of one cluster, or else of similar length.  Each is a file
    with a name of its own, and only the files that a finished task reports
    count, so tasks may run again.
    """
    if "cluster" not in vectors.columns:
        longest_first = -F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
        vectors = vectors.select("id", "features", F.lit(0).alias("cluster"), longest_first.alias("place"))
    else:
        vectors = vectors.withColumn("place", F.lit(0.0))
    order = ["cluster", "place", "id"]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = shared_files(folder)
        files.create_dir(root, recursive=True)

        def tile(rows: pd.DataFrame) -> tuple:
            rows = rows.sort_values("id")
            found, name = np.stack(rows["features"].to_list()), f"{uuid.uuid4().hex}.npz"
            packed = io.BytesIO()
            np.savez(packed, ids=rows["id"].to_numpy(dtype=np.int64), vectors=found)
            with files.open_output_stream(f"{root}/{name}") as out:
                out.write(packed.getvalue())
            found = normalise_rows(found.astype(np.float64)) if cosine else found.astype(np.float64)
            centre = found.mean(axis=0)
            away, length = np.linalg.norm(found - centre, axis=1).max(), np.linalg.norm(found, axis=1).max()
            return name, centre, away, length

        waiting: list[pd.DataFrame] = []
        for batch in batches:
            for cluster, rows in batch.groupby("cluster", sort=False):
                if waiting and waiting[-1]["cluster"].iat[0] != cluster:
                    yield pd.DataFrame([tile(pd.concat(waiting))])
                    waiting = []
                waiting.append(rows)
                if sum(map(len, waiting)) >= tile_rows:
                    rows = pd.concat(waiting)
                    while len(rows) >= tile_rows:
                        yield pd.DataFrame([tile(rows[:tile_rows])])
                        rows = rows[tile_rows:]
                    waiting = [rows] if len(rows) else []
        if waiting:
            yield pd.DataFrame([tile(pd.concat(waiting))])

    tasks = math.ceil(n / (8 * tile_rows))
    dealt = vectors.repartitionByRange(tasks, *order) if tasks > 1 else vectors.coalesce(1)
    return tiles_from(dealt.sortWithinPartitions(*order).mapInPandas(pack, TILE_SCHEMA), folder, cosine)


def tiles_from(rows: DataFrame, folder: str, cosine: bool) -> Tiles:
    """The tiles that ``rows`` describes, one row for each."""
    files, centres, radii, longest = zip(*rows.collect(), strict=True)
    return Tiles(folder, cosine, list(files), np.array(centres), np.array(radii), np.array(longest))


def _masked(scores: np.ndarray, c_ids: np.ndarray, excluded: list) -> None:
    """Take the ``excluded`` ids of each row out of its scores."""
    counts = [0 if ids is None else len(ids) for ids in excluded]
    if any(counts):
        ids = np.concatenate([np.asarray(ids, dtype=np.int64) for ids in excluded if ids is not None])
        rows, places = np.repeat(np.arange(len(counts)), counts), np.searchsorted(c_ids, ids)
        there = c_ids[np.minimum(places, len(c_ids) - 1)] == ids
        scores[rows[there], places[there]] = -np.inf


def improved(best_ids, best_scores, rows, ids, scores, decimals):
    """The lists of some queries with further entries taken in: ``ids`` and
    ``scores``, each for the list ``rows`` names."""
    n, k = best_ids.shape
    rows = np.concatenate([np.repeat(np.arange(n), k), rows])
    ids = np.concatenate([best_ids.ravel(), ids])
    scores = np.concatenate([best_scores.ravel(), scores])
    order = np.lexsort((ids, -comparable(scores, decimals), rows))
    counts = np.bincount(rows, minlength=n)
    keep = order[(np.cumsum(counts) - counts)[:, None] + np.arange(k)]
    return ids[keep], scores[keep]


def best_in_tile(q_ids, q_mat, tile, k, decimals, exclude_self=False, excluded=None, known=None):
    """The k best entries for a batch of queries, as ids and scores, of one tile and
    the lists ``known`` so far.  Places that nothing fills have the score -inf.

    Single precision tells which pairs can enter a list at all.  Only these few are
    scored in double and compared.  Pairs are looked at in blocks that fit a
    processor's cache, the first of them small, as it fills the lists.
    """
    c_ids, c_mat = tile
    best_ids, best_scores = known or (np.full((len(q_ids), k), -1, dtype=np.int64), np.full((len(q_ids), k), -np.inf))
    q_single, c_single = q_mat.astype(np.float32), c_mat.astype(np.float32).T
    lengths, longest = np.linalg.norm(q_mat, axis=1), np.linalg.norm(c_mat, axis=1).max(initial=0)
    # Scores that tie after rounding, and what single precision may be off by.
    slack = (0 if decimals is None else 10.0**-decimals) + 2e-7 * (q_mat.shape[1] + 4) * lengths * longest
    step = max(1, min(BLOCK_QUERIES, MAX_SCORE_CELLS // BLOCK_CANDIDATES))
    for i in range(0, len(q_ids), step):
        some = slice(i, i + step)
        ids, found = best_ids[some], best_scores[some]
        start, width = 0, FIRST_CANDIDATES if np.isneginf(found).any() else BLOCK_CANDIDATES
        while start < len(c_ids):
            part = slice(start, start + width)
            scores = q_single[some] @ c_single[:, part]
            if exclude_self:
                _masked(scores, c_ids[part], q_ids[some, None])
            if excluded is not None:
                _masked(scores, c_ids[part], excluded[some])
            least = found[:, -1]
            if scores.shape[1] > k and np.isneginf(least).any():
                least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
            least = np.maximum(least - slack[some], np.finfo(np.float32).min).astype(np.float32)
            pairs = np.flatnonzero(scores >= least[:, None])
            if len(pairs):
                rows, places = np.divmod(pairs, scores.shape[1])
                exact = np.einsum("ij,ij->i", q_mat[some][rows], c_mat[part][places])
                changed, at = np.unique(rows, return_inverse=True)
                ids[changed], found[changed] = improved(
                    ids[changed], found[changed], at, c_ids[part][places], exact, decimals
                )
            start, width = start + width, min(2 * width, BLOCK_CANDIDATES)
    return best_ids, best_scores


def best_in_tiles(q_ids, q_mat, tiles, read, k, decimals, exclude_self=False, excluded=None, n_probe=None):
    """The k best candidates of all tiles for a batch of queries.

    Each query first visits the tile with its highest bound, and then all others
    that may hold better entries than it has.  With ``n_probe`` only that many
    tiles with the highest bounds are visited, and more only while a list is not
    full.
    """
    step = max(1, MAX_SCORE_CELLS // len(tiles.files))
    if len(q_ids) > step:
        parts = [
            best_in_tiles(
                q_ids[i : i + step],
                q_mat[i : i + step],
                tiles,
                read,
                k,
                decimals,
                exclude_self,
                None if excluded is None else excluded[i : i + step],
                n_probe,
            )
            for i in range(0, len(q_ids), step)
        ]
        return tuple(map(np.vstack, zip(*parts, strict=True)))
    upper = tiles.bounds(q_mat)
    allowed = np.ones(upper.shape, bool)
    if n_probe and n_probe < len(tiles.files):
        allowed[:] = False
        np.put_along_axis(allowed, np.argpartition(-upper, n_probe - 1, axis=1)[:, :n_probe], True, axis=1)
    best_ids = np.full((len(q_ids), k), -1, dtype=np.int64)
    best_scores = np.full((len(q_ids), k), -np.inf)
    slack = (0 if decimals is None else 10.0**-decimals) + 1e-9 * (1 + np.abs(upper).max(axis=1))

    def visit(tile: int, rows: np.ndarray) -> None:
        own = None if excluded is None else [excluded[row] for row in rows]
        known = best_ids[rows], best_scores[rows]
        best_ids[rows], best_scores[rows] = best_in_tile(
            q_ids[rows], q_mat[rows], read(tile), k, decimals, exclude_self, own, known
        )

    first = upper.argmax(axis=1)
    for tile in np.unique(first):
        visit(tile, np.flatnonzero(first == tile))
    for tile in np.argsort(-upper.max(axis=0), kind="stable"):
        last = best_scores[:, -1]
        wanted = (first != tile) & (upper[:, tile] + slack >= last) & (allowed[:, tile] | np.isneginf(last))
        if wanted.any():
            visit(tile, np.flatnonzero(wanted))
    return best_ids, best_scores


def result_frame(q_ids, best_ids, best_scores) -> pd.DataFrame:
    n, kk = best_ids.shape
    valid = np.isfinite(best_scores)
    rank = np.tile(np.arange(1, kk + 1, dtype=np.int32), (n, 1))
    qid = np.repeat(q_ids, kk).reshape(n, kk)
    return pd.DataFrame(
        {
            "query_id": qid[valid].astype(np.int64),
            "rank": rank[valid],
            "candidate_id": best_ids[valid].astype(np.int64),
            "score": best_scores[valid],
        }
    )


def query_vectors(pdf: pd.DataFrame, cosine: bool) -> tuple[np.ndarray, np.ndarray]:
    vectors = stack_vectors(pdf["features"])
    return pdf["id"].to_numpy(dtype=np.int64), normalise_rows(vectors) if cosine else vectors


def near_each_other(queries: DataFrame, tiles: Tiles) -> DataFrame:
    """``queries`` dealt out by the tile with their highest bound, so that a task
    reads few tiles."""

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        step = max(1, MAX_SCORE_CELLS // len(tiles.files))
        for pdf in batches:
            for i in range(0, len(pdf), step):
                part = pdf[i : i + step]
                yield part.assign(home=tiles.bounds(query_vectors(part, tiles.cosine)[1]).argmax(axis=1))

    schema = queries.withColumn("home", F.lit(0).cast("long")).schema
    dealt = queries.mapInPandas(placed, schema).repartitionByRange("home", "id")
    return dealt.sortWithinPartitions("home", "id").drop("home")


def search_tiles(
    queries: DataFrame,
    tiles: Tiles,
    k: int,
    exclude_self: bool = False,
    decimals: int | None = DECIMALS,
    n_probe: int | None = None,
) -> DataFrame:
    """The ``k`` best candidates for all ``queries`` (id, features and maybe an
    array ``excluded`` of candidate ids that are left out)."""
    if len(tiles.files) > CACHED_TILES:
        queries = near_each_other(queries, tiles)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read = tiles.reader()
        for pdf in batches:
            if len(pdf):
                ids, vectors = query_vectors(pdf, tiles.cosine)
                excluded = pdf["excluded"].to_list() if "excluded" in pdf else None
                yield result_frame(
                    ids, *best_in_tiles(ids, vectors, tiles, read, k, decimals, exclude_self, excluded, n_probe)
                )

    return queries.mapInPandas(search, RESULT_SCHEMA)
