"""Near-duplicate documents by an inverted join over MinHash signatures.

Every document becomes the set of its word shingles, and the set a signature
of ``COORDINATES`` minimum hashes.  Two sets of similarity s agree in a share s
of the coordinates, so a pair above the wanted similarity agrees in at least
``least_matches`` of them, but for a chance below ``MISS``.

1. Documents with equal shingle sets form one class and count once from here.
2. Each class is posted under its coordinate-value pairs.  Values that no other
   class has are dropped, and of the others each class keeps only its rarest,
   just as many as make it meet every partner at least once.  A passage that
   thousands of documents share is common and so never reaches the lists.
3. In each list one class meets all others, and pairs are counted over all
   lists.  Those that meet most and agree in enough coordinates are confirmed on their full shingle sets.  Confirmed links join
   classes into components, and lists whose members are all in one component
   are skipped from then on.
4. The classes in the remaining lists are listed anew under the rarest shingles
   of their full sets.  Copies of one text that were edited in different places
   have their own edits there, and where two first meet in the order of rarity
   bounds what they can share, and so do bitmaps of their sets, so few of them
   are compared.  Further classes
   meet the rest until every possible pair across components has been tried.  A
   list of n copies of one text so costs about n comparisons, not n * n, and no
   link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from math import comb
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.store import small_or_shuffled, stored
from shelfwise.llm.words import mix, shingles, text_slices, word_hashes

COORDINATES = 64
# Chance to miss a pair that is exactly as similar as asked for.
MISS = 1e-6
# How many of the classes that it meets in the first pass each class is compared
# with, those with most lists in common first; the other pairs are left to the
# passes after it.
FIRST_PARTNERS = 3
# How many classes of an open list meet the others in the pass after the first;
# each later pass takes this many times more.
FANOUT = 8
# Words of 64 bits in the bitmap of a shingle set.
BITMAP_WORDS = 8


def least_matches(percent: int, coordinates: int = COORDINATES, miss: float = MISS) -> int:
    """The most coordinates that can be asked of a pair with ``percent``
    similarity while missing it with a chance of at most ``miss``."""
    s, below = percent / 100, 0.0
    for n in range(coordinates + 1):
        below += comb(coordinates, n) * s**n * (1 - s) ** (coordinates - n)
        if below > miss:
            return max(n, 1)
    return coordinates


def _signatures(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    factors = mix(np.arange(COORDINATES, dtype=np.uint64), 77) | np.uint64(1)
    for batch in batches:
        for first, data, offsets in text_slices(batch.column(1)):
            sets, sizes = shingles(*word_hashes(data, offsets), words)
            full = np.flatnonzero(sizes)
            starts = (np.cumsum(sizes) - sizes)[full]
            lows = np.zeros((len(sizes), COORDINATES), np.int32)
            digests = np.zeros((2, len(sizes)), np.uint64)
            if len(full):
                for i, factor in enumerate(factors):
                    values = ((sets * factor) >> np.uint64(32)).astype(np.uint32)
                    lows[full, i] = np.minimum.reduceat(values, starts).view(np.int32)
                for i in range(2):
                    digests[i, full] = np.add.reduceat(mix(sets, i + 1), starts)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, len(sizes)),
                    pa.array(sizes.astype(np.int64)),
                    pa.array(digests[0].view(np.int64)),
                    pa.array(digests[1].view(np.int64)),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * COORDINATES), pa.array(lows.ravel())
                    ),
                ],
                ["id", "n_shingles", "set_1", "set_2", "lows"],
            )


def _bitmaps(sets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``BITMAP_WORDS`` 64-bit words per set, in which every shingle flips a bit.

    Shingles that two sets share flip the same bits, so their bitmaps differ in
    at most as many bits as there are shingles in only one of the two.
    """
    bits = BITMAP_WORDS * 64
    places = np.repeat(np.arange(len(sizes)), sizes) * bits + (mix(sets, 3) % np.uint64(bits)).astype(np.int64)
    flipped = (np.bincount(places, minlength=len(sizes) * bits) & 1).astype(np.uint8)
    return np.packbits(flipped).view(np.int64)


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_slices(batch.column(1)):
            sets, sizes = shingles(*word_hashes(data, offsets), words)
            ends = pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32))
            lists = pa.ListArray.from_arrays(ends, pa.array(sets.view(np.int64)))
            ends = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * BITMAP_WORDS)
            bitmaps = pa.ListArray.from_arrays(ends, pa.array(_bitmaps(sets, sizes)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(sizes)), lists, bitmaps], ["id", "shingles", "bitmap"]
            )


def _enough_matches(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        one, other = (
            batch.column(i).flatten().to_numpy(zero_copy_only=False).reshape(-1, COORDINATES) for i in (2, 3)
        )
        agree = pa.array((one == other).sum(axis=1) >= least)
        yield batch.select(["a", "b"]).filter(agree)


def _postings(classes: DataFrame, least: int) -> DataFrame:
    """``(token, id)``: each class under the rarest coordinate values it shares."""
    tokens = classes.select("id", F.posexplode("lows").alias("i", "low")).select(
        "id", (F.shiftleft(F.col("i").cast("long"), 32) + F.col("low").cast("long") + F.lit(1 << 31)).alias("token")
    )
    shared = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    own = Window.partitionBy("id")
    return (
        tokens.join(shared, "token")
        .withColumn("rank", F.row_number().over(own.orderBy("n", "token")))
        .withColumn("of", F.count(F.lit(1)).over(own))
        # A partner shares at least ``least`` of these, so one of the rarest too.
        .filter(F.col("rank") <= F.col("of") - (least - 1))
        .select("token", "id")
    )


def _full_sets(ids: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """``(id, set, shingles, bitmap)`` of the documents with the given ids, where
    ``set`` tells apart the sets of an id that has several texts.  Each set of an
    id is there once, however many rows repeat it."""
    ids = stored(ids.distinct(), "near_ids")
    texts = docs.join(small_or_shuffled(ids), "id", "left_semi")
    schema = "id long, shingles array<long>, bitmap array<long>"
    sets = texts.mapInArrow(partial(_sets, words=words), schema).withColumn("set", F.xxhash64("shingles"))
    sets = stored(sets, "near_sets")
    # Mostly no row is repeated, and then the sets needn't be shuffled.
    if sets.groupBy("id", "set").count().filter("count > 1").isEmpty():
        return sets
    return stored(sets.dropDuplicates(["id", "set"]), "near_sets")


def _links_of_repeated_ids(signed: DataFrame, groups: DataFrame) -> DataFrame:
    """``(a, b)``: each id that has several sets, with the class of every one."""
    rows = signed.filter("n_shingles > 0 AND id IS NOT NULL").select("id", "n_shingles", "set_1", "set_2")
    several = rows.groupBy("id").agg(F.min("set_1").alias("low"), F.max("set_1").alias("high")).filter("low < high")
    several = small_or_shuffled(stored(several.select("id"), "repeated_ids"))
    own = rows.join(several, "id", "left_semi").join(groups, ["n_shingles", "set_1", "set_2"])
    return own.select(F.col("id").alias("a"), F.col("class").alias("b"))


def _near_pairs(pairs: DataFrame, classes: DataFrame, least: int) -> DataFrame:
    """The pairs that agree in at least ``least`` coordinates."""
    near = (
        pairs.join(classes.select(F.col("id").alias("a"), F.col("lows").alias("one")), "a")
        .join(classes.select(F.col("id").alias("b"), F.col("lows").alias("other")), "b")
        .select("a", "b", "one", "other")
        .mapInArrow(partial(_enough_matches, least=least), "a long, b long")
    )
    return stored(near, "near_pairs")


def _confirmed(near: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets share ``percent`` % of their union or more."""
    both = (
        near.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("one")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("other")), "b")
        .select("a", "b", (F.size("one") + F.size("other")).alias("n"), F.size(F.array_intersect("one", "other")).alias("k"))
    )
    return both.filter(F.col("k") * (100 + percent) >= F.col("n") * percent).select("a", "b")


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """``(token, id, set, n, rest, bitmap)``: each class under the rarest shingles of its full
    set of ``n``, as many as make it meet every partner.  ``rest`` is how many
    shingles come from this one on, which bounds what a pair that first meets
    here can share."""
    each = sets.select("id", "set", F.size("shingles").alias("n"), F.explode("shingles").alias("token"))
    shared = each.groupBy("token").agg(F.count(F.lit(1)).alias("of")).filter("of > 1")
    rank = F.row_number().over(Window.partitionBy("id", "set").orderBy(F.coalesce("of", F.lit(1)), "token"))
    placed = each.join(shared, "token", "left").withColumn("rest", F.col("n") - rank + 1)
    lists = placed.filter(F.col("of").isNotNull() & (F.col("rest") * 100 >= F.col("n") * percent))
    least = lists.groupBy("token").agg(F.min("n").alias("least"))
    possible = F.col("rest") * (100 + percent) >= (F.col("n") + F.col("least")) * percent
    lists = lists.join(least, "token").filter(possible).select("token", "id", "set", "n", "rest")
    return lists.join(sets.select("id", "set", "bitmap"), ["id", "set"])


def _can_be_near(percent: int) -> Column:
    """Whether rows ``x`` and ``y`` of one list can share ``percent`` % of their
    union, by what is left of their sets and by the bits in which these differ."""
    n = F.col("x.n") + F.col("y.n")
    differing = reduce(
        add, (F.bit_count(F.col("x.bitmap")[i].bitwiseXOR(F.col("y.bitmap")[i])) for i in range(BITMAP_WORDS))
    )
    return (F.least("x.rest", "y.rest") * (100 + percent) >= n * percent) & (
        (n - differing) * (100 + percent) >= 2 * n * percent
    )


def _open_lists(lists: DataFrame, labels: DataFrame) -> DataFrame:
    """The lists with members of several components, with each one's component."""
    members = lists.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    spread = members.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return stored(members.join(spread.filter("low < high"), "token").drop("high"), "open_lists")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """The group of near-duplicates of every document.

    Returns ``(id_col, n_shingles, component_id, kept)`` with one row per input
    row: the size of its shingle set, the smallest id it is linked to directly
    or through others, and whether that is its own.  Documents are linked when
    their shingle sets share ``percent`` % of their union or more.

    A text shorter than ``words`` words is one shingle.  Null and blank texts
    have no shingles and are linked with nothing.  Repeated texts share a
    component.  Rows with one id count as one document.  A row without an id
    gets a null component and isn't kept.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    least = least_matches(percent)
    signed = stored(
        docs.mapInArrow(
            partial(_signatures, words=words), "id long, n_shingles long, set_1 long, set_2 long, lows array<int>"
        ),
        "signatures",
    )
    same_set = ["n_shingles", "set_1", "set_2"]
    groups = stored(
        signed.filter("n_shingles > 0 AND id IS NOT NULL").groupBy(*same_set).agg(F.min("id").alias("class")), "classes"
    )
    firsts = groups.select(F.col("class").alias("id"), *same_set)
    classes = signed.join(firsts, ["id", *same_set], "left_semi").dropDuplicates(["id", *same_set]).select("id", "lows")
    lists = stored(_postings(classes, least), "postings")

    first = lists.groupBy("token").agg(F.min("id").alias("a"))
    met = lists.join(first, "token").filter("a < id").groupBy("a", F.col("id").alias("b"))
    often = F.row_number().over(Window.partitionBy("b").orderBy(F.desc("lists"), "a"))
    pairs = met.agg(F.count(F.lit(1)).alias("lists")).withColumn("rank", often).filter(F.col("rank") <= FIRST_PARTNERS)
    near = _near_pairs(pairs.select("a", "b"), classes, least)
    sets = _full_sets(near.select(F.explode(F.array("a", "b")).alias("id")), docs, words)
    own = _links_of_repeated_ids(signed, groups)
    labels = connected_components(_confirmed(near, sets, percent).union(own))

    left = _open_lists(lists, labels)
    sets = _full_sets(left.select("id"), docs, words)
    lists = _open_lists(_prefixes(sets, percent), labels)
    centres = FANOUT
    while not lists.isEmpty():
        # Members outside a list's first component, which is mostly its largest, come first.
        order = [F.col("component") == F.col("low"), F.xxhash64("id"), F.col("id")]
        rank = F.row_number().over(Window.partitionBy("token").orderBy(*order))
        chosen = lists.withColumn("rank", rank).filter(F.col("rank") <= centres).drop("rank", "low")
        x, y = lists.alias("x"), chosen.alias("y")
        possible = F.expr("x.token = y.token AND x.component != y.component") & _can_be_near(percent)
        pairs = x.join(y, possible).select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
        links = _confirmed(stored(pairs.distinct(), "near_pairs"), sets, percent)
        labels = connected_components(links.union(labels.select(F.col("id").alias("a"), F.col("component").alias("b"))))
        # The chosen have now met all that they could be linked with in their list.
        lists = lists.join(chosen.select("token", "id", "set"), ["token", "id", "set"], "left_anti").drop("component", "low")
        lists = _open_lists(lists, labels)
        centres *= FANOUT

    groups = groups.join(labels.withColumnRenamed("id", "class"), "class", "left")
    component = F.coalesce("component", "class")
    groups = groups.select(*same_set, component.alias("component_id"))
    found = signed.select("id", *same_set).join(groups, same_set, "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return found.select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
    )


def without_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with
    the smallest id.  All columns stay; rows without an id stay too."""
    report = near_duplicates(docs, id_col, text_col, words, percent)
    dropped = report.filter(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_id")).distinct()
    dropped = small_or_shuffled(stored(dropped, "dropped_near_copies"))
    return docs.join(dropped, docs[id_col] == dropped["_id"], "left_anti")
