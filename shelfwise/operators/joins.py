"""Join helpers with explicit size checks.

Dictionaries and catalogs can be large, so nothing is broadcast on faith: a
side is broadcast only after counting it against a row bound.  Above the bound
the join stays a shuffle join, where adaptive execution splits the hot keys of
a skewed side into several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a lookup side may hold to be shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000
# Bytes a lookup side may hold when its row width is known.
DEFAULT_BROADCAST_BYTES = 256 << 20


def broadcast_if_small(
    df: DataFrame,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    row_bytes: int | None = None,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows (and, given the
    width ``row_bytes``, at most ``max_bytes``), else ``df``.

    The count is what makes the broadcast safe when the table grows; it is
    summed up in each task, so no rows are shuffled for it.
    """
    if row_bytes:
        max_rows = min(max_rows, max_bytes // max(1, row_bytes))
    return F.broadcast(df) if df.count() <= max_rows else df


def bounded_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast a side whose size is bounded by construction (a top-k, a
    fixed list of statuses).  Only call it on such sides."""
    return F.broadcast(df)


def lookup(table: DataFrame, keys: DataFrame, on: str | list[str], columns: list[str] | None = None) -> DataFrame:
    """The rows of ``table`` whose key appears in ``keys``, projected to
    ``columns``: a batch of point lookups answered by one semi join."""
    hits = table.join(keys.select(*([on] if isinstance(on, str) else on)), on, "left_semi")
    return hits.select(*columns) if columns else hits


# A key is hot when it has at least this many fact rows: more than one task
# should have to join on its own.
DEFAULT_HOT_ROWS = 5_000_000
# So many hot keys are split off at most (their dictionary rows are broadcast).
MAX_HOT_KEYS = 10_000
# Salt values per key when joining derived facts to a large dictionary.
DERIVED_SALT_BUCKETS = 16


def hot_keys(facts: DataFrame, on: str, hot_rows: int, max_hot_keys: int = MAX_HOT_KEYS) -> list:
    """Non-null keys with at least ``hot_rows`` rows, from one key-only pass
    that Spark pre-aggregates map-side.

    On very large tables a key must also hold more than one part in
    ``max_hot_keys`` of all rows, so there can't be more keys than that.
    """
    hot_rows = max(hot_rows, facts.count() // max_hot_keys + 1)
    counts = facts.groupBy(on).agg(F.count(F.lit(1)).alias("_n"))
    found = counts.filter((F.col("_n") >= hot_rows) & F.col(on).isNotNull()).select(on)
    return [r[on] for r in found.collect()]


def text_bytes(df: DataFrame) -> int:
    """The size of ``df`` written as JSON text, summed up in each task."""
    return df.agg(F.sum(F.octet_length(F.to_json(F.struct("*")))).alias("n")).first()["n"] or 0


def join_derived_dictionary(
    facts: DataFrame,
    dictionary: DataFrame,
    source: DataFrame,
    on: str,
    how: str = "inner",
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """Join facts to a dictionary derived from ``source`` (for example the
    deduplicated catalog), deciding the broadcast on ``source``'s rows and
    bytes, which bound the dictionary's, so the derivation is not run twice.

    Beyond the bound both sides are shuffled once.  The facts are checkpointed, so
    that their keys can be counted, and only the dictionary rows of keys with
    ``hot_rows`` facts or more are copied over several tasks.
    """
    if broadcast_if_small(source) is not source and text_bytes(source) <= DEFAULT_BROADCAST_BYTES:
        return facts.join(F.broadcast(dictionary), on, how)
    facts = facts.checkpoint()
    return salted_join(facts, dictionary, on, how, DERIVED_SALT_BUCKETS, hot_keys(facts, on, hot_rows))


def left_join(facts: DataFrame, other: DataFrame, on: str) -> DataFrame:
    """A left join in which rows without a key, which match nothing, stay where
    they are instead of meeting in one task."""
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in other.schema.fields if f.name != on]
    found = facts.filter(F.col(on).isNotNull()).join(other, on, "left")
    return found.unionByName(facts.filter(F.col(on).isNull()).select("*", *missing))


def salted_join(
    facts: DataFrame, dictionary: DataFrame, on: str, how: str, buckets: int, hot: list | None = None
) -> DataFrame:
    """Equi-join with every key, or those in ``hot``, split over ``buckets`` salt values.

    Each fact row takes a salt from a hash of the whole row and meets the one
    dictionary copy carrying the same salt, so a hot key is spread over
    ``buckets`` tasks; its dictionary row is shuffled ``buckets`` times.  Facts
    without a key are spread too.
    """
    split = F.lit(True) if hot is None else F.col(on).isin(hot)
    salt = F.when(F.col(on).isNull() | split, F.pmod(F.xxhash64(*facts.columns), F.lit(buckets))).otherwise(0)
    copies = F.sequence(F.lit(0), F.when(split, buckets - 1).otherwise(0))
    salted_facts = facts.withColumn("_salt", salt)
    salted_dictionary = dictionary.withColumn("_salt", F.explode(copies))
    return salted_facts.join(salted_dictionary, [on, "_salt"], how).drop("_salt")


def skew_aware_join(
    facts: DataFrame,
    dictionary: DataFrame,
    on: str,
    how: str = "inner",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    hot_rows: int = DEFAULT_HOT_ROWS,
    max_hot_keys: int = MAX_HOT_KEYS,
    salt_buckets: int | None = None,
    hot: list | None = None,
    row_bytes: int | None = None,
) -> DataFrame:
    """Join a large fact table to a dictionary with unique keys, robust to hot keys.

    * A dictionary of at most ``max_broadcast_rows`` rows is broadcast.
    * Otherwise keys with at least ``hot_rows`` fact rows are found in one
      pre-aggregated pass; their dictionary rows (one per key, at most
      ``max_hot_keys``) are broadcast to the hot fact rows, and only the
      remaining rows take the shuffle join.  A key holding a third of all
      rows then never lands in one task.
    * ``row_bytes`` (the dictionary's row width, when known) adds a byte
      bound to the broadcast check.
    * ``hot`` gives the hot keys directly, for example counted once on a raw
      scan upstream of several joins.
    * With ``salt_buckets``, a large dictionary is joined by ``salted_join``
      instead.  Use it when the facts are expensive to compute (a top-k
      result), where counting their keys first would compute them twice.
    """
    small = broadcast_if_small(dictionary, max_broadcast_rows, row_bytes)
    if small is not dictionary:
        return facts.join(small, on, how)
    if salt_buckets:
        return salted_join(facts, dictionary, on, how, salt_buckets)
    keys = hot if hot is not None else hot_keys(facts, on, hot_rows, max_hot_keys)
    if not keys:
        return left_join(facts, dictionary, on) if how == "left" else facts.join(dictionary, on, how)
    is_hot = F.col(on).isin(keys)
    hot_dict = F.broadcast(dictionary.filter(is_hot))
    hot_part = facts.filter(is_hot).join(hot_dict, on, how)
    cold, rest = facts.filter(~is_hot | F.col(on).isNull()), dictionary.filter(~is_hot)
    cold_part = left_join(cold, rest, on) if how == "left" else cold.join(rest, on, how)
    return hot_part.unionByName(cold_part)


def join_dictionaries(
    facts: DataFrame,
    lookups: list[tuple[DataFrame, str, str]],
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """Chain ``facts`` through several dictionary joins ``(dictionary, key, how)``.

    Small dictionaries are broadcast.  For large ones the hot keys are
    counted on ``facts`` itself, before any join, so a later join never
    recomputes the earlier ones to find its hot keys; joins only remove or
    widen rows, so keys that are not hot in the scan are not hot after it.
    """
    plan = []
    for dictionary, key, how in lookups:
        small = broadcast_if_small(dictionary, max_broadcast_rows)
        hot = None if small is not dictionary else hot_keys(facts, key, hot_rows)
        plan.append((small, dictionary, key, how, hot))
    out = facts
    for small, dictionary, key, how, hot in plan:
        if hot is None:
            out = out.join(small, key, how)
        else:
            out = skew_aware_join(out, dictionary, key, how, max_broadcast_rows=0, hot=hot)
    return out
