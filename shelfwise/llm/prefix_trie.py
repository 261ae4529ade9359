"""The tree of shared beginnings of conversations.

Conversations that begin with the same turns share the work of reading them once
their common beginning is cached.  Every distinct beginning is a node of a tree;
its size says how many conversations would use the cached text, and the saved
text of its subtree how much reading that spares.

Identical conversations are collapsed first, into one sequence with a weight.
Only the distinct sequences are then cut into their beginnings, so a conversation
that a third of the table repeats costs as much as any other one.  A beginning is
known by a 128-bit digest of its turns, and texts aren't moved.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.store import stored
from shelfwise.operators.joins import skew_aware_join

# Conversation ids are written into lists by ranges of this many, so that no
# task holds the whole list of a very common conversation.
IDS_PER_LIST = 1000
PARENT_SALTS = 16

NODE = ["a", "b", "depth"]


def _running(window: Window, seed: str) -> Column:
    """A digest of all turns up to this one: each turn is hashed with its place."""
    return F.bit_xor(F.xxhash64(F.lit(seed), "depth", "turn_a", "turn_b")).over(window)


def conversation_walks(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Every conversation's beginnings, as ``(conv, depth, a, b, up_a, up_b, chars, last)``.

    ``a`` and ``b`` identify the first ``depth`` turns and ``up_a`` and ``up_b``
    those before the last of them, whose text has ``chars`` code points.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in (role_col, text_col))
    rows = turns.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv"),
        F.col(turn_col).alias("turn"),
        F.xxhash64(role, text).alias("turn_a"),
        F.xxhash64(F.lit("second hash"), role, text).alias("turn_b"),
        F.char_length(text).cast("long").alias("chars"),
    )
    order = Window.partitionBy("conv").orderBy(F.asc_nulls_first("turn"), "turn_a", "turn_b")
    rows = rows.withColumn("depth", F.row_number().over(order).cast("long"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({"a": _running(so_far, "a"), "b": _running(so_far, "b")})
    return rows.select(
        "conv",
        *("depth", "a", "b"),
        F.lag("a", 1, 0).over(order).alias("up_a"),
        F.lag("b", 1, 0).over(order).alias("up_b"),
        "chars",
        F.lead("depth").over(order).isNull().alias("last"),
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's joined lists, which come in order."""
    node, digest = None, None
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())])
    for batch in batches:
        done = []
        for *own, _, ids in zip(*batch.to_pydict().values(), strict=True):
            if own == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = own, sha256()
            digest.update(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done, strict=True), schema, strict=True)], schema=schema)
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((*node, digest.hexdigest()), schema, strict=True)], schema=schema)


def end_lists(ends: DataFrame) -> DataFrame:
    """``(a, b, depth, ends_sha256)``: a digest of the ids of the conversations
    that end at each node, ascending and with commas between them.

    Ids are first joined into short lists by range, on all tasks; one task then
    reads a node's lists in order, and holds one at a time.
    """
    low = F.col("conv") - F.pmod("conv", F.lit(IDS_PER_LIST))
    lists = ends.groupBy(*NODE, low.alias("low")).agg(F.array_join(F.sort_array(F.collect_list("conv")), ",").alias("ids"))
    lists = lists.repartition(*NODE).sortWithinPartitions(*NODE, "low")
    return lists.mapInArrow(_digests, "a long, b long, depth long, ends_sha256 string")


def prefix_trie(
    turns: DataFrame,
    members: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``.

    Returns ``(conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens, ends_sha256)``.  A node has the conversations that start with
    its ``depth`` turns, ``conv_id`` being the smallest of them; the root has all
    and no turn.  ``n_leaves`` counts the nodes without children in its subtree,
    itself included.  ``saved_tokens`` sums, over the same subtree, the code
    points of each node's last text for all conversations but one.
    ``ends_sha256`` digests the ids of the conversations that end there.

    Turns are ordered by ``turn_col``, nulls first; turns with the same number
    stand in a fixed order of their content.  Null roles and texts count as empty,
    rows without an id are left out, repeated rows are turns of their own and
    other columns are ignored.  ``members`` may name, in ``id_col``, conversations
    that have no turns; they end at the root.  Without any conversation the result
    is empty.
    """
    walks = stored(conversation_walks(turns, id_col, turn_col, role_col, text_col), "conversation_walks")
    ends = walks.filter("last").select("conv", *NODE)
    if members is not None:
        every = members.select(F.col(id_col).cast("long").alias("conv")).filter("conv IS NOT NULL").distinct()
        silent = every.join(ends.select("conv"), "conv", "left_anti")
        zero = F.lit(0).cast("long")
        ends = ends.union(silent.select("conv", *(zero.alias(name) for name in NODE)))
    ends = stored(ends, "conversation_ends")

    sequences = ends.groupBy(*NODE).agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("weight"))
    sequences = stored(sequences.withColumnRenamed("depth", "length"), "distinct_conversations")
    below_root = walks.drop("last").join(sequences.select("conv", "weight", "length"), "conv")
    none = F.lit(None).cast("long")
    root = sequences.selectExpr("conv", "0L depth", "0L a", "0L b").select(
        "*", none.alias("up_a"), none.alias("up_b"), F.lit(0).cast("long").alias("chars")
    )
    paths = below_root.unionByName(root.join(sequences.select("conv", "weight", "length"), "conv"))
    paths = stored(paths, "conversation_beginnings")

    # The smallest conversation through a node stands for it.
    nodes = paths.groupBy(*NODE).agg(F.min("conv").alias("conv"), F.max("length").alias("longest"))
    nodes = stored(nodes, "beginnings")
    prefixes = nodes.filter("longest > depth").select(*NODE)
    leaves = sequences.withColumnRenamed("length", "depth").join(prefixes, NODE, "left_anti").select("conv", F.lit(1).alias("leaf"))
    standing = nodes.select("conv", "depth", F.lit(1).alias("own"))
    steps = paths.join(standing, ["conv", "depth"], "left").join(leaves, "conv", "left").fillna(0, ["own", "leaf"])

    upwards = Window.partitionBy("conv").orderBy(F.desc("depth"))
    saved = F.sum((F.col("weight") - F.col("own")) * F.col("chars")).over(upwards)
    steps = steps.withColumns({"saved": saved, "child": F.lag("own", 1, 0).over(upwards)})
    tree = steps.groupBy(*NODE).agg(
        F.min("conv").alias("conv_id"),
        F.min("up_a").alias("up_a"),
        F.min("up_b").alias("up_b"),
        F.sum("weight").alias("n_convs"),
        F.sum("child").alias("n_children"),
        F.sum("leaf").cast("long").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"),
    )
    tree = stored(tree, "conversation_tree")

    parents = tree.filter("n_children > 0").select(
        F.struct("a", "b", F.col("depth") + 1).alias("up"), F.col("conv_id").alias("parent_conv_id")
    )
    children = tree.withColumn("up", F.struct(F.col("up_a").alias("a"), F.col("up_b").alias("b"), "depth"))
    placed = skew_aware_join(children, parents, "up", "left", row_bytes=64, salt_buckets=PARENT_SALTS)
    return placed.join(end_lists(ends), NODE, "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        *("n_convs", "n_children", "n_leaves", "saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
