"""The trie of conversation prefixes: what conversations share, and what sharing it saves.

A node is a distinct sequence of first turns.  The trie is built by halving depths, after
van Emde Boas: conversations are cut at half depth, the part above a cut gets a name, and
the upper trie and the forests below each name are built the same way.  Where the cuts lie
depends on depth alone, so the halves of all levels are handled in one pass:

* going down, a turn lies below one upper half for each cut above it; their names together
  name the prefix before the turn, and with the turn its own node;
* going up, totals of each lower half are grafted onto every turn of the upper half it
  hangs from, and added up by node.

A name is a pair of 64-bit checksums of turns and their depths, which combine in any order.
So no task ever holds a whole conversation, and a prefix shared by very many conversations
is added up before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchrecon.llm.tables import written

_PART_BITS = 10  # turns are numbered, and ids joined, in parts of about a thousand
NODE = ["n1", "n2"]


def _numbered(turns: DataFrame) -> DataFrame:
    """Turns with their depth from 1 on and the length of their conversation."""
    rows = turns.withColumn("part", F.coalesce(F.expr(f"shiftright(turn, {_PART_BITS})"), F.lit(-1 << 62)))
    before, whole = Window.partitionBy("conv_id").orderBy("part"), Window.partitionBy("conv_id")
    parts = rows.groupBy("conv_id", "part").count().select(
        "conv_id", "part", (F.sum("count").over(before) - F.col("count")).alias("before"), F.sum("count").over(whole).alias("length"))
    number = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy(F.col("turn").asc_nulls_first(), "a", "b"))
    return rows.withColumn("number", number).join(parts, ["conv_id", "part"]).withColumn("depth", F.col("before") + F.col("number"))


def _halves(rows: DataFrame, deepest: str) -> DataFrame:
    """Each row once per level, with the number of the half it lies in: even is upper, odd is lower."""
    return rows.withColumn("level", F.explode(F.expr(f"sequence(0, length(bin({deepest})) - 1)"))).withColumn(
        "half", F.expr("shiftright(depth, level)"))


def _named(path: DataFrame) -> DataFrame:
    """Turns with the names of their node and of the prefix before them."""
    halves, cut = _halves(path, "length"), ["conv_id", "level", "half"]
    upper = halves.where("half % 2 = 0").groupBy(*cut).agg(F.bit_xor("a").alias("u1"), F.bit_xor("b").alias("u2"))
    lower = halves.where("half % 2 = 1").withColumn("half", F.col("half") - 1)
    below = lower.join(upper, cut).groupBy(path.columns).agg(F.bit_xor("u1").alias("p1"), F.bit_xor("u2").alias("p2"))
    root = path.where("depth = 0").withColumns({"p1": F.lit(None).cast("long"), "p2": F.lit(None).cast("long")})
    return below.union(root).select("conv_id", "depth", "length", "cost", "p1", "p2", F.coalesce(F.col("p1").bitwiseXOR(F.col("a")), "a").alias("n1"),
                                    F.coalesce(F.col("p2").bitwiseXOR(F.col("b")), "b").alias("n2"))


def _grafted(named: DataFrame, nodes: DataFrame) -> DataFrame:
    """What the nodes below each node add to its totals.

    A node's own values stand at one of its conversations, so each counts once.
    """
    cut = ["conv_id", "level", "half"]
    lower = _halves(nodes, "depth").where("half % 2 = 1").groupBy(*cut).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))
    upper = _halves(named.select("conv_id", "depth", "length", *NODE), "length").where("half % 2 = 0").withColumn("half", F.col("half") + 1)
    return upper.join(lower, cut).groupBy(*NODE).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, read part by part in order."""
    node, digest = None, None
    for batch in batches:
        found = []
        for n1, n2, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if (n1, n2) == node:
                digest.update(b",")
            else:
                found += [(*node, digest.hexdigest())] if node else []
                node, digest = (n1, n2), sha256()
            digest.update(ids.encode())
        yield _digest_rows(found)
    yield _digest_rows([(*node, digest.hexdigest())] if node else [])


def _digest_rows(found: list[tuple[int, int, str]]) -> pa.RecordBatch:
    n1, n2, digests = zip(*found) if found else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(n1, pa.int64()), pa.array(n2, pa.int64()), pa.array(digests, pa.string())], [*NODE, "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, cost: Column | None = None) -> DataFrame:
    """One row per distinct prefix: ``conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256``.

    ``turns`` needs ``conv_id, turn, role`` and ``text``; other columns are ignored.  Turns
    stand in the order of ``turn``, null first and equal ones in a fixed order.  A null role
    or text counts as empty; rows without ``conv_id`` belong to no conversation.
    ``conversations`` may list more ``conv_id``, which then count even without turns.
    ``cost`` is what processing a turn takes, by default its text's code points.

    ``conv_id`` is the smallest conversation that starts with the prefix, so it names the
    node together with ``depth``; ``parent_conv_id`` does so for the parent and is null for
    the root, which has depth 0.  ``n_convs`` conversations start with the prefix.
    ``n_leaves`` counts the nodes without children at or below the node, and
    ``saved_tokens`` adds up what is saved there by processing each node once.
    ``ends_sha256`` is the digest of the ids of conversations that end at the node,
    ascending and joined by commas.  Without any conversation the result is empty.
    """
    text = [F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")]
    steps = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long").alias("turn"), (F.length(text[1]) if cost is None else cost).cast("long").alias("cost"),
        F.xxhash64(F.lit(1), *text).alias("a"), F.xxhash64(F.lit(2), *text).alias("b"))
    ids = steps.select("conv_id", F.lit(1).alias("n"))
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.lit(0)))
    roots = ids.groupBy("conv_id").agg(F.sum("n").alias("length")).select(
        "conv_id", F.lit(0).cast("long").alias("depth"), "length", *[F.lit(0).cast("long").alias(c) for c in ("cost", "a", "b")])
    placed = _numbered(steps).select("conv_id", "depth", "length", "cost", F.xxhash64("depth", "a", "b").alias("a"), F.xxhash64("b", "a", "depth").alias("b"))
    named = written(_named(roots.union(placed)), "named-turns")

    ends = (F.col("depth") == F.col("length")).cast("long")
    nodes = named.groupBy(*NODE, "p1", "p2", "depth", "cost").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum(ends).alias("ends"))
    nodes = written(nodes.select(*NODE, "p1", "p2", "depth", "conv_id", "n_convs", (F.col("ends") == F.col("n_convs")).cast("long").alias("n_leaves"),
                                 ((F.col("n_convs") - 1) * F.col("cost")).alias("saved")), "prefix-nodes")
    children = nodes.where("depth > 0").groupBy(F.col("p1").alias("n1"), F.col("p2").alias("n2")).agg(F.count("*").alias("n_children"))
    parts = named.where("depth = length").groupBy(*NODE, F.shiftright("conv_id", _PART_BITS).alias("part")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))
    digests = parts.repartition(*NODE).sortWithinPartitions(*NODE, "part").select(*NODE, "ids").mapInArrow(
        _digests, "n1 long, n2 long, ends_sha256 string")

    tables = [nodes, children, _grafted(named, nodes), digests]
    every = tables[0]
    for table in tables[1:]:
        every = every.unionByName(table, allowMissingColumns=True)
    known = every.groupBy(*NODE).agg(*[F.max(c).alias(c) for c in ("p1", "p2", "depth", "conv_id", "n_convs", "ends_sha256")],
                                     *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_children", "n_leaves", "saved")])
    parents = nodes.select(F.col("n1").alias("p1"), F.col("n2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    return known.join(parents, ["p1", "p2"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
