"""Reproducible shuffled shards by a Feistel permutation of global row numbers.

Rows are numbered once, in the order of a hash of their id.  A Feistel network over the
mixed-radix pair ``(row % a, row / a)`` permutes the numbers; the few results beyond the
row count walk on along their cycle until they fall inside.  A permuted number is a
position: ``position % shards`` is the shard and ``position / shards`` the slot, so shard
sizes differ by at most one row and any row's place can be computed from its number alone.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUNDS = 6
BUCKETS = 4096
_MAX_WALK = 64


def _network(number: Column, a: Column, b: Column, seed: int, backwards: bool = False) -> Column:
    """One pass of the Feistel network over ``[0, a * b)``."""
    low, high = number % a, F.floor(number / a)
    for turn in reversed(range(ROUNDS)) if backwards else range(ROUNDS):
        shift = F.xxhash64(high if turn % 2 == 0 else low, F.lit(seed * ROUNDS + turn))
        step = -shift if backwards else shift
        if turn % 2 == 0:
            low = F.pmod(low + F.pmod(step, a), a)
        else:
            high = F.pmod(high + F.pmod(step, b), b)
    return high * a + low


def permuted(number: Column, rows: Column, seed: int, backwards: bool = False) -> Column:
    """The place of a row number in a fixed random order of ``[0, rows)``, or the way back."""
    a = F.ceil(F.sqrt(rows.cast("double"))).cast("long")
    b = F.ceil(rows / a).cast("long")
    first = _network(number, a, b, seed, backwards)
    # Fewer than sqrt(rows) values lie beyond the end, so long walks do not occur.
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(_MAX_WALK)), first,
                         lambda at, _: F.when(at < rows, at).otherwise(_network(at, a, b, seed, backwards)))
    return F.when(first < rows, first).otherwise(walked)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``row_number`` (from 0, without gaps) and the table's ``rows``.

    The order is that of a hash of the first column, then the given columns.  The hash
    spreads rows evenly over buckets that are numbered side by side; only the bucket
    counts, of which there is a fixed number, are added up in one place.
    """
    bucket = F.pmod(F.xxhash64(order[0]), F.lit(BUCKETS))
    counts = rows.groupBy(bucket.alias("_bucket")).agg(F.count("*").alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
                           F.sum("_n").over(Window.partitionBy()).alias("rows"))
    inside = Window.partitionBy("_bucket").orderBy(F.xxhash64(order[0]), *order)
    return (rows.withColumn("_bucket", bucket).withColumn("_at", F.row_number().over(inside) - 1)
            .join(F.broadcast(starts), "_bucket")  # at most BUCKETS rows
            .withColumn("row_number", F.col("_start") + F.col("_at")).drop("_bucket", "_at", "_start"))


def shards(docs: DataFrame, count: int = 8, seed: int = 1) -> DataFrame:
    """Deal all documents into ``count`` shards whose row counts differ by at most one.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns ``doc_id, size,
    text_crc32, law, shard, slot, grown_shard, row_number``.  ``size`` is the text's UTF-8
    bytes plus one; a null text counts as empty.  The law is ``rows``, which says nothing
    about adding a shard, so ``grown_shard`` is null.  Rows are told apart by id, checksum
    and size, so equal rows get neighbouring numbers in any order.  An empty table gives an
    empty result.
    """
    text = F.coalesce("text", F.lit(""))
    slim = docs.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    position = permuted(F.col("row_number"), F.col("rows"), seed)
    return (numbered(slim, ["doc_id", "text_crc32", "size"]).withColumn("position", position)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
                    (F.col("position") % count).cast("int").alias("shard"),
                    F.floor(F.col("position") / count).cast("long").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard"), "row_number"))


def row_numbers(places: DataFrame, rows: int, count: int = 8, seed: int = 1) -> DataFrame:
    """Find which row number lies at each ``(shard, slot)``, without reading the documents."""
    position = F.col("slot") * count + F.col("shard")
    return places.withColumn("row_number", permuted(position, F.lit(rows).cast("long"), seed, backwards=True))
