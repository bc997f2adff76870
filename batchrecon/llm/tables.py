"""Intermediate tables in the session's shared folder, and connected components."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchrecon.session import shared_root


def written(table: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps start from the files, so neither a lost executor nor a second
    use of the table repeats the work behind it.
    """
    spark = table.sparkSession
    path = f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id of ``links(a, b)``: the smallest id reachable.

    Each round hangs every larger neighbour of an id under the smallest one
    (large star), then does the same for the smaller neighbours (small star).
    Rounds grow with the logarithm of a chain's length; the links end as stars
    around the smallest id, and no task ever holds a whole component.
    """
    links = written(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), F.least("m", "a").alias("m"))
        large = (both.join(smallest, both.a == smallest.u).where("b > u")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "u")
        small = (large.join(lowest, large.a == lowest.u)
                 .select(F.explode(F.array(F.struct(F.greatest("b", "m").alias("a"), F.col("m").alias("b")),
                                           F.struct("a", F.col("m").alias("b")))).alias("e"))
                 .select("e.*").where("a <> b").distinct())
        links = written(small, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
