"""Connected components of statements that share settlement lines.

Two statements are linked when both hold a line with equal card, branch,
pay date, settlement number, batch and amount.  Rather than emitting every
pair of statements sharing a line (quadratic in a hot line), each statement
is linked to the first one with the line.  The links are then contracted to
stars around the smallest path of each component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import written

LINK_COLUMNS = ["card", "branch", "pay_date", "settlement_no", "batch", "amount"]


def _line_keys(lines: DataFrame) -> DataFrame:
    complete = F.lit(True)
    for c in LINK_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    key = F.sha2(F.to_json(F.struct(*LINK_COLUMNS)), 256)
    return lines.where(complete).select("path", key.alias("lk")).distinct()


def _contracted(links: DataFrame) -> DataFrame:
    """One round over links ``(a, b)`` with ``b`` below ``a``: first the neighbours above each
    path, then those below it, are linked to the smallest path that it knows."""
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    upper = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    smallest = upper.groupBy("a").agg(F.min("b").alias("m"))
    ends = F.explode(F.array("a", "b"))
    return upper.join(smallest, "a").select(ends.alias("a"), F.col("m").alias("b")).where("a > b").distinct()


def components(lines: DataFrame) -> DataFrame:
    """``(path, component)``: the smallest path connected to each path with a line.

    Rounds grow with the logarithm of the longest chain of statements.  Each round is
    written, so its links are never worked out again.
    """
    keys = written(_line_keys(lines), "line-keys")
    first = keys.groupBy("lk").agg(F.min("path").alias("b"))
    links = written(keys.join(first, "lk").where("path > b").select(F.col("path").alias("a"), "b").distinct(), "statement-links")
    state, before = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first(), None
    while state != before:
        links = written(_contracted(links), "statement-links")
        state, before = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first(), state
    found = lines.select("path").distinct().join(links.select(F.col("a").alias("path"), F.col("b").alias("component")), "path", "left")
    return found.select("path", F.coalesce("component", "path").alias("component"))


def statement_groups(lines: DataFrame) -> DataFrame:
    """Per path with a line: its component (smallest path) and the component's size."""
    comp = components(lines)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select("path", "component", "component_size")
