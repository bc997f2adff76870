"""Exact nearest vectors by distributed histogram selection.

Vectors become integers, so every inner product is exact.  Blocks of queries meet blocks
of candidates, each task scores its block with one matrix product, and only histograms
of the scores leave it.  Added up, they show in which score range each query's k-th best
value lies; the range is cut again until it is one value.  A last pass keeps the scores
from that value on and breaks ties by the smaller id.

A block's histogram leaves out what lies below the block's own k-th best score, since the
k-th best overall cannot be lower.  Nothing else is skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchrecon.llm.tables import written

BLOCK_ROWS = 2048
BINS = 512
SCALE = 256


def blocks(vectors: DataFrame) -> DataFrame:
    """Pack vectors into rows of up to ``BLOCK_ROWS`` ids and their integer components.

    ``reach`` is the largest squared length in a block.
    """
    schema = pa.schema([("size", pa.int32()), ("ids", pa.binary()), ("data", pa.binary()), ("reach", pa.float64())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[int, np.ndarray]]] = {}

        def row(size: int) -> pa.RecordBatch:
            ids, parts = zip(*waiting.pop(size))
            data = np.stack(parts)
            return pa.RecordBatch.from_pylist([{"size": size, "ids": np.array(ids, "<i8").tobytes(), "data": data.tobytes(),
                                                "reach": float((data * data).sum(axis=1).max(initial=0))}], schema)

        for batch in batches:
            for i, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
                if i is None or not vector.is_valid or vector.values.null_count:
                    continue
                exact = np.floor(vector.values.to_numpy(zero_copy_only=False).astype(float) * SCALE)
                if np.isfinite(exact).all():
                    waiting.setdefault(len(exact), []).append((i, exact))
                    if len(waiting[len(exact)]) == BLOCK_ROWS:
                        yield row(len(exact))
        for size in list(waiting):
            yield row(size)

    return vectors.mapInArrow(pack, "size int, ids binary, data binary, reach double")


def _scored(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, candidate ids and their scores; a query's own id scores below everything."""
    queries, ids = np.frombuffer(row["query_ids"], "<i8"), np.frombuffer(row["ids"], "<i8")
    left, right = (np.frombuffer(row[c]).reshape(len(n), row["size"]) for c, n in (("query_data", queries), ("data", ids)))
    scores = left @ right.T  # whole numbers far below 2 ** 53
    scores[queries[:, None] == ids[None, :]] = -np.inf
    return queries, ids, scores


def _starts(row: dict, queries: np.ndarray, default: float) -> np.ndarray:
    """The lower end of each query's current score range."""
    if row.get("state") is None:
        return np.full(len(queries), default)
    known = {s["query_id"]: s["low"] for s in row["state"]}
    return np.array([known.get(q, default) for q in queries.tolist()], float)


def _each_pair(pairs: DataFrame, find: Callable[[dict], list[np.ndarray]], schema: str) -> DataFrame:
    """Run ``find`` on every pair of blocks; it returns the output columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in schema.split(", ")]
        for batch in batches:
            for i in range(batch.num_rows):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in find(batch.slice(i, 1).to_pylist()[0])], names)

    return pairs.mapInArrow(run, schema)


def _histogram(low: float, width: float, k: int) -> Callable[[dict], list[np.ndarray]]:
    def find(row: dict) -> list[np.ndarray]:
        queries, _, scores = _scored(row)
        start = _starts(row, queries, low)
        least = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(queries), -np.inf)
        at, column = np.nonzero((scores >= np.maximum(least, start)[:, None]) & (scores < (start + BINS * width)[:, None]))
        bins = ((scores[at, column] - start[at]) // width).astype(np.int64)
        cells, counts = np.unique(at * BINS + bins, return_counts=True)
        return [np.full(len(cells), row["query_block"], np.int64), queries[cells // BINS], start[cells // BINS] + cells % BINS * width,
                counts.astype(np.int64)]
    return find


def _best(low: float, k: int) -> Callable[[dict], list[np.ndarray]]:
    def find(row: dict) -> list[np.ndarray]:
        queries, ids, scores = _scored(row)
        order = np.argsort(ids, kind="stable")
        ids, scores = ids[order], scores[:, order]
        start = _starts(row, queries, low)[:, None]
        tied = scores == start  # of equal scores a block needs to offer only its k smallest ids
        at, column = np.nonzero((scores > start) | tied & (np.cumsum(tied, axis=1) <= k))
        return [queries[at], ids[column], scores[at, column].astype(np.int64)]
    return find


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of every query: ``query_id, rank, vec_id, score``.

    Both tables need ``vec_id`` and ``embedding``; other columns are ignored.  Components
    are rounded down to multiples of 1/256 and the score is the integer inner product.  A
    query is not compared with rows of its own id.  Ties go to the smaller id.  Vectors
    that are null or hold null or non-finite components take no part, and vectors of
    different lengths do not meet.  With fewer candidates a query gets all of them.  Of
    queries that share an id one is asked; candidates that share an id all count.
    """
    packed = written(blocks(vectors.select("vec_id", "embedding")).withColumn("slice", F.monotonically_increasing_id()), "vector-blocks")
    asked = written(blocks(queries.select("vec_id", "embedding").dropDuplicates(["vec_id"])).withColumn(
        "query_block", F.monotonically_increasing_id()), "query-blocks")
    # No inner product exceeds the largest squared length, of queries and candidates alike.
    reach = max([0.0, *(t.agg(F.max("reach")).first()[0] or 0.0 for t in (packed, asked))]) + 1

    asked = asked.select("query_block", "size", F.col("ids").alias("query_ids"), F.col("data").alias("query_data"))

    def pairs(state: DataFrame | None) -> DataFrame:
        """Every query block beside every candidate block, spread evenly by candidate block."""
        known = asked if state is None else asked.join(state, "query_block", "left")
        return packed.select("slice", "size", "ids", "data").join(
            known.join(packed.select("slice", F.col("size").alias("s")), F.col("size") == F.col("s")).drop("s"), ["slice", "size"])

    width, state = 1.0, None
    while width * BINS < 2 * reach + 1:
        width *= BINS
    while width >= 1:
        counted = _each_pair(pairs(state), _histogram(-reach, width, k), "query_block long, query_id long, low double, n long")
        total = counted.groupBy("query_block", "query_id", "low").agg(F.sum("n").alias("n"))
        if state is not None:
            above = state.select(F.explode("state").alias("s")).select(F.col("s.query_id").alias("query_id"), F.col("s.above").alias("above"))
            total = total.join(above, "query_id")
        else:
            total = total.withColumn("above", F.lit(0).cast("long"))
        down = Window.partitionBy("query_id").orderBy(F.desc("low"))
        reached = total.withColumn("sum", F.col("above") + F.sum("n").over(down))
        # The range with the k-th value, or the lowest one if there are fewer values.
        found = reached.groupBy("query_block", "query_id").agg(F.coalesce(
            F.max(F.when(F.col("sum") >= k, F.struct("low", (F.col("sum") - F.col("n")).alias("above")))),
            F.min(F.struct("low", (F.col("sum") - F.col("n")).alias("above")))).alias("r"))
        state = written(found.groupBy("query_block").agg(F.collect_list(  # at most BLOCK_ROWS queries
            F.struct("query_id", "r.low", "r.above")).alias("state")), "score-ranges")
        width /= BINS
    best = _each_pair(pairs(state), _best(-reach, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
