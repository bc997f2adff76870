"""Hard negatives: for an anchor and each of its positives, the rows of other labels that score nearly as high.

Anchors and rows are packed into blocks and dealt to the cells of a grid.  A cell holds a
bounded number of anchors and reads its rows block by block, scoring each with one matrix
product.  It keeps only what can still be among an anchor's results, so neither the work
at hand nor what leaves a cell grows with the tables.

A positive opens a window that reaches down to a share of its own score.  The pairs that the
cells leave are dealt by anchor and sorted by anchor, descending score and id, so a task reads
each anchor's pairs in order and fills the windows that are open.  No anchor's pairs are ever
held together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchrecon.llm.tables import written

BLOCK_ROWS = 2048
SCALE = 256
_CELL_BLOCKS = 32  # of anchors, and of rows
_EXACT = 1 << 24  # whole numbers up to this are exact in single precision
_ANY = 1 << 62
_BLOCK = "size int, ids binary, labels binary, data binary"
_PAIRS = "anchor_block long, anchor_id long, fall long, negative boolean, vec_id long"


def _blocks(rows: DataFrame) -> DataFrame:
    """Pack rows into blocks of up to ``BLOCK_ROWS`` ids, labels and integer vectors of one length."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[int, int, np.ndarray]]] = {}

        def block(size: int) -> pa.RecordBatch:
            ids, labels, vectors = zip(*waiting.pop(size))
            data = np.stack(vectors)
            if (data * data).sum(axis=1).max() < _EXACT:  # then so is every inner product of such rows
                data = data.astype("<f4")
            return pa.RecordBatch.from_pydict({"size": pa.array([size], pa.int32()), "ids": [np.array(ids, "<i8").tobytes()],
                                               "labels": [np.array(labels, "<i8").tobytes()], "data": [data.tobytes()]})

        for batch in batches:
            for i, label, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                if i is None or label is None or not vector.is_valid or vector.values.null_count:
                    continue
                exact = np.floor(vector.values.to_numpy(zero_copy_only=False).astype(float) * SCALE)
                if np.isfinite(exact).all():
                    waiting.setdefault(len(exact), []).append((i, label, exact))
                    if len(waiting[len(exact)]) == BLOCK_ROWS:
                        yield block(len(exact))
        for size in list(waiting):
            yield block(size)

    found = rows.select("vec_id", F.col("label").cast("long"), "embedding").mapInArrow(pack, _BLOCK)
    return written(found.withColumn("block", F.monotonically_increasing_id()), "labelled-blocks")


def _block(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of a block."""
    ids, labels = (np.frombuffer(row[c], "<i8") for c in ("ids", "labels"))
    width = len(row["data"]) // (len(ids) * row["size"]) if row["size"] else 8
    return ids, labels, np.frombuffer(row["data"], f"<f{width}").reshape(len(ids), row["size"])


class _Anchors:
    """A block of anchors with the best rows met so far: of each window the first ``k``.

    Without windows the best rows are an anchor's positives, else its negatives.
    """

    def __init__(self, row: dict, k: int, share: int):
        self.block, self.k, self.negative = row["block"], k, row["windows"] is not None
        self.ids, self.labels, self.data = _block(row)
        n = len(self.ids)
        if self.negative:
            place = {anchor: i for i, anchor in enumerate(self.ids.tolist())}
            self.tops = np.full((n, max(w["n"] for w in row["windows"])), -_ANY)
            self.ends = np.full(self.tops.shape, _ANY)
            for w in row["windows"]:
                at = place[w["anchor_id"]], w["n"] - 1
                self.tops[at], self.ends[at] = -w["fall"], -(share * w["fall"] // 100)
        else:
            self.tops, self.ends = np.full((n, 1), _ANY), np.full((n, 1), -_ANY)
        self.high, self.low = self.tops.max(axis=1), self.ends.min(axis=1)
        self.found, self.waiting = [(np.empty(0, np.int64),) * 3], 0  # anchors' places, scores, ids

    def meet(self, ids: np.ndarray, labels: np.ndarray, data: np.ndarray) -> None:
        # The first rows come in small portions, so that few of them pass before there are bounds.
        cuts = [0, *(c for c in (32, 128, 512) if c < len(ids) and len(self.found) == 1 and not len(self.found[0][0])), len(ids)]
        for start, end in zip(cuts, cuts[1:]):
            scores = self.data @ data[start:end].T
            low, high = (bound.astype(scores.dtype)[:, None] for bound in (self.low, self.high))
            usable = (self.labels[:, None] == labels[start:end]) != self.negative
            at, column = np.nonzero(usable & (scores >= low) & (scores <= high))
            others = ids[start:end][column]
            new = (at, scores[at, column].astype(np.int64), others)
            if not self.negative:
                new = tuple(c[others != self.ids[at]] for c in new)
            self.found.append(new)
            self.waiting += len(new[0])
            if self.waiting > 8 * len(self.ids):
                self.settle()

    def settle(self) -> None:
        """Keep the first ``k`` rows of every window and raise the bounds that later rows must reach."""
        at, scores, ids = (np.concatenate(c) for c in zip(*self.found))
        order = np.lexsort((ids, -scores, at))
        at, scores, ids = at[order], scores[order], ids[order]
        first = np.searchsorted(at, np.arange(len(self.ids)))
        keep, self.low = np.zeros(len(at), bool), np.full(len(self.ids), _ANY)
        for top, end in zip(self.tops.T, self.ends.T):
            inside = (scores <= top[at]) & (scores >= end[at])
            seen = np.concatenate([[0], np.cumsum(inside)])
            place = seen[1:] - seen[first][at]
            keep |= inside & (place <= self.k)
            last, end = inside & (place == self.k), end.copy()
            end[at[last]] = scores[last]
            self.low = np.minimum(self.low, end)
        self.found, self.waiting = [(at[keep], scores[keep], ids[keep])], 0

    def pairs(self) -> pa.RecordBatch:
        self.settle()
        at, scores, ids = self.found[0]
        return pa.RecordBatch.from_pydict({"anchor_block": np.full(len(at), self.block), "anchor_id": self.ids[at], "fall": -scores,
                                           "negative": np.full(len(at), self.negative), "vec_id": ids})


def _best(k: int, share: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reads cells, of each first the anchors and then the rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, anchors = None, []
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                if (row["cell"], row["size"]) != current:
                    yield from (a.pairs() for a in anchors)
                    current, anchors = (row["cell"], row["size"]), []
                if row["asked"]:
                    anchors.append(_Anchors(row, k, share))
                elif anchors:
                    block = _block(row)
                    for a in anchors:
                        a.meet(*block)
        yield from (a.pairs() for a in anchors)

    return run


def _opened(k: int, share: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reads pairs in the order of their keys and fills the windows of the anchor at hand."""
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, windows = None, []  # a window: positive, its score, rows found
        for batch in batches:
            out = []
            for anchor, fall, negative, i in zip(*(c.to_pylist() for c in batch.columns)):
                if anchor != current:
                    current, windows = anchor, []
                if not negative:
                    windows.append([i, -fall, 0])
                    continue
                windows = [w for w in windows if w[2] < k and share * w[1] <= -100 * fall]
                for window in windows:
                    window[2] += 1
                    out.append((anchor, window[0], window[2], i, window[1], -fall))
            columns = zip(*out) if out else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if n == "rank" else pa.int64()) for n, c in zip(names, columns)], names)

    return run


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, share: int = 80) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Both tables need ``vec_id``, ``label`` and ``embedding``; other columns are ignored.
    Components are rounded down to multiples of 1/256 and a score is the integer inner
    product.  An anchor's positives are the ``positives`` highest scores among the other rows
    of its label.  Each gets the ``negatives`` highest scores of other labels that lie between
    ``share`` hundredths of the positive's score and that score.  Ties go to the smaller id.

    Rows take no part if their id, label or vector is null or the vector holds null or
    non-finite components; vectors of different lengths do not meet.  A positive without a
    fitting row gets none.  Rows that share an id count each, but never against themselves
    as anchors; of anchors that share an id one is used.
    """
    packed, asked = _blocks(rows), _blocks(anchors.dropDuplicates(["vec_id"]))
    across, down = (-(-blocks.count() // _CELL_BLOCKS) or 1 for blocks in (packed, asked))
    part = lambda parts: F.pmod(F.xxhash64("block"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    def best(asked: DataFrame, k: int) -> DataFrame:
        """Every block of anchors meets every block of rows in one cell."""
        left = asked.withColumn("asked", F.lit(True)).withColumn("y", part(down)).withColumn("x", every(across))
        right = packed.withColumn("asked", F.lit(False)).withColumn("x", part(across)).withColumn("y", every(down))
        dealt = left.unionByName(right, allowMissingColumns=True).withColumn("cell", F.col("y") * across + F.col("x")).drop("x", "y")
        return dealt.repartitionById(across * down, "cell").sortWithinPartitions("cell", "size", F.desc("asked")).mapInArrow(_best(k, share), _PAIRS)

    own = Window.partitionBy("anchor_id").orderBy("fall", "vec_id")
    none = F.lit(None).cast("array<struct<anchor_id: long, fall: long, n: int>>")
    near = written(best(asked.withColumn("windows", none), positives).withColumn("n", F.row_number().over(own))
                   .where(F.col("n") <= positives), "positives")
    windows = near.groupBy(F.col("anchor_block").alias("block")).agg(F.collect_list(F.struct("anchor_id", "fall", "n")).alias("windows"))
    pairs = near.drop("n").union(best(asked.join(windows, "block"), negatives)).drop("anchor_block")
    ordered = pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", "fall", "negative", "vec_id")
    return ordered.mapInArrow(_opened(negatives, share), "anchor_id long, positive_id long, rank int, negative_id long, "
                                                         "positive_score long, negative_score long")
