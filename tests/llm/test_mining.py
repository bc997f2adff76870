"""Hard negatives and the conversation trie against plain computations.  All turns are made up for the tests."""

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from batchrecon.llm import hard_negatives as mining
from batchrecon.llm.conversation_trie import prefix_trie


def _negatives(vectors, anchors):
    scaled = {i: np.floor(np.array(v) * 256) for i, _, v in vectors}
    labels = {i: label for i, label, _ in vectors}
    for a in anchors:
        near = sorted((-int(scaled[a] @ scaled[i]), i) for i in scaled if i != a)
        for p, i in [x for x in near if labels[x[1]] == labels[a]][:5]:
            window = [x for x in near if labels[x[1]] != labels[a] and 80 * -p <= 100 * -x[0] <= 100 * -p]
            yield from ((a, i, rank, j, -p, -n) for rank, (n, j) in enumerate(window[:5], 1))


@pytest.mark.parametrize("block", [7, 2048])
def test_hard_negatives_with_ties_and_odd_rows(spark, monkeypatch, block):
    monkeypatch.setattr(mining, "BLOCK_ROWS", block)
    monkeypatch.setattr(mining, "_CELL_BLOCKS", 2)
    rng = random.Random(5)
    vectors = [(i, i % 3, [rng.choice([-1.0, 0.25, 0.5, 0.75]) for _ in range(4)]) for i in range(120)]
    odd = [(200, 1, None), (201, 1, [None, 1.0, 1.0, 1.0]), (202, 1, [float("nan"), 1.0, 1.0, 1.0]), (203, 1, [1.0]), (210, None, [1.0] * 4)]
    table = spark.createDataFrame([(*v, "x") for v in vectors + odd], "vec_id long, label int, embedding array<float>, rank string")
    got = sorted(map(tuple, mining.hard_negatives(table, table.where("vec_id % 10 = 0")).collect()))
    assert got == sorted(_negatives(vectors, range(0, 120, 10))) and got


def test_a_cell_keeps_the_best_rows_of_all_its_blocks():
    def cell(asked, i):
        ids = np.arange(20 * i, 20 * i + 20)
        data = np.stack([ids % 13 + 1.0, ids % 7 + 1.0], axis=1)
        return {"cell": 0, "size": 2, "asked": asked, "block": i, "windows": None, "ids": ids.tobytes(), "labels": (ids * 0).tobytes(), "data": data.tobytes()}

    read = pa.RecordBatch.from_pylist([cell(True, 0), *[cell(False, i) for i in range(50)]])
    left = pa.Table.from_batches(mining._best(5, 80)(iter([read]))).to_pylist()
    assert len(left) == 20 * 5
    score = lambda a, b: (a % 13 + 1) * (b % 13 + 1) + (a % 7 + 1) * (b % 7 + 1)
    for a in range(20):
        best = sorted((-score(a, b), b) for b in range(1000) if b != a)[:5]
        assert sorted((p["fall"], p["vec_id"]) for p in left if p["anchor_id"] == a) == best


def test_hard_negatives_of_few_or_no_rows(spark):
    table = spark.createDataFrame([(1, 0, [1.0]), (2, 0, [1.0]), (3, 1, [0.9])], "vec_id long, label int, embedding array<double>")
    assert [tuple(r) for r in mining.hard_negatives(table, table.where("vec_id = 1")).collect()] == [(1, 2, 1, 3, 65536, 58880)]
    assert mining.hard_negatives(table, table.limit(0)).count() == mining.hard_negatives(table.limit(0), table.limit(0)).count() == 0
    assert mining.hard_negatives(table, table.where("vec_id = 3")).count() == 0


def _trie(conversations):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for i, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(i)
        ends[turns].append(i)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        below = [totals[child] for child in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        totals[node] = (sum(b[0] for b in below) or 1, own + sum(b[1] for b in below))
        digest = sha256(",".join(map(str, ends.get(node, []))).encode()).hexdigest()
        yield (members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(children[node]), *totals[node], digest)


def test_trie_matches_nested_sequences(spark, rows):
    rng = random.Random(4)
    conversations = {i: tuple((rng.choice("ua"), "é" * rng.randrange(3)) for _ in range(rng.randrange(7))) for i in range(-5, 250)}
    long = tuple(("u", f"turn {i}") for i in range(2500))  # numbered in several parts
    conversations |= {i: long[: 2500 - i % 3] for i in range(3000, 3010)}
    turns = [(i, None if t == 0 else t, role or None, text or None, 0) for i, own in conversations.items() for t, (role, text) in enumerate(own)]
    rng.shuffle(turns)
    table = spark.createDataFrame([*turns, (None, 1, "u", "lost", 0)], "conv_id long, turn int, role string, text string, depth int")
    got = prefix_trie(table, spark.createDataFrame([(i,) for i in conversations], "conv_id long"))
    assert rows(got, *got.columns) == sorted(_trie(conversations), key=repr)


def test_trie_of_nothing_and_of_equal_turns(spark, rows):
    table = spark.createDataFrame([(1, 5, "u", "b"), (1, 5, "u", "a"), (2, 5, "u", "a"), (2, 5, "u", "b")], "conv_id long, turn long, role string, text string")
    assert rows(prefix_trie(table), "conv_id", "depth", "n_convs") == [(1, 0, 2), (1, 1, 2), (1, 2, 2)]
    assert prefix_trie(table.limit(0)).count() == 0
