"""Shards, packed sequences and nearest vectors against plain computations."""

import random
import zlib

import numpy as np
import pytest

from batchrecon.llm import packing, sharding, topk


@pytest.mark.parametrize("count", [0, 1, 2, 7, 50])
def test_shards_are_even_gapless_and_computable(spark, documents, rows, count):
    docs = documents([None, "", "é x"] * 17).limit(count)
    got = sharding.shards(docs, 4)
    places = rows(got, "shard", "slot")
    sizes = [sum(s == shard for s, _ in places) for shard in range(4)]
    assert len(places) == count and max(sizes) - min(sizes) <= 1
    assert places == sorted(((s, i) for s in range(4) for i in range(sizes[s])), key=repr)
    back = sharding.row_numbers(got.withColumnRenamed("row_number", "was"), count or 1, 4).collect()
    assert all(r.was == r.row_number for r in back)


def test_shard_sizes_and_checksums(documents, rows):
    got = rows(sharding.shards(documents([None, "é"])), "doc_id", "size", "text_crc32", "grown_shard")
    assert got == [(0, 1, 0, None), (1, 3, zlib.crc32("é".encode()), None)]


def test_packed_ids_match_the_tokenizer(documents, vocabulary):
    from tokenizers import Tokenizer

    texts = [None, "", "It's 3½ km, I'll_go! ΑΣ ΟΔΟΣ x²", "ÀÉ é <|endoftext|> a<b", "日本語 mixed 12.5%", "\x1fa b c", "word " * 9000]
    reference = Tokenizer.from_file(vocabulary)
    got = packing.pack(documents(texts), vocabulary).toPandas()
    for i, text in enumerate(texts):
        ids = reference.encode(text or "", add_special_tokens=False).ids + [1]
        pieces = [ids[at : at + 4096] for at in range(0, len(ids), 4096)]
        own = got[got.doc_id == i].sort_values("piece")
        assert own.length.tolist() == [len(p) for p in pieces]
        assert own.ids_crc32.tolist() == [zlib.crc32(np.array(p, "<u4").tobytes()) for p in pieces]
    for _, part in got.sort_values("offset").groupby("sequence_id"):
        assert part.offset.tolist() == [0, *part.length.cumsum().tolist()[:-1]] and part.length.sum() <= 4096


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_keeps_every_limit(rule):
    lengths = np.sort(np.random.default_rng(3).integers(1, 76, 400))[::-1]
    limits = packing.Limits(tokens=100, documents=3, attention=6000, rule=rule)
    numbers, offsets = packing.best_fit(lengths, limits)
    for number in set(numbers.tolist()):
        own = lengths[numbers == number]
        assert own.sum() <= 100 and len(own) <= 3 and (own**2).sum() <= 6000
    assert set(offsets[np.unique(numbers, return_index=True)[1]]) == {0}


def test_nearest_vectors_with_ties_and_odd_rows(spark):
    rng = random.Random(5)
    vectors = [(i, [rng.choice([-1.0, 0.0, 0.5]) for _ in range(3)]) for i in range(60)]
    odd = [(100, None), (101, [None, 1.0, 1.0]), (102, [float("nan"), 1.0, 1.0]), (103, [1.0])]
    table = spark.createDataFrame([(*v, "x") for v in vectors + odd], "vec_id long, embedding array<float>, rank string")
    got = {tuple(r) for r in topk.nearest(table, table.where("vec_id % 10 = 0"), 5).collect()}
    scaled = {i: np.floor(np.array(v) * 256) for i, v in vectors}
    expected = set()
    for q in range(0, 60, 10):
        best = sorted((-int(scaled[q] @ scaled[i]), i) for i in scaled if i != q)[:5]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert got == expected
    few = table.where("vec_id in (0, 1)")
    assert [tuple(r)[:3] for r in topk.nearest(few, few.where("vec_id = 0"), 5).collect()] == [(0, 1, 1)]
    assert topk.nearest(few.limit(0), few.limit(0)).count() == 0
