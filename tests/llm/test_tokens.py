"""Byte-pair encoding against the tokenizers library, and back.  All texts are made up for the tests."""

import os
import random

import numpy as np
import pytest

from batchrecon.llm import bpe


@pytest.fixture
def byte_vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_and_texts_match_the_library(spark, documents, byte_vocabulary):
    from tokenizers import Tokenizer

    rng = random.Random(3)
    texts = [None, "", " ", "I'll, we're 'S 12½ x² ", "a<|endoftext|><|endoftext|> b", "日本語 é 😀😀\x1c\x85\xa0 ", "a" * 3000, " " * 3000 + "x", "ab" * 999]
    texts += ["".join(rng.choice("aaaaeinrst   \n\t.,'é中😀\x1c½_-09") for _ in range(rng.randrange(80))) for _ in range(3000)]
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(documents(texts), byte_vocabulary), byte_vocabulary).collect()}
    library = Tokenizer.from_file(byte_vocabulary)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids, text
        assert got[i].text == library.decode(ids, skip_special_tokens=False) == (text or "")


def test_empty_table_repeats_and_bytes_without_text(spark, documents, byte_vocabulary, rows):
    assert bpe.encode(documents([]), byte_vocabulary).count() == 0
    twice = documents(["one", "one"]).selectExpr("1L AS doc_id", "text")
    assert bpe.encode(twice, byte_vocabulary).distinct().count() == 1 and bpe.encode(twice, byte_vocabulary).count() == 2
    part = spark.createDataFrame([(1, bytearray(np.array([bpe._vocabulary(byte_vocabulary).automaton.ids[b"\xc3"]], "<u4").tobytes())), (2, None)], "doc_id long, ids binary")
    assert rows(bpe.decode(part, byte_vocabulary), "text") == [("",), ("�",)]


def test_automaton_accepts_only_what_merging_gives():
    """Every word over two letters, for merges that overlap, repeat and never apply."""
    merges = [(b"a", b"b"), (b"a", b"a"), (b"ab", b"a"), (b"b", b"ab"), (b"aa", b"aa"), (b"aba", b"b"), (b"b", b"b")]
    ids = {t: i for i, t in enumerate(dict.fromkeys([b"a", b"b", *[u + v for u, v in merges]]))}
    automaton = bpe.Automaton(ids, merges)

    def merged(word):
        parts = [bytes([c]) for c in word]
        while found := [(merges.index(pair), i) for i, pair in enumerate(zip(parts, parts[1:])) if pair in merges]:
            _, i = min(found)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    for size in range(1, 11):
        for n in range(2**size):
            word = bytes(b"ab"[n >> i & 1] for i in range(size))
            assert automaton.cut(word) == [ids[t] for t in merged(word)], word
