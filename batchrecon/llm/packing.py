"""Token sequences packed by vector best-fit.

Texts become token ids followed by an end id; only documents longer than a sequence
are cut.  A sequence has three capacities: tokens, documents, and attention cost (the
sum of squared piece lengths).  Pieces are placed longest first, each into the open
sequence whose residual capacities fit every constraint and score best: either the
largest weighted dot product of demand and residual, or the smallest norm of what is
left.  With the default limits documents and attention cost never bind before tokens.

Pieces are dealt by hash into groups of a fixed expected size and each group is packed
on its own, so memory is bounded and at most the last few sequences of a group are
partly empty.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchrecon.llm.texts import map_texts, utf8

GROUP_DOCUMENTS = 16_384
_CACHED_WORDS = 1_000_000


@dataclass(frozen=True)
class Limits:
    """Capacities of one sequence, and how a sequence is chosen among those that fit."""

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096 * 4096
    weights: tuple[float, float, float] = (1.0, 0.01, 0.1)
    rule: str = "norm"  # or "dot"


class _WordIds(dict):
    """Token ids of single words as little-endian bytes, tokenized once."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        ids = self[word] = self.encode(word)
        return ids


@cache
def _open_vocabulary(path: str) -> _WordIds:
    return _WordIds(path)


# The vocabulary's own splitting rule, for the letters on which Python and the tokenizer agree.
_PLAIN = re.compile(r"[\x00-ɏ]*")
_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+")
_NUMERALS = re.compile(r"[\x1c-\x1f\xb2\xb3\xb9\xbc-\xbe<]")


def token_ids(text: str, vocabulary: _WordIds) -> bytes:
    """The ids the tokenizer gives for a text, as little-endian 32-bit numbers."""
    if _PLAIN.fullmatch(text) and not _NUMERALS.search(text):
        return b"".join(map(vocabulary.__getitem__, _WORDS.findall(unicodedata.normalize("NFC", text).lower())))
    # No token spans white space, so long texts are encoded word by word.
    return b"".join(map(vocabulary.encode, re.split("[ \n]+", text)))


def pieces(docs: DataFrame, vocabulary: str, end_id: int = 1, tokens: int = Limits.tokens) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every piece of every document."""

    def each(columns: list[pa.Array]) -> dict:
        words, end = _open_vocabulary(vocabulary), np.array([end_id], "<u4").tobytes()
        rows, out = [], []
        for row, text in enumerate(utf8(columns[1])):
            ids = token_ids((text or b"").decode("utf-8", "replace"), words) + end
            for piece, at in enumerate(range(0, len(ids), 4 * tokens)):
                part = ids[at : at + 4 * tokens]
                rows.append(row)
                out.append((piece, at // 4, len(part) // 4, zlib.crc32(part)))
        made = np.array(out, np.int64).reshape(-1, 4)
        return {"doc_id": columns[0].take(pa.array(rows, pa.int64())), "piece": made[:, 0].astype(np.int32),
                "start": made[:, 1], "length": made[:, 2], "ids_crc32": made[:, 3]}

    return map_texts(docs, ["doc_id", "text"], each,
                     "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, limits: Limits) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; ``lengths`` must not increase."""
    sizes = np.array([limits.tokens, limits.documents, limits.attention], float)
    weights = np.array(limits.weights)
    left = np.empty((1024, 3))  # residual capacities of open sequences, as shares
    names = np.empty(1024, np.int64)
    used = np.zeros(len(lengths), np.int64)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened = made = 0
    least = np.array([lengths[-1], 1, lengths[-1] ** 2]) / sizes - 1e-12 if len(lengths) else sizes
    for i, n in enumerate(lengths.tolist()):
        need = np.array([n, 1, n * n]) / sizes
        if (need > 1 + 1e-12).any():
            raise ValueError(f"a piece of {n} tokens exceeds the limits of a sequence")
        rest = left[:opened] - need
        fits = (rest >= -1e-12).all(axis=1)
        if fits.any():
            score = -(rest * rest) @ weights if limits.rule == "norm" else left[:opened] @ (need * weights)
            at = int(np.where(fits, score, -np.inf).argmax())
        else:
            if opened == len(left):
                left, names = np.concatenate([left, left]), np.concatenate([names, names])
            at, left[opened], names[opened] = opened, 1.0, made
            opened, made = opened + 1, made + 1
        bins[i], offsets[i] = names[at], used[names[at]]
        used[names[at]] += n
        left[at] -= need
        if (left[at] < least).any():  # nothing fits any more
            opened -= 1
            left[at], names[at] = left[opened], names[opened]
    return bins, offsets


def pack(docs: DataFrame, vocabulary: str, end_id: int = 1, limits: Limits = Limits()) -> DataFrame:
    """Pack all documents; one row per piece.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Null and empty texts hold
    only the end id.  Repeated rows are packed as often as they occur.  Returns ``doc_id,
    piece, start, length, ids_crc32, sequence_id, offset``; pieces of a sequence lie
    without gaps from offset 0.  An empty table gives an empty result.
    """
    groups = -(-docs.count() // GROUP_DOCUMENTS) or 1

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece", "ids_crc32"], ascending=[False, True, True, True])
        numbers, rows["offset"] = best_fit(rows["length"].to_numpy(), limits)
        rows["sequence_id"] = key[0] * (1 << 40) + numbers
        return rows

    made = pieces(docs, vocabulary, end_id, limits.tokens)
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    dealt = made.groupBy(F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)).alias("part"))
    return dealt.applyInPandas(place, schema)
