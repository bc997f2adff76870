"""Byte-pair encoding and decoding with a tokenization automaton.

The automaton reads tokens.  It accepts exactly the token sequences that the merges of a
vocabulary give, so among all ways to cut a word into tokens one alone is accepted.

It starts as one state with an arc for every byte.  Each merge of ``u`` and ``v`` into
``w`` then adds one gadget, in the order of the merges:

* where ``u`` and then ``v`` can be read, an arc ``w`` leads to where ``v`` led;
* ``u`` leads to a new state, a copy of its old one without the arc ``v``.

All arcs of a token lead to the same state, so a state is named by the token last read.
The full table has a row and a column per token; a cell is worked out from the gadgets when
a text first needs it, and kept.

Words are cut by following arcs: the longest token that has an arc from the current state
comes first, and a place from which no path reaches the end is never entered again.
Decoding emits the labels of the arcs.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from batchrecon.llm.texts import map_texts

_CACHED = 1 << 18  # words, and cells of the automaton's table
_BEFORE, _NEVER = -1, 1 << 62

# How byte-level vocabularies cut a text into words before any merge, and the same rule for
# texts in whose letters, digits and blanks the faster standard module agrees.
WORD = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
        r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
_PLAIN_WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"
_PLAIN = r"[\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-\u024f]*"


def _byte_signs() -> dict[str, int]:
    """The sign that stands for each byte in vocabulary files: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Automaton:
    """The automaton of a list of merges, over tokens given as bytes with their ids."""

    def __init__(self, ids: dict[bytes, int], merges: list[tuple[bytes, bytes]]):
        self.ids = ids
        self.labels = {i: label for label, i in ids.items()}
        self.longest = max(map(len, ids), default=0)
        self._made: dict[int, int] = {}  # the merge that first made a token
        self._parts: dict[int, tuple[int, int]] = {}
        self._barred: dict[tuple[int, int], int] = {}  # the merge that took arc v from where u leads
        self._table: dict[int, bool] = {}
        for number, (first, second) in enumerate(merges):
            u, v, w = ids[first], ids[second], ids[first + second]
            if w not in self._made and self._has_arc(u, v, number):
                self._made[w], self._parts[w] = number, (u, v)
            self._barred.setdefault((u, v), number)

    def _has_arc(self, last: int, token: int, until: int) -> bool:
        """Whether an arc ``token`` leaves the state behind ``last`` as the merges before ``until`` left it."""
        made = self._made
        while self._barred.get((last, token), _NEVER) >= until:
            if made.get(token, _BEFORE) > made.get(last, _BEFORE):  # then its first part had an arc at the time
                until = min(until, made[token] + 1)
                token = self._parts[token][0]
            elif last in made:  # the state is a copy of the one behind the second part
                until, last = made[last], self._parts[last][1]
            else:
                return True
        return False

    def follows(self, last: int, token: int) -> bool:
        """The automaton's table: whether ``token`` may come directly after ``last``."""
        cell = last << 32 | token
        found = self._table.get(cell)
        if found is None:
            if len(self._table) >= _CACHED:
                self._table.clear()
            found = self._table[cell] = self._has_arc(last, token, _NEVER)
        return found

    def cut(self, word: bytes) -> list[int]:
        """The ids of a word's tokens."""
        whole = self.ids.get(word)
        if whole is not None and (len(word) == 1 or whole in self._made):
            return [whole]
        path: list[int] = []
        at, size, dead = 0, self.longest, set()
        while at < len(word):
            size = min(size, len(word) - at)
            while size:
                token = self.ids.get(word[at : at + size])
                if token is not None and (at + size, token) not in dead and (size == 1 or token in self._made) and (
                        not path or self.follows(path[-1], token)):
                    break
                size -= 1
            if size:
                path.append(token)
                at, size = at + size, self.longest
            else:  # no way on from here: take the last token back and try a shorter one
                if not path:
                    raise ValueError("the vocabulary lacks a byte of the text")
                dead.add((at, path[-1]))
                size = len(self.labels[path.pop()])
                at -= size
                size -= 1
        return path


def _read(path: str) -> tuple[dict, dict[str, int], Callable[[str], bytes]]:
    """A vocabulary file's model, its added tokens, and what turns its other tokens into bytes."""
    with open(path, encoding="utf-8") as file:
        found = json.load(file)
    signs = _byte_signs()
    return found["model"], {t["content"]: t["id"] for t in found["added_tokens"]}, lambda token: bytes(map(signs.__getitem__, token))


@cache
def _labels(path: str) -> dict[int, bytes]:
    """The bytes that each token id stands for."""
    model, added, label = _read(path)
    return {i: label(t) for t, i in model["vocab"].items() if t not in added} | {i: t.encode() for t, i in added.items()}


class _WordIds(dict):
    """A vocabulary file: the ids of words as little-endian 32-bit numbers, each word cut once."""

    def __init__(self, path: str):
        model, added, label = _read(path)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.automaton = Automaton({label(t): i for t, i in model["vocab"].items() if t not in added},
                                   [(label(u), label(v)) for u, v in merges])
        self.added = {t: np.array([i], "<u4").tobytes() for t, i in added.items()}
        longest_first = sorted(map(regex.escape, added), key=len, reverse=True)
        self.find_added = regex.compile(f"({'|'.join(longest_first)})" if added else "()(?!)")

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _CACHED:
            self.clear()
        ids = self[word] = np.array(self.automaton.cut(word.encode()), "<u4").tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        """A text's ids; the names of added tokens stand for these tokens wherever they occur."""
        parts = self.find_added.split(text)
        return b"".join(self.added[part] if i % 2 else b"".join(map(self.__getitem__, _words(part))) for i, part in enumerate(parts))


@cache
def _vocabulary(path: str) -> _WordIds:
    return _WordIds(path)


_any_words, _plain_words, _is_plain = regex.compile(WORD).findall, re.compile(_PLAIN_WORD).findall, re.compile(_PLAIN).fullmatch


def _words(text: str) -> list[str]:
    return _plain_words(text) if _is_plain(text) else _any_words(text)


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The token ids of every whole text: ``doc_id, ids``, little-endian 32-bit numbers.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Null and empty texts have no
    ids.  Repeated rows stay repeated, and an empty table gives an empty result.
    ``vocabulary`` is a byte-level BPE file that every executor can open.
    """
    def each(columns: list[pa.Array]) -> dict:
        known = _vocabulary(vocabulary)
        return {"doc_id": columns[0], "ids": pa.array([known.encode(t.as_py() or "") for t in columns[1]], pa.binary())}

    return map_texts(docs, ["doc_id", "text"], each, "doc_id long, ids binary")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """The texts that token ids stand for: ``doc_id, ids, text``.

    Reads ``doc_id`` and ``ids``.  Null ids give an empty text.  Bytes that form no
    character become U+FFFD, which happens only for ids that no text encodes to.
    """
    def each(columns: list[pa.Array]) -> dict:
        label = _labels(vocabulary).__getitem__
        texts = [b"".join(map(label, np.frombuffer(ids or b"", "<u4").tolist())).decode("utf-8", "replace").encode()
                 for ids in (column.as_py() for column in columns[1])]
        return {"doc_id": columns[0], "ids": columns[1], "text": pa.array(texts, pa.binary()).cast(pa.string())}

    return map_texts(encoded, ["doc_id", "ids"], each, "doc_id long, ids binary, text string")
