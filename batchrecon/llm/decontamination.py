"""Benchmark questions in training texts, also when numbers, names or units were changed.

Texts are canonicalised into templates: numbers, names and units of measure become typed
placeholders.  Five-word windows of the templates are hashed and joined with those of
the benchmark.  Where a window of a benchmark item stands in a text, the item is aligned
with the words around it; words may have been added, dropped or changed anywhere.  At least
75 % of the item's words must agree.  A value that stands several times in an item should
become one value in the text, as it does when a question is given new parameters; where it
does not, the word counts as changed.

An item that is hardly more than placeholders, such as "What is 12 + 30 * 5?", has no
template that tells it from others.  It is sought by its own words and values instead.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchrecon.llm.texts import map_texts, mix, utf8, window_hashes

WINDOW_WORDS = 5
MIN_SHARE = 0.75
# What an agreeing word and an equal value add to an alignment, and what each added or dropped word costs.
# Common words that happen to stand farther off are thus not worth the way there.
AGREES, SAME_VALUE, GAP = 20, 1, 2
PLAIN_WORDS = 3  # words other than placeholders that a window needs to say where it comes from
BLOCK_BYTES = 16 << 20  # about how much benchmark text is sent to all tasks at once; its index takes about four times that

UNITS = ("mm cm m km in ft yd mi mg g kg t oz lb ml l gal s sec min h hr hours minutes seconds days weeks months years "
         "metres meters kilometres kilometers miles feet inches grams kilograms pounds litres liters percent "
         "dollars euros cents usd eur mph kmh km/h").split()

_NUMBER = rb"[0-9]+(?:[.,][0-9]+)*"
_SLOTS = re.compile(
    rb"(?<![A-Za-z0-9\x80-\xff])(?:(" + _NUMBER + rb")(?:\s*(" + b"|".join(sorted((re.escape(u.encode()) for u in UNITS), key=len, reverse=True))
    + rb"|%)(?![A-Za-z0-9\x80-\xff]))?|(?<=[a-z,;] )([A-Z][a-z\x80-\xff]+))")
_WORDS_ONLY = bytes(b if b >= 128 or chr(b).isalnum() or b < 4 and b else 32 for b in range(256)).lower()
# Placeholders are control characters, which texts do not use as words.
_PLACEHOLDERS = {1: b" \x01 ", 2: b" \x01 \x02 ", 3: b" \x03 "}
_CONTROL = bytes(32 if 0 < b < 4 else b for b in range(256))


def template(text: bytes) -> list[bytes]:
    """The words of a text in lower case, with placeholders for numbers, units and names."""
    return _SLOTS.sub(lambda m: _PLACEHOLDERS[m.lastindex], text.translate(_CONTROL)).translate(_WORDS_ONLY).split()


def values(text: bytes) -> list[bytes]:
    """What stands at each placeholder of ``template(text)``, in order."""
    return [g.lower() for m in _SLOTS.finditer(text.translate(_CONTROL)) for g in m.groups() if g]


def _filled(text: bytes, words: list[bytes]) -> list[bytes | None]:
    found = iter(values(text))
    return [next(found, b"") if w in (b"\x01", b"\x02", b"\x03") else None for w in words]


def _literal(words: list[bytes], filled: list[bytes | None]) -> list[bytes]:
    """A template with the values put back in place."""
    return [word if value is None else value for word, value in zip(words, filled)]


class _Item:
    """One benchmark item, ready to be aligned with the templates of texts or, if ``exact``, with their own words."""

    def __init__(self, text: bytes, exact: bool):
        words = template(text)
        filled = _filled(text, words)
        self.words, self.filled = (_literal(words, filled), [None] * len(words)) if exact else (words, filled)

    def _most(self, words: list[bytes]) -> int:
        """How many words the item has in common with others in the same order (bit-parallel, after Hyyro, 2004)."""
        masks: dict[bytes, int] = {}  # the places of each word as bits
        for i, word in enumerate(self.words):
            masks[word] = masks.get(word, 0) | 1 << i
        everything = (1 << len(self.words)) - 1
        rest = everything
        for word in words:
            if mask := masks.get(word):
                both = rest & mask
                rest = (rest + both | rest - both) & everything
        return len(self.words) - rest.bit_count()

    def aligned(self, words: list[bytes], filled: list[bytes | None], low: int, high: int) -> tuple[float, bool, int] | None:
        """Agreement, whether all values are equal, and first word, if the item stands ``low`` to ``high`` words into a text."""
        size = len(self.words)
        begin, end = max(0, low), min(len(words), high + size)
        if self._most(words[begin:end]) < MIN_SHARE * size:
            return None
        numbers: dict = {None: -1}
        coded = lambda found: np.array([numbers.setdefault(w, len(numbers)) for w in found], np.int64)
        own, own_values = coded(self.words), coded(self.filled)
        around = np.full((2, high - low + size), -2)
        around[:, begin - low : end - low] = coded(words[begin:end]), coded(filled[begin:end])
        shifts = high - low + 1
        slope = GAP * np.arange(shifts, dtype=np.int32)

        def rows_from(i: int, row: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
            """The rows of a block and what each word gains; row i holds, for every shift, the best alignment of i words."""
            rows, gains = [row], []
            for i in range(i, min(size, i + block)):
                agree = around[0, i : i + shifts] == own[i]
                gains.append((AGREES * agree + SAME_VALUE * (agree & (around[1, i : i + shifts] == own_values[i]))).astype(np.int8))
                row = rows[-1] + gains[-1]
                row[:-1] = np.maximum(row[:-1], rows[-1][1:] - GAP)
                rows.append(np.maximum.accumulate(row + slope) - slope)
            return rows, gains

        # Only the first row of each block is kept, and blocks are computed again on the way back,
        # so an item of any length needs little memory.
        block = math.isqrt(size) + 64
        firsts = [np.zeros(shifts, np.int32)]
        while True:
            rows, gains = rows_from((len(firsts) - 1) * block, firsts[-1])
            if len(firsts) * block >= size:
                break
            firsts.append(rows[-1])
        shift, pairs = int(rows[-1].argmax()), []
        while firsts:
            start, i = (len(firsts) - 1) * block, len(gains)
            while i:
                if rows[i][shift] == rows[i - 1][shift] + gains[i - 1][shift]:
                    i -= 1
                    if gains[i][shift]:
                        pairs.append((start + i, start + i + low + shift))
                elif shift + 1 < shifts and rows[i][shift] == rows[i - 1][shift + 1] - GAP:
                    i, shift = i - 1, shift + 1
                else:
                    shift -= 1
            firsts.pop()
            if firsts:
                rows, gains = rows_from(start - block, firsts[-1])
        became: dict = defaultdict(Counter)
        for i, at in pairs:
            became[self.words[i], self.filled[i]][filled[at]] += 1
        agree = sum(max(c.values()) for c in became.values())
        if agree < MIN_SHARE * size:
            return None
        return agree / size, all(self.filled[i] == filled[at] for i, at in pairs), max(0, pairs[-1][1] - pairs[-1][0])


def _windows(words: list[bytes], width: int, exact: bool) -> np.ndarray:
    """Window hashes that differ between widths, and between templates and own words."""
    return mix(window_hashes(words, width), 2 * width + exact)


class _Benchmark:
    """The texts of some items and a sorted table of their window hashes."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.items, self.exact = items, []
        hashes, rows, places = [np.empty(0, np.uint64)], [np.empty(0, np.int32)], [np.empty(0, np.int32)]
        self.kinds = set()  # widths of windows, and whether they hold own words
        for row, (_, text) in enumerate(items):
            words = template(text)
            width = min(WINDOW_WORDS, len(words))
            plain = np.cumsum([0] + [w not in (b"\x01", b"\x02", b"\x03") for w in words])
            telling = plain[width:] - plain[: len(plain) - width] >= PLAIN_WORDS
            exact = not telling.any()
            self.exact.append(exact)
            if words:
                self.kinds.add((width, exact))
                at = np.flatnonzero(telling | exact)
                hashes.append(_windows(_literal(words, _filled(text, words)) if exact else words, width, exact)[at])
                rows.append(np.full(len(at), row, np.int32))
                places.append(at.astype(np.int32))
        joined = np.concatenate(hashes)
        order = np.argsort(joined, kind="stable")
        self.hashes, self.rows, self.places = joined[order], np.concatenate(rows)[order], np.concatenate(places)[order]

    def leaks(self, text: bytes) -> list[tuple[int, int, float, bool]]:
        """``(item, first word, agreement, exact)``: the best place of each item in a text."""
        words, filled, literal = template(text), None, None
        starts = defaultdict(set)
        for width, exact in sorted(self.kinds):
            if exact and literal is None:
                filled = _filled(text, words)
                literal = _literal(words, filled)
            found = _windows(literal if exact else words, width, exact)
            near = np.searchsorted(self.hashes, found)
            hits = np.flatnonzero(self.hashes[np.minimum(near, len(self.hashes) - 1)] == found)
            for p, low, high in zip(hits.tolist(), near[hits].tolist(), np.searchsorted(self.hashes, found[hits], "right").tolist()):
                for row, at in zip(self.rows[low:high].tolist(), self.places[low:high].tolist()):
                    starts[row].add(p - at)
        if not starts:
            return []
        filled, best = filled or _filled(text, words), {}
        nothing = [None] * len(words)
        for row, places in sorted(starts.items()):
            item, first = _Item(self.items[row][1], self.exact[row]), None
            size = len(item.words)
            for start in sorted(places):
                if first is not None and start < first + size:
                    continue
                first = start
                # As many words as the item has may be added or dropped on either side of a window.
                own = (literal, nothing) if self.exact[row] else (words, filled)
                place = item.aligned(*own, first - size, first + 2 * size)
                if place and place[:2] > best.get(row, (0, False))[:2]:
                    best[row] = place
        return [(self.items[row][0], start, share, equal) for row, (share, equal, start) in best.items()]


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark item found in every document: ``doc_id, item_id, first_word, agreement, same_values``.

    Documents without a benchmark item have no row.  ``docs`` needs ``doc_id`` and ``text``,
    ``benchmark`` needs ``item_id`` and ``text``; other columns are ignored.  Null and empty
    texts match nothing.  An item of fewer than five words must stand in the text whole; only
    its numbers, names and units may differ, and these only if it has three other words.
    Repeated rows are treated one by one.  The benchmark is read in blocks of bounded
    size, so it may be of any size.
    """
    spark = docs.sparkSession
    items = benchmark.where("length(trim(text)) > 0").select("item_id", F.col("text").cast("binary").alias("text"))
    schema = "doc_id long, item_id long, first_word long, agreement double, same_values boolean"
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES)
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        known = spark.sparkContext.broadcast(_Benchmark([(r[0], bytes(r[1])) for r in part.orderBy("item_id", "text").collect()]))
        found = found.union(_scanned(docs, known, schema))
    return found


def _scanned(docs: DataFrame, known, schema: str) -> DataFrame:
    def each(columns: list[pa.Array]) -> dict:
        rows, out = [], []
        for row, text in enumerate(utf8(columns[1])):
            for leak in known.value.leaks(text) if text and len(known.value.hashes) else ():
                rows.append(row)
                out.append(leak)
        item, first, share, equal = zip(*out) if out else ((), (), (), ())
        return {"doc_id": columns[0].take(pa.array(rows, pa.int64())), "item_id": pa.array(item, pa.int64()),
                "first_word": pa.array(first, pa.int64()), "agreement": pa.array(share, pa.float64()),
                "same_values": pa.array(equal, pa.bool_())}

    return map_texts(docs, ["doc_id", "text"], each, schema)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; rows and columns stay as they are."""
    return docs.join(leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
