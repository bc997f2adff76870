"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  The vectors of a letter trigram's
letters are permuted by their place and multiplied (bound) into one n-gram vector; a
text's vector is the sum (bundle) of its n-grams' vectors, and so is the prototype of a
language over all its training texts.  A text gets the language whose prototype has the
largest cosine.  The mean prototype is taken off first, since all languages share it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchrecon.llm.texts import map_texts, mix

DIMENSIONS = 1024
SYMBOLS = 64  # 0 is a gap between words; letters beyond a-z share the rest by hash
_SYMBOL_VECTORS = np.where(
    mix(np.arange(SYMBOLS * DIMENSIONS, dtype=np.uint64), 5) >> np.uint64(63), 1, -1).astype(np.int8).reshape(SYMBOLS, -1)
_PLACES = [np.roll(_SYMBOL_VECTORS, shift, axis=1) for shift in range(3)]


def _symbol(code: int) -> int:
    letter = chr(code)
    if not letter.isalpha():
        return 0
    low = letter.lower()[0]
    return ord(low) - 96 if "a" <= low <= "z" else 27 + ord(low) % (SYMBOLS - 27)


_SYMBOLS = np.array([_symbol(code) for code in range(1 << 16)], np.int32)  # higher letters are rare and looked up one by one


def trigrams(text: str) -> np.ndarray:
    """The number of every letter trigram of a text, with one gap around each word."""
    codes = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)
    symbols = _SYMBOLS[np.where(codes < len(_SYMBOLS), codes, 0)]
    high = codes >= len(_SYMBOLS)
    if high.any():
        rare, places = np.unique(codes[high], return_inverse=True)
        symbols[high] = np.array([_symbol(int(code)) for code in rare], np.int32)[places]
    symbols = symbols[np.concatenate(([True], (symbols[1:] > 0) | (symbols[:-1] > 0)))]
    return (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]


def bound(grams: np.ndarray) -> np.ndarray:
    """The vectors of trigram numbers."""
    first, rest = np.divmod(grams, SYMBOLS * SYMBOLS)
    return _PLACES[2][first] * _PLACES[1][rest // SYMBOLS] * _PLACES[0][rest % SYMBOLS]


def _text_vector(grams: np.ndarray) -> np.ndarray:
    found, counts = np.unique(grams, return_counts=True)
    total = np.zeros(DIMENSIONS, np.float32)
    for at in range(0, len(found), 4096):  # long texts bundle block by block
        total += counts[at : at + 4096].astype(np.float32) @ bound(found[at : at + 4096]).astype(np.float32)
    return total


def prototypes(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages in order and their unit prototypes, from ``text`` and ``lang``.

    Spark counts trigrams per language; what reaches the driver is bounded by the number
    of languages times the fixed number of trigrams.
    """
    def each(columns: list[pa.Array]) -> dict:
        by_language: dict[str, list[np.ndarray]] = {}
        for text, lang in zip(columns[0].to_pylist(), columns[1].to_pylist()):
            by_language.setdefault(lang, []).append(trigrams(text))
        langs, grams, counts = [], [], []
        for lang, parts in by_language.items():
            found, n = np.unique(np.concatenate(parts), return_counts=True)
            langs += [lang] * len(found)
            grams.append(found)
            counts.append(n)
        return {"lang": langs, "gram": np.concatenate(grams or [[]]).astype(np.int32),
                "n": np.concatenate(counts or [[]]).astype(np.int64)}

    known = labelled.where("text is not null and lang is not null")
    counted = (map_texts(known, ["text", "lang"], each, "lang string, gram int, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    langs, rows = [], []
    for lang, part in counted.groupby("lang", sort=True):
        total = np.zeros(DIMENSIONS)
        for at in range(0, len(part), 4096):
            block = part.iloc[at : at + 4096]
            total += block["n"].to_numpy(float) @ bound(block["gram"].to_numpy())
        if total.any():
            langs.append(lang)
            rows.append(total / np.linalg.norm(total))
    profile = np.array(rows).reshape(-1, DIMENSIONS)
    if len(langs) > 1:
        profile -= profile.mean(axis=0)
        profile /= np.maximum(np.linalg.norm(profile, axis=1, keepdims=True), 1e-12)
    return langs, profile


def identify(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Predict the language of every text: ``doc_id, lang_pred, score``.

    ``labelled`` needs ``text`` and ``lang``; rows without either teach nothing.  ``docs``
    needs ``doc_id`` and ``text``; other columns are ignored.  The score is the cosine with
    the chosen prototype, moved to 0..1.  Texts that are null or without letters get
    ``und`` and 0, as does everything when nothing could be learned.  Of equal cosines the
    first language in alphabetical order wins.
    """
    langs, profile = prototypes(labelled)

    def each(columns: list[pa.Array]) -> dict:
        names, scores = [], []
        for text in columns[1].to_pylist():
            grams = trigrams(text or "")
            if not langs or not len(grams):
                names.append("und")
                scores.append(0.0)
                continue
            vector = _text_vector(grams)
            cosines = profile @ vector / max(float(np.linalg.norm(vector)), 1e-12)
            best = int(cosines.argmax())
            names.append(langs[best])
            scores.append(float(np.clip((cosines[best] + 1) / 2, 0, 1)))
        return {"doc_id": columns[0], "lang_pred": pa.array(names, pa.string()), "score": np.array(scores, float)}

    return map_texts(docs, ["doc_id", "text"], each, "doc_id long, lang_pred string, score double")
