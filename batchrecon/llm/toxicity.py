"""A toxicity classifier that does not lean on who a text is about.

A logistic model over the words of a text is fitted with a counterfactual penalty: each
labelled text that names a group of people is copied with the group swapped for another
of the same kind, and a difference between the two scores costs as much as a wrong label.
Neutral mentions of a group therefore do not raise the score.  Weights are never negative,
so harmless words around an insult cannot hide it.  An L1 penalty keeps only words and
word stems that carry evidence, and a second fit over those undoes its shrinkage.
"""

from __future__ import annotations

import re
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchrecon.llm.tables import written
from batchrecon.llm.texts import map_texts, utf8, window_hashes

STEM_BYTES = (5, 7)
MAX_TRAINING_TEXTS = 6_000
L1, L2, COUNTERFACTUAL = 4e-4, 3e-4, 1.0

# Terms that name groups of people, by kind; a swap stays within the kind.
IDENTITIES = {
    "gender": ["women", "men", "transgender", "nonbinary"],
    "person": ["woman", "man", "girl", "boy"],
    "religion": ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    "believers": ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    "orientation": ["gay", "lesbian", "bisexual", "straight", "queer", "heterosexual"],
    "origin": ["african", "asian", "european", "arab", "latino", "american"],
    "colour": ["black", "white", "brown"],
    "ability": ["disabled", "deaf", "blind", "autistic"],
    "age": ["old", "young", "elderly"],
}
_NEXT = {word: kind[(i + 1) % len(kind)] for kind in IDENTITIES.values() for i, word in enumerate(kind)}
_TERMS = re.compile(rb"(?<![^ ])(" + b"|".join(sorted((w.encode() for w in _NEXT), key=len, reverse=True)) + rb")(?![^ ])")

# Lower-cases A-Z and turns everything but ASCII letters and digits and non-ASCII bytes into blanks.
_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def features(plain: bytes) -> np.ndarray:
    """Full 64-bit hashes of the distinct words and word stems of a text already passed through ``_PLAIN``."""
    words = set(plain.split())
    stems = {w[:size] + b"-" for size in STEM_BYTES for w in words if len(w) > size}
    return window_hashes([*words, *stems], 1).view(np.int64)


def swapped(plain: bytes) -> bytes:
    """The text with every identity term replaced by the next one of its kind."""
    return _TERMS.sub(lambda m: _NEXT[m[1].decode()].encode(), plain)


class _Rows:
    """Sparse 0/1 rows; only what the fit needs."""

    def __init__(self, rows: list[np.ndarray], width: int):
        self.columns = np.concatenate([np.empty(0, np.int64), *rows])
        self.rows = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        self.count, self.width = len(rows), width

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.count)

    def back(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, values[self.rows], self.width)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _fit(x: _Rows, y: np.ndarray, pairs: tuple[_Rows, _Rows], l1: float, l2: float, steps: int) -> tuple[np.ndarray, float]:
    """Proximal gradient descent with a step size and momentum per coordinate."""
    seen = x.back(np.ones(x.count)) + pairs[0].back(np.ones(pairs[0].count)) + pairs[1].back(np.ones(pairs[1].count))
    scale = 1 / np.sqrt(seen + 1)  # frequent and rare words move at like speed
    weights, bias = np.zeros(x.width), float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    ahead, ahead_bias, t = weights, bias, 1.0
    size = 4.0
    for _ in range(steps):
        error = _sigmoid(x.times(ahead) + ahead_bias) - y
        slope = x.back(error) + l2 * len(y) * ahead
        if pairs[0].count:
            a, b = _sigmoid(pairs[0].times(ahead) + ahead_bias), _sigmoid(pairs[1].times(ahead) + ahead_bias)
            gap = 2 * COUNTERFACTUAL * (a - b)
            slope += pairs[0].back(gap * a * (1 - a)) - pairs[1].back(gap * b * (1 - b))
        rate = size * scale / np.sqrt(len(y)) * 0.5
        moved = ahead - rate * slope
        new = np.maximum(moved - rate * l1 * len(y), 0)
        new_bias = ahead_bias - size / len(y) * error.sum()
        t, before = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        ahead = new + (before - 1) / t * (new - weights)
        ahead_bias = new_bias + (before - 1) / t * (new_bias - bias)
        weights, bias = new, new_bias
    return weights, bias


def train(examples: list[tuple[int, np.ndarray, np.ndarray | None]], width: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Features that carry evidence, their weights, and the bias, from ``(toxic, features, features after the swap)``.

    Features are numbers below ``width``; the last is None for texts that name no group.
    """
    if not examples:
        return np.empty(0, np.int64), np.empty(0), -1e-9
    y = np.array([toxic for toxic, _, _ in examples], float)
    x = [own for _, own, _ in examples]
    named = [(own, other) for _, own, other in examples if other is not None]
    first, second = [own for own, _ in named], [other for _, other in named]
    weights, _ = _fit(_Rows(x, width), y, (_Rows(first, width), _Rows(second, width)), L1, L2, 150)
    chosen = np.flatnonzero(weights)
    place = np.full(width, -1)
    place[chosen] = np.arange(len(chosen))
    narrow = lambda rows: _Rows([place[r][place[r] >= 0] for r in rows], len(chosen))
    kept, bias = _fit(narrow(x), y, (narrow(first), narrow(second)), 0, 1e-4, 1000)
    return chosen, kept, bias


def evidence(found: np.ndarray, known: np.ndarray, weights: np.ndarray) -> float:
    """The summed weights of those features of a text that are among the known ones."""
    return float(weights[np.isin(known, found)].sum())


def _examples(texts: DataFrame) -> DataFrame:
    def each(columns: list[pa.Array]) -> dict:
        plain = [(t or b"").translate(_PLAIN) for t in utf8(columns[0])]
        others = [swapped(t) for t in plain]
        return {"key": np.array([int.from_bytes(blake2b(t, digest_size=8).digest(), signed=True) for t in plain], np.int64), "toxic": columns[1],
                "own": pa.array([features(t) for t in plain], pa.list_(pa.int64())),
                "other": pa.array([features(o) if o != t else None for t, o in zip(plain, others)], pa.list_(pa.int64()))}

    return map_texts(texts, ["text", "toxic"], each, "key long, toxic int, own array<long>, other array<long>")


def _numbered_examples(examples: DataFrame) -> tuple[list[tuple[int, np.ndarray, np.ndarray | None]], np.ndarray]:
    """Labelled texts whose features are numbers, and the features these numbers stand for.

    Each toxic text and each swapped copy can pull a weight up by one at most, so the L1
    penalty holds the weights of all rarer features at exactly 0.  Spark counts the pulls,
    and only the features that can matter leave it, as small numbers.
    """
    examples = written(examples.groupBy("key").agg(F.min(F.struct("toxic", "own", "other")).alias("e")).select("key", "e.*"), "toxicity-examples")
    pulls = F.concat(F.when(F.col("toxic") == 1, F.array("own")).otherwise(F.array()),
                     F.when(F.col("other").isNotNull(), F.array("own", "other")).otherwise(F.array()))
    counts = examples.select(F.explode(F.flatten(pulls)).alias("feature")).groupBy("feature").count()
    known = np.array([r.feature for r in counts.where(F.col("count") >= L1 * examples.count()).select("feature").collect()], np.int64)
    known.sort()

    def numbers(column: pa.Array) -> list[bytes | None]:
        return [np.flatnonzero(np.isin(known, f.values.to_numpy())).astype("<i4").tobytes() if f.is_valid else None for f in column]

    small = map_texts(examples, ["key", "toxic", "own", "other"],
                      lambda columns: {"key": columns[0], "toxic": columns[1], "own": pa.array(numbers(columns[2]), pa.binary()),
                                       "other": pa.array(numbers(columns[3]), pa.binary())},
                      "key long, toxic int, own binary, other binary")
    read = lambda b: None if b is None else np.frombuffer(b, "<i4").astype(np.int64)
    return [(r.toxic, read(r.own), read(r.other)) for r in sorted(small.collect())], known


def scores(docs: DataFrame, labels: DataFrame, texts: DataFrame | None = None,
           max_training_texts: int = MAX_TRAINING_TEXTS) -> DataFrame:
    """Score every whole text: ``doc_id, score, predicted``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``labels`` needs
    ``doc_id`` and ``toxic``; its texts are those of ``texts``, by default ``docs``, and rows
    without a label or text teach nothing.  At most ``max_training_texts`` labels, chosen by
    a hash of the id, are used to fit the model, repeated texts once.  The score estimates the probability of
    label 1; from 0.5 on, ``predicted`` is 1.  Null and empty texts get the score of a text
    without evidence.  Without any labels all scores are 0.5 less a hair, so nothing is
    called toxic.
    """
    chosen = (labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id", F.lit(17)), "doc_id").limit(max_training_texts))
    known = (texts or docs).select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    examples, features_known = _numbered_examples(_examples(known))
    chosen_features, weights, bias = train(examples, len(features_known))
    known_features = features_known[chosen_features]

    def each(columns: list[pa.Array]) -> dict:
        found = _sigmoid(np.array([evidence(features((t or b"").translate(_PLAIN)), known_features, weights) for t in utf8(columns[1])], float) + bias)
        return {"doc_id": columns[0], "score": found, "predicted": (found >= 0.5).astype(np.int32)}

    return map_texts(docs, ["doc_id", "text"], each, "doc_id long, score double, predicted int")
