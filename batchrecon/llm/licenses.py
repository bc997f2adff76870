"""Licence notices in texts, found even when a few characters were changed.

Each known notice may differ by a bounded number of edits.  By the pigeonhole principle
a notice cut into one piece more than that still contains one piece unchanged, so exact
searches for the pieces locate every candidate.  Only there does the regex library match
the whole notice with bounded errors, which confirms it and gives its span.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from batchrecon.llm.texts import map_texts, utf8

# Short phrases that name a licence by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Notices as they open or stand in source files, in lower-case words.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "released under the mit license": "mit",
    "licensed under the apache license version 2 0": "apache",
    "unless required by applicable law or agreed to in writing software distributed under the license": "apache",
    "this work is licensed under the gnu general public license version 3": "gpl",
    "you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution": "cc",
    "licensed under cc by": "cc",  # also opens the nc, sa and nd forms
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "neither the name of the copyright holder nor the names of its contributors may be used": "bsd",
    "bsd 2 clause license": "bsd",
    "bsd 3 clause license": "bsd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "licensed under the eupl": "eupl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "cc0 1 0": "cc0",
    "boost software license": "bsl",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "spdx license identifier": "",  # the next word names the licence
}
MAX_EDITS = 3  # one edit for every 12 characters at most, so that unchanged pieces stay long enough to be rare

# Words are runs of ASCII letters, digits and all non-ASCII characters; A-Z is lower-cased.
_WORDS_ONLY = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


@dataclass(frozen=True)
class Notice:
    """A notice ready for search; pickles as its text, errors and label."""

    text: str
    errors: int
    label: str

    @property
    def seeds(self) -> list[tuple[int, bytes]]:
        """``errors + 1`` pieces of the notice with their offsets."""
        cuts = np.linspace(0, len(self.text), self.errors + 2).astype(int)
        return [(int(a), self.text[a:b].encode()) for a, b in zip(cuts[:-1], cuts[1:])]


def notice(text: str, label: str, max_edits: int = MAX_EDITS) -> Notice:
    return Notice(text, min(max_edits, len(text) // 12), label)


class Searcher:
    """Finds phrases and notices in one normalised text."""

    def __init__(self, notices: list[Notice]):
        self.notices = [(n, n.seeds, regex.compile(
            rb"(?b)(?:%s){e<=%d}" % (regex.escape(n.text.encode(), literal_spaces=True), n.errors))) for n in notices]

    def fuzzy(self, text: bytes) -> list[tuple[int, int, str, int]]:
        """``(start, end, label, edits)`` of all notices in a text of single-spaced words, in bytes."""
        found = []
        for known, seeds, pattern in self.notices:
            windows: list[list[int]] = []
            places = sorted((at - offset, at) for offset, seed in seeds for at in _places(text, seed))
            for start, _ in places:
                low, high = max(0, start - known.errors), start + len(known.text) + 2 * known.errors
                if windows and low <= windows[-1][1]:
                    windows[-1][1] = max(windows[-1][1], high)
                else:
                    windows.append([low, high])
            for low, high in windows:
                found += [(m.start(), m.end(), known.label, sum(m.fuzzy_counts)) for m in pattern.finditer(text, low, min(high, len(text)))]
        return sorted(found)


def _places(text: bytes, seed: bytes) -> list[int]:
    places, at = [], text.find(seed)
    while at >= 0:
        places.append(at)
        at = text.find(seed, at + 1)
    return places


def scan(docs: DataFrame, notices: dict[str, str] = NOTICES, max_edits: int = MAX_EDITS) -> DataFrame:
    """Scan every whole text for licence phrases and notices.

    Reads ``doc_id`` and ``text``; other columns are ignored and a null text counts as
    empty.  Returns per row ``doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score, notices``.  Base places are exact phrases, counted in words from 0; the
    first and last are null without any.  ``notices`` lists each fuzzy match with its label,
    first and last word and edits; a notice with an empty label is labelled by the word that
    follows it.  The score is 1 for an exact phrase or notice, less by
    the share of edited characters otherwise, and 0 without any.
    """
    known = [notice(text, label, max_edits) for text, label in notices.items()]
    searcher: list[Searcher] = []

    def each(columns: list[pa.Array]) -> dict:
        if not searcher:
            searcher.append(Searcher(known))
        rows: dict[str, list] = {name: [] for name in ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "notices")}
        for text in utf8(columns[1]):
            words = (text or b"").translate(_WORDS_ONLY).split()
            plain = b" " + b" ".join(words) + b" "
            gaps = np.flatnonzero(np.frombuffer(plain, np.uint8) == 32)  # word i stands between gaps i and i + 1
            base = [(int(gaps.searchsorted(at)), label) for phrase, label in PHRASES.items()
                    for at in _places(plain, b" " + phrase.encode() + b" ")]
            fuzzy = []
            for start, end, label, edits in searcher[0].fuzzy(plain):
                first, last = int(gaps.searchsorted(start + 1)) - 1 + (plain[start] == 32), int(gaps.searchsorted(end - (plain[end - 1] == 32))) - 1
                if not label:
                    last += 1
                    if last >= len(words):
                        continue
                    label = words[last].decode(errors="replace")
                fuzzy.append({"label": label, "first_word": first, "last_word": last, "edits": edits, "share": edits / (end - start)})
            labels = {label for _, label in base}
            rows["n_words"].append(len(words))
            rows["n_base"].append(len(base))
            rows["first_word"].append(min((at for at, _ in base), default=None))
            rows["last_word"].append(max((at for at, _ in base), default=None))
            rows["base_labels"].append(",".join(sorted(labels)))
            rows["labels"].append(",".join(sorted(labels | {f["label"] for f in fuzzy})))
            rows["score"].append(1.0 if base else max((1 - f.pop("share") for f in fuzzy), default=0.0))
            rows["notices"].append(fuzzy)
        types = {"score": pa.float64(), "base_labels": pa.string(), "labels": pa.string(), "notices": pa.list_(pa.struct(
            [("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("edits", pa.int64())]))}
        return {"doc_id": columns[0]} | {k: pa.array(v, types.get(k, pa.int64())) for k, v in rows.items()}

    return map_texts(docs, ["doc_id", "text"], each, _SCHEMA)


_SCHEMA = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
           "score double, notices array<struct<label:string,first_word:long,last_word:long,edits:long>>")
