"""Personal data found by fixed patterns and by weakly supervised labelers.

E-mail addresses, IP addresses, card and phone numbers follow fixed rules.  For data
without such rules (names, national ids, bank accounts, secrets) wide patterns propose
spans, and several labelers vote on each: its shape, a gazetteer, the words before it.
Expectation-maximisation estimates from all votes how reliable each labeler is, without
any labels, and a logistic classifier trained on the resulting probabilities decides.

All work on texts is done by Spark's own functions.  Only counts of vote patterns, of
which there is a fixed number, reach the driver, where the two small models are fitted.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Possessive repeats and the guards in front keep the time linear in long runs of matching characters.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "secret", "bank", "national", "name"]

_EDGE = r"(?<![\p{L}0-9_-])", r"(?![\p{L}0-9_-])"
_NAME_PART = r"\p{Lu}[\p{Ll}\p{M}]++(?:-\p{Lu}[\p{Ll}\p{M}]++)*+"
SHAPES = {
    "secret": r"[A-Za-z0-9_-]{20,}+",
    "bank": r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?",
    "national": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "name": rf"{_NAME_PART}(?:\x20{_NAME_PART}{_EDGE[1]})++",
}
# Common given names, and words that announce each kind of span.
GIVEN_NAMES = ("james mary robert patricia john jennifer michael linda david elizabeth william barbara richard susan "
               "joseph jessica thomas sarah charles karen maria jose juan ana carlos luis pierre marie jean anne hans "
               "peter anna klaus ursula ahmed fatima wei li").split()
# Accented small letters with their plain ones; combining accents have none and are dropped.
_PLAIN = {c: unicodedata.normalize("NFD", c)[0] for c in map(chr, range(0xE0, 0x250)) if c.islower() and unicodedata.normalize("NFD", c)[0] < "\x80"}
_ACCENTED = "".join(_PLAIN) + "".join(map(chr, range(0x300, 0x370)))
CUES = {
    "secret": "token|secret|password|passwd|api.?key|credential|bearer",
    "bank": "iban|account|konto|cuenta|compte",
    "national": "ssn|social security|national id|tax id",
    "name": r"\b(?:mr|mrs|ms|dr|name|contact|dear|sincerely|herr|frau|se.or|se.ora|madame|monsieur)\b",
}
LABELERS = ["shape", "gazetteer", "cue", "assigned"]
_MARK, _OTHER = "\ue000", "\ue001"  # private-use characters: one marks matches, the other stands in for it in texts
_SPANS = "array<struct<start:int,end:int,value:string,before:string>>"
_BLOCK = 128  # long arrays are added up block by block, since each step copies what it has so far


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _blocks(values: Column) -> Column:
    """An array cut into arrays of up to ``_BLOCK`` values."""
    last = F.floor((F.greatest(F.size(values), F.lit(1)) - 1) / _BLOCK).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(values, b * _BLOCK + 1, F.lit(_BLOCK)))


def _ends(lengths: Column) -> Column:
    """Where each of some adjoining parts ends, from their lengths."""
    def sums(values: Column) -> Column:
        return F.aggregate(values, F.array(F.lit(0)), lambda seen, n: F.concat(seen, F.array(F.element_at(seen, -1) + n)))

    def joined(blocks: Column) -> Column:
        return _let(sums(F.transform(blocks, lambda block: F.element_at(block, -1))), lambda before: F.flatten(F.transform(
            blocks, lambda block, b: F.transform(F.slice(block, F.lit(2), F.size(block)), lambda end: end + before[b]))))

    return _let(F.transform(_let(lengths, _blocks), sums), joined)


def _matches(text: Column, pattern: str, possible: Column) -> Column:
    """All matches with their code-point offsets and up to 40 characters before each."""
    def spans(parts: Column) -> Column:  # every second part is a match
        return _let(_ends(F.transform(parts, F.length)), lambda ends: F.transform(F.sequence(F.lit(1), F.size(parts) - 2, F.lit(2)), lambda i: F.struct(
            ends[i - 1].alias("start"), ends[i].alias("end"), parts[i].alias("value"), F.right(parts[i - 1], F.lit(40)).alias("before"))))

    none = F.array().cast(_SPANS)
    parts = F.split(F.regexp_replace(text, pattern, f"{_MARK}$0{_MARK}"), _MARK, -1)
    return F.when(possible, _let(parts, lambda found: F.when(F.size(found) > 1, spans(found)).otherwise(none))).otherwise(none)


def _luhn(digits: Column) -> Column:
    """Whether up to 19 digits, reversed and padded with zeros, pass the Luhn check."""
    doubled = F.translate(digits, "0123456789", "0246813579")
    places = [F.ascii(F.substring(doubled if i % 2 else digits, i + 1, 1)) - 48 for i in range(19)]
    return reduce(lambda a, b: a + b, places) % 10 == 0


def _valid(kind: str, spans: Column) -> Column:
    if kind == "email":
        return spans
    if kind == "ip":
        def small(part: Column) -> Column:
            rest = F.ltrim(part, F.lit("0"))
            return (F.length(rest) < 3) | ((F.length(rest) == 3) & (rest <= "255"))
        return F.filter(spans, lambda s: F.forall(F.split(s["value"], r"\."), small))
    with_digits = F.transform(spans, lambda s: F.struct(s.alias("s"), F.regexp_replace(s["value"], "[^0-9]", "").alias("d")))
    if kind == "phone":
        kept = F.filter(with_digits, lambda x: F.length(x["d"]).between(9, 15))
    else:
        sized = F.filter(with_digits, lambda x: F.length(x["d"]).between(12, 19))
        padded = F.transform(sized, lambda x: F.struct(x["s"].alias("s"), F.rpad(F.reverse(x["d"]), 19, "0").alias("d")))
        kept = F.filter(padded, lambda x: _luhn(x["d"]))
    return F.transform(kept, lambda x: x["s"])


def _votes(span: Column) -> Column:
    """The kind of a proposed span and each labeler's vote: 1 yes, 0 no, -1 none."""
    value, before = span["value"], F.lower(span["before"])
    kind = F.when(value.rlike(f"^{SHAPES['national']}$"), "national").when(value.rlike(f"^{SHAPES['bank']}$"), "bank") \
            .when(value.rlike(f"^{SHAPES['name']}$"), "name").otherwise("secret")
    mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]") & ~value.rlike("[-_]")
    # Any part but the last may be the given name: a capital word can stand before it.
    parts = F.split(F.translate(F.lower(F.regexp_extract(value, r"^(.*)\x20", 1)), _ACCENTED, "".join(_PLAIN.values())), r"[\x20-]")
    given = F.arrays_overlap(parts, F.array(*map(F.lit, GIVEN_NAMES)))
    cue = reduce(lambda c, k: c.when(kind == k, before.rlike(CUES[k])), CUES, F.when(F.lit(False), F.lit(False)))
    return F.struct(
        kind.alias("kind"),
        F.when(kind == "secret", mixed.cast("int")).when(kind == "name", -1).otherwise(1).alias("shape"),
        F.when(kind == "name", given.cast("int")).otherwise(-1).alias("gazetteer"),
        cue.cast("int").alias("cue"),
        F.when(before.rlike(r"[:=]\s*[\"']?$"), 1).otherwise(F.when(kind == "name", -1).otherwise(0)).alias("assigned"))


def _proposed(text: Column) -> Column:
    pattern = f"{_EDGE[0]}(?:{SHAPES['national']}|{SHAPES['bank']}|{SHAPES['secret']}|{SHAPES['name']}){_EDGE[1]}"
    return F.transform(_matches(text, pattern, text != ""),
                       lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), _votes(s).alias("votes")))


def _text() -> Column:
    return F.translate(F.coalesce("text", F.lit("")), _MARK, _OTHER)


@dataclass(frozen=True)
class SpanClassifier:
    """Reliability of each labeler, and the weights of the final classifier by feature."""

    reliability: dict[str, tuple[float, float]]  # P(votes 1 | personal), P(votes 1 | not)
    weights: dict[tuple[str, int], float]
    bias: float

    def accepts(self, votes: Column) -> Column:
        terms = [F.when(votes[name] == value, F.lit(w)).otherwise(0.0) for (name, value), w in self.weights.items() if name != "kind"]
        return reduce(lambda a, b: a + b, terms, F.lit(self.bias)) >= 0


def fit(patterns: list[tuple[dict[str, int], int]]) -> SpanClassifier:
    """Fit both models on vote patterns and their counts.

    The reliabilities start from labelers that are right more often than not, which tells
    the two classes apart; one pseudo-vote on each side keeps them off 0 and 1.
    """
    share, rates = 0.3, {name: (0.8, 0.2) for name in LABELERS}
    beliefs = [0.0] * len(patterns)
    for _ in range(100):
        for i, (votes, _n) in enumerate(patterns):
            odds = math.log(share / (1 - share))
            for name in LABELERS:
                yes, no = rates[name]
                if votes[name] >= 0:
                    odds += math.log(yes / no) if votes[name] else math.log((1 - yes) / (1 - no))
            beliefs[i] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
        total = sum(n for _, n in patterns)
        share = (sum(b * n for b, (_, n) in zip(beliefs, patterns)) + 1) / (total + 2)
        for name in LABELERS:
            cast = [(b, v[name], n) for b, (v, n) in zip(beliefs, patterns) if v[name] >= 0]
            rates[name] = tuple((sum(c(b) * v * n for b, v, n in cast) + p) / (sum(c(b) * n for b, v, n in cast) + 1)
                                for c, p in ((lambda b: b, 0.8), (lambda b: 1 - b, 0.2)))

    features = [(name, value) for name in LABELERS for value in (0, 1)]
    weights, bias, total = dict.fromkeys(features, 0.0), 0.0, sum(n for _, n in patterns) or 1
    for _ in range(400):
        slope, slope_bias = dict.fromkeys(features, 0.0), 0.0
        for belief, (votes, n) in zip(beliefs, patterns):
            on = [(name, votes[name]) for name in LABELERS if votes[name] >= 0]
            error = (1 / (1 + math.exp(-max(-30.0, min(30.0, bias + sum(weights[f] for f in on))))) - belief) * n / total
            slope_bias += error
            for f in on:
                slope[f] += error
        bias -= 2 * slope_bias
        weights = {f: w - 2 * slope[f] - 2e-4 * w for f, w in weights.items()}
    return SpanClassifier(rates, weights, bias)


def train(docs: DataFrame) -> SpanClassifier:
    """Count the vote patterns of all proposed spans and fit the classifier on them."""
    votes = docs.select(F.explode(_proposed(_text())).alias("s")).select("s.votes.*")
    counted = votes.groupBy(*LABELERS).count().orderBy(*LABELERS).collect()  # at most 3 ** labelers rows
    return fit([({name: row[name] for name in LABELERS}, row["count"]) for row in counted])


def with_spans(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Add ``base`` and ``extra``: arrays of ``(start, rank, end, kind)`` in text order.

    Offsets count code points and ends are exclusive.  Extra spans never overlap base ones.
    """
    def ranked(spans: Column, kind: str | None) -> Column:
        name = (lambda s: F.lit(kind)) if kind else (lambda s: s["votes"]["kind"])
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), name(s)).cast("int").alias("rank"),
            s["end"].alias("end"), name(s).alias("kind")))

    text = F.col("_text")
    possible = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    found = docs.withColumn("_text", _text())
    found = found.withColumns({f"_{k}": _matches(text, p, possible.get(k, text.rlike("[0-9][0-9.\x20-]"))) for k, p in PATTERNS.items()}
                              | {"_more": F.filter(_proposed(text), lambda s: classifier.accepts(s["votes"]))})
    base = F.array_sort(F.concat(*(ranked(_valid(k, F.col(f"_{k}")), k) for k in PATTERNS)))
    found = found.withColumn("base", base)
    apart = F.filter(F.col("_more"), lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return found.withColumn("extra", ranked(apart, None)).drop("_text", "_more", *(f"_{k}" for k in PATTERNS))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def find(docs: DataFrame) -> DataFrame:
    """Personal data per document: counts, a digest of the base spans, and all spans.

    Reads ``doc_id`` and ``text``; other columns are ignored.  A null text counts as empty.
    Returns ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans`` with one row per
    row; spans read ``kind:start:end``.  An empty table gives an empty result.
    """
    slim = docs.select("doc_id", "text")
    found = with_spans(slim, train(slim))
    counts = [_count(kind) for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                        _listed(F.array_sort(F.concat("base", "extra"))).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """Replace every span by its kind in angle brackets; all other columns stay as they are."""
    found = with_spans(docs.withColumn("_own", F.struct(*docs.columns)).select("_own", "text"), train(docs.select("text")))
    # Each block of spans masks its own stretch of the text, from the furthest end before it to its own furthest end.
    spans = found.withColumn("_blocks", _let(F.array_sort(F.concat("base", "extra")), _blocks))
    furthest = F.transform("_blocks", lambda block: F.array_max(F.transform(block, lambda s: s["end"])))
    cut = spans.withColumn("_cuts", F.aggregate(furthest, F.array(F.lit(0)), lambda seen, end: F.concat(
        seen, F.array(F.greatest(F.element_at(seen, -1), end)))))

    def masked(block: Column, b: Column) -> Column:
        first = F.col("_cuts")[b]

        def stretch(part: Column) -> Column:
            def step(seen: Column, s: Column) -> Column:
                gap = F.substring(part, seen["at"] - first + 1, F.greatest(s["start"] - seen["at"], F.lit(0)))
                return F.when(s["end"] <= seen["at"], seen).otherwise(F.struct(
                    s["end"].alias("at"), F.concat(seen["out"], gap, F.lit("<"), s["kind"], F.lit(">")).alias("out")))

            return F.aggregate(block, F.struct(first.alias("at"), F.lit("").alias("out")), step, lambda seen: seen["out"])

        return _let(F.substring(F.col("text"), first + 1, F.col("_cuts")[b + 1] - first), stretch)

    clean = F.concat(F.array_join(F.transform("_blocks", masked), ""), F.substring(F.col("text"), F.element_at("_cuts", -1) + 1, F.length("text")))
    rebuilt = cut.withColumn("text", F.when(F.size(F.col("_blocks")[0]) > 0, clean).otherwise(F.col("text")))
    return rebuilt.select(*(F.col("text") if c == "text" else F.col("_own")[c].alias(c) for c in docs.columns))
