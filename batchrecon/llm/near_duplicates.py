"""Near-duplicate documents by fast similarity sketching.

A document is its set of distinct five-word shingles.  Fast similarity sketching
(Dahlgaard, Knudsen and Thorup, 2017) fills a fixed number of coordinates: in each
round every shingle is thrown into one bin and a bin keeps the smallest value of
the first round that reached it; if bins are still empty after as many rounds as
there are bins, one last round per bin considers every shingle, so all fill.  The
share of equal coordinates estimates the Jaccard similarity with min-hash-like
concentration at about the cost of reading the set once.

Coordinates are cut into bands; documents that agree on a band meet in a bucket.
Equal sets are folded into one first, and buckets are resolved without listing all
their pairs: every member is compared with the bucket's smallest member, and only
members of different resulting groups are compared again.  Links are confirmed on
the full shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchrecon.llm.tables import components, written
from batchrecon.llm.texts import map_texts, mix, utf8, window_hashes

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BINS = 128
BAND_ROWS = 4  # 32 bands of 4: a pair at the threshold meets with probability 1 - 5e-6


def shingles(text: bytes | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted distinct shingle hashes of a text; words end at ASCII white space only."""
    return np.unique(window_hashes((text or b"").lower().split(), width))


_BIN_BITS = np.uint64(BINS.bit_length() - 1)
_TURN_BITS = np.uint64(BINS.bit_length() - 1)
_VALUE_BITS = np.uint64(64) - _BIN_BITS - _TURN_BITS
_BIN_EDGES = np.arange(BINS, dtype=np.uint64) << (_VALUE_BITS + _TURN_BITS)
_TURN_SEEDS = mix(np.arange(2 * BINS, dtype=np.uint64), 77)


def sketch(items: np.ndarray) -> np.ndarray:
    """``BINS`` coordinates of a non-empty set of 64-bit items.

    A thrown item is one number, ``bin | turn | value``, so a single sort puts the
    value that a bin keeps, the smallest of the earliest turn, first.  Small sets
    take several turns at once.
    """
    coordinates, empty, turn = np.zeros(BINS, np.uint64), np.ones(BINS, bool), 0
    while turn < BINS:
        turns = min(BINS - turn, 1 + 800 // len(items))
        hashed = mix(items[None, :] ^ _TURN_SEEDS[turn : turn + turns, None])
        numbers = np.arange(turn, turn + turns, dtype=np.uint64)[:, None] << _VALUE_BITS
        bins = hashed >> (_VALUE_BITS + _TURN_BITS) << (_VALUE_BITS + _TURN_BITS)
        thrown = (bins | numbers | (hashed & ((np.uint64(1) << _VALUE_BITS) - np.uint64(1)))).ravel()
        thrown.sort()
        first = np.searchsorted(thrown, _BIN_EDGES)
        kept = thrown[np.minimum(first, len(thrown) - 1)]
        fills = empty & (kept >= _BIN_EDGES) & (kept - _BIN_EDGES < _BIN_EDGES[1])
        coordinates[fills] = kept[fills]
        empty &= ~fills
        if not empty.any():
            return coordinates
        turn += turns
    for b in np.flatnonzero(empty):
        coordinates[b] = mix(items ^ _TURN_SEEDS[BINS + b]).min()
    return coordinates


_BAND_FACTORS = mix(np.arange(BINS, dtype=np.uint64), 99) | np.uint64(1)


def bands(coordinates: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; keys of different bands do not meet."""
    keys = (coordinates * _BAND_FACTORS).reshape(-1, BAND_ROWS).sum(axis=1, dtype=np.uint64)
    return mix(keys + np.arange(len(keys), dtype=np.uint64)).view(np.int64)


def outline(coordinates: np.ndarray) -> np.ndarray:
    """Two bits of every coordinate in four numbers, for a cheap estimate of similarity."""
    return np.packbits(np.stack([coordinates & np.uint64(1), coordinates >> np.uint64(1) & np.uint64(1)]).astype(np.uint8)).view(np.int64)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    """Variable-length lists without copying values one by one."""
    ends = np.cumsum([0, *map(len, arrays)])
    values = np.concatenate([np.empty(0, np.int64), *(a.view(np.int64) for a in arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def features(docs: DataFrame) -> DataFrame:
    """Per document: shingle count, a two-part key of the whole set, its outline and bands."""

    def each(columns: list[pa.Array]) -> dict:
        sets = [shingles(t) for t in utf8(columns[1])]
        sketches = [sketch(s) if len(s) else s for s in sets]
        return {
            "doc_id": columns[0],
            "n_shingles": np.array([len(s) for s in sets], np.int64),
            "set_a": np.array([mix(s, 501).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
            "set_b": np.array([mix(s, 502).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
            "outline": _lists([outline(s) if len(s) else s for s in sketches]),
            "bands": _lists([bands(s) if len(s) else s for s in sketches]),
        }

    return map_texts(docs, ["doc_id", "text"], each,
                     "doc_id long, n_shingles long, set_a long, set_b long, outline array<long>, bands array<long>")


def _shingle_sets(docs: DataFrame) -> DataFrame:
    def each(columns: list[pa.Array]) -> dict:
        return {"id": columns[0], "items": _lists([shingles(t) for t in utf8(columns[1])])}

    return map_texts(docs, ["doc_id", "text"], each, "id long, items array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("items").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("items").alias("y"))
    shared = pairs.join(left, "a").join(right, "b").select(
        "a", "b", F.size(F.array_intersect("x", "y")).cast("long").alias("both"),
        (F.size("x").cast("long") + F.size("y")).alias("total"))
    return shared.where(F.col("both") * 100 >= (F.col("total") - F.col("both")) * MIN_PERCENT).select("a", "b")


#: Random members of a bucket's largest group that every other member is compared with.
PIVOTS = 6
#: Similar sets differ in at most 32 of the 256 outline bits on average, with a deviation of 6.3.
_MAX_BITS = 62


def _promising(x: str, y: str) -> F.Column:
    """Whether two documents' sizes and outlines allow the threshold.

    The size test is exact; the outline passes all but one in a million pairs at the threshold.
    """
    bits = sum((F.bit_count(F.col(f"{x}.outline")[i].bitwiseXOR(F.col(f"{y}.outline")[i])) for i in range(4)), F.lit(0))
    sizes = F.col(f"{x}.n_shingles"), F.col(f"{y}.n_shingles")
    return (F.least(*sizes) * 100 >= F.greatest(*sizes) * MIN_PERCENT) & (bits <= _MAX_BITS)


def _links(docs: DataFrame, leaders: DataFrame) -> DataFrame:
    """Confirmed links that connect all similar leaders, not every pair of them."""
    placed = leaders.select(F.struct("doc_id", "n_shingles", "outline").alias("d"), F.explode("bands").alias("bucket"))
    pivots = placed.groupBy("bucket").agg(F.min("d").alias("pivot"), F.count("*").alias("members")).where("members > 1")
    met = written(placed.join(pivots, "bucket").select("bucket", "d", "pivot"), "buckets")
    sets = written(_shingle_sets(docs.join(met.select("d.doc_id").distinct(), "doc_id", "left_semi"))
                   .dropDuplicates(["id"]), "shingles")
    to_pivot = met.where((F.col("d.doc_id") != F.col("pivot.doc_id")) & _promising("d", "pivot"))
    links = written(_confirmed(
        to_pivot.select(F.col("d.doc_id").alias("a"), F.col("pivot.doc_id").alias("b")).distinct(), sets), "links")

    # Copies of one text may each miss the smallest member.  Members outside a bucket's largest group
    # are compared with a few random members of it; what is left is compared by rare shingles.
    open_ = _open_buckets(met, links)
    pivots = (open_.where("component = largest").groupBy("bucket")
              .agg(F.array(*(F.min(F.struct(F.xxhash64("d.doc_id", F.lit(turn)), "d"))["d"] for turn in range(PIVOTS))).alias("p"))
              .select("bucket", F.explode(F.array_distinct("p")).alias("p")))
    near = open_.where("component <> largest").join(pivots, "bucket").where(_promising("d", "p"))
    links = written(links.union(_confirmed(_pairs(near, "d", "p"), sets)), "links")

    return links.union(_confirmed(_sharing_rare_shingles(_open_buckets(met, links), sets), sets))


def _sharing_rare_shingles(open_: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of members of different groups that share one of their rarest shingles.

    Two sets that reach the threshold must meet in the rarest quarter of either set, in an
    order that is the same for all (prefix filtering).  The places of the first common
    shingle in both orders bound what the sets can share (positional filtering), so texts
    that only have a common passage do not pair, however many they are.
    """
    members = written(open_.select("d", "component", (F.col("component") == F.col("largest")).alias("inside"))
                      .groupBy("d", "component").agg(F.min("inside").alias("inside"))
                      .join(sets, F.col("d.doc_id") == F.col("id")).select("d", "component", "inside", F.explode("items").alias("item")), "open-items")
    common = members.groupBy("item").agg(F.count("*").alias("uses")).where("uses > 1")
    uses = members.join(common, "item", "left").select("d", "component", "inside", "item", F.coalesce("uses", F.lit(1)).alias("uses"))
    order = Window.partitionBy("d.doc_id").orderBy("uses", "item")
    size = F.col("d.n_shingles")
    rare = (uses.withColumn("place", F.row_number().over(order))
            .where((F.col("place") <= size - F.ceil(size * MIN_PERCENT / 100) + 1) & (F.col("uses") > 1)))
    rare = written(rare.withColumn("rest", size - F.col("place") + 1).drop("place", "uses"), "rare-items")
    few = rare.where("not inside").select(
        "item", F.col("d").alias("x"), F.col("component").alias("x_component"), F.col("rest").alias("x_rest"))
    most_shared = F.least("rest", "x_rest")
    reaches = most_shared * 100 >= (size + F.col("x.n_shingles") - most_shared) * MIN_PERCENT
    return _pairs(few.join(rare, "item").where(
        (F.col("x_component") != F.col("component")) & reaches & _promising("x", "d")), "x", "d")


def _pairs(met: DataFrame, x: str, y: str) -> DataFrame:
    ids = f"{x}.doc_id", f"{y}.doc_id"
    return met.select(F.least(*ids).alias("a"), F.greatest(*ids).alias("b")).distinct()


def _open_buckets(met: DataFrame, links: DataFrame) -> DataFrame:
    """The members of buckets that hold several groups so far, with their own and the largest group."""
    group = components(links)
    members = met.join(group, F.col("d.doc_id") == group.id, "left").select(
        "bucket", "d", F.coalesce("component", "d.doc_id").alias("component"))
    largest = (members.groupBy("bucket", "component").count().groupBy("bucket")
               .agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("groups"))
               .where("groups > 1").drop("groups"))
    return written(members.join(largest, "bucket"), "open-buckets")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents connected by links of at least 75 % shingle similarity.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns per row
    ``doc_id, n_shingles, component_id, kept``: the smallest document id reachable
    and whether it is the row's own.  Texts are lower-cased over A-Z.  A text with
    fewer than five words is one shingle; null, empty and blank texts have none and
    link with nothing.  Rows that repeat a ``doc_id`` count as one document of
    several texts.  An empty table gives an empty result.
    """
    rows = written(features(docs), "sketches")
    filled = rows.where("n_shingles > 0")
    folded = filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("leader"))
    leaders = filled.join(folded.select(F.col("leader").alias("doc_id")).distinct(), "doc_id", "left_semi")
    same = filled.join(folded, ["set_a", "set_b"]).select(F.col("doc_id").alias("a"), F.col("leader").alias("b"))
    repeated = same.groupBy("a").agg(F.min("b").alias("b"), F.max("b").alias("c")).where("b <> c").select(F.col("c").alias("a"), "b")
    group = components(_links(docs, leaders).union(repeated))
    found = (filled.join(folded, ["set_a", "set_b"]).join(group, F.col("leader") == group.id, "left")
             .select("doc_id", "n_shingles", F.coalesce("component", "leader").alias("component_id")))
    blank = rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.union(blank).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
