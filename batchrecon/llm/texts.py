"""Shared helpers for operations that read whole texts inside Spark tasks.

Texts travel as Arrow batches and are handled as UTF-8 bytes.  Word windows are
hashed with numpy: a polynomial prefix sum over the bytes gives the 64-bit hash
of any run of words in constant time, so a text costs time linear in its length
whatever the window width.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BLOCK_WORDS = 1 << 19


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = values + np.uint64((seed * 0xD1342543DE82EF95 + 0x632BE59BD9B4E019) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64), 7)
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, 1 << 16)
        steps = np.full(size, _BASE, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps)
        steps[1:] = _BASE_INVERSE
        _inverse_powers = np.cumprod(steps)
    return _powers, _inverse_powers


def window_hashes(words: list[bytes], width: int) -> np.ndarray:
    """64-bit hashes of all runs of ``width`` words, in order.

    Fewer words than ``width`` count as one run; no words give no hashes.  Long
    texts are hashed block by block, so memory stays bounded.
    """
    if not words:
        return np.empty(0, np.uint64)
    width = min(width, len(words))
    if len(words) > _BLOCK_WORDS + width:
        return np.concatenate([
            window_hashes(words[i : i + _BLOCK_WORDS + width - 1], width)
            for i in range(0, len(words) - width + 1, _BLOCK_WORDS)
        ])
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    powers, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=sums[1:])
    ends = np.flatnonzero(data == 32) + 1
    starts = np.concatenate(([0], ends[:-1]))[: len(ends) - width + 1]
    return mix((sums[ends[width - 1 :]] - sums[starts]) * inverse[starts])


def map_texts(
    docs: DataFrame,
    columns: list[str],
    each_batch: Callable[[list[pa.Array]], Iterator[dict] | dict],
    schema: str,
) -> DataFrame:
    """Run ``each_batch`` over Arrow batches of the given columns.

    It gets the columns' arrays and returns the output columns by name.
    """
    names = StructType.fromDDL(schema).names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = each_batch(batch.columns)
            yield pa.RecordBatch.from_arrays([pa.array(found[n]) if not isinstance(found[n], pa.Array) else found[n] for n in names], names)

    return docs.select(*columns).mapInArrow(run, schema)


def utf8(column: pa.Array) -> list[bytes | None]:
    """The texts' UTF-8 bytes; null stays null."""
    return column.cast(pa.binary() if column.type != pa.large_string() else pa.large_binary()).to_pylist()
