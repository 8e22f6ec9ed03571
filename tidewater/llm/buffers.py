"""Whole-text work on Arrow string columns with numpy, a few megabytes at a time.

A column of strings is one long byte buffer.  Words, n-grams and windows are then
positions in it, and a prefix sum gives the 64-bit hash of any stretch at once, so no
Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 5
_MASK = (1 << 64) - 1


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        offsets = text_bytes(batch.column(column))[1]
        begin = 0
        while begin < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[begin] + size, side="right")) - 1
            end = min(max(end, begin + 1), batch.num_rows)
            yield batch.slice(begin, end - begin)
            begin = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offsets that part them; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    raw = column.buffers()
    if len(column) == 0 or raw[1] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(raw[1], kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(raw[2], np.uint8) if raw[2] is not None and raw[2].size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    def row(base: int) -> np.ndarray:
        factors = np.full(length, base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)
    return row(_BASE), row(pow(_BASE, -1, 1 << 64))


_SYMBOLS = mix(np.arange(1, (1 << 18) + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


class Stretches:
    """Hashes of any stretch ``[start, end)`` of a sequence of symbols below 262,144."""

    def __init__(self, symbols: np.ndarray):
        room = 1 << max(int(len(symbols)).bit_length(), 20)
        self._up, self._down = _powers(room)
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(_SYMBOLS[symbols] * self._up[:len(symbols)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


def word_spans(is_word: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs where ``is_word`` holds, and the number of runs per text.

    A run never crosses from one text into the next.
    """
    n = len(is_word)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets) - 1, np.int64)
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before = np.empty(n, bool)
    before[0] = False
    before[1:] = is_word[:-1]
    starts = np.flatnonzero(is_word & (~before | edge[:-1]))
    after = np.empty(n, bool)
    after[-1] = False
    after[:-1] = is_word[1:]
    ends = np.flatnonzero(is_word & (~after | edge[1:])) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def byte_table(keep: Callable[[int], bool]) -> np.ndarray:
    """A look-up table over byte values."""
    return np.array([keep(b) for b in range(256)])


def lower_table() -> np.ndarray:
    """Byte table that lower-cases A to Z and keeps every other byte."""
    return np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def list_column(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """A list column from all values in order and the number of values per row."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), pa.array(values))


def add_text_columns(docs: DataFrame, fields: str, compute: Callable[[pa.Array], dict[str, pa.Array]],
                     text_column: str = "text", size: int = SLICE_BYTES) -> DataFrame:
    """Add columns that ``compute`` derives from slices of the text column, of about ``size`` bytes.

    ``fields`` is a DDL list of the new columns.  All other columns pass through; a column
    that has the name of a new one is replaced.
    """
    new = StructType.fromDDL(fields)
    taken = {f.name.lower() for f in new}
    kept = [f for f in docs.schema if f.name.lower() not in taken]
    source = "__text"
    while source in {f.name.lower() for f in docs.schema}:
        source += "_"
    inputs = docs.select(*[F.col(f"`{f.name}`") for f in kept], F.col(f"`{text_column}`").alias(source))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, source, size):
            made = compute(part.column(source))
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:-1], *[made[f.name] for f in new]], names=[*part.schema.names[:-1], *[f.name for f in new]])

    return inputs.mapInArrow(run, StructType([*kept, *new]))
