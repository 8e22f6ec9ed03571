"""A filter of bounded size for ids that may be in a table, to shrink one side before a join.

The filter is a bit map of at most 16 MB.  It lets through every id of the table and a
few others, which the join then drops; a table too large for it lets more through, so
results never depend on its size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.buffers import mix

MOST_BITS = 1 << 27


def bit_map(ids: DataFrame) -> Broadcast:
    """Spread a bit map of the only column of ``ids``, a bigint, to all tasks."""
    number = ids.count()
    bits = min(MOST_BITS, 1 << max(16, (16 * number).bit_length()))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = np.zeros(bits // 64, np.int64)
        for batch in batches:
            at = _places(batch.column(0).drop_null().to_numpy(), bits)
            np.bitwise_or.at(words, at >> 6, np.int64(1) << (at & 63))
        full = np.flatnonzero(words)
        yield pa.record_batch({"word": pa.array(full), "bits": pa.array(words[full])})

    found = ids.mapInArrow(run, "word bigint, bits bigint").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(bits // 64, np.int64)
    words[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return ids.sparkSession.sparkContext.broadcast(words)


def _places(ids: np.ndarray, bits: int) -> np.ndarray:
    return (mix(ids.astype(np.int64).view(np.uint64)) & np.uint64(bits - 1)).astype(np.int64)


def may_hold(words: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """True for every id that the bit map was made from, and for few others."""
    at = _places(ids, len(words) * 64)
    return (words[at >> 6] >> (at & 63)) & 1 == 1


def rows_in(df: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose bigint ``column`` is in ``ids``, without moving most of the others."""
    held = bit_map(ids)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(column)
            yield batch.filter(pa.array(may_hold(held.value, keys.fill_null(0).to_numpy()) & keys.is_valid().to_numpy(zero_copy_only=False)))

    return df.mapInArrow(run, df.schema).join(ids.toDF(column).hint("merge"), column, "left_semi")


def exact_members(ids: DataFrame, among: DataFrame) -> Broadcast:
    """Spread what tells exactly which ids of ``among`` are in ``ids``, so that their rows can stay where they are.

    Besides the bit map, these are the few ids that it lets through by mistake.
    """
    held = bit_map(ids.select(F.col(ids.columns[0]).cast("bigint").alias("id")))

    def passed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(0).drop_null()
            yield pa.record_batch({"id": found.filter(pa.array(may_hold(held.value, found.to_numpy())))})

    wrong = among.mapInArrow(passed, "id bigint").join(ids.toDF("id"), "id", "left_anti").distinct().toArrow()
    return ids.sparkSession.sparkContext.broadcast((held.value, np.sort(wrong.column("id").to_numpy())))


def is_member(members: tuple[np.ndarray, np.ndarray], ids: pa.Array) -> np.ndarray:
    """True for every id that is in the table; null never is."""
    words, wrong = members
    keys = ids.fill_null(0).to_numpy()
    return may_hold(words, keys) & ~np.isin(keys, wrong) & ids.is_valid().to_numpy(zero_copy_only=False)
