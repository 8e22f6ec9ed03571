"""Passages that repeat across documents, found by a depth-limited radix sort of suffixes.

Two suffixes that agree on their first 50 bytes are a repeated window, so suffixes are
ordered no deeper than that, by three digits, most significant first:

1. the anchor, the 20 bytes of the window with the lowest hash.  Neighbouring windows
   share their anchor, so one record stands for a run of about 16 suffixes;
2. the whole run of windows around the anchor;
3. the single window.

After each digit, groups within one document are dropped and groups that agree on a
whole run are settled; only runs that share their anchor but differ elsewhere go on to
the third digit.  A task keeps the lowest document of every group that it sees and
settles the others at once, so a passage that a third of all documents hold sends one
record per task, not one per document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.buffers import Stretches, list_column, mix, text_bytes, text_slices
from tidewater.llm.components import save
from tidewater.llm.membership import rows_in
from tidewater.session import new_work_dir

WINDOW = 50
ANCHOR = 20
FLUSH = 1_000_000
PARTITION_BYTES = 32 << 20
"""Text whose anchors one task of the exchange takes."""

_RECORD = np.dtype([("key", "<u8"), ("run", "<u4"), ("doc", "<i8"), ("begin", "<u4"), ("more", "<u1")])
_KEY = np.uint64(0xFFFFFFFFFFFF0000)
"""Bits of a hash that a record keeps as its key; with the run's 32 bits, 80 tell groups apart."""
_PACKED = "part int, found boolean, records binary"
"""Records of one partition of keys, or, once ``found``, of one partition of documents."""
_RUNS = "doc bigint, begins array<bigint>, ends array<bigint>, open array<boolean>"


def _anchors(data: np.ndarray, offsets: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """One record per document and distinct run of windows that share an anchor."""
    inside = np.zeros(len(data) + 1, np.int32)
    long = offsets[1:] - offsets[:-1] >= WINDOW
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - WINDOW + 1, -1)
    if not long.any():
        return np.zeros(0, _RECORD)
    valid = np.cumsum(inside)[:len(data) - WINDOW + 1] > 0
    stretches = Stretches(data)
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = stretches.hashes(at, at + ANCHOR)
    low = (hashes & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    width = 1
    while width * 2 <= WINDOW - ANCHOR + 1:
        low, width = np.minimum(low[:-width], low[width:]), width * 2
    rest = WINDOW - ANCHOR + 1 - width
    low = np.minimum(low[:len(low) - rest], low[rest:]) if rest else low
    anchor = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = valid.copy()
    new[1:] &= (anchor[1:] != anchor[:-1]) | ~valid[:-1]
    begin = np.flatnonzero(new)
    last = valid.copy()
    last[:-1] &= (anchor[1:] != anchor[:-1]) | ~valid[1:]
    end = np.flatnonzero(last)
    owner = np.searchsorted(offsets, begin, side="right") - 1
    out = np.empty(len(begin), _RECORD)
    out["key"], out["run"] = hashes[anchor[begin]] & _KEY, stretches.hashes(begin, end + WINDOW) >> np.uint64(32)
    out["doc"], out["begin"], out["more"] = docs[owner], begin - offsets[owner], end - begin
    return out


def _settle(records: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order records by key and run; which open a group's lowest document, and which repeat a lower one.

    Returns places in ``records``.  Those that repeat one of their own document are dropped.
    """
    order = np.argsort(records["key"])
    key = records["key"][order]
    tied = np.zeros(len(key) + 1, bool)
    tied[1:-1] = key[1:] == key[:-1]
    some = np.flatnonzero(tied[1:] | tied[:-1])
    part = records[order[some]]
    order[some] = order[some][np.lexsort((part["doc"], part["run"], part["key"]))]
    part = records[order[some]]
    same, twice = np.zeros(len(key), bool), np.zeros(len(key), bool)
    equal = (part["key"][1:] == part["key"][:-1]) & (part["run"][1:] == part["run"][:-1])
    same[some[1:]] = equal
    twice[some[1:]] = equal & (part["doc"][1:] == part["doc"][:-1])
    return order[~twice], ~same[~twice], same[~twice]


def _planes(records: np.ndarray) -> bytes:
    """Records with equal bytes of all side by side, which compresses well."""
    return records.view(np.uint8).reshape(len(records), _RECORD.itemsize).T.tobytes()


def _pack(records: np.ndarray, part: np.ndarray, found: bool) -> pa.RecordBatch:
    """Group records by partition, in their present order."""
    order = np.sort(part.astype(np.uint64) << np.uint64(32) | np.arange(len(part), dtype=np.uint64))
    numbers, first = np.unique((order >> np.uint64(32)).astype(np.int32), return_index=True)
    records = records[order & np.uint64(0xFFFFFFFF)]
    packed = [_planes(x) for x in np.split(records, first[1:])] if len(records) else []
    return pa.record_batch({"part": pa.array(numbers), "found": pa.array([found] * len(packed), pa.bool_()), "records": pa.array(packed, pa.binary())})


def _unpack(packed: list[bytes]) -> np.ndarray:
    return np.concatenate([np.frombuffer(x, np.uint8).reshape(_RECORD.itemsize, -1).T.copy().view(_RECORD)[:, 0] for x in packed])


def _found(records: np.ndarray, undecided: np.ndarray | bool, parts: int) -> pa.RecordBatch:
    """Runs to remove or, where ``undecided``, to look at once more, on the way to their documents."""
    records = records.copy()
    records["key"], records["run"] = 0, undecided
    return _pack(records, records["doc"] % parts, True)


def _deal(records: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """Settle what one task can, and send the rest where its keys meet."""
    order, lowest, repeated = _settle(records)
    yield _found(records[order[repeated]], False, parts)
    records = records[np.sort(order[lowest])]
    yield _pack(records, (records["key"] >> np.uint64(16)) % np.uint64(parts), False)


def _gather(make: Callable[[pa.RecordBatch], np.ndarray], parts: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, number = [], 0
        for part in text_slices(batches):
            held.append(make(part))
            number += len(held[-1])
            if number >= FLUSH:
                yield from _deal(np.concatenate(held), parts)
                held, number = [], 0
        if number:
            yield from _deal(np.concatenate(held), parts)
    return run


def _meet(parts: int, last_digit: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = defaultdict(list)
        for batch in batches:
            yield batch.filter(batch.column("found"))
            batch = batch.filter(pa.compute.invert(batch.column("found")))
            for part, packed in zip(batch.column("part").to_pylist(), batch.column("records").to_pylist(), strict=True):
                held[part].append(packed)
        while held:
            records = _unpack(held.popitem()[1])
            order, lowest, repeated = _settle(records)
            records = records[order]
            if last_digit:
                yield _found(records[repeated], False, parts)
                continue
            group = np.concatenate([[True], records["key"][1:] != records["key"][:-1]]).cumsum() - 1
            undecided = lowest & (np.bincount(group, lowest)[group] > 1)
            known = repeated | undecided
            yield _found(records[known], undecided[known], parts)
    return run


def _by_document(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All runs found in each document."""
    held = defaultdict(list)
    for batch in batches:
        for part, packed in zip(batch.column("part").to_pylist(), batch.column("records").to_pylist(), strict=True):
            held[part].append(packed)
    while held:
        records = _unpack(held.popitem()[1])
        records = records[np.argsort(records["doc"], kind="stable")]
        docs, counts = np.unique(records["doc"], return_counts=True)
        begin = records["begin"].astype(np.int64)
        yield pa.record_batch({"doc": pa.array(docs), "begins": list_column(begin, counts), "ends": list_column(begin + records["more"], counts),
                               "open": list_column(records["run"] > 0, counts)})


def _exchange(records: DataFrame, parts: int, last_digit: bool) -> DataFrame:
    """Bring equal keys together, then the runs found to their documents."""
    met = records.repartition(parts, "part").mapInArrow(_meet(parts, last_digit), _PACKED)
    return met.repartition(parts, "part").mapInArrow(_by_document, _RUNS)


def _run_anchors(part: pa.RecordBatch) -> np.ndarray:
    return _anchors(*text_bytes(part.column("text")), part.column("doc").to_numpy())


def _open_windows(part: pa.RecordBatch) -> np.ndarray:
    """A record for every single window of the runs that are still open."""
    data, offsets = text_bytes(part.column("text"))
    runs = part.column("begins").value_lengths().to_numpy()
    begins, ends = (part.column(c).flatten().to_numpy() for c in ("begins", "ends"))
    owner = np.repeat(np.arange(len(runs)), runs)
    width = ends - begins + 1
    at = np.repeat(begins - np.cumsum(width) + width, width) + np.arange(width.sum())
    owner = np.repeat(owner, width)
    hashes = Stretches(data).hashes(offsets[owner] + at, offsets[owner] + at + WINDOW)
    out = np.zeros(len(at), _RECORD)
    out["key"], out["run"] = hashes & _KEY, mix(hashes) >> np.uint64(32)
    out["doc"], out["begin"] = part.column("doc").to_numpy()[owner], at
    return out


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the repeated windows, wherever the document holds them."""
    for part in text_slices(batches):
        data, offsets = text_bytes(part.column("text"))
        out = {"n_bytes": np.diff(offsets), "n_removed": [], "n_spans": [], "kept_sha256": [], "spans": []}
        for row, (begins, ends) in enumerate(zip(part.column("begins").to_pylist(), part.column("ends").to_pylist(), strict=True)):
            text = data[offsets[row]:offsets[row + 1]]
            spans = np.zeros((0, 2), np.int64)
            if begins:
                stretches, at = Stretches(text), np.arange(len(text) - WINDOW + 1)
                hashes = stretches.hashes(at, at + WINDOW)
                begins, ends = np.array(begins), np.array(ends)
                edge = np.bincount(begins, minlength=len(at) + 1) - np.bincount(ends + 1, minlength=len(at) + 1)
                gone = np.isin(hashes, hashes[np.cumsum(edge)[:len(at)] > 0])
                edge = np.zeros(len(text) + 1, np.int64)
                edge[:len(at)] += gone
                edge[WINDOW:] -= gone
                covered = np.concatenate([[False], np.cumsum(edge)[:-1] > 0, [False]])
                spans = np.flatnonzero(covered[1:] != covered[:-1]).reshape(-1, 2)
                text = text[~covered[1:-1]]
            out["n_removed"].append(int((spans[:, 1] - spans[:, 0]).sum()))
            out["n_spans"].append(len(spans))
            out["kept_sha256"].append(sha256(text).hexdigest())
            out["spans"].append([{"begin": b, "end": e} for b, e in spans.tolist()])
        place = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), *[pa.array(v, place if k == "spans" else None) for k, v in out.items()]], names=["id", *out])


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Byte ranges of each document that repeat a 50-byte string of a document with a smaller id.

    Returns ``(id, n_bytes, n_removed, n_spans, kept_sha256, spans)`` for every input row;
    ``spans`` are the maximal ranges to remove and ``kept_sha256`` digests what stays.  Null
    and empty texts hold nothing.  Rows without an id are left whole and teach nothing;
    rows that share an id count as one document, and each loses what repeats.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "repeats")
    texts = docs.select(F.col(id_column).cast("bigint").alias("doc"), F.col(text_column).alias("text"))
    known = texts.where("doc IS NOT NULL AND text IS NOT NULL")
    size = known.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    parts = max(size // PARTITION_BYTES, int(spark.conf.get("spark.sql.shuffle.partitions")))
    runs = save(spark, _exchange(known.mapInArrow(_gather(_run_anchors, parts), _PACKED), parts, False), folder, "runs")

    look = F.arrays_zip("begins", "ends", "open")
    undecided = runs.select("doc", F.filter(look, lambda x: x["open"]).alias("x")).where(F.size("x") > 0)
    undecided = undecided.select("doc", F.col("x.begins").alias("begins"), F.col("x.ends").alias("ends"))
    windows = rows_in(known, undecided.select("doc"), "doc").join(undecided, "doc").mapInArrow(_gather(_open_windows, parts), _PACKED)
    settled = runs.select("doc", F.filter(look, lambda x: ~x["open"]).alias("x")).select(
        "doc", F.col("x.begins").alias("begins"), F.col("x.ends").alias("ends"))
    marks = settled.union(_exchange(windows, parts, True).select("doc", "begins", "ends"))
    marks = marks.groupBy("doc").agg(*[F.flatten(F.collect_list(c)).alias(c) for c in ("begins", "ends")])
    return texts.withColumnRenamed("doc", "id").join(marks.withColumnRenamed("doc", "id"), "id", "left").mapInArrow(
        _cut, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, spans array<struct<begin: bigint, end: bigint>>")


def unique_document_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document keeps once passages of earlier documents are removed."""
    found = repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept_sha256")
