"""Near-duplicate documents by SuperMinHash signatures, banding and exact checks.

1. Every text becomes its set of word shingles, hashed to 64 bits, and a SuperMinHash
   signature: each shingle offers the slots of a random permutation one by one, with
   ranks that rise from slot to slot, and a text stops once no later rank can win.
2. Texts with equal sets form one class.  Classes that agree on a band of the
   signature are candidates.
3. Inside a bucket, every class is compared with one pivot: the class that shares most
   buckets with others, which is the text that the copies were made from.  A class that
   isn't close to the pivot can only be close to classes that differ from the pivot in
   the same shingles, so those meet again by sketches of the differences.  Each
   candidate link is confirmed on the full sets, and union-find forms the groups.
4. Classes of one bucket that are still in different groups are compared too, unless
   their differences from the pivot rule out a link (see ``_across``).  The groups are
   thus those that all pairs inside the buckets would give.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.buffers import (Stretches, byte_table, list_column, lower_table, mix, text_bytes, text_slices,
                                   word_spans)
from tidewater.llm.components import component_roots, save
from tidewater.llm.membership import rows_in
from tidewater.session import new_work_dir

SLOTS = 64
BAND_ROWS = 4
SKETCH = 32
_RANK = np.uint64(50)
_NOT_SPACE = byte_table(lambda b: b != 32 and not 9 <= b <= 13)
_LOWER = lower_table()


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts in a row, and their number per text.

    Words are runs without ASCII white space, lower-cased from A to Z.  A text of fewer
    than ``width`` words has one shingle, its whole sequence; one without words has none.
    """
    data, offsets = text_bytes(texts)
    starts, ends, words = word_spans(_NOT_SPACE[data], offsets)
    hashes = Stretches(_LOWER[data]).hashes(starts, ends)
    text_of = np.repeat(np.arange(len(words)), words)
    last = np.cumsum(words)
    shingles = np.zeros(len(hashes), np.uint64)
    for i in range(width):
        at = np.arange(len(hashes)) + i
        inside = at < last[text_of]
        part = np.where(inside, hashes[np.minimum(at, len(hashes) - 1)], np.uint64(0)) if len(hashes) else hashes
        shingles = mix(shingles * np.uint64(0x2545F4914F6CDD1D) + part)
    place = np.arange(len(hashes)) - (last - words)[text_of]
    whole = place <= np.maximum(words - width, 0)[text_of]
    shingles, text_of = shingles[whole], text_of[whole]
    order = np.lexsort((shingles, text_of))
    shingles, text_of = shingles[order], text_of[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text_of[1:] != text_of[:-1])
    return shingles[new], np.bincount(text_of[new], minlength=len(words))


def super_min_hash(shingles: np.ndarray, counts: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signature of each set, ``slots`` values a set; empty sets keep the highest value.

    In step j a shingle draws a fraction r and offers rank j + r to the next slot of its
    own random permutation.  A set is done when all its slots hold ranks below j.
    """
    best = np.full((len(counts), slots), np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(len(counts)), counts)
    state, places = shingles, None
    for step in range(slots):
        if step:
            more = (best.max(axis=1) >> _RANK >= step)[owner]
            if not more.any():
                break
            if places is None:
                first = (mix(state + np.uint64(1)) % np.uint64(slots)).astype(np.int64)[more]
                places = np.tile(np.arange(slots, dtype=np.uint8), (len(first), 1))
                places[np.arange(len(first)), first] = 0
                places[:, 0] = first
            elif not more.all():
                places = places[more]
            if not more.all():
                owner, state = owner[more], state[more]
        draw = mix(state + np.uint64(2 * step + 1))
        pick = step + (draw % np.uint64(slots - step)).astype(np.int64)
        if step:
            rows = np.arange(len(owner))
            slot = places[rows, pick]
            places[rows, pick] = places[:, step]
            places[:, step] = slot
        else:
            slot = pick
        rank = (np.uint64(step) << _RANK) | (mix(state + np.uint64(2 * step + 2)) >> np.uint64(64 - 50))
        np.minimum.at(best.reshape(-1), owner * slots + slot, rank)
    return best


def _signatures(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            shingles, counts = shingle_sets(part.column("text"), width)
            best = super_min_hash(shingles, counts)
            bands = np.zeros((len(counts), SLOTS // BAND_ROWS), np.uint64)
            for i in range(BAND_ROWS):
                bands = mix(bands * np.uint64(0x2545F4914F6CDD1D) + best[:, i::BAND_ROWS])
            bands = mix(bands + np.arange(bands.shape[1], dtype=np.uint64))
            sums = np.zeros((2, len(shingles) + 1), np.uint64)
            np.cumsum(mix(shingles), out=sums[0, 1:])
            np.cumsum(mix(shingles ^ np.uint64(0x5DEECE66D)), out=sums[1, 1:])
            at = np.concatenate([[0], np.cumsum(counts)])
            one, two = (row[at[1:]] - row[at[:-1]] for row in sums)
            yield pa.record_batch({
                "id": part.column("id"), "n": pa.array(counts.astype(np.int64)),
                "set_a": pa.array(one.view(np.int64)), "set_b": pa.array(two.view(np.int64)),
                "bands": list_column(bands.reshape(-1).view(np.int64), np.full(len(counts), bands.shape[1]))})
    return run


def _sets(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            shingles, counts = shingle_sets(part.column("text"), width)
            yield pa.record_batch({"id": part.column("id"), "shingles": list_column(shingles.view(np.int64), counts)})
    return run


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    Returns ``(id, n_shingles, component_id, kept)`` with one row per input row;
    ``component_id`` is the smallest id that links reach and ``kept`` marks that
    document.  Null and empty texts have no shingles and stand alone.  Repeated rows
    share their id's result.  A row without an id takes the group of an equal text that
    has one, or else stands alone with a null group, and is then kept.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "near-duplicates")
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    signed = save(spark, texts.mapInArrow(
        _signatures(width), "id bigint, n bigint, set_a bigint, set_b bigint, bands array<bigint>"), folder, "signed")

    classes = signed.where("n > 0 AND id IS NOT NULL").groupBy("set_a", "set_b", "n").agg(
        F.min("id").alias("class"), F.first("bands").alias("bands"))
    classes = save(spark, classes, folder, "classes")
    stars = save(spark, _stars(classes.select("class", F.explode("bands").alias("bucket"))), folder, "stars")

    members = stars.select(F.explode(F.array("pivot", "class")).alias("id")).distinct()
    sets = rows_in(texts, members, "id").mapInArrow(_sets(width), "id bigint, shingles array<bigint>")
    sets = save(spark, sets.dropDuplicates(["id"]), folder, "sets")
    checked = save(spark, _compare(stars, sets, percent, sketches=True), folder, "checked")
    apart = _stars(checked.select("class", F.explode("sketch").alias("bucket"), F.col("linked").alias("settled")))
    again = _compare(apart.join(checked.select("pivot", "class"), ["pivot", "class"], "left_anti"), sets, percent)
    links = checked.where("linked").select("pivot", "class").union(again.where("linked").select("pivot", "class"))

    roots = component_roots(links.toDF("a", "b"), f"{folder}/components")
    missing = _compare(save(spark, _across(checked, roots, percent), folder, "across"), sets, percent).where("linked")
    missing = save(spark, missing, folder, "missing")
    roots = component_roots(roots.union(missing.select("pivot", "class")).toDF("a", "b"), f"{folder}/all-components")
    grouped = classes.select("set_a", "set_b", "n", "class").join(
        roots, classes["class"] == roots.node, "left").select("set_a", "set_b", "n", F.coalesce("root", "class").alias("component_id"))
    found = signed.drop("bands").join(grouped, ["set_a", "set_b", "n"], "left")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))
    return found.select("id", F.col("n").alias("n_shingles"), component.alias("component_id"),
                        F.coalesce(F.col("id") == component, component.isNull()).alias("kept"))


def _stars(buckets: DataFrame) -> DataFrame:
    """Pairs of each class with the pivot of each of its buckets.

    ``buckets`` holds ``(class, bucket)`` and perhaps ``settled``; buckets of settled
    classes alone are left out.  The pivot is the class with the most company over all
    its buckets, the smaller id on a tie.
    """
    settled = F.min("settled") if "settled" in buckets.columns else F.lit(False)
    full = buckets.groupBy("bucket").agg(F.count("*").alias("company"), settled.alias("settled"))
    full = full.where("company > 1 AND NOT settled").drop("settled")
    shared = buckets.select("class", "bucket").join(full, "bucket")
    central = shared.groupBy("class").agg(F.sum("company").alias("company"))
    shared = shared.select("class", "bucket").join(central, "class")
    pivots = shared.groupBy("bucket").agg(F.max(F.struct("company", (-F.col("class")).alias("class"))).alias("top"))
    pairs = shared.join(pivots.select("bucket", (-F.col("top.class")).alias("pivot")), "bucket")
    return pairs.where("class <> pivot").select("pivot", "class").distinct()


def _compare(pairs: DataFrame, sets: DataFrame, percent: int, sketches: bool = False) -> DataFrame:
    """Confirm pairs on their full sets; with ``sketches``, add hashes of the shingles in which they differ."""
    left = sets.select(F.col("id").alias("pivot"), F.col("shingles").alias("p"))
    right = sets.select(F.col("id").alias("class"), F.col("shingles").alias("c"))
    both = pairs.join(right, "class").join(left, "pivot")
    common = F.size(F.array_intersect("p", "c")).cast("bigint")
    linked = 100 * common >= percent * (F.size("p") + F.size("c") - common)
    if not sketches:
        return both.select("pivot", "class", linked.alias("linked"))
    added, gone = (F.array_sort(F.transform(F.array_except(a, b), lambda shingle: F.xxhash64("pivot", shingle))) for a, b in ("cp", "pc"))
    both = both.select("pivot", "class", linked.alias("linked"), F.size("c").alias("n"), F.size("p").alias("m"), F.concat(added, gone).alias("keys"))
    most = F.floor(F.lit(100 - percent) * F.col("n") / max(percent, 1)) + 1
    shared = F.floor((F.size("keys") + F.lit((100 - percent) / (100 + percent)) * (F.col("m") - F.col("n"))) / 2 - 1e-6)
    few = F.least(most, F.size("keys") - shared).cast("int")
    return both.select("pivot", "class", "linked", F.slice(F.array_sort("keys"), 1, SKETCH).alias("sketch"), few.alias("few"),
                       "n", F.size("keys").alias("apart"),
                       F.slice("keys", 1, F.when(F.col("linked"), few).otherwise(most).cast("int")).alias("keys"))


def _across(checked: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """All pairs of classes that were compared with the same pivot, are in different groups and may be close.

    Let a and b be the sets of shingles in which two close classes of n and n' shingles
    differ from a pivot of m shingles.  a and b differ in at most (1 - p) / p * n
    shingles, p being the least overlap, so they share at least ``|a| - (1 - p) / p * n``.
    If b isn't close to the pivot, they share more than ``(|a| + (1 - p) / (1 + p) * (m - n)) / 2``.
    Sets that share s members meet in the first ``|a| - s + 1`` of any common order, so
    ``keys`` holds only those, the shingles that the pivot lacks first, since they are
    rare; the first ``few`` are enough where the other class isn't close to the pivot.

    Once both classes are known, a and b must share at least half of what ``|a| + |b|``
    exceeds ``(1 - p) / (1 + p) * (n + n')``.  At the first shingle they share, that many
    must be left in both, counting it; pairs for which no key leaves enough can't be close.
    """
    groups = roots.select(F.col("node").alias("class"), "root")
    rows = checked.join(groups, "class", "left").select(
        "class", "linked", F.coalesce("root", "class").alias("root"), "few", "n", "apart", F.posexplode("keys").alias("at", "key"))
    rows = rows.select("key", "class", "root", "linked", (F.col("at") < F.col("few")).alias("early"),
                       (F.col("apart") - F.col("at")).alias("left"),
                       (F.col("apart") - F.lit((100 - percent) / (100 + percent)) * F.col("n")).alias("excess"))
    largest = rows.groupBy("key", "root").agg(F.count("*").alias("size")).groupBy("key").agg(
        F.count("*").alias("groups"), F.max(F.struct("size", "root")).alias("top"))
    rows = rows.join(largest.where("groups > 1").select("key", F.col("top.root").alias("largest")), "key")
    others = rows.where("root <> largest").select("key", *[F.col(c).alias(f"other_{c}") for c in rows.columns if c not in ("key", "largest")])
    enough = 2 * F.least("left", "other_left") >= F.col("excess") + F.col("other_excess") - 1e-6
    pairs = rows.join(others, "key").where("root <> other_root AND (linked OR other_linked OR early AND other_early)").where(enough)
    return pairs.select(F.least("class", "other_class").alias("pivot"), F.greatest("class", "other_class").alias("class")).distinct()


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicates(docs, width=3, percent=85).withColumnRenamed("id", "doc_id")
