"""Text quality by perplexity under an interpolated modified Kneser-Ney model of word pairs.

The model predicts each word, and the end of a text, from the word before.  Word pairs are
counted over all trusted text.  What single words contribute, and the pairs that most texts
share, are small tables that every task holds; documents meet the counts of all other pairs
in a join.  A document passes if its perplexity is within what trusted text of its language
reaches.

A trusted text would find all its own pairs in the model.  So that its perplexity compares
with that of other texts, pairs that no other trusted text has count as unseen for it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.llm.buffers import Stretches, byte_table, list_column, lower_table, text_bytes, text_slices
from tidewater.llm.components import save
from tidewater.llm.membership import bit_map, exact_members, is_member, may_hold
from tidewater.session import new_work_dir

WORDS = 1 << 18
HELD_PAIRS = 1 << 21
QUANTILE = 0.99
EDGE, UNKNOWN, FIRST_WORD = 0, 1, 2
WORD_BITS = 20

_LOWER = lower_table()
_KIND = byte_table(lambda b: b > 32 and b != 127).astype(np.int8) + byte_table(lambda b: b >= 128 or chr(b).isalnum())


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the number of words per text.

    A word is a run of letters and digits or a run of other signs, in lower case.  Each
    character from U+3000 on begins a word, since its scripts put no spaces between words.
    """
    data, offsets = text_bytes(texts)
    kind = _KIND[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = (kind[1:] != kind[:-1]) | (data[1:] >= 0xE3)
    edge[offsets] = True
    starts = np.flatnonzero(edge[:-1] & (kind > 0))
    ends = np.flatnonzero(edge[1:] & (kind > 0)) + 1
    return Stretches(_LOWER[data]).hashes(starts, ends).view(np.int64), np.diff(np.searchsorted(starts, offsets))


def _pairs(texts: pa.Array, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code of each word with the one before it, and the number of pairs per text; texts begin and end with an edge."""
    hashes, counts = _words(texts)
    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    line = np.insert(np.where(words[at] == hashes, at + FIRST_WORD, UNKNOWN), np.concatenate([[0], np.cumsum(counts)]), EDGE)
    return line[:-1] << WORD_BITS | line[1:], counts + 1


def _least_kept(values: np.ndarray, numbers: np.ndarray, most: int) -> int:
    """The smallest value from which on at most ``most`` entries remain; ``numbers`` has how many have each value."""
    order = np.argsort(-values)
    kept = values[order][np.cumsum(numbers[order]) <= most]
    return int(kept[-1]) if len(kept) else int(values.max(initial=0)) + 1


Slices = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def learn_words(docs: DataFrame, folder: str, most: int = WORDS, slices: Slices = text_slices) -> tuple[np.ndarray, int]:
    """Sorted hashes of the most frequent words of all texts, and how many other words there are.

    ``slices`` cuts record batches and may leave out texts.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words, n = np.unique(_words(part.column("text"))[0], return_counts=True)
            yield pa.record_batch({"word": pa.array(words), "n": pa.array(n)})

    counts = save(docs.sparkSession, docs.mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")), folder, "words")
    spread = counts.groupBy("n").count().toArrow()
    least = _least_kept(spread.column("n").to_numpy(), spread.column("count").to_numpy(), most)
    words = np.sort(counts.where(F.col("n") >= least).select("word").toArrow().column("word").to_numpy())
    return (words if len(words) else np.zeros(1, np.int64)), int(spread.column("count").to_numpy().sum()) - len(words)


def count_pairs(docs: DataFrame, words: np.ndarray, slices: Slices = text_slices) -> DataFrame:
    """``pair``, ``n`` and ``texts`` of all texts; ``texts`` is 1 if a single text has the pair, else more."""
    held = docs.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            pairs, counts = _pairs(part.column("text"), held.value)
            order = np.argsort(pairs, kind="stable")
            pairs, text = pairs[order], np.repeat(np.arange(len(counts)), counts)[order]
            first = np.flatnonzero(np.diff(pairs, prepend=-1))
            last = np.append(first[1:], len(pairs)) - 1
            yield pa.record_batch({"pair": pa.array(pairs[first]), "n": pa.array(last - first + 1), "texts": pa.array(1 + (text[first] != text[last]))})

    return docs.mapInArrow(count, "pair bigint, n bigint, texts bigint").groupBy("pair").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Change a setting of the session for a while."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _persist_by_key(counts: DataFrame) -> DataFrame:
    """Keep grouped rows in the partitions of their keys, so that a join by key doesn't move them again."""
    with _setting(counts.sparkSession, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "false"):
        return counts.persist()


def discounts(numbers: np.ndarray) -> np.ndarray:
    """What counts of none, one, two and more give up, from how many counts are 1, 2, 3 and 4."""
    ones, twos, threes, fours = np.maximum(numbers, 1)
    base = ones / (ones + 2 * twos)
    return np.clip([0, 1 - 2 * base * twos / ones, 2 - 3 * base * threes / twos, 3 - 4 * base * fours / threes], 0, [0, 0.95, 1.95, 2.95])


@dataclass
class PairModel:
    """What the probability of a pair takes from its words: by id, ``total`` and ``spare`` of the first, ``chance`` of the second.

    Words outside the vocabulary are counted as one, whose probability they share evenly.
    """

    words: np.ndarray
    others: int
    cut: np.ndarray
    total: np.ndarray
    spare: np.ndarray
    chance: np.ndarray

    def log_chance(self, pairs: np.ndarray, n: np.ndarray | int = 0) -> np.ndarray:
        """Log probability of the second word after the first, for pairs that were counted ``n`` times."""
        first, second = pairs >> WORD_BITS, pairs & ((1 << WORD_BITS) - 1)
        chance = (n - self.cut[np.minimum(n, 3)]) / self.total[first] + self.spare[first] * self.chance[second]
        return np.log(np.where(second == UNKNOWN, chance / max(self.others, 1), chance))


def smooth(pairs: DataFrame, words: np.ndarray, others: int, numbers: np.ndarray) -> PairModel:
    """Interpolated modified Kneser-Ney: what discounts free goes to words by how many different words they follow."""
    size = len(words) + FIRST_WORD
    names = ("total", "ones", "twos", "more", "before")

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((5, size), np.int64)
        for batch in batches:
            pair, n = batch.column("pair").to_numpy(), batch.column("n").to_numpy()
            first = pair >> WORD_BITS
            sums[0] += np.bincount(first, n, size).astype(np.int64)
            for k in (1, 2, 3):
                sums[k] += np.bincount(first[np.minimum(n, 3) == k], minlength=size)
            sums[4] += np.bincount(pair & ((1 << WORD_BITS) - 1), minlength=size)
        used = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch({"word": pa.array(used), **{name: pa.array(row[used]) for name, row in zip(names, sums, strict=True)}})

    found = pairs.select("pair", "n").mapInArrow(add_up, "word bigint, " + ", ".join(f"{name} bigint" for name in names)) \
        .groupBy("word").agg(*[F.sum(name).alias(name) for name in names]).toArrow()
    sums = np.zeros((5, size))
    sums[:, found.column("word").to_numpy()] = [found.column(name).to_numpy() for name in names]
    total, before = np.maximum(sums[0], 1), sums[4].astype(np.int64)
    cut, lower = discounts(numbers), discounts(np.bincount(np.minimum(before, 5), minlength=6)[1:5])
    taken = lower[np.minimum(before, 3)]
    kinds = max(before.sum(), 1)
    chance = (before - taken) / kinds + (taken.sum() / kinds if before.any() else 1) / size
    return PairModel(words, others, cut, total, np.where(sums[0] > 0, cut[1:] @ sums[1:4] / total, 1), chance)


def score_texts(docs: DataFrame, trusted_ids: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                most_words: int = WORDS, most_held: int = HELD_PAIRS) -> DataFrame:
    """Replace the text by ``perplexity`` per word and ``trusted``; the perplexity of null and empty texts is null.

    ``most_words`` bounds the vocabulary.  ``most_held`` says how many pairs every task
    holds; it changes no result, since a join finds the others.
    """
    # Each step's shuffle files go when the step ends, not when the driver next collects garbage.
    with _setting(docs.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        return _score_texts(docs, trusted_ids, id_column, text_column, most_words, most_held)


def _score_texts(docs: DataFrame, trusted_ids: DataFrame, id_column: str, text_column: str, most_words: int, most_held: int) -> DataFrame:
    spark = docs.sparkSession
    folder, context = new_work_dir(spark, "quality"), spark.sparkContext
    named = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    members = exact_members(trusted_ids, named.select("id"))

    def trusted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return text_slices(batch.filter(pa.array(is_member(members.value, batch.column("id")))) for batch in batches)

    named = named.where("text <> ''")
    words, others = learn_words(named, folder, most_words, trusted)
    pairs = _persist_by_key(count_pairs(named, words, trusted))
    try:
        spread = pairs.groupBy(F.least("n", F.lit(5)).alias("n"), "texts").count().toArrow()
        n, texts, number = (spread.column(name).to_numpy() for name in ("n", "texts", "count"))
        # Tasks of more rows each send fewer partial sums.
        joined = pairs.coalesce(max(context.defaultParallelism, pairs.rdd.getNumPartitions() // 16))
        model = smooth(joined, words, others, np.bincount(n, number, 6)[1:5])
        least = max(_least_kept(texts, number, most_held), 2)
        often = pairs.where(F.col("texts") >= least).select("pair", "n").toArrow().sort_by("pair")
        often_pairs, often_n = often.column("pair").to_numpy(), often.column("n").to_numpy()
        gains = (model.log_chance(often_pairs, often_n) - model.log_chance(often_pairs)).astype(np.float32)
        often_held = context.broadcast((np.append(often_pairs, 1 << 62), np.append(gains, np.float32(0))))
        shared, single = (bit_map(joined.where(which).select("pair")) for which in (f"texts > 1 AND texts < {least}", "texts = 1"))
        held = context.broadcast(model)
        kept = [f for f in docs.schema if f.name.lower() != text_column.lower()]

        def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in text_slices(batches, "__text"):
                found, counts = _pairs(part.column("__text"), held.value.words)
                trust = is_member(members.value, part.column("__id"))
                at = np.searchsorted(often_held.value[0], found)
                known = often_held.value[0][at] == found
                sums = np.concatenate([[0], np.cumsum(held.value.log_chance(found) + np.where(known, often_held.value[1][at], 0))])
                ends = np.concatenate([[0], np.cumsum(counts)])
                rare = ~known & (may_hold(shared.value, found) | may_hold(single.value, found) & ~np.repeat(trust, counts))
                number = np.diff(np.concatenate([[0], np.cumsum(rare)])[ends])
                counts = np.where(np.diff(text_bytes(part.column("__text"))[1]) > 0, counts, 0)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-2], pa.array(trust), pa.array(counts), pa.array(np.diff(sums[ends])), list_column(found[rare], number)],
                    names=[*part.schema.names[:-2], "trusted", "__n", "__sum", "__rare"])

        inputs = docs.select(*[F.col(f"`{f.name}`") for f in kept], F.col(f"`{id_column}`").cast("bigint").alias("__id"), F.col(f"`{text_column}`").alias("__text"))
        new = StructType.fromDDL("trusted boolean, __n bigint, __sum double, __rare array<bigint>")
        rows = save(spark, inputs.mapInArrow(look_up, StructType([*kept, *new])).withColumn("__row", F.monotonically_increasing_id()), folder, "rows")
        for table in (often_held, shared, single):
            table.destroy()

        def gain(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pair, n = batch.column("pair").to_numpy(), batch.column("n").to_numpy()
                yield pa.record_batch({"__row": batch.column("__row"), "gain": pa.array(held.value.log_chance(pair, n) - held.value.log_chance(pair))})

        asked = rows.select(F.when(F.col("trusted"), -1 - F.col("__row")).otherwise(F.col("__row")).alias("__row"), F.explode("__rare").alias("pair"))
        gained = asked.join(pairs, "pair").where("texts > 1 OR __row >= 0").select("__row", "pair", "n").mapInArrow(gain, "__row bigint, gain double") \
            .groupBy(F.when(F.col("__row") < 0, -1 - F.col("__row")).otherwise(F.col("__row")).alias("__row")).agg(F.sum("gain").alias("__gain"))
        total = F.col("__sum") + F.coalesce("__gain", F.lit(0.0))
        scored = rows.drop("__rare").join(gained, "__row", "left").withColumn("perplexity", F.when(F.col("__n") > 0, F.exp(-total / F.col("__n"))))
        return save(spark, scored.drop("__row", "__n", "__sum", "__gain"), folder, "scored")
    finally:
        pairs.unpersist()


def judge_quality(docs: DataFrame, trusted_ids: DataFrame, quantile: float = QUANTILE, id_column: str = "doc_id",
                  text_column: str = "text", lang_column: str = "lang", **sizes: int) -> DataFrame:
    """Every row with ``perplexity``, ``trusted``, ``threshold`` and ``good`` in place of its text.

    The threshold of a language is the given quantile of its trusted texts' perplexity.
    Languages without trusted text, and null, take that of all trusted texts.  Null and
    empty texts aren't good; without any trusted text, every other text is.  ``sizes`` are
    the bounds that ``score_texts`` takes.
    """
    scored = score_texts(docs, trusted_ids, id_column, text_column, **sizes)
    limits = scored.where("trusted").select(F.col(lang_column).alias("lang"), "perplexity").rollup("lang").agg(
        F.percentile_approx("perplexity", quantile, 1000).alias("threshold"), F.grouping("lang").alias("all"))
    limits = {None if r["all"] else r["lang"]: r["threshold"] for r in limits.where("all = 1 OR lang IS NOT NULL").collect()}
    overall = F.lit(limits.pop(None, None)).cast("double")
    threshold = F.coalesce(*[F.when(F.col(lang_column) == lang, F.lit(value)) for lang, value in sorted(limits.items())], overall)
    return scored.withColumn("threshold", threshold).withColumn(
        "good", F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document against the texts that labels call good."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    return judge_quality(docs, labels.where("quality = 1").select("doc_id")).select("doc_id", "lang", "perplexity", "threshold", F.col("good").alias("kept"))
