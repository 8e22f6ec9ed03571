"""Language of a text: known words first, then ever shorter character n-grams.

A word that the training texts hold scores by its log frequency in each language.  An
unknown word scores by those of its character n-grams that are known, of the greatest
length that has any.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.buffers import Stretches, add_text_columns, text_bytes, text_slices, word_spans

SAMPLE_ROWS = 20_000
"""About as many labelled texts as the model learns from, spread evenly by id."""
MIN_COUNT = 3
GRAMS = (5, 4, 3, 2, 1)
UNKNOWN = "und"


LAST_LETTER = 0x3FFFF
"""No letter lies beyond this code point."""


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point: is it a letter, and its lower-case form where that is one character."""
    chars = [chr(i) for i in range(LAST_LETTER + 1)]
    return np.array([c.isalpha() for c in chars]), np.array([ord(c.lower()) if len(c.lower()) == 1 else ord(c) for c in chars], np.uint32)


def letter_words(texts: pa.Array) -> tuple[Stretches, np.ndarray, np.ndarray, np.ndarray]:
    """Letter runs of all texts as stretches of lower-case code points."""
    letter, lower = _characters()
    data, offsets = text_bytes(texts)
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), "<u4")
    offsets = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    points = np.minimum(points, LAST_LETTER)
    starts, ends, counts = word_spans(letter[points], offsets)
    return Stretches(lower[points]), starts, ends, counts


def _grams(starts: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all character n-grams of the words, and the word that each belongs to."""
    counts = np.maximum(ends - starts - length + 1, 0)
    owner = np.repeat(np.arange(len(starts)), counts)
    first = np.cumsum(counts) - counts
    return starts[owner] + np.arange(len(owner)) - first[owner], owner


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies per language of words (level 0) and of n-grams of each length."""

    languages: tuple[str, ...]
    levels: dict[int, tuple[np.ndarray, np.ndarray]]

    def _known(self, level: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, scores = self.levels[level]
        if not len(keys):
            return np.zeros(len(hashes), bool), np.zeros((len(hashes), len(self.languages)), np.float32)
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        return keys[at] == hashes, scores[at]

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Summed log frequencies, one row a text and one column a language, and the number of words."""
        stretches, starts, ends, counts = letter_words(texts)
        hashes, first, word = np.unique(stretches.hashes(starts, ends), return_index=True, return_inverse=True)
        known, scores = self._known(0, hashes)
        scores = np.where(known[:, None], scores, 0).astype(np.float64)
        unseen = np.flatnonzero(~known)
        for length in GRAMS:
            at, owner = _grams(starts[first[unseen]], ends[first[unseen]], length)
            known, parts = self._known(length, stretches.hashes(at, at + length))
            owner, parts = owner[known], parts[known]
            found = np.bincount(owner, minlength=len(unseen))
            for k in range(len(self.languages)):
                scores[unseen, k] = np.bincount(owner, parts[:, k], minlength=len(unseen)) / np.maximum(found, 1)
            unseen = unseen[found == 0]
        sums = np.zeros((len(starts) + 1, len(self.languages)))
        np.cumsum(scores[word], axis=0, out=sums[1:])
        at = np.concatenate([[0], np.cumsum(counts)])
        return sums[at[1:]] - sums[at[:-1]], counts


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and n-grams per language in each slice."""
    for part in text_slices(batches):
        stretches, starts, ends, counts = letter_words(part.column("text"))
        codes = part.column("lang").dictionary_encode()
        language = np.repeat(codes.indices.to_numpy(zero_copy_only=False), counts)
        for level in (0, *GRAMS):
            if level:
                at, owner = _grams(starts, ends, level)
                hashes, of = stretches.hashes(at, at + level), language[owner]
            else:
                hashes, of = stretches.hashes(starts, ends), language
            for k, name in enumerate(codes.dictionary.to_pylist()):
                keys, number = np.unique(hashes[of == k], return_counts=True)
                yield pa.record_batch({"lang": pa.array([name] * len(keys), pa.string()), "level": pa.array(np.full(len(keys), level, np.int32)),
                                       "gram": pa.array(keys.view(np.int64)), "n": pa.array(number.astype(np.int64))})


def learn_languages(docs: DataFrame, sample_rows: int = SAMPLE_ROWS, id_column: str = "doc_id", text_column: str = "text",
                    lang_column: str = "lang") -> LanguageModel:
    """Learn from whole texts with a language, of about ``sample_rows`` documents at most.

    Rows whose text or language is null teach nothing.  Words and n-grams seen fewer than
    three times are left out, so the model's size is bounded by the sample.
    """
    labelled = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(lang_column).cast("string").alias("lang"))
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    every = -(-labelled.count() // sample_rows) or 1
    sample = labelled.where(F.pmod(F.xxhash64("id"), F.lit(every)) == 0)
    counts = sample.mapInArrow(_count, "lang string, level int, gram bigint, n bigint").groupBy("level", "gram", "lang").agg(F.sum("n").alias("n"))
    table = counts.where(F.col("n") >= MIN_COUNT).toArrow()
    languages = tuple(sorted(set(table.column("lang").to_pylist())))
    language = np.searchsorted(np.array(languages), np.array(table.column("lang").to_pylist())) if languages else np.zeros(0, int)
    level, gram, n = (table.column(c).to_numpy() for c in ("level", "gram", "n"))
    levels = {}
    for k in (0, *GRAMS):
        here = level == k
        keys, at = np.unique(gram[here].view(np.uint64), return_inverse=True)
        table_k = np.full((len(keys), len(languages)), 0.5)
        np.add.at(table_k, (at, language[here]), n[here])
        levels[k] = keys, np.log(table_k / table_k.sum(axis=0)).astype(np.float32)
    return LanguageModel(languages, levels)


def identify_language(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) to every row.

    A null text, or one without a letter, gets ``und`` and score 0.  Ties go to the
    language that sorts first.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        model = held.value
        scores, words = model.score(texts)
        if not model.languages:
            return {"lang_pred": pa.array([UNKNOWN] * len(texts)), "lang_score": pa.array(np.zeros(len(texts)))}
        scores = scores / np.sqrt(np.maximum(words, 1))[:, None]
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        names = np.array([*model.languages, UNKNOWN], object)
        return {"lang_pred": pa.array(names[np.where(words > 0, odds.argmax(axis=1), -1)], pa.string()),
                "lang_score": pa.array(np.where(words > 0, 1 / odds.sum(axis=1), 0.0))}

    return add_text_columns(docs, "lang_pred string, lang_score double", compute, text_column)


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document; a fifth of the ids is held out of training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = learn_languages(docs.where(~held_out))
    found = identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
