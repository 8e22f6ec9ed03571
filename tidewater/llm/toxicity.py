"""Toxic texts by a support vector machine over a gapped subsequence kernel.

The kernel compares two words by the letter triples that they share in order, gaps
allowed at a price, so ``idxiot`` or ``i-d-i-o-t`` stays close to the insult it hides.
Landmark words (Nystroem's method) turn the kernel into a few features, and a linear
machine is trained on them.  Its decision is a weighted sum of kernel values, and each of
those a sum over triples, so all landmarks fold into one weight per triple: scoring a
text costs a few table look-ups a letter, and a text is as toxic as its worst word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.buffers import add_text_columns, text_bytes, text_slices, word_spans

SAMPLE_ROWS = 20_000
"""About as many labelled texts as the machine is trained on, spread evenly by id."""
MIN_TEXTS = 5
OTHER_WORDS = 40_000
"""Words of other texts that the machine learns to let pass, most frequent first."""
SUSPECTS = 2000
PURITY = 0.8
"""At least this share of the texts with an insult are toxic."""
EXCESS = 6.0
"""By how many standard deviations an insult prefers toxic texts; rarer words do so by chance."""
LANDMARKS = 150
"""Landmarks from insults, from other words, and added in each round."""
ROUNDS = 3
BLOCK = 1000
"""Words whose features are in memory at once."""
DECAY = 0.6
REACH = 5
MARGIN = 0.4
"""Decision value that scores 0.7; trained insults lie at 1 and other words at -1."""
_SIZE = 43
_STEPS = [(i, j) for j in range(2, REACH + 1) for i in range(1, j)]
_CODES = np.array([b - 96 if 97 <= b <= 122 else b - 64 if 65 <= b <= 90 else 27 + b % 16 if 128 <= b < 192 else 0 for b in range(256)], np.int32)
"""Letters A to Z in either case; another letter counts by the last bits of its later bytes, which its case leaves alone."""
_SPACE = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])


def _letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Letter codes of all texts without punctuation or digits, and the words that white space leaves."""
    data, offsets = text_bytes(texts)
    kept = _SPACE[data] | (_CODES[data] > 0)
    offsets = np.concatenate([[0], np.cumsum(kept)])[offsets]
    codes = _CODES[data[kept]]
    return codes, *word_spans(codes > 0, offsets)


def _triples(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each gap pattern: where its triples begin, their codes, and their weight."""
    last = np.zeros(len(codes), np.int32)
    last[starts] = ends - np.concatenate([[0], ends[:-1]])
    last = np.cumsum(last)
    for i, j in _STEPS:
        at = np.flatnonzero((codes[:-j] > 0) & (np.arange(len(codes) - j) + j < last[:-j])) if len(codes) > j else np.zeros(0, int)
        yield at, (codes[at] * _SIZE + codes[at + i]) * _SIZE + codes[at + j], DECAY ** (j + 1)


def _norms(lengths: np.ndarray) -> np.ndarray:
    """Square root of the summed squared weights of a word's triples, by its length."""
    squares = sum(np.maximum(lengths - j, 0) * DECAY ** (2 * j + 2) for _, j in _STEPS)
    return np.sqrt(np.maximum(squares, 1e-9))


@dataclass(frozen=True)
class ToxicityModel:
    """One weight per letter triple, and what to add."""

    weights: np.ndarray
    bias: float

    def score_words(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(codes) + 1)
        for at, triple, weight in _triples(codes, starts, ends):
            sums[at + 1] += weight * self.weights[triple]
        np.cumsum(sums, out=sums)
        return (sums[ends] - sums[starts]) / _norms(ends - starts) + self.bias

    def score(self, texts: pa.Array) -> np.ndarray:
        """Between 0 and 1; a text without words scores 0."""
        codes, starts, ends, counts = _letters(texts)
        worst = np.full(len(counts), -np.inf)
        if len(starts):
            full = np.flatnonzero(counts)
            worst[full] = np.maximum.reduceat(self.score_words(codes, starts, ends), (np.cumsum(counts) - counts)[full])
        return 1 / (1 + np.exp(-np.clip(6 * (worst - MARGIN) + np.log(0.7 / 0.3), -50, 50)))


def _known_triples(words: list[str]) -> np.ndarray:
    """All triples of the words, sorted."""
    codes, starts, ends, _ = _letters(pa.array(words, pa.string()))
    return np.unique(np.concatenate([triple for _, triple, _ in _triples(codes, starts, ends)]))


def _features(words: list[str], known: np.ndarray) -> np.ndarray:
    """Normalised weights of the known triples in each word, one row a word."""
    codes, starts, ends, _ = _letters(pa.array(words, pa.string()))
    out = np.zeros((len(words), len(known)), np.float32)
    owner = np.zeros(len(codes), np.int32)
    owner[starts[1:]] = 1
    owner = np.cumsum(owner)
    for at, triple, weight in _triples(codes, starts, ends):
        column = np.minimum(np.searchsorted(known, triple), len(known) - 1)
        held = known[column] == triple
        np.add.at(out, (owner[at[held]], column[held]), weight)
    return out / _norms(ends - starts)[:, None].astype(np.float32)


_DROP = bytes(b for b in range(128) if not _CODES[b] and not _SPACE[b])


def _plain_words(text: str) -> list[bytes]:
    """Lower-case words without punctuation and digits, as the score sees them."""
    return text.encode("utf-8", "replace").lower().translate(None, _DROP).split()


def _texts_per_word(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts each word stands."""
    for part in text_slices(batches):
        held = {0: Counter(), 1: Counter()}
        for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist(), strict=True):
            held[toxic].update(set(_plain_words(text)))
        words = sorted({*held[0], *held[1]})
        yield pa.record_batch({"word": pa.array([w.decode("utf-8", "replace") for w in words], pa.string()),
                               "toxic": pa.array([held[1][w] for w in words], pa.int64()), "other": pa.array([held[0][w] for w in words], pa.int64())})


def _neighbours(suspects: set[str]):
    """Each suspect with the word before it."""
    wanted = {w.encode() for w in suspects}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = set()
            for text in part.column("text").to_pylist():
                words = _plain_words(text)
                found.update((w, words[i - 1] if i else b"") for i, w in enumerate(words) if w in wanted)
            yield pa.record_batch({name: pa.array([pair[k].decode("utf-8", "replace") for pair in found], pa.string()) for k, name in enumerate(("word", "before"))})
    return run


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, id_column: str = "doc_id",
                   text_column: str = "text", label_column: str = "toxic") -> ToxicityModel:
    """Train on whole texts of about ``sample_rows`` labelled documents at most.

    A label tells about a text, not about its words.  Words that toxic texts hold far more
    often than others do, in ever new company, serve as insults; a word that only copies of
    one text hold always follows the same word.  Words of other texts serve as the rest.
    Rows with a null id, text or label teach nothing.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic")).where("id IS NOT NULL AND toxic IN (0, 1)").distinct()
    every = -(-known.count() // sample_rows) or 1
    sample = known.where(F.pmod(F.xxhash64("id"), F.lit(every)) == 0)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text IS NOT NULL").join(F.broadcast(sample), "id")
    words = texts.select("text", "toxic").mapInArrow(_texts_per_word, "word string, toxic bigint, other bigint").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    words = words.where(F.octet_length("word").between(3, 40))
    often = words.where(F.col("toxic") + F.col("other") >= MIN_TEXTS)
    plain = words.where("toxic = 0").orderBy(F.desc("other"), "word").limit(OTHER_WORDS)
    table = often.union(plain).distinct().toPandas().sort_values("word")
    sizes = sample.groupBy("toxic").count().toPandas().set_index("toxic")["count"]
    share = sizes.get(1, 0) / max(sizes.sum(), 1)
    seen = table["toxic"] + table["other"]
    excess = (table["toxic"] - seen * share) / np.sqrt(seen * share * (1 - share) + 1e-9)
    suspects = table[(seen >= MIN_TEXTS) & (excess > EXCESS) & (table["toxic"] >= PURITY * seen)].nlargest(SUSPECTS, "toxic").set_index("word")
    around = texts.where("toxic = 1").select("text").mapInArrow(_neighbours(set(suspects.index)), "word string, before string")
    around = around.distinct().groupBy("word").count().toPandas().set_index("word")["count"]
    varied = around.reindex(suspects.index).fillna(0) > 0.5 * suspects["toxic"]
    insults = suspects[varied].reset_index()
    rest = table[table["toxic"] < 0.4 * seen].nlargest(OTHER_WORDS, "other")
    if insults.empty or rest.empty:
        return ToxicityModel(np.zeros(_SIZE ** 3), -1.0)
    return _train([*insults["word"]], [*rest["word"]])


def _train(insults: list[str], rest: list[str]) -> ToxicityModel:
    """A linear machine on the landmark features, folded back to triples.

    Both lists begin with the most frequent words.  Each round adds the other words that
    come closest to an insult, such as its bare stem, to the landmarks and to the cost.
    """
    words = [*insults, *rest]
    y = np.repeat([1.0, -1.0], [len(insults), len(rest)])
    cost = np.repeat([10 / len(insults), 10 / len(rest)], [len(insults), len(rest)])
    landmarks, close = [*insults[:LANDMARKS], *rest[:LANDMARKS]], np.zeros(0, np.int64)
    for _ in range(ROUNDS):
        known = _known_triples(landmarks)
        marks = _features(landmarks, known)
        values, vectors = np.linalg.eigh(marks @ marks.T)
        good = values > 1e-4
        project = vectors[:, good] / np.sqrt(values[good])
        fold = marks.T @ project.astype(np.float32)
        x = np.ones((len(words), fold.shape[1] + 1), np.float32)
        for i in range(0, len(words), BLOCK):
            x[i:i + BLOCK, :-1] = _features(words[i:i + BLOCK], known) @ fold
        dear = cost.copy()
        dear[close] += 5 / max(len(close), 1)
        w = _fit(x, y, dear)
        nearest = len(insults) + np.argsort(-(x[len(insults):] @ w.astype(np.float32)), kind="stable")[:LANDMARKS]
        close = np.union1d(close, nearest)
        landmarks = list(dict.fromkeys([*landmarks, *[words[i] for i in nearest]]))
    weights = np.zeros(_SIZE ** 3, np.float32)
    weights[known] = fold @ w[:-1]
    return ToxicityModel(weights, float(w[-1]))


def _fit(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Newton's method for a support vector machine with squared hinge loss."""
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], 1e-4)
    for _ in range(50):
        left, right = np.diag(ridge), np.zeros(len(w))
        for i in range(0, len(x), BLOCK):
            part, want = x[i:i + BLOCK].astype(float), y[i:i + BLOCK]
            active = want * (part @ w) < 1
            part, dear = part[active], cost[i:i + BLOCK][active]
            left += (part * dear[:, None]).T @ part
            right += part.T @ (dear * want[active])
        new = np.linalg.solve(left, right)
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) to every row; null and empty texts score 0."""
    held = docs.sparkSession.sparkContext.broadcast(model)
    return add_text_columns(docs, "toxicity double", lambda texts: {"toxicity": pa.array(held.value.score(texts))}, text_column)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; labels of a third of the ids are held out of training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = learn_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                                              (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))
