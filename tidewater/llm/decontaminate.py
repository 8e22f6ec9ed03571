"""Benchmark passages in documents, found with one Aho-Corasick automaton.

Benchmark questions and answers are cut into windows of ten words.  The automaton holds
all windows of normalised text, and each document is normalised once and scanned once.
Matches are counted in words and mapped back to places in the original text.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.buffers import add_text_columns
from tidewater.llm.components import save
from tidewater.session import new_work_dir

WINDOW = 10
BLOCK_BYTES = 400_000
"""Benchmark text that one automaton holds; a larger benchmark takes several scans."""

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def _joined(words: list[bytes]) -> str:
    """Words between single spaces, one character per UTF-8 byte, which the automaton scans fastest."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def _words(text: str | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, lower-cased from A to Z."""
    return (text or "").encode("utf-8", "replace").translate(_TO_WORDS).split()


@lru_cache(maxsize=1)
def _automaton(items: tuple[tuple[str | None, str]], window: int) -> ahocorasick.Automaton:
    """All windows of the items; a window knows its length in words and the items that hold it."""
    holders: dict[str, tuple[int, set[str]]] = {}
    for item, text in items:
        words = _words(text)
        for i in range(max(len(words) - window, 0) + 1 if words else 0):
            part = words[i:i + window]
            holders.setdefault(_joined(part), (len(part), set()))[1].add(item)
    automaton = ahocorasick.Automaton()
    for passage, value in holders.items():
        automaton.add_word(passage, value)
    automaton.make_automaton()
    return automaton


def _scan(text: str, automaton: ahocorasick.Automaton) -> tuple[list[tuple[int, int]], set[str]]:
    """Word ranges that windows cover, in order of their ends, and the items found."""
    found, items, at, words = [], set(), 0, -1
    for end, (length, holders) in automaton.iter(text):
        words += text.count(" ", at, end + 1)
        at = end + 1
        found.append((words - length, words))
        items |= holders
    return found, items


def _merge(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for begin, end in sorted(ranges):
        if merged and begin <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((begin, end))
    return merged


def _places(text: str, ranges: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Character ranges of word ranges in the original text."""
    words = [m.span() for m in _WORD.finditer(text)]
    return [{"begin": words[b][0], "end": words[e - 1][1]} for b, e in ranges]


def mark_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text_column: str = "text",
                            item_column: str = "item_id", item_text_column: str = "text", short_apart: bool = False) -> DataFrame:
    """Add what each document shares with the benchmark.

    New columns: ``n_words``; ``n_hit``, words inside any shared window; ``hit_items``,
    ids of the items found, sorted as text; ``hit_spans``, character ranges of the shared
    passages.  An item of fewer words than a window is one window; an item or document
    without words matches nothing.  Items without an id still mark words but aren't
    listed; items that share an id count once.  Every input row stays, repeated or not.

    With ``short_apart``, items of fewer words than a window mark nothing.  Instead the new
    column ``short_item`` tells whether one of them makes up most of the document.  Both
    are found in one pass over the texts.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("text")).where("text IS NOT NULL")
    short = None
    if short_apart:
        few = items.where(word_count() < window).select("text")
        short = spark.sparkContext.broadcast(frozenset(_joined(_words(r["text"])) for r in few.toLocalIterator()))
        items = items.where(word_count() >= window)
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    folder = new_work_dir(spark, "decontaminate") if blocks > 1 else None
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        held = tuple((r["item"], r["text"]) for r in part.sort("item", "text").toLocalIterator())
        found = _mark(found if block else docs, held, window, text_column, f"{block}", None if block else short)
        if blocks > 1:
            found = save(spark, found, folder, f"scan-{block}")
    hits = [f"hits_{block}" for block in range(blocks)]
    return _summary(found, hits, text_column) if blocks > 1 else found.select(
        *[F.col(f"`{c}`") for c in found.columns if c not in ("hits_0", "n_words", "n_hit", "hit_items", "hit_spans")],
        F.col("hits_0.*"))


_HITS = "struct<n_words: bigint, n_hit: bigint, hit_items: array<string>, hit_spans: array<struct<begin: bigint, end: bigint>>>"


def _is_short_item(words: list[bytes], short: frozenset[str], window: int) -> bool:
    """Whether one of the short items makes up more than half of a text's words."""
    return len(words) < 2 * window and any(
        _joined(words[i:i + n]) in short
        for n in range(len(words) // 2 + 1, min(len(words), window - 1) + 1) for i in range(len(words) - n + 1))


def _mark(docs: DataFrame, items: tuple, window: int, text_column: str, name: str, short: Broadcast | None = None) -> DataFrame:
    kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("hit_items", pa.list_(pa.string())),
                      ("hit_spans", pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))])

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        automaton, out, alone = _automaton(items, window), [], []
        for text in texts.to_pylist():
            words = _words(text)
            ranges, holders = _scan(_joined(words), automaton) if len(automaton) and words else ([], set())
            ranges = _merge(ranges)
            out.append({"n_words": len(words), "n_hit": sum(e - b for b, e in ranges), "hit_items": sorted(holders - {None}),
                        "hit_spans": _places(text, ranges) if ranges else []})
            alone.append(short is not None and _is_short_item(words, short.value, window))
        return {f"hits_{name}": pa.array(out, kind), "short_item": pa.array(alone, pa.bool_())}

    fields = f"hits_{name} {_HITS}" + (", short_item boolean" if short else "")
    return add_text_columns(docs, fields, compute, text_column)


def _summary(found: DataFrame, hits: list[str], text_column: str) -> DataFrame:
    """Join the scans of several automata: each word that any of them marks counts once."""
    kept = [c for c in found.columns if c not in (*hits, "n_words", "n_hit", "hit_items", "hit_spans")]
    spans = F.array_sort(F.concat(*[F.col(f"{h}.hit_spans") for h in hits]))
    merged = F.aggregate(
        spans, F.slice(spans, 1, 0),
        lambda done, x: F.when((F.size(done) > 0) & (F.element_at(done, -1)["end"] >= x["begin"]), F.concat(
            F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                F.element_at(done, -1)["begin"].alias("begin"),
                F.greatest(F.element_at(done, -1)["end"], x["end"]).alias("end"))))).otherwise(F.concat(done, F.array(x))))
    pieces = F.transform("hit_spans", lambda x: F.size(F.regexp_extract_all(
        F.substring(F.col(text_column), (x["begin"] + 1).cast("int"), (x["end"] - x["begin"]).cast("int")), F.lit(_WORD.pattern), F.lit(0))))
    return found.select(
        *[F.col(f"`{c}`") for c in kept], F.col(f"{hits[0]}.n_words").alias("n_words"), merged.alias("hit_spans"),
        F.array_sort(F.array_distinct(F.concat(*[F.col(f"{h}.hit_items") for h in hits]))).alias("hit_items")).select(
        *[F.col(f"`{c}`") for c in kept], "n_words",
        F.aggregate(pieces, F.lit(0).cast("bigint"), lambda a, x: a + x).alias("n_hit"), "hit_items", "hit_spans")


def word_count(text_column: str = "text") -> F.Column:
    """Number of words of a text as the windows count them."""
    return F.size(F.regexp_extract_all(text_column, F.lit(_WORD.pattern), F.lit(0)))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and items of the benchmark in every document, with a digest of the items."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = mark_benchmark_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
