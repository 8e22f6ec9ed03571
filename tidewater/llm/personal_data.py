"""Personal data: direct identifiers by pattern, and terms that give them away.

Four patterns find e-mail addresses, IP addresses, payment cards and phone numbers.  A
word may reveal such an identifier as surely as the identifier itself, so co-occurrence
over the whole corpus estimates how much: the pointwise mutual information of word and
identifier, as a share of the identifier's own information.  Words above the disclosure
threshold are marked in every document and generalised together with the identifiers.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.buffers import add_text_columns, text_slices
from tidewater.llm.components import save
from tidewater.llm.language import letter_words
from tidewater.llm.membership import bit_map, may_hold
from tidewater.session import new_work_dir

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
THRESHOLD = 0.5
MIN_CONTEXTS = 3
"""Different surroundings in which a word must stand by an identifier before it can count as revealing."""
NEAR = 60

_SPANS = "array<struct<kind: string, begin: bigint, end: bigint>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("begin", pa.int64()), ("end", pa.int64())]))
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Start from each @, so that long runs without one cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > free and _LOCAL.match(text[begin - 1]):
            begin -= 1
        domain = _DOMAIN.match(text, at) if begin < at else None
        if domain:
            yield begin, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """Each four neighbouring numbers between dots are one candidate."""
    for chain in _DOTTED.finditer(text):
        if chain.group().count(".") < 3:
            continue
        parts = [m.span() for m in _DIGITS.finditer(text, *chain.span())]
        for i in range(0, len(parts) - 3, 4):
            if all(len(n := text[b:e].lstrip("0")) < 4 and int(n or 0) <= 255 for b, e in parts[i:i + 4]):
                yield parts[i][0], parts[i + 3][1]


def _luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def direct_identifiers(text: str | None) -> list[tuple[str, int, int]]:
    """Kind and character range of every identifier, by kind, then place."""
    if not text:
        return []
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *span) for span in _addresses(text)]
    for kind, pattern, least, most in (("card", _CARD, 16, 19), ("phone", _PHONE, 8, 15)):
        for match in pattern.finditer(text):
            if match.end() - match.start() < least:
                continue
            digits = "".join(_DIGITS.findall(match.group()))
            if least <= len(digits) <= most and (kind == "phone" or _luhn(digits)):
                found.append((kind, *match.span()))
    return found


def _mentions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Identifiers with each word near them and a digest of those surroundings."""
    for part in text_slices(batches):
        entities, contexts = [], []
        for text in part.column("text").to_pylist():
            for kind, begin, end in direct_identifiers(text):
                entities.append(xxhash.xxh64_intdigest(f"{kind}:{text[begin:end].lower()}") - (1 << 63))
                contexts.append(f"{text[max(begin - NEAR, 0):begin]} {text[end:end + NEAR]}")
        stretches, starts, ends, counts = letter_words(pa.array(contexts, pa.string()))
        around = np.array([xxhash.xxh64_intdigest(c) - (1 << 63) for c in contexts], np.int64)
        yield pa.record_batch({"entity": pa.array(np.repeat(np.array(entities, np.int64), counts)),
                               "term": pa.array(stretches.hashes(starts, ends).view(np.int64)), "context": pa.array(np.repeat(around, counts))})


def _term_places(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Where the words of ``terms`` stand: ``(row, term, begin, end)``."""
    held = bit_map(terms.select("term"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = part.column("text")
            stretches, starts, ends, counts = letter_words(texts)
            hashes = stretches.hashes(starts, ends).view(np.int64)
            here = may_hold(held.value, hashes)
            owner = np.repeat(np.arange(len(counts)), counts)[here]
            first = np.concatenate([[0], np.cumsum([len(t or "") for t in texts.to_pylist()])])[owner]
            yield pa.record_batch({"row": part.column("row").take(pa.array(owner)), "term": pa.array(hashes[here]),
                                   "begin": pa.array(starts[here] - first), "end": pa.array(ends[here] - first)})

    return docs.mapInArrow(run, "row bigint, term bigint, begin bigint, end bigint").join(terms.select("term"), "term", "left_semi")


def revealing_terms(docs: DataFrame, threshold: float = THRESHOLD, text_column: str = "text") -> DataFrame:
    """Words whose presence discloses an identifier: ``(term, disclosure)``, 1 meaning fully.

    Copies of a passage count as one, so that random neighbours of a copied number don't
    look like evidence.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "revealing-terms")
    texts = docs.select(F.xxhash64(text_column).alias("row"), F.col(text_column).alias("text"))
    near = save(spark, texts.mapInArrow(_mentions, "entity bigint, term bigint, context bigint").distinct(), folder, "near")
    pairs = near.groupBy("entity", "term").agg(F.count("*").alias("both")).where(F.col("both") >= MIN_CONTEXTS)
    entities = near.select("entity", "context").distinct().groupBy("entity").agg(F.count("*").alias("alone"))
    pairs = save(spark, pairs.join(entities, "entity"), folder, "pairs")
    terms = pairs.select("term").distinct()
    if terms.isEmpty():
        return terms.withColumn("disclosure", F.lit(0.0))
    total = docs.count()
    held = _term_places(texts, terms).select("row", "term").distinct().groupBy("term").agg(F.count("*").alias("held"))
    information = F.log2(F.lit(total) / F.col("alone"))
    shared = F.log2(F.col("both") * F.lit(total) / (F.col("alone") * F.greatest("held", "both")))
    scored = pairs.join(held, "term").where(information > 0).groupBy("term").agg(F.max(shared / information).alias("disclosure"))
    return save(spark, scored.where(F.col("disclosure") >= threshold), folder, "terms")


def find_personal_data(docs: DataFrame, threshold: float = THRESHOLD, text_column: str = "text") -> DataFrame:
    """Add ``pii_spans``: kind and character range of identifiers and of revealing terms.

    Identifiers come by kind, then place; terms follow.  A null or empty text has none.
    Every input row stays, repeated or not.
    """
    terms = revealing_terms(docs, threshold, text_column)

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        return {"pii_spans": pa.array([[{"kind": k, "begin": b, "end": e} for k, b, e in direct_identifiers(t)] for t in texts.to_pylist()], _SPAN_TYPE)}

    found = add_text_columns(docs, f"pii_spans {_SPANS}", compute, text_column)
    if terms.isEmpty():
        return found
    texts = docs.select(F.xxhash64(text_column).alias("row"), F.col(text_column).alias("text"))
    places = _term_places(texts, terms).select("row", F.struct(F.lit(TERM).alias("kind"), "begin", "end").alias("span")).distinct()
    places = places.groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("_terms")).withColumnRenamed("row", "_row")
    added = found.withColumn("_row", F.xxhash64(text_column)).join(places, "_row", "left")
    return added.withColumn("pii_spans", F.concat("pii_spans", F.coalesce("_terms", F.expr(f"CAST(array() AS {_SPANS})")))).select(found.columns)


def generalise(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace every range in ``pii_spans`` by its kind in brackets; overlapping ranges become one."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text_column):
            at, clean = part.schema.get_field_index(text_column), []
            for text, spans in zip(part.column(at).to_pylist(), part.column("pii_spans").to_pylist(), strict=True):
                pieces, done = [], 0
                for span in sorted(spans or (), key=lambda s: (s["begin"], -s["end"])):
                    if span["begin"] >= done:
                        pieces += [text[done:span["begin"]], f"[{span['kind'].upper()}]"]
                    done = max(done, span["end"])
                clean.append("".join([*pieces, text[done:]]) if pieces else text)
            yield part.set_column(at, part.schema.field(at), pa.array(clean, part.schema.field(at).type))
    return docs.mapInArrow(run, docs.schema)


def _written(spans: F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, a digest and the places of personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    kinds = F.transform("pii_spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_written(F.filter("pii_spans", lambda s: s["kind"] != TERM)).cast("binary"), 256).alias("base_sha256"),
                        _written(F.col("pii_spans")).alias("spans"))
