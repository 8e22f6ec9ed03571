"""From raw documents to token ids: the stages that make a training corpus.

Each stage takes the documents that the one before kept and returns them with the same
columns, so stages can be left out or put in another order; the last adds token ids.
``run`` writes every stage's result as a table, from which a failed run can go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import save
from tidewater.llm.decontaminate import mark_benchmark_passages
from tidewater.llm.language import UNKNOWN, identify_language, learn_languages
from tidewater.llm.near_dedup import near_duplicates
from tidewater.llm.personal_data import find_personal_data, generalise
from tidewater.llm.pieces import add_pieces, read_model
from tidewater.session import new_work_dir

LEAST_LANGUAGE_SCORE = 0.5


def _packed(docs: DataFrame) -> DataFrame:
    """Put all columns but id and text aside, so that none clashes with what a stage adds."""
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in rest]).alias("_rest"))


def _unpacked(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*[F.col(c) if c in ("doc_id", "text") else F.col(f"_rest.`{c}`") for c in columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without a letter and those that no language fits better than all others together."""
    found = identify_language(_packed(docs), learn_languages(docs))
    return _unpacked(found.where((F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE)), docs.columns)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, once.

    Documents without an id, and different texts under one id, are told apart by a high
    number made from id and text.
    """
    digest = F.xxhash64("doc_id", "text")
    shared = docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min(digest).alias("low"), F.max(digest).alias("high"))
    shared = save(spark, shared.where("low <> high").select("doc_id", F.lit(True).alias("_shared")), new_work_dir(spark, "shared-ids"), "ids")
    number = F.when(F.col("doc_id").isNull() | F.col("_shared"), F.shiftrightunsigned(digest, 2) + F.lit(1 << 62)).otherwise(F.col("doc_id").cast("bigint"))
    numbered = docs.join(shared, "doc_id", "left").withColumn("_number", number)
    kept = near_duplicates(numbered, id_column="_number").where("kept").select(F.col("id").alias("_number")).distinct()
    return numbered.join(kept, "_number", "left_semi").dropDuplicates(["_number"]).select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark question or answer, or little else than a shorter one."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    marked = mark_benchmark_passages(_packed(docs), benchmark, short_apart=True)
    return _unpacked(marked.where("n_hit = 0 AND NOT short_item"), docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the kind of personal data in its place; ``n_chars`` follows the new text."""
    clean = _unpacked(generalise(find_personal_data(_packed(docs))), docs.columns)
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def encode_as_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids of every text."""
    return add_pieces(docs, read_model())


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_per_group),
    ("benchmark copies", drop_benchmark_copies),
    ("personal data", hide_personal_data),
    ("pieces", encode_as_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = save(spark, stage(spark, docs, tables_dir), folder, f"stage-{number}")
    return docs
