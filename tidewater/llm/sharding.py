"""A uniform shuffle into shards of exact size, from a hypergeometric communication matrix.

Rows lie in source partitions.  How many rows of each partition go to each shard under a
uniform shuffle is drawn first, without moving a row: every cell of that matrix is
hypergeometric given the cells before it.  Each partition then permutes its rows and
deals them out by those counts, and each shard permutes what it has received.  All row
work is DataFrame windows and joins; only row counts reach the driver.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.components import save
from tidewater.session import new_work_dir

PARTITION_ROWS = 4_000_000
LEAST_PARTITIONS = 64


def hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """Number of good ones among ``draws`` taken without replacement.

    Searches outwards from the most likely value, so a draw costs a few standard
    deviations of steps however many rows there are.
    """
    low, high = max(0, draws - bad), min(good, draws)
    mode = min(max((draws + 1) * (good + 1) // (good + bad + 2), low), high)

    def ways(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    left = right = math.exp(ways(good, mode) + ways(bad, draws - mode) - ways(good + bad, draws))
    rest, down, up = rng.random() - left, mode, mode
    while rest > 0 and (down > low or up < high):
        if up < high:
            right *= (good - up) * (draws - up) / ((up + 1) * (bad - draws + up + 1))
            up += 1
            rest -= right
            if rest <= 0:
                return up
        if down > low:
            left *= down * (bad - draws + down) / ((good - down + 1) * (draws - down + 1))
            down -= 1
            rest -= left
            if rest <= 0:
                return down
    return mode


def communication_matrix(rows: list[int], shards: list[int], seed: int) -> list[list[int]]:
    """How many rows of each partition go to each shard; rows and columns add up exactly."""
    rng, room, matrix = random.Random(seed), list(shards), []
    for count in rows:
        line, left = [], sum(room)
        for k, space in enumerate(room):
            left -= space
            taken = hypergeometric(rng, space, left, count)
            line.append(taken)
            room[k] -= taken
            count -= taken
        matrix.append(line)
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (from 0; sizes differ by one at most) and ``slot`` (from 0, no gaps) to every row.

    The place of a row depends on its content and the seed alone, so a lost task repeats
    its work exactly.  Equal rows are told apart by their places only.  An empty table
    gives an empty result.
    """
    spark, columns = rows.sparkSession, rows.columns
    folder = new_work_dir(spark, "shards")

    def chance(step: int) -> F.Column:
        return F.xxhash64(F.lit(seed), F.lit(step), *columns)

    rows = save(spark, rows, folder, "rows")
    parts = max(LEAST_PARTITIONS, rows.count() // PARTITION_ROWS)
    dealt = rows.withColumn("_part", F.pmod(chance(1), F.lit(parts)))
    sizes = dict(dealt.groupBy("_part").count().toLocalIterator())
    total = sum(sizes.values())
    matrix = communication_matrix([sizes.get(p, 0) for p in range(parts)], [total // shards + (s < total % shards) for s in range(shards)], seed)
    starts = spark.createDataFrame([(p, [sum(line[:k]) for k in range(shards)]) for p, line in enumerate(matrix)], "_part bigint, _starts array<bigint>")

    rank = F.row_number().over(Window.partitionBy("_part").orderBy(chance(2))) - 1
    dealt = dealt.withColumn("_rank", rank).join(F.broadcast(starts), "_part")
    dealt = dealt.withColumn("shard", F.size(F.filter("_starts", lambda start: start <= F.col("_rank"))) - 1)
    dealt = save(spark, dealt.select(*columns, "shard", F.pmod(F.xxhash64(F.lit(seed), F.lit(3), "_part", "_rank"), F.lit(1 << 62)).alias("_order")), folder, "dealt")

    step = F.floor(F.col("_order") / F.lit((1 << 62) // parts))
    dealt = dealt.withColumn("_step", step)
    counts = dealt.groupBy("shard", "_step").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("shard").orderBy("_step").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("shard", "_step", F.coalesce(before, F.lit(0)).alias("_before"))
    slot = F.col("_before") + F.row_number().over(Window.partitionBy("shard", "_step").orderBy("_order")) - 1
    return dealt.join(F.broadcast(offsets), ["shard", "_step"]).select(*columns, "shard", slot.alias("slot"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into 40 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shuffle_into_shards(docs, 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
