"""Exact top-k inner products by block-at-a-time pruning.

Vectors lie in blocks of neighbouring ids.  A block's highest and lowest value in each
dimension bound the score that any of its vectors can reach for a query.  Each query
visits blocks from the highest bound down, scores whole blocks, and stops once no bound
reaches its k-th score so far.  Queries and vectors meet in groups of a few thousand.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GROUP_ROWS = 4096
BLOCK_ROWS = 256


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of values; shorter vectors are filled up with zeros."""
    column = column.combine_chunks()
    lengths = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products; floating-point sums are exact as long as they stay below 2^53."""
    if a.shape[1] * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) < 1 << 53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.T.astype(np.int64)


def _keep_best(query: np.ndarray, score: np.ndarray, vec: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's k best, ties to the smaller vector id."""
    order = np.lexsort((vec, -score, query))
    query = query[order]
    first = np.concatenate([[True], query[1:] != query[:-1]]) if len(query) else np.zeros(0, bool)
    rank = np.arange(len(query)) - np.maximum.accumulate(np.where(first, np.arange(len(query)), 0))
    return order[rank < k]


def _search(k: int):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        none = np.zeros(0, np.int64)
        best = none, none, none
        if queries.num_rows and vectors.num_rows:
            vectors = vectors.sort_by("vec_id")
            width = max(t.column("x").combine_chunks().value_lengths().to_numpy().max() for t in (queries, vectors))
            q, v = _matrix(queries.column("x"), width), _matrix(vectors.column("x"), width)
            q_id, v_id = queries.column("vec_id").to_numpy(), vectors.column("vec_id").to_numpy()
            starts = np.arange(0, len(v), BLOCK_ROWS)
            tops, lows = np.maximum.reduceat(v, starts), np.minimum.reduceat(v, starts)
            bounds = np.maximum(q, 0) @ tops.T + np.minimum(q, 0) @ lows.T
            visits = np.argsort(-bounds, axis=1)
            least = np.full(len(q), -np.inf)
            for visit in visits.T:
                found = [best]
                open_ = bounds[np.arange(len(q)), visit] >= least
                if not open_.any():
                    break
                for block in np.unique(visit[open_]):
                    rows = np.flatnonzero(open_ & (visit == block))
                    ids = v_id[starts[block]:starts[block] + BLOCK_ROWS]
                    scores = _products(q[rows], v[starts[block]:starts[block] + BLOCK_ROWS])
                    own = q_id[rows][:, None] == ids
                    cut = np.partition(np.where(own, np.iinfo(np.int64).min, scores), -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
                    row, at = np.nonzero((scores >= np.maximum(cut, least[rows])[:, None]) & ~own)
                    found.append((rows[row], scores[row, at], ids[at]))
                every = [np.concatenate(x) for x in zip(*found, strict=True)]
                kept = _keep_best(*every, k)
                best = tuple(x[kept] for x in every)
                full = np.bincount(best[0], minlength=len(q)) == k
                lowest = np.full(len(q), np.iinfo(np.int64).max)
                np.minimum.at(lowest, best[0], best[1])
                least = np.where(full, lowest, -np.inf)
            best = q_id[best[0]], best[1], best[2]
        return pa.table({"query_id": pa.array(best[0], pa.int64()), "score": pa.array(best[1], pa.int64()), "vec_id": pa.array(best[2], pa.int64())})
    return run


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Each query's ``k`` highest inner products over all vectors but its own.

    Both tables have ``vec_id`` bigint and ``x``, an array of whole numbers as doubles.
    Ties go to the smaller id.  Rows without an id or vector take no part; rows that share
    an id count once, with the vector that sorts first; missing components count as zero.
    Returns ``(query_id, rank, vec_id, score)``.
    """
    def groups(df: DataFrame, name: str) -> tuple[DataFrame, int]:
        df = df.where("vec_id IS NOT NULL AND x IS NOT NULL").groupBy("vec_id").agg(F.min("x").alias("x"))
        number = df.count() // GROUP_ROWS + 1
        return df.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(number))), number

    vectors, v_groups = groups(vectors, "v")
    queries, q_groups = groups(queries, "q")
    left = queries.withColumn("v", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(v_groups - 1).cast("bigint"))))
    right = vectors.withColumn("q", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(q_groups - 1).cast("bigint"))))
    found = left.groupBy("q", "v").cogroup(right.groupBy("q", "v")).applyInArrow(_search(k), "query_id bigint, score bigint, vec_id bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, by inner product of whole 256ths."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    values = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    vectors = rows.where(F.col("embedding").isNotNull() & sound).select(
        "vec_id", F.transform(values, lambda x: F.floor(x * 256).cast("double")).alias("x"))
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"))
