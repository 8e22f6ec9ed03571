"""Whitening of embeddings: centred, rotated onto their main directions and scaled to unit variance.

Embeddings repeat, since copied texts have equal vectors.  Equal vectors are grouped first,
and all work with numbers is done once per distinct vector, which carries its weight: its
number of copies, or one.  Sums and the weighted covariance are added up per task and then
in Spark; only one matrix of dimension x dimension numbers reaches the driver, where it is
split into its directions.  The rows get their whitened vector by a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import save
from tidewater.session import new_work_dir

#: Vectors are compared and summed as whole multiples of 1 / STEPS.
STEPS = 256
#: Largest multiple; a component beyond it counts as not finite, so that all sums stay exact.
LARGEST = 1 << 31
#: Directions with less than this share of the largest variance are rounding errors.
FLAT = 1e-12


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def _covariance(vectors: DataFrame, column: str, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The weighted sums per dimension, and the covariance with divisor ``n`` of the centred vectors."""
    whole = dict(vectors.dtypes)[column] == "array<bigint>"
    kind = np.int64 if whole else np.float64

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = batch.column(1).to_numpy().astype(kind) @ _matrix(batch.column(0), kind)
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch({"i": np.arange(len(total)), "total": total})

    vectors = vectors.select(column, "weight")
    found = vectors.mapInArrow(sums, f"i bigint, total {'bigint' if whole else 'double'}").groupBy("i").agg(F.sum("total"))
    totals = np.array([total for _, total in sorted(found.collect())], kind)
    mean = totals / n

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                centred = _matrix(batch.column(0), np.float64) - mean
                part = (centred * batch.column(1).to_numpy()[:, None]).T @ centred
                total = part if total is None else total + part
        if total is not None:
            i, j = np.triu_indices(len(total))
            yield pa.record_batch({"i": i, "j": j, "total": total[i, j]})

    found = vectors.mapInArrow(products, "i bigint, j bigint, total double").groupBy("i", "j").agg(F.sum("total").alias("total"))
    found = found.toPandas()
    matrix = np.zeros((len(mean), len(mean)))
    matrix[found["i"], found["j"]] = matrix[found["j"], found["i"]] = found["total"] / n
    return totals, matrix


def whole_steps(column: str) -> F.Column:
    """The vector in whole steps, rounded down; null if it is null or empty or a component is null or not finite."""
    scaled = F.transform(column, lambda c: F.floor(F.when(F.abs(c.cast("double") * STEPS) < LARGEST, c.cast("double") * STEPS)))
    return F.when((F.size(column) > 0) & F.forall(scaled, lambda x: x.isNotNull()), scaled)


def whiten(rows: DataFrame, column: str = "embedding", components: int | None = None, by_copies: bool = True) -> DataFrame:
    """Add struct column ``whitening`` to all rows that have a usable vector.

    Its fields are ``vector`` (the whitened vector: one number for each of the first
    ``components`` directions, or for all, largest variance first), ``explained`` (the share
    of the variance that each direction holds), ``n`` (sum of the weights), ``deviation``
    (exact sum over all dimensions of the squares of n * x - sum of x) and ``identity_error``
    (how far the covariance of the whitened vectors is from the identity, the same for all
    rows).  x is the vector in whole 1/256ths.  ``by_copies`` weighs a distinct vector by its
    copies, else all distinct vectors count alike.

    Left out are rows whose vector is null or empty, has null, infinite or huge components,
    or another length than most distinct vectors (of equally common lengths, the shortest
    counts).  Directions without variance are left out, so vectors that are all equal
    get empty ones.  An empty table gives an empty one.  All other columns pass through; one
    named ``whitening`` is replaced.
    """
    spark, folder = rows.sparkSession, new_work_dir(rows.sparkSession, "whitening")
    inputs = rows.drop("whitening").select(F.struct("*").alias("row"), whole_steps(column).alias("x")).where("x IS NOT NULL")
    distinct = save(spark, inputs.groupBy("x").agg(F.count("*").alias("copies")), folder, "distinct")
    weight = F.col("copies") if by_copies else F.lit(1).cast("bigint")
    sizes = distinct.groupBy(F.size("x").alias("size")).agg(F.count("*").alias("vectors"), F.sum(weight).alias("n"))
    common = sizes.orderBy(F.desc("vectors"), "size").first()
    size, n = (common["size"], common["n"]) if common else (0, 0)
    distinct = distinct.where(F.size("x") == size).select("x", weight.alias("weight"))

    totals, matrix = _covariance(distinct, "x", n) if n else (np.zeros(0, np.int64), np.zeros((0, 0)))
    variances, directions = np.linalg.eigh(matrix) if n else (np.zeros(0), matrix)
    order = [k for k in np.argsort(-variances, kind="stable") if variances[k] > FLAT * variances.max()][:components]
    turned = distinct.mapInArrow(_turn(totals, n, directions[:, order] / np.sqrt(variances[order])),
                                 "x array<bigint>, weight bigint, vector array<double>, deviation decimal(38,0)")
    turned = save(spark, turned, folder, "whitened")
    error = float(np.abs(_covariance(turned, "vector", n)[1] - np.eye(len(order))).max()) if order else 0.0
    shares = F.array(*[F.lit(float(variances[k] / np.trace(matrix))) for k in order]).cast("array<double>")
    whitening = F.struct("vector", shares.alias("explained"), F.lit(n).cast("bigint").alias("n"),
                         "deviation", F.lit(error).alias("identity_error"))
    return inputs.join(turned.select("x", whitening.alias("whitening")), "x").select("row.*", "whitening")


def _turn(totals: np.ndarray, n: int, scaled: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Projects centred vectors on the scaled directions and measures their exact distance from the mean."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(0), np.int64)
                turned = np.ascontiguousarray((x - totals / n) @ scaled)
                ends = np.arange(len(x) + 1, dtype=np.int32) * scaled.shape[1]
                far = n * int(np.abs(x).max()) + int(np.abs(totals).max())
                kind = np.int64 if x.shape[1] * far * far < 1 << 63 else object  # Python's own whole numbers have no limit
                apart = ((x.astype(kind) * n - totals.astype(kind)) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.ListArray.from_arrays(pa.array(ends), pa.array(turned.ravel())),
                     pa.array(apart.tolist(), pa.decimal128(38, 0))], names=["x", "weight", "vector", "deviation"])
    return run


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four whitened components of every embedding, one row each; each distinct vector counts once."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    found = whiten(rows, components=4, by_copies=False)
    return found.select("vec_id", "whitening.*", F.posexplode("whitening.vector").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", F.col("deviation").cast("bigint").alias("deviation"),
        "whitened", F.element_at("explained", F.col("at") + 1).alias("explained"), "identity_error")
