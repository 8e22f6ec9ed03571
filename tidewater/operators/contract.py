"""Checking a result against its target table before writing.

Columns are compared by position: a different count is
``DATABASE_COLUMN_MISMATCH``, otherwise a different type at any position is
``DATABASE_TYPE_MISMATCH``.  On a mismatch nothing is written and every row is
diverted to the dead-letter topic as JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.deadletter import envelope

COLUMN_MISMATCH = "DATABASE_COLUMN_MISMATCH"
TYPE_MISMATCH = "DATABASE_TYPE_MISMATCH"


def contract_error(result: T.StructType, target: T.StructType) -> str | None:
    if len(result.fields) != len(target.fields):
        return COLUMN_MISMATCH
    for mine, theirs in zip(result.fields, target.fields):
        if mine.dataType != theirs.dataType:
            return TYPE_MISMATCH
    return None


def divert_all(df: DataFrame, job_name: str, update_time: str, error_type: str,
               keep: tuple[str, ...] = ("partition", "offset"), drop: tuple[str, ...] = ()) -> DataFrame:
    """Every row as a dead letter whose payload is the row as JSON (nulls omitted)."""
    body = [c for c in df.columns if c not in keep and c not in drop]
    return df.select(F.col(keep[0]).alias("source_partition"), F.col(keep[1]).alias("source_offset"),
                     envelope(job_name, update_time, error_type,
                              F.to_json(F.struct(*[F.col(c) for c in body]))).alias("value"))
