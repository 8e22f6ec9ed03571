"""As-of joins: each row with what was in force at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.ranking import running_per_group


def as_of_join(rows: DataFrame, facts: DataFrame, key: str, time: str, ties: list[str], values: list[str]) -> DataFrame:
    """Add ``values`` of the last of ``facts`` with a row's ``key`` at or before its ``time``.

    Among facts of one time, the one with the greatest ``ties`` counts.  Rows without a key or
    time, or before the first fact, get nulls; every row comes back once.  Rows and facts are
    merged in order of key and time and each row takes the greatest fact so far, so a key that
    holds a large share of them is spread over tasks and no row meets all facts of its key.
    """
    timed = F.col(key).isNotNull() & F.col(time).isNotNull()
    placed = rows.where(timed)
    needed = facts.where(timed).join(placed.select(key).distinct(), key, "left_semi")
    fact = F.struct(time, *ties, *values)
    kind = needed.select(fact.alias("fact")).schema["fact"].dataType
    row_kind = rows.select(F.struct(*rows.columns).alias("row")).schema["row"].dataType
    line = needed.select(F.col(key).alias("key"), F.col(time).alias("at"), F.lit(0).alias("asks"),
                         F.lit(None).cast(row_kind).alias("row"), fact.alias("fact"))
    line = line.union(placed.select(key, time, F.lit(1), F.struct(*rows.columns), F.lit(None).cast(kind)))
    found = running_per_group(line, ["key"], [F.col("at"), F.col("asks")], {"last": ("max", F.col("fact"))})
    found = found.where("asks = 1").select("row.*", *[F.col(f"last.{v}").alias(v) for v in values])
    return found.unionByName(rows.where(~timed), allowMissingColumns=True)
