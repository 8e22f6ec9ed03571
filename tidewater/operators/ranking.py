"""Ordering within groups without sending a whole group to one task.

One product, item or shop can hold a large share of all rows, so nothing here
uses a window partitioned by the business key over raw rows:

* ``first_per_group`` keeps one row per group with ``min_by`` over an ordering
  struct.  It is a hash aggregate with map-side partial aggregation, so a hot
  group is reduced on every mapper before the shuffle.
* ``row_number_per_group`` numbers rows inside groups after a range
  partitioning on (group, order).  A hot group is spread over several range
  partitions; each partition numbers its rows locally and a small table of
  per-partition counts gives the offsets.  The range-sorted rows and their
  local numbers are checkpointed to the shared checkpoint folder once, so every
  later use (and any task retried after an executor loss) sees the same
  partition boundaries.
* ``previous_in_group`` finds each row's predecessor through an equi-join on
  (group, row number - 1), a key that is unique per row and so never skewed.
* ``running_per_group`` computes running sums and maxima in order the same way:
  a window inside each (group, range slice), which holds at most one slice, plus
  the totals of the group's earlier slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def first_per_group(df: DataFrame, keys: list[str], order: list[Column], payload: list[str]) -> DataFrame:
    """One row per ``keys``: the payload of the row with the smallest ``order`` struct.

    ``order`` must end with columns that make it unique per row so the choice is
    deterministic.  Descending parts are written as negated or flagged columns.
    """
    picked = F.min_by(F.struct(*[F.col(c) for c in payload]), F.struct(*order))
    return df.groupBy(*keys).agg(picked.alias("_first")).select(
        *keys, *[F.col(f"_first.{c}").alias(c) for c in payload if c not in keys])


def last_per_group(df: DataFrame, keys: list[str], order: list[Column], payload: list[str]) -> DataFrame:
    """One row per ``keys``: the payload of the row with the greatest ``order`` struct."""
    picked = F.max_by(F.struct(*[F.col(c) for c in payload]), F.struct(*order))
    return df.groupBy(*keys).agg(picked.alias("_last")).select(
        *keys, *[F.col(f"_last.{c}").alias(c) for c in payload if c not in keys])


def _ranged(df: DataFrame, group: list[str], order: list[Column], partitions: int | None) -> DataFrame:
    """Rows range-partitioned and sorted by (group, order), each with its slice id
    ``_pid`` and place ``_idx`` in the slice, checkpointed once."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = [F.col(g).asc_nulls_first() for g in group] + order
    checkpoint_root(spark)
    return (df.repartitionByRange(n, *sort_keys)
              .sortWithinPartitions(*sort_keys)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True)
              .withColumn("_pid", F.shiftright(F.col("_mid"), _ROW_BITS))
              .withColumn("_idx", F.col("_mid").bitwiseAND((1 << _ROW_BITS) - 1))
              .drop("_mid"))


def _join_slices(ranged: DataFrame, per_slice: DataFrame, group: list[str]) -> DataFrame:
    o = per_slice.select(*[F.col(g).alias(f"_o_{g}") for g in group], F.col("_pid").alias("_o_pid"),
                         *[c for c in per_slice.columns if c not in group and c != "_pid"])
    cond = F.col("_pid") == F.col("_o_pid")
    for g in group:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_o_{g}"))
    return ranged.join(o, cond, "inner").drop("_o_pid", *[f"_o_{g}" for g in group])


def row_number_per_group(df: DataFrame, group: list[str], order: list[Column],
                         name: str = "row_number", partitions: int | None = None) -> DataFrame:
    """``row_number() OVER (PARTITION BY group ORDER BY order)``, computed by range.

    ``order`` must be a total order within a group (end it with unique columns).
    """
    ranged = _ranged(df, group, order, partitions)
    counts = ranged.groupBy(*group, "_pid").agg(F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    joined = _join_slices(ranged, offsets, group)
    return joined.withColumn(name, (F.col("_before") + F.col("_idx") - F.col("_first") + 1).cast("bigint")) \
                 .drop("_pid", "_idx", "_first", "_before")


def running_per_group(df: DataFrame, group: list[str], order: list[Column],
                      aggregates: dict[str, tuple[str, Column]], partitions: int | None = None) -> DataFrame:
    """Running ``sum`` or ``max`` of expressions over rows in order within each group.

    ``aggregates`` maps an output name to ``("sum" | "max", expression)``.  The
    running value includes the current row; nulls are skipped.
    """
    values = df.select("*", *[expr.alias(f"_v_{name}") for name, (_, expr) in aggregates.items()])
    ranged = _ranged(values, group, order, partitions)
    local = Window.partitionBy(*group, "_pid").orderBy("_idx").rowsBetween(Window.unboundedPreceding, 0)
    fn = {"sum": F.sum, "max": F.max}
    for name, (kind, _) in aggregates.items():
        ranged = ranged.withColumn(f"_l_{name}", fn[kind](f"_v_{name}").over(local))
    totals = ranged.groupBy(*group, "_pid").agg(*[fn[kind](f"_v_{name}").alias(f"_t_{name}")
                                                  for name, (kind, _) in aggregates.items()])
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(*group, "_pid", *[fn[kind](f"_t_{name}").over(earlier).alias(f"_p_{name}")
                                             for name, (kind, _) in aggregates.items()])
    joined = _join_slices(ranged, prefix, group)
    for name, (kind, _) in aggregates.items():
        local_v, prev_v = F.col(f"_l_{name}"), F.col(f"_p_{name}")
        value = (F.when(local_v.isNull(), prev_v).when(prev_v.isNull(), local_v).otherwise(local_v + prev_v)
                 if kind == "sum" else F.greatest(local_v, prev_v))
        joined = joined.withColumn(name, value)
    drop = ["_pid", "_idx"] + [f"_{k}_{name}" for name in aggregates for k in ("v", "l", "p")]
    return joined.drop(*drop)


def previous_in_group(numbered: DataFrame, group: list[str], number: str, cols: list[str],
                      prefix: str = "prev_") -> DataFrame:
    """Attach the ``cols`` of the row numbered one lower in the same group (left join)."""
    prev = numbered.select(*[F.col(g).alias(f"_p_{g}") for g in group],
                           (F.col(number) + 1).alias("_p_next"),
                           *[F.col(c).alias(f"{prefix}{c}") for c in cols])
    cond = numbered[number] == prev["_p_next"]
    for g in group:
        cond = cond & numbered[g].eqNullSafe(prev[f"_p_{g}"])
    return numbered.join(prev, cond, "left").drop("_p_next", *[f"_p_{g}" for g in group])
