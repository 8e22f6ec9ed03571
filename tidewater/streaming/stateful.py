"""Stateful stream operators: running counts, event-time windows, late-data
watermarks, newest row per key, bounded de-duplication and changelogs.

State grows with the number of keys; a watermark bounds it wherever the
semantics allow (windows, de-duplication).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.timefmt import epoch_millis_to_timestamp
from tidewater.operators.ranking import last_per_group
from tidewater.sinks.files import read_batch_folders, write_batch_folder


def with_event_time(rows: DataFrame, epoch_ms: str = "fetch_time", name: str = "event_time") -> DataFrame:
    """Event time as a timestamp from epoch milliseconds; rows without one are dropped."""
    return rows.where(F.col(epoch_ms).isNotNull()).withColumn(name, epoch_millis_to_timestamp(F.col(epoch_ms)))


def windowed_counts(rows: DataFrame, size: str, slide: str | None = None, keys: tuple[str, ...] = (),
                    event_time: str = "event_time", watermark: str | None = None) -> DataFrame:
    """Rows per event-time window (tumbling, or sliding with ``slide``) and key.

    With ``watermark`` a window is finalized, and rows arriving for it later are
    dropped, once the watermark passes its end.
    """
    src = rows.withWatermark(event_time, watermark) if watermark else rows
    win = F.window(event_time, size, slide) if slide else F.window(event_time, size)
    counts = src.groupBy(win.alias("window"), *keys).agg(F.count(F.lit(1)).alias("listings"))
    return counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                         *keys, "listings")


def newest_per_key(rows: DataFrame, key: str, order: list[Column], payload: list[str]) -> DataFrame:
    """Newest row per key as a streaming aggregate (``max_by`` over an order struct)."""
    return last_per_group(rows, [key], order, payload)


def dedup_within_watermark(rows: DataFrame, key: str, event_time: str, delay: str) -> DataFrame:
    """One row per key while the watermark (max event time - ``delay``) keeps its state."""
    return rows.withWatermark(event_time, delay).dropDuplicatesWithinWatermark([key])


# ---------------------------------------------------------------- update logs

def append_updates(folder: str):
    """A ``foreachBatch`` handler storing each batch's updated rows under its batch id."""
    def handler(batch: DataFrame, batch_id: int) -> None:
        write_batch_folder(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), folder, batch_id)
    return handler


def latest_state(spark, folder: str, keys: list[str], columns: list[str]) -> DataFrame:
    """Current result of an update-mode query: each key's row from its latest batch."""
    updates = read_batch_folders(spark, folder)
    return last_per_group(updates, keys, [F.col("batch_id")], columns).select(*keys, *[c for c in columns if c not in keys])


def replace_snapshot(folder: str):
    """A ``foreachBatch`` handler for complete mode: the latest batch replaces the snapshot."""
    def handler(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(folder)
    return handler


def changelog_handler(folder: str, key: str, value: str):
    """``foreachBatch`` handler turning update-mode rows into a changelog.

    For each updated key the batch emits a retraction of the key's previous row
    when the value changed, and an add of the new row.  Previous values come from
    a snapshot of the last value per key that each batch writes under its own id
    (``<folder>_snapshot``), so a batch reads one snapshot the size of the key set,
    not the whole log, and a retried batch emits exactly the same changes.
    """
    snapshots = folder.rstrip("/") + "_snapshot"

    def previous(spark, batch_id: int, key_type, dtype) -> DataFrame:
        if batch_id == 0:
            return spark.createDataFrame([], T.StructType([T.StructField(key, key_type),
                                                           T.StructField("_prev", dtype)]))
        try:
            return spark.read.parquet(f"{snapshots}/batch={batch_id - 1:012d}").select(
                key, F.col(value).alias("_prev"))
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
        log = read_batch_folders(spark, folder).where(F.col("batch_id") < batch_id)
        return last_per_group(log.where("is_add"), [key], [F.col("batch_id")], [value]) \
            .withColumnRenamed(value, "_prev")

    def handler(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.select(F.col(key), F.col(value)).persist()
        prev = previous(spark, batch_id, batch.schema[key].dataType, batch.schema[value].dataType).persist()
        joined = new.join(prev, new[key].eqNullSafe(prev[key]), "left").select(new[key], new[value], "_prev")
        changed = joined.where(F.col("_prev").isNull() | (F.col("_prev") != F.col(value)))
        retract = changed.where(F.col("_prev").isNotNull()).select(
            F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(False).alias("is_add"), key,
            F.col("_prev").alias(value))
        add = changed.select(F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(True).alias("is_add"),
                             key, value)
        write_batch_folder(retract.unionByName(add), folder, batch_id)
        kept = prev.join(new, prev[key].eqNullSafe(new[key]), "left_anti").select(
            key, F.col("_prev").alias(value))
        write_batch_folder(kept.unionByName(new), snapshots, batch_id)
        new.unpersist()
        prev.unpersist()
    return handler
