"""The offset ledger: saved read positions per job, version, topic and partition.

Positions are 64-bit.  The ledger is append-only; the row with the latest
``saved_at`` (ties: larger offset) is current.  A partition with no row starts at
the earliest offset, written as -2 as topic clients do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.deadletter import latest_cursor

EARLIEST = -2
LEDGER_COLUMNS = ["job_name", "version", "topic", "partition", "offset", "saved_at"]


def current_positions(ledger: DataFrame, job_name: str | None = None, version: str | None = None,
                      topic: str | None = None) -> DataFrame:
    rows = ledger
    if job_name is not None:
        rows = rows.where(F.col("job_name") == job_name)
    if version is not None:
        rows = rows.where(F.col("version") == version)
    if topic is not None:
        rows = rows.where(F.col("topic") == topic)
    return latest_cursor(rows, ["job_name", "version", "topic", "partition"])


def resume_positions(partitions: DataFrame, ledger: DataFrame, job_name: str, version: str,
                     topic: str) -> DataFrame:
    """Start offset per partition: stored offset + 1, or -2 when never stored.

    ``partitions`` holds the topic's ``partition`` ids.
    """
    stored = current_positions(ledger, job_name, version, topic).select("partition", "offset")
    parts = partitions.select("partition").distinct()
    joined = parts.join(stored, "partition", "left")
    return joined.select(F.lit(topic).alias("topic"), "partition",
                         F.when(F.col("offset").isNull(), F.lit(EARLIEST).cast("bigint"))
                          .otherwise(F.col("offset") + 1).alias("start_offset"))


def starting_offsets_json(positions: DataFrame) -> DataFrame:
    """One row holding the ``startingOffsets`` JSON of a topic reader: {"topic": {"0": 42, "1": -2}}."""
    per_topic = positions.groupBy("topic").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("partition").cast("string"), "start_offset"))).alias("m"))
    return per_topic.agg(
        F.to_json(F.map_from_entries(F.collect_list(F.struct("topic", "m")))).alias("starting_offsets"))


def ledger_rows(batch: DataFrame, job_name: str, version: str, saved_at) -> DataFrame:
    """The highest offset read per topic and partition, as new ledger rows."""
    return batch.groupBy("topic", "partition").agg(F.max("offset").alias("offset")).select(
        F.lit(job_name).alias("job_name"), F.lit(version).alias("version"), "topic", "partition",
        "offset", F.lit(saved_at).cast("timestamp").alias("saved_at"))
