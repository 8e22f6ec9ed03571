"""File folders and file-backed topics."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.ranking import row_number_per_group
from tidewater.sources.topic import Topic, read_topic
from tidewater.streaming.control import start, validate_output_mode

# A file topic's offsets: batch id in the high bits, then the writing task and the
# row's place in that task, so offsets are unique and rise with the batch id.
TASK_BITS, ROW_BITS = 16, 24


def start_file_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict, fmt: str = "parquet",
                    partition_by: tuple[str, ...] = (), name: str | None = None) -> StreamingQuery:
    """Append a stream to a folder; the sink's own log makes it exactly-once."""
    validate_output_mode("append", "file")
    writer = (df.writeStream.format(fmt).outputMode("append").option("path", path)
                .option("checkpointLocation", checkpoint).trigger(**trigger))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return start(writer)


def topic_messages(df: DataFrame, topic: Topic, batch_id: int, value: str = "value",
                   key: str | None = None, headers: tuple[str, ...] = ()) -> DataFrame:
    """Rows as messages of a file topic.

    A file topic has no broker, so the writer assigns partitions (by key hash, or
    by value hash when there is no key) and offsets that rise with the batch id.
    """
    key_col = F.col(key).cast("string") if key else F.lit(None).cast("string")
    spread = F.coalesce(key_col, F.col(value), F.lit(""))
    return df.select(
        F.lit(topic.name).alias("topic"),
        F.pmod(F.xxhash64(spread), F.lit(topic.partitions)).cast("int").alias("partition"),
        _offset(batch_id).alias("offset"),
        F.current_timestamp().alias("timestamp"), key_col.alias("key"),
        F.col(value).cast("string").alias("value"), *[F.col(h) for h in headers])


def _offset(batch_id: int):
    mid = F.monotonically_increasing_id()
    task = F.shiftright(mid, 33).bitwiseAND((1 << TASK_BITS) - 1)
    row = mid.bitwiseAND((1 << ROW_BITS) - 1)
    return (F.shiftleft(F.lit(batch_id).cast("bigint"), TASK_BITS + ROW_BITS)
            + F.shiftleft(task, ROW_BITS) + row)


def _slice(path: str, batch_id: int, writer: str) -> str:
    """The folder of one batch; writers that share a path have their own slices."""
    return f"{path.rstrip('/')}/batch={batch_id:012d}" + (f"-{quote(writer, safe='')}" if writer else "")


def write_topic_batch(df: DataFrame, topic: Topic, batch_id: int, value: str = "value",
                      key: str | None = None, headers: tuple[str, ...] = (), writer: str = "") -> None:
    """Publish one batch; on a file topic a retried batch overwrites its own slice.

    Jobs that share a file topic each give their name as ``writer``.
    """
    if topic.kind == "kafka":
        msgs = df.select(F.col(key).cast("string").alias("key") if key else F.lit(None).cast("string").alias("key"),
                         F.col(value).cast("string").alias("value"),
                         _kafka_headers(headers).alias("headers") if headers else F.lit(None).alias("headers"))
        (msgs.write.format("kafka").option("kafka.bootstrap.servers", topic.location)
             .option("topic", topic.name).save())
        return
    msgs = topic_messages(df, topic, batch_id, value, key, headers)
    msgs.write.mode("overwrite").parquet(_slice(topic.location, batch_id, writer))


def append_to_live_topic(df: DataFrame, topic: Topic, order: list[str], batch_id: int, writer: str) -> None:
    """Publish rows to a topic that others write and read too, each at its partition's next offset.

    ``order`` names columns that tell all rows apart.  On a file topic the rows are spread over
    the partitions it has, and a retried batch gives every row its former place.
    """
    if topic.kind == "kafka":
        write_topic_batch(df, topic, batch_id, headers=tuple(order))
        return
    own = _slice(topic.location, batch_id, writer)
    others = read_topic(df.sparkSession, topic).where(~F.contains(F.input_file_name(), F.lit(own.rsplit("/", 1)[1])))
    last = {r["partition"]: r["last"] for r in others.groupBy("partition").agg(F.max("offset").alias("last")).collect()}
    if not last:
        raise ValueError(f"topic {topic.name} has no partition yet")
    partitions = F.array(*[F.lit(p).cast("int") for p in sorted(last)])
    placed = df.select("value", *order).withColumn(
        "_to", F.get(partitions, F.pmod(F.xxhash64(*order), F.lit(len(last))).cast("int")))
    numbered = row_number_per_group(placed, ["_to"], [F.col(c) for c in order], "_place")
    ends = F.create_map(*[F.lit(x).cast(kind) for pair in sorted(last.items()) for x, kind in zip(pair, ("int", "bigint"))])
    numbered.select(F.lit(topic.name).alias("topic"), F.col("_to").alias("partition"),
                    (ends[F.col("_to")] + F.col("_place")).alias("offset"), F.current_timestamp().alias("timestamp"),
                    F.lit(None).cast("string").alias("key"), "value").write.mode("overwrite").parquet(own)


def _kafka_headers(headers: tuple[str, ...]):
    return F.array(*[F.struct(F.lit(h).alias("key"), F.col(h).cast("string").cast("binary").alias("value"))
                     for h in headers])


def start_topic_sink(df: DataFrame, topic: Topic, checkpoint: str, trigger: dict, value: str = "value",
                     key: str | None = None, headers: tuple[str, ...] = (),
                     name: str | None = None) -> StreamingQuery:
    """Publish a stream to a topic with its own checkpoint."""
    validate_output_mode("append", "topic")
    if topic.kind == "kafka":
        msgs = df.select(F.col(key).cast("string").alias("key") if key else F.lit(None).cast("string").alias("key"),
                         F.col(value).cast("string").alias("value"),
                         *([_kafka_headers(headers).alias("headers")] if headers else []))
        writer = (msgs.writeStream.format("kafka").option("kafka.bootstrap.servers", topic.location)
                      .option("topic", topic.name).option("checkpointLocation", checkpoint).trigger(**trigger))
    else:
        writer = (df.writeStream.foreachBatch(
            lambda batch, batch_id: write_topic_batch(batch, topic, batch_id, value, key, headers))
            .option("checkpointLocation", checkpoint).trigger(**trigger))
    if name:
        writer = writer.queryName(name)
    return start(writer)


def start_console_sink(df: DataFrame, checkpoint: str, trigger: dict, mode: str = "append",
                       rows: int = 20) -> StreamingQuery:
    """Print a preview of each trigger's result."""
    writer = (df.writeStream.format("console").outputMode(mode).option("numRows", rows)
                .option("truncate", "false").option("checkpointLocation", checkpoint).trigger(**trigger))
    return start(writer)


def start_foreach_batch(df: DataFrame, handler, checkpoint: str, trigger: dict, mode: str = "append",
                        name: str | None = None) -> StreamingQuery:
    """Hand each micro-batch and its id to ``handler(batch_df, batch_id)``."""
    writer = (df.writeStream.foreachBatch(handler).outputMode(mode)
                .option("checkpointLocation", checkpoint).trigger(**trigger))
    if name:
        writer = writer.queryName(name)
    return start(writer)


def write_batch_folder(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet", writer: str = "") -> None:
    """One micro-batch into ``<path>/batch=<id>``, replacing a retried batch's files."""
    df.write.mode("overwrite").format(fmt).save(_slice(path, batch_id, writer))


def read_batch_folders(spark, path: str, fmt: str = "parquet") -> DataFrame:
    """Everything written by ``write_batch_folder`` under ``path``."""
    return spark.read.format(fmt).load(f"{path.rstrip('/')}/batch=*")


def read_batch_folder(spark, path: str, batch_id: int, writer: str = "") -> DataFrame:
    """What ``write_batch_folder`` has written as Parquet for one micro-batch."""
    return spark.read.parquet(_slice(path, batch_id, writer))
