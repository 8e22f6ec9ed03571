"""The message topic a job reads.

A topic is either a Kafka topic (``kind="kafka"``, ``location`` = bootstrap
servers) or a folder of Parquet files with Kafka's reader columns
(``kind="files"``): ``topic, partition, offset, timestamp, key, value``.  The
folder binding serves tests and replays of saved topic tables; it is read as a
file stream, so each new file is a new slice of the topic and
``max_files_per_trigger`` bounds a micro-batch.  A location whose name ends in
``.parquet`` is a saved table, one file or a folder of part files; any other is a
folder of slices.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.offsets import EARLIEST, starting_offsets_json
from tidewater.session import pin_utc

TOPIC_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


@dataclass(frozen=True)
class Topic:
    name: str
    location: str
    kind: str = "files"                 # files or kafka
    subscribe_type: str = "subscribe"   # subscribe, subscribePattern or assign (kafka)
    partitions: int = 4                 # partitions of a file topic written by this library
    options: dict = field(default_factory=dict)


def _files_of(location: str) -> str:
    """Path pattern of a topic's files.

    The pattern for a saved table matches just its own name.  Spark's file stream takes a
    single file only through a pattern, and lists a folder's parts the same way.
    """
    location = location.rstrip("/")
    return f"{location[:-1]}[{location[-1]}]" if location.endswith(".parquet") else f"{location}/*/*.parquet"


def _file_reader(spark: SparkSession, topic: Topic, stream: bool, max_files_per_trigger: int | None):
    pin_utc(spark)
    reader = spark.readStream if stream else spark.read
    path = _files_of(topic.location)
    if stream:
        reader = reader.schema(spark.read.parquet(path).schema)
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for k, v in topic.options.items():
        reader = reader.option(k, v)
    return reader.parquet(path)


def _kafka_reader(spark: SparkSession, topic: Topic, stream: bool, starting_json: str | None,
                  ending_json: str | None, max_offsets_per_trigger: int | None):
    reader = (spark.readStream if stream else spark.read).format("kafka")
    reader = reader.option("kafka.bootstrap.servers", topic.location).option(topic.subscribe_type, topic.name)
    reader = reader.option("startingOffsets", starting_json or "earliest")
    if not stream:
        reader = reader.option("endingOffsets", ending_json or "latest")
    if stream and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    for k, v in topic.options.items():
        reader = reader.option(k, v)
    df = reader.load()
    return df.select("topic", "partition", "offset", "timestamp",
                     F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def _from_positions(df: DataFrame, starting: DataFrame | None) -> DataFrame:
    """Keep messages at or after each partition's start (-2 or no row: from the first).

    The positions, one per partition, are read once, so no micro-batch computes them again.
    """
    if starting is None:
        return df
    stored = starting.where(F.col("start_offset") != EARLIEST).select(_partition_key().alias("key"), "start_offset")
    starts = [F.lit(x) for row in stored.where("key IS NOT NULL").distinct().collect() for x in (row["key"], row["start_offset"])]
    if not starts:
        return df
    return df.where(F.coalesce(F.col("offset") >= F.element_at(F.create_map(*starts), _partition_key()), F.lit(True)))


def _partition_key() -> Column:
    return F.concat(F.col("partition").cast("string"), F.lit("/"), F.col("topic"))


def read_topic_stream(spark: SparkSession, topic: Topic, starting: DataFrame | None = None,
                      max_per_trigger: int | None = None) -> DataFrame:
    """The topic as a streaming DataFrame with the reader columns.

    ``starting`` holds ``topic, partition, start_offset`` (-2 = earliest), as
    ``resume_positions`` computes it.  ``max_per_trigger`` is a message limit on
    Kafka and a file limit on a file topic.
    """
    if topic.kind == "kafka":
        starting_json = None
        if starting is not None:
            starting_json = starting_offsets_json(starting).first()["starting_offsets"]
        return _kafka_reader(spark, topic, True, starting_json, None, max_per_trigger)
    return _from_positions(_file_reader(spark, topic, True, max_per_trigger), starting)


def read_topic(spark: SparkSession, topic: Topic, starting: DataFrame | None = None) -> DataFrame:
    """A bounded read of the topic from its start positions to the end seen now."""
    if topic.kind == "kafka":
        starting_json = None
        if starting is not None:
            starting_json = starting_offsets_json(starting).first()["starting_offsets"]
        return _kafka_reader(spark, topic, False, starting_json, None, None)
    return _from_positions(_file_reader(spark, topic, False, None), starting)
