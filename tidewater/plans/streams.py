"""Streaming listing jobs over a topic.

Each ``*_job`` function takes a ``Topic`` and a work folder, runs the job to
completion (drain once) and returns what its sink holds.  The ``(spark,
tables_dir)`` functions read the saved listing topic table of a folder directly
as the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.decode import BAD, decode_json, with_parsed
from tidewater.session import new_work_dir
from tidewater.sinks.files import write_batch_folder
from tidewater.sinks.folder_tables import FolderTables
from tidewater.sinks.jdbc import stream_id
from tidewater.sources.topic import Topic, read_topic_stream
from tidewater.spec import (LINEAGE, LISTING_FIELDS, LISTING_SCHEMA, LISTING_SCHEMA_NOTATION,
                            ORDER_SCHEMA_NOTATION, InputSpec, JobSpec, SinkSpec)
from tidewater.streaming.control import checkpoint_location, run_to_end, start, trigger_for
from tidewater.streaming.job import start_job

LISTING_TOPIC = "crawl.price.listing"
ORDER_TOPIC = "crawl.order.detail"
LISTING_JOB, LISTING_UPDATE_TIME = "listing_price_jp", "20260302180000"
ORDER_JOB, ORDER_UPDATE_TIME = "order_detail_sync", "20260110120000"


def listing_topic(tables_dir: str) -> Topic:
    return Topic(LISTING_TOPIC, f"{tables_dir.rstrip('/')}/listing_feed.parquet")


def error_topic(root: str, source: str) -> Topic:
    name = source + "_error_data"
    return Topic(name, f"{root.rstrip('/')}/topics/{name}")


def listing_spec(sinks, version: str = "1", frequency: int = 0, sql: str | None = None,
                 job_name: str = LISTING_JOB, **kw) -> JobSpec:
    return JobSpec(job_name=job_name, version=version, update_time=LISTING_UPDATE_TIME,
                   input=InputSpec(LISTING_TOPIC, "json", LISTING_SCHEMA_NOTATION),
                   sql=sql, sinks=tuple(sinks), frequency=frequency, **kw)


def read_topic_folder(spark: SparkSession, topic: Topic) -> DataFrame:
    return spark.read.parquet(f"{topic.location.rstrip('/')}/*/*.parquet")


# ------------------------------------------------------------------ ingest to files

def ingest_files_job(spark: SparkSession, topic: Topic, root: str, version: str = "1",
                     frequency: int = 0, max_per_trigger: int | None = None) -> str:
    """Decode, divert bad messages to the error topic, append good rows with lineage
    to ``<root>/listings``.  Returns the output folder."""
    out = f"{root}/listings"
    spec = listing_spec([SinkSpec("files", "file", {"path": out})], version, frequency,
                        sql="SELECT " + ", ".join(f"`{c}`" for c in LINEAGE + LISTING_FIELDS) + " FROM input_stream")
    run = start_job(spark, spec, topic, root, max_per_trigger=max_per_trigger,
                    dead_letter_topic=error_topic(root, topic.name))
    run.wait()
    return out


def listing_ingest_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole job: good listings with lineage appended to a Parquet folder."""
    root = new_work_dir(spark, "listing-ingest")
    return spark.read.parquet(ingest_files_job(spark, listing_topic(tables_dir), root))


def stream_trigger_once(spark: SparkSession, tables_dir: str, frequency: int = 0) -> DataFrame:
    """The ingest with a zero interval: drains what is available once, then stops."""
    root = new_work_dir(spark, "trigger-once")
    out = ingest_files_job(spark, listing_topic(tables_dir), root, frequency=frequency)
    return spark.read.parquet(out).select(*LINEAGE, "seed_unique", "fetch_time")


# ------------------------------------------------------------------ dead letters

def dead_letter_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undecodable listings wrapped in envelopes on the source topic's error topic."""
    root = new_work_dir(spark, "dead-letter")
    src = listing_topic(tables_dir)
    target = error_topic(root, src.name)
    spec = listing_spec([SinkSpec("discard", "foreach", {"write": lambda b, i: None})])
    start_job(spark, spec, src, root, dead_letter_topic=target).wait()
    msgs = read_topic_folder(spark, target)
    return msgs.select("source_partition", "source_offset", F.col("topic").alias("target_topic"), "value")


def dead_letter_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead-letter envelopes appended to day folders keyed by the message's own day."""
    root = new_work_dir(spark, "dead-letter-archive")
    out = archive_dead_letters(spark, Topic("dead_letters", f"{tables_dir.rstrip('/')}/dead_letters.parquet"), root)
    return read_archive(spark, out).select(*LINEAGE, "day", "value")


def archive_dead_letters(spark: SparkSession, topic: Topic, root: str, max_per_trigger: int | None = None) -> str:
    """Archive non-null envelopes into ``data_part_<yyyyMMdd>`` folders by message day.

    Each micro-batch writes its rows of a day to ``data_part_<day>/batch=<id>``,
    replacing that slice if the batch is retried, and the checkpoint makes a
    restart continue after the last committed batch, so every message is archived
    exactly once.  The days of one batch are few (bounded by the batch's time span).
    """
    stream = read_topic_stream(spark, topic, max_per_trigger=max_per_trigger)
    rows = stream.where(F.col("value").isNotNull()).select(
        *LINEAGE, F.date_format("timestamp", "yyyyMMdd").alias("day"), "value")
    out = f"{root}/archive"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            days = [r["day"] for r in batch.select("day").distinct().collect()]
            for day in days:
                write_batch_folder(batch.where(F.col("day") == day), f"{out}/data_part_{day}", batch_id)
        finally:
            batch.unpersist()

    q = start(rows.writeStream.foreachBatch(per_batch)
              .option("checkpointLocation", checkpoint_location(root, "dead_letter_archive", "1", "archive"))
              .trigger(availableNow=True))
    run_to_end([q])
    return out


def read_archive(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out.rstrip('/')}/data_part_*/batch=*")


# ------------------------------------------------------------------ order ingest

def order_ingest_job(spark: SparkSession, topic: Topic, root: str) -> str:
    out = f"{root}/orders"
    spec = JobSpec(job_name=ORDER_JOB, version="1", update_time=ORDER_UPDATE_TIME,
                   input=InputSpec(ORDER_TOPIC, "json", ORDER_SCHEMA_NOTATION),
                   sql="SELECT topic, partition, offset, order1.uid AS uid, order1.time AS time, "
                       "order1.itemsinfo AS items FROM input_stream",
                   sinks=(SinkSpec("files", "file", {"path": out}),))
    start_job(spark, spec, topic, root, dead_letter_topic=error_topic(root, topic.name)).wait()
    return out


def order_ingest_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole job: nested orders decoded and appended to a folder, bad ones diverted."""
    root = new_work_dir(spark, "order-ingest")
    out = order_ingest_job(spark, Topic(ORDER_TOPIC, f"{tables_dir.rstrip('/')}/order_feed.parquet"), root)
    return spark.read.parquet(out)


# ------------------------------------------------------------------ output topic

def ingest_topic_job(spark: SparkSession, topic: Topic, root: str) -> Topic:
    """Republish every good listing as a JSON message with no key on an output topic."""
    out_topic = Topic("crawl.price.listing.decoded", f"{root}/topics/crawl.price.listing.decoded")

    def encode(df: DataFrame) -> DataFrame:
        return df.select(F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
                         F.to_json(F.struct(*[F.col(c) for c in LISTING_FIELDS])).alias("value"))

    spec = listing_spec([SinkSpec("topic", "topic", {"topic": out_topic, "encode": encode,
                                                     "headers": ("source_partition", "source_offset")})])
    start_job(spark, spec, topic, root, dead_letter_topic=error_topic(root, topic.name)).wait()
    return out_topic


def listing_ingest_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "ingest-topic")
    out_topic = ingest_topic_job(spark, listing_topic(tables_dir), root)
    return read_topic_folder(spark, out_topic).select("source_partition", "source_offset", "value")


# ------------------------------------------------------------------ run counters

def run_status_job(spark: SparkSession, topic: Topic, root: str, max_per_trigger: int | None = None) -> FolderTables:
    """Count total, finished and error messages under the run key, in a status row that every batch updates.

    A retried batch counts once, so the row never depends on how batches were cut.  Returns
    the tables that hold it, in the job's shared folder.
    """
    spec = listing_spec([SinkSpec("none", "foreach", {"write": lambda b, i: None})])
    status = FolderTables(f"{root}/tables")

    def count(batch: DataFrame, batch_id: int) -> None:
        row = with_parsed(batch, LISTING_SCHEMA).agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col(BAD)).alias("error")).first()
        status.count_batch(batch.sparkSession, spec.run_key, stream_id(batch), batch_id, row["total"] - row["error"], row["error"])

    stream = read_topic_stream(spark, topic, max_per_trigger=max_per_trigger)
    q = (stream.writeStream.foreachBatch(count)
               .option("checkpointLocation", checkpoint_location(root, spec.job_name, spec.version, "status"))
               .trigger(**trigger_for(0)).start())
    run_to_end([q])
    return status


def status_rows(spark: SparkSession, status: FolderTables) -> DataFrame:
    return status.run_status(spark).select("run_key", "total", "finished", "error")


def run_status_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "run-status")
    return status_rows(spark, run_status_job(spark, listing_topic(tables_dir), root))


def sink_console_preview(spark: SparkSession, tables_dir: str, rows: int = 20) -> DataFrame:
    """Print a preview of the running per-platform count at each trigger.

    Returns the previewed rows of the last trigger.
    """
    root = new_work_dir(spark, "console")
    good = _good_stream(spark, listing_topic(tables_dir))
    counts = good.groupBy("platform").agg(F.count(F.lit(1)).alias("listings"))
    out = f"{root}/preview"

    def preview(batch: DataFrame, batch_id: int) -> None:
        shown = batch.orderBy(F.col("listings").desc(), F.col("platform").asc_nulls_first()).limit(rows)
        shown.show(rows, truncate=False)
        shown.write.mode("overwrite").parquet(out)

    q = (counts.writeStream.outputMode("complete").foreachBatch(preview)
               .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    run_to_end([q])
    return spark.read.parquet(out)


def _good_stream(spark: SparkSession, topic: Topic, max_per_trigger: int | None = None) -> DataFrame:
    stream = read_topic_stream(spark, topic, max_per_trigger=max_per_trigger)
    return decode_json(stream, LISTING_SCHEMA, keep=[*LINEAGE, "timestamp"])


def good_listing_stream(spark: SparkSession, topic: Topic, max_per_trigger: int | None = None) -> DataFrame:
    """Decoded good listings of a topic as a stream, with lineage and message timestamp."""
    return _good_stream(spark, topic, max_per_trigger)


# ------------------------------------------------------------------ text input

PROFILE_TOPIC = "member.profile.text"


def profile_ingest_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole job over the ampersand-separated profile topic: decode the text by
    position, keep members with an id through the SQL step, append to a folder."""
    from tidewater.spec import PROFILE_FIELDS
    root = new_work_dir(spark, "profile-ingest")
    out = f"{root}/profiles"
    spec = JobSpec(job_name="member_profile_sync", version="1", update_time="20260301000000",
                   input=InputSpec(PROFILE_TOPIC, "text", text_fields=tuple(PROFILE_FIELDS), text_split="&"),
                   sql="SELECT `topic`, `partition`, `offset`, id, name, sex, height FROM input_stream "
                       "WHERE id IS NOT NULL AND id <> ''",
                   sinks=(SinkSpec("files", "file", {"path": out}),))
    start_job(spark, spec, Topic(PROFILE_TOPIC, f"{tables_dir.rstrip('/')}/profile_feed.parquet"), root).wait()
    return spark.read.parquet(out)
