"""The ingest job: topic -> decode -> (dead letters) -> SQL step -> sinks.

``start_job`` starts one streaming query per sink, each with its own checkpoint
under ``<root>/<job>_<version>/``, plus a separately checkpointed dead-letter
query.  With an offset ledger the data sinks instead share one ``foreachBatch``
query that writes every sink first and the ledger rows second, so a saved
position never runs ahead of written data.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators import deadletter as dl
from tidewater.operators.decode import BAD, INPUT_SCHEMA_MISMATCH, decode_delimited, decode_json, with_parsed
from tidewater.operators.offsets import ledger_rows
from tidewater.sinks.current import Database
from tidewater.sinks.files import (start_console_sink, start_file_sink, start_foreach_batch,
                                   start_topic_sink, write_batch_folder, write_topic_batch)
from tidewater.sinks.folder_tables import FolderTables
from tidewater.sinks.jdbc import stream_id
from tidewater.sources.topic import Topic, read_topic_stream
from tidewater.spec import LINEAGE, InputSpec, JobSpec, SinkSpec, parse_schema
from tidewater.streaming.control import checkpoint_location, run_to_end, start, trigger_for
from tidewater.udfs import expand_json_result

DEAD_LETTER_QUERY = "_dead_letters"
LEDGER_QUERY = "_with_ledger"


@dataclass
class JobRun:
    """Handles of a started job."""
    spec: JobSpec
    root: str
    queries: list[StreamingQuery] = field(default_factory=list)

    def wait(self, timeout: float | None = None) -> None:
        run_to_end(self.queries, once=self.spec.frequency <= 0, timeout=timeout)

    def stop(self) -> None:
        for q in self.queries:
            if q.isActive:
                q.stop()


def start_positions(spark: SparkSession, settings: InputSpec) -> DataFrame | None:
    """The start offset of each partition that the input settings name; None to read from the earliest."""
    if settings.starting_offsets == "earliest":
        return None
    offsets = json.loads(settings.starting_offsets)
    rows = [(topic, int(partition), offset) for topic, parts in offsets.items() for partition, offset in parts.items()]
    return spark.createDataFrame(rows, "topic string, partition int, start_offset bigint")


def decode_stream(stream: DataFrame, spec: JobSpec) -> tuple[DataFrame, DataFrame | None]:
    """(good rows with lineage and timestamp, bad messages) of the job's input."""
    keep = [*LINEAGE, "timestamp"]
    if spec.input.data_type == "text":
        return decode_delimited(stream, list(spec.input.text_fields), spec.input.text_split, keep=keep), None
    schema = parse_schema(spec.input.schema)
    return decode_json(stream, schema, keep), with_parsed(stream, schema).where(F.col(BAD)).select(*LINEAGE, "timestamp", "value")


def register_names(spark: SparkSession, spec: JobSpec) -> None:
    """Make the job's functions and side tables known to its SQL step."""
    for fn in spec.functions:
        if isinstance(fn.func, str):
            spark.sql(fn.func)
        elif fn.func is not None:
            spark.udf.register(fn.name, fn.func, fn.return_type) if fn.return_type else \
                spark.udf.register(fn.name, fn.func)
    for alias, side in spec.side_tables.items():
        side.createOrReplaceTempView(alias)


def transform(good: DataFrame, spec: JobSpec) -> DataFrame:
    """Register functions and side tables, then run the SQL step (or pass rows through)."""
    register_names(good.sparkSession, spec)
    if not spec.sql:
        return good
    good.createOrReplaceTempView(spec.stream_view)
    result = good.sparkSession.sql(spec.sql)
    for fn in spec.functions:
        if fn.nest and fn.result_schema:
            result = expand_json_result(result, fn.name, fn.result_schema, fn.nest)
    return result


def dead_letter_envelopes(bad: DataFrame, spec: JobSpec) -> DataFrame:
    """Bad messages wrapped as ``job&update_time&INPUT_SCHEMA_MISMATCH&payload``."""
    return bad.select(F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
                      dl.envelope(spec.job_name, spec.update_time, INPUT_SCHEMA_MISMATCH,
                                  F.col("value")).alias("value"))


def write_sink_batch(batch: DataFrame, sink: SinkSpec, batch_id: int) -> None:
    """Write one micro-batch to one sink, idempotently per batch id."""
    o = sink.options
    if sink.kind == "file":
        write_batch_folder(batch, o["path"], batch_id, o.get("format", "parquet"))
    elif sink.kind == "topic":
        out = o["encode"](batch) if "encode" in o else batch
        write_topic_batch(out, o["topic"], batch_id, headers=tuple(o.get("headers", ())))
    elif sink.kind in ("jdbc_upsert", "jdbc_append", "index", "foreach"):
        o["write"](batch, batch_id)
    elif sink.kind == "console":
        batch.show(o.get("rows", 20), truncate=False)
    else:
        raise ValueError(f"unknown sink kind {sink.kind!r}")


def _start_sink(result: DataFrame, sink: SinkSpec, checkpoint: str, trigger: dict, mode: str) -> StreamingQuery:
    o = sink.options
    if sink.kind == "file":
        return start_file_sink(result, o["path"], checkpoint, trigger, o.get("format", "parquet"),
                               tuple(o.get("partition_by", ())), name=o.get("query_name"))
    if sink.kind == "topic":
        out = o["encode"](result) if "encode" in o else result
        return start_topic_sink(out, o["topic"], checkpoint, trigger, headers=tuple(o.get("headers", ())))
    if sink.kind == "console":
        return start_console_sink(result, checkpoint, trigger, mode, o.get("rows", 20))
    return start_foreach_batch(result, lambda b, i: write_sink_batch(b, sink, i), checkpoint, trigger, mode)


def start_job(spark: SparkSession, spec: JobSpec, topic: Topic, root: str, *,
              starting: DataFrame | None = None, max_per_trigger: int | None = None,
              dead_letter_topic: Topic | None = None, ledger_path: str | None = None,
              counters: Database | FolderTables | None = None) -> JobRun:
    """Start every query of the job and return their handles without waiting.

    With a ledger, ``counters`` is the store whose status row of this run is brought up to
    date with every batch.  Good messages are counted while the first sink is written.

    Start offsets, rate limit and watermark come from the input settings; ``starting`` and
    ``max_per_trigger`` go before them.
    """
    if not spec.sinks:
        raise ValueError("a job needs at least one sink")
    trigger = trigger_for(spec.frequency)
    run = JobRun(spec, root)
    starting = start_positions(spark, spec.input) if starting is None else starting
    stream = read_topic_stream(spark, topic, starting, max_per_trigger or spec.input.max_offsets_per_trigger or None)
    good, bad = decode_stream(stream, spec)
    if spec.input.watermark:
        good = good.withWatermark(*spec.input.watermark)

    if dead_letter_topic is not None and bad is not None:
        run.queries.append(start_topic_sink(
            dead_letter_envelopes(bad, spec), dead_letter_topic,
            checkpoint_location(root, spec.job_name, spec.version, DEAD_LETTER_QUERY), trigger,
            headers=("source_partition", "source_offset")))

    if ledger_path is None:
        result = transform(good, spec)
        for sink in spec.sinks:
            run.queries.append(_start_sink(result, sink, checkpoint_location(
                root, spec.job_name, spec.version, sink.name), trigger, spec.output_mode))
        return run

    def write_then_save(raw: DataFrame, batch_id: int) -> None:
        raw.persist()
        try:
            rows, _ = decode_stream(raw, spec)
            good = Observation()
            if counters is not None:
                rows = rows.observe(good, F.count(F.lit(1)).alias("finished"))
            result = transform(rows, spec)
            for sink in spec.sinks:
                write_sink_batch(result, sink, batch_id)
            if counters is not None:
                finished = good.get["finished"]
                counters.count_batch(raw.sparkSession, spec.run_key, stream_id(raw), batch_id, finished, raw.count() - finished)
            saved_at = raw.sparkSession.sql("SELECT current_timestamp() AS t").first()["t"]
            write_batch_folder(ledger_rows(raw, spec.job_name, spec.version, saved_at),
                               f"{ledger_path.rstrip('/')}/{spec.job_name}_{spec.version}", batch_id)
        finally:
            raw.unpersist()

    run.queries.append(start(stream.writeStream.foreachBatch(write_then_save)
                             .option("checkpointLocation",
                                     checkpoint_location(root, spec.job_name, spec.version, LEDGER_QUERY))
                             .trigger(**trigger)))
    return run


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """All rows of a ledger folder (seed files and rows saved by jobs)."""
    return spark.read.parquet(f"{ledger_path.rstrip('/')}/*/*/*.parquet")
