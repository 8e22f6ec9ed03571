"""Triggers, output-mode checks, checkpoint layout and waiting for queries."""

from __future__ import annotations

import contextlib

from pyspark.errors import AnalysisException
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

OUTPUT_MODES = ("append", "update", "complete")


def trigger_for(frequency: int) -> dict:
    """A job's ``frequency`` in seconds as trigger arguments; zero or less drains once and stops."""
    if frequency <= 0:
        return {"availableNow": True}
    return {"processingTime": f"{frequency} seconds"}


def checkpoint_location(root: str, job_name: str, version: str, query: str) -> str:
    """``<root>/<job>_<version>/<query>``: a restart resumes, a new version starts afresh."""
    return f"{root.rstrip('/')}/{job_name}_{version}/{query}"


def validate_output_mode(mode: str, sink_kind: str) -> None:
    """Refuse modes a sink cannot support before any query starts.

    Spark itself refuses, at ``start()`` and before the first batch, an output mode
    the result cannot support (append on an aggregate without a watermark,
    complete without an aggregate); ``start`` below reports that as ``ValueError``.
    """
    if mode not in OUTPUT_MODES:
        raise ValueError(f"unknown output mode {mode!r}")
    if sink_kind in ("file", "topic") and mode != "append":
        raise ValueError(f"a {sink_kind} sink only supports append mode; use a foreachBatch sink to update")


def start(writer: DataStreamWriter) -> StreamingQuery:
    """Start a query, turning Spark's unsupported-operation errors into ``ValueError``."""
    try:
        return writer.start()
    except AnalysisException as exc:
        raise ValueError(f"query refused before start: {exc}") from exc


def run_to_end(queries: list[StreamingQuery], once: bool = True, timeout: float | None = None) -> None:
    """Wait for drain-once queries to stop, or drain periodic ones and stop them.

    Raises the first query failure.
    """
    for q in queries:
        if q.isActive:
            if once:
                q.awaitTermination(timeout)
            else:
                q.processAllAvailable()
                q.stop()
        exc = q.exception()
        if exc is not None:
            raise RuntimeError(f"query {q.name or q.id} failed: {exc}")


@contextlib.contextmanager
def late_rows_against_current_watermark(spark):
    """Start queries inside this block to drop late rows by the watermark in force
    when each micro-batch starts.

    By default Spark judges late rows by the previous batch's watermark, which
    lets several stateful operators be chained.  A query with a single stateful
    operator can use the current one; the setting is captured when the query
    starts, so the session is restored right after.
    """
    key = "spark.sql.streaming.statefulOperator.allowMultiple"
    before = spark.conf.get(key, "true")
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, before)
