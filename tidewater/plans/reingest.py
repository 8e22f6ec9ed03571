"""Replaying dead letters into the live topic of a running ingest, with its books checked.

The listing job ingests the live topic, one job's dead letters are sent back to it, and the
same job goes on from its ledger.  Its counters and offsets then show that each re-sent record
was read once: both grow by exactly the number of records sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.offsets import resume_positions
from tidewater.plans.deadletters import run_replay
from tidewater.plans.stores import latest_ledger, ledger_save_job
from tidewater.plans.streams import LISTING_JOB
from tidewater.sinks.current import Database
from tidewater.sinks.folder_tables import FolderTables
from tidewater.sources.topic import Topic, read_topic
from tidewater.streaming.job import read_ledger

BOOKS = "stage string, run_key string, total bigint, finished bigint, error bigint, offset_sum bigint"


def _books(spark: SparkSession, stage: str, ledger: str, counters: Database | FolderTables) -> tuple:
    """The job's status row and the sum of its latest offsets."""
    status = counters.run_status(spark).first()
    offsets = latest_ledger(spark, ledger, LISTING_JOB, "1").agg(F.sum("offset").alias("sum")).first()["sum"]
    return stage, status["run_key"], status["total"], status["finished"], status["error"], offsets


def replay_and_reingest(spark: SparkSession, live: Topic, letters: DataFrame, cursors: str, root: str,
                        counters: Database | FolderTables) -> DataFrame:
    """Ingest ``live``, replay ``letters`` into it and ingest what was sent.

    ``cursors`` is the ledger folder of the replay, ``root`` the job's own folder, where its
    ledger, data and dead letters go.  Returns the books before and after the replay.
    """
    ledger = f"{root}/ledger"
    ledger_save_job(spark, live, root, ledger, counters=counters)
    before = _books(spark, "before", ledger, counters)
    run_replay(spark, letters, cursors, f"{root}/topics", LISTING_JOB, live=live)
    # Fixed now: the ledger that they come from grows while the job runs.
    resume = resume_positions(read_topic(spark, live), read_ledger(spark, ledger), LISTING_JOB, "1", live.name)
    resume = spark.createDataFrame(resume.collect(), resume.schema)
    ledger_save_job(spark, live, root, ledger, starting=resume, counters=counters)
    return spark.createDataFrame([before, _books(spark, "after", ledger, counters)], BOOKS)
