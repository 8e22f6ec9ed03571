"""Offset-ledger reports: resume positions and remaining lag per partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.offsets import current_positions, resume_positions
from tidewater.plans.tables import table

LISTING_TOPIC = "crawl.price.listing"
LISTING_JOB = "listing_price_jp"


def offset_resume_positions(spark: SparkSession, tables_dir: str, job_name: str = LISTING_JOB,
                            version: str = "1", topic: str = LISTING_TOPIC) -> DataFrame:
    """Where the job resumes on each partition of the listing topic."""
    msgs = table(spark, tables_dir, "listing_feed").where(F.col("topic") == topic)
    return resume_positions(msgs, table(spark, tables_dir, "offset_ledger"), job_name, version, topic)


def topic_lag(messages: DataFrame, ledger: DataFrame, topic: str) -> DataFrame:
    """Messages beyond each job version's stored offset, per partition of the topic.

    The job-version x partition grid is built from the partition list as a scalar
    subquery (bounded by the partition count) and exploded per job version; each
    message then meets the few job versions of its partition through a broadcast
    join, so the count is a plain aggregate.
    """
    msgs = messages.where(F.col("topic") == topic).select("partition", "offset")
    partitions = msgs.select(F.array_sort(F.collect_set("partition")).alias("p")).scalar()
    jobs = ledger.where(F.col("topic") == topic).select("job_name", "version").distinct()
    grid = jobs.select("job_name", "version", F.explode(partitions).alias("partition"))
    stored = current_positions(ledger, topic=topic).select("job_name", "version", "partition",
                                                           F.col("offset").alias("stored"))
    grid = grid.join(stored, ["job_name", "version", "partition"], "left")
    beyond = msgs.join(grid, "partition", "inner").where(
        F.col("stored").isNull() | (F.col("offset") > F.col("stored")))
    lag = beyond.groupBy("job_name", "version", "partition").agg(F.count(F.lit(1)).alias("lag"))
    return grid.join(lag, ["job_name", "version", "partition"], "left").select(
        "job_name", "version", "partition", "stored", F.coalesce(F.col("lag"), F.lit(0)).alias("lag"))


def topic_lag_per_partition(spark: SparkSession, tables_dir: str, topic: str = LISTING_TOPIC) -> DataFrame:
    return topic_lag(table(spark, tables_dir, "listing_feed"), table(spark, tables_dir, "offset_ledger"), topic)


# Reference SQL (DuckDB dialect) over views named listing_feed and offset_ledger.
RESUME_POSITIONS_SQL = """
WITH s AS (SELECT "partition", arg_max("offset", (saved_at, "offset")) AS stored FROM offset_ledger
           WHERE job_name = 'listing_price_jp' AND version = '1' AND topic = 'crawl.price.listing'
           GROUP BY 1),
     p AS (SELECT DISTINCT "partition" FROM listing_feed WHERE topic = 'crawl.price.listing')
SELECT 'crawl.price.listing' AS topic, p."partition",
       CASE WHEN s.stored IS NULL THEN -2 ELSE s.stored + 1 END AS start_offset
FROM p LEFT JOIN s ON p."partition" = s."partition"
"""

TOPIC_LAG_SQL = """
WITH j AS (SELECT DISTINCT job_name, version FROM offset_ledger WHERE topic = 'crawl.price.listing'),
     p AS (SELECT DISTINCT "partition" FROM listing_feed WHERE topic = 'crawl.price.listing'),
     s AS (SELECT job_name, version, "partition", arg_max("offset", (saved_at, "offset")) AS stored
           FROM offset_ledger WHERE topic = 'crawl.price.listing' GROUP BY 1, 2, 3),
     g AS (SELECT j.job_name, j.version, p."partition", s.stored
           FROM j CROSS JOIN p LEFT JOIN s ON s.job_name = j.job_name AND s.version = j.version
                                          AND s."partition" = p."partition")
SELECT g.job_name, g.version, g."partition", g.stored,
       (SELECT count(*) FROM listing_feed l WHERE l.topic = 'crawl.price.listing' AND l."partition" = g."partition"
          AND (g.stored IS NULL OR l."offset" > g.stored)) AS lag
FROM g
"""
