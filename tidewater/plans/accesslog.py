"""Access log parsing and hit counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import accesslog as al
from tidewater.plans.tables import table


def parse_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First host, request time (null when unparseable), path and status per line."""
    fields = al.log_fields(F.col("line"))
    return table(spark, tables_dir, "access_log").select(
        al.first_host(fields).alias("host"), al.request_time(fields).alias("ts"),
        al.request_path(fields).alias("path"), al.status(fields).alias("status"))


def access_log_time_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's time as padded and unpadded folder paths and five integer parts."""
    ts = F.col("ts")
    return parse_access_log(spark, tables_dir).select(
        F.date_format(ts, "yyyy/MM/dd/HH/mm").alias("padded"),
        F.date_format(ts, "y/M/d/H/m").alias("unpadded"),
        F.year(ts).alias("year"), F.month(ts).alias("month"), F.dayofmonth(ts).alias("day"),
        F.hour(ts).alias("hour"), F.minute(ts).alias("minute"))


def hits_per_path_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per route (path without query string) and hour."""
    parsed = parse_access_log(spark, tables_dir).where(F.col("ts").isNotNull() & F.col("path").isNotNull())
    return parsed.groupBy(al.route(F.col("path")).alias("route"),
                          F.date_trunc("hour", F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("hits"))


# Reference SQL (DuckDB dialect) for the same results, over a view named access_log.
ACCESS_LOG_PARSE_SQL = """
WITH f AS (SELECT string_split(line, '|||') AS f FROM access_log)
SELECT split_part(f[1], ',', 1) AS host,
       try_strptime(split_part(f[3], ' ', 1), '%d/%b/%Y:%H:%M:%S') AS ts,
       string_split(f[4], ' ')[2] AS path,
       f[5] AS status
FROM f
"""

ACCESS_LOG_TIME_PARTS_SQL = """
WITH p AS (""" + ACCESS_LOG_PARSE_SQL + """)
SELECT strftime(ts, '%Y/%m/%d/%H/%M') AS padded,
       CAST(year(ts) AS VARCHAR) || '/' || CAST(month(ts) AS VARCHAR) || '/' || CAST(day(ts) AS VARCHAR)
         || '/' || CAST(hour(ts) AS VARCHAR) || '/' || CAST(minute(ts) AS VARCHAR) AS unpadded,
       CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day,
       CAST(hour(ts) AS INTEGER) AS hour, CAST(minute(ts) AS INTEGER) AS minute
FROM p
"""

ACCESS_LOG_HITS_SQL = """
WITH p AS (""" + ACCESS_LOG_PARSE_SQL + """)
SELECT split_part(path, '?', 1) AS route, date_trunc('hour', ts) AS hour, count(*) AS hits
FROM p WHERE ts IS NOT NULL AND path IS NOT NULL
GROUP BY 1, 2
"""
