"""Ampersand-separated member profile text: decoding, re-encoding, latest per id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.decode import decode_delimited
from tidewater.operators.encode import encode_delimited
from tidewater.operators.ranking import last_per_group
from tidewater.plans.tables import table
from tidewater.spec import LINEAGE, PROFILE_FIELDS


def decode_profiles(messages: DataFrame, keep=LINEAGE) -> DataFrame:
    return decode_delimited(messages, PROFILE_FIELDS, "&", keep=keep)


def profile_text_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile messages split by position into id, name, sex and height text."""
    return decode_profiles(table(spark, tables_dir, "profile_feed"))


def encode_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded profiles back to '&'- and ','-separated text, four fields each."""
    rows = profile_text_decode(spark, tables_dir)
    return rows.select(*LINEAGE, encode_delimited(PROFILE_FIELDS, "&").alias("amp_value"),
                       encode_delimited(PROFILE_FIELDS, ",").alias("comma_value"))


def latest_profiles(rows: DataFrame) -> DataFrame:
    """The latest message per non-empty id: newest timestamp, then partition, then offset."""
    keyed = rows.where(F.col("id").isNotNull() & (F.col("id") != ""))
    return last_per_group(keyed, ["id"], [F.col("timestamp"), F.col("partition"), F.col("offset")],
                          ["name", "sex", "height", "partition", "offset"])


# Reference SQL (DuckDB dialect) over a view named profile_feed.
PROFILE_DECODE_SQL = """
WITH s AS (SELECT topic, "partition", "offset", string_split(value, '&') AS p FROM profile_feed)
SELECT topic, "partition", "offset", p[1] AS id, p[2] AS name, p[3] AS sex, p[4] AS height FROM s
"""

PROFILE_ENCODE_SQL = """
WITH d AS (""" + PROFILE_DECODE_SQL + """)
SELECT topic, "partition", "offset",
       concat_ws('&', coalesce(id, ''), coalesce(name, ''), coalesce(sex, ''), coalesce(height, '')) AS amp_value,
       concat_ws(',', coalesce(id, ''), coalesce(name, ''), coalesce(sex, ''), coalesce(height, '')) AS comma_value
FROM d
"""
