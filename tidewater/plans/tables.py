"""Loading the named tables of a folder and the decoded listing rows they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.decode import decode_json, with_parsed
from tidewater.session import pin_utc
from tidewater.spec import LINEAGE, LISTING_SCHEMA


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One saved table; the session is pinned to UTC first, as all job times are UTC."""
    pin_utc(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def listing_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "listing_feed")


def good_listings(spark: SparkSession, tables_dir: str, keep=(*LINEAGE, "timestamp")) -> DataFrame:
    """Decoded good listing messages with the given message columns in front."""
    return decode_json(listing_messages(spark, tables_dir), LISTING_SCHEMA, keep=keep)


def parsed_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_parsed(listing_messages(spark, tables_dir), LISTING_SCHEMA)
