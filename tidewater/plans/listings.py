"""Per-message listing jobs: decoding, checks, derived fields and encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import text as tx
from tidewater.functions import timefmt as tf
from tidewater.functions.prices import clean_price
from tidewater.operators import decode as dec
from tidewater.operators.encode import encode_json
from tidewater.operators.ranking import previous_in_group, row_number_per_group, running_per_group
from tidewater.plans.tables import good_listings, listing_messages
from tidewater.spec import LINEAGE, LISTING_FIELDS, LISTING_SCHEMA

# Default shop names per platform code, used when a listing names no shop.
DEFAULT_SHOP_NAMES = {"skr": "さくらや", "kmi": "くもいち"}


def decode_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good listing messages decoded with the declared 23-field schema."""
    return dec.decode_json(listing_messages(spark, tables_dir), LISTING_SCHEMA)


def decode_listings_with_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good listing messages with topic, partition and offset beside the fields."""
    return dec.decode_with_lineage(listing_messages(spark, tables_dir), LISTING_SCHEMA)


def split_malformed_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing message flagged good or bad, bad ones keeping their raw text."""
    return dec.split_malformed(listing_messages(spark, tables_dir), LISTING_SCHEMA)


def decode_listings_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict decode converting leaves to declared types (numeric text is a number)."""
    return dec.decode_json_coerce(listing_messages(spark, tables_dir), LISTING_SCHEMA)


def flag_all_null_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded rows flagged when all 23 fields are null."""
    rows = decode_listings_with_lineage(spark, tables_dir)
    return rows.select(*LINEAGE, dec.flag_all_null(LISTING_FIELDS).alias("all_null"))


def classify_listing_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape label of every non-null listing message."""
    msgs = listing_messages(spark, tables_dir).where(F.col("value").isNotNull())
    return dec.classify_shapes(msgs)


def shape_check_job(spark: SparkSession, tables_dir: str, job_name: str = "listing_price_jp",
                    update_time: str = "20260302180000") -> DataFrame:
    """Label every listing message by shape and send the non-OK ones, with their
    label as error type, to the listing topic's dead-letter topic.  Returns the labels."""
    from tidewater.operators.deadletter import envelope, error_topic
    from tidewater.session import new_work_dir
    from tidewater.sinks.files import write_topic_batch
    from tidewater.sources.topic import Topic

    msgs = listing_messages(spark, tables_dir).where(F.col("value").isNotNull())
    labelled = dec.classify_shapes(msgs, keep=[*LINEAGE, "value"]).checkpoint()
    bad = labelled.where(F.col("shape") != dec.SHAPE_OK).select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        envelope(job_name, update_time, F.col("shape"), F.col("value")).alias("value"))
    name = error_topic("crawl.price.listing")
    write_topic_batch(bad, Topic(name, f"{new_work_dir(spark, 'shape-check')}/topics/{name}"), 0,
                      headers=("source_partition", "source_offset"))
    return labelled.select(*LINEAGE, "shape")


def listing_json_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message read into a string map without a schema (null unless a strict object)."""
    msgs = listing_messages(spark, tables_dir)
    return msgs.select(*LINEAGE, dec.strict_object_map(F.col("value")).alias("fields"))


def clean_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned price, URL shop segment, title length and exclusion flag per listing."""
    rows = good_listings(spark, tables_dir)
    return rows.select(*LINEAGE,
                       clean_price(F.col("tax_price")).alias("price"),
                       tx.url_segment(F.col("item_url")).alias("url_segment"),
                       tx.code_points(F.col("title")).alias("title_len"),
                       tx.title_excluded(F.col("title")).alias("excluded"))


def default_shop_name(platform, shop_name):
    fallback = F.lit("")
    for code, name in reversed(list(DEFAULT_SHOP_NAMES.items())):
        fallback = F.when(platform == code, F.lit(name)).otherwise(fallback)
    return F.coalesce(shop_name, fallback)


def default_shop_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shop name, or the platform's default when the listing names none."""
    rows = good_listings(spark, tables_dir)
    return rows.select(*LINEAGE, "platform",
                       default_shop_name(F.col("platform"), F.col("shop_name")).alias("shop"),
                       F.col("shop_name").isNotNull().alias("has_shop"))


def distinct_product_crawls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct (product code, crawl time)."""
    return good_listings(spark, tables_dir).select("jan_code", "fetch_time").distinct()


def epoch_to_datetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawl time as timestamp, display text, day key and 14-digit number (UTC)."""
    rows = good_listings(spark, tables_dir)
    ts = tf.epoch_millis_to_timestamp(F.col("fetch_time"))
    return rows.select(*LINEAGE, ts.alias("crawl_time"), tf.display_time(ts).alias("crawl_text"),
                       tf.day_key(ts).alias("day_key"), tf.time_number(ts).alias("time_num"))


def encode_listings_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each decoded row, lineage included, as one JSON text."""
    rows = decode_listings_with_lineage(spark, tables_dir)
    return rows.select(*LINEAGE, encode_json(LINEAGE + LISTING_FIELDS).alias("value"))


def rank_listings_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number each product's listings from newest crawl to oldest (batch)."""
    rows = good_listings(spark, tables_dir).select(*LINEAGE, "jan_code", "fetch_time")
    ranked = row_number_per_group(
        rows, ["jan_code"],
        [F.col("fetch_time").desc_nulls_last(), F.col("partition").asc(), F.col("offset").asc()],
        name="rank")
    return ranked.select(*LINEAGE, "jan_code", "fetch_time", F.col("rank").cast("int").alias("rank"))


def run_rank_consecutive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-based place of each listing in its run of equal product codes.

    Runs are taken per topic partition in offset order, the unit in which a topic
    keeps order; bad messages are skipped and do not break runs.  Nothing is
    gathered per topic partition: rows are numbered by range, each row meets its
    predecessor through a join on (partition, number - 1), and the number of the
    run's first row is a running maximum computed by range as well.
    """
    part = ["topic", "partition"]
    rows = good_listings(spark, tables_dir).select(*LINEAGE, "jan_code").withColumn(
        "_code", F.coalesce(F.col("jan_code"), F.lit("")))
    numbered = row_number_per_group(rows, part, [F.col("offset").asc()], name="_n")
    with_prev = previous_in_group(numbered, part, "_n", ["_code"])
    starts = with_prev.withColumn("_start", F.when(~F.col("prev__code").eqNullSafe(F.col("_code")), F.col("_n")))
    runs = running_per_group(starts, part, [F.col("offset").asc()], {"_run_start": ("max", F.col("_start"))})
    return runs.select(*LINEAGE, "jan_code", (F.col("_n") - F.col("_run_start")).cast("int").alias("run_rank"))


def emoji_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles with emoji replaced by text aliases, so they fit three-byte UTF-8."""
    rows = good_listings(spark, tables_dir)
    converted = tx.emoji_to_alias(F.col("title"))
    return rows.select(*LINEAGE, "title", converted.alias("title_text"),
                       (~converted.rlike(r"[\x{10000}-\x{10FFFF}]")).alias("fits_3byte"))
