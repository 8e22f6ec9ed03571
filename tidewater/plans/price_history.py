"""Prices over time: what an ordered item cost in its shop listing, and each item's price periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.prices import clean_price
from tidewater.operators.asof import as_of_join
from tidewater.operators.ranking import previous_in_group, row_number_per_group
from tidewater.plans.orders import ORDER_TIME_PATTERN
from tidewater.plans.streams import (LISTING_TOPIC, LISTING_UPDATE_TIME, ORDER_TOPIC, ORDER_UPDATE_TIME, error_topic,
                                     listing_topic)
from tidewater.plans.tables import good_listings
from tidewater.session import new_work_dir
from tidewater.sinks.files import read_batch_folders, write_batch_folder
from tidewater.sinks.folder_tables import FolderTables
from tidewater.sources.topic import Topic
from tidewater.spec import (LISTING_SCHEMA_NOTATION, ORDER_SCHEMA_NOTATION, FunctionSpec, InputSpec, JobSpec, RecordSpec,
                            SinkSpec)
from tidewater.streaming.current import start_current_job
from tidewater.streaming.job import start_job
from tidewater.udfs import SQL_FUNCTIONS

ORDERED_ITEMS_SQL = """
SELECT `topic`, `partition`, `offset`, pos, item.itemid, item.price, order1.time AS time
FROM input_stream LATERAL VIEW posexplode(order1.itemsinfo) items AS pos, item
"""


def compare_with_listings(items: DataFrame, listings: DataFrame) -> DataFrame:
    """Ordered items with the crawled price that was in force when the order was placed.

    ``listings`` are decoded listings with lineage and timestamp.
    """
    at = F.when(F.col("time").rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
                F.unix_millis(F.try_to_timestamp("time", F.lit(ORDER_TIME_PATTERN))))
    prices = listings.select(F.col("item_id").alias("listed_item"), F.col("fetch_time").alias("at"), "timestamp", "partition", "offset",
                             F.col("fetch_time").alias("crawled_at"), clean_price("tax_price").alias("listed_price"))
    items = items.withColumn("listed_item", F.when(F.col("itemid") != "", F.col("itemid"))).withColumn("at", at)
    found = as_of_join(items, prices.where("listed_price IS NOT NULL"), "listed_item", "at",
                       ["timestamp", "partition", "offset"], ["crawled_at", "listed_price"])
    return found.select("topic", "partition", "offset", "pos", "itemid", "price", "crawled_at", "listed_price",
                        (F.col("price") - F.col("listed_price")).alias("difference"))


def order_price_job(spark: SparkSession, topic: Topic, listings: DataFrame, root: str) -> DataFrame:
    """Check every batch of orders against the listings; bad messages go to the error topic."""
    out = f"{root}/checked"

    def check(items: DataFrame, batch_id: int) -> None:
        write_batch_folder(compare_with_listings(items, items.sparkSession.table("listings")), out, batch_id)

    spec = JobSpec("order_price_check", "1", ORDER_UPDATE_TIME, InputSpec(ORDER_TOPIC, "json", ORDER_SCHEMA_NOTATION),
                   sql=ORDERED_ITEMS_SQL, side_tables={"listings": listings}, sinks=(SinkSpec("checked", "foreach", {"write": check}),))
    start_job(spark, spec, topic, root, dead_letter_topic=error_topic(root, topic.name)).wait()
    return read_batch_folders(spark, out).drop("batch")


def order_price_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = Topic(ORDER_TOPIC, f"{tables_dir.rstrip('/')}/order_feed.parquet")
    return order_price_job(spark, orders, good_listings(spark, tables_dir), new_work_dir(spark, "order-prices"))


# ---------------------------------------------------------------- price periods

CRAWLED_PRICES_SQL = """
SELECT * FROM (SELECT platform, item_id, fetch_time, clean_price(tax_price) AS price, timestamp AS message_time, `partition`, `offset`
               FROM input_stream WHERE platform IS NOT NULL AND item_id <> '' AND fetch_time IS NOT NULL)
WHERE price IS NOT NULL
"""


def price_periods(crawls: DataFrame) -> DataFrame:
    """One row per longest run of an item's crawls with the same price.

    ``crawls`` has one row per item (``changed_group``) and time.  Crawls are numbered in
    order and a period starts where the price before differs; the next period's start gives
    its end and length.  An item with many crawls is spread over tasks.
    """
    item = ["changed_group"]
    crawls = crawls.select("changed_group", "platform", "item_id", "fetch_time", "price")
    numbered = row_number_per_group(crawls, item, [F.col("fetch_time")], "place")
    starts = previous_in_group(numbered, item, "place", ["price"]).where("prev_price IS NULL OR prev_price <> price")
    latest_first = row_number_per_group(starts, item, [F.col("place").desc()], "from_end")
    periods = previous_in_group(latest_first, item, "from_end", ["fetch_time", "place"], "next_")
    periods = periods.join(crawls.groupBy(*item).agg(F.count("*").alias("total")), item)
    return periods.select("platform", "item_id", F.col("fetch_time").alias("valid_from"), F.col("next_fetch_time").alias("valid_to"), "price",
                          (F.coalesce("next_place", F.col("total") + 1) - F.col("place")).alias("crawls"), "changed_group")


def price_history_job(spark: SparkSession, topic: Topic, root: str, files_per_batch: int = 0) -> DataFrame:
    """Keep the price periods in a table; a late crawl corrects those of its item."""
    tables = FolderTables(f"{root}/tables")
    spec = JobSpec(
        "item_price_history", "1", LISTING_UPDATE_TIME,
        InputSpec(LISTING_TOPIC, "json", LISTING_SCHEMA_NOTATION, max_offsets_per_trigger=files_per_batch),
        functions=(FunctionSpec("clean_price", SQL_FUNCTIONS["clean_price"]),),
        records=RecordSpec(CRAWLED_PRICES_SQL, keys=("platform", "item_id", "fetch_time"),
                           order=("message_time", "partition", "offset"), groups=("platform", "item_id")),
        step=price_periods, sinks=(SinkSpec("history", "table", {"folder": tables.path, "table": "PRICE_HISTORY"}),))
    start_current_job(spark, spec, topic, root, error_topic(root, topic.name)).wait()
    return tables.results(spark, "PRICE_HISTORY").drop("changed_group")


def item_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_history_job(spark, listing_topic(tables_dir), new_work_dir(spark, "price-history"))
