"""Aggregate reports over decoded listings: counts, hourly price statistics,
price-drop alerts and approximate distinct counts and quantiles.

Every grouping here is a hash aggregate with map-side partial aggregation, so a
product or item holding a large share of the rows is reduced on each mapper
before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import timefmt as tf
from tidewater.functions.prices import clean_price
from tidewater.operators.ranking import first_per_group, previous_in_group, row_number_per_group
from tidewater.plans.tables import good_listings, table
from tidewater.spec import LINEAGE

# Relative standard deviation of the distinct-count sketch; keeps estimates well inside 5%.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def _priced(rows: DataFrame) -> DataFrame:
    return rows.withColumn("price", clean_price(F.col("tax_price")))


def count_listings_per_product(rows: DataFrame) -> DataFrame:
    return rows.groupBy("jan_code").agg(F.count(F.lit(1)).alias("listings"))


def hourly_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product and crawl hour: priced listings and their lowest, highest and mean price."""
    rows = _priced(good_listings(spark, tables_dir)).where(
        F.col("fetch_time").isNotNull() & F.col("price").isNotNull())
    hour = tf.hour_of(tf.epoch_millis_to_timestamp(F.col("fetch_time")))
    return rows.groupBy("jan_code", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("listings"), F.min("price").alias("low"),
        F.max("price").alias("high"), F.avg("price").alias("mean"))


def price_drop_alerts(spark: SparkSession, tables_dir: str, drop: float = 0.10) -> DataFrame:
    """Crawls whose price fell more than ``drop`` below the item's previous crawl.

    Redelivered messages (same ``seed_unique``) count once.  The previous crawl
    is found by numbering each item's crawls by range and joining on number - 1,
    so a busy item is never gathered into a single task.
    """
    rows = _priced(good_listings(spark, tables_dir)).where(
        F.col("item_id").isNotNull() & (F.col("item_id") != "") & F.col("platform").isNotNull()
        & F.col("fetch_time").isNotNull() & F.col("price").isNotNull())
    once = first_per_group(rows, ["seed_unique"], [F.col("partition"), F.col("offset")],
                           ["platform", "item_id", "fetch_time", "partition", "offset", "price"])
    numbered = row_number_per_group(
        once, ["platform", "item_id"],
        [F.col("fetch_time").asc(), F.col("partition").asc(), F.col("offset").asc()], name="_n")
    with_prev = previous_in_group(numbered, ["platform", "item_id"], "_n", ["price"])
    return with_prev.where(F.col("price") < F.col("prev_price") * (1 - drop)).select(
        "platform", "item_id", "fetch_time", "partition", "offset", "prev_price", "price")


def approx_distinct_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct items crawled per platform and UTC day."""
    rows = good_listings(spark, tables_dir).where(
        F.col("item_id").isNotNull() & (F.col("item_id") != "") & F.col("fetch_time").isNotNull())
    day = tf.utc_day(tf.epoch_millis_to_timestamp(F.col("fetch_time")))
    return rows.groupBy("platform", day.alias("day")).agg(
        F.approx_count_distinct("item_id", DISTINCT_RSD).cast("double").alias("items"))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 90th-percentile listing price per category."""
    rows = _priced(good_listings(spark, tables_dir).select(*LINEAGE, "jan_code", "tax_price"))
    models = table(spark, tables_dir, "model_catalog").select("jan_code", "category_id")
    cats = table(spark, tables_dir, "category_catalog").select("category_id")
    joined = rows.where(F.col("price").isNotNull()).join(
        models.join(cats, "category_id"), "jan_code")
    q = F.percentile_approx("price", [0.5, 0.9], QUANTILE_ACCURACY)
    return joined.groupBy("category_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "category_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


# Lateness buckets: crawl-to-delivery delay in seconds, lower bound inclusive.
LATENESS_BUCKETS = [("early", None, 0), ("under_2m", 0, 120), ("2m_to_1h", 120, 3600),
                    ("1h_to_1d", 3600, 86400), ("1d_or_more", 86400, None)]


def listing_lateness_per_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late crawls reach the topic, per platform: listings per delay bucket
    (message time minus crawl time) and their share of the platform's listings.
    Used to choose the watermark delay of event-time jobs."""
    rows = good_listings(spark, tables_dir).where(F.col("fetch_time").isNotNull())
    delay = (F.unix_millis(F.col("timestamp")) - F.col("fetch_time")) / 1000.0
    bucket = None
    for name, low, high in LATENESS_BUCKETS:
        cond = (delay < high) if low is None else (delay >= low) if high is None else \
            ((delay >= low) & (delay < high))
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
    counts = rows.groupBy("platform", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("listings"), F.max(delay).alias("max_delay_s"))
    # The counts hold at most five rows per platform, so a window over them is small.
    total = F.sum("listings").over(Window.partitionBy("platform"))
    return counts.select("platform", "bucket", "listings", "max_delay_s", (F.col("listings") / total).alias("share"))
