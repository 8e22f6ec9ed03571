"""Stateful streaming reports over the listing topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.ranking import row_number_per_group
from tidewater.plans.streams import good_listing_stream, listing_topic
from tidewater.plans.tables import table
from tidewater.session import new_work_dir
from tidewater.sinks.files import read_batch_folders, write_batch_folder
from tidewater.sources.topic import Topic
from tidewater.spec import LINEAGE
from tidewater.streaming import stateful as st
from tidewater.streaming.control import (late_rows_against_current_watermark, run_to_end, start,
                                         validate_output_mode)


def _run(df: DataFrame, handler, root: str, mode: str, max_batches_once: bool = True):
    q = start(df.writeStream.outputMode(mode).foreachBatch(handler)
                .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True))
    run_to_end([q])


# ---------------------------------------------------------------- running counts

def product_counts_job(spark: SparkSession, topic: Topic, root: str, max_per_trigger=None) -> str:
    """Listing count per product code, the whole result rewritten after each trigger."""
    counts = good_listing_stream(spark, topic, max_per_trigger).groupBy("jan_code").agg(
        F.count(F.lit(1)).alias("listings"))
    out = f"{root}/snapshot"
    _run(counts, st.replace_snapshot(out), root, "complete")
    return out


def count_listings_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "product-counts")
    return spark.read.parquet(product_counts_job(spark, listing_topic(tables_dir), root))


def sorted_crawl_counts_job(spark: SparkSession, topic: Topic, root: str, max_per_trigger=None) -> str:
    """Groups of (product code, crawl time) sorted by code then newest crawl, whole
    result after each trigger, each row with its 1-based position."""
    groups = good_listing_stream(spark, topic, max_per_trigger).groupBy("jan_code", "fetch_time").agg(
        F.count(F.lit(1)).alias("listings"))
    order = [F.col("jan_code").asc_nulls_first(), F.col("fetch_time").desc_nulls_last()]
    ordered = groups.orderBy(*order)
    out = f"{root}/sorted"

    def handler(batch: DataFrame, batch_id: int) -> None:
        numbered = row_number_per_group(batch, [], order, name="position")
        numbered.select(F.col("position").cast("bigint").alias("position"), "jan_code", "fetch_time") \
                .write.mode("overwrite").parquet(out)

    _run(ordered, handler, root, "complete")
    return out


def sort_product_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "sorted-counts")
    return spark.read.parquet(sorted_crawl_counts_job(spark, listing_topic(tables_dir), root))


def platform_counts_job(spark: SparkSession, topic: Topic, root: str, mode: str = "complete",
                        max_per_trigger=None) -> DataFrame:
    """Per-platform running count written in ``complete`` or ``update`` mode.

    Append mode is refused before the query starts: an unbounded aggregate never
    finalizes a row.  Complete mode rewrites the snapshot; update mode logs the
    changed rows and the current result is each platform's latest row.
    """
    validate_output_mode(mode, "table")
    if mode == "append":
        raise ValueError("append mode cannot emit a running aggregate without a watermark")
    counts = good_listing_stream(spark, topic, max_per_trigger).groupBy("platform").agg(
        F.count(F.lit(1)).alias("listings"))
    out = f"{root}/{mode}"
    if mode == "complete":
        _run(counts, st.replace_snapshot(out), root, mode)
        return spark.read.parquet(out)
    _run(counts, st.append_updates(out), root, mode)
    return st.latest_state(spark, out, ["platform"], ["platform", "listings"])


def stream_output_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "output-modes")
    return platform_counts_job(spark, listing_topic(tables_dir), root, "complete")


# ---------------------------------------------------------------- windows

def window_counts_job(spark: SparkSession, topic: Topic, root: str, size: str, slide: str | None = None,
                      watermark: str | None = None, by_product: bool = True, max_per_trigger=None) -> DataFrame:
    """Listings per crawl-time window (and product).  Without a watermark the
    result is kept complete; with one, finalized windows are appended."""
    rows = st.with_event_time(good_listing_stream(spark, topic, max_per_trigger))
    keys = ("jan_code",) if by_product else ()
    counts = st.windowed_counts(rows, size, slide, keys, watermark=watermark)
    if watermark:
        out = f"{root}/windows"
        with late_rows_against_current_watermark(spark):
            q = start(counts.writeStream.outputMode("append").format("parquet").option("path", out)
                      .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True))
        run_to_end([q])
        return spark.read.parquet(out)
    out = f"{root}/snapshot"
    _run(counts, st.replace_snapshot(out), root, "complete")
    return spark.read.parquet(out)


def stream_tumbling_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "tumbling")
    return window_counts_job(spark, listing_topic(tables_dir), root, "10 seconds")


def stream_sliding_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "sliding")
    return window_counts_job(spark, listing_topic(tables_dir), root, "10 seconds", "5 seconds")


# ---------------------------------------------------------------- newest per key

LATEST_PAYLOAD = ["jan_code", "fetch_time", "item_id", "tax_price", "partition", "offset"]


def latest_per_product_job(spark: SparkSession, topic: Topic, root: str, max_per_trigger=None) -> DataFrame:
    """Newest listing per product code in update mode: greatest crawl time (unknown
    lowest), then later message time, higher partition, higher offset."""
    rows = good_listing_stream(spark, topic, max_per_trigger).where(F.col("jan_code").isNotNull())
    order = [F.col("fetch_time").isNotNull(), F.col("fetch_time"), F.col("timestamp"),
             F.col("partition"), F.col("offset")]
    latest = st.newest_per_key(rows, "jan_code", order, LATEST_PAYLOAD)
    out = f"{root}/updates"
    _run(latest, st.append_updates(out), root, "update")
    return st.latest_state(spark, out, ["jan_code"], LATEST_PAYLOAD)


def stream_latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "latest-per-key")
    return latest_per_product_job(spark, listing_topic(tables_dir), root)


# ---------------------------------------------------------------- changelog

def platform_changelog_job(spark: SparkSession, topic: Topic, root: str, max_per_trigger=None) -> DataFrame:
    """Running per-platform count as retract/add pairs, one change per platform per batch."""
    counts = good_listing_stream(spark, topic, max_per_trigger).groupBy("platform").agg(
        F.count(F.lit(1)).alias("listings"))
    out = f"{root}/changelog"
    _run(counts, st.changelog_handler(out, "platform", "listings"), root, "update")
    return read_batch_folders(spark, out).select("batch_id", "is_add", "platform", "listings")


def stream_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "changelog")
    return platform_changelog_job(spark, listing_topic(tables_dir), root)


# ---------------------------------------------------------------- refreshing lookup

class CachedSideTable:
    """A side table kept in executor memory and reloaded once it is older than ``ttl`` seconds."""

    def __init__(self, load, ttl: float):
        self.load, self.ttl = load, ttl
        self.df, self.loaded_at = None, None

    def get(self) -> DataFrame:
        import time
        now = time.monotonic()
        if self.df is None or now - self.loaded_at > self.ttl:
            if self.df is not None:
                self.df.unpersist()
            self.df = self.load().persist()
            self.loaded_at = now
        return self.df


def refreshing_lookup_job(spark: SparkSession, topic: Topic, load_models, root: str, ttl: float = 2.0,
                          max_per_trigger=None) -> DataFrame:
    """Left-join each micro-batch to a model table reloaded when its copy expires."""
    cache = CachedSideTable(lambda: load_models().select("jan_code", "model_id", "model", "brand"), ttl)
    rows = good_listing_stream(spark, topic, max_per_trigger).select(*LINEAGE, "jan_code")
    out = f"{root}/enriched"

    def handler(batch: DataFrame, batch_id: int) -> None:
        models = cache.get()
        keyed = batch.withColumn("_k", F.when(F.col("jan_code") != "", F.col("jan_code")))
        joined = keyed.join(models, keyed["_k"] == models["jan_code"], "left")
        write_batch_folder(joined.select(*[keyed[c] for c in LINEAGE], keyed["jan_code"], "model_id",
                                         "model", "brand"), out, batch_id)

    _run(rows, handler, root, "append")
    return read_batch_folders(spark, out)


def refreshing_lookup_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "lookup")
    return refreshing_lookup_job(spark, listing_topic(tables_dir),
                                 lambda: table(spark, tables_dir, "model_catalog"), root)
