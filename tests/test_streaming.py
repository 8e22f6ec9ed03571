"""Streaming jobs over file topics cut into several micro-batches: restart,
changelogs, output modes, watermarks, de-duplication, upserts and the ledger."""

from __future__ import annotations

import datetime as dt
import glob
import os
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tidewater.plans import listings, stateful, streams
from tidewater.session import local_path, new_work_dir
from tidewater.sinks import jdbc
from tidewater.sources.topic import Topic


def file_topic(spark, df, name="crawl.price.listing", slices=3, by=None):
    """Write ``df`` as a file topic of ``slices`` files in offset order (or by a column)."""
    folder = new_work_dir(spark, "topic") + "/messages"
    key = by if by is not None else F.floor(
        F.percent_rank().over(Window.orderBy("timestamp", "partition", "offset")) * slices)
    sliced = df.withColumn("slice", F.least(key.cast("int"), F.lit(slices - 1)) if by is None else key)
    sliced.repartition(1).write.partitionBy("slice").parquet(folder)
    dirs = sorted(glob.glob(os.path.join(local_path(folder), "slice=*")), key=lambda p: int(p.split("=")[-1]))
    base = time.time() - 100
    for i, d in enumerate(dirs):
        for f in glob.glob(os.path.join(d, "*.parquet")):
            os.utime(f, (base + i, base + i))
    return Topic(name, folder)


@pytest.fixture(scope="module")
def feed(spark, tables):
    return spark.read.parquet(f"{tables}/listing_feed.parquet")


def test_multi_batch_results_equal_batch_results(spark, tables, feed):
    topic = file_topic(spark, feed, slices=3)
    good = listings.decode_listings_with_lineage(spark, tables)
    counts = spark.read.parquet(stateful.product_counts_job(spark, topic, new_work_dir(spark, "c"), 1))
    want = good.groupBy("jan_code").count().withColumnRenamed("count", "listings")
    assert counts.exceptAll(want).count() == 0 and want.exceptAll(counts).count() == 0
    root = new_work_dir(spark, "status")
    status = streams.status_rows(spark, streams.run_status_job(spark, topic, root, 1)).first()
    assert (status["total"], status["finished"]) == (feed.count(), good.count())
    assert status["total"] == status["finished"] + status["error"]
    update = stateful.platform_counts_job(spark, topic, new_work_dir(spark, "u"), "update", 1)
    complete = stateful.platform_counts_job(spark, topic, new_work_dir(spark, "c2"), "complete", 1)
    assert sorted(map(tuple, update.collect()), key=str) == sorted(map(tuple, complete.collect()), key=str)


def test_append_mode_on_running_count_is_refused(spark, feed):
    topic = file_topic(spark, feed, slices=1)
    with pytest.raises(ValueError):
        stateful.platform_counts_job(spark, topic, new_work_dir(spark, "a"), "append")


def test_changelog_adds_minus_retractions_equal_counts(spark, tables, feed):
    topic = file_topic(spark, feed, slices=3)
    log = stateful.platform_changelog_job(spark, topic, new_work_dir(spark, "log"), 1).collect()
    final = {}
    for r in sorted(log, key=lambda r: (r["batch_id"], r["is_add"])):
        final[r["platform"]] = final.get(r["platform"], 0) + (r["listings"] if r["is_add"] else -r["listings"])
        if not r["is_add"]:
            prev_adds = [x for x in log if x["platform"] == r["platform"] and x["is_add"] and x["batch_id"] < r["batch_id"]]
            assert max(prev_adds, key=lambda x: x["batch_id"])["listings"] == r["listings"]
    good = listings.decode_listings(spark, tables)
    want = {r["platform"]: r["count"] for r in good.groupBy("platform").count().collect()}
    assert {k: v for k, v in final.items() if v} == want
    assert max(r["batch_id"] for r in log) >= 1


def _event_rows(spark, rows):
    # Made-up listings: (message time, crawl time) pairs fed one day per micro-batch.
    data = [("t", 0, i, msg, None, '{"fetch_time": %d, "seed_unique": "%s", "jan_code": "j"}' % (ft, su))
            for i, (msg, ft, su) in enumerate(rows)]
    return spark.createDataFrame(data, "topic string, partition int, offset bigint, timestamp timestamp, "
                                       "key string, value string")


def test_watermark_drops_rows_of_closed_windows(spark):
    day = dt.datetime(2026, 3, 1)
    ms = lambda t: int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    rows = [(day, ms(day + dt.timedelta(seconds=5)), "a"),
            (day + dt.timedelta(days=1), ms(day + dt.timedelta(days=1, seconds=3)), "b"),
            (day + dt.timedelta(days=2), ms(day + dt.timedelta(seconds=7)), "c"),
            (day + dt.timedelta(days=2), ms(day + dt.timedelta(days=2, seconds=1)), "d")]
    topic = file_topic(spark, _event_rows(spark, rows), slices=3, by=F.dayofmonth("timestamp") - 1)
    out = stateful.window_counts_job(spark, topic, new_work_dir(spark, "wm"), "10 seconds",
                                     watermark="60 seconds", by_product=False, max_per_trigger=1)
    got = {r["window_start"]: r["listings"] for r in out.collect()}
    assert got == {day: 1, day + dt.timedelta(days=1): 1}


def test_changelog_batch_retry_emits_the_same_changes(spark):
    from tidewater.streaming.stateful import changelog_handler
    folder = new_work_dir(spark, "retry") + "/log"
    handler = changelog_handler(folder, "platform", "listings")
    first = spark.createDataFrame([("a", 1), ("b", 2)], "platform string, listings bigint")
    second = spark.createDataFrame([("a", 3)], "platform string, listings bigint")
    handler(first, 0)
    handler(second, 1)
    once = sorted(map(tuple, spark.read.parquet(f"{folder}/batch=000000000001").collect()))
    handler(second, 1)
    again = sorted(map(tuple, spark.read.parquet(f"{folder}/batch=000000000001").collect()))
    assert once == again == [(1, False, "a", 1), (1, True, "a", 3)]
