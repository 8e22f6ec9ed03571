"""Listing prices at order time, and price periods, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

from pyspark.sql import functions as F

from tests.test_streaming import file_topic
from tidewater.functions.prices import clean_price
from tidewater.operators.asof import as_of_join
from tidewater.plans.price_history import item_price_history, order_price_check, price_history_job
from tidewater.plans.tables import good_listings, table
from tidewater.session import new_work_dir


def test_as_of_join_with_a_hot_key_and_nulls(spark):
    rng = random.Random(5)
    facts = [(rng.choice(["hot", "hot", "b", None]), rng.choice([None, *range(40)]), i, i * 10) for i in range(300)]
    rows = [(i, rng.choice(["hot", "hot", "b", "none", None]), rng.choice([None, *range(-2, 45)])) for i in range(300)]
    found = as_of_join(spark.createDataFrame(rows, "id int, k string, t int"), spark.createDataFrame(facts, "k string, t int, tie int, v int"),
                       "k", "t", ["tie"], ["v"])
    expected = []
    for i, k, t in rows:
        known = [f[1:] for f in facts if None not in (k, t, f[0], f[1]) and f[0] == k and f[1] <= t]
        expected.append((i, max(known)[2] if known else None))
    assert sorted(tuple(r) for r in found.select("id", "v").collect()) == expected


def test_price_periods_do_not_depend_on_batches(spark, tables):
    crawls = {}
    for r in good_listings(spark, tables).withColumn("price", clean_price("tax_price")).collect():
        if r.platform is not None and r.item_id and r.fetch_time is not None and r.price is not None:
            key, rank = (r.platform, r.item_id, r.fetch_time), (r.timestamp, r.partition, r.offset, r.price)
            crawls[key] = max(crawls.get(key, rank), rank)
    expected = []
    for item, times in groupby(sorted(crawls), key=lambda k: k[:2]):
        runs = [(price, list(run)) for price, run in groupby(times, key=lambda k: crawls[k][3])]
        for i, (price, run) in enumerate(runs):
            expected.append((*item, run[0][2], runs[i + 1][1][0][2] if i + 1 < len(runs) else None, price, len(run)))
    assert sorted(map(tuple, item_price_history(spark, tables).collect()), key=lambda r: r[:3]) == expected
    topic = file_topic(spark, table(spark, tables, "listing_feed"), by=F.pmod(F.xxhash64("offset"), F.lit(2)))
    again = price_history_job(spark, topic, new_work_dir(spark, "history"), files_per_batch=1)
    assert sorted(map(tuple, again.collect()), key=lambda r: r[:3]) == expected
