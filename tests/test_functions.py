"""Column functions: prices, hashes, time formats, access-log fields, emoji aliases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidewater.functions import accesslog as al
from tidewater.functions.prices import clean_price
from tidewater.operators.decode import strict_object_keys


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r["o"] for r in df.select("i", fn(F.col("v")).alias("o")).orderBy("i").collect()]


def test_clean_price(spark):
    values = ["12800", "12,800", "¥12,800", "12,800円", " 12800 ", "￥12,800", "", "-", "価格未定", "OPEN",
              None, "　12800"]
    assert _one(spark, values, clean_price) == [12800.0] * 6 + [None] * 5 + [12800.0]


def java_hash(s: str) -> int:
    h = 0
    for unit in s.encode("utf-16-be").hex(" ", 2).split() if s else []:
        h = (31 * h + int(unit, 16)) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


def scaled(s):
    if s is None:
        return None
    v = (java_hash(s) * 12) & 0xFFFFFFFF
    return str(v - (1 << 32) if v >= 1 << 31 else v)


def test_access_log_fields(spark):
    # Made-up log lines: good, bad month, cut short, no request.
    lines = ["10.0.0.1,192.0.2.3|||-|||05/Mar/2024:09:40:01 +0800|||GET /a?x=1 HTTP/1.1|||200|||5|||ua",
             "h|||-|||05/Mrz/2024:09:40:01 +0800|||GET /b HTTP/1.1|||404|||1|||ua",
             "h|||-|||32/Mar/2024:09:40:01 +0800",
             "h2|||-",
             "h3|||-|||05/Mar/2024:09:40:01 +0800|||-|||500"]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "i int, line string")
    f = al.log_fields(F.col("line"))
    rows = df.select("i", al.first_host(f).alias("host"), al.request_time(f).alias("ts"),
                     al.request_path(f).alias("path"), al.status(f).alias("status")).orderBy("i").collect()
    assert rows[0]["host"] == "10.0.0.1" and rows[0]["path"] == "/a?x=1" and rows[0]["status"] == "200"
    assert rows[0]["ts"] == dt.datetime(2024, 3, 5, 9, 40, 1)
    assert rows[1]["ts"] is None and rows[2]["ts"] is None and rows[2]["path"] is None
    assert rows[3]["host"] == "h2" and rows[3]["ts"] is None and rows[3]["status"] is None
    assert rows[4]["path"] is None and rows[4]["status"] == "500"
    parts = df.select(F.date_format(al.request_time(f), "yyyy/MM/dd/HH/mm").alias("p"),
                      F.date_format(al.request_time(f), "y/M/d/H/m").alias("u")).first()
    assert (parts["p"], parts["u"]) == ("2024/03/05/09/40", "2024/3/5/9/40")


def test_prices_are_decimal_numbers_only(spark):
    # Made-up price texts that a plain cast would read as numbers.
    assert _one(spark, ["NaN", "Infinity", "12d", "1.5", ".", "-3"], clean_price) == [None, None, None, 1.5, None, -3.0]


def test_text_after_an_object_is_not_json(spark):
    # Deliberately broken messages, made up for this test.
    values = ['{"x":1}] junk', '{"x":1}} junk', '{"x":1} junk', '{"x":1}, 2', '{"x":1}']
    assert _one(spark, values, strict_object_keys) == [None] * 4 + [["x"]]
