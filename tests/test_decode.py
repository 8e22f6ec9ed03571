"""Decoding: lenient JSON with a dead-letter split, strict coercion, shape labels,
schema-free maps and delimited text, checked on literal cases and against a
plain-Python reading of the saved listing topic."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tidewater.operators import decode as dec
from tidewater.plans import listings

# Payloads are made up for the test; each is labelled with the route it must take.
LENIENT_CASES = [
    ('{"a":1,"b":"x"}', False, (1, "x")),
    ("{}", False, (None, None)),
    ('{"c":1}', False, (None, None)),
    ('{"b":{"q":1}}', False, (None, '{"q":1}')),
    ("{'a':1}", False, (1, None)),
    ('{"a":1} tail', False, (1, None)),
    ('{"a":1,"a":2}', False, (2, None)),
    ('{"a":"z","b":"x"}', True, None),
    ('{"a":"1"}', True, None),
    ('{"a":1', True, None),
    ("junk", True, None),
    ("5", True, None),
    ("null", True, None),
    ('[{"a":1}]', True, None),
    ("", True, None),
    ("   ", True, None),
    (None, True, None),
]


def _messages(spark, values):
    return spark.createDataFrame([("t", 0, i, v) for i, v in enumerate(values)],
                                 "topic string, partition int, offset bigint, value string")


def test_good_plus_bad_is_every_listing(spark, tables):
    split = listings.split_malformed_listings(spark, tables)
    total = pq.read_table(f"{tables}/listing_feed.parquet").num_rows
    assert split.count() == total
    assert split.where("NOT bad").count() == listings.decode_listings(spark, tables).count()


class _Pairs(list):
    pass


def _plain(v):
    if isinstance(v, _Pairs):
        return {k: _plain(x) for k, x in v}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v


def _strict(value):
    """Plain-Python strict object reading: (ok, top-level pairs with plain values)."""
    if value is None:
        return False, None
    try:
        parsed = json.loads(value, object_pairs_hook=_Pairs)
    except ValueError:
        return False, None
    if not isinstance(parsed, _Pairs):
        return False, None
    return True, [(k, _plain(v)) for k, v in parsed]


def _text(v):
    if isinstance(v, str):
        return v
    if v is None or isinstance(v, (dict, list)):
        return None
    return json.dumps(v)


def test_delimited_by_position(spark):
    # Made-up member profile lines.
    msgs = _messages(spark, ["1&ann", "2&bo&m&170&extra", "", None, "3&&f&"])
    out = dec.decode_delimited(msgs, ["id", "name", "sex", "height"])
    got = {r["offset"]: (r["id"], r["name"], r["sex"], r["height"]) for r in out.collect()}
    assert got == {0: ("1", "ann", None, None), 1: ("2", "bo", "m", "170"), 2: ("", None, None, None),
                   3: (None, None, None, None), 4: ("3", "", "f", "")}


def test_decode_is_the_same_on_a_stream(spark, tables):
    from tidewater.plans.streams import listing_ingest_files
    streamed = listing_ingest_files(spark, tables)
    batch = listings.decode_listings_with_lineage(spark, tables)
    assert streamed.count() == batch.count()
    assert streamed.select("partition", "offset").exceptAll(batch.select("partition", "offset")).count() == 0
    assert F is not None


def test_each_message_is_parsed_once(spark, tables):
    plan = listings.decode_listings(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


NUMBER_TEXTS = ["1.50", "1e3", "12800.0", "-0", "-0.10E+2", "7", "0", "-5", "123456789012345678901234567890", "true"]
