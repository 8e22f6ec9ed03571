"""Orders, profiles, access logs, dead letters and offsets against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

from tidewater.operators.offsets import resume_positions
from tidewater.plans import accesslog, offsets, profiles


def _table(tables, name):
    return pq.read_table(f"{tables}/{name}.parquet").to_pylist()


def test_profiles(spark, tables):
    msgs = _table(tables, "profile_feed")
    got = {(r["partition"], r["offset"]): r for r in profiles.profile_text_decode(spark, tables).collect()}
    enc = {(r["partition"], r["offset"]): r for r in profiles.encode_profiles(spark, tables).collect()}
    for m in msgs:
        parts = m["value"].split("&") if m["value"] is not None else []
        want = [parts[i] if i < len(parts) else None for i in range(4)]
        r = got[(m["partition"], m["offset"])]
        assert [r["id"], r["name"], r["sex"], r["height"]] == want
        assert enc[(m["partition"], m["offset"])]["amp_value"] == "&".join(x or "" for x in want)
        assert enc[(m["partition"], m["offset"])]["comma_value"] == ",".join(x or "" for x in want)
    latest = {}
    for m in msgs:
        parts = m["value"].split("&") if m["value"] is not None else []
        if not parts or parts[0] == "":
            continue
        k = (m["timestamp"], m["partition"], m["offset"])
        if parts[0] not in latest or k > latest[parts[0]][0]:
            latest[parts[0]] = (k, m)
    rows = profiles.decode_profiles(spark.read.parquet(f"{tables}/profile_feed.parquet"),
                                    keep=["topic", "partition", "offset", "timestamp"])
    got_latest = {r["id"]: (r["partition"], r["offset"]) for r in profiles.latest_profiles(rows).collect()}
    assert got_latest == {i: (m["partition"], m["offset"]) for i, (_, m) in latest.items()}


MONTHS = {m: i + 1 for i, m in enumerate("Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split())}


def _log_time(text):
    m = re.fullmatch(r"(\d{2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2})", text or "")
    if not m or m.group(2) not in MONTHS:
        return None
    try:
        return dt.datetime(int(m.group(3)), MONTHS[m.group(2)], int(m.group(1)), int(m.group(4)),
                           int(m.group(5)), int(m.group(6)))
    except ValueError:
        return None


def test_access_log(spark, tables):
    lines = [r["line"] for r in _table(tables, "access_log")]
    want = []
    for line in lines:
        f = line.split("|||")
        ts = _log_time(f[2].split(" ")[0]) if len(f) > 2 else None
        req = f[3].split(" ") if len(f) > 3 else []
        want.append((f[0].split(",")[0], ts, req[1] if len(req) > 1 else None, f[4] if len(f) > 4 else None))
    got = [(r["host"], r["ts"], r["path"], r["status"]) for r in accesslog.parse_access_log(spark, tables).collect()]
    key = lambda t: tuple(str(x) for x in t)
    assert sorted(got, key=key) == sorted(want, key=key)
    hits = {}
    for _, ts, path, _ in want:
        if ts is not None and path is not None:
            k = (path.split("?")[0], ts.replace(minute=0, second=0))
            hits[k] = hits.get(k, 0) + 1
    assert {(r["route"], r["hour"]): r["hits"] for r in accesslog.hits_per_path_hour(spark, tables).collect()} == hits


def test_resume_positions_and_lag(spark, tables):
    parts = spark.createDataFrame([(0,), (1,)], "partition int")
    ledger = spark.createDataFrame(
        [("j", "1", "t", 0, 41, dt.datetime(2024, 1, 1)), ("j", "10", "t", 1, 7, dt.datetime(2024, 1, 1)),
         ("j", "1", "t", 0, 40, dt.datetime(2023, 1, 1))],
        "job_name string, version string, topic string, partition int, offset bigint, saved_at timestamp")
    got = {r["partition"]: r["start_offset"] for r in resume_positions(parts, ledger, "j", "1", "t").collect()}
    assert got == {0: 42, 1: -2}
    msgs = _table(tables, "listing_feed")
    lag = offsets.topic_lag_per_partition(spark, tables).collect()
    assert lag
    for r in lag:
        stored = r["stored"]
        want = sum(1 for m in msgs if m["partition"] == r["partition"] and (stored is None or m["offset"] > stored))
        assert r["lag"] == want


def _order_ok(value):
    """Plain-Python reading of a good order message (strict JSON only)."""
    try:
        obj = json.loads(value)
    except (TypeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return False
    order = obj.get("order1")
    if order is None:
        return True
    if not isinstance(order, dict):
        return False
    for k in ("uid", "time"):
        if order.get(k) is not None and not isinstance(order[k], str):
            return False
    items = order.get("itemsinfo")
    if items is None:
        return True
    if not isinstance(items, list):
        return False
    for it in items:
        if it is None:
            continue
        if not isinstance(it, dict):
            return False
        for k in ("shopid", "itemid"):
            if it.get(k) is not None and not isinstance(it[k], str):
                return False
        for k in ("cnt", "price", "cut"):
            v = it.get(k)
            if v is not None and (not isinstance(v, int) or isinstance(v, bool) or not -2**31 <= v < 2**31):
                return False
    return True


def test_starting_offsets_for_a_topic_reader(spark):
    from tidewater.operators.offsets import starting_offsets_json
    positions = spark.createDataFrame([("t", 0, 42), ("t", 1, -2)], "topic string, partition int, start_offset bigint")
    text = starting_offsets_json(positions).first()["starting_offsets"]
    assert json.loads(text) == {"t": {"0": 42, "1": -2}}


def test_profile_text_job_equals_batch_decode(spark, tables):
    from tidewater.plans.streams import profile_ingest_text
    streamed = profile_ingest_text(spark, tables)
    batch = profiles.profile_text_decode(spark, tables).where("id IS NOT NULL AND id <> ''")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
