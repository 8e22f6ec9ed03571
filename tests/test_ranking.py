"""Ordering inside groups without gathering a group into one task, checked
against pandas on made-up rows with one very hot key and null keys."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import functions as F

from tidewater.operators.ranking import (first_per_group, last_per_group, previous_in_group,
                                         row_number_per_group, running_per_group)


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else (None if rnd.random() < 0.05 else f"k{rnd.randint(0, 40)}")
        out.append((key, rnd.choice([None, rnd.randint(0, 50)]), i % 8, i, float(rnd.randint(1, 1000))))
    return out


def _df(spark, rows):
    return spark.createDataFrame(rows, "g string, t int, p int, o bigint, v double").repartition(6)


def test_row_number_matches_sorting(spark):
    rows = _rows()
    df = _df(spark, rows)
    got = row_number_per_group(df, ["g"], [F.col("t").desc_nulls_last(), F.col("p"), F.col("o")], partitions=5)
    got = {r["o"]: r["row_number"] for r in got.collect()}
    pdf = pd.DataFrame(rows, columns=["g", "t", "p", "o", "v"])
    pdf["g"] = pdf["g"].fillna("<null>")
    pdf["tn"] = pdf["t"].isna()
    pdf = pdf.sort_values(["g", "tn", "t", "p", "o"], ascending=[True, True, False, True, True])
    pdf["rn"] = pdf.groupby("g").cumcount() + 1
    assert got == dict(zip(pdf["o"], pdf["rn"]))


def test_previous_in_group(spark):
    rows = [r for r in _rows(800) if r[1] is not None]
    df = _df(spark, rows)
    numbered = row_number_per_group(df, ["g"], [F.col("t"), F.col("o")], name="n", partitions=3)
    got = {r["o"]: r["prev_v"] for r in previous_in_group(numbered, ["g"], "n", ["v"]).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "t", "p", "o", "v"]).fillna({"g": "<null>"})
    pdf = pdf.sort_values(["g", "t", "o"])
    pdf["prev"] = pdf.groupby("g")["v"].shift(1)
    want = {o: (None if pd.isna(p) else p) for o, p in zip(pdf["o"], pdf["prev"])}
    assert got == want


def test_first_and_last_per_group(spark):
    rows = _rows(500)
    df = _df(spark, rows)
    first = {r["g"]: r["o"] for r in first_per_group(df, ["g"], [F.col("v"), F.col("o")], ["o"]).collect()}
    last = {r["g"]: r["o"] for r in last_per_group(df, ["g"], [F.col("v"), F.col("o")], ["o"]).collect()}
    groups = {}
    for g, _, _, o, v in rows:
        groups.setdefault(g, []).append((v, o))
    assert first == {g: min(x)[1] for g, x in groups.items()}
    assert last == {g: max(x)[1] for g, x in groups.items()}


def test_row_number_plan_has_no_window_over_raw_rows(spark):
    df = _df(spark, _rows(100))
    plan = row_number_per_group(df, ["g"], [F.col("o")])._jdf.queryExecution().executedPlan().toString()
    assert "row_number()" not in plan


def test_running_sum_and_max(spark):
    rows = _rows(1500)
    df = _df(spark, rows)
    got = running_per_group(df, ["g"], [F.col("o")], {"s": ("sum", F.col("v")),
                                                      "m": ("max", F.when(F.col("t") > 25, F.col("o")))},
                            partitions=4)
    got = {r["o"]: (r["s"], r["m"]) for r in got.collect()}
    acc = {}
    want = {}
    for g, t, _, o, v in sorted(rows, key=lambda r: r[3]):
        s, m = acc.get(g, (0.0, None))
        s += v
        if t is not None and t > 25:
            m = o if m is None else max(m, o)
        acc[g] = (s, m)
        want[o] = (s, m)
    assert got == want
