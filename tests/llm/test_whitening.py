"""Whitening against numpy on small vectors made up for these tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tidewater.llm.whitening import whiten, whitened_embeddings

ROWS = "vec_id bigint, embedding array<float>, x string, whitening int"


def _rows(seed=3):
    rng = np.random.default_rng(seed)
    base = (rng.normal(size=(60, 5)) @ rng.normal(size=(5, 5))).astype(np.float32)
    picks = [*range(60), *[7] * 40, 3, 3]  # one vector holds two fifths of all rows
    return [(i, base[k].tolist(), f"row {i}", i) for i, k in enumerate(picks)]


ODD = [(900, None, "null", 0), (901, [], "empty", 0), (902, [1.0, None, 0.0, 0.0, 0.0], "null inside", 0),
       (903, [float("nan")] * 5, "nan", 0), (904, [float("inf"), 0.0, 0.0, 0.0, 0.0], "infinite", 0), (905, [1.0, 2.0], "short", 0)]


@pytest.mark.parametrize("by_copies", [True, False])
def test_equals_numpy(spark, by_copies):
    rows = _rows()
    found = whiten(spark.createDataFrame(rows + ODD, ROWS).repartition(5), by_copies=by_copies)
    assert found.columns == ["vec_id", "embedding", "x", "whitening"]
    found = {r.vec_id: r for r in found.collect()}
    assert sorted(found) == [r[0] for r in rows]
    x = {r[0]: [math.floor(256 * float(np.float32(c))) for c in r[1]] for r in rows}
    fit = np.array(list(x.values()) if by_copies else sorted({tuple(v) for v in x.values()}))
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    variances, directions = variances[::-1], directions[:, ::-1]
    signs = None
    for i, r in found.items():
        got, want = np.array(r.whitening.vector), (np.array(x[i]) - sums / n) @ directions / np.sqrt(variances)
        signs = np.sign(got * want) if signs is None else signs
        np.testing.assert_allclose(got * signs, want, atol=1e-8)
        np.testing.assert_allclose(r.whitening.explained, variances / variances.sum(), rtol=1e-9)
        assert int(r.whitening.deviation) == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums, strict=True))
        assert r.whitening.n == n and r.whitening.identity_error < 1e-9
        assert r.x == f"row {i}"


def test_large_numbers_stay_exact(spark):
    rows = [(1, [8e6, 0.0]), (2, [-8e6, 1.0]), (3, [8e6, 3.0])]
    found = {r.vec_id: int(r.whitening.deviation) for r in whiten(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    x = [[int(256 * c) for c in v] for _, v in rows]
    assert found == {i: sum((3 * a - s) ** 2 for a, s in zip(v, map(sum, zip(*x, strict=True)), strict=True)) for (i, _), v in zip(rows, x, strict=True)}


def test_nothing_to_whiten(spark):
    assert whiten(spark.createDataFrame([], ROWS)).count() == 0
    assert whiten(spark.createDataFrame(ODD[:5], ROWS)).count() == 0
    same = whiten(spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5])], "vec_id bigint, embedding array<float>")).collect()
    assert [r.whitening.vector for r in same] == [[], []]


def test_embeddings_of_the_tables(spark, tables):
    rows = whitened_embeddings(spark, tables).toPandas()
    assert len(rows) == 4 * spark.read.parquet(f"{tables}/embeddings.parquet").count()
    assert rows.identity_error.max() < 1e-4
    assert np.allclose(rows.groupby("component").whitened.var(ddof=0), 1, atol=1e-6)
