"""Whitened embeddings against numpy's eigenvectors of the covariance matrix."""

from __future__ import annotations

import math

import numpy as np
import pytest

from martkit.llm.whitening import leading_directions, whitened, whitened_embeddings


def plain_whitening(vectors, components=4):
    """Coordinates of each vector up to sign, parts of the variance, and exact deviations, from the full matrix."""
    x = [[math.floor(256 * float(c)) for c in v] for v in vectors]
    distinct = sorted(set(map(tuple, x)))
    n, sums = len(distinct), [sum(column) for column in zip(*distinct)]
    centred = np.array(distinct, dtype=float) - np.array(sums, dtype=float) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)[:components]
    at = (np.array(x, dtype=float) - np.array(sums, dtype=float) / n) @ directions[:, order] / np.sqrt(values[order])
    return n, [sum((n * c - s) ** 2 for c, s in zip(v, sums)) for v in x], np.abs(at), values[order] / values.sum()


def test_stored_embeddings(spark, sf001):
    stored = {r.vec_id: r.embedding for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()}
    n, deviations, at, explained = plain_whitening(stored.values())
    found = {(r.vec_id, r.component): r for r in whitened_embeddings(spark, sf001).collect()}
    assert len(found) == 4 * len(stored)
    signs = {}
    for row, vec_id in enumerate(stored):
        for c in range(4):
            r = found[vec_id, c + 1]
            assert (r.n, r.deviation) == (n, deviations[row])
            assert abs(r.whitened) == pytest.approx(at[row][c], abs=1e-9) and r.explained == pytest.approx(explained[c], rel=1e-10)
            assert r.identity_error < 1e-9
    coordinates = np.array([[found[i, c].whitened for c in range(1, 5)] for i in stored])
    assert np.abs(np.cov(coordinates.T, bias=True) - np.eye(4)).max() < 1e-9  # the stored vectors are distinct


@pytest.mark.parametrize("spectrum", [[9, 9, 4, 3, 2] + [1] * 60, [1e6, 5, 4, 3.99] + [3.9] * 40, [3, 2, 0, 0, 0, 0], [1] * 70])
def test_directions_of_hard_spectra(spectrum):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(spectrum),) * 2))[0]
    covariance = turn @ np.diag(np.array(spectrum, dtype=float)) @ turn.T
    found = leading_directions(lambda columns: covariance @ columns, len(spectrum))
    wanted = [v for v in spectrum if v][:4]
    assert found.variances == pytest.approx(wanted, rel=1e-10)
    assert np.abs(covariance @ found.vectors - found.vectors * found.variances).max() < 1e-11 * spectrum[0]


def test_odd_rows(spark):
    rng = np.random.default_rng(2)
    good = [(i, rng.normal(size=3).tolist()) for i in range(30)]
    good += [good[4], (99, good[4][1]), (None, good[5][1]), (100, [5e5, -3.0, 5.0])]
    bad = [(40, None), (41, []), (42, [1.0, None, 2.0]), (43, [1.0, math.nan, 2.0]), (44, [math.inf, 0.0, 0.0]), (45, [1.0, 2.0])]
    rows = spark.createDataFrame([(i, v, 0, 0.5) for i, v in good + bad], "vec_id long, embedding array<double>, n int, whitened double")
    found = whitened(spark, rows).collect()
    n, deviations, at, _ = plain_whitening([v for _, v in good])
    assert n == 31 and len(found) == 3 * len(good)
    wanted = sorted((i or -1, c + 1, None if d >= 2**63 else d, round(float(a[c]), 6)) for (i, _), d, a in zip(good, deviations, at) for c in range(3))
    assert str(sorted((r.vec_id or -1, r.component, r.deviation, round(abs(r.whitened), 6)) for r in found)) == str(wanted)
    for none in (rows.limit(0), rows.where("vec_id > 39 AND vec_id < 45"), rows.where("vec_id = 4")):
        assert whitened(spark, none).collect() == []
