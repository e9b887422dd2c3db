"""Whitening against numpy on all rows at once."""

import numpy as np
import pytest

from gridwork.llm.vectors import gridded
from gridwork.llm.whitening import whiten

ROWS = "vec_id long, embedding array<double>, n string"


def test_equals_numpy_with_copies_and_odd_rows(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(1500, 5)) @ draw.normal(size=(5, 5)) + 3
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    rows += [(5000 + i, rows[0][1], "") for i in range(700)] + [rows[1], (None, rows[2][1], "")]
    odd = [(1, None, ""), (2, [], ""), (3, [1.0, None, 1.0, 1.0, 1.0], ""), (4, [float("nan")] * 5, ""), (5, [float("-inf")] * 5, ""), (6, [1.0, 2.0], "")]
    got = whiten(gridded(spark.createDataFrame(rows + odd, ROWS)), components=3).collect()

    x = np.floor(256 * np.array([r[1] for r in rows])).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (x - total / n) @ directions[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    order = lambda ids, w: np.lexsort((np.abs(w[:, 0]).round(6), [-1 if i is None else i for i in ids]))
    ids, found = [r.vec_id for r in got], np.array([r.whitened for r in got])
    a, b = order(ids, found), order([r[0] for r in rows], want)
    assert [ids[i] for i in a] == [rows[i][0] for i in b]
    signs = np.sign((found[a] * want[b]).sum(axis=0))
    assert np.allclose(found[a] * signs, want[b], atol=1e-9)
    assert [got[i].deviation for i in a] == ((n * x - total) ** 2).sum(axis=1)[b].tolist()
    assert {r.n for r in got} == {n} and len({r.identity_error for r in got}) == 1 and got[0].identity_error < 1e-9
    assert got[0].explained == pytest.approx(values[::-1][:3] / values.sum())


def test_directions_without_variance_are_null(spark):
    rows = [(i, [float(i), 2.0 * i, 1.0], "") for i in range(10)]
    got = whiten(gridded(spark.createDataFrame(rows, ROWS))).collect()
    assert {len(r.whitened) for r in got} == {3}
    assert all(r.whitened[0] is not None and r.whitened[1:] == [None, None] for r in got)
    one = whiten(gridded(spark.createDataFrame(rows[:1], ROWS))).collect()
    assert [(r.vec_id, r.deviation, r.whitened) for r in one] == [(0, 0, [None] * 3)]


def test_an_empty_table_gives_no_rows(spark):
    assert whiten(gridded(spark.createDataFrame([], ROWS))).collect() == []
