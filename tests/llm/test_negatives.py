"""Hard negatives against scoring every pair of rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridwork.llm import negatives
from gridwork.llm.negatives import Bucket, hard_negatives

ROWS = "vec_id long, label int, x array<long>, rank string"


def brute_force(rows, is_anchor):
    rows = sorted({(i, label, tuple(x)) for i, label, x in rows if None not in (i, label, x)})
    anchors = {}
    for i, label, x in rows:
        if is_anchor(i):
            anchors.setdefault(i, (label, x))
    out = set()
    for a, (own, x) in anchors.items():
        scored = sorted((-sum(p * q for p, q in zip(x, y, strict=True)), i, label) for i, label, y in rows if i != a)
        for minus, p, _ in [s for s in scored if s[2] == own][:5]:
            near = [s for s in scored if s[2] != own and minus <= s[0] and 80 * minus >= 100 * s[0]]
            out |= {(a, p, k, n, -minus, -s) for k, (s, n, _) in enumerate(near[:5], 1)}
    return out


def made(seed, count, spread):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(4, 8)) * 40
    rows = [(i, int(draw.integers(3)), [int(v) for v in centres[draw.integers(4)] * draw.choice([1, 1, 3]) + draw.normal(size=8) * spread])
            for i in range(count)]
    # Ties, a zero vector, a missing label, a missing id, a repeated row and an id with two vectors.
    same = rows[20][2]
    return [*rows, *[(1000 + i, i % 3, same) for i in range(12)], (2000, 1, [0] * 8), (2001, None, same), (None, 1, same), rows[5], (10, 2, rows[7][2])]


@pytest.mark.parametrize("seed,spread", [(1, 5), (2, 60)])
def test_equals_scoring_all_pairs(spark, monkeypatch, seed, spread):
    monkeypatch.setattr(negatives, "ROWS", 100)
    monkeypatch.setattr(negatives, "ANCHORS", 20)
    rows = made(seed, 400, spread)
    df = spark.createDataFrame([(*r, "clash") for r in rows], ROWS)
    got = hard_negatives(df, F.col("vec_id") % 10 == 0).collect()
    want = brute_force(rows, lambda i: i % 10 == 0)
    assert len(want) > 100
    assert sorted(map(tuple, got)) == sorted(want)


def test_pruning_keeps_every_row_that_reaches_the_score_and_drops_most_others():
    draw = np.random.default_rng(5)
    x = np.rint(draw.normal(size=(500, 6)) * 100).astype(np.int64)
    bucket = Bucket(np.arange(500), np.zeros(500), x)
    kept = 0
    for anchor in x[:50]:
        scores = x @ anchor
        least = int(np.sort(scores)[-5])
        found = set(bucket.reaching(anchor, least))
        assert set(np.flatnonzero(scores >= least)) <= found
        kept += len(found)
    assert kept < 0.5 * 50 * 500


def test_tables_without_rows_or_anchors_give_nothing(spark):
    assert hard_negatives(spark.createDataFrame([], ROWS), F.lit(True)).collect() == []
    assert hard_negatives(spark.createDataFrame([(1, 1, [1, 2], "")], ROWS), F.lit(False)).collect() == []
    assert hard_negatives(spark.createDataFrame([(1, 1, [1, 2], "")], ROWS), F.lit(True)).collect() == []
