"""Packed sequences hold every unit of every document once."""

import random

from gridwork.llm.packing import best_fit, pack


def test_each_unit_is_packed_once(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice([None, 0, 1, 7, 8, 16, 64, 65, 640, rng.randrange(1, 200)]), "x") for i in range(3000)]
    packs = pack(spark.createDataFrame(rows, "doc_id long, length int, start string"), sizes=(64, 16, 32)).collect()
    found = {}
    for p in packs:
        assert p.used == sum(x.length for x in p.parts) <= p.size
        assert p.size == min(s for s in (16, 32, 64) if s >= p.used)
        for x in p.parts:
            found.setdefault(x.doc_id, []).append((x.start, x.length))
    for i, n, _ in rows:
        end = 0
        for start, length in sorted(found.get(i, [])):
            assert start == end
            end += length
        assert end == (n or 0)
    assert len({p.pack_id for p in packs}) == len(packs)
    assert sum(p.used for p in packs) > 0.97 * sum(p.size for p in packs)


def test_best_fit_prefers_the_tightest_bin_and_the_cheapest_size():
    assert best_fit([6, 5, 4, 3], [8, 10]) == ([0, 1, 0, 1], [10, 8])
    assert best_fit([3], [4, 16]) == ([0], [4])
    # A long sequence costs more per unit here, so short ones are opened.
    assert best_fit([4, 4, 4, 4], [4, 16], cost=lambda n: n * n) == ([0, 1, 2, 3], [4] * 4)


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, length long")).count() == 0
