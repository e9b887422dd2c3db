"""Sharding against a plain best-fit loop, and its promises on built documents."""

import random
import zlib

import pytest

from gridwork.llm.sharding import best_fit, even_fit, shard

DOCS = "doc_id long, text string, size string, shard int"


def loads(sizes, where):
    sums = {}
    for size, s in zip(sizes, where, strict=True):
        sums[s] = sums.get(s, 0) + size
    return sums


def test_best_fit_equals_a_plain_search_for_the_tightest_shard():
    draw = random.Random(3)
    for _ in range(200):
        sizes = sorted((draw.randint(1, 60) for _ in range(draw.randint(0, 40))), reverse=True)
        capacity = draw.randint(5, 80)
        used = []
        for size in sizes:
            fits = [(capacity - u, i) for i, u in enumerate(used) if u + size <= capacity]
            if not fits:
                used.append(size)
            else:
                used[min(fits)[1]] += size
        assert sorted(loads(sizes, best_fit(sizes, capacity)).values()) == sorted(used)


def test_a_piece_above_the_average_stands_alone_and_the_rest_is_even():
    sizes = [1000, *[7] * 60, *[1] * 30]
    sums = loads(sizes, even_fit(sizes, 4))
    assert sorted(sums.values()) == [150, 150, 150, 1000]
    assert even_fit([], 4) == [] and even_fit([5, 5], 1) == [0, 0]


def test_every_document_has_one_slot_and_equal_texts_share_a_shard(spark):
    texts = ["", None, "ü" * 500, "long " * 20_000, *["copy"] * 300, *[f"text {i} " * (i % 40) for i in range(900)]]
    rows = [(None if i % 100 == 7 else i, t, "clash", 1) for i, t in enumerate(texts)] + [(5, "copy", "clash", 1)] * 3
    found = shard(spark.createDataFrame(rows, DOCS), shards=4).collect()
    assert sorted((r.size, r.text_crc32) for r in found) == sorted((len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for _, t, *_ in rows)
    by_text, slots, sums = {}, {}, {}
    for r in found:
        by_text.setdefault((r.size, r.text_crc32), set()).add(r.shard)
        slots.setdefault(r.shard, []).append(r.slot)
        sums[r.shard] = sums.get(r.shard, 0) + r.size
    assert all(len(s) == 1 for s in by_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(sums) == {0, 1, 2, 3}
    alone = next(r.shard for r in found if r.size > 90_000)
    others = [n for s, n in sums.items() if s != alone]
    assert max(others) - min(others) <= 10


def test_a_capacity_holds_for_all_but_single_groups(spark):
    rows = [(i, "x" * (i % 97 * 10), "", 1) for i in range(2000)] + [(9999, "y" * 50_000, "", 1)]
    sums = {r.shard: r.total for r in shard(spark.createDataFrame(rows, DOCS), capacity=30_000).groupBy("shard").agg({"size": "sum"}).toDF("shard", "total").collect()}
    assert sum(sums.values()) == sum(len(t) + 1 for _, t, *_ in rows)
    assert [n for n in sums.values() if n > 30_000] == [50_001]


@pytest.mark.parametrize("how", [{"shards": 4}, {"capacity": 100}])
def test_an_empty_table_gives_no_rows(spark, how):
    assert shard(spark.createDataFrame([], DOCS), **how).collect() == []
