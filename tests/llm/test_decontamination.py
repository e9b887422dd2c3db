"""Leaks of made-up benchmark items into made-up documents, and alignment against a plain matrix."""

import random

import numpy as np
import pytest

from gridwork.llm.decontamination import align, find_leaks


def plain_score(a, b):
    h = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            h[i][j] = max(0, h[i - 1][j - 1] + (1 if x == y else -1), h[i - 1][j] - 1, h[i][j - 1] - 1)
    return max(map(max, h))


def test_alignment_equals_the_full_matrix():
    rng = np.random.default_rng(4)
    a, b = rng.integers(2, 6, (300, 12), dtype=np.uint64), rng.integers(2, 6, (300, 25), dtype=np.uint64)
    expected = [plain_score(x, y) / 12 for x, y in zip(a.tolist(), b.tolist(), strict=True)]
    assert align(a, b, np.full(300, 12)).tolist() == pytest.approx(expected)


def test_exact_and_edited_copies_are_found_and_clean_texts_left(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefghij", k=4))
    items = [[word() for _ in range(rng.randrange(12, 50))] for _ in range(30)]
    docs, leaks = [(0, None), (1, ""), (2, "one"), (3, "the same the same")], set()
    for i in range(4, 300):
        text = [word() for _ in range(rng.randrange(0, 300))]
        if i % 3 == 0:
            k = rng.randrange(len(items))
            copy = list(items[k])
            for _ in range(len(copy) // 8 if i % 2 else 0):
                at = rng.randrange(len(copy))
                copy[at:at + 1] = rng.choice([[], [word()], [copy[at], word()]])
            at = rng.randrange(len(text) + 1)
            text[at:at] = [w.upper() + "," for w in copy]
            leaks.add((i, k))
        docs.append((i, " ".join(text)))
    docs.append((300, " ".join(items[0]) + " " + "x " * 20000 + " ".join(items[1])))
    leaks |= {(300, 0), (300, 1)}
    given = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([*((k, " ".join(w)) for k, w in enumerate(items)), (90, None), (91, ""), (92, "a b"), (None, "a b c d")],
                                  "item_id long, text string")
    found = find_leaks(given, bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == leaks
    assert all(0.5 <= r.score <= 1 for r in found)
    assert find_leaks(given, bench.limit(0)).count() == 0
    assert find_leaks(given.limit(0), bench).count() == 0
