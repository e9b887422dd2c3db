"""Removal of repeated passages against a search of every string, on small made-up texts."""

import hashlib
import random

import pytest

from gridwork.llm.repeats import remove_repeats


def expected(rows, length):
    first, out = {}, {}
    raw = [(i, (t or "").encode()) for i, t in rows]
    for i, b in raw:
        for k in range(len(b) - length + 1):
            s = b[k:k + length]
            first[s] = min(first.get(s, i), i)
    for i, b in raw:
        gone = [False] * len(b)
        for k in range(len(b) - length + 1):
            if first[b[k:k + length]] < i:
                gone[k:k + length] = [True] * length
        kept = bytes(x for x, g in zip(b, gone) if not g)
        out[i] = (len(b), sum(gone), sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone)),
                  hashlib.sha256(kept).hexdigest())
    return out


def made_up_texts(seed):
    rng = random.Random(seed)
    passages = ["".join(rng.choices("abcd éö\n", k=rng.randrange(20, 200))) for _ in range(8)]
    texts = [None, "", "short", "x" * 49, "x" * 50, "x" * 51, "x" * 700, "ab" * 300, "y" + "ab" * 90, "\0" * 120, "\0" * 60 + "a" + "\0" * 70]
    for _ in range(70):
        parts = []
        for _ in range(rng.randrange(1, 6)):
            p = rng.choice(passages)
            a = rng.randrange(0, len(p) // 2)
            parts += [p[a:a + rng.randrange(30, 200)], "".join(rng.choices("abcdefgh ", k=rng.randrange(0, 60)))]
        texts.append("".join(parts))
    texts += texts[20:30]
    rng.shuffle(texts)
    return [(3 * i - 20, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize(("seed", "length"), [(1, 50), (2, 50), (3, 24)])
def test_removed_bytes_equal_those_of_a_full_search(spark, seed, length):
    rows = made_up_texts(seed)
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, block int, first string")
    got = {r.doc_id: tuple(r)[1:] for r in remove_repeats(docs, length, digest_only=True, block_bytes=1500).collect()}
    assert got == expected(rows, length)


def test_kept_bytes_and_empty_table(spark):
    text = "a passage that two documents hold, word for word, to the end."
    docs = spark.createDataFrame([(5, "new " + text), (2, text), (2, text), (None, text)], "doc_id long, text string")
    assert sorted((r.doc_id, r.kept) for r in remove_repeats(docs).collect()) == [
        (2, text), (2, text), (5, "new ")]
    assert remove_repeats(docs.limit(0)).count() == 0


@pytest.mark.parametrize("texts", [["short", "", None], ["one text of more than fifty bytes that no other document holds at all", "short"]])
def test_nothing_to_remove(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted((r.doc_id, r.n_removed, r.kept) for r in remove_repeats(docs).collect()) == [
        (i, 0, t or "") for i, t in enumerate(texts)]
