"""Near-duplicate components against a comparison of all pairs, on small made-up texts."""

import random
import re

import pytest

from gridwork.llm.ngram_join import similar_documents


def components(rows, words, percent):
    sets, parent = {}, {i: i for i, _ in rows}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(sets[i]), root(i)) for i in sets}


def made_up_texts():
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(60)]
    texts = []
    for size in (3, 8, 25, 60, 120):
        for _ in range(3):
            base = rng.choices(vocabulary, k=size)
            for _ in range(12):
                copy = list(base)
                for _ in range(rng.randrange(0, 1 + size // 15 + 1)):
                    copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
                texts.append(" ".join(copy))
    texts += [None, "", " \t\n", "one", "ONE", "one two", "One\ttwo", "É é", "é é", "x " * 5000, "the the the the"]
    rng.shuffle(texts)
    return [(7 * i + 3, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (1, 60)])
def test_components_equal_those_of_all_pairs(spark, words, percent):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in rows], "doc_id long, text string, size string, a long")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, words, percent).collect()}
    assert got == components(rows, words, percent)


def test_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(2, "a b c d"), (2, "a b c d"), (None, "a b c d"), (1, "A B C D")], "doc_id long, text string")
    assert sorted(map(tuple, similar_documents(docs).collect())) == [(1, 1, 1), (2, 1, 1), (2, 1, 1)]


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
