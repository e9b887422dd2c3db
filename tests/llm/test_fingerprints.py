"""Fingerprints add up, ignore the order of paragraphs and tell how alike texts are."""

import pyarrow as pa
import pytest

from gridwork.llm import neighbours
from gridwork.llm.fingerprints import added, decoded, encoded, fingerprints, likeness, vectors


def prints(*texts):
    return encoded(*vectors(pa.array(texts, pa.string()))).to_pylist()


def test_sums_and_order():
    one, two, both, swapped, other = prints("first part", "zweiter Teil é", "first part\nzweiter Teil é", "zweiter Teil é\nfirst part", "first part\nx")
    assert both == swapped == added(one, two)
    assert added(both, two, -1) == one
    assert both != other
    assert prints(None)[0] == prints("")[0] != prints("\n")[0]
    assert len(set(prints("a", "a\n", "a\na", "\na\n", "b", "\n", ""))) == 7
    assert prints("\na") == prints("a\n")


def test_likeness(spark):
    text = " ".join(f"word{k * k}" for k in range(300))
    rows = [(1, text, text), (2, text, text[:-len(text) // 4] + "other things " * 40), (3, text, "nothing like it " * 90), (4, None, ""),
            (5, "", "x"), (6, "x" * 100_000, "x" * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edited string")
    near = {r.doc_id: r.near_edited for r in fingerprints(docs, others={"edited": "edited"}).collect()}
    assert near[1] == near[4] == near[6] == 1
    assert near[1] > near[2] > 0.4 > near[3] and near[5] == 0
    assert fingerprints(docs.limit(0)).columns == ["doc_id", "edited", "fingerprint"]


def test_long_repetitive_texts_are_alike():
    one, two = (vectors(pa.array(["the same line\n" * n])) for n in (32_700, 32_800))
    assert likeness(one, two)[0] > 0.99


def test_texts_of_few_letters_differ():
    # Thue-Morse words of this length have equal polynomial hashes for every base modulo 2**64.
    word = "a"
    while len(word) < 1024:
        word += word.translate({97: "b", 98: "a"})
    one, two = prints(word, word.translate({97: "b", 98: "a"}))
    assert (decoded(one)[0] != decoded(two)[0]).all()


def test_a_given_fingerprint_column_is_replaced(spark):
    docs = spark.createDataFrame([(1, "a", "old")], "doc_id long, text string, fingerprint string")
    assert fingerprints(docs).collect()[0].fingerprint == prints("a")[0]


@pytest.mark.parametrize("size", [1 << 22, 50])
def test_next_documents_equal_a_plain_loop(spark, monkeypatch, size):
    monkeypatch.setattr(neighbours, "RANGE_BYTES", size)
    rows = [(i * i % 997, None if i % 10 == 3 else f"text {i} " * (i % 5)) for i in range(60)]
    got = neighbours.with_next(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = [(i, t or "") for i, t in sorted(rows)]
    assert sorted(map(tuple, got)) == [(i, t, n) for (i, t), (_, n) in zip(texts, texts[1:] + texts[:1], strict=True)]
    assert neighbours.with_next(spark.createDataFrame([], "doc_id long, text string")).collect() == []
