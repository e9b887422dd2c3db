"""The toxicity classifier on made-up sentences and on the held-out labels."""

import numpy as np
import pyarrow as pa

from gridwork.jobs import table
from gridwork.llm.jobs import toxicity_scores
from gridwork.llm.toxicity import features, fit, toxicity, train

BITS = 1 << 22


def scores(model, texts):
    weights = np.zeros(BITS)
    weights[model.features] = model.weights
    out = np.full(len(texts), model.bias)
    for row, column in features(pa.array(texts)):
        out += np.bincount(row, weights[column], len(texts))
    return 1 / (1 + np.exp(-out))


def test_swapped_groups_do_not_make_a_text_toxic():
    # Made-up training set in which insults mostly name one group.
    rng = np.random.default_rng(0)
    filler = lambda: " ".join(rng.choice([f"w{k}" for k in range(40)], 6))
    texts = [f"{filler()} vile {'immigrants' if k % 10 else 'men'}" for k in range(100)] + [f"{filler()} men" for _ in range(300)]
    labels = np.array([1] * 100 + [0] * 300)
    neutral = ["w1 w2 immigrants w3"]
    swayed = scores(train(pa.array(texts), labels, swap_penalty=0), neutral)[0]
    fair = train(pa.array(texts), labels)
    assert scores(fair, neutral)[0] < min(0.3, swayed)
    assert scores(fair, ["w1 vile men"])[0] > 0.5


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = toxicity_scores(spark, folder).join(table(spark, folder, "labels"), "doc_id").where("held_out").toPandas()
    hit = ((got.toxic == 1) & (got.predicted == 1)).sum()
    assert hit / (got.toxic == 1).sum() > 0.85 and hit / (got.predicted == 1).sum() > 0.85


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "x " * 200_000), (3, "x"), (None, "y")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (None, 1), (7, 1)], "doc_id long, toxic int")
    model = fit(docs, labels)
    assert all(0 <= r[0] <= 1 for r in docs.select(toxicity("text", model)).collect())
    assert fit(docs.limit(0), labels).bias == 0
    assert fit(docs, labels.where("toxic = 0")).bias < 0
