"""A toxicity classifier that is not swayed by which group a text names.

A logistic regression over words and word beginnings (which catch inflected forms).
In training, identity terms of the labelled texts are swapped for others, and changes
of the score that a swap brings are penalised. So a group that toxic texts happen to
name often does not become a sign of toxicity.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridwork.llm.arrays import distinct, mix, prefix_sums, runs, span_hashes, text_bytes, words
from gridwork.llm.decontamination import SIGNS

# Groups that neutral texts name as well.
IDENTITIES = ("women", "men", "muslims", "christians", "jews", "hindus", "atheists", "blacks", "whites", "asians",
              "africans", "americans", "mexicans", "immigrants", "refugees", "gays", "lesbians", "teenagers", "veterans")
BITS = 22
BEGINNINGS = (3, 4, 5, 6, 7, 8)


class Model(NamedTuple):
    bias: float
    features: np.ndarray
    weights: np.ndarray


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text number and feature number of each distinct word and word beginning, text by text."""
    for at, data, bounds in runs(*text_bytes(pc.utf8_lower(texts))):
        data = np.where(SIGNS[data], np.uint8(32), data)
        starts, ends, text = words(data, bounds)
        sums = prefix_sums(data)
        found, owner = [span_hashes(sums, starts, ends)], [text]
        for k in BEGINNINGS:
            long = ends - starts >= k
            found.append(mix(span_hashes(sums, starts[long], starts[long] + k) + np.uint64(k)))
            owner.append(text[long])
        key = (np.concatenate(owner).astype(np.uint64) << np.uint64(BITS)) | (np.concatenate(found) >> np.uint64(64 - BITS))
        key = distinct(key)
        yield (key >> np.uint64(BITS)).astype(np.int32) + at, (key & np.uint64((1 << BITS) - 1)).astype(np.int32)


def _matrix(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    parts = list(zip(*features(texts), strict=True)) or [[np.empty(0, np.int64)]] * 2
    return np.concatenate(parts[0]), np.concatenate(parts[1])


def train(texts: pa.Array, labels: np.ndarray, identities: Sequence[str] = IDENTITIES, swap_penalty: float = 10.0,
          steps: int = 400) -> Model:
    """Fits the classifier to texts held in memory; with one class only, it scores the share of label 1."""
    texts, labels = pc.fill_null(texts, ""), np.asarray(labels, np.float64)
    n, positive = len(labels), labels.sum()
    bias = float(np.log((positive + 0.5) / (n - positive + 0.5)))
    nothing = Model(bias, np.empty(0, np.int64), np.empty(0))
    if positive in (0, n):
        return nothing
    row, column = _matrix(texts)
    bad = np.bincount(column, labels[row], 1 << BITS)
    good = np.bincount(column, minlength=1 << BITS) - bad
    odds = np.log((bad + 0.5) / (positive - bad + 0.5)) - np.log((good + 0.5) / (n - positive - good + 0.5))
    telling = np.flatnonzero((np.abs(odds) / np.sqrt(1 / (bad + 0.5) + 1 / (good + 0.5)) > 3) & (bad + good >= 3))
    if not len(telling):
        return nothing
    place = np.full(1 << BITS, -1)
    place[telling] = np.arange(len(telling))

    def known(row: np.ndarray, column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keep = place[column] >= 0
        return row[keep], place[column[keep]]

    # Texts that name a group, and the same texts with each name swapped for the next one.
    terms = dict(zip(identities, [*identities[1:], *identities[:1]], strict=True))
    name = re.compile(rf"\b({'|'.join(map(re.escape, terms))})\b" if terms else r"(?!)", re.I)
    plain = texts.to_pylist()
    pairs = [(t, name.sub(lambda m: terms[m[0].lower()], t)) for t in plain if name.search(t)]
    swaps = [known(*_matrix(pa.array([p[k] for p in pairs], pa.string()))) for k in (0, 1)]

    row, column = known(row, column)
    weights, first, second = np.zeros(len(telling)), np.zeros(len(telling) + 1), np.zeros(len(telling) + 1)
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-(bias + np.bincount(row, weights[column], n)))) - labels
        slope = np.bincount(column, error[row], len(weights)) / n + 1e-4 * weights
        if pairs:
            (a, x), (b, y) = swaps
            change = (np.bincount(b, weights[y], len(pairs)) - np.bincount(a, weights[x], len(pairs))) * swap_penalty / len(pairs)
            slope += np.bincount(y, change[b], len(weights)) - np.bincount(x, change[a], len(weights))
        slope = np.append(slope, error.mean())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return Model(float(bias), telling, weights)


def fit(docs: DataFrame, labels: DataFrame, rows: int = 8000, identities: Sequence[str] = IDENTITIES) -> Model:
    """Trains on the texts of at most ``rows`` labelled documents, drawn by a hash of doc_id.

    ``labels`` has doc_id and toxic (0 or 1); rows with nulls are not used. The sample is
    bounded, so one task holds it whatever the corpus's size; only the weights of telling
    features come back.
    """
    drawn = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "toxic", F.lit(0).alias("all"))

    def task(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id").combine_chunks()
        model = train(table["text"].combine_chunks(), table["toxic"].to_numpy(), identities)
        return pa.table({"bias": [model.bias], "features": [model.features.tobytes()], "weights": [model.weights.tobytes()]})

    found = sample.groupBy("all").applyInArrow(task, "bias double, features binary, weights binary").collect()
    if not found:
        return Model(0.0, np.empty(0, np.int64), np.empty(0))
    return Model(found[0]["bias"], np.frombuffer(found[0]["features"], np.int64), np.frombuffer(found[0]["weights"]))


def toxicity(text: str, model: Model) -> Column:
    """The score (0 to 1) of the text in a column; null and empty texts get that of no words."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        table = np.zeros(1 << BITS)
        table[model.features] = model.weights
        total = np.full(len(texts), model.bias)
        for row, column in features(texts):
            total += np.bincount(row, table[column], len(texts))
        return pa.array(1 / (1 + np.exp(-np.clip(total, -500, 500))))

    return score(text)
