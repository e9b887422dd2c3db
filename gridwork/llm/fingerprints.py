"""Fingerprints of documents that add up from those of their paragraphs.

Each paragraph (line) is hashed to a wide vector, and a document's fingerprint is the
sum of its paragraphs' vectors modulo powers of two. Their order does not matter, and
a paragraph is inserted or deleted by adding or subtracting its vector.

The vector has two parts. EXACT 64-bit lanes are the paragraph's cryptographic digest: equal
sums mean equal paragraphs. ALIKE 32-bit lanes count its distinct byte n-grams with random signs,
so the cosine of two sums estimates how much text two documents have in common.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gridwork.llm.arrays import distinct, mix, powers, prefix_sums, runs, text_bytes

EXACT, ALIKE, GRAM = 8, 128, 8


def digests(paragraphs: Iterable[bytes]) -> np.ndarray:
    """A row of EXACT lanes for each paragraph."""
    return np.frombuffer(b"".join(blake2b(p, digest_size=8 * EXACT).digest() for p in paragraphs), np.uint64).reshape(-1, EXACT)


def vectors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text, its exact lanes (uint64) and its likeness lanes (int32); null is empty."""
    exact, alike = np.zeros((len(texts), EXACT), np.uint64), np.zeros((len(texts), ALIKE), np.int32)
    for at, data, bounds in runs(*text_bytes(texts)):
        if not len(data):
            continue
        n, sums = len(bounds) - 1, prefix_sums(data)
        line = np.flatnonzero(data == 10)
        starts = np.unique(np.concatenate([bounds[:-1][np.diff(bounds) > 0], line + 1]))
        starts = starts[starts < len(data)]
        text = np.searchsorted(bounds, starts, "right") - 1
        ends = np.append(starts[1:], len(data))
        ends = ends - (data[ends - 1] == 10)
        content = data.tobytes()
        paragraph = digests(content[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True))
        first = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
        exact[at + text[first]] = np.add.reduceat(paragraph, first, axis=0)

        # A text that ends with a line break ends with an empty paragraph.
        last = np.flatnonzero((np.diff(bounds) > 0) & (data[bounds[1:] - 1] == 10))
        exact[at + last] += digests([b""])

        # N-grams are shorter in short paragraphs. Each counts once per paragraph.
        size = ends - starts
        k = np.clip(size // 4, 1, GRAM)
        grams = np.where(size > 0, size - k + 1, 0)
        owner = np.repeat(np.arange(len(starts)), grams)
        begin = np.arange(len(owner)) + np.repeat(starts - (np.cumsum(grams) - grams), grams)
        hashes = mix((sums[begin + k[owner]] - sums[begin]) * powers(len(data))[1][begin])
        key = distinct((owner.astype(np.uint64) << np.uint64(36)) | (hashes >> np.uint64(28)))
        owner, hashes = text[(key >> np.uint64(36)).astype(np.int64)], key
        lane = owner * ALIKE + (hashes >> np.uint64(8)).astype(np.int64) % ALIKE
        sign = (hashes & np.uint64(1)).astype(np.float64) * 2 - 1
        alike[at:at + n] = np.bincount(lane, sign, n * ALIKE).reshape(n, ALIKE).astype(np.int64).astype(np.int32)
    return exact, alike


def encoded(exact: np.ndarray, alike: np.ndarray) -> pa.Array:
    """Fingerprints as text (base64 of all lanes)."""
    raw = np.concatenate([exact.view(np.uint8), alike.view(np.uint8)], axis=1)
    return pa.array([base64.b64encode(r.tobytes()).decode() for r in raw], pa.string())


def decoded(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    raw = base64.b64decode(fingerprint)
    return np.frombuffer(raw[:8 * EXACT], np.uint64), np.frombuffer(raw[8 * EXACT:], np.int32)


def added(one: str, other: str, sign: int = 1) -> str:
    """The fingerprint of both documents' paragraphs together, or of the rest with sign -1."""
    (a, x), (b, y) = decoded(one), decoded(other)
    total = (a + b, x + y) if sign > 0 else (a - b, x - y)
    return encoded(*(t[None, :] for t in total))[0].as_py()


def likeness(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Row by row, from 0 (nothing in common) to 1 (the same paragraphs)."""
    x, y = one[1].astype(np.float64), other[1].astype(np.float64)
    size = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    cosine = np.clip((x * y).sum(axis=1) / np.where(size > 0, size, 1), 0, 1)
    same = (one[0] == other[0]).all(axis=1)
    return np.where(same, 1.0, np.minimum(cosine, 1 - 1e-9))


def fingerprints(docs: DataFrame, text: str = "text", others: dict[str, str] | None = None) -> DataFrame:
    """Adds ``fingerprint`` of the column ``text`` to each row.

    ``others`` maps names to further text columns: ``edited="new_text"`` adds
    ``edited_fingerprint``, and ``near_edited``, the likeness of both. The text columns
    are dropped, all others kept as they are, but for a column that has the name of an
    added one. A null text counts as empty.
    """
    others = others or {}
    given = [text, *others.values(), "fingerprint", *(f"{n}_fingerprint" for n in others), *(f"near_{n}" for n in others)]
    kept = [f for f in docs.schema if f.name not in given]
    schema = docs.select(*[f"`{f.name}`" for f in kept]).schema.add("fingerprint", "string")
    for name in others:
        schema = schema.add(f"{name}_fingerprint", "string").add(f"near_{name}", "double")

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = vectors(batch[text])
            columns = [batch[f.name] for f in kept] + [encoded(*own)]
            for name, column in others.items():
                other = vectors(batch[column])
                columns += [encoded(*other), pc.cast(pa.array(likeness(own, other)), pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.mapInArrow(rows, schema)
