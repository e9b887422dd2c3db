"""Token counts of a byte-level BPE vocabulary, merged in numpy for many words at once."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How byte-level BPE cuts a text before merging: contractions, letters, digits, other signs, white space.
WORD = regex.compile(r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                     r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# Words whose counts a task remembers; it starts anew when they are more.
REMEMBERED = 1_000_000
# Texts whose new words are merged in one go.
TOGETHER = 200


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class Merges:
    """The merge table of a vocabulary: pairs of symbols in order, with rank and result."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary = spec["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.first = np.zeros(256, np.int64)
        for letter, byte in byte_letters().items():
            self.first[byte] = vocabulary[letter]
        self.size = max(vocabulary.values()) + 1
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.results = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.special = [x["content"] for x in spec.get("added_tokens", []) if x["special"]]

    def counts(self, words: list[str]) -> np.ndarray:
        """The number of tokens of each word.

        In each step, every word merges all places of its own lowest-ranked pair.
        Words without a pair left drop out.
        """
        raw = [w.encode() for w in words]
        left = np.array([len(r) for r in raw], np.int64)
        symbols = self.first[np.frombuffer(b"".join(raw), np.uint8)]
        owner = np.repeat(np.arange(len(raw)), left)
        none = len(self.ranks)
        while len(symbols) > 1:
            key = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, key), none - 1)
            rank = np.where((self.keys[at] == key) & (owner[:-1] == owner[1:]), self.ranks[at], none)
            rank = np.append(rank, none)
            start = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.minimum.reduceat(rank, start)
            size = np.diff(np.append(start, len(owner)))
            best = np.repeat(best, size)
            hit = (rank == best) & (best < none)
            # Of places that overlap, as in "aaa", the first, third, ... count.
            index = np.arange(len(hit))
            run = index - np.maximum.accumulate(np.where(hit, -1, index))
            hit &= run % 2 == 1
            symbols = np.where(hit, self.results[np.minimum(rank, none - 1)], symbols)
            left -= np.bincount(owner[hit], minlength=len(left))
            keep = best < none
            keep[1:] &= ~hit[:-1]
            symbols, owner = symbols[keep], owner[keep]
        return left


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 512) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_bytes, n_tokens, over_limit.

    ``vocabulary`` is the path of a byte-level BPE file in the JSON form of the
    tokenizers library; the session's driver reads it and sends the merge table to the
    executors. Its special strings count as one token where a text holds them; none is
    added. A null text counts as empty. Other columns are ignored.
    """
    table = docs.sparkSession.sparkContext.broadcast(Merges(vocabulary))

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges, known = table.value, {}
        special = regex.compile("|".join(map(regex.escape, merges.special)) or r"(?!)")
        for batch in batches:
            texts, counts = pc.fill_null(batch["text"], ""), []
            for at in range(0, len(texts), TOGETHER):
                cut = [special.split(text) for text in texts.slice(at, TOGETHER).to_pylist()]
                words = [[WORD.findall(part) for part in parts] for parts in cut]
                new = list({w for parts in words for part in parts for w in part}.difference(known))
                if new:
                    known.update(zip(new, merges.counts(new).tolist(), strict=True))
                counts.extend(len(parts) - 1 + sum(sum(map(known.__getitem__, part)) for part in parts) for parts in words)
                if len(known) > REMEMBERED:
                    known = {}
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pc.binary_length(texts).cast(pa.int64()), pa.array(counts, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(rows, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
