"""Token counts against the tokenizers library, on made-up texts with unusual characters."""

import os
import random

from tokenizers import Tokenizer

from gridwork.llm.tokens import count_tokens

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_counts_equal_the_library(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices("aab \t\n\r\x1c\x85 　'sélT1२😀漢-", k=rng.randrange(80))) for _ in range(800)]
    texts += ["", None, "a" * 4000, "aaa", "<|endoftext|>", "x <|endoftext|> y<|endoftext|>", " " * 700 + "x", "I'm we'll it's 'S"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = Tokenizer.from_file(VOCABULARY)
    expected = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    got = count_tokens(docs, VOCABULARY, limit=40).collect()
    assert {r.doc_id: r.n_tokens for r in got} == expected
    assert all(r.over_limit == (r.n_tokens > 40) and r.n_bytes == len((texts[r.doc_id] or "").encode()) for r in got)
    assert count_tokens(docs.limit(0), VOCABULARY).count() == 0
