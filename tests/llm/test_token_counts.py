"""Token counts of the compiled transducers against the tokenizer library."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rentlake.llm.token_counts import TokenCounter, token_counts

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR names no tokenizers")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def test_random_texts(library):
    rng = random.Random(5)
    parts = ["'", "'s", "'re", "'ll", "'l", "'R", " ", "  ", "\n", "\t", " ", " ", "a", "the", "Erkenntnis", "é", "é",
             "1", "²", "٣", "Ⅷ", "東京", "😀", "-", "!!", "...", "_", "<|endoftext|>", "<|endof", "\x00", "\x1c", "\x85", "ing", "zqxj", "ABC"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(4000)]
    texts += ["".join(rng.choice("abcdefghinorst") for _ in range(rng.randrange(60))) for _ in range(2000)]
    texts += ["a" * 3000, " " * 3000, "ab" * 2500 + " x" * 900, ""]
    expected = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    with open(FILE, encoding="utf-8") as file:
        counter = TokenCounter(file.read())
    assert [(t, n) for t, n, m in zip(texts, counter.counts(pa.array(texts)), expected) if n != m] == []
    plain = [t for t in texts if "<|" not in t]
    assert counter.counts(pa.array(plain)).tolist() == [len(library.encode(t).ids) for t in plain]


def test_rows(spark, documents, library):
    rows = [(1, "Hello world"), (1, "Hello world"), (None, "x"), (3, None), (4, ""), (5, "é" * 3000)]
    got = token_counts(documents(rows).withColumnRenamed("lang", "n_tokens"), FILE).collect()
    expected = []
    for i, text in rows:
        n = len(library.encode(text or "").ids)
        expected.append((i, len((text or "").encode()), n, n > 1024))
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert token_counts(documents([]), FILE).count() == 0
