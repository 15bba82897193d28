"""Token files read back as the tokenizer library encodes the texts."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rentlake.llm import token_files
from rentlake.llm.token_files import WordEncoder, read_token_files, token_index, write_token_files

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR names no tokenizers")


def test_round_trip(spark, documents, tmp_path):
    texts = ["Hello, World!", None, "", " \n", "don't  I'LL\u00a0x\x1cy", "a<|endoftext|>b <|startoftext|>",
             "e\u0301 Été 東京 \u0301x ΟΔΟΣ Σ", "x" * 5000, "one two " * 3000, "tie", "tie"]
    rows = [(7 * i % 11, t) for i, t in enumerate(texts)] + [(None, "no id"), (3, "same id")]
    write_token_files(documents(rows).withColumnRenamed("lang", "part"), str(tmp_path / "t"), FILE)
    library = Tokenizer.from_file(FILE)
    expected, start = [], 0
    stored = read_token_files(spark, str(tmp_path / "t")).collect()
    assert sorted((r.doc_id is not None, r.doc_id, r.tokens) for r in stored) == sorted(
        (i is not None, i, [*library.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in rows)
    for r in sorted(stored, key=lambda r: (r.part, r.part_start)):
        expected.append((r.doc_id, start, len(r.tokens), zlib.crc32(np.array(r.tokens, "<u4"))))
        start += len(r.tokens)
    assert [e[0] or -1 for e in expected] == sorted(i if i is not None else -1 for i, _ in rows) or expected[0][0] is None
    assert sorted(map(tuple, token_index(spark, str(tmp_path / "t")).collect()), key=str) == sorted(expected, key=str)


def test_words_of_many_kinds():
    rng = random.Random(2)
    letters = "abcXYZ\u00c0\u00df\u00e9\u00d7\u00f7\u00ff\u0130\u0178.,!?;:'-1\u0301"
    texts = [" ".join("".join(rng.choice(letters) for _ in range(rng.randrange(1, 9))) for _ in range(20)) for _ in range(500)]
    library = Tokenizer.from_file(FILE)
    with open(FILE, encoding="utf-8") as file:
        encoder = WordEncoder(file.read(), 2)
    assert encoder.token_ids(pa.array(texts)).to_pylist() == [[*library.encode(t, add_special_tokens=False).ids, 2] for t in texts]


def test_full_memory_keeps_ids_right(monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED_WORDS", 5)
    library = Tokenizer.from_file(FILE)
    with open(FILE, encoding="utf-8") as file:
        encoder = WordEncoder(file.read(), 2)
    for texts in (["one two, three four five six seven"], ["six eight one!", "", "two, nine one"], ["nine ten seven"]):
        assert encoder.token_ids(pa.array(texts)).to_pylist() == [
            [*library.encode(t, add_special_tokens=False).ids, 2] for t in texts]
        assert len(encoder.number) < 9


def test_empty_table(spark, documents, tmp_path):
    write_token_files(documents([]), str(tmp_path / "t"), FILE)
    assert token_index(spark, str(tmp_path / "t")).count() == 0
