"""Words of Arrow text batches, kept as numbers into a list of distinct words.

A word is a run of characters other than space and U+0009 to U+000D. Corpora
repeat most words, so work that depends on a word alone (hashing, tokenizing,
lexicon lookups) is done once per distinct word of a batch.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text forms a slice of its own.
SLICE_BYTES = 4 << 20
#: The same for work that needs many times the memory of its text.
SMALL_SLICE_BYTES = 1 << 20


class Words(NamedTuple):
    distinct: pa.Array  # of strings
    number: np.ndarray  # of each word in reading order, into distinct
    starts: np.ndarray  # first word of each text, and the number of words


def words_of(texts: pa.Array) -> Words:
    """The words of each text; a null or blank text has none."""
    pieces = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat, offsets = pieces.flatten(), pieces.offsets.to_numpy()
    real = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    encoded = flat.dictionary_encode()
    before = np.concatenate(([0], np.cumsum(real)))
    starts = before[offsets - offsets[0]]
    return Words(encoded.dictionary, encoded.indices.to_numpy()[real], starts)


def text_slices(batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that a slice holds about ``slice_bytes`` of text.

    At the end Arrow's unused memory goes back to the system, as Spark keeps idle workers.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        ends, first = np.cumsum(sizes, dtype=np.int64), 0
        while first < len(batch):
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + slice_bytes, "right")))
            yield batch.slice(first, last - first)
            first = last
    pa.default_memory_pool().release_unused()


def worker_cache(name: str) -> dict:
    """A dictionary that lives as long as the Python worker, shared by its tasks."""
    holder = sys.modules.setdefault("_corpus_worker_cache", types.ModuleType("_corpus_worker_cache"))
    return holder.__dict__.setdefault(name, {})
