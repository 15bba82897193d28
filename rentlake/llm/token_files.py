"""Token ids of a corpus in ORC files, in order of doc_id.

A row is a document: ``doc_id``, ``part`` (number of the file), ``part_start``
(tokens before it in its file) and ``tokens``. ORC stores the ids run-length
encoded, in stripes that tasks read on their own, with row indexes (smallest and
largest doc_id of every ROWS_PER_INDEX rows) and Bloom filters on doc_id, so a
lookup of documents skips most stripes and row groups.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.llm.words import text_slices, words_of, worker_cache
from rentlake.runtime import run_folder
from rentlake.sources.tables import table_path

END_OF_TEXT = 2
ROWS_PER_INDEX = 1000
STRIPE_BYTES = 16 << 20
#: Distinct words whose ids a Python worker remembers; beyond that, those of the present texts stay.
REMEMBERED_WORDS = 100_000
TOKEN_SCHEMA = "doc_id long, part int, part_start long, tokens array<int>"


class WordEncoder:
    """Ids of words, remembered by number; number 0 stands for the end of a text."""

    #: Latin letters that stay one character in lower case, and marks that may follow them.
    PLAIN = re.compile("([A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]+)([.,!?;:]*)")

    def __init__(self, tokenizer_json: str, end: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use the cores
        from tokenizers import Tokenizer

        self.tokenizer, self.end = Tokenizer.from_str(tokenizer_json), end
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.spelling = {letter: self.tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
                         for letter in map(chr, range(0xDF, 0x100)) if letter.isalpha()}
        self.spelling = str.maketrans(self.spelling)
        self.marks: dict[str, list[int]] = {}
        self.forget()

    def forget(self) -> None:
        self.number, self.ids, self.ends = {}, array("i", [self.end]), array("i", [0, 1])

    def encode(self, word: str) -> list[int]:
        """A plain word is one piece for the tokenizer's model; the rest takes its whole way."""
        plain = self.PLAIN.fullmatch(word)
        if not plain:
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        letters, marks = plain.groups()
        ids = [t.id for t in self.tokenizer.model.tokenize(letters.lower().translate(self.spelling))]
        if marks:
            if marks not in self.marks:
                self.marks[marks] = self.tokenizer.encode(marks, add_special_tokens=False).ids
            ids += self.marks[marks]
        return ids

    def numbers(self, words: list[str]) -> np.ndarray:
        before, old_ids, old_ends = self.number, self.ids, self.ends
        if len(before) > REMEMBERED_WORDS:
            self.forget()
        number, ids, ends = self.number, self.ids, self.ends
        for word in words:
            if word not in number:
                old = before.get(word)
                ids.extend(self.encode(word) if old is None else old_ids[old_ends[old] : old_ends[old + 1]])
                number[word] = len(ends) - 1
                ends.append(len(ids))
        return np.fromiter(map(number.__getitem__, words), np.int32, len(words))

    def token_ids(self, texts: pa.Array) -> pa.ListArray:
        """Ids of each text and the end id.

        Holds for tokenizers that drop white space, whose ids of a text are those
        of its words put together. Each distinct word is encoded once.
        """
        words = words_of(texts)
        numbers = np.append(self.numbers(words.distinct.to_pylist()), np.int32(0))
        known = pa.ListArray.from_arrays(pa.array(np.array(self.ends)), pa.array(np.array(self.ids)))
        tokens = known.take(pa.array(numbers[np.insert(words.number, words.starts[1:], -1)]))
        last = words.starts + np.arange(len(words.starts))
        return pa.ListArray.from_arrays(pa.array(tokens.offsets.to_numpy()[last]), tokens.values)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end: int = END_OF_TEXT) -> None:
    """Encode each text of ``docs(doc_id, text)``, add ``end`` and write ORC files to a new folder.

    The texts, not the longer ids, are sorted by doc_id, across files too. A null
    or empty text has only the end id; rows with the same doc_id, or none, are all
    written, ordered by text; other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, key = worker_cache("word encoder"), (hash(tokenizer.value), end)
        if key not in cache:
            cache.clear()
            cache[key] = WordEncoder(tokenizer.value, end)
        part, start = TaskContext.get().partitionId(), 0
        for batch in text_slices(batches):
            tokens = cache[key].token_ids(batch.column("text"))
            offsets = tokens.offsets.to_numpy().astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(batch), part, np.int32)),
                 pa.array(start + offsets[:-1]), tokens], names=["doc_id", "part", "part_start", "tokens"])
            start += int(offsets[-1])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    order = [F.col("doc_id"), F.xxhash64("text")]
    (texts.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, TOKEN_SCHEMA)
     .write.option("compression", "zstd").option("orc.stripe.size", STRIPE_BYTES)
     .option("orc.create.index", "true").option("orc.row.index.stride", ROWS_PER_INDEX)
     .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", 0.01).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows; a filter on doc_id reads only the stripes that may hold it."""
    return spark.read.schema(TOKEN_SCHEMA).orc(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """For each stored document: doc_id, start (tokens before it), n_tokens, ids_crc32.

    The checksum is that of its ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_cache("word encoder").clear()  # this worker may have written the files
        for batch in batches:
            tokens = batch.column("tokens")
            ids, offsets = tokens.flatten().to_numpy(zero_copy_only=False).astype("<i4", copy=False), tokens.offsets.to_numpy()
            offsets = offsets - offsets[0]
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), batch.column("part_start"),
                 pa.array(np.diff(offsets).astype(np.int64)), pa.array(sums, pa.int64())],
                names=["doc_id", "part", "part_start", "n_tokens", "ids_crc32"])
        pa.default_memory_pool().release_unused()

    rows = read_token_files(spark, path)
    parts = rows.groupBy("part").agg(F.max(F.col("part_start") + F.size("tokens")).alias("tokens"))
    parts = sorted((r.part, r.tokens) for r in parts.collect())  # one number for each file
    before = np.concatenate(([0], np.cumsum([n for _, n in parts], dtype=np.int64)))
    starts = spark.createDataFrame(
        [(part, int(start)) for (part, _), start in zip(parts, before)], "part int, before long")
    return (rows.mapInArrow(run, "doc_id long, part int, part_start long, n_tokens long, ids_crc32 long")
            .join(F.broadcast(starts), "part")
            .select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32"))


def write_and_index(docs: DataFrame, tokenizer_file: str, path: str | None = None) -> DataFrame:
    """Write the token files of ``docs``, by default to the shared folder, and return their index."""
    spark = docs.sparkSession
    path = path or run_folder(spark, "token-files")
    write_token_files(docs, path, tokenizer_file)
    return token_index(spark, path)


def token_files_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of ``documents`` with the lower-casing word tokenizer in TOKENIZER_DIR."""
    return write_and_index(spark.read.parquet(table_path(folder, "documents")),
                           os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
