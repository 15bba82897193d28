"""Rank documents for queries by their words, one term at a time.

The corpus is read once: each text is reduced to its length and to how often it holds
the queries' terms, from which the statistics of all documents follow. Then every task
scores its documents term by term, the rarest first. A document gets an accumulator when
a term first finds it, until the terms left could no longer lift a new document to the
k-th best partial score; from there on only documents with an accumulator are updated,
so that their scores become exact. The best of all tasks are merged per query.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlake.llm.words import text_slices
from rentlake.runtime import materialize, run_folder
from rentlake.sources.tables import table_path

#: Characters of terms: digits, letters and everything beyond ASCII; A-Z become lower case.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
#: Bytes of query text sent to all tasks at a time; more queries are answered in blocks.
BLOCK_BYTES = 8 << 20
#: Documents scored together.
SCORED_TOGETHER = 16_384


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, tfs``: terms in each text, and how often those of the vocabulary occur."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in text_slices(batches):
            lengths, terms, tfs = [], [], []
            for text in batch.column("text"):
                words = terms_of(text.as_py())
                found = Counter(map(number, words))
                found.pop(None, None)
                lengths.append(len(words))
                terms.append(list(found.keys()))
                tfs.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(tfs, pa.list_(pa.int64()))],
                names=["doc_id", "n", "terms", "tfs"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n long, terms array<int>, tfs array<long>")


def best_of(found: dict[int, tuple[np.ndarray, np.ndarray]], size: int, query: list[tuple[int, int]], k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents (by position) that may be among the ``k`` best for a query, and their exact scores.

    ``found``: for each term the positions and worths of the documents that hold it;
    ``query``: terms and weights, rarest first; ``least``: the k-th best score so far.
    """
    query = [(term, weight) for term, weight in query if term in found]
    bounds = [weight * int(found[term][1].max()) for term, weight in query]
    left = sum(bounds)
    score = np.zeros(size, np.int64)
    open_ = True
    for (term, weight), bound in zip(query, bounds):
        if open_ and left < max(least, int(np.partition(score, -k)[-k]) if size >= k else 0):
            open_ = False  # a document not met so far can't get among the k best
        where, worth = found[term]
        if not open_:
            met = score[where] > 0
            where, worth = where[met], worth[met]
        score[where] += weight * worth
        left -= bound
    good = np.flatnonzero(score >= max(least, 1))
    return good, score[good]


def ranked(counts: DataFrame, queries: list[list[tuple[int, int]]], documents: int, length: int, k: int) -> DataFrame:
    """``query, doc_id, score``: for each task the k best of its documents for each query, ties included in full order."""
    shared = counts.sparkSession.sparkContext.broadcast(queries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[int, bool, int]]] = defaultdict(list)
        for batch in batches:
            for first in range(0, len(batch), SCORED_TOGETHER):
                part = batch.slice(first, SCORED_TOGETHER)
                ids, terms, tfs = part.column("doc_id").to_pylist(), part.column("terms"), part.column("tfs").flatten().to_numpy()
                m = 75 + 25 * part.column("n").to_numpy() * documents // length
                place = np.repeat(np.arange(len(part)), np.diff(terms.offsets.to_numpy()))
                worth = 1_000_000_000 * tfs // (1000 * tfs + 12 * m[place])
                term = terms.flatten().to_numpy()
                order = np.argsort(term, kind="stable")
                names, starts = np.unique(term[order], return_index=True)
                found = {int(t): (place[rows], worth[rows]) for t, rows in zip(names, np.split(order, starts[1:]))}
                for number, query in enumerate(shared.value):
                    so_far = best[number]
                    where, scores = best_of(found, len(part), query, k, -so_far[-1][0] if len(so_far) >= k else 0)
                    if len(where) > k:  # keep all that equal the k-th
                        good = scores >= np.partition(scores, -k)[-k]
                        where, scores = where[good], scores[good]
                    so_far += [(-int(s), ids[w] is None, ids[w] or 0) for w, s in zip(where, scores)]
                    best[number] = sorted(so_far)[:k]
        rows = [(number, None if missing else doc_id, -score) for number, own in best.items() for score, missing, doc_id in own]
        columns = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query", "doc_id", "score"])

    return counts.mapInArrow(run, "query long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best rows of ``docs(doc_id, text)`` for each row of ``queries(item_id, text)``.

    Returns item_id, rank (from 1), doc_id and score, a whole number above 0: a sum over the
    query's terms, repeats included, that grows with a term's rarity and its frequency in
    the document and falls with the document's length. Equal scores rank by ascending
    doc_id, null last. Null and empty texts have no terms: such documents are never found,
    such queries find nothing. Each repeated document ranks for itself; equal rows of
    ``queries`` count once. Other columns are ignored.
    """
    spark = docs.sparkSession
    asked = queries.select("item_id", F.col("text").cast("string")).where("text is not null").distinct()
    asked = materialize(asked.withColumn("bytes", F.octet_length("text").cast("long")), run_folder(spark, "search-queries"))
    blocks = -(-(asked.agg(F.sum("bytes")).first()[0] or 0) // BLOCK_BYTES)
    zero = F.lit(0).cast("long")
    result = asked.where("false").select("item_id", F.lit(0).alias("rank"), zero.alias("doc_id"), zero.alias("score"))
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").collect()  # about BLOCK_BYTES
        wanted = [Counter(terms_of(r["text"])) for r in rows]
        vocabulary = {term: i for i, term in enumerate(sorted(set().union(*wanted)))}
        counts = materialize(term_counts(docs, vocabulary), run_folder(spark, "term-counts"))
        documents, length = counts.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        df = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # of the vocabulary only
        weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, n in df.items()}
        plans = [sorted(((t, weight[t] * n) for term, n in own.items() if (t := vocabulary[term]) in df), key=lambda x: df[x[0]]) for own in wanted]
        found = ranked(counts.where(F.size("terms") > 0), plans, documents, max(length, 1), k)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)],
                                      asked.select(zero.alias("query"), "item_id").schema)
        top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        result = result.union(top.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return result


def search_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best ``documents`` for each text of ``benchmark``."""
    return search(spark.read.parquet(table_path(folder, "documents")), spark.read.parquet(table_path(folder, "benchmark")))
