"""Toxicity scores by weak supervision: many voters, a label model, a linear classifier.

1. Terms (words and beginnings of words) that occur mostly in toxic documents are
   gathered from a bounded sample of labelled documents and dealt out over lexicon
   voters; pattern voters look at shouting, exclamations and short texts.
2. A generative label model estimates by expectation-maximisation how often each
   voter fires for toxic and for other documents. Voters that agree more than that
   explains are correlated, and count for less in proportion.
3. A linear classifier on the terms learns from the label model's probabilities, and
   scores every document.

All three learn from one document of each group of copies and near copies: the words
of a text that was posted many times say no more about toxicity than those of another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlake.llm.linear import fit_logistic, sigmoid
from rentlake.llm.near_dedup import near_duplicates
from rentlake.llm.tables import sampled
from rentlake.llm.words import SMALL_SLICE_BYTES, text_slices, words_of
from rentlake.runtime import materialize, run_folder
from rentlake.sources.tables import table_path

#: Different labelled texts to learn from, about.
TRAINING_DOCS = 12_000
#: A term is kept if it occurs in this many toxic documents (in all, if there are fewer), and this share of its documents is toxic.
LEAST_TOXIC_DOCS, LEAST_TOXIC_SHARE = 4, 0.7
TERMS = 600
LEXICON_VOTERS = 12
PREFIXES = (4, 5, 6, 7, 8)
MARKS = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum()) + "¡¿«»"


def terms_of(word: str) -> list[str]:
    """The word, closed by a space, and its beginnings."""
    return [word + " ", *(word[:n] for n in PREFIXES if len(word) >= n)]


def document_terms(texts: pa.Array, known: dict[str, int] | None = None) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Terms, and pairs (text, term) without repeats; only terms in ``known``, by its numbers, if given."""
    words = words_of(texts)
    plain = pc.utf8_lower(pc.utf8_trim(words.distinct, characters=MARKS)).to_pylist()
    number: dict[str, int] = {} if known is None else known
    lists = [[number.setdefault(t, len(number)) for t in terms_of(w)] if known is None else
             [number[t] for t in terms_of(w) if t in number] for w in plain]
    counts = np.array([len(x) for x in lists] or [0])
    flat = np.array([n for x in lists for n in x], np.int64)
    first = np.concatenate(([0], np.cumsum(counts)))
    text = np.repeat(np.arange(len(texts)), np.diff(words.starts))
    used = counts[words.number] > 0 if len(words.number) else np.zeros(0, bool)
    pairs = np.unique(text[used] * (len(words.distinct) + 1) + words.number[used]) if used.any() else np.zeros(0, np.int64)
    text, word = np.divmod(pairs, len(words.distinct) + 1)
    width = counts[word] if len(word) else np.zeros(0, np.int64)
    within = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
    pairs = np.unique(np.repeat(text, width) * (len(number) + 1) + flat[np.repeat(first[word], width) + within])
    return list(number), *np.divmod(pairs, len(number) + 1)


def pattern_votes(text: str | None) -> list[bool]:
    text = text or ""
    size = max(1, len(text))
    return [sum(map(str.isupper, text)) > 0.3 * size, text.count("!") > 0.02 * size, 0 < len(text) < 80]


def label_model(votes: np.ndarray, start: np.ndarray, passes: int = 30) -> np.ndarray:
    """Probability that each document is toxic, from what fired (rows of 0 and 1).

    ``start``: a first guess. A voter's evidence is divided by one and the sum of its
    correlations with the others that remain once the documents' labels are given.
    """
    toxic = start.astype(float)
    for _ in range(passes):
        share = np.stack([toxic, 1 - toxic])
        fires = (share @ votes + 0.1) / (share.sum(1, keepdims=True) + 0.2)
        left = votes - share.T @ fires
        spread = np.sqrt((left**2).mean(0)) + 1e-9
        correlation = np.abs((left.T @ left) / len(votes) / np.outer(spread, spread))
        weight = 1 / np.maximum(1, np.where(correlation > 0.1, correlation, 0).sum(1))
        evidence = votes * np.log(fires[0] / fires[1]) + (1 - votes) * np.log((1 - fires[0]) / (1 - fires[1]))
        prior = np.log((toxic.sum() + 1) / (len(toxic) - toxic.sum() + 1))
        toxic = sigmoid(evidence @ weight + prior)
    return toxic


def labelled_texts(docs: DataFrame, labels: DataFrame, training_docs: int) -> DataFrame:
    """doc_id, text, toxic of about ``training_docs`` different texts, without near copies.

    A text whose copies have different labels is toxic if at least half of them are.
    """
    spark = docs.sparkSession
    labels = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).dropna().dropDuplicates(["doc_id"])
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64(F.col("text").cast("string")).alias("text_id"))
    different = materialize(texts.select("doc_id", "text_id").join(labels, "doc_id").groupBy("text_id").agg(
        F.min("doc_id").alias("doc_id"), (F.avg("toxic") >= 0.5).cast("int").alias("toxic")), run_folder(spark, "labelled"))
    chosen = sampled(different, training_docs, "text_id")
    sample = materialize(texts.join(F.broadcast(chosen), ["doc_id", "text_id"]).dropDuplicates(["text_id"])
                         .select("doc_id", "text", "toxic"), run_folder(spark, "labelled"))  # about training_docs rows are broadcast
    alone = near_duplicates(sample).where("kept").select("doc_id")
    return materialize(sample.join(F.broadcast(alone), "doc_id", "left_semi"), run_folder(spark, "labelled"))


def train(docs: DataFrame, labels: DataFrame, training_docs: int) -> tuple[dict[str, int], np.ndarray]:
    """Numbered terms and the classifier's coefficients for them, the intercept last."""
    sample = labelled_texts(docs, labels, training_docs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, SMALL_SLICE_BYTES):
            terms, text, term = document_terms(batch.column("text"))
            toxic = batch.column("toxic").to_numpy()[text] > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms, pa.string()), pa.array(np.bincount(term[toxic], minlength=len(terms))),
                 pa.array(np.bincount(term, minlength=len(terms)))], names=["term", "toxic", "docs"])

    least = min(LEAST_TOXIC_DOCS, max(1, sample.where("toxic = 1").count()))
    counted = (sample.mapInArrow(count, "term string, toxic long, docs long")
               .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs"))
               .where((F.col("toxic") >= least) & (F.col("toxic") >= LEAST_TOXIC_SHARE * F.col("docs"))))
    evidence = F.col("toxic") * (F.col("toxic") / F.col("docs")) ** 4
    terms = {r.term: i for i, r in enumerate(counted.orderBy(evidence.desc(), "term").limit(TERMS).collect())}
    if not terms:
        return {}, np.array([-3.0])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, SMALL_SLICE_BYTES):
            _, text, term = document_terms(batch.column("text"), terms)
            offsets = np.searchsorted(text, np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(offsets, term), pa.array([pattern_votes(t.as_py()) for t in batch.column("text")], pa.list_(pa.bool_()))],
                names=["terms", "patterns"])

    described = sample.mapInArrow(describe, "terms array<long>, patterns array<boolean>").toPandas()
    x = np.zeros((len(described), len(terms)))
    for row, found in zip(x, described["terms"]):
        row[np.asarray(found, int)] = 1
    lexicon = np.stack([x[:, i::LEXICON_VOTERS].any(1) for i in range(LEXICON_VOTERS)], axis=1)
    votes = np.hstack([lexicon, np.array(described["patterns"].tolist(), bool)]).astype(float)
    toxic = label_model(votes, lexicon.sum(1) >= 2)
    return terms, fit_logistic(x, toxic, ridge=0.1)


def toxicity(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> DataFrame:
    """``docs`` with the columns ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on), which replace such columns.

    Learns from about ``training_docs`` different texts with ``labels(doc_id, toxic)``,
    picked by a hash; labels with a null are ignored, and near copies count once. Only the text counts for a
    score. A null or empty text gets the score of a text without toxic terms, as do
    all if there are no toxic labels. Repeated rows get equal scores.
    """
    terms, beta = train(docs, labels, training_docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, SMALL_SLICE_BYTES):
            score = np.full(len(batch), beta[-1])
            if terms:
                _, text, term = document_terms(batch.column("text"), terms)
                score += np.bincount(text, beta[term], minlength=len(batch))
            score = sigmoid(score)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                schema=batch.schema.append(pa.field("score", pa.float64())).append(pa.field("predicted", pa.int32())))

    plain = docs.drop("score", "predicted")
    schema = T.StructType([*plain.schema, T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])
    return plain.mapInArrow(run, schema)


def is_held_out(doc_id):
    """A fifth of all documents, for measuring: the checksum of the id's digits is a multiple of 5."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def toxicity_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each of ``documents``, learnt from the ``labels`` of those not held out."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(folder, "labels")).where(~is_held_out(F.col("doc_id")))
    return toxicity(docs, labels).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
