"""A quality classifier by co-training two views of a document.

One classifier sees only the text's content (shares of symbols, repeats, capitals),
the other only the page's metadata (language, source, length, lines). Both start from
labelled documents. In each round either one labels the unlabelled documents of which
it is most certain for the other to learn from. In the end a third regression over
their log-odds, fitted to labelled documents, calibrates and combines the two.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.llm.linear import fit_logistic, predict_logistic
from rentlake.llm.quality_rules import text_counts
from rentlake.llm.tables import sampled
from rentlake.runtime import materialize, run_folder
from rentlake.sources.tables import table_path

#: Labelled documents to learn from, about; the classifiers label as many more for each other.
TRAINING_DOCS = 20_000
SLOTS = 24  # for languages and sources, by hash
ROUNDS = 5
#: How sure a classifier must be of a document to label it for the other.
CERTAIN = 0.95


def content_view(text: str | None) -> list[float]:
    words, chars, symbols, dup_lines, repeats, lines, upper, marks, distinct = text_counts(text)
    size, letters = max(words, 1), max(chars, 1)
    shares = [symbols / letters, repeats / size, dup_lines / max(lines, 1), upper / letters, marks / size]
    return [s for share in shares for s in (share, float(share > 0.1))] + [distinct / size, letters / size / 10, float(words < 10)]


def metadata_view(lang: str | None, source: str | None, n_chars: float | None, text: str | None) -> list[float]:
    slots = [0.0] * SLOTS
    for name in (f"lang {lang}", f"source {source}"):
        slots[zlib.crc32(name.encode()) % SLOTS] += 1.0
    size = 0.0 if n_chars is None or n_chars != n_chars else float(max(n_chars, 0))
    lines = 1 + (text or "").count("\n")
    return [*slots, np.log1p(size), np.log1p(lines), np.log1p(size / lines)]


def log_odds(p: np.ndarray) -> np.ndarray:
    return np.log(np.clip(p, 1e-6, 1 - 1e-6) / np.clip(1 - p, 1e-6, 1))


VIEWS = ("content", "metadata")
Rows = tuple[np.ndarray, np.ndarray]


def fit_views(known: tuple[np.ndarray, np.ndarray], label: np.ndarray, taught: tuple[list[Rows], list[Rows]]) -> list[np.ndarray]:
    """Coefficients of both classifiers, from labelled documents and what each was taught by the other."""
    betas = []
    for own, lessons in zip(known, taught):
        rows, targets = [own, *(r for r, _ in lessons)], [label, *(t for _, t in lessons)]
        weight = np.concatenate([np.full(len(t), 0.3 if i else 1.0) for i, t in enumerate(targets)])
        betas.append(fit_logistic(np.vstack(rows), np.concatenate(targets), weight))
    return betas


def odds_of(view: str, beta: np.ndarray) -> Column:
    """A classifier's log-odds for a good document."""
    products = F.zip_with(F.col(view), F.array(*[F.lit(float(b)) for b in beta[:-1]]), lambda x, b: x * b)
    return F.aggregate(products, F.lit(float(beta[-1])), lambda total, x: total + x)


def most_certain(pool: DataFrame, betas: list[np.ndarray], most: int) -> pd.DataFrame:
    """About ``most`` documents of ``pool`` that each classifier is most certain of, and over CERTAIN.

    Counts over steps of certainty tell from where on to take them; of the last step a
    part is picked by a hash. Returns text_id, both views and, for each classifier, its
    label, or null where it is less certain.
    """
    least = float(np.log(CERTAIN / (1 - CERTAIN)))
    scored = pool.select("*", *[odds_of(v, b).alias(f"{v}_odds") for v, b in zip(VIEWS, betas)])
    step = lambda v: F.floor(F.least(F.abs(f"{v}_odds"), F.lit(30.0)) * 10)
    certain = lambda v: F.abs(f"{v}_odds") > least
    counts = scored.select(F.explode(F.array(*[F.struct(F.lit(v).alias("view"), F.when(certain(v), step(v)).alias("step")) for v in VIEWS])).alias("at")
                           ).where("at.step is not null").groupBy("at.view", "at.step").count().collect()  # 300 steps at most
    labels = []
    for view in VIEWS:
        limit, share, left = -1, 1.0, most
        for row in sorted((r for r in counts if r["view"] == view), key=lambda r: -r["step"]):
            if row["count"] >= left:
                limit, share = row["step"], left / row["count"]
                break
            left -= row["count"]
        drawn = F.pmod("text_id", F.lit(1 << 20)) < share * (1 << 20)
        chosen = certain(view) & ((step(view) > limit) | ((step(view) == limit) & drawn))
        labels.append(F.when(chosen, (F.col(f"{view}_odds") > 0).cast("double")).alias(f"{view}_label"))
    return scored.select("text_id", *VIEWS, *labels).where("content_label is not null or metadata_label is not null").toPandas()


def matrix(column: pd.Series, width: int = 0) -> np.ndarray:
    return np.array(column.tolist(), float).reshape(len(column), -1) if len(column) else np.zeros((0, width))


def co_train(known: tuple[np.ndarray, np.ndarray], label: np.ndarray, pool: DataFrame, most: int) -> list[np.ndarray]:
    """Coefficients of both classifiers and of their combination, after ROUNDS of teaching each other.

    In each round either classifier labels about ``most`` documents of ``pool(text_id, content,
    metadata)`` for the other. These then leave the pool. What the last round taught is learnt too.
    """
    taught: tuple[list[Rows], list[Rows]] = ([], [])
    for _ in range(ROUNDS):
        found = most_certain(pool, fit_views(known, label, taught), most)
        if not len(found):
            break
        for teacher, pupil in ((0, 1), (1, 0)):
            lesson = found[found[f"{VIEWS[teacher]}_label"].notna()]
            taught[pupil].append((matrix(lesson[VIEWS[pupil]], known[pupil].shape[1]), lesson[f"{VIEWS[teacher]}_label"].to_numpy(float)))
        gone = pool.sparkSession.createDataFrame([(int(i),) for i in found["text_id"]], "text_id long")
        pool = pool.join(F.broadcast(gone), "text_id", "left_anti")  # about 2 * most rows
    betas = fit_views(known, label, taught)
    odds = np.stack([log_odds(predict_logistic(v, b)) for v, b in zip(known, betas)], axis=1)
    return [*betas, fit_logistic(odds, label)]


def quality_scores(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> DataFrame:
    """For each row of ``docs(doc_id, text, lang, source, n_chars)``: doc_id, content_score, metadata_score, score, kept.

    ``labels(doc_id, quality)`` marks good documents with 1; rows with a null are
    ignored. About ``training_docs`` labelled documents, picked by a hash, are learnt
    from; the rounds choose from all others, equal ones once. All are scored. Null columns count as
    unknown, a null text as empty; repeated rows get equal scores. Without labels of
    both kinds every score is the mean label, or 0.5.
    """
    spark = docs.sparkSession

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rows = rows.astype(object).where(rows.notna(), None)
            yield pd.DataFrame({
                "doc_id": rows["doc_id"], "text_id": rows["text_id"], "content": [content_view(t) for t in rows["text"]],
                "metadata": [metadata_view(*r) for r in zip(rows["lang"], rows["source"], rows["n_chars"], rows["text"])]})

    columns = [F.col(c).cast(t) for c, t in
               (("doc_id", "long"), ("text", "string"), ("lang", "string"), ("source", "string"), ("n_chars", "double"))]
    keyed = docs.select(*columns, F.xxhash64(*columns[1:]).alias("text_id"))
    seen = materialize(keyed.mapInPandas(run, "doc_id long, text_id long, content array<double>, metadata array<double>"),
                       run_folder(spark, "views"))
    labels = labels.select("doc_id", F.col("quality").cast("double").alias("label")).dropna().dropDuplicates(["doc_id"])
    sample = sampled(seen.select("doc_id", *VIEWS).join(labels, "doc_id"), training_docs, "doc_id").toPandas()
    label = sample["label"].to_numpy(float)
    if len(set(label)) < 2:
        mean = float(label.mean()) if len(label) else 0.5
        return seen.select("doc_id", *[F.lit(mean).alias(c) for c in ("content_score", "metadata_score", "score")],
                           F.lit(mean >= 0.5).alias("kept"))
    pool = materialize(seen.join(labels, "doc_id", "left_anti").select("text_id", *VIEWS).dropDuplicates(["text_id"]), run_folder(spark, "pool"))
    content, metadata, both = co_train((matrix(sample["content"]), matrix(sample["metadata"])), label, pool, max(1, training_docs // (2 * ROUNDS)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                one, two = predict_logistic(matrix(rows["content"]), content), predict_logistic(matrix(rows["metadata"]), metadata)
                p = predict_logistic(np.stack([log_odds(one), log_odds(two)], axis=1), both)
                yield pd.DataFrame({"doc_id": rows["doc_id"], "content_score": one, "metadata_score": two, "score": p, "kept": p >= 0.5})

    return seen.mapInPandas(score, "doc_id long, content_score double, metadata_score double, score double, kept boolean")


def quality_scores_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each of ``documents``, learnt from ``labels``."""
    return quality_scores(spark.read.parquet(table_path(folder, "documents")), spark.read.parquet(table_path(folder, "labels")))
