"""Quality rules that vote, weighed by a label model instead of all having to pass.

Each rule looks at counts of a text and votes for it, against it, or abstains. Some
rules are better than others, and expectation-maximisation finds out which without
labels: from the number of different texts for each combination of votes it estimates
how often each rule votes each way for good and for bad texts, and from these the
probability that a text with those votes is good. Copies count once, or a text that is
repeated often would make up one of the two kinds by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.llm.words import text_slices
from rentlake.runtime import materialize, run_folder
from rentlake.sources.tables import table_path

SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_upper", "n_marks", "n_distinct"]


def text_counts(text: str | None) -> tuple[int, ...]:
    """COUNTS of a text; a null text has none of anything.

    Words are runs of characters other than SPACE. n_dup_lines: lines with a word
    that equal an earlier line. n_repeat_words: words inside windows of WINDOW words
    that occur twice or more. n_upper: letters A-Z; n_marks: ``!``; n_distinct: words.
    """
    data = (text or "").encode()
    words, lines = data.split(), data.split(b"\n")
    count = lambda characters: len(data) - len(data.translate(None, characters))
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen: dict[tuple, int] = {}
        inside = bytearray(len(words))
        for i, window in enumerate(windows):
            first = seen.setdefault(window, i)
            if first != i:
                inside[first : first + WINDOW] = inside[i : i + WINDOW] = b"\x01" * WINDOW
        repeated = sum(inside)
    filled = [line for line in lines if line.strip(SPACE)]
    return (len(words), len(text or "") - count(SPACE), count(SYMBOLS), len(filled) - len(set(filled)), repeated,
            len(filled), count(UPPER), count(b"!"), len(set(words)))


def rule_votes(counts: np.ndarray) -> np.ndarray:
    """One row of votes for each row of COUNTS: 1 for the text, 2 against it, 0 abstains."""
    words, chars, symbols, dup_lines, repeats, lines, upper, marks, distinct = counts.T.astype(float)
    size, letters = np.maximum(words, 1), np.maximum(chars, 1)
    rules = [  # a measure, up to where it speaks for the text, and from where against it
        (symbols / letters, 0.005, 0.05),
        (symbols / size, 0.02, 0.2),
        (repeats / size, 0.0, 0.1),
        (dup_lines / np.maximum(lines, 1), 0.0, 0.3),
        (upper / letters, 0.1, 0.3),
        (marks / size, 0.01, 0.2),
        (1 - distinct / size, 0.6, 0.9),
        (np.abs(letters / size - 6), 3.0, 8.0),
    ]
    votes = [np.where(measure <= good, 1, np.where(measure >= bad, 2, 0)) for measure, good, bad in rules]
    return np.where(words[:, None] > 0, np.stack(votes, axis=1), 0)


RULES = 8


#: How often a rule abstains, speaks for and speaks against a text, expected of good and of bad ones
#: before any text is seen. It counts as much as PRIOR_TEXTS texts of either kind.
EXPECTED = np.array([[0.25, 0.7, 0.05], [0.3, 0.35, 0.35]])
PRIOR_TEXTS = 3
#: How much a vote against a text weighs at first; the likeliest outcome of all these starts counts.
STARTS = (1.0, 2.0, 4.0, 8.0)


def label_model(votes: np.ndarray, counts: np.ndarray, passes: int = 200) -> np.ndarray:
    """The probability of a good text for each combination of votes, given its number of texts.

    Rules are expected to do better than chance, which tells the two kinds apart and keeps
    a few texts with an odd combination of votes from becoming a kind of their own.
    """
    chosen = np.stack([votes == v for v in range(3)], axis=2).astype(float)
    expected = PRIOR_TEXTS * EXPECTED[:, None, :]
    best, found = -np.inf, np.zeros(len(votes))
    for start in STARTS:
        good = 1 / (1 + np.exp(start * ((votes == 2).sum(1) - 0.5)))
        for _ in range(passes):
            share = np.stack([good, 1 - good]) * counts
            rates = np.einsum("cn,nrv->crv", share, chosen) + expected
            rates /= rates.sum(2, keepdims=True)
            prior = (share.sum(1) + 1) / (counts.sum() + 2)
            logs = np.log(prior)[:, None] + np.einsum("crv,nrv->cn", np.log(rates), chosen)
            either = np.logaddexp(*logs)
            good = np.exp(logs[0] - either)
        likelihood = counts @ either + (expected * np.log(rates)).sum() + np.log(prior).sum()
        if likelihood > best:
            best, found = likelihood, good
    return found


def quality_verdicts(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """For each row of ``docs(doc_id, text)``: doc_id, five counts, base_failed, kept, quality.

    ``base_failed``: fewer than 10 words, or over a fifth of them in repeated
    windows. ``quality`` is the label model's probability of a good text; other
    texts with at least ``least`` are kept. A null or empty text fails; repeated
    rows get equal answers; other columns are ignored.
    """
    spark = docs.sparkSession

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            counts = np.array([text_counts(t.as_py()) for t in batch.column("text")], np.int64).reshape(-1, len(COUNTS))
            votes = rule_votes(counts) @ 3 ** np.arange(RULES)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_id"), *map(pa.array, counts.T[:5].copy()), pa.array(votes)],
                names=["doc_id", "text_id", *COUNTS[:5], "votes"])

    counted = materialize(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64(F.col("text").cast("string")).alias("text_id"))
        .mapInArrow(run, f"doc_id long, text_id long, {', '.join(f'{c} long' for c in COUNTS[:5])}, votes long"),
        run_folder(spark, "text-counts"))
    combinations = counted.select("votes", "text_id").distinct().groupBy("votes").count().orderBy("votes").collect()  # 3 ** RULES at most
    codes = np.array([r["votes"] for r in combinations], np.int64)
    good = label_model(codes[:, None] // 3 ** np.arange(RULES) % 3, np.array([r["count"] for r in combinations], float))
    quality = spark.createDataFrame(list(zip(codes.tolist(), good.tolist())), "votes long, quality double")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return counted.join(F.broadcast(quality), "votes").select(
        "doc_id", *COUNTS[:5], failed.alias("base_failed"), (~failed & (F.col("quality") >= least)).alias("kept"), "quality")


def quality_verdicts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Which of ``documents`` the quality rules keep."""
    return quality_verdicts(spark.read.parquet(table_path(folder, "documents")))
