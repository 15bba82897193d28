"""Mix sources so that the tokens of each domain meet target weights.

Documents aren't counted for one domain each. A naive Bayes classifier, learnt from
documents whose domain is known, gives each document a probability for every domain,
and a document's tokens count for all of them in proportion. Projected-gradient
least squares then finds a rate of 0 or more for every document, how often it goes into
the mix: a scarce domain is repeated instead of the others being cut down to it. Each step sums
the expected tokens of all domains over the stored documents, compares them with the
targets, and moves all rates against the difference. A rate needs no storage, as it
follows from the differences of all steps so far.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.llm.tables import sampled
from rentlake.runtime import materialize, run_folder
from rentlake.sources.tables import table_path

#: Shares of the tokens of a multilingual corpus with a bit less English than was collected.
TARGETS = {"en": 0.55, "de": 0.17, "fr": 0.17, "es": 0.11}
#: Documents of known domain to learn from, about, and words to tell domains apart.
TRAINING_DOCS, TELLING_WORDS = 4_000, 2_000
STEPS, CLOSE_ENOUGH = 60, 0.001


def lower_words(text: Column) -> Column:
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s.,;:!?|]+")


def word_weights(labelled: DataFrame, domains: list[str], training_docs: int) -> tuple[DataFrame, list[float]]:
    """``word, weights``: log-probabilities of the most telling words in each domain.

    ``labelled(doc_id, text, domain)``. Also returns the log-probabilities of the domains
    themselves: minus infinity for one without labelled documents, unless none has any.
    A word that a domain's documents lack gets its chance from all documents, so that a
    domain with few of them doesn't attract the others' texts.
    """
    known = labelled.where(F.col("domain").isin(domains))
    drawn = materialize(sampled(known, training_docs, "doc_id"), run_folder(labelled.sparkSession, "labelled-domains"))
    words = (drawn.select("domain", F.explode(F.array_distinct(lower_words(F.col("text")))).alias("word"))
             .where("word <> ''"))
    in_domain = [F.count_if(F.col("domain") == d).alias(f"n{i}") for i, d in enumerate(domains)]
    sizes = drawn.agg(*in_domain).first()
    overall = (sum(F.col(f"n{i}") for i in range(len(domains))) + 0.5) / (sum(sizes) + 1.0)
    shares = [(F.col(f"n{i}") + overall) / (sizes[i] + 1.0) for i in range(len(domains))]
    telling = F.greatest(*shares, F.lit(0.0)) - F.least(*shares, F.lit(1.0))
    found = (words.groupBy("word").agg(*in_domain)
             .select("word", F.array(*[F.log(s) for s in shares]).alias("weights"), telling.alias("telling"))
             .orderBy(F.col("telling").desc(), "word").limit(TELLING_WORDS).select("word", "weights"))
    priors = [math.log((n + 1) / (sum(sizes) + len(domains))) if n or not any(sizes) else -math.inf for n in sizes]
    return found, priors


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str],
                      training_docs: int) -> tuple[DataFrame, list[bool]]:
    """doc_id, text_id, n_tokens and ``domains``, an array of probabilities, for each row of docs.

    Also returns which domains have labelled documents; the others have a probability of 0.
    Words are looked up in their own task; what is shuffled is one row of sums a text.
    """
    weights, priors = word_weights(labelled, domains, training_docs)
    learnt = [p > -math.inf for p in priors]
    text = F.col("text").cast("string")
    keyed = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_id"), lower_words(text).alias("words"))
    # The first, empty word stands for the text itself, so that texts without telling words stay.
    rows = keyed.select("doc_id", "text_id", F.posexplode_outer(F.concat(F.array(F.lit("")), "words")).alias("place", "word"))
    own = weights.sparkSession.createDataFrame([("", [0.0] * len(domains))], "word string, weights array<double>")
    looked_up = rows.join(F.broadcast(weights.union(own)), "word", "left")  # TELLING_WORDS + 1 rows
    sums = [F.coalesce(F.sum(F.get("weights", F.lit(i))), F.lit(0.0)) + p for i, p in enumerate(priors)]
    known = (looked_up.groupBy("doc_id", "text_id")
             .agg(F.array(*sums).alias("logs"), F.count_if(F.col("word") != "").alias("words"),
                  F.count_if(F.col("place") == 0).alias("copies")))
    top = F.array_max("logs")
    raised = F.transform("logs", lambda x: F.exp(x - top))
    total = F.aggregate("raised", F.lit(0.0), lambda a, x: a + x)
    rows = (known.select("doc_id", "text_id", "copies", (F.col("words") / F.col("copies")).cast("long").alias("n_tokens"),
                         raised.alias("raised"))
            .select("doc_id", "text_id", "copies", "n_tokens", F.transform("raised", lambda x: x / total).alias("domains")))
    return rows, learnt


def rate_after(steps: list[list[float]]) -> Column:
    """A document's rate after moving against its share of each difference, kept at 0 or more."""
    rate = F.lit(1.0)
    if steps:
        moves = F.from_json(F.lit(str(steps)), "array<array<double>>")
        rate = F.aggregate(moves, rate, lambda r, step: F.greatest(F.lit(0.0), r - F.aggregate(
            F.zip_with("domains", step, lambda p, g: p * g), F.lit(0.0), lambda a, x: a + x)))
    return rate


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] | None = None,
                 training_docs: int = TRAINING_DOCS) -> DataFrame:
    """For each row of ``docs(doc_id, text)``: doc_id, n_tokens (words), domains, rate, times, kept.

    ``labelled(doc_id, text, domain)`` has documents of known domain; others and nulls
    are ignored. About ``training_docs`` of them, picked by a hash, are learnt from. ``rate`` is how often a document should go into the mix on average and
    ``times`` the whole number drawn for it, by a hash of its id and text, the same in
    every run; ``kept``: at least once. The mix has as many tokens as ``docs``, shared out
    by the targets of the domains that have labelled documents. A null or empty text has no tokens and
    the prior domains; repeated rows get equal answers; other columns are ignored.
    """
    spark = docs.sparkSession
    targets = TARGETS if targets is None else targets
    names = sorted(targets)
    posteriors, learnt = domain_posteriors(docs, labelled, names, training_docs)
    known = materialize(posteriors, run_folder(spark, "domains"))

    def tokens(rate: Column) -> list[float]:
        expected = [F.sum(F.col("n_tokens") * F.col("copies") * rate * F.get("domains", F.lit(i))) for i in range(len(names))]
        return [x or 0.0 for x in known.agg(*expected).first()]

    have = tokens(F.lit(1.0))
    aims = [targets[n] if found else 0.0 for n, found in zip(names, learnt)]
    size = sum(have)
    goal = [size * a / sum(aims) for a in aims] if sum(aims) > 0 else have
    steps: list[list[float]] = []
    now = have
    while len(steps) < STEPS and max((abs(n - g) for n, g in zip(now, goal)), default=0) > CLOSE_ENOUGH * size:
        steps.append([(n - g) / max(h, 1.0) for n, g, h in zip(now, goal, have)])
        now = tokens(rate_after(steps))
    chance = F.pmod(F.xxhash64("doc_id", "text_id", F.lit("mixing")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    whole = F.floor("rate")
    times = whole + (chance < F.col("rate") - whole).cast("long")
    return (known.withColumn("rate", rate_after(steps)).withColumn("times", times).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("doc_id", "n_tokens", "domains", "rate", "times", (F.col("times") > 0).alias("kept")))


def labelled_domains(docs: DataFrame, labels: DataFrame, most: int = 10 * TRAINING_DOCS) -> DataFrame:
    """The documents of a table of labels, about ``most`` of them, with their language as their domain."""
    chosen = sampled(labels.select("doc_id").distinct(), most, "doc_id")
    return docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("doc_id", "text", F.col("lang").alias("domain"))


def mixing_rates_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Rates for ``documents``, with domains learnt from those in ``labels``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return mixing_rates(docs, labelled_domains(docs, spark.read.parquet(table_path(folder, "labels"))))
