"""Find secrets in texts: known forms, and strings that look random to a Markov model.

Known forms are values assigned to names like ``password``, access keys and long
hexadecimal numbers. Other long strings are judged by two character Markov models, one
of random strings and one of ordinary identifiers: if the first explains the string
better by a margin for each character, it counts as a secret. Both learn from labelled
samples, by default random strings and identifiers made here and, as further ordinary
ones, the different long words without digits of the corpus. Everything runs as built-in expressions on the rows of texts.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.runtime import materialize, run_folder
from rentlake.sources.tables import table_path

#: Kind, pattern, which of its groups holds the value, and least length of the value.
FORMS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
STRING = ("random", r"[A-Za-z0-9+/_=-]{16,}", 0, 16)
FIRST, LETTERS = 33, 94  # printable ASCII without the space
MARGIN = 0.3
#: Samples of either kind made for the models, what random strings consist of, and words of identifiers.
SAMPLES = 4_000
LETTERS_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
ALPHABETS = [LETTERS_DIGITS, LETTERS_DIGITS + "+/", LETTERS_DIGITS + "-_", LETTERS_DIGITS[:26] + LETTERS_DIGITS[52:]]
WORDS = """account address amount archive article backup balance buffer cache category client column config content
count country customer data date default device document download email entry error event example file filter folder
format group header height history image index input invoice item label language length level limit list local maximum
message minimum model module name network number object option order output page parameter path payment position price
product profile project property query record release report request response result sample schema search section
server service session setting share source start status string summary system table target template text time title
total type update upload user value version window""".split()


def matches(text: Column, form: tuple[str, str, int, int]) -> Column:
    """``start, end, kind, value`` of the leftmost, non-overlapping matches with a value long enough.

    The pieces between matches give their places: what splits the text is matched.
    """
    kind, pattern, group, least = form
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    found = F.aggregate(
        F.arrays_zip(F.split(text, pattern, -1).alias("before"), whole.alias("whole"), values.alias("value")),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,kind:string,value:string>>").alias("spans")),
        lambda a, m: F.struct(
            (a["at"] + F.length(m["before"]) + F.coalesce(F.length(m["whole"]), F.lit(0))).alias("at"),
            F.when(F.length(m["value"]) >= least, F.concat(a["spans"], F.array(F.struct(
                (a["at"] + F.length(m["before"])).alias("start"),
                (a["at"] + F.length(m["before"]) + F.length(m["whole"])).alias("end"),
                F.lit(kind).alias("kind"), m["value"].alias("value"))))).otherwise(a["spans"]).alias("spans")))
    return F.when(F.regexp_like(text, F.lit(pattern)), found["spans"]).otherwise(
        F.array().cast("array<struct<start:int,end:int,kind:string,value:string>>"))


def steps_of(value: Column) -> Column:
    """Each pair of neighbouring characters as one number."""
    code = lambda i: F.least(F.greatest(F.ascii(F.substr(value, i, F.lit(1))) - FIRST, F.lit(0)), F.lit(LETTERS - 1))
    places = F.sequence(F.lit(1), F.length(value) - 1)
    return F.when(F.length(value) > 1, F.transform(places, lambda i: code(i) * LETTERS + code(i + 1))).otherwise(
        F.array().cast("array<int>"))


def made_samples() -> list[tuple[str, bool]]:
    """``value, random``: strings drawn from ALPHABETS, and identifiers of WORDS and numbers; the same each time."""
    rng = random.Random(0)
    drawn = ["".join(rng.choices(ALPHABETS[i % len(ALPHABETS)], k=40)) for i in range(SAMPLES)]
    named = []
    for _ in range(SAMPLES):
        parts = [rng.choice([str.lower, str.capitalize, str.upper])(w) for w in rng.choices(WORDS, k=4)]
        numbers = rng.choice([[], [str(rng.randrange(100))], [str(rng.randrange(1990, 2040)), f"{rng.randrange(1, 13):02}"]])
        named.append(rng.choice(["", "_", "-", "/", "="]).join(parts + numbers))
    rules = [sign * 40 for sign in "-_=/+"] * 10
    return [(value, True) for value in drawn] + [(value, False) for value in named + rules]


def train_markov(samples: DataFrame) -> Column:
    """Log-likelihood ratios, random against ordinary, of all LETTERS ** 2 steps.

    ``samples(value, random)``. Counts are added up before the few sums are fetched.
    """
    counted = (samples.select("random", F.explode(steps_of(F.col("value"))).alias("step"))
               .groupBy("random", "step").count().collect())  # at most two numbers for each step
    count = {(r["random"], r["step"]): r["count"] for r in counted if r["random"] is not None}
    total = dict.fromkeys(((kind, a) for kind in (True, False) for a in range(LETTERS)), 0)
    for (kind, step), n in count.items():
        total[kind, step // LETTERS] += n
    chance = lambda kind, step: (count.get((kind, step), 0) + 0.5) / (total[kind, step // LETTERS] + 0.5 * LETTERS)
    ratios = [math.log(chance(True, s) / chance(False, s)) for s in range(LETTERS**2)]
    return F.split(F.lit(",".join(f"{r:.5f}" for r in ratios)), ",").cast("array<double>")


def joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def ordered(spans: Column, kinds: list[str]) -> Column:
    """By start, then by kind in the order of ``kinds``."""
    place = F.array(*map(F.lit, kinds))
    keyed = F.transform(spans, lambda s: F.struct(s["start"], F.array_position(place, s["kind"]).alias("place"), s["end"], s["kind"]))
    return F.array_sort(keyed)


def secrets(docs: DataFrame, samples: DataFrame | None = None, margin: float = MARGIN) -> DataFrame:
    """For each row of ``docs(doc_id, text)``: doc_id, n_assign, n_access, n_hex, n_random, base_sha256, spans.

    ``spans`` lists kind:start:end by start; ends are exclusive, in characters, and an
    assignment's span starts with the name. ``base_sha256`` is the checksum of the same
    list without strings that only look random. These never overlap a known form. The
    models learn from ``samples(value, random)``, by default from made ones and ``docs``.
    A null or empty text has no spans; repeated rows get equal answers; other columns
    are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select(
        F.col("doc_id").cast("long"), *[matches(text, form).alias(form[0]) for form in FORMS],
        matches(text, STRING).alias("strings"))
    found = materialize(
        found.select("doc_id", F.concat(*[form[0] for form in FORMS]).alias("known"), "strings")
        .select("doc_id", "known", F.filter("strings", lambda s: ~F.exists(
            "known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))).alias("strings")),
        run_folder(docs.sparkSession, "secret-candidates"))
    if samples is None:
        ordinary = found.select(F.explode("strings.value").alias("value")).where(~F.col("value").rlike("[0-9+/=]")).distinct()
        samples = (docs.sparkSession.createDataFrame(made_samples(), "value string, random boolean")
                   .union(ordinary.select("value", F.lit(False))))
    ratios = train_markov(samples)
    score = lambda value: F.aggregate(steps_of(value), F.lit(0.0), lambda a, step: a + F.get(ratios, step))
    chancy = F.filter("strings", lambda s: score(s["value"]) > margin * F.length(s["value"]))
    kinds = [form[0] for form in FORMS]
    number = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", "known", chancy.alias("random")).select(
        "doc_id", *map(number, kinds), F.size("random").cast("long").alias("n_random"),
        F.sha2(joined(ordered(F.col("known"), kinds)), 256).alias("base_sha256"),
        joined(ordered(F.concat("known", "random"), [*kinds, STRING[0]])).alias("spans"))


def secrets_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the texts of ``documents``."""
    return secrets(spark.read.parquet(table_path(folder, "documents")))
