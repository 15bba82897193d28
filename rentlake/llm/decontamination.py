"""Find benchmark passages in documents by a prefix-filtered set join.

A benchmark item is cut into windows of ``window`` consecutive words (a shorter
item is one window). A window occurs in a document only if every shingle of the
window does, so one shingle of it is a sufficient prefix to look for. The corpus
is counted once to order the shingles of the benchmark by rarity; each window is
then looked up by its rarest shingle alone. A match fixes the place where the
window would begin; it must fit into the document, and its words are compared
there one by one. All of it runs as built-in expressions: a document's words are
an array of its row, so neither texts nor words are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.runtime import materialize, run_folder
from rentlake.sources.tables import table_path

#: What separates words: ASCII other than digits and lower-case letters.
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANY_CASE_SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHINGLE_WORDS = 5
#: Windows sent to all executors at a time; a larger benchmark is joined in blocks.
BLOCK_WINDOWS = 200_000


def words(text: Column) -> Column:
    """The words of a text, with ASCII letters in lower case; none for null."""
    ascii_only = F.length(text) == F.octet_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), SEPARATOR), "")


def shingle_at(words_: Column, position: Column, size: int) -> Column:
    """A number for the ``size`` words from a 0-based position; null where fewer are left."""
    parts = [F.get(words_, position + i) for i in range(size)]
    return F.when(parts[-1].isNotNull(), F.xxhash64(F.lit(size), *parts))


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """``window_id, words, item_ids``: each distinct window with the items that hold it."""
    items = (benchmark.select("item_id", words(F.col("text").cast("string")).alias("words"))
             .where(F.size("words") > 0)
             .groupBy("words").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids")))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)))
    cut = items.select("item_ids", "words", F.explode(starts).alias("start")).select(
        "item_ids", F.slice("words", F.col("start") + 1, window).alias("words"))
    return (cut.groupBy("words").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"))
            .select(F.xxhash64("words").alias("window_id"), "words", "item_ids"))


def document_shingles(docs: DataFrame, sizes: list[int]) -> DataFrame:
    """A row for each place in a document and shingle size, beside the document's words.

    The outer generator keeps Spark from adding a filter that splits the text once more.
    """
    placed = docs.select("doc_id", "text_id", "words", F.posexplode_outer("words").alias("place", "word"))
    hashes = [shingle_at(F.col("words"), F.col("place"), size) for size in sizes]
    if len(hashes) == 1:
        return placed.withColumn("shingle", hashes[0])
    return placed.withColumn("shingle", F.explode(F.array(*hashes)))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5) -> DataFrame:
    """For each row of ``docs(doc_id, text)`` how much of it occurs in ``benchmark(item_id, text)``.

    Returns doc_id, n_words, n_hit (words inside any occurrence of a window),
    n_items and items_sha256 (of the sorted, comma-joined ids of the items with
    occurring windows) and contaminated: at least ``percent`` of the words are
    hit. Null and empty texts have no words and aren't contaminated; repeated rows
    get equal answers. An item without an id makes words count as hit, but isn't
    listed; an item without words never occurs. Other columns are ignored.
    """
    spark = docs.sparkSession
    windows = materialize(benchmark_windows(benchmark, window), run_folder(spark, "windows"))
    size = F.least(F.size("words"), F.lit(SHINGLE_WORDS))
    sizes = sorted(r[0] for r in windows.select(size).distinct().collect())  # at most SHINGLE_WORDS numbers
    own = F.explode(F.transform(
        F.sequence(F.lit(0), F.size("words") - size),
        lambda i: F.struct(i.alias("offset"), F.coalesce(*[
            F.when(size == k, shingle_at(F.col("words"), i, k)) for k in sizes or [SHINGLE_WORDS]]).alias("shingle"))))
    shingles = windows.select("window_id", "words", "item_ids", own.alias("at")).select(
        "window_id", "words", "item_ids", "at.offset", "at.shingle")

    text = F.col("text").cast("string")
    split = docs.select("doc_id", F.xxhash64(text).alias("text_id"), words(text).alias("words"))
    blocks = -(-windows.count() // BLOCK_WINDOWS)
    found = None
    for block in range(blocks):
        in_block = shingles.where(F.pmod("window_id", F.lit(blocks)) == block)
        places = document_shingles(split, sizes)
        seen = (places.join(F.broadcast(in_block.select("shingle").distinct()), "shingle")
                .groupBy("shingle").agg(F.count(F.lit(1)).alias("seen")))
        rarest = (in_block.join(seen, "shingle")  # a window with a shingle that no document has can't occur
                  .groupBy("window_id").agg(F.count(F.lit(1)).alias("n"),
                                            F.min(F.struct("seen", "offset", "shingle")).alias("first")))
        prefixes = materialize(
            windows.join(rarest, "window_id")
            .where(F.col("n") == F.size("words") - size + 1)
            .select(F.col("first.shingle").alias("shingle"), F.col("first.offset").alias("offset"),
                    F.col("words").alias("window"), "item_ids"), run_folder(spark, "prefixes"))
        start = F.col("place") - F.col("offset")
        matches = (places.join(F.broadcast(prefixes), "shingle")
                   .where((start >= 0) & (start + F.size("window") <= F.size("words")))
                   .where(F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window"))
                   .select("doc_id", "text_id", start.alias("start"),
                           (start + F.size("window")).alias("end"), "item_ids"))
        found = matches if found is None else found.union(matches)
    n_words = F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), ANY_CASE_SEPARATOR), ""))
    counted = docs.select("doc_id", F.xxhash64(text).alias("text_id"), n_words.cast("long").alias("n_words"))
    if found is None:
        hits = counted.select("doc_id", "text_id").limit(0).withColumns(
            {"n_hit": F.lit(0).cast("long"), "items": F.array().cast("array<string>")})
    else:
        covered = F.aggregate(
            F.array_sort("spans"), F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).alias("upto")),
            lambda a, s: F.struct(
                (a["hit"] + F.greatest(s["end"] - F.greatest(s["start"], a["upto"]), F.lit(0))).alias("hit"),
                F.greatest(a["upto"], s["end"]).alias("upto")))
        hits = (found.groupBy("doc_id", "text_id")
                .agg(F.collect_set(F.struct("start", "end")).alias("spans"), F.collect_set("item_ids").alias("items"))
                .select("doc_id", "text_id", covered["hit"].alias("n_hit"),
                        F.array_sort(F.array_distinct(F.flatten("items")).cast("array<string>")).alias("items")))
    hits = hits.select(F.col("doc_id").alias("hit_id"), F.col("text_id").alias("hit_text"), "n_hit", "items")
    joined = counted.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_id") == F.col("hit_text")), "left")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return joined.select(
        F.col("doc_id").cast("long"), "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))).alias("contaminated"))


def contamination_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each of ``documents`` occurs in ``benchmark``."""
    return contamination(spark.read.parquet(table_path(folder, "documents")),
                         spark.read.parquet(table_path(folder, "benchmark")))
