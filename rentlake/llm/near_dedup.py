"""Near-duplicate groups of documents by one-permutation MinHash.

The words of a text (ASCII letters lower-cased) give its set of shingles, runs
of ``shingle_words`` consecutive words. Two documents are linked when their sets
have a Jaccard similarity of at least ``similarity``; a group is everything that
links reach, and is named after its smallest document id.

1. One pass over the texts hashes each shingle once. The top bits of a hash pick
   one of BINS bins and each bin keeps its smallest hash: a MinHash signature
   from a single permutation. Empty bins copy a bin picked by universal hashing
   (optimal densification), alike for all documents.
2. Documents with equal sets form a class. Classes, not copies, go on.
3. Runs of BAND_ROWS bins name buckets. A pair at similarity 0.8 misses all
   BANDS common buckets with a probability of about 8 in a million.
4. In a bucket only edges to its smallest class are candidates, a star, so
   candidates grow with the rows of a bucket. Links are confirmed on full sets.
5. Classes of a bucket that these links leave in different components are
   compared by sketches of their sets, and likely pairs confirmed in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.llm.components import components
from rentlake.llm.tables import keep_ids
from rentlake.llm.words import SMALL_SLICE_BYTES, text_slices, words_of
from rentlake.runtime import materialize, run_folder
from rentlake.sources.tables import table_path

BIN_BITS = 9
BINS = 1 << BIN_BITS
BAND_ROWS = 8
BANDS = BINS // BAND_ROWS
SKETCH_BITS = 10
#: Rows of a bucket that one task holds, and how many others it compares with them at a time.
BLOCK_ROWS, VISITORS = 2048, 512
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def mixed(x: np.ndarray) -> np.ndarray:
    """Each unsigned 64-bit number spread over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """For each text the sorted distinct 64-bit hashes of its shingles.

    A text of fewer words than a shingle has its whole word sequence as its only
    one; a text without words has none.
    """
    words = words_of(texts)
    spelled = np.array(pc.ascii_lower(words.distinct).to_pylist(), dtype=object)
    hashes = pd.util.hash_array(spelled, categorize=False)[words.number] if len(spelled) else np.zeros(0, np.uint64)
    n, k = len(hashes), shingle_words
    rolled = np.zeros(max(0, n - k + 1), dtype=np.uint64)
    for i in range(k):
        rolled = mixed(rolled + hashes[i : n - k + 1 + i])
    sets = []
    for a, b in zip(words.starts[:-1].tolist(), words.starts[1:].tolist()):
        if b - a >= k:
            sets.append(np.unique(rolled[a : b - k + 1]))
        else:
            whole = np.full(min(1, b - a), b - a, dtype=np.uint64)
            for h in hashes[a:b]:
                whole = mixed(whole + h)
            sets.append(whole)
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of BINS values for each set that isn't empty."""
    rows = np.full((len(sets), BINS), EMPTY)
    for row, hashes in zip(rows, sets):
        bins = (hashes >> np.uint64(64 - BIN_BITS)).astype(np.int64)
        first = np.flatnonzero(np.diff(bins, prepend=-1))
        row[bins[first]] = hashes[first]
    found = rows != EMPTY
    doc, bin_ = np.nonzero(~found)
    attempt = 0
    while len(doc):
        attempt += 1
        pick = mixed(bin_.astype(np.uint64) + np.uint64(attempt * BINS)) >> np.uint64(64 - BIN_BITS)
        pick = pick.astype(np.int64)
        hit = found[doc, pick]
        rows[doc[hit], bin_[hit]] = rows[doc[hit], pick[hit]]
        doc, bin_ = doc[~hit], bin_[~hit]
    return rows


def buckets_of(sets: list[np.ndarray]) -> np.ndarray:
    """The BANDS bucket names of each set that isn't empty."""
    bands = signatures(sets).reshape(len(sets), BANDS, BAND_ROWS)
    names = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(sets), BANDS))
    for i in range(BAND_ROWS):
        names = mixed(names + bands[:, :, i])
    return names.view(np.int64)


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, n_shingles, two halves of a name for the set, and its buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, SMALL_SLICE_BYTES):
            sets = shingle_sets(batch.column("text"), shingle_words)
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            names = np.zeros((2, len(sets)), dtype=np.uint64)
            for i, hashes in enumerate(sets):
                names[0, i] = hashes.sum(dtype=np.uint64)
                names[1, i] = mixed(hashes ^ np.uint64(0x9E3779B97F4A7C15)).sum(dtype=np.uint64)
            buckets = buckets_of([s for s in sets if len(s)])
            offsets = np.concatenate(([0], np.cumsum((sizes > 0) * BANDS))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array(names[0].view(np.int64)),
                 pa.array(names[1].view(np.int64)), pa.ListArray.from_arrays(offsets, buckets.ravel())],
                names=["doc_id", "n_shingles", "set_a", "set_b", "buckets"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, buckets array<long>")


def sketch(hashes: np.ndarray) -> np.ndarray:
    """One byte for each bin: 0 if no shingle falls into it, else from its smallest hash."""
    row = np.zeros(1 << SKETCH_BITS, dtype=np.uint8)
    bins = (hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    row[bins[first]] = 1 + hashes[first] % np.uint64(255)
    return row


def full_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, the whole shingle set, its sketch and, as bytes, the names of its buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, SMALL_SLICE_BYTES):
            sets = shingle_sets(batch.column("text"), shingle_words)
            offsets = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
            names = iter(buckets_of([s for s in sets if len(s)]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64)),
                 pa.array([sketch(s).tobytes() for s in sets], pa.binary()),
                 pa.array([next(names).tobytes() if len(s) else None for s in sets], pa.binary())],
                names=["doc_id", "shingles", "sketch", "names"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, shingles array<long>, sketch binary, names binary")


def confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs(a, b)`` whose full sets are similar enough."""
    percent = round(100 * similarity)
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("shingles_a")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("shingles_b")), "b"))
    shared = both.select("a", "b", F.size(F.array_intersect("shingles_a", "shingles_b")).alias("shared"),
                         (F.size("shingles_a") + F.size("shingles_b")).alias("total"))
    return shared.where(100 * F.col("shared") >= percent * (F.col("total") - F.col("shared"))).select("a", "b")


def likely_pairs(one: np.ndarray, other: np.ndarray, least: float) -> np.ndarray:
    """For two blocks of sketches, which pairs may have a similarity of ``least``.

    Over the bins that either set fills, equal bytes estimate the similarity. The
    bins are a sample of the joint set, and nearly all of it for short texts; five
    standard deviations are left for the error.
    """
    same = np.empty((len(one), len(other)), dtype=np.int32)
    for i, row in enumerate(one):
        filled = np.flatnonzero(row)
        same[i] = np.count_nonzero(other[:, filled] == row[filled], axis=1)
    filled_one, filled_other = (one > 0).astype(np.float32), (other > 0).astype(np.float32)
    either = filled_one.sum(1)[:, None] + filled_other.sum(1)[None] - filled_one @ filled_other.T
    bins = one.shape[1]
    joint = -bins * np.log1p(-np.minimum(either, bins - 0.5) / bins)  # shingles that fill so many bins
    unseen = 1 - either / np.maximum(joint, either + 1)
    return same >= either * least - 5 * np.sqrt(either * least * (1 - least) * unseen) - 1


def pairs_left_apart(members: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a, b`` of one bucket in different components that may still be linked.

    ``members``: bucket, rows (of the bucket), home (the component of its centre), id,
    component, sketch, names. A bucket's rows are dealt out in blocks of about
    BLOCK_ROWS, one to a task at most, and rows outside the home component visit every
    block. A task holds one block and lets the visitors pass by, so its memory doesn't
    grow with the bucket. Pairs without a chance are never rows of a table, and others
    only once or twice: in the first of the buckets that they share.
    """
    blocks = F.ceil(F.col("rows") / BLOCK_ROWS).cast("int")
    stay = F.struct(F.pmod(F.xxhash64("id"), blocks).cast("int").alias("block"), F.lit(False).alias("visits"))
    visits = F.transform(F.sequence(F.lit(0), blocks - 1), lambda b: F.struct(b.alias("block"), F.lit(True).alias("visits")))
    places = F.when(F.col("component") == F.col("home"), F.array(stay)).otherwise(F.concat(F.array(stay), visits))

    def compared(visitors: pd.DataFrame, block: pd.DataFrame) -> Iterator[pd.DataFrame]:
        bucket, ids, component = block["bucket"].iloc[0], block["id"].to_numpy(), block["component"].to_numpy()
        sketches = np.frombuffer(b"".join(block["sketch"]), np.uint8).reshape(len(block), -1)
        names = np.frombuffer(b"".join(block["names"]), np.int64).reshape(len(block), -1)
        for first in range(0, len(visitors), VISITORS):
            some = visitors.iloc[first : first + VISITORS]
            own = np.frombuffer(b"".join(some["sketch"]), np.uint8).reshape(len(some), -1)
            likely = likely_pairs(own, sketches, similarity) & (some["component"].to_numpy()[:, None] != component)
            for id_, own_names, row in zip(some["id"], some["names"], likely):
                found, own_names = np.flatnonzero(row), np.frombuffer(own_names, np.int64)
                first_shared = own_names[(names[found] == own_names).argmax(axis=1)]
                partners = ids[found[first_shared == bucket]]
                if len(partners):
                    yield pd.DataFrame({"a": np.maximum(id_, partners), "b": np.minimum(id_, partners)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, block = None, []
        for batch in batches:
            for (*found, visiting), rows in batch.groupby(["bucket", "block", "visits"], sort=False):
                if found != place:
                    place, block = found, []
                if not visiting:
                    block.append(rows)
                elif block:
                    block = [pd.concat(block)] if len(block) > 1 else block
                    yield from compared(rows, block[0])

    dealt = (members.select("bucket", "id", "component", "sketch", "names", F.explode(places).alias("place"))
             .select("bucket", "place.block", "place.visits", "id", "component", "sketch", "names")
             .repartition("bucket", "block").sortWithinPartitions("bucket", "block", "visits"))
    return dealt.mapInPandas(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """For each row of ``docs(doc_id, text)``: doc_id, n_shingles, component_id, kept.

    ``component_id`` is the smallest doc_id that links reach, and ``kept`` marks
    the document that has it. A null, empty or blank text has no shingles and no
    links. A repeated row gets the same answer each time. A row without a doc_id
    gets the component of its text, if a row with a doc_id has the same text, and
    else none, and is then kept. Other columns are ignored.
    """
    spark = docs.sparkSession
    prints = materialize(fingerprints(docs, shingle_words), run_folder(spark, "fingerprints"))
    classes = materialize(
        prints.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_a", "set_b").agg(F.min("doc_id").alias("id")), run_folder(spark, "classes"))
    rows = (prints.join(classes.select(F.col("id").alias("doc_id"), "set_a", "set_b"), ["doc_id", "set_a", "set_b"])
            .select(F.col("doc_id").alias("id"), F.explode("buckets").alias("bucket")))
    centres = rows.groupBy("bucket").agg(F.min("id").alias("centre"), F.max("id").alias("last")).where("centre < last")
    shared = materialize(rows.join(centres.select("bucket", "centre"), "bucket"), run_folder(spark, "buckets"))

    with_company = shared.select(F.col("id").alias("doc_id")).distinct()
    sets = materialize(full_sets(keep_ids(docs, with_company), shingle_words), run_folder(spark, "sets"))
    star = shared.where("id <> centre").select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct()
    links = materialize(confirmed(star, sets, similarity), run_folder(spark, "links"))
    found = components(links)

    placed = (shared.join(found, "id", "left")
              .select("bucket", "id", F.coalesce("component", "id").alias("component")))
    mixed_buckets = (placed.groupBy("bucket")
                     .agg(F.min("component").alias("x"), F.max("component").alias("y"),
                          F.count(F.lit(1)).alias("rows"), F.min_by("component", "id").alias("home"))
                     .where("x < y").select("bucket", "rows", "home"))
    members = (placed.join(mixed_buckets, "bucket")
               .join(sets.select(F.col("doc_id").alias("id"), "sketch", "names"), "id"))
    more = materialize(confirmed(pairs_left_apart(members, similarity), sets, similarity), run_folder(spark, "links"))
    if more.limit(1).count():
        found = components(links.union(more))

    named = classes.join(found, "id", "left").select(
        "set_a", "set_b", F.coalesce("component", "id").alias("component_id"))
    return (prints.select("doc_id", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicates_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``documents`` that share four fifths of their pairs of neighbouring words."""
    return near_duplicates(spark.read.parquet(table_path(folder, "documents")), shingle_words=2)
