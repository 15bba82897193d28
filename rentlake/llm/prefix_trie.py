"""The tree of openings that conversations share, and what sharing them saves.

A node is a distinct sequence of first turns. The tree is found by peeling: at the
greatest depth the conversations that end there are the nodes; cutting off their last
turn and grouping what is left gives the nodes one turn shorter, together with the
conversations that end at that length, and so on up to the root. Whatever a node needs
from the nodes below it (members, leaves, saved bytes) is summed in the same grouping.

Texts are replaced by digests at once. Equal conversations are merged first. Long
conversations rarely share much beyond their first turns, so what lies below a few
turns is peeled within tasks, one group with a common opening at a time; if such a
group is too large for a task, more of the upper levels are left to Spark's grouping.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.runtime import materialize, run_folder

#: Depth down to which Spark groups the nodes, one level at a time; more if needed.
EDGE = 8
#: Turns below that depth which a task may hold beside the longest conversation.
TASK_TURNS = 100_000
#: Conversation ids joined into one text before they are digested (a power of two).
BLOCK_BITS = 14

NODE = ("conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string, keys array<binary>, sizes array<int>")
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
NO_ENDS = hashlib.sha256().hexdigest()


def conversation_keys(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """``conv_id, keys, sizes``: for each length from 0 on a key of the opening and the bytes of its last text."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select(F.col("conv_id").cast("long"), F.struct("turn", digest.alias("digest"), F.octet_length(text).alias("size")).alias("said"))
    if ids is not None:
        rows = rows.union(ids.select(F.col("conv_id").cast("long"), F.lit(None)))
    told = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = []
            for digests in batch.column("digests").to_pylist():
                own = [b""]
                for digest in digests:
                    own.append(hashlib.blake2b(own[-1] + digest, digest_size=16).digest())
                keys.append(own)
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(keys, pa.list_(pa.binary())), batch.column("sizes")],
                                             names=["conv_id", "keys", "sizes"])

    sizes = F.concat(F.array(F.lit(0)), F.col("said.size"))
    return told.select("conv_id", F.col("said.digest").alias("digests"), sizes.alias("sizes")).mapInArrow(
        chain, "conv_id long, keys array<binary>, sizes array<int>")


def equal_conversations(paths: DataFrame) -> DataFrame:
    """``conv_id, n_convs, ends_sha256`` for each distinct conversation: smallest id, number, digest of the ids.

    Ids are joined in blocks of neighbouring numbers, so that no task holds all copies of a
    conversation; the digest then takes in one block after the other.
    """
    blocks = (paths.select(F.element_at("keys", -1).alias("key"), "conv_id", F.shiftright("conv_id", BLOCK_BITS).alias("block"))
              .groupBy("key", "block")
              .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n"),
                   F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def merged():
            rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
            for _, same in groupby(rows, key=lambda row: row[0]):
                _, _, first, n, ids = next(same)
                digest = hashlib.sha256(ids.encode())
                for _, _, _, more, ids in same:
                    n += more
                    digest.update(b"," + ids.encode())
                yield first, n, digest.hexdigest()

        yield from in_batches(merged(), pa.schema([("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ends_sha256", pa.string())]))

    return blocks.repartition("key").sortWithinPartitions("key", "block").mapInArrow(
        digests, "conv_id long, n_convs long, ends_sha256 string")


def in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), schema.types)], schema=schema)


def peel(conversations: list[tuple], edge: int) -> Iterator[tuple]:
    """Nodes (as in NODE) from depth ``edge`` on of distinct conversations that share their first ``edge`` turns.

    A conversation is (conv_id, n_convs, ends_sha256, keys, sizes). The node at ``edge``
    comes last, without a parent but with its keys and sizes.
    """
    ended: dict[int, list[tuple]] = {}
    for c in conversations:
        ended.setdefault(len(c[3]) - 1, []).append(c)
    nodes: dict[bytes, list] = {}
    for depth in range(max(ended), edge - 1, -1):
        for conv_id, n, ends, keys, sizes in ended.get(depth, ()):
            node = nodes.setdefault(keys[depth], [conv_id, 0, 0, 0, NO_ENDS, keys, sizes, []])
            node[0], node[1], node[4] = min(node[0], conv_id), node[1] + n, ends
        shorter: dict[bytes, list] = {}
        for conv_id, n, leaves, saved, ends, keys, sizes, children in nodes.values():
            for child in children:
                yield child[0], depth + 1, conv_id, *child[1:], None, None
            done = (conv_id, n, len(children), leaves or 1, saved + (n - 1) * sizes[depth], ends)
            if depth == edge:
                yield conv_id, depth, None, *done[1:], keys[: edge + 1], sizes[: edge + 1]
                continue
            parent = shorter.setdefault(keys[depth - 1], [conv_id, 0, 0, 0, NO_ENDS, keys, sizes, []])
            parent[0] = min(parent[0], conv_id)
            parent[1] += n
            parent[2] += done[3]
            parent[3] += done[4]
            parent[7].append(done)
        nodes = shorter


def level_above(nodes: DataFrame, ended: DataFrame, depth: int) -> DataFrame:
    """All nodes of ``depth`` from those one deeper and the conversations that end there."""
    kept = [F.slice(c, 1, depth + 1).alias(c) for c in ("keys", "sizes")]
    shorter = nodes.select(*kept, "conv_id", "n_convs", F.lit(1).alias("n_children"), "n_leaves", "saved_tokens",
                           F.lit(None).cast("string").alias("ends_sha256"))
    both = shorter.union(ended.select("keys", "sizes", "conv_id", "n_convs", F.lit(0), F.lit(0), F.lit(0), "ends_sha256"))
    total = lambda c: F.sum(c).cast("long")
    return (both.groupBy("keys", "sizes")
            .agg(F.min("conv_id").alias("conv_id"), total("n_convs").alias("n_convs"), total("n_children").alias("n_children"),
                 total("n_leaves").alias("n_leaves"), total("saved_tokens").alias("saved_tokens"), F.max("ends_sha256").alias("ends_sha256"))
            .withColumns({"n_leaves": F.greatest("n_leaves", F.lit(1)),
                          "saved_tokens": F.col("saved_tokens") + (F.col("n_convs") - 1) * F.element_at("sizes", -1),
                          "ends_sha256": F.coalesce("ends_sha256", F.lit(NO_ENDS))}))


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, edge: int = EDGE, task_turns: int = TASK_TURNS) -> DataFrame:
    """The nodes of all openings of the conversations in ``turns(conv_id, turn, role, text)``.

    Returns for each distinct sequence of first turns (role and text): conv_id, the smallest
    conversation that starts with it; depth, its number of turns; parent_conv_id, the conv_id of
    the sequence without its last turn (null for the root, depth 0); n_convs, the conversations
    that start with it; n_children; n_leaves, the childless nodes below it or itself;
    saved_tokens, over it and all nodes below, bytes of the last text times n_convs - 1: what
    needn't be processed again if shared openings are kept; ends_sha256, the digest of the
    ascending, comma-joined ids of the conversations that end there.

    Turns are ordered by ``turn``, null first, equal numbers in an arbitrary but repeatable
    order. A null role or text is empty. Every row is a turn, repeated ones too. Rows without a
    conv_id are left out. ``ids(conv_id)`` may name conversations without turns, which start
    with the root only. No conversations give no nodes. Other columns are ignored. A task
    holds the keys, not the texts, of whole conversations: about 30 bytes for each turn.
    """
    spark = turns.sparkSession
    paths = materialize(conversation_keys(turns, ids), run_folder(spark, "conversation-keys"))
    distinct = materialize(paths.join(equal_conversations(paths), "conv_id").withColumn("depth", F.size("keys") - 1),
                           run_folder(spark, "conversations"))
    edge = min(edge, distinct.agg(F.max("depth")).first()[0] or 0)
    below = F.col("depth") - F.lit(edge)
    while not (distinct.where(below > 0).groupBy(F.get("keys", F.lit(edge)))
               .agg((F.sum(below) - F.max(below)).alias("turns")).where(F.col("turns") > task_turns).isEmpty()):
        edge *= 2
        below = F.col("depth") - F.lit(edge)

    def peel_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        groups = groupby(rows, key=lambda row: row[0])
        nodes = (node for _, group in groups for node in peel([row[1:] for row in group], edge))
        longs = [(c, pa.int64()) for c in RESULT[3:7]]
        yield from in_batches(nodes, pa.schema([
            ("conv_id", pa.int64()), ("depth", pa.int32()), ("parent_conv_id", pa.int64()), *longs, ("ends_sha256", pa.string()),
            ("keys", pa.list_(pa.binary())), ("sizes", pa.list_(pa.int32()))]))

    deep = materialize(
        distinct.where(below >= 0).select(F.get("keys", F.lit(edge)).alias("top"), "conv_id", "n_convs", "ends_sha256", "keys", "sizes")
        .repartition("top").sortWithinPartitions("top").mapInArrow(peel_groups, NODE), run_folder(spark, "deep-nodes"))
    levels = [deep.where(F.col("depth") == edge).drop("parent_conv_id")]
    for depth in range(edge - 1, -1, -1):
        found = level_above(levels[-1], distinct.where(F.col("depth") == depth), depth).withColumn("depth", F.lit(depth))
        levels.append(materialize(found, run_folder(spark, "nodes")))
    upper = levels[0]
    for level in levels[1:]:
        upper = upper.unionByName(level)
    parents = upper.select(F.element_at("keys", -1).alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    upper = upper.withColumn("parent", F.get("keys", F.col("depth") - 1)).join(parents, "parent", "left")
    return upper.select(RESULT).union(deep.where(F.col("depth") > edge).select(RESULT)).withColumn("depth", F.col("depth").cast("long"))
