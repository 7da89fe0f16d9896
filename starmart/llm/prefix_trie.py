"""A trie of conversations that begin with the same turns, built from vertical bitmaps.

A node stands for a sequence of first turns; its members are the conversations that begin
with it. Conversations are dealt into shards of consecutive ids. A shard indexes every
(position, turn) as a bitmap of the conversations that have this turn there. A walk from the
root intersects the bitmap of a node with those of the turns that follow: each result is a
child, its population count the members, its lowest bit the smallest of them. Nodes that
several shards find are added up; a hash of the turns on the way identifies them.

Long conversations are cut into segments, so no task holds a whole one.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.shared import WORD, stored

#: Turns in a segment, and segments in a shard (the bits of a bitmap).
SEGMENT, SHARD = 1024, 2048
#: A node's id; the root has (0, 0).
NODE, PARENT = ["a", "b"], ["up_a", "up_b"]


def _count_places(batches):
    """Adds each row's place within the run of rows of its conversation."""
    last, seen = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
        places = np.arange(len(ids)) - np.repeat(starts, np.diff(np.append(starts, len(ids))))
        if ids[0] == last:
            places[: starts[1] if len(starts) > 1 else len(ids)] += seen
        last, seen = ids[-1], int(places[-1]) + 1
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places)], names=[*batch.schema.names, "place"])


def numbered_turns(turns: DataFrame) -> DataFrame:
    """conv_id, place, role and text of all turns; `place` counts a conversation's turns from 0.

    Turns are ordered by `turn`, null first, then by role and text; repeated rows are turns
    of their own. A null role or text becomes empty. Rows without conv_id are left out.
    Other columns are ignored. The order comes from one distributed sort, so a long
    conversation is spread over tasks.
    """
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    )
    kind = rows.schema["conv_id"].dataType.simpleString()
    ordered = rows.orderBy("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    placed = stored(
        ordered.select("conv_id", "role", "text", F.spark_partition_id().alias("part")).mapInArrow(
            _count_places, f"conv_id {kind}, role string, text string, part int, place long"
        ),
        "turns",
    )
    # One row for each partition: its first conversation may have begun in earlier ones.
    parts = placed.groupBy("part").agg(F.min("conv_id").alias("first"), F.max(F.struct("conv_id", "place")).alias("last"))
    earlier = parts.select(F.col("part").alias("before"), F.col("last.conv_id").alias("open"), (F.col("last.place") + 1).alias("turns"))
    offsets = parts.join(F.broadcast(earlier), F.expr("open = first AND before < part")).groupBy("part", F.col("first").alias("conv_id")).agg(F.sum("turns").alias("offset"))
    found = placed.join(F.broadcast(offsets), ["part", "conv_id"], "left")
    return found.select("conv_id", (F.col("place") + F.coalesce("offset", F.lit(0))).alias("place"), "role", "text")


def _segments(placed: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Runs of up to SEGMENT turns of a conversation: two hashes and the words of each turn, the id
    of the node they go on from, and whether the conversation ends with them."""
    turn = placed.select(
        "conv_id", "place", F.floor(F.col("place") / SEGMENT).alias("segment"),
        F.xxhash64("place", "role", "text").alias("a"), F.xxhash64("text", "place", "role").alias("b"),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
    )
    runs = turn.groupBy("conv_id", "segment").agg(
        F.array_sort(F.collect_list(F.struct("place", "a", "b", "words"))).alias("turns"), F.bit_xor("a").alias("all_a"), F.bit_xor("b").alias("all_b")
    )
    runs = stored(runs, "segments")
    along = Window.partitionBy("conv_id").orderBy("segment")
    before = lambda c: F.coalesce(F.bit_xor(c).over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    chain = runs.select("conv_id", "segment", before("all_a").alias("from_a"), before("all_b").alias("from_b"), F.lead("segment").over(along).isNull().alias("last"))
    columns = ["conv_id", (F.col("segment") * SEGMENT).alias("start"), "from_a", "from_b", "last"]
    found = runs.join(chain, ["conv_id", "segment"]).select(*columns, *(F.col(f"turns.{c}").alias(c) for c in ("a", "b", "words")))
    if ids is None:
        return found
    none = F.array().cast("array<long>")
    silent = ids.where(F.col("conv_id").isNotNull()).select("conv_id").distinct().join(runs.select("conv_id"), "conv_id", "left_anti")
    return found.unionByName(silent.select("conv_id", *(F.lit(0).cast("long").alias(c) for c in ("start", "from_a", "from_b")), F.lit(True).alias("last"), *(none.alias(c) for c in ("a", "b", "words"))))


def _bits(x: int):
    while x:
        low = x & -x
        yield low.bit_length() - 1
        x ^= low


def _shard_nodes(rows: list[dict]):
    """The nodes of a shard: (a, b, up_a, up_b, depth, words, members, smallest member, ids that end there)."""
    postings, over, ending, starts = defaultdict(int), defaultdict(int), defaultdict(int), defaultdict(int)
    for i, row in enumerate(rows):
        bit, depth = 1 << i, row["start"] + len(row["a"])
        for turn in zip(row["a"], row["b"]):
            postings[turn] |= bit
        over[depth] |= bit
        if row["last"]:
            ending[depth] |= bit
        starts[row["start"], row["from_a"], row["from_b"]] |= bit
    ids = lambda inside: [rows[i]["conv_id"] for i in _bits(inside)]
    listed = lambda inside: ",".join(map(str, ids(inside))) if inside else None
    open_ = []
    for (depth, a, b), inside in starts.items():
        if depth == 0:
            yield a, b, None, None, 0, 0, inside.bit_count(), rows[(inside & -inside).bit_length() - 1]["conv_id"], listed(inside & ending[0])
        open_.append((a, b, depth, inside))
    while open_:
        a, b, depth, inside = open_.pop()
        rest = inside & ~over[depth]
        while rest:
            first = rows[(rest & -rest).bit_length() - 1]
            at = depth - first["start"]
            turn = first["a"][at], first["b"][at]
            child = inside & postings[turn]
            rest ^= child
            node = a ^ turn[0], b ^ turn[1]
            yield *node, a, b, depth + 1, first["words"][at], child.bit_count(), first["conv_id"], listed(child & ending[depth + 1])
            open_.append((*node, depth + 1, child))


def _walk(schema: pa.Schema):
    """Function for mapInArrow from segments, sorted by conversation, to the nodes of their shards."""

    def nodes(rows):
        columns = list(zip(*_shard_nodes(rows)))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def walk(batches):
        rows = []
        for batch in batches:
            for first in range(0, batch.num_rows, SHARD):
                rows += batch.slice(first, SHARD).to_pylist()
                if len(rows) >= SHARD:
                    yield from nodes(rows)
                    rows = []
        if rows:
            yield from nodes(rows)

    return walk


def _digest_ends(batches):
    """From (a, b, least, ends), sorted, to (a, b, sha256 of all ends of a node, comma-joined)."""
    node, digest = None, None
    for batch in batches:
        done = []
        for a, b, _, ends in zip(*(c.to_pylist() for c in batch.columns)):
            if node == (a, b):
                digest.update(f",{ends}".encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (a, b), hashlib.sha256(ends.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["a", "b", "ends_sha256"])
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, digest.hexdigest())], names=["a", "b", "ends_sha256"])


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """Leaves and saved tokens below every node that has several members, itself included.

    Round k adds what lies 2^(k-1) to 2^k - 1 levels below and doubles the reach of the
    pointers upwards, so the number of rounds is the logarithm of the depth.
    """
    sums = nodes.select(*NODE, *PARENT, "n_leaves", "saved_tokens")
    while not sums.where("up_a IS NOT NULL").isEmpty():
        below = sums.where("up_a IS NOT NULL").groupBy(*PARENT).agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
        above = sums.select(*(F.col(c).alias(f"at_{c}") for c in NODE), *(F.col(c).alias(f"next_{c}") for c in PARENT))
        sums = sums.join(below.withColumnsRenamed({"up_a": "of_a", "up_b": "of_b"}), F.expr("a = of_a AND b = of_b"), "left").join(
            above, F.expr("up_a = at_a AND up_b = at_b"), "left"
        )
        more = lambda c, m: (F.col(c) + F.coalesce(m, F.lit(0))).alias(c)
        sums = stored(
            sums.select(*NODE, *(F.col(f"next_{c}").alias(c) for c in PARENT), more("n_leaves", "more_leaves"), more("saved_tokens", "more_saved")), "subtrees"
        )
    return sums.select(*NODE, "n_leaves", "saved_tokens")


def conversation_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns (role and text) that a conversation has.

    Takes conv_id, turn, role and text; `numbered_turns` says how turns are ordered. `ids`
    may list conversations that have no turn: they are members of the root alone. A node is
    known by its smallest member `conv_id` and its `depth`; the root has depth 0. Columns:
    parent_conv_id (the parent's conv_id, null for the root), n_convs (members), n_children,
    n_leaves (nodes without children in its subtree), saved_tokens (words that are stored
    once instead of once per member, over its subtree) and ends_sha256 (SHA-256 of the ids
    of conversations that end there, ascending and comma-joined). Subtrees include their
    top. Without conversations there is no node.
    """
    segments = _segments(numbered_turns(turns), ids)
    kind = segments.schema["conv_id"].dataType
    fields = f"a long, b long, up_a long, up_b long, depth long, words long, n_convs long, conv_id {kind.simpleString()}, ends string"
    arrow = pa.schema([(f.split()[0], {"long": pa.int64(), "bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[f.split()[1]]) for f in fields.split(", ")])
    found = stored(segments.repartitionByRange("conv_id", "start").sortWithinPartitions("conv_id", "start").mapInArrow(_walk(arrow), fields), "shard-nodes")

    nodes = found.groupBy(*NODE).agg(
        *(F.max(c).alias(c) for c in (*PARENT, "depth", "words")), F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")
    )
    pieces = found.where("ends IS NOT NULL").select(*NODE, F.col("conv_id").alias("least"), "ends")
    ends = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "least").mapInArrow(_digest_ends, "a long, b long, ends_sha256 string")
    children = nodes.where("up_a IS NOT NULL").groupBy(*PARENT).agg(F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("lone"))
    nodes = nodes.join(ends, NODE, "left").join(children.withColumnsRenamed({"up_a": "of_a", "up_b": "of_b"}), F.expr("a = of_a AND b = of_b"), "left")
    nodes = stored(nodes.drop("of_a", "of_b").fillna({"n_children": 0, "lone": 0, "ends_sha256": hashlib.sha256(b"").hexdigest()}), "nodes")

    # Below a node with one member there is one leaf and nothing saved.
    shared = nodes.where("n_convs > 1").select(
        *NODE, *PARENT, (F.col("lone") + (F.col("n_children") == 0).cast("long")).alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")
    )
    parents = nodes.select(F.col("a").alias("of_a"), F.col("b").alias("of_b"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(_subtree_sums(shared), NODE, "left")
        .join(parents, F.expr("up_a = of_a AND up_b = of_b"), "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
            F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"), "ends_sha256",
        )
    )
