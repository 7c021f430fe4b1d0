"""The trie of conversation prefixes: which openings conversations share, and what a cache of them would save.

Conversations are sorted by their turns and dealt to shards by range, so that those with
a common opening lie side by side.  The conversations at which one shard ends and the
next begins are the splitters.  Only openings of a splitter can reach over a shard's
border; together they form the trie's skeleton, which every task is sent.  All other
nodes lie within one shard, which finishes them alone in one pass over its sorted
conversations.  For skeleton nodes each shard gives partial counts, which are added up.
"""

from __future__ import annotations

import hashlib
import os
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgate.workspace import materialize

#: Bytes of the hash that stands for a turn in a conversation's path.
TURN_BYTES = 16
#: Conversations sampled for every shard to place the splitters.
SAMPLE_PER_SHARD = 100
#: Conversation ids that are hashed or handed on together.
IDS_PER_CHUNK = 65_536

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
#: What the shards give: finished nodes, counts of skeleton nodes (``node`` set), and the ids that end at those (``ends`` set).
PARTIAL = f"{NODE}, parent binary, node binary, bytes long, ends string"


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id, path, sizes`` per conversation: its turns in order as joined hashes, and the UTF-8 bytes of their texts."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    place = F.struct(F.col("turn").isNotNull(), "turn", key.alias("key"), F.octet_length(text).cast("long").alias("size"))
    paths = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(place)).alias("turns")).select(
        "conv_id", F.unhex(F.array_join("turns.key", "")).alias("path"), F.col("turns.size").alias("sizes"))
    named = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
    return named.join(paths, "conv_id", "left").select(
        "conv_id", F.coalesce("path", F.lit(b"")).alias("path"), F.coalesce("sizes", F.array().cast("array<long>")).alias("sizes"))


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common from the start."""
    return len(os.path.commonprefix([a, b])) // TURN_BYTES


def choose_splitters(paths: DataFrame, shards: int) -> list:
    """The ``(path, conv_id)`` at which each further shard begins, at most ``shards - 1``.

    Paths are cut after the turn that sets them apart from the splitter before, so the
    skeleton holds little more than the openings that splitters share.
    """
    rows = paths.count()
    if shards < 2 or rows < 2:
        return []
    sample = paths.select("path", "conv_id").sample(min(1.0, SAMPLE_PER_SHARD * shards / rows), seed=1)
    place = F.row_number().over(Window.orderBy("path", "conv_id"))
    chosen = sample.withColumn("place", place).withColumn("step", F.greatest(F.count("*").over(Window.partitionBy()) / shards, F.lit(1)))
    chosen = chosen.where("place > 1 and floor((place - 1) / step) > floor((place - 2) / step)").select("path", "conv_id").collect()
    splitters, before = [], None
    for path, conv_id in sorted((bytes(r.path), r.conv_id) for r in chosen):
        if path == before:
            splitters.append((path, conv_id))
        else:
            splitters.append((path[:TURN_BYTES * (shared_turns(path, before or b"") + 1)], -(1 << 63)))
        before = path
    return sorted(set(splitters))


class Node:
    """An open node: the counts of what has been met below it."""

    __slots__ = ("key", "size", "least", "members", "children", "leaves", "saved", "pending", "ends", "ids")

    def __init__(self, key: bytes | None, size: int):
        self.key, self.size, self.least, self.members = key, size, None, 0
        self.children = self.leaves = self.saved = 0
        self.pending, self.ends, self.ids = [], None, []


def node_key(path: bytes, depth: int) -> bytes:
    return hashlib.blake2b(path[:TURN_BYTES * depth], digest_size=16).digest()


def shard_nodes(rows: Iterator, splitters: list) -> Iterator[tuple]:
    """The nodes of one or more shards as ``PARTIAL`` rows, from ``(shard, path, conv_id, sizes)`` in order."""
    stack: list[Node] = []
    path, shard = b"", None

    def take_ids(node: Node, at: int) -> Iterator[tuple]:
        text = ",".join(map(str, node.ids))
        if node.key:
            yield (node.ids[0], at, None, None, None, None, None, None, None, node.key, None, text)
        elif node.ends:
            node.ends.update(b"," + text.encode())
        else:
            node.ends = hashlib.sha256(text.encode())
        node.ids = []

    def close(depth: int) -> Iterator[tuple]:
        """Close all nodes below ``depth`` turns, the deepest first."""
        while len(stack) > depth:
            node, at = stack.pop(), len(stack)
            if node.ids:
                yield from take_ids(node, at)
            above = stack[-1] if stack else None
            if above:
                above.members += node.members
                above.least = node.least if above.least is None else min(above.least, node.least)
            for child in node.pending:
                yield (*child[:2], None if node.key else node.least, *child[3:8], node.key, None, None, None)
            if node.key:
                yield (node.least, at, None, node.members, node.children, node.leaves, node.saved, None,
                       above.key if above else None, node.key, node.size, None)
                continue
            node.leaves = node.leaves or 1
            node.saved += (node.members - 1) * node.size
            above.children, above.leaves, above.saved = above.children + 1, above.leaves + node.leaves, above.saved + node.saved
            ends = node.ends or hashlib.sha256()
            above.pending.append((node.least, at, None, node.members, node.children, node.leaves, node.saved, ends.hexdigest()))

    for now, next_path, conv_id, sizes in rows:
        if now != shard:
            yield from close(0)
            shard, path = now, b""
            near = [splitter[0] for splitter in splitters[max(0, now - 1):now + 1]]
        yield from close(shared_turns(path, next_path) + 1)
        path = next_path
        skeleton = max([0] + [shared_turns(path, splitter) for splitter in near])
        for depth in range(len(stack), len(sizes) + 1):
            stack.append(Node(node_key(path, depth) if depth <= skeleton else None, sizes[depth - 1] if depth else 0))
        last = stack[-1]
        last.members += 1
        last.least = conv_id if last.least is None else min(last.least, conv_id)
        last.ids.append(conv_id)
        if len(last.ids) == IDS_PER_CHUNK:
            yield from take_ids(last, len(sizes))
    yield from close(0)


def join_skeleton(nodes: pd.DataFrame) -> pd.DataFrame:
    """Finish the skeleton's nodes from their added counts, the deepest first."""
    rows = {bytes(row.node): row._asdict() for row in nodes.itertuples(index=False)}
    for row in sorted(rows.values(), key=lambda row: -row["depth"]):
        row["n_leaves"] = row["n_leaves"] or 1
        row["saved_tokens"] += (row["n_convs"] - 1) * row["bytes"]
        if row["parent"] is not None:
            above = rows[bytes(row["parent"])]
            above["n_children"] += 1
            above["n_leaves"] += row["n_leaves"]
            above["saved_tokens"] += row["saved_tokens"]
            row["parent_conv_id"] = above["conv_id"]
    return pd.DataFrame(rows.values(), columns=nodes.columns).astype({"parent_conv_id": "Int64"})


def prefix_trie(turns: DataFrame, conversations: DataFrame, shards: int | None = None) -> DataFrame:
    """One row per distinct opening of the ``conversations(conv_id)``, whose turns are in ``turns(conv_id, turn, role, text)``.

    ``depth`` is the opening's number of turns; every conversation has the empty one, also
    if it has no turns.  ``conv_id`` is the smallest conversation that starts with it,
    ``n_convs`` their number, ``parent_conv_id`` the ``conv_id`` of the opening one turn
    shorter, ``n_children`` the openings one turn longer, ``n_leaves`` the openings from
    here on that none continues, ``saved_tokens`` the bytes of text from here on that
    repeat an earlier conversation, and ``ends_sha256`` the hash of the ids, ascending and
    joined by commas, of the conversations that end here.

    Turns go by ``turn`` (null first), ties by a hash of the content.  A null role or text
    counts as empty; rows without ``conv_id`` are left out.  No conversations give no rows.
    A task holds one conversation's hashes (not its texts) and counts of the openings it
    is in.  ``shards`` is by default the session's number of shuffle partitions.
    """
    spark = turns.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    paths = materialize(conversation_paths(turns, conversations), "conversation_paths")
    splitters = choose_splitters(paths, shards)
    shared = spark.sparkContext.broadcast(splitters)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist())
            yield batch.append_column("shard", pa.array([bisect_right(shared.value, key) for key in keys], pa.int32()))

    kinds = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in PARTIAL.split(", "))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[batch.column(c).to_pylist() for c in ("shard", "path", "conv_id", "sizes")]))
        held = []
        for row in shard_nodes(rows, shared.value):
            held.append(row)
            if len(held) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
                held = []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    dealt = paths.mapInArrow(deal, "conv_id long, path binary, sizes array<long>, shard int")
    found = materialize(dealt.repartition(shards, "shard").sortWithinPartitions("shard", "path", "conv_id").mapInArrow(find, PARTIAL), "nodes")

    def hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ends = None, None
        for batch in batches:
            for key, text in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
                if key == node:
                    ends.update(b"," + text.encode())
                    continue
                if node is not None:
                    yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [ends.hexdigest()]})
                node, ends = key, hashlib.sha256(text.encode())
        if node is not None:
            yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [ends.hexdigest()]})

    # a hash is made from front to back; the ids of one node pass through it in large chunks, none is kept
    ends = found.where("ends is not null").select("node", "conv_id", "ends").repartition("node").sortWithinPartitions(
        "node", "conv_id").mapInArrow(hash_ends, "node binary, ends_sha256 string")
    counts = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    added = found.where("node is not null and ends is null").groupBy("node", "parent", "depth", "bytes").agg(F.min("conv_id").alias("conv_id"), *counts)
    added = added.withColumn("parent_conv_id", F.lit(None).cast("long"))
    # the skeleton is no larger than the splitters' paths
    skeleton = materialize(added.groupBy(F.lit(True)).applyInPandas(join_skeleton, added.schema), "skeleton")

    columns = [column.split()[0] for column in NODE.split(", ")]
    tops = skeleton.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    local = found.where("node is null").join(F.broadcast(tops), "parent", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above"))
    none = hashlib.sha256().hexdigest()
    return local.select(*columns).union(skeleton.join(ends, "node", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.lit(none))).select(*columns))
