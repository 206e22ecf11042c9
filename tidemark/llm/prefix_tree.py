"""A prefix tree over conversations: which turns they share, and what caching shared prefixes saves.

Turns become numbers through a dictionary, and conversations sequences of
numbers.  The sequences are sorted and cut into shards, each a contiguous
range.  A task builds a ternary search tree of its shard: siblings form a
binary tree, kept balanced by inserting the median first.  One iterative
traversal adds up members, leaves and savings.

A node whose subtree may go on in a neighbouring shard is a prefix of the
shard's first or last sequence.  These open nodes leave the shard as two
paths, with what their finished subtrees add up to.  The paths of all shards
are sorted, sharded and merged the same way until one shard holds them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidemark.llm.work import stored

SHARD_TURNS = 20_000  # turns of a shard; bounds the memory of a task
SHARD_PATHS = 64  # sequences of a shard at least, so that each round leaves far fewer
MOST_TASKS = 10_000  # a task takes several shards in turn beyond that
ID_BLOCK = 1024  # conversation ids whose text is put together in one row
SALTS = 16  # parts of a join in which one key can be very hot

_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_KEYS = "own_key binary, parent_key binary"
# A path and what is known of its nodes: the depths that have something to add, and one list for each sum.
_PATH = "ids array<long>, sizes array<long>, depths array<long>, members array<long>, firsts array<long>, children array<long>, leaves array<long>, saved array<long>, ends array<string>"
_ROW = f"{_NODE}, {_KEYS}, {_PATH}"
_NAMES = {part: [column.split()[0] for column in part.split(", ")] for part in (_NODE, _PATH, _ROW)}
_ARROW = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string())}
_SCHEMA = pa.schema([(name, _ARROW[kind]) for name, kind in (column.split() for column in _ROW.split(", "))])
_NO_ID = hashlib.sha256(b"").hexdigest()


class Tree:
    """A ternary search tree over sequences of numbers.

    A node is an index into the lists; 0 is the root, the empty sequence.  ``low`` and ``high`` lead to smaller and
    larger siblings, ``child`` to the tree of the next numbers.  A link of 0 leads nowhere.
    """

    def __init__(self) -> None:
        self.value, self.size, self.parent, self.depth = [0], [0], [-1], [0]
        self.low, self.high, self.child = [0], [0], [0]
        self.members, self.first, self.children, self.leaves, self.saved, self.ends = [0], [None], [0], [0], [0], [None]

    def _new(self, value: int, size: int, parent: int) -> int:
        self.value.append(value)
        self.size.append(size)
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1)
        for zero in (self.low, self.high, self.child, self.members, self.children, self.leaves, self.saved):
            zero.append(0)
        self.first.append(None)
        self.ends.append(None)
        return len(self.value) - 1

    def insert(self, ids: list[int], sizes: list[int]) -> list[int]:
        """The nodes of a sequence from the root down, made where they are missing."""
        path, node = [0], 0
        for value, size in zip(ids, sizes):
            links, place = self.child, node
            while (at := links[place]) and self.value[at] != value:
                links, place = (self.low if value < self.value[at] else self.high), at
            if not at:
                at = links[place] = self._new(value, size, node)
            path.append(at)
            node = at
        return path

    def add(self, node: int, members: int, first: int | None, children: int, leaves: int, saved: int, ends: str | None) -> None:
        self.members[node] += members
        self.children[node] += children
        self.leaves[node] += leaves
        self.saved[node] += saved
        if first is not None and (self.first[node] is None or first < self.first[node]):
            self.first[node] = first
        self.ends[node] = ends or self.ends[node]

    def known(self, node: int) -> tuple:
        """What ``add`` takes after the node."""
        return self.members[node], self.first[node], self.children[node], self.leaves[node], self.saved[node], self.ends[node]

    def finish(self, still_open: set[int]) -> None:
        """Add all nodes but the open ones to their parents, children before parents."""
        for node in range(len(self.value) - 1, -1, -1):  # a parent is older than its children
            if node not in still_open:
                self.leaves[node] += not self.children[node]
                self.saved[node] += (self.members[node] - 1) * self.size[node]
                if node:
                    self.add(self.parent[node], self.members[node], self.first[node], 1, self.leaves[node], self.saved[node], None)

    def keys(self, nodes: Iterable[int]) -> dict[int, bytes]:
        """A digest of each node's sequence; ``nodes`` holds parents before their children."""
        out = {-1: b""}
        for node in nodes:
            out[node] = hashlib.blake2b(out[self.parent[node]] + self.value[node].to_bytes(8, "little", signed=True), digest_size=16).digest()
        return out


def median_first(n: int) -> Iterator[int]:
    """0 to n-1, the median of each range before its halves."""
    ranges = [(0, n)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(middle + 1, high), (low, middle)]


def merge(paths: list[tuple], first_round: bool, last_round: bool) -> pa.RecordBatch:
    """Finished nodes and open paths of one shard, whose ``paths`` come in sorted order.

    While the parent of a node is open, the node has the parent's key in place of its id.
    """
    tree, nodes_of = Tree(), {}
    for i in median_first(len(paths)):
        ids, sizes, depths, *sums = paths[i]
        nodes_of[i] = tree.insert(ids, sizes)
        for depth, *known in zip(depths, *sums):
            tree.add(nodes_of[i][depth], *known)
    edges = [] if last_round else sorted({0, len(paths) - 1})
    still_open = {node for i in edges for node in nodes_of[i]}
    tree.finish(still_open)
    keys = tree.keys(sorted(still_open) if first_round else range(len(tree.value)))

    rows = []
    for node, parent in enumerate(tree.parent):
        if node not in still_open:
            waits = parent in still_open
            members, first, children, leaves, saved, ends = tree.known(node)
            above = None if waits or not node else tree.first[parent]
            own = (first, tree.depth[node], above, members, children, leaves, saved, ends or _NO_ID)
            rows.append((*own, keys.get(node), keys[parent] if waits else None, *[None] * len(_NAMES[_PATH])))
    told = set()
    for i in edges:
        news = [node for node in nodes_of[i] if node not in told]
        told.update(news)
        sums = zip(*((tree.depth[node], *tree.known(node)) for node in news))
        rows.append((*[None] * 10, *paths[i][:2], *map(list, sums)))
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), _SCHEMA)], schema=_SCHEMA)


def _ending_conversations(rows: Iterator[dict]) -> Iterator[tuple]:
    """One path per sequence from its blocks of conversation ids, in order."""
    for ids, blocks in groupby(rows, lambda r: r["ids"]):
        state, members, first, sizes = hashlib.sha256(), 0, None, None
        for block in blocks:
            state.update(("," * (members > 0) + block["text"]).encode())
            members += block["n"]
            first, sizes = block["first"] if first is None else first, block["sizes"]
        yield ids, sizes, [len(ids)], [members], [first], [0], [0], [0], [state.hexdigest()]


def _merge_shards(first_round: bool, last_round: bool, shard_turns: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for at in range(0, batch.num_rows, 1000) for row in batch.slice(at, 1000).to_pylist())
        paths = _ending_conversations(rows) if first_round else (tuple(row[name] for name in _NAMES[_PATH]) for row in rows)
        shard, turns = [], 0
        for path in paths:
            shard.append(path)
            turns += len(path[0])
            if not last_round and turns >= shard_turns and len(shard) >= SHARD_PATHS:
                yield merge(shard, first_round, last_round)
                shard, turns = [], 0
        if shard:
            yield merge(shard, first_round, last_round)

    return run


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``ids, sizes, block, n, first, text``: blocks of the conversations that have the same turns."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)), 1, 16)
    said = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    said = stored(said.where("conv_id is not null"), "turns")
    dictionary = stored(said.select("digest").distinct().withColumn("id", F.monotonically_increasing_id()), "dictionary")
    rows = said.join(dictionary, "digest").select("conv_id", F.struct("turn", "id", "size").alias("said"))
    if conversations is not None:
        others = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).cast(rows.schema["said"].dataType).alias("said"))
        rows = rows.unionByName(others.where("conv_id is not null").distinct())
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    whole = whole.select("conv_id", F.col("said.id").alias("ids"), F.col("said.size").alias("sizes"))
    blocks = whole.groupBy("ids", F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
        F.any_value("sizes").alias("sizes"), F.count("*").alias("n"), F.min("conv_id").alias("first"), F.sort_array(F.collect_list("conv_id")).alias("convs")
    )
    return blocks.withColumn("text", F.array_join(F.col("convs").cast("array<string>"), ",")).drop("convs")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per node of the prefix tree of all conversations in ``turns`` (``conv_id, turn, role, text``).

    A node at depth d is a distinct sequence of first d turns; the root has depth 0.  Conversations that start with
    it are its members.  Columns: ``conv_id``, the smallest member; ``depth``; ``parent_conv_id``, the parent's
    smallest member, null for the root; ``n_convs``, members; ``n_children``; ``n_leaves``, nodes without children in
    the subtree; ``saved_tokens``, the bytes of text that members share with another one, over the subtree;
    ``ends_sha256``, the hash of the ascending ids of members that end here, joined by commas.

    Turns go by ``turn``, null first, equal ones in a fixed order.  A null role or text counts as empty.  Repeated rows
    are turns of their own.  Rows without a conversation id are left out.  ``conversations`` (``conv_id``) names more
    conversations, which count even without turns.  Without any conversation there is no node.
    """
    rows, done = stored(_sequences(turns, conversations), "sequences"), []
    while True:
        n, length = rows.agg(F.count("*"), F.coalesce(F.sum(F.size("ids")), F.lit(0))).first()
        first, last = not done, n <= SHARD_PATHS or length <= shard_turns
        order = ["ids", "block"] if first else ["ids"]
        tasks = min(-(-length // shard_turns), -(-n // SHARD_PATHS), MOST_TASKS)
        dealt = rows.repartition(1) if last else rows.repartitionByRange(tasks, "ids")
        merged = stored(dealt.sortWithinPartitions(*order).mapInArrow(_merge_shards(first, last, shard_turns), _ROW), "tree")
        done.append(merged.where("n_convs is not null").select(*_NAMES[_NODE], "own_key", "parent_key"))
        if last:
            break
        rows = merged.where("n_convs is null").select(_NAMES[_PATH])

    nodes = done[0]
    for more in done[1:]:
        nodes = nodes.unionByName(more)
    salt = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    parents = nodes.where("own_key is not null").select(F.col("own_key").alias("parent_key"), F.col("conv_id").alias("above"), salt)
    waiting = nodes.where("parent_key is not null").withColumn("salt", F.pmod("conv_id", F.lit(SALTS)).cast("int"))
    found = waiting.join(parents, ["parent_key", "salt"]).withColumn("parent_conv_id", F.col("above"))
    return nodes.where("parent_key is null").select(_NAMES[_NODE]).unionByName(found.select(_NAMES[_NODE]))
