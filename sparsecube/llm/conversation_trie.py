"""The prefix tree of conversations: which openings they share, and what sharing saves.

Every task inserts its conversations, a batch at a time, into a z-fast trie (Belazzougui,
Boldi, Pagh and Vigna 2009): a compacted trie whose nodes are found by hash. A node covers
a range of depths and is filed under the digest of its prefix at the depth in that range
that the most powers of two divide, so a binary search over such depths finds where a
conversation leaves the trie in few lookups. The edges are then expanded to one row for each
depth, already counted over the batch, and Spark adds up the rows of equal prefixes: an
opening that a third of all conversations share is one row a batch. Totals over subtrees are
summed over distances that double, so they take a few rounds however deep the tree is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsecube.llm.frames import saved

DIGEST = 16
ROOT = bytes(DIGEST)
# Turns held by a trie before its nodes are handed on; bounds the memory of a task.
BATCH_TURNS = 200_000
# A node with more than one in this many of all nodes as children is looked up by broadcast.
BUSY = 4096
ROW = "prefix binary, depth int, n_bytes long, up binary, conv_id long, n_convs long, ends string"


class Node:
    """Depths ``start + 1`` to ``depth`` of the trie, where nothing branches or ends in between."""

    __slots__ = ("start", "depth", "path", "sizes", "ends", "children")

    def __init__(self, start: int, depth: int, path: list[bytes], sizes: list[int]) -> None:
        self.start, self.depth, self.path, self.sizes = start, depth, path, sizes
        self.ends: list[int] = []
        self.children: dict[bytes, Node] = {}


def fattest(low: int, high: int) -> int:
    """The number above ``low``, up to ``high``, that the largest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class ZFastTrie:
    """A compacted trie of paths, each the list of digests of a conversation's prefixes, ``ROOT`` first."""

    def __init__(self) -> None:
        self.root = Node(-1, 0, [ROOT], [0])
        self.handles: dict[bytes, Node] = {}
        self.n_turns = 0

    def _file(self, node: Node) -> None:
        self.handles[node.path[fattest(node.start, node.depth)]] = node

    def leave(self, path: list[bytes]) -> tuple[Node, Node | None]:
        """The deepest node that ``path`` passes whole, and the one it enters next, if any.

        If the search meets the second first, it is returned as both.
        """
        low, high, node = 0, len(path) - 1, self.root
        while low < high:
            at = fattest(low, high)
            found = self.handles.get(path[at])
            if found is None:
                high = at - 1
            elif found.depth < len(path) and path[found.depth] == found.path[found.depth]:
                node, low = found, found.depth
            else:
                return found, found
        return node, node.children.get(path[node.depth + 1]) if node.depth + 1 < len(path) else None

    def _split(self, node: Node, depth: int) -> None:
        """End ``node`` at ``depth``, with a new node below it for the rest."""
        rest = Node(depth, node.depth, node.path, node.sizes)
        rest.ends, rest.children = node.ends, node.children
        del self.handles[node.path[fattest(node.start, node.depth)]]
        node.depth, node.ends, node.children = depth, [], {node.path[depth + 1]: rest}
        self._file(node)
        self._file(rest)

    def insert(self, conv_id: int, path: list[bytes], sizes: list[int]) -> None:
        node, entered = self.leave(path)
        if entered is not None:
            low, high = entered.start + 1, min(entered.depth, len(path) - 1)
            while low < high:  # the last depth at which both agree
                middle = (low + high + 1) // 2
                low, high = (middle, high) if path[middle] == entered.path[middle] else (low, middle - 1)
            if low < entered.depth:
                self._split(entered, low)
            node = entered
        if node.depth < len(path) - 1:
            leaf = Node(node.depth, len(path) - 1, path, sizes)
            node.children[path[node.depth + 1]] = leaf
            self._file(leaf)
            node = leaf
            self.n_turns += len(path)
        node.ends.append(conv_id)

    def rows(self) -> Iterator[tuple]:
        """One row for each depth of each node: see ``ROW``."""
        order, totals = [self.root], {}
        for node in order:
            order.extend(node.children.values())
        for node in reversed(order):
            below = [totals.pop(id(child)) for child in node.children.values()]
            first = min([first for first, _ in below] + node.ends[:1])  # ids come in ascending order
            count = len(node.ends) + sum(n for _, n in below)
            totals[id(node)] = first, count
            for depth in range(node.start + 1, node.depth + 1):
                up = b"".join(node.path[depth - (1 << k)] for k in range(depth.bit_length()))
                ends = ",".join(map(str, node.ends)) if depth == node.depth and node.ends else None
                yield node.path[depth], depth, node.sizes[depth], up, first, count, ends


def _tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in ROW.split(", ")]
    types = [pa.binary(), pa.int32(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.string()]

    def out(trie: ZFastTrie) -> Iterator[pa.RecordBatch]:
        rows = []
        for row in trie.rows():
            rows.append(row)
            if len(rows) == 10_000:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
                rows = []
        if rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    trie, held = ZFastTrie(), 0
    for batch in batches:
        for conv_id, turns, sizes in zip(*(batch[c].to_pylist() for c in ("conv_id", "turns", "sizes")), strict=True):
            path = [ROOT]
            for turn in turns:
                path.append(hashlib.blake2b(path[-1] + turn, digest_size=DIGEST).digest())
            trie.insert(conv_id, path, [0, *sizes])
            held += 1
            if trie.n_turns > BATCH_TURNS or held > BATCH_TURNS:
                yield from out(trie)
                trie, held = ZFastTrie(), 0
    if held:
        yield from out(trie)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of the joined lists of each prefix; lists of one prefix follow one another."""
    last, state = None, None
    for batch in batches:
        done = []
        for prefix, ends in zip(batch["prefix"].to_pylist(), batch["ends"].to_pylist(), strict=True):
            if prefix == last:
                state.update(b"," + ends.encode())
                continue
            if state is not None:
                done.append((last, state.hexdigest()))
            last, state = prefix, hashlib.sha256(ends.encode())
        yield pa.record_batch([pa.array([p for p, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], ["prefix", "ends_sha256"])
    if state is not None:
        yield pa.record_batch([pa.array([last], pa.binary()), pa.array([state.hexdigest()], pa.string())], ["prefix", "ends_sha256"])


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns`` (``digest`` of role and text, ``n_bytes`` of the text) in order of ``turn``.

    ``conversations`` needs ``conv_id``, ``turn``, ``role`` and ``text``. A null role or text
    is empty, a null turn comes first, and turns with one number are ordered by their digest.
    Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    row = F.struct("turn", F.substring(digest, 1, DIGEST).alias("digest"), F.octet_length(text).cast("long").alias("n_bytes"))
    turns = conversations.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    return turns.select("conv_id", F.transform("turns", lambda t: F.struct(t["digest"].alias("digest"), t["n_bytes"].alias("n_bytes"))).alias("turns"))


def _subtree_sums(nodes: DataFrame, columns: list[str]) -> DataFrame:
    """``nodes`` with each of ``columns`` summed over the node and all below it."""
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    for step in range(deepest.bit_length()):
        above = F.substring("up", DIGEST * step + 1, DIGEST)
        below = nodes.where(f"depth >= {1 << step}").groupBy(above.alias("prefix")).agg(*(F.sum(c).alias(f"below_{c}") for c in columns))
        summed = {c: F.col(c) + F.coalesce(f"below_{c}", F.lit(0)) for c in columns}
        nodes = saved(nodes.join(below, "prefix", "left").withColumns(summed).drop(*(f"below_{c}" for c in columns)))
    return nodes


def _with_parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``parent_conv_id``. Few nodes can have very many children; those are broadcast."""
    many = max(nodes.count() // BUSY, 1)
    busy = nodes.where(F.col("n_children") > many).select(F.col("prefix").alias("parent"), F.col("conv_id").alias("busy_id"))
    others = nodes.where(F.col("n_children") <= many).select(F.col("prefix").alias("parent"), F.col("conv_id").alias("other_id"))
    near = nodes.withColumn("parent", F.substring("up", 1, DIGEST)).join(F.broadcast(busy), "parent", "left")
    # rows that are done, and the root, look for a key of their own, so that no key is common
    open_key = F.when(F.col("busy_id").isNull() & (F.col("depth") > 0), F.col("parent")).otherwise(F.reverse(F.hex("prefix")).cast("binary"))
    found = near.withColumn("parent", open_key).join(others, "parent", "left")
    return found.withColumn("parent_conv_id", F.coalesce("busy_id", "other_id")).drop("parent", "busy_id", "other_id")


def prefix_nodes(turns: DataFrame) -> DataFrame:
    """The prefix tree of conversations, one row for each different sequence of first turns.

    ``turns`` is as ``conversation_turns`` returns it, one row a conversation. A node's
    members are the conversations that begin with its turns; the root (``depth`` 0) has all.
    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id`` (the parent's
    ``conv_id``, null for the root), ``n_convs``, ``n_children``, ``n_leaves`` (childless
    nodes in the subtree, itself included), ``saved_tokens`` (over the subtree, the bytes of
    each last text times the members beyond the first) and ``ends_sha256`` (the SHA-256 of
    the ids of the members that end there, ascending, joined by commas). Equal conversations
    share all nodes. A conversation without turns belongs to the root alone. No conversations
    give no rows. Only digests of texts are held, so texts may have any length.
    """
    flat = saved(turns.select("conv_id", F.col("turns.digest").alias("turns"), F.col("turns.n_bytes").alias("sizes")))
    # in order of ids, so that the lists of ends of successive batches follow one another
    rows = saved(flat.repartitionByRange("conv_id").sortWithinPartitions("conv_id").mapInArrow(_tries, ROW))
    nodes = rows.groupBy("prefix", "depth", "n_bytes", "up").agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    nodes = saved(nodes)
    children = nodes.where("depth > 0").groupBy(F.substring("up", 1, DIGEST).alias("prefix")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "prefix", "left").select(
        "prefix", "depth", "up", "conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens"),
    )
    nodes = _with_parents(_subtree_sums(saved(nodes), ["n_leaves", "saved_tokens"]))
    ends = rows.where("ends is not null").select("prefix", "conv_id", "ends")
    ends = ends.repartition("prefix").sortWithinPartitions("prefix", "conv_id").select("prefix", "ends")
    return nodes.join(ends.mapInArrow(_digests, "prefix binary, ends_sha256 string"), "prefix", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
