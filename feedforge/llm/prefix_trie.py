"""A trie of conversations: which openings they share, and what storing those once would save.

Each distinct sequence of first turns is a node. Conversations are dealt to batches of bounded
size, and each batch gets a z-fast trie of its own:

- A compacted node stands for a chain of turns without a branch or an end. A hash table finds it
  by its handle, the prefix whose length, of all lengths in the chain, has the most trailing
  zeros in binary ("two-fattest").
- A conversation's exit node, where it leaves the trie, is found by binary search over these
  lengths, so a conversation of m turns costs about log m lookups. There an edge is split or a
  leaf is added.
- At last the edges are expanded into a row per node, in preorder, so that a subtree is a run
  of rows.

Equal nodes of different batches are then merged by their prefix hashes. Sums over subtrees are
sums over batches: each node counts in the one batch that has its smallest conversation, which
also has all nodes above it. So an opening that very many conversations share costs one row per
batch, and no task ever holds all its conversations.

Prefixes are compared by 128 bits of hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.llm.runtime import prepare, stored
from feedforge.llm.textbytes import mix

BATCH_TURNS = 200_000
IDS_PER_BLOCK = 10_000

_LOCAL = "batch long, at long, until long, up long, key_a long, key_b long, depth long, chars long, n long, conv_id long, ended array<long>"


class PrefixTrie(NamedTuple):
    """``nodes`` has a row per node; ``ends`` says at which node each conversation ends.

    A node is the first ``depth`` turns of conversation ``conv_id``, the smallest that begins so.
    """

    nodes: DataFrame
    ends: DataFrame


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] with the most trailing zeros in binary."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class ZFastTrie:
    """A compacted trie over sequences given by the hashes of all their prefixes.

    ``keys`` holds 16 bytes per prefix; a sequence is the position of its empty prefix and its
    length. Node 0 is the root. Lists hold, per node: the depths ``low`` (exclusive) to ``high``
    of its edge, a sequence ``base`` that runs through it, its ``parent`` and what ends in it.
    """

    def __init__(self, keys: bytes):
        self.keys = keys
        self.low, self.high, self.base, self.parent, self.ends = [-1], [0], [0], [-1], [[]]
        self.handles: dict[bytes, int] = {}
        self.children: dict[bytes, int] = {}  # by the prefix one turn below the parent

    def _key(self, at: int) -> bytes:
        return self.keys[16 * at : 16 * at + 16]

    def _add(self, low: int, high: int, base: int, parent: int) -> int:
        node = len(self.low)
        for column, value in zip((self.low, self.high, self.base, self.parent, self.ends), (low, high, base, parent, []), strict=True):
            column.append(value)
        self._enter(node)
        return node

    def _enter(self, node: int) -> None:
        low, high, base = self.low[node], self.high[node], self.base[node]
        self.handles[self._key(base + two_fattest(low, high))] = node
        self.children[self._key(base + low + 1)] = node

    def locate(self, base: int, size: int, node: int = 0) -> int:
        """By fat binary search, a node below ``node`` that the sequence runs through to its end."""
        top = size
        while self.high[node] < top:
            length = two_fattest(self.high[node], top)
            found = self.handles.get(self._key(base + length))
            if found is None or self.high[found] > size or self._key(base + self.high[found]) != self._key(self.base[found] + self.high[found]):
                top = length - 1
            else:
                node = found
        return node

    def _common(self, base: int, other: int, low: int, high: int) -> int:
        """The depth in [low, high] down to which two sequences agree; they do at ``low``."""
        while low < high:
            middle = (low + high + 1) // 2
            if self._key(base + middle) == self._key(other + middle):
                low = middle
            else:
                high = middle - 1
        return low

    def insert(self, base: int, size: int, name: int) -> None:
        """Add a sequence; ``name`` is kept at the node where it ends."""
        node = self.locate(base, size)
        while self.high[node] < size:
            depth = self.high[node]
            leaving = self.children.get(self._key(base + depth + 1))
            if leaving is None:
                node = self._add(depth, size, base, node)
                break
            split = self._common(base, self.base[leaving], depth + 1, min(size, self.high[leaving]))
            node = leaving if split == self.high[leaving] else self._split(leaving, split)
        self.ends[node].append(name)

    def _split(self, node: int, depth: int) -> int:
        """Divide a node's edge at ``depth``; the upper part is a new node."""
        low, base = self.low[node], self.base[node]
        del self.handles[self._key(base + two_fattest(low, self.high[node]))]
        self.low[node] = depth
        upper = self._add(low, depth, base, self.parent[node])
        self.parent[node] = upper
        self._enter(node)
        return upper

    def expanded(self) -> dict[str, np.ndarray | list]:
        """A row per depth of every edge, in preorder.

        ``source`` is the position of the row's prefix in ``keys``, ``until`` the row after its
        subtree, ``up`` its parent's row, ``n`` the number of sequences through it, ``first`` the
        one added first and ``ended`` those that end there.
        """
        low, high, base, parent = (np.array(x, np.int64) for x in (self.low, self.high, self.base, self.parent))
        own = high - low
        total, count = own.tolist(), [len(x) for x in self.ends]
        first = [min(x, default=None) for x in self.ends]
        order = np.argsort(low, kind="stable").tolist()
        for node in reversed(order[1:]):
            above = self.parent[node]
            total[above] += total[node]
            count[above] += count[node]
            first[above] = first[node] if first[above] is None else min(first[above], first[node])
        at, free = [0] * len(low), [1] * len(low)
        for node in order[1:]:
            above = self.parent[node]
            at[node] = free[above]
            free[above] += total[node]
            free[node] = at[node] + int(own[node])
        at = np.array(at, np.int64)
        order = np.argsort(at)
        own, at, low, base, parent = own[order], at[order], low[order], base[order], parent[order]
        by_number = np.empty_like(order)
        by_number[order] = np.arange(len(order))
        node = np.repeat(np.arange(len(order)), own)
        row = np.arange(len(node))
        above = by_number[parent[node]]
        last = np.flatnonzero(np.append(node[1:] != node[:-1], True))
        ended: list = [None] * len(node)
        for i, number in zip(last.tolist(), order.tolist(), strict=True):
            ended[i] = self.ends[number] or None
        return {
            "source": base[node] + low[node] + 1 + row - at[node],
            "until": (at + np.array(total, np.int64)[order])[node],
            "up": np.where(row > at[node], row - 1, np.where(row > 0, at[above] + own[above] - 1, -1)),
            "n": np.array(count, np.int64)[order][node],
            "first": np.array(first, np.int64)[order][node],
            "ended": ended,
        }


def _build(key: tuple, turns: pa.Table) -> pa.Table:
    """The expanded trie of one batch of conversations; a row without ``hash_a`` only names one."""
    is_turn = turns["hash_a"].is_valid().to_numpy()
    numbered = turns["turn"].is_valid().to_numpy()
    conv, turn, hash_a, hash_b, chars = (turns[c].fill_null(0).to_numpy() for c in ("conv_id", "turn", "hash_a", "hash_b", "chars"))
    convs = np.unique(conv)
    order = np.lexsort((hash_b, hash_a, turn, numbered, conv))
    order = order[is_turn[order]]
    number = np.searchsorted(convs, conv[order])
    size = np.bincount(number, minlength=len(convs))
    base = np.cumsum(size + 1) - size - 1  # each conversation starts with its empty prefix
    place = np.arange(len(order)) + number + 1
    depth = (place - base[number]).astype(np.uint64)
    keys = np.zeros((len(order) + len(convs), 2), np.uint64)
    for i, values in enumerate((hash_a, hash_b)):
        keys[place, i] = mix(values[order].view(np.uint64) + mix(depth + np.uint64(i << 40)))
    keys = np.bitwise_xor.accumulate(keys, axis=0)
    keys ^= np.repeat(keys[base], size + 1, axis=0)
    length = np.zeros(len(keys), np.int64)
    length[place] = chars[order]

    trie = ZFastTrie(keys.tobytes())
    for name, at, turns_of in zip(convs.tolist(), base.tolist(), size.tolist(), strict=True):
        trie.insert(at, turns_of, name)
    rows = trie.expanded()
    source = rows["source"]
    depth = source - base[np.searchsorted(base, source, side="right") - 1]
    n = len(source)
    columns = [
        np.full(n, key[0].as_py()), np.arange(n), rows["until"], rows["up"], keys[source, 0].view(np.int64), keys[source, 1].view(np.int64),
        depth, length[source], rows["n"], rows["first"],
    ]
    names = [field.split()[0] for field in _LOCAL.split(", ")]
    return pa.table([*(pa.array(c, pa.int64()) for c in columns), pa.array(rows["ended"], pa.list_(pa.int64()))], names)


def _sum_up(key: tuple, nodes: pa.Table) -> pa.Table:
    """What a batch adds to each of its nodes: children, leaves and savings of the nodes it counts."""
    nodes = nodes.sort_by("at")
    column = lambda name: nodes[name].to_numpy()
    counted, n, up = column("counted"), column("n"), column("up")
    below = lambda values: np.append(0, np.cumsum(values))[column("until")] - np.cumsum(values) + values
    children = np.bincount(up[counted & (up >= 0)], minlength=len(up))
    top = pa.array(column("conv_id")[up], pa.int64(), mask=up < 0)
    sums = [pa.array(x.astype(np.int64)) for x in (children, below(counted & (column("n_ended") == n)), below(counted * (n - 1) * column("chars")))]
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ended"]
    return pa.table([nodes["conv_id"], nodes["depth"], top, nodes["n"], *sums, nodes["ended"]], names)


def prefix_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None, batch_turns: int = BATCH_TURNS) -> PrefixTrie:
    """The trie of all conversations in ``conv_id, turn, role, text`` rows.

    Turns are ordered by ``turn``, a null first; rows of one conversation with the same ``turn``
    are all kept, in an order that depends on their content alone. A null role or text is an
    empty one. Rows without a ``conv_id`` are left out, other columns ignored.
    ``conversations`` (``conv_id``) adds conversations that have no turns; they end at the root.

    ``nodes``: ``conv_id, depth, parent_conv_id`` (null for the root), ``n_convs`` that begin so,
    ``n_children``, ``n_leaves`` below or at the node, and ``saved_tokens``: the characters of
    last turns, over all nodes of the subtree, that need not be stored again. ``ends``:
    ``conv_id, depth, member``, one row per conversation. Without conversations there is no node.
    """
    prepare(spark)
    content = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    rows = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.xxhash64(F.lit(1), *content).alias("hash_a"),
        F.xxhash64(F.lit(2), *content).alias("hash_b"),
        F.char_length(content[1]).cast("long").alias("chars"),
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    rows = rows.where("conv_id IS NOT NULL")
    batches = max(1, -(-rows.count() // batch_turns))
    batch = F.pmod(F.xxhash64("conv_id"), F.lit(batches)).cast("long")
    local = stored(spark, rows.withColumn("batch", batch).groupBy("batch").applyInArrow(_build, _LOCAL), "tries")

    merged = stored(
        spark,
        local.groupBy("key_a", "key_b").agg(
            F.sum("n").alias("n"),
            F.sum(F.coalesce(F.size("ended"), F.lit(0))).alias("n_ended"),
            F.min(F.struct("conv_id", "batch")).alias("owner"),
        ),
        "merged",
    )
    nodes = local.drop("n", "conv_id").join(merged, ["key_a", "key_b"])
    nodes = nodes.select(
        "batch", "at", "until", "up", "depth", "chars", "n", "n_ended", "ended",
        F.col("owner.conv_id").alias("conv_id"), (F.col("owner.batch") == F.col("batch")).alias("counted"),
    )
    schema = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ended array<long>"
    parts = stored(spark, nodes.groupBy("batch").applyInArrow(_sum_up, schema), "parts")
    kept = [F.max(c).alias(c) for c in ("parent_conv_id", "n_convs")]
    summed = [F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]
    return PrefixTrie(
        parts.groupBy("conv_id", "depth").agg(*kept, *summed),
        parts.select("conv_id", "depth", F.explode("ended").alias("member")),
    )


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    kinds = {"conv_id": pa.int64(), "depth": pa.int64(), "ends_sha256": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())], list(kinds))


def end_digests(ends: DataFrame) -> DataFrame:
    """``conv_id, depth, ends_sha256`` of nodes where conversations end.

    The digest is of their ids in ascending order, joined by commas. Ids are joined in blocks
    first, so even the node where most conversations end is a stream of few rows.
    """
    block = F.floor(F.col("member") / IDS_PER_BLOCK).alias("block")
    text = F.array_join(F.transform(F.array_sort(F.collect_list("member")), lambda x: x.cast("string")), ",")
    blocks = ends.groupBy("conv_id", "depth", block).agg(text.alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *key, _, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(ids.encode())
            yield _digest_rows(done)
        yield _digest_rows([(*node, digest.hexdigest())] if node else [])

    ordered = blocks.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "block")
    return ordered.mapInArrow(run, "conv_id long, depth long, ends_sha256 string")


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """The nodes with ``ends_sha256``, that of an empty string where no conversation ends."""
    none = F.lit(hashlib.sha256(b"").hexdigest())
    nodes = trie.nodes.join(end_digests(trie.ends), ["conv_id", "depth"], "left")
    return nodes.withColumn("ends_sha256", F.coalesce("ends_sha256", none))
