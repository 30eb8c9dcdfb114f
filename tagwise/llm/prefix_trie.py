"""The trie of conversation prefixes: which openings conversations share, and what that saves.

A node is a distinct sequence of first turns. Its digest is a sum over the
turns, so one running sum gives the digests of all prefixes of a conversation.

Conversations are dealt out to shards, so that an opening that very many share
is spread as well. A shard numbers its distinct digests without gaps by a
minimal perfect hash, counts in flat arrays by these numbers, and adds up
subtrees through the numbers of the parents, deepest nodes first. What the
shards found for the same node is then added up by Spark.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagwise.llm.common import mixed, stored

#: Most turns in a shard, about.
SHARD_TURNS = 500_000
#: Conversation ids that are joined to one string before they are hashed.
ENDS = 10_000

_BASE = np.uint64(0xD6E8FEB86659FD93)
_EMPTY = hashlib.sha256().hexdigest()


class SlotTable:
    """Numbers distinct digests (rows of two 64-bit integers) from 0 without gaps.

    Each level hashes the digests left to twice as many places. A place that
    only one digest chose gets the next number; the others go to the next level.
    Every answer is compared with the digest stored under its number.
    """

    def __init__(self, digests: np.ndarray):
        self._levels, left, found, made = [], digests, [digests[:0]], 0
        while len(left):
            at = self._places(left, len(self._levels), 2 * len(left))
            holder = np.full(2 * len(left), -1)
            holder[at] = np.arange(len(left))
            contested = np.zeros(len(holder), bool)
            contested[at[(left[holder[at]] != left).any(axis=1)]] = True
            alone = (holder >= 0) & ~contested
            self._levels.append(np.where(alone, np.cumsum(alone) - 1 + made, -1))
            found.append(left[holder[alone]])
            made += int(alone.sum())
            left = left[contested[at]]
        self.digests = np.concatenate(found)

    @staticmethod
    def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        salted = mixed(digests[:, 0] + np.array([level + 1], np.uint64) * _BASE) ^ digests[:, 1]
        return (mixed(salted) % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The number of each digest, or -1 for one that the table lacks."""
        out, left = np.full(len(digests), -1), np.arange(len(digests))
        for level, numbers in enumerate(self._levels):
            slot = numbers[self._places(digests[left], level, len(numbers))]
            right = (slot >= 0) & (self.digests[slot] == digests[left]).all(axis=1)
            out[left[right]] = slot[right]
            left = left[~right]
        return out


def prefix_digests(turns: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Digest of the prefix that ends with each turn; ``place`` counts from 1 within a conversation, whose turns follow each other."""
    factors = np.full(int(place.max(initial=0)) + 1, _BASE)
    factors[0] = 1
    sums = np.cumsum(turns * np.cumprod(factors)[place][:, None], axis=0, dtype=np.uint64)
    before = np.arange(len(place)) - place
    return sums - np.where((before >= 0)[:, None], sums[before], np.uint64(0))


def _pairs(table: pa.Table, *names: str) -> np.ndarray:
    return np.stack([table[n].to_numpy().view(np.uint64) for n in names], axis=1)


_LOCAL = "shard int, a long, b long, pa long, pb long, depth long, chars long, n long, conv_id long, ends array<bigint>"


def _local_nodes(key: tuple, turns: pa.Table) -> pa.Table:
    """The nodes of a shard's conversations: members, the smallest of them, and those that end there."""
    turns = turns.sort_by([("c", "ascending"), ("place", "ascending")])
    ids, place, chars = (turns[n].to_numpy() for n in ("c", "place", "chars"))
    # Each conversation starts at the root, which has no turn and the digest 0.
    first = np.concatenate(([True], ids[1:] != ids[:-1]))
    bare = place == 0
    digests = np.zeros((len(ids), 2), np.uint64)
    digests[~bare] = prefix_digests(_pairs(turns, "a", "b")[~bare], place[~bare])
    parents = np.zeros_like(digests)
    inner = np.flatnonzero(place > 1)
    parents[inner] = digests[inner - 1]
    roots = np.flatnonzero(first & ~bare)
    add = lambda values, more: np.concatenate((values, more))
    last = add(np.append(first[1:], True), np.zeros(len(roots), bool))
    ids, depth, chars = add(ids, ids[roots]), add(place, np.zeros(len(roots), np.int64)), add(chars, np.zeros(len(roots), np.int64))
    digests, parents = (add(x, np.zeros((len(roots), 2), np.uint64)) for x in (digests, parents))

    table = SlotTable(digests)
    slot, size = table.slots(digests), len(table.digests)
    count, smallest = np.bincount(slot, minlength=size), np.full(size, np.iinfo(np.int64).max)
    np.minimum.at(smallest, slot, ids)
    of = np.zeros(size, np.int64)
    of[slot] = np.arange(len(slot))
    order = np.argsort(slot[last], kind="stable")
    offsets = np.concatenate(([0], np.cumsum(np.bincount(slot[last], minlength=size))))
    ends = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids[last][order]))
    lanes = [x[:, i].view(np.int64) for x in (table.digests, parents[of]) for i in (0, 1)]
    columns = [np.full(size, key[0].as_py(), np.int32), *lanes, depth[of], chars[of], count, smallest]
    return pa.table([*map(pa.array, columns), ends], names=[c.split()[0] for c in _LOCAL.split(", ")])


def _subtrees(nodes: pa.Table) -> pa.Table:
    """Sums of ``leaf`` and ``saved`` over each node's subtree within a shard."""
    digests, depth = _pairs(nodes, "a", "b"), nodes["depth"].to_numpy()
    table = SlotTable(digests)
    slot = table.slots(digests)
    parent = np.zeros(len(slot), np.int64)
    parent[slot] = table.slots(_pairs(nodes, "pa", "pb"))
    sums = np.zeros((len(slot), 2), np.int64)
    sums[slot] = np.stack([nodes["leaf"].to_numpy(), nodes["saved"].to_numpy()], axis=1)
    below = np.flatnonzero(depth > 0)
    below = below[np.argsort(-depth[below], kind="stable")]
    for level in np.split(slot[below], np.flatnonzero(np.diff(depth[below])) + 1):
        np.add.at(sums, parent[level], sums[level])
    return pa.table({"a": nodes["a"], "b": nodes["b"], "leaves": sums[slot, 0], "saved": sums[slot, 1]})


def _hashed_ends(local: DataFrame) -> DataFrame:
    """Rows (a, b, ends_sha256): digest of the ids that end at a node, in ascending order and joined by commas."""
    ended = local.select("a", "b", F.explode("ends").alias("c"))
    part = F.floor(F.col("c") / ENDS)
    joined = ended.groupBy("a", "b", part.alias("part")).agg(F.array_join(F.sort_array(F.collect_list("c")), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        row = lambda: pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, digest.hexdigest())], ["a", "b", "ends_sha256"])
        for batch in batches:
            for a, b, ids in zip(*(batch.column(n).to_pylist() for n in ("a", "b", "ids"))):
                if (a, b) != node:
                    if node:
                        yield row()
                    node, digest = (a, b), hashlib.sha256()
                    digest.update(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
        if node:
            yield row()

    return joined.repartition("a", "b").sortWithinPartitions("a", "b", "part").mapInArrow(run, "a long, b long, ends_sha256 string")


def prefix_trie(
    turns: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    conversations: DataFrame | None = None,
) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one on.

    ``conv_id`` is the smallest conversation that starts with the sequence and
    ``depth`` its number of turns, so the two find its text. ``parent_conv_id``
    is that of the sequence without the last turn. ``n_convs`` counts the
    conversations that start with it, ``n_children`` the longer sequences by one
    turn and ``n_leaves`` the sequences below that none continues, itself
    included. ``saved_tokens`` is what sharing saves in and below the node: the
    length of each last text in characters, times its conversations but one.
    ``ends_sha256`` is the digest of the conversations that end there.

    Turns are in ascending order, null first; ties fall by a hash of role and
    text. A null role or text is empty. Turns without a conversation id are left
    out. ``conversations`` may name more ids, in its column ``id_column``; those
    without turns end at the root. A conversation's turns, as numbers, have to
    fit in a task. Without any conversation the result is empty.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_column, text_column))
    hashes = [F.xxhash64(F.lit(i), role, text).alias(n) for i, n in enumerate("ab")]
    rows = turns.select(F.col(id_column).cast("long").alias("c"), F.col(turn_column).alias("turn"), *hashes, F.char_length(text).cast("long").alias("chars"))
    order = Window.partitionBy("c").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    rows = rows.filter("c is not null").select("c", "a", "b", "chars", F.row_number().over(order).cast("long").alias("place"))
    if conversations is not None:
        others = conversations.select(F.col(id_column).cast("long").alias("c")).filter("c is not null").distinct().join(rows, "c", "left_anti")
        rows = rows.union(others.select("c", *(F.lit(0).cast("long") for _ in range(4))))
    rows = stored(rows, "trie-turns")
    spark = turns.sparkSession
    shards = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows.count() / SHARD_TURNS))
    local = rows.groupBy(F.pmod(F.xxhash64("c"), F.lit(shards)).cast("int").alias("shard")).applyInArrow(_local_nodes, _LOCAL)
    local = stored(local, "trie-shards")

    same = [F.first(c).alias(c) for c in ("pa", "pb", "depth", "chars")]
    nodes = local.groupBy("a", "b").agg(F.sum("n").alias("n_convs"), F.min("conv_id").alias("conv_id"), *same)
    children = nodes.filter("depth > 0").groupBy(F.col("pa").alias("a"), F.col("pb").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, ["a", "b"], "left").fillna(0, ["n_children"]), "trie-nodes")

    # A node's own share is counted in the shard of its smallest conversation, which has all nodes above it too.
    own = nodes.select("a", "b", "conv_id", (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    shares = local.select("shard", "a", "b", "pa", "pb", "depth", "conv_id").join(own, ["a", "b", "conv_id"], "left").fillna(0, ["leaf", "saved"])
    sums = shares.groupBy("shard").applyInArrow(_subtrees, "a long, b long, leaves long, saved long")
    sums = sums.groupBy("a", "b").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    parents = nodes.select(F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv_id").alias("parent_conv_id"))
    full = nodes.join(sums, ["a", "b"]).join(_hashed_ends(local), ["a", "b"], "left").join(parents, ["pa", "pb"], "left")
    return full.select(
        "conv_id",
        "depth",
        F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
        *("n_convs", "n_children", "n_leaves", "saved_tokens"),
        F.coalesce("ends_sha256", F.lit(_EMPTY)).alias("ends_sha256"),
    )
