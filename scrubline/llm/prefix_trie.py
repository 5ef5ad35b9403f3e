"""A trie of conversations: every distinct beginning is a node, with totals of what lies below.

Conversations that begin alike share their first nodes, so the trie shows what a
cache of prefixes would save.  Each beginning is named by a digest of its turns.

Nodes are summed up in shards.  A shard holds whole subtrees; it gives its
digests the slots of a minimal perfect hash, scatters counts into flat arrays by
slot, and adds each node to its parent's slot, deepest first.  A beginning with
more turns below it than a shard takes belongs to the crown instead: these few
nodes get their counts from Spark aggregates and their sums from the shards, and
are then summed up the same way.

A shard holds about ``SHARD_TURNS`` turns, and more only beyond ``MAX_SHARDS``
shards; so at any depth the crown has at most ``MAX_SHARDS`` nodes.

Defined cases: a NULL role or text is empty; turns sort by ``turn`` (NULL first),
ties by role and text, and repeated rows are turns of their own; a conversation
without turns ends at the root; conversations without an id take no part, and
those that share one count separately; no conversations give no nodes, not even
the root.  Other columns are ignored.  A conversation must fit in a row.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.llm.word_hashes import mix
from scrubline.session import cut_lineage

SHARD_TURNS = 20_000
MAX_SHARDS = 1_000_000

_DIGEST = 16
_ROOT = bytes(_DIGEST)
_PAIR = np.dtype("V16")
_NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long,"
    " saved_bytes long, ends_sha256 string, above binary"
)
NO_ENDS = hashlib.sha256(b"").hexdigest()


def gather_turns(rows: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns``: an array of role and text, in order."""
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    turns = F.sort_array(F.collect_list(F.struct("turn", text("role"), text("text"))))
    lists = rows.groupBy("conv_id").agg(turns.alias("turns"))
    return lists.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _beginnings(conversations: DataFrame) -> DataFrame:
    """Digests of all beginnings of each conversation, the empty one first, and the bytes of their last texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                digests, sizes = [], []
                for turns in part.column(1):
                    chain, size = [_ROOT], [0]
                    for turn in turns.as_py() or []:
                        role, text = ((turn[c] or "").encode() for c in ("role", "text"))
                        chain.append(hashlib.blake2b(b"%s%d:%s%s" % (chain[-1], len(role), role, text), digest_size=_DIGEST).digest())
                        size.append(len(text))
                    digests.append(b"".join(chain))
                    sizes.append(np.array(size, ">i8").tobytes())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(digests, pa.binary()), pa.array(sizes, pa.binary())], ["conv_id", "digests", "sizes"])

    rows = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), "turns")
    found = rows.mapInArrow(run, "conv_id long, digests binary, sizes binary")
    n_turns = F.expr(f"octet_length(digests) div {_DIGEST} - 1").alias("n_turns")
    return cut_lineage(found.select(F.monotonically_increasing_id().alias("row"), "*", n_turns))


def _digest_at(depth) -> F.Column:
    return F.substring("digests", (depth * _DIGEST + 1).cast("int"), F.lit(_DIGEST))


def _crown(convs: DataFrame, most: int) -> DataFrame:
    """The root, and every beginning with more than ``most`` turns of conversations from it on."""
    each = convs.select("conv_id", "n_turns", "digests", "sizes", F.explode(F.sequence(F.lit(0), F.col("n_turns"))).alias("depth"))
    depth = F.col("depth")
    size = F.conv(F.hex(F.substring("sizes", (depth * 8 + 1).cast("int"), F.lit(8))), 16, 10)
    nodes = each.select(
        _digest_at(depth).alias("digest"),
        F.when(depth > 0, _digest_at(depth - 1)).alias("parent"),
        depth.cast("long").alias("depth"),
        size.cast("long").alias("size"),
        "conv_id",
        (F.col("n_turns") - depth + 1).alias("turns"),
    )
    # What depends on the digest alone is taken as a minimum, so that counts combine before the shuffle.
    same = [F.min(c).alias(c) for c in ("parent", "depth", "size", "conv_id")]
    counted = nodes.groupBy("digest").agg(*same, F.count(F.lit(1)).alias("n_convs"), F.sum("turns").alias("turns"))
    return cut_lineage(counted.where((F.col("turns") > most) | (F.col("depth") == 0)).drop("turns"))


class Slots:
    """A minimal perfect hash: ``n`` distinct digests take the slots 0 to ``n - 1``.

    Digests are thrown onto twice as many seats; those alone on theirs get the next
    slots, the others are thrown again.  Every slot keeps its digest, and a lookup
    compares it.
    """

    def __init__(self, digests: np.ndarray):
        self.throws: list[tuple[int, np.ndarray]] = []
        left, used = digests, 0
        while len(left):
            seats = self._seats(left, len(self.throws), 2 * len(left))
            alone = np.bincount(seats, minlength=2 * len(left)) == 1
            self.throws.append((used, alone))
            used += int(alone.sum())
            left = left[~alone[seats]]
        self.digests = np.empty(len(digests), _PAIR)
        self.digests[self._find(digests)] = digests

    @staticmethod
    def _seats(digests: np.ndarray, throw: int, n: int) -> np.ndarray:
        low, high = digests.view("<u8").reshape(-1, 2).T
        return (mix(low ^ mix(high + np.uint64(throw))) % np.uint64(n)).astype(np.int64)

    def _find(self, digests: np.ndarray) -> np.ndarray:
        slots = np.zeros(len(digests), np.int64)
        left = np.arange(len(digests))
        for throw, (used, alone) in enumerate(self.throws):
            seats = self._seats(digests[left], throw, len(alone))
            here = alone[seats]
            slots[left[here]] = used + np.cumsum(alone)[seats[here]] - 1
            left = left[~here]
        return slots

    def of(self, digests: np.ndarray) -> np.ndarray:
        slots = self._find(digests)
        if not np.array_equal(self.digests[slots], digests):
            raise KeyError("a digest that has no slot")
        return slots


def _sum_up(depth: np.ndarray, parent: np.ndarray, *totals: np.ndarray) -> None:
    """Add every node's totals to its parent's slot, deepest nodes first; -1 is no parent."""
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[parent[level] >= 0]
        for total in totals:
            np.add.at(total, parent[level], total[level])


def _pairs(data: bytes) -> np.ndarray:
    return np.frombuffer(data, _PAIR)


def _shard(table: pa.Table) -> pa.Table:
    """All nodes of a shard, from the parts of conversations that lie in it."""
    ids, start, above_conv = (table.column(c).to_numpy() for c in ("conv_id", "start", "above_conv"))
    chains = [_pairs(d) for d in table.column("digests").to_pylist()]
    sizes = np.concatenate([np.frombuffer(s, ">i8") for s in table.column("sizes").to_pylist()])
    lengths = np.array([len(c) for c in chains])
    flat = np.concatenate(chains)
    first = np.cumsum(lengths) - lengths
    slots = Slots(np.unique(flat))
    at = slots.of(flat)
    n = len(slots.digests)

    owner = np.repeat(np.arange(len(ids)), lengths)
    n_convs = np.bincount(at, minlength=n)
    smallest = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(smallest, at, ids[owner])
    depth, size, parent, above = np.zeros(n, np.int64), np.zeros(n, np.int64), np.full(n, -1), np.full(n, -1)
    depth[at] = np.arange(len(flat)) - first[owner] + start[owner]
    size[at] = sizes
    inner = np.ones(len(flat), bool)
    inner[first] = False
    parent[at[inner]] = at[np.flatnonzero(inner) - 1]
    above[at[first]] = np.arange(len(ids))

    children = np.bincount(parent[parent >= 0], minlength=n)
    leaves, saved = (children == 0).astype(np.int64), (n_convs - 1) * size
    _sum_up(depth, parent, leaves, saved)

    ends = np.full(n, NO_ENDS, object)
    last = at[first + lengths - 1]
    order = np.lexsort((ids, last))
    for members in np.split(order, np.flatnonzero(np.diff(last[order])) + 1):
        ends[last[members[0]]] = hashlib.sha256(",".join(map(str, ids[members])).encode()).hexdigest()

    top = parent < 0
    parent_conv = np.where(top, above_conv[above], smallest[parent])
    above_digest = pc.if_else(pa.array(top), table.column("above").take(pa.array(above % len(ids))).combine_chunks(), None)
    columns = [smallest, depth, parent_conv, n_convs, children, leaves, saved, ends.tolist(), above_digest]
    return pa.table([pa.array(c) if not isinstance(c, pa.Array) else c for c in columns], [c.split()[0] for c in _NODES.split(", ")])


def _ends(ended: DataFrame) -> DataFrame:
    """SHA-256 of the joined ids of all conversations with one ``digest``, in order.

    Ids are sorted and joined by many tasks; only the hashing of a digest's joined
    pieces, one after the other, is left to one.
    """

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            pieces = [(d, [i for _, i in same]) for d, same in itertools.groupby(rows, key=lambda r: r[0])]
            columns = [[d for d, _ in pieces], [ids[0] for _, ids in pieces], [",".join(map(str, ids)) for _, ids in pieces]]
            kinds = (pa.binary(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["digest", "first", "ids"])

    def hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (piece for batch in batches for piece in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()))
        for digest, same in itertools.groupby(pieces, key=lambda p: p[0]):
            state = hashlib.sha256(next(same)[1].encode())
            for _, ids in same:
                state.update(f",{ids}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([digest], pa.binary()), pa.array([state.hexdigest()])], ["digest", "ends_sha256"])

    in_order = ended.repartitionByRange("digest", "conv_id").sortWithinPartitions("digest", "conv_id")
    pieces = in_order.mapInArrow(join_ids, "digest binary, first long, ids string")
    together = pieces.repartition("digest").sortWithinPartitions("digest", "first")
    return together.mapInArrow(hash_pieces, "digest binary, ends_sha256 string")


def _crown_nodes(table: pa.Table) -> pa.Table:
    """The nodes of the crown, with the sums of the shards below them added up."""
    digests = _pairs(b"".join(table.column("digest").to_pylist()))
    slots = Slots(digests)
    table = table.take(pa.array(np.argsort(slots.of(digests))))
    column = lambda name: table.column(name).to_numpy().copy()
    conv, depth, size, n_convs = (column(c) for c in ("conv_id", "depth", "size", "n_convs"))
    parent = np.full(len(conv), -1)
    parents = table.column("parent").to_pylist()
    known = np.array([p is not None for p in parents])
    parent[known] = slots.of(_pairs(b"".join(p for p in parents if p is not None)))
    children = column("n_children") + np.bincount(parent[known], minlength=len(conv))
    leaves, saved = column("n_leaves") + (children == 0), column("saved_bytes") + (n_convs - 1) * size
    _sum_up(depth, parent, leaves, saved)
    parent_conv = pa.array(conv[parent], mask=~known)
    arrays = [conv, depth, parent_conv, n_convs, children, leaves, saved, table.column("ends_sha256"), pa.nulls(len(conv), pa.binary())]
    return pa.table(arrays, [c.split()[0] for c in _NODES.split(", ")])


def prefix_trie(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """Every node of the trie over ``conv_id`` and ``turns`` (see ``gather_turns``).

    A node is named by its smallest member and its ``depth``; ``parent_conv_id``
    names its parent.  ``n_convs`` are its members, ``n_children`` and ``n_leaves`` the
    nodes right below it and the childless ones of its subtree.  ``saved_bytes`` is
    what its subtree saves if each node's last text is kept once, and ``ends_sha256``
    the hash of the ids that end here.
    """
    convs = _beginnings(conversations)
    turns = convs.agg(F.sum("n_turns")).first()[0] or 0
    most = max(shard_turns, turns // MAX_SHARDS)
    crown = _crown(convs, most)

    # Where each conversation leaves the crown; all are in it at the root.
    deep = crown.where("depth > 0").select("digest", "depth", F.col("conv_id").alias("above_conv"))
    each = convs.where("n_turns > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("n_turns"))).alias("at"), "digests")
    met = each.select("row", _digest_at(F.col("at")).alias("digest")).join(deep, "digest")
    left = met.groupBy("row").agg(F.max(F.struct("depth", "above_conv")).alias("left"))
    root = crown.where("depth = 0").select(F.col("conv_id").alias("root_conv"))
    root_conv = root.first()
    placed = convs.join(left, "row", "left").select(
        "conv_id",
        "n_turns",
        "digests",
        "sizes",
        F.coalesce("left.depth", F.lit(0)).alias("inside"),
        F.coalesce("left.above_conv", F.lit(root_conv[0] if root_conv else None).cast("long")).alias("above_conv"),
    )
    placed = cut_lineage(placed)

    start = F.col("inside") + 1
    shard = F.pmod(F.xxhash64(_digest_at(start)), F.lit(turns // most + 1))
    rest = lambda c, width: F.substring(c, (start * width + 1).cast("int"), F.octet_length(c)).alias(c)
    parts = placed.where("n_turns > inside").select(
        shard.alias("shard"), "conv_id", start.alias("start"), "above_conv", _digest_at(F.col("inside")).alias("above"), rest("digests", _DIGEST), rest("sizes", 8)
    )
    below = cut_lineage(parts.groupBy("shard").applyInArrow(_shard, _NODES))

    ends = _ends(placed.where("n_turns = inside").select(_digest_at(F.col("inside")).alias("digest"), "conv_id"))
    sums = below.where("above IS NOT NULL").groupBy(F.col("above").alias("digest")).agg(
        F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_bytes").alias("saved_bytes")
    )
    full = crown.join(sums, "digest", "left").join(ends, "digest", "left")
    full = full.fillna(0, ["n_children", "n_leaves", "saved_bytes"]).fillna(NO_ENDS, ["ends_sha256"])
    return below.unionByName(full.groupBy().applyInArrow(_crown_nodes, _NODES)).drop("above")
