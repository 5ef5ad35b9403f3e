"""Near duplicates by word shingles: an exact Jaccard join with signature trees.

1. Every text becomes its set of hashed shingles.  Spark deals the shingles to
   buckets, and each bucket counts in how many texts its shingles occur.
2. A text whose shared shingles are fewer than the similarity needs has no
   partner.  The others order their shared shingles from rare to common; two
   similar texts must have one in common among the first few (the prefix).
3. Texts that share a prefix shingle meet in the block of the least text that
   has it.  In a block, a signature tree finds the links: its nodes hold the
   OR-combined bitmaps and the size range of the texts below, and two nodes are
   compared further only if the largest possible overlap suffices and they are
   not yet connected.  Remaining pairs are compared shingle by shingle.
4. Links of all blocks are joined into components.

A block that is too large for a task is split.  Its first text goes into every
part and links nearly all copies; only texts that stay apart from it are then
compared with all parts, so a large group of copies costs linear work.

Shingles are compared by 64-bit hashes of which 32 bits and the bucket are kept
(some 40 bits in a small run, more with more partitions).

Defined cases: texts without words have no shingles and no partner; texts with
fewer words than a shingle have their whole sequence as one; equal texts are
linked; rows that share an id must share their text; documents without an id are
counted but belong to no group (their ``component_id`` is NULL); an empty table gives
an empty result.  Columns besides ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.llm.components import components
from scrubline.llm.word_hashes import hash_words, mix, shingles, slices
from scrubline.session import cut_lineage

SHINGLE_WORDS = 5
# Least similarity as a fraction: 100 * intersection >= 75 * union.
NEAR = (75, 100)
# Shingles that a task gathers before it deals them out, and that one part of a block holds.
CHUNK_SHINGLES, PART_SHINGLES = 1 << 21, 1 << 22
# Shingles of a bucket on average, at most; a task holds one bucket at a time.
BUCKET_SHINGLES = 1 << 23
LEAF = 8

_DEALT = "bucket int, texts binary, sizes binary, owners binary, shingles binary"


def _min_overlap(total: np.ndarray | int, near: tuple[int, int]) -> np.ndarray | int:
    """Shingles that two sets of ``total`` shingles together must share."""
    return -(-near[0] * total // (near[0] + near[1]))


def _own_overlap(size: np.ndarray, near: tuple[int, int]) -> np.ndarray:
    """Shingles that a set must share with any partner."""
    return -(-near[0] * size // near[1])


def _set_keys(counts: np.ndarray, found: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """One value for each set, equal for equal sets; empty sets get their own."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(found), dtype=np.uint64)])
    ends = np.cumsum(counts)
    keys = mix(sums[ends] - sums[ends - counts] + counts.astype(np.uint64))
    return np.where(counts > 0, keys, mix(ids.view(np.uint64))).view(np.int64)


def _text_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in slices(batches, 1):
        counts, found = shingles(*hash_words(batch.column(1)), SHINGLE_WORDS)
        ids = batch.column(0).to_numpy()
        yield ids, counts, found, _set_keys(counts, found, ids)


def text_sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``set_key``, which equal sets share, of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, counts, _, keys in _text_sets(batches):
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts), pa.array(keys)], names=["doc_id", "n_shingles", "set_key"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_key long")


def _deal(texts: np.ndarray, sizes: np.ndarray, counts: np.ndarray, bucket: np.ndarray, found: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for every bucket: its shingles and the texts that have them."""
    order = np.argsort(bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable")
    bucket, found = bucket[order], found[order].astype("<u4")
    owner = np.repeat(np.arange(len(texts)), counts)[order]
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)) if len(bucket) else []
    rows = []
    for lo, hi in zip(cuts, cuts[1:]):
        new = np.diff(owner[lo:hi], prepend=-1) != 0
        own = owner[lo:hi][new]
        number = (np.cumsum(new) - 1).astype("<u4" if len(own) > 65535 else "<u2")
        rows.append((int(bucket[lo]), texts[own].tobytes(), sizes[own].astype("<u4").tobytes(), number.tobytes(), found[lo:hi].tobytes()))
    if rows:
        kinds = (pa.int32(), *[pa.binary()] * 4)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=[c.split()[0] for c in _DEALT.split(", ")])


def _gather(frames: Iterator[pd.DataFrame]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, its size, and shingle for all that was dealt to a bucket, by shingle and text."""
    texts, sizes, found = [], [], []
    for frame in frames:
        for x in frame.itertuples():
            own = np.frombuffer(x.texts, np.int64)
            number = np.frombuffer(x.owners, "<u4" if len(own) > 65535 else "<u2")
            texts.append(own[number])
            sizes.append(np.frombuffer(x.sizes, "<u4")[number])
            found.append(np.frombuffer(x.shingles, "<u4"))
    texts, sizes, found = map(np.concatenate, (texts, sizes, found))
    order = np.lexsort((texts, found))
    texts, sizes, found = texts[order], sizes[order], found[order]
    once = np.ones(len(texts), bool)
    once[1:] = (texts[1:] != texts[:-1]) | (found[1:] != found[:-1])
    return texts[once], sizes[once], found[once]


def _runs(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the runs of equal values."""
    starts = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
    return starts, np.diff(np.append(starts, len(found)))


def shared_shingles(docs: DataFrame, buckets: int, near: tuple[int, int] = NEAR) -> DataFrame:
    """Texts that share enough shingles with others to have a partner.

    Returns ``text``, ``size`` (all its shingles), ``prefix`` (how many of the
    shared ones must be looked up) and ``shared``, from rare to common.  Of equal
    sets in one partition only the first is listed.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n, seen = [], 0, set()
        out = lambda: _deal(*(np.concatenate(c) for c in zip(*held)))
        for ids, counts, found, keys in _text_sets(batches):
            new = np.array([not (k in seen or seen.add(k)) for k in keys.tolist()], bool) & (counts > 0)
            found = found[np.repeat(new, counts)]
            counts = counts[new]
            held.append((ids[new], counts, counts, ((found >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64), found & np.uint64(0xFFFFFFFF)))
            n += len(found)
            if n >= CHUNK_SHINGLES:
                yield from out()
                held, n = [], 0
        if held:
            yield from out()

    def count(key: tuple[Any, ...], frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts, sizes, found = _gather(frames)
        _, times = _runs(found)
        times = np.repeat(times, times)
        keep = times > 1
        texts, sizes, found, times = texts[keep], sizes[keep], found[keep], np.minimum(times[keep], 255).astype(np.uint8)
        home = mix(texts.view(np.uint64)) % np.uint64(max(1, buckets // 4))  # what is shared is a fraction of all
        order = np.lexsort((texts, home))
        starts, lengths = _runs(home[order]) if len(home) else ([], [])
        rows = []
        for lo, n in zip(starts, lengths):
            at = order[lo : lo + n]
            begin, each = _runs(texts[at])
            rows.append((int(home[at[0]]), key[0], texts[at][begin].tobytes(), sizes[at][begin].tobytes(), each.astype("<u4").tobytes(), found[at].tobytes(), times[at].tobytes()))
        yield pd.DataFrame(rows, columns=["home", "bucket", "texts", "sizes", "counts", "shingles", "times"])

    def collect(key: tuple[Any, ...], frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = []
        for frame in frames:
            for x in frame.itertuples():
                each = np.frombuffer(x.counts, "<u4")
                found = np.frombuffer(x.shingles, "<u4").astype(np.uint64) | (np.uint64(x.bucket) << np.uint64(32))
                parts.append((np.repeat(np.frombuffer(x.texts, np.int64), each), np.repeat(np.frombuffer(x.sizes, "<u4"), each), found, np.frombuffer(x.times, np.uint8)))
        texts, sizes, found, times = (np.concatenate(c) for c in zip(*parts))
        order = np.lexsort((found, times, texts))
        texts, sizes, found = texts[order], sizes[order].astype(np.int64), found[order]
        starts, lengths = _runs(texts)
        least = _own_overlap(sizes[starts], near)
        fit = lengths >= least
        rows = [
            (texts[lo], size, n - need + 1, found[lo : lo + n].tobytes())
            for lo, n, size, need in zip(starts[fit], lengths[fit], sizes[starts][fit], least[fit])
        ]
        yield pd.DataFrame(rows, columns=["text", "size", "prefix", "shared"])

    dealt = docs.select("doc_id", "text").mapInArrow(deal, _DEALT)
    counted = dealt.groupBy("bucket").applyInPandas(count, "home int, bucket int, texts binary, sizes binary, counts binary, shingles binary, times binary")
    return counted.groupBy("home").applyInPandas(collect, "text long, size long, prefix long, shared binary")


def blocks(sets: DataFrame, buckets: int) -> DataFrame:
    """``text`` and ``block``: texts that share a prefix shingle have a block in common.

    Every bucket names a text's blocks once, so ``buckets`` should be few.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2):
            texts, prefix = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            found = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64)[:n] for x, n in zip(batch.column(2), prefix)])
            # Old bucket and value are mixed into the 32 bits that tell shingles apart.
            value = (found + (found >> np.uint64(32)) * np.uint64(0x9E3779B1)) & np.uint64(0xFFFFFFFF)
            yield from _deal(texts, prefix, prefix, (found % np.uint64(buckets)).astype(np.int64), value)

    def meet(key: tuple[Any, ...], frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts, _, found = _gather(frames)
        starts, times = _runs(found)
        pairs = np.stack([texts, np.repeat(texts[starts], times)], axis=1)[np.repeat(times, times) > 1]
        yield pd.DataFrame(pairs, columns=["text", "block"]).drop_duplicates()

    return sets.select("text", "prefix", "shared").mapInArrow(deal, _DEALT).groupBy("bucket").applyInPandas(meet, "text long, block long").distinct()


class SignatureTree:
    """Sets in a tree whose nodes hold OR-combined bitmaps and size ranges."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        typical = int(np.median([len(s) for s in sets]))
        self.bits = 1 << min(16, max(8, (4 * typical).bit_length()))
        maps = np.zeros((len(sets), self.bits), bool)
        for row, s in zip(maps, sets):
            row[(mix(s) % np.uint64(self.bits)).astype(np.int64)] = True
        signature = np.packbits(maps, axis=1).view(np.uint64)
        # Shingles of a set beyond its number of bits may hide in any overlap.
        hidden = np.array([len(s) for s in sets]) - np.bitwise_count(signature).sum(axis=1, dtype=np.int64)
        self.levels = [(signature, sizes, sizes, hidden)]
        while len(self.levels[-1][0]) > LEAF:
            signature, low, high, hidden = self.levels[-1]
            at = np.arange(0, len(signature), LEAF)
            self.levels.append((np.bitwise_or.reduceat(signature, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(hidden, at)))

    def candidates(self, group: np.ndarray, near: tuple[int, int]) -> np.ndarray:
        """Pairs of sets that may be near and are in different groups (numbers from 0)."""
        groups = [(group, group)]
        for level in self.levels[1:]:
            at = np.arange(0, len(groups[-1][0]), LEAF)
            groups.append((np.minimum.reduceat(groups[-1][0], at), np.maximum.reduceat(groups[-1][1], at)))
        top = len(self.levels[-1][0])
        pairs = np.stack(np.triu_indices(top), axis=1)
        for depth in range(len(self.levels) - 1, -1, -1):
            pairs = pairs[self._may_link(pairs, self.levels[depth], groups[depth], near)]
            if depth:
                below = len(self.levels[depth - 1][0])
                left = (pairs[:, :1] * LEAF + np.repeat(np.arange(LEAF), LEAF)).reshape(-1)
                right = (pairs[:, 1:] * LEAF + np.tile(np.arange(LEAF), LEAF)).reshape(-1)
                pairs = np.stack([left, right], axis=1)[(left <= right) & (right < below)]
        return pairs

    def _may_link(self, pairs: np.ndarray, level: tuple, group: tuple, near: tuple[int, int]) -> np.ndarray:
        signature, low, high, hidden = level
        keep = np.zeros(len(pairs), bool)
        step = max(1, (1 << 22) // signature.shape[1])
        for lo in range(0, len(pairs), step):
            a, b = pairs[lo : lo + step].T
            one = (group[0][a] == group[1][a]) & (group[0][b] == group[1][b]) & (group[0][a] == group[0][b])
            sized = (high[a] * near[1] >= low[b] * near[0]) & (high[b] * near[1] >= low[a] * near[0])
            fit = ~one & sized
            a, b = a[fit], b[fit]
            most = np.bitwise_count(signature[a] & signature[b]).sum(axis=1, dtype=np.int64) + np.minimum(hidden[a], hidden[b])
            fit[fit] = most >= _min_overlap(low[a] + low[b], near)
            keep[lo : lo + step] = fit
        return keep


def link_sets(sets: list[np.ndarray], sizes: np.ndarray, near: tuple[int, int] = NEAR) -> np.ndarray:
    """For every set the number of the first set it is connected with by near pairs."""
    order = sorted(range(len(sets)), key=lambda i: (sets[i][0], len(sets[i])))  # near sets often stand together
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    def join(i: int, j: int) -> None:
        a, b = find(i), find(j)
        if a != b:
            both = sizes[i] + sizes[j]
            merged = np.sort(np.concatenate([sets[i], sets[j]]), kind="stable")
            if np.count_nonzero(merged[1:] == merged[:-1]) >= _min_overlap(both, near):
                root[max(a, b)] = min(a, b)

    # Chains of neighbours connect most copies, so that the tree can skip their pairs.
    for i, j in zip(order, order[1:]):
        join(i, j)
    tree = SignatureTree([sets[i] for i in order], sizes[order])
    for a, b in tree.candidates(np.array([find(i) for i in order]), near).tolist():
        join(order[a], order[b])
    return np.array([find(i) for i in range(len(sets))])


def _link(near: tuple[int, int]):
    def run(key: tuple[Any, ...], frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(frames)).drop_duplicates("text").sort_values("text")
        texts = rows["text"].to_numpy()
        root = link_sets([np.sort(np.frombuffer(s, np.uint64)) for s in rows["shared"]], rows["size"].to_numpy(), near)
        yield pd.DataFrame({"block": key[0], "text": texts, "root": texts[root]})

    return run


def near_links(sets: DataFrame, members: DataFrame, near: tuple[int, int] = NEAR, part_shingles: int = PART_SHINGLES) -> DataFrame:
    """Links ``a``, ``b`` that connect all near texts, found block by block."""
    schema = "block long, text long, root long"
    weights = members.join(sets.select("text", (F.octet_length("shared") / 8).alias("n")), "text").groupBy("block")
    parts = cut_lineage(weights.agg(F.ceil(F.sum("n") / part_shingles).cast("int").alias("parts")))
    large = parts.where("parts > 1")
    dealt = members.join(parts, "block")
    # The text that gives a block its name goes to all parts of it.
    everywhere = F.sequence(F.lit(0), F.col("parts") - 1)
    own = F.array(F.pmod(F.xxhash64("text"), F.col("parts")).cast("int"))
    dealt = dealt.withColumn("part", F.explode(F.when(F.col("text") == F.col("block"), everywhere).otherwise(own)))
    linked = cut_lineage(dealt.join(sets, "text").select("block", "part", "text", "size", "shared").groupBy("block", "part").applyInPandas(_link(near), schema))
    links = linked.select(F.col("text").alias("a"), F.col("root").alias("b"))
    if large.isEmpty():
        return links
    # In a split block, texts that are not connected with its first text meet all parts.
    apart = linked.where("root <> block").join(large, "block").select("block", "text", "parts")
    packed = apart.withColumn("pack", F.pmod(F.xxhash64("text", F.lit(1)), F.col("parts")).cast("int"))
    packs = packed.select("block", "pack").distinct()
    every = dealt.join(large.select("block"), "block", "left_semi").join(packs, "block").select("block", "part", "pack", "text")
    guests = packed.withColumn("part", F.explode(everywhere)).select("block", "part", "pack", "text")
    met = every.union(guests).join(sets, "text").groupBy("block", "part", "pack").applyInPandas(_link(near), schema)
    return links.union(met.select(F.col("text").alias("a"), F.col("root").alias("b")))


def near_duplicate_groups(docs: DataFrame, near: tuple[int, int] = NEAR, part_shingles: int = PART_SHINGLES) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the least ``doc_id`` it is connected with."""
    every = docs.select(F.col("doc_id").cast("long"), "text")
    docs, nameless = every.where("doc_id IS NOT NULL"), every.where("doc_id IS NULL")
    known = cut_lineage(text_sets(docs))
    found = known.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-found // BUCKET_SHINGLES))
    sets = cut_lineage(shared_shingles(docs, buckets, near))
    links = near_links(sets, cut_lineage(blocks(sets, max(1, buckets // 12))), near, part_shingles)
    # Equal sets are one class, named by its least document.
    classes = cut_lineage(known.groupBy("set_key").agg(F.min("doc_id").alias("first")))
    equal = known.join(classes, "set_key").where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    roots = components(links.union(equal))
    grouped = known.join(roots, known["doc_id"] == roots["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
    )
    none = F.lit(None).cast("long")
    counted = text_sets(nameless.select(F.lit(0).cast("long").alias("doc_id"), "text"))
    return grouped.union(counted.select(none, "n_shingles", none))
