"""Exact top-k search by inner product, as tiled matrix products.

Vectors are packed into tiles: binary matrices of bounded size.  Tiles of queries
and of the searched set are dealt to a grid, so that every query tile meets every
other tile in one cell.  A task multiplies the tiles of its cell, selects each
query's best rows of every product and keeps a running list.  The lists of the
cells are then merged in levels, a bounded number at a time.

Components become ``floor(scale * x)``, so scores are integers and exact.

Defined cases: vectors that are NULL, empty or hold a NULL or non-finite component
take no part, and neither do rows without an id; vectors of different length are
never compared; a vector is not its own neighbour, and neither is another row
with its id; ties go to the smaller id; with fewer than k candidates all are
returned; a score that needs more than 64 bits stops the search; an empty table
gives an empty result.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.session import cut_lineage

TILE_ROWS = 4096
# The most tiles that a cell of the grid holds of either side, and lists that one merge
# step reads for a query tile.
GROUP_TILES = 16

_TILES = "dims int, tile long, n int, ids binary, vectors binary"
_LISTS = "query_tile long, dims int, part long, queries binary, counts binary, ids binary, scores binary"


def _matrix_bytes(vectors: np.ndarray) -> bytes:
    """Integral values in 4 bytes each where all of them fit, else in 8."""
    return vectors.astype("<i4" if np.abs(vectors).max() < 2**31 else "<f8").tobytes()


def _matrix(data: bytes, rows: int, dims: int) -> np.ndarray:
    return np.frombuffer(data, "<i4" if len(data) == 4 * rows * dims else "<f8").reshape(rows, dims).astype(np.float64)


def _pack(scale: float, tile_rows: int):
    """Arrow batches of (vec_id, embedding) to tiles of scaled integer vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tile = TaskContext.get().partitionId() << 32
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def out(dims: int):
            nonlocal tile
            ids = np.concatenate([x[0] for x in held[dims]])
            vectors = np.concatenate([x[1] for x in held.pop(dims)])
            order = np.argsort(ids, kind="stable")
            for lo in range(0, len(ids), tile_rows):
                part = order[lo : lo + tile_rows]
                row = [dims, tile, len(part), ids[part].tobytes(), _matrix_bytes(vectors[part])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v], t) for v, t in zip(row, (pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary()))],
                    names=["dims", "tile", "n", "ids", "vectors"],
                )
                tile += 1

        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            lists = batch.column(1)
            sizes = np.diff(lists.offsets.to_numpy())
            flat = lists.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
            known = lists.is_valid().to_numpy(zero_copy_only=False)
            sizes = np.where(known, sizes, 0)
            ends = np.cumsum(sizes)
            for dims in np.unique(sizes[sizes > 0]):
                rows = np.flatnonzero(sizes == dims)
                with np.errstate(all="ignore"):
                    scaled = np.floor(flat[(ends[rows] - dims)[:, None] + np.arange(dims)] * scale)
                finite = np.isfinite(scaled).all(axis=1)
                if finite.any():
                    held.setdefault(int(dims), []).append((ids[rows][finite], scaled[finite]))
                    if sum(len(x[0]) for x in held[int(dims)]) >= tile_rows:
                        yield from out(int(dims))
        for dims in list(held):
            yield from out(dims)

    return run


def _products(queries: np.ndarray, rows: np.ndarray, barred: np.ndarray) -> np.ndarray:
    """Exact integer inner products, in floating point where that is exact; any value where ``barred``."""
    bounds = np.abs(queries).max(initial=0) * np.abs(rows).max(axis=1, initial=0) * queries.shape[1]
    large = bounds >= 2**53
    if not large.any():
        return (queries @ rows.T).astype(np.int64)
    out = np.empty((len(queries), len(rows)), np.int64)
    out[:, ~large] = (queries @ rows[~large].T).astype(np.int64)
    whole = lambda m: np.array([[int(x) for x in row] for row in m], object).reshape(m.shape)
    exact = np.where(barred[:, large], 0, whole(queries) @ whole(rows[large]).T)
    if max(abs(exact.min()), abs(exact.max())) >= 2**63:
        raise OverflowError("an inner product needs more than 64 bits; choose a smaller scale")
    out[:, large] = exact.astype(np.int64)
    return out


def _best(scores: np.ndarray, ids: np.ndarray, barred: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best columns of every row as (counts, ids, scores); ``ids`` ascend along a row."""
    scores = np.where(barred, np.iinfo(np.int64).min, scores)
    n = scores.shape[1]
    if n > k:
        least = np.partition(scores, n - k, axis=1)[:, n - k : n - k + 1]
        above = scores > least
        # Equal to the least score that gets in: the first ones, as ids ascend.
        level = scores == least
        keep = above | (level & (np.cumsum(level, axis=1) <= k - above.sum(axis=1, keepdims=True)))
    else:
        keep = np.ones_like(barred)
    keep &= ~barred
    rows, columns = np.nonzero(keep)
    return keep.sum(axis=1), ids[rows, columns] if ids.ndim == 2 else ids[columns], scores[rows, columns]


def _merge(parts: list[tuple], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join several (counts, ids, scores) of the same queries into their k best."""
    query = np.concatenate([np.repeat(np.arange(len(c)), c) for c, _, _ in parts])
    ids, scores = (np.concatenate([p[i] for p in parts]) for i in (1, 2))
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    counts = np.bincount(query, minlength=len(parts[0][0]))
    place = np.arange(len(query)) - np.repeat(np.cumsum(counts) - counts, counts)
    keep = place < k
    return np.minimum(counts, k), ids[keep], scores[keep]


def _list_row(query_tile: int, dims: int, part: int, queries: bytes, best: tuple) -> tuple:
    counts, ids, scores = best
    return query_tile, dims, part, queries, counts.astype("<i4").tobytes(), ids.astype("<i8").tobytes(), scores.astype("<i8").tobytes()


def _list_rows(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[c.split()[0] for c in _LISTS.split(", ")])


def _lists(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.frombuffer(row.counts, "<i4"), np.frombuffer(row.ids, "<i8"), np.frombuffer(row.scores, "<i8")


def _search(k: int):
    def run(key: tuple, tiles: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        dims, part, _ = key
        found = []
        for q in asked.itertuples():
            ids, best = np.frombuffer(q.ids, np.int64), None
            queries = _matrix(q.vectors, q.n, dims)
            for x in tiles.itertuples():
                others = np.frombuffer(x.ids, np.int64)
                own = ids[:, None] == others[None, :]
                here = _best(_products(queries, _matrix(x.vectors, x.n, dims), own), others, own, k)
                best = here if best is None else _merge([best, here], k)
            if best is not None:
                found.append(_list_row(q.tile, dims, part, q.ids, best))
        return _list_rows(found)

    return run


def _merge_groups(k: int):
    def run(key: tuple, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = None
        for frame in frames:
            for x in frame.itertuples():
                best = _lists(x) if best is None else _merge([best, _lists(x)], k)
                queries = x.queries
        yield _list_rows([_list_row(*key, queries, best)])

    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: float = 64.0, tile_rows: int = TILE_ROWS) -> DataFrame:
    """The ``k`` rows of ``vectors`` of highest inner product with every query.

    Both tables hold ``vec_id`` and ``embedding``.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``.
    """

    def pack(df: DataFrame) -> DataFrame:
        rows = df.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
        return rows.mapInArrow(_pack(scale, tile_rows), _TILES)

    # Few full tiles are cheaper to pair than many small ones: rows of one task's
    # partitions are packed together, so the tiles are written once and reread.
    tiles = cut_lineage(pack(vectors))
    asked = cut_lineage(pack(queries.repartition(max(1, -(-queries.count() // tile_rows)))))
    n_tiles, n_asked = tiles.count(), asked.count()
    # Enough cells for all cores, and beyond that as few as bounded cells allow.
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    groups = max(1, -(-n_tiles // GROUP_TILES), min(n_tiles, 2 * cores))
    query_groups = max(1, -(-n_asked // GROUP_TILES))
    cell = ["dims", "part", "query_part"]

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Every tile in one row or column of the grid, once in each of its cells."""
        all_others = F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)).cast("array<long>"))
        placed = df.withColumn(own, F.pmod(F.xxhash64("tile"), F.lit(n_own))).withColumn(other, all_others)
        return placed.repartition(groups * query_groups, *cell).groupBy(*cell)

    searched = dealt(tiles, "part", groups, "query_part", query_groups)
    lists = searched.cogroup(dealt(asked, "query_part", query_groups, "part", groups)).applyInPandas(_search(k), _LISTS)
    while groups > 1:
        groups = -(-groups // GROUP_TILES)
        lists = lists.withColumn("part", F.pmod("part", F.lit(groups))).groupBy("query_tile", "dims", "part").applyInPandas(_merge_groups(k), _LISTS)
    return lists.mapInPandas(_ranked, "query_id long, rank int, vec_id long, score long")


def _ranked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for x in frame.itertuples():
            counts, ids, scores = _merge([_lists(x)], 1 << 30)
            rank = np.arange(len(ids)) - np.repeat(np.cumsum(counts) - counts, counts) + 1
            yield pd.DataFrame(
                {"query_id": np.repeat(np.frombuffer(x.queries, np.int64), counts), "rank": rank.astype(np.int32), "vec_id": ids, "score": scores}
            )
