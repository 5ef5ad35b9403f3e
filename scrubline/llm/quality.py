"""Text quality by a factorisation machine over hashed words and structure.

Features of a document are its words, hashed to a fixed number of places and
weighted by the root of their share; statistics of its structure; and numeric
metadata.  The machine adds to a linear model a product of low-rank vectors for
every pair of features.  All pairs together cost linear time, since

    sum of <v_i, v_j> x_i x_j over pairs = (|sum v_i x_i|^2 - sum |v_i x_i|^2) / 2.

The model is trained by one task on a bounded sample of labelled documents and
has a fixed size, so it travels with the scoring tasks.

Defined cases: NULL and empty texts are scored by their (zero) features; NULL
metadata counts as 0; texts are read whole; NULL labels are left out; without
both labels in the sample the score is the share of label 1 (0.5 without any).
Other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.llm.word_hashes import hash_words, mix, slices

WORD_PLACES = 1 << 13
RANK = 6
# Labelled documents that the model is fitted on at most.
TRAINING_ROWS = 8_000
EPOCHS, BATCH_ROWS, STEP, DECAY = 12, 64, 0.02, 1e-5

# Kinds of characters whose shares describe a text; continuation bytes are none.
_KINDS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", ".,;:", "!?", "#$%&*|@=<>_{}[]\\/", "\n"]
_KIND = np.full(256, len(_KINDS), np.uint8)
for _i, _chars in enumerate(_KINDS):
    _KIND[list(_chars.encode())] = _i
_KIND[192:], _KIND[128:192] = len(_KINDS) + 1, len(_KINDS) + 2
_ALL_KINDS = len(_KINDS) + 3
STATISTICS = len(_KINDS) + 1 + 6


def features(texts: pa.Array, metadata: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse features of every text: (number per text, places, values)."""
    counts, words = hash_words(texts)
    text = np.repeat(np.arange(len(counts)), counts)
    keys, times = np.unique(text * WORD_PLACES + (words % np.uint64(WORD_PLACES)).astype(np.int64), return_counts=True)
    owner, place = np.divmod(keys, WORD_PLACES)
    value = np.sqrt(times / np.maximum(counts, 1)[owner])

    whole = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(whole.buffers()[1], np.int64)[whole.offset : whole.offset + len(whole) + 1]
    data = np.frombuffer(whole.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    kinds = np.stack([np.bincount(_KIND[data[a:b]], minlength=_ALL_KINDS) for a, b in zip(offsets - offsets[0], offsets[1:] - offsets[0])])
    chars = np.maximum(kinds[:, :-1].sum(axis=1), 1)
    shares = np.sqrt(np.delete(kinds, [len(_KINDS), _ALL_KINDS - 1], axis=1) / chars[:, None])
    # Distinct pairs of words, and the commonest word, show monotone texts.
    pairs = mix(words[1:] * np.uint64(3) + words[:-1]) >> np.uint64(24)
    pairs = np.sort((text[1:].astype(np.uint64) << np.uint64(40)) | pairs)
    pair_owner = (pairs[np.diff(pairs, prepend=~pairs[:1]) != 0] >> np.uint64(40)).astype(np.int64)
    n = np.maximum(counts, 1)
    most = np.zeros(len(counts))
    np.maximum.at(most, owner, times)
    shape = [np.log1p(counts) / 10, chars / n / 20, np.bincount(pair_owner, minlength=len(n)) / n, most / n, np.ones(len(n)), np.log1p(np.maximum(metadata, 0)) / 10]
    dense = np.minimum(np.concatenate([shares, np.stack(shape, axis=1)], axis=1), 4.0)

    owner = np.concatenate([owner, np.repeat(np.arange(len(counts)), STATISTICS)])
    place = np.concatenate([place, np.tile(np.arange(WORD_PLACES, WORD_PLACES + STATISTICS), len(counts))])
    order = np.argsort(owner, kind="stable")
    return np.bincount(owner, minlength=len(counts)), place[order].astype(np.int32), np.concatenate([value, dense.reshape(-1)])[order].astype(np.float32)


@dataclass
class Machine:
    """Weights of the factorisation machine: bias, linear part, low-rank vectors."""

    bias: float
    linear: np.ndarray
    vectors: np.ndarray

    def margins(self, counts: np.ndarray, places: np.ndarray, values: np.ndarray):
        """Score before the logistic function, and the vector sums that training needs."""
        begins = np.cumsum(counts) - counts  # every text has its statistics, so no count is 0
        parts = self.vectors[places] * values[:, None]
        sums = np.add.reduceat(parts, begins)
        pairs = (np.square(sums) - np.add.reduceat(np.square(parts), begins)).sum(axis=1) / 2
        return self.bias + np.add.reduceat(self.linear[places] * values, begins) + pairs, sums, parts

    def scores(self, counts: np.ndarray, places: np.ndarray, values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(counts, places, values)[0], -30, 30)))


def fit(counts: np.ndarray, places: np.ndarray, values: np.ndarray, labels: np.ndarray, seed: int = 1) -> Machine:
    """Train by gradient steps with a step size of each weight's own (AdaGrad)."""
    rng = np.random.default_rng(seed)
    size = WORD_PLACES + STATISTICS
    share = (labels.mean() if len(labels) else 0.5).clip(1e-3, 1 - 1e-3) if len(labels) else 0.5
    model = Machine(float(np.log(share / (1 - share))), np.zeros(size, np.float32), rng.normal(0, 0.05, (size, RANK)).astype(np.float32))
    if len(np.unique(labels)) < 2:
        model.vectors[:] = 0
        return model
    begins = np.cumsum(counts) - counts
    seen_linear, seen_vectors = np.full(size, 1e-6, np.float32), np.full((size, RANK), 1e-6, np.float32)
    for _ in range(EPOCHS):
        order = rng.permutation(len(labels))
        for lo in range(0, len(order), BATCH_ROWS):
            rows = order[lo : lo + BATCH_ROWS]
            n = counts[rows]
            at = np.repeat(begins[rows] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            place, value = places[at], values[at]
            margin, sums, parts = model.margins(n, place, value)
            slope = np.repeat((1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[rows]) / len(rows), n).astype(np.float32)
            touched, where = np.unique(place, return_inverse=True)
            by_place = lambda x: np.bincount(where, x, len(touched)).astype(np.float32)
            pull = slope * value
            g = by_place(pull) + DECAY * model.linear[touched]
            wide = pull[:, None] * (np.repeat(sums, n, axis=0) - parts)
            gv = np.stack([by_place(wide[:, f]) for f in range(RANK)], axis=1) + DECAY * model.vectors[touched]
            seen_linear[touched] += g * g
            seen_vectors[touched] += gv * gv
            model.linear[touched] -= STEP * 5 * g / np.sqrt(seen_linear[touched])
            model.vectors[touched] -= STEP * gv / np.sqrt(seen_vectors[touched])
    return model


def train(docs: DataFrame, labels: DataFrame, metadata: str | None = None, rows: int = TRAINING_ROWS) -> Machine:
    """Fit on at most ``rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1).  Its rows of least hashed
    ``doc_id`` are taken, so the sample is random and the same on every run.
    """
    chosen = labels.where("label IS NOT NULL").select("doc_id", F.col("label").cast("double").alias("_label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    extra = F.coalesce(F.col(metadata).cast("double"), F.lit(0.0)) if metadata else F.lit(0.0)
    sample = docs.select("doc_id", "text", extra.alias("_metadata")).join(F.broadcast(chosen), "doc_id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            counts, places, values = features(batch.column(1), batch.column(2).to_numpy())
            ends = np.cumsum(counts)
            cut = lambda x: pa.array([x[e - n : e].tobytes() for e, n in zip(ends, counts)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(3), cut(places), cut(values)], names=["doc_id", "label", "places", "values"])

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "label", "places"], kind="stable")
        places = np.frombuffer(b"".join(rows["places"]), np.int32)
        model = fit((rows["places"].str.len() // 4).to_numpy(), places, np.frombuffer(b"".join(rows["values"]), np.float32), rows["label"].to_numpy())
        return pd.DataFrame([[model.bias, model.linear.tobytes(), model.vectors.tobytes()]], columns=["bias", "linear", "vectors"])

    table = sample.mapInArrow(extract, "doc_id long, label double, places binary, values binary")
    found = table.groupBy().applyInPandas(learn, "bias double, linear binary, vectors binary").collect()
    if not found:
        return fit(*[np.empty(0, int)] * 3, np.empty(0))
    return Machine(found[0]["bias"], np.frombuffer(found[0]["linear"], np.float32), np.frombuffer(found[0]["vectors"], np.float32).reshape(-1, RANK))


def with_score(docs: DataFrame, model: Machine, metadata: str | None = None, column: str = "score", keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` of ``docs`` (all if not given) and the score, 0 to 1, of every whole text.

    A column that is named like the score is replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != column]
    extra = F.coalesce(F.col(metadata).cast("double"), F.lit(0.0)) if metadata else F.lit(0.0)
    rows = docs.select(F.col("text").alias("_text"), extra.alias("_metadata"), *keep)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            found = model.scores(*features(batch.column(0), batch.column(1).to_numpy())).astype(np.float64)
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(found)], names=[*keep, column])

    from pyspark.sql.types import DoubleType, StructType

    schema = StructType([docs.schema[c] for c in keep]).add(column, DoubleType())
    return rows.mapInArrow(score, schema)
