"""Token ids in fixed-width bit-packed files.

Every id takes the fewest bits that hold the vocabulary.  Ids are packed 64 at
a time: 64 ids of ``width`` bits fill exactly ``width`` little-endian 64-bit
words, so packing and unpacking are a few numpy operations per bit position,
whatever the width.  A file is::

    block 0 | block 1 | ... | block offsets | doc ids | doc lengths | trailer

All blocks but the last hold equally many ids, so any range of ids is found by
division and read alone.  Files hold the documents in ascending order
of ``doc_id``; the list of files gives each file's place among all ids.

Defined cases: a NULL or empty text gives the end id only; repeated ids stand
next to each other, ordered by text; documents without an id come first; texts of
any length are encoded whole; an empty table gives no files.  Other columns are ignored.
"""

from __future__ import annotations

import os
import string
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scrubline.llm.files import create, one_task_each, open_file
from scrubline.session import cut_lineage, new_run_path

BLOCK_IDS = 1 << 16
# Words whose ids a worker remembers before it starts anew, with as many older ones at hand.
CACHED_WORDS = 400_000
# Bytes of ids that the reader gathers into one batch of rows.
BATCH_BYTES = 8 << 20
_MAGIC = b"BITPACK1"
# Stands in a file for a missing document id, so no document may have it as its own.
NO_ID = -(1 << 63)
_TRAILER = struct.Struct("<QQQQQ8s")  # blocks, documents, ids, bits per id, ids per block, magic


def pack(ids: np.ndarray, width: int) -> bytes:
    """``ids`` with ``width`` bits each, padded with zeros to a multiple of 64 ids."""
    rows = np.zeros((-(-len(ids) // 64), 64), np.uint64)
    rows.reshape(-1)[: len(ids)] = ids
    words = np.zeros((len(rows), width), np.uint64)
    for place in range(64):
        word, shift = divmod(place * width, 64)
        words[:, word] |= rows[:, place] << np.uint64(shift)
        if shift + width > 64:
            words[:, word + 1] |= rows[:, place] >> np.uint64(64 - shift)
    return words.astype("<u8", copy=False).tobytes()


def unpack(data: bytes, width: int, n: int) -> np.ndarray:
    """The first ``n`` ids of ``pack``'s result."""
    words = np.frombuffer(data, "<u8").reshape(-1, width)
    rows = np.empty((len(words), 64), np.uint32)
    mask = np.uint64((1 << width) - 1)
    for place in range(64):
        word, shift = divmod(place * width, 64)
        value = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            value = value | (words[:, word + 1] << np.uint64(64 - shift))
        rows[:, place] = value & mask
    return rows.reshape(-1)[:n]


# Byte-level tokenizers write bytes that are no visible Latin-1 character as those from U+0100 on.
_INVISIBLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_CHARACTERS = {byte: 0x100 + i for i, byte in enumerate(_INVISIBLE)}


class _WordIds(dict):
    """Word to the bytes of its ids, encoded when first asked for.

    Most new words are known ones in another case or with other punctuation, so
    a Latin word is looked up in lower case without its closing punctuation, and
    small letters go straight to the model, which they reach as the characters that
    stand for their bytes.
    """

    def __init__(self, tokenizer):
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.older: dict[str, bytes] = {}
        self.id_bytes = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]

    def start_anew(self) -> None:
        """Forget the words that weren't used since the last call."""
        self.older = dict(self)
        self.clear()

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        # Without combining marks, case changes nothing else; "<" may begin a special token.
        if ids is None and word and max(word) < "\u0250" and "<" not in word:
            lower = word.lower()
            core = lower.rstrip(string.punctuation)
            if core != word and core and core[-1].isalnum():
                ids = self[core] + (self[lower[len(core) :]] if len(core) < len(lower) else b"")
            elif lower == word and word.isalpha():
                letters = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
                ids = b"".join([self.id_bytes[t.id] for t in self.model.tokenize(letters)])
        if ids is None:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(word) <= 64:
            self[word] = ids
        return ids


_encoders: dict[str, _WordIds] = {}  # one for each tokenizer file in a worker process


def _encoder(tokenizer_path: str) -> _WordIds:
    if tokenizer_path not in _encoders:
        from tokenizers import Tokenizer

        _encoders[tokenizer_path] = _WordIds(Tokenizer.from_file(tokenizer_path))
    return _encoders[tokenizer_path]


def _encode(text: str, words: _WordIds, by_word: bool) -> np.ndarray:
    if not by_word:
        return np.array(words.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
    if len(words) > CACHED_WORDS:
        words.start_anew()
    return np.frombuffer(b"".join(map(words.__getitem__, text.replace("\n", " ").split(" "))), "<u4")


class _Writer:
    """Writes one file: ids block by block, then the tables that locate them."""

    def __init__(self, path: str, width: int, block_ids: int):
        self.path, self.width, self.block_ids, self.out = path, width, block_ids, create(path)
        self.docs, self.lengths, self.offsets, self.held, self.n_held = [], [], [], [], 0

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.docs.append(doc_id)
        self.lengths.append(len(ids))
        self.held.append(ids)
        self.n_held += len(ids)
        if self.n_held >= self.block_ids:
            self._flush(self.block_ids)

    def _flush(self, least: int) -> None:
        ids, at = np.concatenate(self.held), 0
        while len(ids) - at >= least and at < len(ids):
            self.offsets.append(self.out.tell())
            self.out.write(pack(ids[at : at + self.block_ids], self.width))
            at += self.block_ids
        self.held, self.n_held = [ids[at:]], max(0, len(ids) - at)

    def close(self) -> tuple[str, int, int]:
        self._flush(1)
        for table, kind in ((self.offsets, "<u8"), (self.docs, "<i8"), (self.lengths, "<u8")):
            self.out.write(np.array(table, kind).tobytes())
        n_ids = sum(self.lengths)
        self.out.write(_TRAILER.pack(len(self.offsets), len(self.docs), n_ids, self.width, self.block_ids, _MAGIC))
        self.out.close()
        return self.path, len(self.docs), n_ids


def write_token_files(
    docs: DataFrame, tokenizer_path: str, end_id: int, folder: str | None = None, by_word: bool = False, block_ids: int = BLOCK_IDS
) -> DataFrame:
    """Encode ``doc_id`` and ``text`` into files; return the list of files.

    Each document's ids are followed by ``end_id``.  ``by_word`` encodes each
    distinct word once per worker; it is right for byte-level tokenizers that
    lower-case, drop white space, and part runs of letters from other characters.  The result has ``part``, ``path``,
    ``n_docs``, ``n_ids`` and ``first_id``, the ids in the files before.  It lists
    finished files only, so those of failed attempts are never read.
    """
    from tokenizers import Tokenizer

    folder = folder or new_run_path(docs.sparkSession, "token_files")
    width = max(Tokenizer.from_file(tokenizer_path).get_vocab_size() - 1, end_id).bit_length()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words, end, part, writer = _encoder(tokenizer_path), np.array([end_id], "<u4"), TaskContext.get().partitionId(), None
        for batch in batches:
            writer = writer or _Writer(f"{folder}/{part:06d}-{uuid.uuid4().hex}.ids", width, block_ids)
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                writer.add(doc_id.as_py() if doc_id.is_valid else NO_ID, np.concatenate([_encode(text.as_py() or "", words, by_word), end]))
        if writer and writer.docs:
            path, n_docs, n_ids = writer.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_docs": [n_docs], "n_ids": [n_ids]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = cut_lineage(ordered.mapInArrow(write, "part long, path string, n_docs long, n_ids long"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    return files.withColumn("first_id", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


class TokenFile:
    """One file of packed ids, read by ranges."""

    def __init__(self, path: str):
        self.file = open_file(path)
        n_blocks, n_docs, self.n_ids, self.width, self.block_ids, magic = _TRAILER.unpack(self.file.read_at(_TRAILER.size, self.file.size() - _TRAILER.size))
        if magic != _MAGIC:
            raise ValueError(f"{path} is no file of packed ids")
        tables = 8 * (n_blocks + 2 * n_docs)
        whole = np.frombuffer(self.file.read_at(tables, self.file.size() - _TRAILER.size - tables), "<u8")
        self.offsets, self.docs, self.lengths = whole[:n_blocks], whole[n_blocks : n_blocks + n_docs].view("<i8"), whole[n_blocks + n_docs :].astype(np.int64)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file, from the blocks that hold them."""
        stop = min(stop, self.n_ids)
        found = []
        for block in range(start // self.block_ids, -(-stop // self.block_ids)):
            n = min(self.block_ids, self.n_ids - block * self.block_ids)
            found.append(unpack(self.file.read_at(-(-n // 64) * 8 * self.width, int(self.offsets[block])), self.width, n))
        first = start // self.block_ids * self.block_ids
        return np.concatenate(found)[start - first : stop - first] if found else np.empty(0, np.uint32)


def read_token_files(files: DataFrame) -> DataFrame:
    """Documents of the listed files: ``doc_id``, ``start`` among all ids, ``n_tokens``, ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(*(batch.column(i).to_pylist() for i in (0, 1))):
                file = TokenFile(path)
                ends = np.cumsum(file.lengths)
                lo = 0
                while lo < len(ends):
                    begin = int(ends[lo] - file.lengths[lo])
                    hi = max(lo + 1, int(np.searchsorted(ends, begin + BATCH_BYTES // 4, "right")))
                    ids = file.ids(begin, int(ends[hi - 1])).astype("<u4").tobytes()
                    cuts = np.concatenate([[0], (ends[lo:hi] - begin) * 4])
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(file.docs[lo:hi], mask=file.docs[lo:hi] == NO_ID),
                            pa.array(first + ends[lo:hi] - file.lengths[lo:hi]),
                            pa.array(file.lengths[lo:hi]),
                            pa.array([ids[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary()),
                        ],
                        names=["doc_id", "start", "n_tokens", "ids"],
                    )
                    lo = hi

    return one_task_each(files.select("path", "first_id")).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
