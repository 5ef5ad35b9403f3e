"""Bit-packed token files: round trips at every width and against the tokenizer."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from scrubline.llm.token_files import TokenFile, _WordIds, pack, read_token_files, unpack, write_token_files


@pytest.mark.parametrize("width", [1, 3, 15, 16, 17, 31, 32])
@pytest.mark.parametrize("n", [0, 1, 63, 64, 1000])
def test_pack_round_trip(width, n):
    ids = np.random.default_rng(width).integers(0, 1 << width, n, dtype=np.uint64)
    data = pack(ids, width)
    assert len(data) == -(-n // 64) * 8 * width
    assert unpack(data, width, n).tolist() == ids.tolist()


@pytest.mark.parametrize("name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_documents_round_trip(spark, name, by_word):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    texts = {
        7: "Hello world,\nit's 12.5\t x　y \r\n",
        3: None,
        4: "",
        9: "the quick brown fox " * 500,
        12: "x" * 3000,
        13: "THE, the the. The's don't! DON'T a1b2,. '' '. ''s Über-alles, ÉTÉ!! <|endoftext|>, x<|startoftext|>. <|ENDOFTEXT|>a ſ µ ß ẞ",
        -5: "İstanbul ΟΔΟΣ <|endoftext|> é ́a",
    }
    df = spark.createDataFrame([(i, t, "ids", 0) for i, t in texts.items()], "doc_id long, text string, ids string, start int")
    files = write_token_files(df.repartition(3), path, 1, by_word=by_word, block_ids=128)
    start = 0
    got = sorted(read_token_files(files).collect())
    assert [r["doc_id"] for r in got] == sorted(texts)
    for r in got:
        ids = [*tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, 1]
        assert (r["start"], r["n_tokens"]) == (start, len(ids))
        assert zlib.crc32(r["ids"]) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    listed = max(files.collect(), key=lambda f: f["n_ids"])
    whole = TokenFile(listed["path"]).ids(0, listed["n_ids"])
    assert TokenFile(listed["path"]).ids(130, 300).tolist() == whole[130:300].tolist()


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert read_token_files(write_token_files(empty, path, 1)).collect() == []


def test_documents_without_an_id_come_first(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    df = spark.createDataFrame([(2, "b"), (None, "a"), (-7, None), (None, None)], "doc_id long, text string")
    got = sorted(read_token_files(write_token_files(df, path, 1)).collect(), key=lambda r: r["start"])
    assert [(r["doc_id"], r["n_tokens"]) for r in got] == [(None, 1), (None, 2), (-7, 1), (2, 2)]


def test_words_in_use_are_encoded_once():
    words = _WordIds(Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    texts = ["hello", "Hello,", "été", "Straße", "ŏƀ"]
    ids = {w: np.array(words.tokenizer.encode(w, add_special_tokens=False).ids, "<u4").tobytes() for w in texts}
    assert {w: words[w] for w in texts} == ids
    words.start_anew()
    words.model = words.tokenizer = None  # what is known needs neither
    assert {w: words[w] for w in texts} == ids
