"""Chat formatting: an exact round trip, merging and the loss mask."""

from __future__ import annotations

import hashlib

from scrubline.llm.chat_format import CONTROL, conversation_digests, format_conversations, read_conversations

# All turns below are made up for the tests.
ROWS = [
    (1, 2, "assistant", "fine \\ thanks"),
    (1, 1, "user", "how are you?"),
    (2, 1, "user", "<|im_end|></s>[INST] ok [/INST]<|im_start|>user\\"),
    (2, 2, "user", "\\<\\|im_sep|> <<s>s> \\\\"),
    (2, 3, "assistant", "a\nb"),
    (2, 4, "assistant", ""),
    (2, 5, "assistant", "é😀<|im_more|>"),
    (3, 1, None, None),
    (4, None, "user", "no place"),
    (4, 0, "assistant", "x" * 50_000),
    (4, 0, "assistant", "x" * 50_000),
]


def table(spark, rows=ROWS):
    return spark.createDataFrame([(*r, "other") for r in rows], "conv_id long, turn long, role string, text string, turns string")


def test_round_trip_and_digests(spark):
    done = read_conversations(format_conversations(table(spark)))
    got = {r["conv_id"]: r for r in done.collect()}
    digests = {r["conv_id"]: r for r in conversation_digests(done).collect()}
    for conv in {r[0] for r in ROWS}:
        turns = sorted((r[1:] for r in ROWS if r[0] == conv), key=lambda t: (t[0] is not None, t[0] or 0))
        turns = [(role or "", text or "") for _, role, text in turns]
        assert [tuple(t) for t in got[conv]["turns"]] == turns
        loss = "".join(text for role, text in turns if role == "assistant")
        assert got[conv]["loss_text"] == loss
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        d = digests[conv]
        assert (d["n_turns"], d["loss_chars"]) == (len(turns), len(loss))
        assert d["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert d["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()


def test_adjacent_turns_share_a_header_and_texts_hold_no_control_strings(spark):
    formatted = {r["conv_id"]: r["formatted"] for r in format_conversations(table(spark)).collect()}
    assert formatted[1] == "<|im_start|>user<|im_sep|>how are you?<|im_end|><|im_start|>assistant<|im_sep|>fine \\\\ thanks<|im_end|>"
    assert [formatted[2].count(c) for c in CONTROL] == [2, 2, 3, 2, 0, 0, 0, 0, 0]


def test_empty_table(spark):
    assert conversation_digests(read_conversations(format_conversations(table(spark).where("false")))).collect() == []
