"""Chat formatting with Spark expressions only.

A conversation's turns are collected into one sorted array and written as one
string.  Adjacent turns of one role share a header::

    <|im_start|>user<|im_sep|>first text<|im_more|>second text<|im_end|>

Control strings inside a text or role are broken by a backslash after their
first character, and every backslash of the text is doubled, so removing one
backslash before any character restores the text exactly.

Defined cases: a NULL text or role is an empty string; turns sort by ``turn``
(NULL first), ties by role and then text, and repeated rows are kept as turns
of their own; a conversation with no rows does not exist; an empty table gives
an empty result.  Other columns of the input are ignored.  The output of one
conversation is one string, so a conversation must fit in a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, MORE, END = "<|im_start|>", "<|im_sep|>", "<|im_more|>", "<|im_end|>"

# Strings that chat models read as control tokens.
CONTROL = [START, SEP, MORE, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]"]


def escape(text: Column) -> Column:
    """Text in which no control string occurs; ``unescape`` restores it."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for control in CONTROL:
        out = F.replace(out, F.lit(control), F.lit(f"{control[0]}\\{control[1:]}"))
    return out


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted`` and ``loss_spans``.

    ``loss_spans`` are the (start, length) spans of ``formatted``, in code
    points from 0, that hold texts of ``loss_role``: what training learns from.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = turns.select("conv_id", F.struct("turn", text("role").alias("role"), text("text").alias("text")).alias("t"))
    lists = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def piece(t: Column, i: Column) -> Column:
        neighbour = lambda step: F.get("turns", i + step)["role"]
        opens = F.when(neighbour(F.lit(-1)) == t["role"], F.lit(MORE)).otherwise(F.concat(F.lit(START), escape(t["role"]), F.lit(SEP)))
        closes = F.when(neighbour(F.lit(1)) == t["role"], F.lit("")).otherwise(F.lit(END))
        return F.struct(opens.alias("head"), escape(t["text"]).alias("body"), closes.alias("tail"), (t["role"] == loss_role).alias("loss"))

    pieces = lists.select("conv_id", F.transform("turns", piece).alias("pieces"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add_span(state: Column, p: Column) -> Column:
        begin = state["at"] + F.length(p["head"])
        size = F.length(p["body"])
        span = F.struct(begin.alias("start"), size.alias("length"))
        spans = F.when(p["loss"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct((begin + size + F.length(p["tail"])).alias("at"), spans.alias("spans"))

    return pieces.select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], p["tail"])), "").alias("formatted"),
        F.aggregate("pieces", start, add_span, lambda s: s["spans"]).alias("loss_spans"),
    )


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Turns and loss text read back from ``formatted`` and ``loss_spans``.

    Adds ``turns`` (array of role and text, as they were before merging) and
    ``loss_text`` (the texts under the loss mask, in order, nothing between).
    """
    literal = lambda s: "".join(f"\\{c}" if not c.isalnum() and c != "_" else c for c in s)
    blocks = F.filter(F.split("formatted", literal(END)), lambda b: b != "")

    def block_turns(block: Column) -> Column:
        role = F.substring_index(F.substring(block, F.lit(len(START) + 1), F.length(block)), SEP, 1)
        body = F.substring(block, F.lit(len(START) + len(SEP) + 1) + F.length(role), F.length(block))
        return F.transform(F.split(body, literal(MORE)), lambda t: F.struct(unescape(role).alias("role"), unescape(t).alias("text")))

    spans = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    return formatted.select(
        "*", F.flatten(F.transform(blocks, block_turns)).alias("turns"), F.array_join(spans, "").alias("loss_text")
    )


def conversation_digests(read: DataFrame) -> DataFrame:
    """Counts and digests of conversations read back by ``read_conversations``."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
